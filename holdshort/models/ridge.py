"""Ridge regression of the arrival delay, solved in closed form from one pass over the examples.

The model minimizes the sum of squared errors plus alpha times the sum of squared coefficients.
The intercept is not regularized. Both the fit and the validation error depend only on per-cell
moments, so a full grid search (every fold, every alpha and the final refit) still takes one pass.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from holdshort.models.cells import Cells, DesignMatrix
from holdshort.models.encoding import Encoding
from holdshort.models.examples import ALL_FEATURES, DELAY_MINUTES_COLUMN
from holdshort.models.linear import LinearRegressor
from holdshort.models.search import SearchResult, Trial, best_trial

# Default search grid of regularization strengths.
ALPHAS = (1.0, 10.0, 50.0, 100.0)


def _gram_matrices(cells: Cells, encoding: Encoding) -> np.ndarray:
    """Sum v v' over each cell's examples, where v = (1, standardized numeric features, target)."""
    center, scale = np.array([*encoding.scales.values(), (0.0, 1.0)]).T
    mean = np.column_stack([np.ones(len(cells)), (cells.mean - center) / scale])
    second_moments = np.einsum("ci,cj->cij", mean, mean)
    second_moments[:, 1:, 1:] += cells.covariance / np.outer(scale, scale)
    return second_moments * cells.size[:, None, None]


def _solve(cells: Cells, encoding: Encoding, alpha: float) -> np.ndarray:
    if alpha <= 0:
        raise ValueError(f"alpha must be positive, not {alpha}")
    design = DesignMatrix(encoding, cells.keys)
    gram = _gram_matrices(cells, encoding)
    return design.solve(
        gram[:, :-1, :-1], alpha, design.per_coefficient(gram[:, :-1, -1])
    )


def _mean_squared_error(
    cells: Cells, encoding: Encoding, coefficients: np.ndarray
) -> float:
    cell_coefficients = DesignMatrix(encoding, cells.keys).per_cell(coefficients)
    residual_coefs = np.column_stack([cell_coefficients, -np.ones(len(cells))])
    sse = np.einsum(
        "ci,cij,cj->", residual_coefs, _gram_matrices(cells, encoding), residual_coefs
    )
    return max(float(sse), 0.0) / cells.size.sum()


def fit_ridge_path(
    examples: DataFrame,
    alphas: Sequence[float] = ALPHAS,
    features: Sequence[str] = ALL_FEATURES,
) -> dict[float, LinearRegressor]:
    """Fit one model per alpha on all the examples."""
    cells = Cells.of(examples, features, target=DELAY_MINUTES_COLUMN)
    encoding = cells.encoding()
    return {
        alpha: LinearRegressor.of(
            examples.sparkSession, encoding, _solve(cells, encoding, alpha)
        )
        for alpha in alphas
    }


def fit_ridge(
    examples: DataFrame, alpha: float = 1.0, features: Sequence[str] = ALL_FEATURES
) -> LinearRegressor:
    """Fit one model on all the examples."""
    return fit_ridge_path(examples, [alpha], features)[alpha]


def tune_ridge(
    examples: DataFrame,
    folds: int,
    features: Sequence[str] = ALL_FEATURES,
    alphas: Sequence[float] = ALPHAS,
) -> SearchResult[LinearRegressor]:
    """Tune alpha by cross-validating mean squared error over ``fold``.

    Scaling and categories are refitted on each fold's training rows.
    """
    cells = Cells.of(examples, features, by=["fold"], target=DELAY_MINUTES_COLUMN)
    mses_by_alpha = {float(alpha): [] for alpha in sorted(alphas)}
    for fold in range(folds):
        training, held_out = cells.hold_out(fold)
        encoding = training.encoding()
        for alpha, mses in mses_by_alpha.items():
            mses.append(
                _mean_squared_error(
                    held_out, encoding, _solve(training, encoding, alpha)
                )
            )
    trials = [
        Trial({"alpha": alpha}, float(np.mean(mses)))
        for alpha, mses in mses_by_alpha.items()
    ]
    encoding = cells.encoding()
    coefficients = _solve(cells, encoding, best_trial(trials).setting["alpha"])
    return SearchResult(
        trials, "mse", LinearRegressor.of(examples.sparkSession, encoding, coefficients)
    )
