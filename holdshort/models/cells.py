"""Per-cell summary statistics, the only input needed to fit the linear models.

A cell is one combination of categorical feature values (in the mart: one origin), further split by
fold or class. All indicators are constant within a cell, so a linear model reduces to an offset
plus one slope per numeric feature. Spark aggregates any number of examples into a few statistics
per cell without materializing one-hot vectors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop

from holdshort.errors import TrainingDataError
from holdshort.models.encoding import Encoding, Features, Scale, indicator_name
from holdshort.sources.small import fetch_summary

MAX_CELLS = 500_000

# With one categorical feature, the solver converges exactly in about a dozen iterations.
SOLVER_TOLERANCE = 1e-28
MAX_SOLVER_STEPS = 1_000


def as_matrix(arrays: pd.Series, width: int) -> np.ndarray:
    """Convert a Series of equal-length arrays to a matrix with one row per array."""
    return np.array(arrays.tolist(), dtype=float).reshape(len(arrays), width)


def as_symmetric(triangles: pd.Series, size: int) -> np.ndarray:
    """Expand a Series of row-major upper triangles into a stack of symmetric matrices."""
    rows, columns = np.triu_indices(size)
    matrices = np.empty((len(triangles), size, size))
    matrices[:, rows, columns] = matrices[:, columns, rows] = as_matrix(
        triangles, len(rows)
    )
    return matrices


@dataclass(frozen=True)
class Cells:
    """Each cell's grouping keys, row count, and numeric column means, ranges and covariances.

    The numeric columns are the numeric features, followed by the target if there is one.
    """

    features: Features
    keys: pd.DataFrame
    size: np.ndarray
    mean: np.ndarray
    low: np.ndarray
    high: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls,
        examples_df: DataFrame,
        columns: Sequence[str],
        by: Sequence[str] = (),
        target: str | None = None,
    ) -> "Cells":
        """Aggregate examples by cell in a single pass. They must have no missing values."""
        features = Features.of(examples_df, columns)
        names = [*features.numbers, *([target] if target else [])]
        values = [col(name).cast("double") for name in names]
        covariances = (
            covar_pop(*pair) for pair in combinations_with_replacement(values, 2)
        )
        summary_df = examples_df.groupBy(*by, *features.texts).agg(
            count("*").alias("size"),
            F.array(*map(avg, values)).cast("array<double>").alias("mean"),
            F.array(*map(F.min, values)).cast("array<double>").alias("low"),
            F.array(*map(F.max, values)).cast("array<double>").alias("high"),
            F.array(*covariances).cast("array<double>").alias("covariance"),
        )
        keys = [*by, *features.texts]
        stats = fetch_summary(
            summary_df.where(col("size") > 0), "feature categories", MAX_CELLS
        )
        stats = stats.to_pandas().sort_values(keys, ignore_index=True)
        mean, low, high = (
            as_matrix(stats[name], len(names)) for name in ("mean", "low", "high")
        )
        covariance = as_symmetric(stats["covariance"], len(names))
        size = stats["size"].to_numpy(float)
        return cls(
            features, stats[keys], size, mean.clip(low, high), low, high, covariance
        )

    def __len__(self) -> int:
        return len(self.size)

    def where(self, condition: pd.Series) -> "Cells":
        """Filter cells by a boolean condition on their keys."""
        mask = condition.to_numpy()
        arrays = (self.size, self.mean, self.low, self.high, self.covariance)
        return Cells(self.features, self.keys[mask], *(array[mask] for array in arrays))

    def hold_out(self, fold: int) -> tuple["Cells", "Cells"]:
        """Split into training and validation cells, holding out ``fold`` for validation."""
        train, val = (
            self.where((self.keys["fold"] == fold) == is_val)
            for is_val in (False, True)
        )
        if not len(train) or not len(val):
            raise TrainingDataError(f"fold {fold} is empty, or all the other folds are")
        return train, val

    def stand_ins(self) -> np.ndarray:
        """Return sigma points that match the mean and covariance of each cell."""
        # Decompose the correlation matrix so rounding error in a large-scale feature can't dominate.
        stddev = np.sqrt(np.diagonal(self.covariance, axis1=1, axis2=2))[:, None, :]
        scale = np.where(stddev > 0, stddev, 1)
        eigvals, eigvecs = np.linalg.eigh(
            self.covariance / scale / scale.swapaxes(1, 2)
        )
        lengths = np.sqrt((self.mean.shape[1] + 0.5) * eigvals.clip(0))
        mean = self.mean[:, None, :]
        offsets = lengths[:, :, None] * eigvecs.swapaxes(1, 2) * stddev
        return np.concatenate([mean, mean + offsets, mean - offsets], axis=1)

    def encoding(self) -> Encoding:
        """Return the encoding that `Encoding.fit` would learn from the underlying examples."""
        if not len(self):
            raise TrainingDataError("there are no examples to train on")
        mean = np.average(self.mean, axis=0, weights=self.size)
        within_variance = np.diagonal(self.covariance, axis1=1, axis2=2)
        variance = np.average(
            within_variance + (self.mean - mean) ** 2, axis=0, weights=self.size
        )
        statistics = np.column_stack(
            [mean, np.sqrt(variance), self.low.min(0), self.high.max(0)]
        )
        return Encoding(
            {
                name: Scale.of(*row)
                for name, row in zip(self.features.numbers, statistics.tolist())
            },
            {
                name: sorted(self.keys[name].dropna().unique())
                for name in self.features.texts
            },
        )


class DesignMatrix:
    """The linear map from a model's coefficients to each cell's offset and slopes.

    The coefficients are the intercept followed by the encoded features in index order.
    """

    def __init__(self, encoding: Encoding, keys: pd.DataFrame):
        self.size = 1 + len(encoding.positions)
        self._cells = len(keys)
        self._shared = 1 + len(encoding.scales)
        # Unknown categories map to a zero padding entry just past the last coefficient.
        names = (
            indicator_name(column, "") + keys[column] for column in encoding.categories
        )
        self._indicators = [
            (1 + name.map(encoding.positions)).fillna(self.size).to_numpy(int)
            for name in names
        ]

    def per_cell(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each cell's offset (intercept plus indicators) followed by its slopes."""
        padded = np.append(coefficients, 0.0)
        cell_coefficients = np.tile(coefficients[: self._shared], (self._cells, 1))
        for indicator in self._indicators:
            cell_coefficients[:, 0] += padded[indicator]
        return cell_coefficients

    def per_coefficient(self, values: np.ndarray) -> np.ndarray:
        """Sum per-cell values by coefficient. This is the transpose of `per_cell`."""
        total = np.zeros(self.size + 1)
        total[: self._shared] = values.sum(axis=0)
        for indicator in self._indicators:
            total += np.bincount(indicator, values[:, 0], self.size + 1)
        return total[:-1]

    def penalties(self, reg_param: float) -> np.ndarray:
        """Return the L2 penalty for each coefficient. The intercept is not regularized."""
        return np.append(0.0, np.full(self.size - 1, reg_param))

    def solve(
        self, hessians: np.ndarray, reg_param: float, rhs: np.ndarray
    ) -> np.ndarray:
        """Solve the regularized normal equations, given one small Hessian per cell.

        The preconditioned conjugate gradient method never materializes the full matrix, so the
        cost is linear in the number of categories.
        """
        penalties = self.penalties(reg_param)
        diagonal = (
            self.per_coefficient(np.diagonal(hessians, axis1=1, axis2=2)) + penalties
        )
        solution = np.zeros(self.size)
        residual = rhs.copy()
        direction = residual / diagonal
        error = initial_error = residual @ direction
        for _ in range(MAX_SOLVER_STEPS):
            if error <= SOLVER_TOLERANCE * initial_error:
                break
            cell_products = np.einsum("cij,cj->ci", hessians, self.per_cell(direction))
            hessian_product = (
                self.per_coefficient(cell_products) + penalties * direction
            )
            step_size = error / (direction @ hessian_product)
            solution += step_size * direction
            residual -= step_size * hessian_product
            error, prev_error = residual @ (residual / diagonal), error
            direction = residual / diagonal + error / prev_error * direction
        return solution
