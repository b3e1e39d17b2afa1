"""Class-balanced, L2-regularized logistic regression using Newton's method on Spark aggregates.

The model minimizes c times the summed log loss, each example weighted n / (2 * its class's
size), plus half the sum of squared coefficients. The intercept is not regularized.

Each iteration is one query: join the examples to the current coefficients of their cell, then sum
the loss, gradient and Hessian per cell. Only the sums are shuffled, and all fits in a grid search
(every fold and c, plus the final refits) share the same query. With a warm start computed from
the cells' moments, a whole search takes about three such passes, whereas a gradient method takes
a hundred per fit.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from holdshort.errors import TrainingDataError
from holdshort.models.cells import Cells, DesignMatrix, as_matrix, as_symmetric
from holdshort.models.encoding import Features
from holdshort.models.examples import ALL_FEATURES, LABEL_COLUMN
from holdshort.models.linear import LinearClassifier
from holdshort.models.search import SearchResult, Trial, best_trial
from holdshort.sources.small import fetch_summary

log = logging.getLogger(__name__)

# Default search grid of inverse regularization strengths.
C_VALUES = (1.0, 10.0, 100.0)

MAX_ITERATIONS = 300
WARM_UP_ITERATIONS = 20

# A fit has converged when the next step's predicted decrease is at most this fraction of the
# objective.
TOLERANCE = 1e-8

# Per-cell coefficient tables larger than this use a shuffle join instead of a broadcast join.
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


@dataclass(frozen=True)
class LogisticFit:
    """A fitted model, its iteration count, and whether it converged within the iteration limit."""

    model: LinearClassifier
    iterations: int
    converged: bool


class _Iterate(NamedTuple):
    coefficients: np.ndarray
    objective: float
    held_out_loss: float


class _NewtonSolver:
    """Newton solver for one value of c, optionally holding out a validation fold."""

    def __init__(self, cells: Cells, c: float, fold: int | None = None):
        if c <= 0:
            raise ValueError(f"c must be positive, not {c}")
        train_cells = cells if fold is None else cells.hold_out(fold)[0]
        class_sizes = np.bincount(
            train_cells.keys[LABEL_COLUMN].to_numpy(int), train_cells.size, 2
        )
        if not class_sizes.all():
            fold_suffix = "" if fold is None else f" outside fold {fold}"
            raise TrainingDataError(
                f"the examples{fold_suffix} must include both classes"
            )
        train_mask = cells.keys.index.isin(train_cells.keys.index)
        class_weights = class_sizes.sum() / (2 * class_sizes)

        self.encoding = train_cells.encoding()
        self.converged = False
        self._design = DesignMatrix(self.encoding, cells.keys)
        self._cells, self._strength = cells, 1 / c
        self._weights = (
            train_mask * class_weights[cells.keys[LABEL_COLUMN].to_numpy(int)]
        )
        self._held_out = ~train_mask / max(cells.size[~train_mask].sum(), 1)
        self._proposal = np.zeros(self._design.size)
        self._path: list[_Iterate] = []

    @property
    def iterations(self) -> int:
        return len(self._path) - 1

    def after(self, iterations: int) -> _Iterate:
        """Return the final iterate of a fit with the given iteration limit."""
        return self._path[min(iterations, self.iterations)]

    def warm_up(self, surrogate_points: np.ndarray) -> None:
        """Warm-start the solver by proposing the optimum for a few surrogate points per cell.

        At the initial all-zero coefficients, the surrogates have the same objective and gradient
        as the examples. The first step is therefore a descent direction, and is halved like any
        other if it overshoots.
        """
        center, scale = np.reshape(list(self.encoding.scales.values()), (-1, 2)).T
        inputs = np.insert((surrogate_points - center) / scale, 0, 1.0, axis=2)
        label = self._cells.keys[[LABEL_COLUMN]].to_numpy(float)
        point_weights = self._cells.size[:, None] / inputs.shape[1]
        while not self.converged and self.iterations < WARM_UP_ITERATIONS:
            margin = np.einsum(
                "cpi,ci->cp", inputs, self._design.per_cell(self._proposal)
            )
            probability = (1 + np.tanh(margin / 2)) / 2
            hessian_weights = point_weights * probability * (1 - probability)
            self.advance(
                (point_weights * (np.logaddexp(0, margin) - label * margin)).sum(
                    axis=1
                ),
                np.einsum("cp,cpi->ci", point_weights * (probability - label), inputs),
                inputs.swapaxes(1, 2) @ (hessian_weights[:, :, None] * inputs),
            )
        self._path, self.converged = self._path[:1], False

    def terms(self) -> pd.DataFrame:
        """Return the per-cell terms Spark needs to evaluate the proposed coefficients."""
        cell_coefficients = self._design.per_cell(self._proposal)
        terms = {"offset": cell_coefficients[:, 0]}
        for index, (center, scale) in enumerate(self.encoding.scales.values()):
            terms[f"center_{index}"], terms[f"unit_{index}"] = center, 1 / scale
            terms[f"slope_{index}"] = cell_coefficients[:, 1 + index]
        return self._cells.keys.assign(**terms)

    def advance(
        self, loss: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
    ) -> None:
        """Compute the next proposal from the unweighted per-cell sums at the current one."""
        coefficients = self._proposal
        design = self._design
        weights = self._weights
        penalty_gradient = design.penalties(self._strength) * coefficients
        objective = weights @ loss + penalty_gradient @ coefficients / 2
        if self._path and objective > (1 + TOLERANCE) * self._path[-1].objective:
            # The objective increased: backtrack to the last iterate and halve the step.
            self._path.append(self._path[-1])
            self._proposal = (coefficients + self._path[-1].coefficients) / 2
            return
        self._path.append(
            _Iterate(coefficients, objective, float(self._held_out @ loss))
        )
        total_gradient = (
            design.per_coefficient(weights[:, None] * gradient) + penalty_gradient
        )
        step = design.solve(
            weights[:, None, None] * hessian, self._strength, total_gradient
        )
        self.converged = bool(total_gradient @ step / 2 <= TOLERANCE * objective)
        self._proposal = coefficients - step


def _aggregate_loss_terms(
    df: DataFrame, terms_df: DataFrame, join_keys: list[str], features: Features
) -> DataFrame:
    """Sum the log loss, gradient and Hessian per ``slot`` (one cell of one fit)."""
    inputs = ["1D", *(f"z_{index}" for index in range(len(features.numbers)))]
    scaled = [
        f"(`{name}` - center_{index}) * unit_{index} AS z_{index}"
        for index, name in enumerate(features.numbers)
    ]
    margin = " + ".join(
        ["offset", *(f"slope_{index} * z_{index}" for index in range(len(scaled)))]
    )
    gradient = (f"sum(miss * {z})" for z in inputs)
    hessian = (
        f"sum(bend * {y} * {z})" for y, z in combinations_with_replacement(inputs, 2)
    )
    # Everything is written in terms of exp(-|margin|), which cannot overflow.
    return (
        df.join(terms_df, join_keys)
        .selectExpr("*", *scaled)
        .selectExpr("*", f"{margin} AS margin", f"exp(-abs({margin})) AS odds")
        .selectExpr(
            "*",
            f"greatest(margin, 0D) - {LABEL_COLUMN} * margin + ln(1 + odds) AS loss",
            f"if(margin > 0, 1D, odds) / (1 + odds) - {LABEL_COLUMN} AS miss",
            "odds / ((1 + odds) * (1 + odds)) AS bend",
        )
        .groupBy("slot")
        .agg(
            F.sum("loss").alias("loss"),
            expr(f"array({', '.join(gradient)}) AS gradient"),
            expr(f"array({', '.join(hessian)}) AS curvature"),
        )
    )


def _run_solvers(
    examples: DataFrame,
    cells: Cells,
    solvers: Sequence[_NewtonSolver],
    max_iterations: int,
) -> None:
    """Run all solvers together until each converges or the iteration limit is reached."""
    width = 1 + len(cells.features.numbers)
    surrogate_points = cells.stand_ins()
    for solver in solvers:
        solver.warm_up(surrogate_points)
    input_df = examples.select(*cells.keys, *cells.features.numbers)
    for _ in range(max_iterations):
        active_solvers = [solver for solver in solvers if not solver.converged]
        if not active_solvers:
            return
        terms_table = pd.concat(
            [solver.terms() for solver in active_solvers], ignore_index=True
        )
        terms_table = pa.Table.from_pandas(terms_table.reset_index(names="slot"))
        terms_df = examples.sparkSession.createDataFrame(terms_table)
        if terms_table.nbytes <= MAX_BROADCAST_BYTES:
            terms_df = broadcast(terms_df)
        sums = _aggregate_loss_terms(
            input_df, terms_df, list(cells.keys), cells.features
        )
        sums = (
            fetch_summary(sums, "cells", terms_table.num_rows)
            .sort_by("slot")
            .to_pandas()
        )
        if len(sums) < terms_table.num_rows:
            raise TrainingDataError(
                "the examples have null features, or changed during the fit"
            )
        shape = (len(active_solvers), len(cells))
        losses = sums["loss"].to_numpy().reshape(shape)
        gradients = as_matrix(sums["gradient"], width).reshape(*shape, width)
        hessians = as_symmetric(sums["curvature"], width).reshape(*shape, width, width)
        for solver, *solver_sums in zip(active_solvers, losses, gradients, hessians):
            solver.advance(*solver_sums)


def _finalize_fit(
    examples: DataFrame, solver: _NewtonSolver, max_iterations: int
) -> LogisticFit:
    coefficients = solver.after(max_iterations).coefficients
    fit = LogisticFit(
        LinearClassifier.of(examples.sparkSession, solver.encoding, coefficients),
        min(solver.iterations, max_iterations),
        solver.converged and solver.iterations <= max_iterations,
    )
    if fit.converged:
        log.info("logistic regression converged after %d iterations", fit.iterations)
    else:
        log.warning(
            "logistic regression stopped at its limit of %d iterations", fit.iterations
        )
    return fit


def fit_logistic(
    examples: DataFrame,
    c: float = 1.0,
    features: Sequence[str] = ALL_FEATURES,
    max_iterations: int = MAX_ITERATIONS,
) -> LogisticFit:
    """Fit one model on all the examples."""
    cells = Cells.of(examples, features, by=[LABEL_COLUMN])
    solver = _NewtonSolver(cells, c)
    _run_solvers(examples, cells, [solver], max_iterations)
    return _finalize_fit(examples, solver, max_iterations)


def tune_logistic(
    examples: DataFrame,
    folds: int,
    features: Sequence[str] = ALL_FEATURES,
    c_values: Sequence[float] = C_VALUES,
    iteration_limits: Sequence[int] = (MAX_ITERATIONS,),
) -> SearchResult[LinearClassifier]:
    """Tune c and the iteration limit by cross-validating unweighted log loss over ``fold``.

    Scaling, categories and class weights are refitted on each fold's training rows. Lower
    iteration limits add no cost because they reuse earlier iterates of the same solver.
    """
    c_values = sorted(map(float, c_values))
    cells = Cells.of(examples, features, by=["fold", LABEL_COLUMN])
    fold_ids = (*range(folds), None)
    solvers = {
        (c, fold): _NewtonSolver(cells, c, fold) for c in c_values for fold in fold_ids
    }
    _run_solvers(examples, cells, list(solvers.values()), max(iteration_limits))
    trials = [
        Trial(
            {"c": c, "max_iterations": limit},
            sum(solvers[c, fold].after(limit).held_out_loss for fold in range(folds))
            / folds,
        )
        for c in c_values
        for limit in sorted(iteration_limits)
    ]
    best_params = best_trial(trials).setting
    fit = _finalize_fit(
        examples, solvers[best_params["c"], None], best_params["max_iterations"]
    )
    return SearchResult(trials, "log_loss", fit.model)
