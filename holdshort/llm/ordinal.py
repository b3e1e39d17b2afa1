"""Maximum-likelihood fit of a cumulative-logit model on a bounded sample of sparse rows."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_STEPS = 300
REMEMBERED_STEPS = 10
TOLERANCE = 1e-5
SUFFICIENT_DECREASE = 1e-4


@dataclass(frozen=True)
class SparseRows:
    """CSR-style matrix: row i has ``sizes[i]`` consecutive entries in ``columns`` and ``values``."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def restricted(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns in ``column_mask`` and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        row_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        sizes = np.bincount(row_indices[entry_mask], minlength=len(self.sizes))
        return SparseRows(
            sizes,
            (np.cumsum(column_mask) - 1)[self.columns[entry_mask]],
            self.values[entry_mask],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        products = np.zeros(len(self.sizes))
        nonempty = self.sizes > 0
        starts = np.cumsum(self.sizes) - self.sizes
        products[nonempty] = np.add.reduceat(
            weights[self.columns] * self.values, starts[nonempty]
        )
        return products

    def weighted_sum(self, row_weights: np.ndarray, n_features: int) -> np.ndarray:
        """Return the sum of the rows, weighted by ``row_weights``."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, n_features
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Compute a dot product without BLAS.

    ``@`` starts BLAS threads, which stall when executors share the machine.
    """
    return np.einsum("i,i", left, right)


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=REMEMBERED_STEPS)
    for _ in range(MAX_STEPS):
        direction, alphas = -gradient, []
        for step, grad_diff, curvature in reversed(history):
            alphas.append(_dot(step, direction) / curvature)
            direction -= alphas[-1] * grad_diff
        if history:
            _, grad_diff, curvature = history[-1]
            direction *= curvature / _dot(grad_diff, grad_diff)
        else:
            direction /= max(_dot(gradient, gradient) ** 0.5, 1)
        for step, grad_diff, curvature in history:
            direction += (alphas.pop() - _dot(grad_diff, direction) / curvature) * step

        trial = objective(params + direction)
        while not trial[0] <= loss + SUFFICIENT_DECREASE * _dot(gradient, direction):
            direction /= 2
            trial = objective(params + direction)
        grad_diff = trial[1] - gradient
        if (curvature := _dot(direction, grad_diff)) > 0:
            history.append((direction, grad_diff, curvature))
        improvement, params, (loss, gradient) = (
            loss - trial[0],
            params + direction,
            trial,
        )
        if improvement <= TOLERANCE * loss:
            break
    return params


def fit_cumulative_logit(
    features: SparseRows, ranks: np.ndarray, n_features: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an ordinal logistic regression and return its weights and ascending thresholds.

    The model is P(rank > k) = sigmoid(row . weights - thresholds[k]), with an L2 penalty on the
    weights. ``ranks`` must contain every value from 0 to its maximum. Thresholds are parameterised
    as the first threshold and the logs of the successive gaps, which keeps them ordered.
    """
    n_thresholds = int(ranks.max())
    if not n_thresholds:
        return np.zeros(n_features), np.zeros(0)

    def unpack_gaps(params: np.ndarray) -> np.ndarray:
        return np.append(params[n_features], np.exp(params[n_features + 1 :]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        gaps = unpack_gaps(params)
        bounds = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        scores = features.times(weights)
        lower = bounds[ranks]
        upper = bounds[ranks + 1]
        # Avoid cancellation: sigmoid(b) - sigmoid(a) = sigmoid(b) sigmoid(-a) (1 - exp(a - b)).
        gap_factor = -np.expm1(lower - upper)
        losses = (
            np.logaddexp(0, scores - upper)
            + np.logaddexp(0, lower - scores)
            - np.log(gap_factor)
        )
        p_above = sigmoid(scores - upper)
        p_below = sigmoid(lower - scores)
        gap_term = 1 / gap_factor - 1
        lower_terms = np.bincount(ranks, p_below + gap_term, n_thresholds + 1)[1:]
        upper_terms = np.bincount(ranks, p_above + gap_term, n_thresholds + 1)[:-1]
        gap_grad = np.cumsum((lower_terms - upper_terms)[::-1])[::-1] * np.append(
            1, gaps[1:]
        )
        weight_grad = (
            features.weighted_sum(p_above - p_below, n_features) + penalty * weights
        )
        return losses.sum() + penalty / 2 * _dot(weights, weights), np.append(
            weight_grad, gap_grad
        )

    cumulative_probs = np.cumsum(np.bincount(ranks))[:-1] / len(ranks)
    log_odds = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(n_features), log_odds[:1], np.log(np.diff(log_odds))]
    )
    fitted_params = _minimize(objective, initial_params)
    return fitted_params[:n_features], np.cumsum(unpack_gaps(fitted_params))
