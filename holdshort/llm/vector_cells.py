"""Candidate pair generation: overlapping random cells, and balls of mutually similar vectors."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_CELLS = 16
MAX_DIRECTIONS = 1024
CELLS_PER_GRID = 2
CALIBRATION_PAIRS = 4000
MIN_BALL_SAMPLES = 8
NO_BALL = -1


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each by a power of two to avoid overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def unit_vectors_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Group rows by ``embedding`` dimension and yield each group with its unit vectors."""
    lengths = np.asarray(pc.list_value_length(rows["embedding"]))
    for length in np.unique(lengths):
        group = rows.filter(lengths == length)
        matrix = to_scaled_matrix(group["embedding"])
        yield group, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _top_scores(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and values of the top `CELLS_PER_GRID` scores in each row."""
    indices = np.argpartition(scores, -CELLS_PER_GRID, axis=1)[:, -CELLS_PER_GRID:]
    return indices, np.take_along_axis(scores, indices, axis=1)


def _top_cells(scores_by_level: np.ndarray) -> np.ndarray:
    """Return the ids of the cells (one direction per level) with the highest total scores."""
    cells, totals = _top_scores(scores_by_level[0])
    for scores in scores_by_level[1:]:
        direction_ids, top_scores = _top_scores(scores)
        candidates = (
            cells[:, :, None] * scores.shape[1] + direction_ids[:, None]
        ).reshape(len(cells), -1)
        indices, totals = _top_scores(
            (totals[:, :, None] + top_scores[:, None]).reshape(len(cells), -1)
        )
        cells = np.take_along_axis(candidates, indices, axis=1)
    return cells


@dataclass(frozen=True)
class CellGrids:
    """Independent grids whose cells are sums of one random direction per level.

    Each grid assigns a vector to its two best-aligned cells (Becker et al., 2016). The grids are
    data-independent, and scoring all of a grid's cells costs ``levels * width`` inner products.
    """

    count: int
    levels: int
    width: int

    @classmethod
    def sized(
        cls, n_vectors: int, rows_per_cell: int, cosine: float, recall: float
    ) -> "CellGrids":
        """Size the grids to reach the target ``recall`` on simulated pairs at exactly ``cosine``."""
        n_cells = max(MIN_CELLS, n_vectors * CELLS_PER_GRID / rows_per_cell)
        levels = math.ceil(math.log(n_cells, MAX_DIRECTIONS))
        width = math.ceil(n_cells ** (1 / levels))
        shape = (2, levels, CALIBRATION_PAIRS, width)
        left, noise = np.random.default_rng(0).standard_normal(shape, np.float32)
        right = cosine * left + math.sqrt(1 - cosine**2) * noise
        shares_cell = (_top_cells(left)[:, :, None] == _top_cells(right)[:, None]).any(
            axis=(1, 2)
        )
        miss_rate = (np.sum(~shares_cell) + 1) / (CALIBRATION_PAIRS + 2)
        return cls(math.ceil(math.log(1 - recall, miss_rate)), levels, width)

    def directions(self, dimensions: int, seed: int) -> np.ndarray:
        """Generate the grids' random unit directions for vectors of the given dimension."""
        shape = (self.count, self.levels, dimensions, self.width)
        samples = np.random.default_rng([seed, *shape]).standard_normal(
            shape, np.float32
        )
        return samples / np.linalg.norm(samples, axis=2, keepdims=True)


def assign_cells(unit_vectors: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return each unit vector's cell ids in all grids. Ids are unique across grids."""
    cells_by_grid = [
        _top_cells(unit_vectors.astype(np.float32) @ grid) for grid in directions
    ]
    return np.hstack(
        [cells * len(cells_by_grid) + grid for grid, cells in enumerate(cells_by_grid)]
    )


def find_dense_centres(sample: pa.Table, cosine: float) -> list[np.ndarray]:
    """Return the centres of near-duplicate clusters large enough to be detected in the sample."""
    centres = []
    for _, unit_vectors in unit_vectors_by_dimension(sample):
        is_similar = unit_vectors @ unit_vectors.T >= cosine
        while (sizes := is_similar.sum(axis=1)).max() >= MIN_BALL_SAMPLES:
            in_cluster = is_similar[sizes.argmax()].copy()
            vector_sum = unit_vectors[in_cluster].sum(axis=0)
            centres.append(vector_sum / np.linalg.norm(vector_sum))
            is_similar[:, in_cluster] = False
    return centres


def assign_balls(
    unit_vectors: np.ndarray, centres: Sequence[np.ndarray], cosine: float
) -> np.ndarray:
    """Assign each vector to the first centre within half the threshold angle, or to `NO_BALL`.

    By the triangle inequality, any two vectors in the same ball meet the ``cosine`` threshold.
    """
    ball_ids = np.full(len(unit_vectors), NO_BALL)
    half_angle_cosine = math.sqrt((1 + cosine) / 2) + 1e-9
    for ball_id, centre in reversed(list(enumerate(centres))):
        if len(centre) == unit_vectors.shape[1]:
            ball_ids[unit_vectors @ centre >= half_angle_cosine] = ball_id
    return ball_ids
