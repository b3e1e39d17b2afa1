"""Level-wise training of many trees at once, with one Spark job per level.

Tasks build histograms by node and bin code, the histograms are shuffled by tree, and only the best
splits are collected. An indicator's complement is the node total minus the indicator's own sum, so
unset indicators cost nothing. Gain is the reduction in squared error, which for labels of 0 and 1
ranks splits the same way as Gini impurity.
"""

import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark import RDD, cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Multiples of this step sum without rounding error, so row order cannot affect tie-breaking.
QUANTIZATION_STEP = 2.0**-24

# Every sample weight is at least 0.5, so a side of a split with less weight than this is empty.
MIN_SIDE_WEIGHT = 0.25

# Up to this many partial histograms (one per block and tree), collecting is faster than shuffling.
MAX_FETCHED_SUMS = 256

# A tree's first splits are faster to evaluate with full column scans than with per-row lookups.
SCANNED_SPLITS = 128


class BinLayout(NamedTuple):
    """Maps each bin code to its column, its feature (-1 for none) and that feature's first code."""

    column: np.ndarray
    feature: np.ndarray
    first: np.ndarray


class Tree(NamedTuple):
    """A decision tree in breadth-first order. Nodes from ``frontier`` onward are not yet split.

    A node routes a row to ``child`` if its bin is between the feature's first code and ``code``
    inclusive, and to ``child + 1`` otherwise. A leaf is its own child. ``mean`` is the mean target
    of a node's rows.
    """

    layout: BinLayout
    mean: np.ndarray = np.full(1, np.nan)
    code: np.ndarray = np.zeros(1, int)
    child: np.ndarray = np.zeros(1, int)
    frontier: int = 0
    depth: int = 0


def quantize(values: np.ndarray) -> np.ndarray:
    """Round values to the nearest multiple of `QUANTIZATION_STEP`."""
    return np.rint(values / QUANTIZATION_STEP) * QUANTIZATION_STEP


def assign_leaves(tree: Tree, codes: np.ndarray) -> np.ndarray:
    """Return the leaf index for each row in a block."""
    num_rows = codes.shape[1]
    is_leaf = tree.child == np.arange(len(tree.child))
    column = tree.layout.column[tree.code]
    low = tree.layout.first[tree.code].astype(codes.dtype)
    # Codes are unsigned, so a code below a node's range wraps around and exceeds its span.
    span = np.where(is_leaf, np.iinfo(codes.dtype).max, tree.code - low).astype(
        codes.dtype
    )
    node = np.zeros(num_rows, np.min_scalar_type(len(is_leaf)))
    parents = np.flatnonzero(~is_leaf)
    for parent in parents[:SCANNED_SPLITS].tolist():
        is_outside = codes[column[parent]] - low[parent] > span[parent]
        node += (node == parent) * (
            is_outside + node.dtype.type(tree.child[parent] - parent)
        )
    node = node.astype(int)
    if len(parents) > SCANNED_SPLITS:
        rows = np.arange(num_rows)
        while len(rows := rows[~is_leaf[node[rows]]]):
            curr = node[rows]
            node[rows] = tree.child[curr] + (
                codes[column[curr], rows] - low[curr] > span[curr]
            )
    return node


def _compute_histograms(
    tree: Tree,
    is_candidate: np.ndarray,
    codes: np.ndarray,
    weight: np.ndarray,
    target: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Sum a block's weights and weighted targets by frontier node and candidate code.

    Each node's last slot holds its totals. The result is sparse: flat indices and their sums.
    """
    num_nodes, (_, starts) = len(is_candidate), np.unique(
        tree.layout.column, return_index=True
    )
    # Rows in finalized leaves are aggregated under a dummy node, which is dropped.
    node = np.maximum(assign_leaves(tree, codes) - (tree.frontier - 1), 0)
    hist = np.zeros((2, num_nodes, is_candidate.shape[1] + 1))
    stats = (weight, weight * target)
    for column, start, end in zip(codes, starts, [*starts[1:], is_candidate.shape[1]]):
        if is_candidate[:, start:end].any():
            num_bins = end - start
            flat_index = node * num_bins + (column - column.dtype.type(start))
            for stat_hist, stat in zip(hist, stats):
                bin_sums = np.bincount(flat_index, stat, (num_nodes + 1) * num_bins)
                stat_hist[:, start:end] = bin_sums[num_bins:].reshape(
                    num_nodes, num_bins
                )
            hist[..., -1] = hist[..., start:end].sum(axis=2)
    hist[0, :, :-1] *= is_candidate
    indices = np.flatnonzero(hist[0] > 0)
    return indices, hist.reshape(2, -1)[:, indices]


def _split_frontier(tree: Tree, hist: np.ndarray) -> Tree:
    """Apply each frontier node's best split if its gain is positive; break ties by lowest code."""
    node, code = np.nonzero(hist[0, :, :-1] > 0)
    cumulative = hist.cumsum(axis=2)
    first = tree.layout.first[code]
    left_sums = (
        cumulative[:, node, code] - cumulative[:, node, first] + hist[:, node, first]
    )
    weights, totals = np.stack([left_sums, hist[:, node, -1] - left_sums], axis=2)
    means = totals / np.maximum(weights, MIN_SIDE_WEIGHT)
    gain = weights[:, 0] * weights[:, 1] * (means[:, 0] - means[:, 1]) ** 2
    valid_splits = np.flatnonzero((gain > 0) & (weights[:, 1] > MIN_SIDE_WEIGHT))
    max_gain = np.zeros(hist.shape[1])
    np.maximum.at(max_gain, node[valid_splits], gain[valid_splits])
    top_splits = valid_splits[gain[valid_splits] == max_gain[node[valid_splits]]]
    parents, first_indices = np.unique(
        node[top_splits] + tree.frontier, return_index=True
    )
    best_splits = top_splits[first_indices]
    num_nodes = len(tree.mean)
    mean = np.append(tree.mean, means[best_splits])
    codes = np.append(tree.code, np.zeros(2 * len(best_splits), int))
    child = np.append(tree.child, np.arange(num_nodes, len(mean)))
    codes[parents], child[parents] = code[best_splits], np.arange(
        num_nodes, len(mean), 2
    )
    return Tree(tree.layout, mean, codes, child, num_nodes, tree.depth + 1)


def every_feature(key: Hashable, tree: Tree) -> np.ndarray:
    """Return a candidate mask by frontier node and code that selects every code with a feature."""
    return np.tile(tree.layout.feature >= 0, (len(tree.mean) - tree.frontier, 1))


def grow_trees(
    blocks: RDD,
    blocks_per_tree: int,
    get_samples: Callable[[object, Iterable[Hashable]], Iterable[tuple]],
    trees: Mapping[Hashable, Tree],
    depths: Mapping[Hashable, int],
    mask_fn: Callable[[Hashable, Tree], np.ndarray] = every_feature,
) -> dict[Hashable, Tree]:
    """Grow each tree to its maximum depth, or until no split has positive gain.

    Given a block and the keys of the active trees, ``get_samples`` yields the key, codes, weights
    and targets for each of those trees that trains on the block.
    """
    fitted, active = dict(trees), dict(trees)

    def compute_partial_histograms(block: object) -> Iterator[tuple]:
        for key, *arrays in get_samples(block, active):
            yield key, _compute_histograms(
                active[key], mask_fn(key, active[key]), *arrays
            )

    def merge_and_split(partials: Iterable[tuple]) -> Iterator[tuple]:
        merged = {}
        for key, (indices, sums) in partials:
            if key not in merged:
                num_nodes, num_codes = every_feature(key, active[key]).shape
                merged[key] = np.zeros((2, num_nodes, num_codes + 1))
            merged[key].reshape(2, -1)[:, indices] += sums
        for key, hist in merged.items():
            tree = active[key]
            if not tree.depth:
                tree = tree._replace(mean=hist[1, :, -1] / hist[0, :, -1])
            yield key, (_split_frontier(tree, hist) if depths[key] else tree)[1:]

    while active:
        partials = blocks.flatMap(compute_partial_histograms)
        if blocks_per_tree * len(active) <= MAX_FETCHED_SUMS:
            results = merge_and_split(partials.collect())
        else:
            num_partitions = min(len(active), blocks.context.defaultParallelism)
            results = (
                partials.partitionBy(num_partitions)
                .mapPartitions(merge_and_split)
                .collect()
            )
        updated = {key: Tree(fitted[key].layout, *fields) for key, fields in results}
        fitted |= updated
        active = {
            key: tree
            for key, tree in updated.items()
            if tree.depth < depths[key] and tree.frontier < len(tree.mean)
        }
    return fitted
