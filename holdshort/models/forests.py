"""Random forests.

A forest's trees are independent, so hyperparameter search reuses them: for each depth and fold,
a larger forest extends the next smaller one with a new batch of trees.
"""

import math
from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise, product
from typing import ClassVar

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, sqrt

from holdshort.functions.scores import log_loss
from holdshort.models.ensembles import ensemble
from holdshort.models.examples import LABEL_COLUMN, DELAY_MINUTES_COLUMN
from holdshort.models.levels import Tree, every_feature, grow_trees, quantize
from holdshort.models.trees import RunKey, TrainingSet, TreeLearner, TreeModel
from holdshort.session import run_concurrently


def bootstrap(blocks: RDD, trees: int, seed: int) -> RDD:
    """Replace each block's row counts with per-tree Poisson bootstrap counts.

    Each tree samples every example Poisson(1) times. For n duplicate examples, the total is a
    single Poisson(n) draw.
    """

    def sample_partition(
        partition_id: int, partition: Iterable[tuple]
    ) -> Iterator[tuple]:
        rng = np.random.default_rng([seed, 0, partition_id])
        for codes, label, counts in partition:
            draws = (rng.poisson(counts) for _ in range(trees))
            yield codes, label, [
                draw.astype(np.min_scalar_type(draw.max())) for draw in draws
            ]

    return blocks.mapPartitionsWithIndex(sample_partition)


class _ForestLearner(TreeLearner):
    balances_classes: ClassVar[bool] = False

    @abstractmethod
    def _candidates(self, num_features: int) -> int:
        """Return the number of candidate features to consider at each node."""

    @abstractmethod
    def _loss(self, score: Column) -> Column:
        """Return the aggregate loss of a score against ``label``."""

    def _grow(
        self, train_set: TrainingSet, trees: int, depth: int, batch: int = 0
    ) -> TreeModel:
        bins = train_set.bins
        mean = train_set.target_mean
        seed = (self.seed + batch) % 2**64
        class_weights = (
            quantize(0.5 / np.array([mean, 1 - mean]))
            if self.balances_classes
            else None
        )
        is_candidate = np.arange(bins.feature_count) < self._candidates(
            bins.feature_count
        )

        def get_samples(block: tuple, active_ids: Iterable[int]) -> Iterator[tuple]:
            codes, label, draws = block
            weight = (
                1.0 if class_weights is None else np.where(label == 1, *class_weights)
            )
            return (
                (tree_id, codes, draws[tree_id] * weight, label)
                for tree_id in active_ids
            )

        def sample_features(tree_id: int, tree: Tree) -> np.ndarray:
            rng = np.random.default_rng([seed, 1, tree_id, tree.depth])
            eligible = every_feature(tree_id, tree)
            selected = rng.permuted(np.tile(is_candidate, (len(eligible), 1)), axis=1)
            return eligible & selected[:, tree.layout.feature]

        # On tiny datasets a bootstrap sample can be empty; that tree falls back to this mean.
        root = Tree(bins.layout, np.array([0.5 if self.balances_classes else mean]))
        roots = dict.fromkeys(range(trees), root)
        depths = dict.fromkeys(range(trees), depth)
        mask_fn = every_feature if is_candidate.all() else sample_features
        bagged = bootstrap(train_set.blocks(trees), trees, seed).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            fitted = grow_trees(
                bagged,
                train_set.block_count(trees),
                get_samples,
                roots,
                depths,
                mask_fn,
            )
        finally:
            bagged.unpersist()
        spark = train_set.rows.sparkSession
        weights = [1.0] * trees
        forest = ensemble(
            spark, RandomForestRegressionModel, [*fitted.values()], weights, bins
        )
        return TreeModel(
            forest, self.target, train_set.vectorizer, train_set.target_range
        )

    def _losses(
        self,
        folds: Sequence[tuple[TrainingSet, DataFrame]],
        sizes: Sequence[int],
        depths: Sequence[int],
    ) -> dict[RunKey, list[float]]:
        runs = list(product(reversed(depths), range(len(folds))))
        jobs = [
            partial(self._run_losses, *folds[fold], sizes, depth)
            for depth, fold in runs
        ]
        return dict(zip(runs, run_concurrently(folds[0][1].sparkSession, jobs)))

    def _run_losses(
        self,
        train_set: TrainingSet,
        val_df: DataFrame,
        sizes: Sequence[int],
        depth: int,
    ) -> list[float]:
        score_sum, losses = lit(0.0), []
        for batch, (prev_size, size) in enumerate(pairwise([0, *sizes])):
            forest = self._grow(train_set, size - prev_size, depth, batch)
            val_df = forest.score_vectors(val_df, f"block_{batch}")
            score_sum += (size - prev_size) * col(f"block_{batch}")
            losses.append(self._loss(score_sum / size))
        return list(val_df.agg(*losses).first())


class ForestClassifier(_ForestLearner):
    """A class-balanced random forest that predicts whether a flight is delayed."""

    target = LABEL_COLUMN
    loss_name = "log_loss"
    balances_classes = True

    def _candidates(self, num_features: int) -> int:
        return math.ceil(math.sqrt(num_features))

    def _loss(self, score: Column) -> Column:
        return avg(log_loss(col("label"), score))


class ForestRegressor(_ForestLearner):
    """A random forest that predicts delay in minutes, considering all features at every split."""

    target = DELAY_MINUTES_COLUMN
    loss_name = "rmse"

    def _candidates(self, num_features: int) -> int:
        return num_features

    def _loss(self, score: Column) -> Column:
        return sqrt(avg((score - col("label")) ** 2))
