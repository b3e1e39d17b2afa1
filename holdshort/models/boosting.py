"""Gradient-boosted trees with log loss, using the same update rule as MLlib's ``GBTClassifier``.

With labels of -1 and 1, the first tree fits the labels and has weight 1. Each later tree fits the
negative gradient at the current ensemble margin and is weighted by the learning rate.
"""

from collections.abc import Container, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from holdshort.models.ensembles import ensemble
from holdshort.models.examples import LABEL_COLUMN
from holdshort.models.levels import Tree, grow_trees, assign_leaves, quantize
from holdshort.models.trees import (
    RunKey,
    TrainingSet,
    TreeLearner,
    TreeModel,
    task_count,
)
from holdshort.session import run_concurrently
from holdshort.sources.scratch import evolving

LEARNING_RATE = 0.1


def _init_margins(train_set: TrainingSet, runs: Sequence[RunKey]) -> RDD:
    return train_set.blocks().map(lambda block: (block, dict.fromkeys(runs, 0.0)))


def _update_margins(state: RDD, trees: Mapping[RunKey, Tree], weight: float) -> RDD:
    """Add the weighted predictions of each run's new tree to the margins of every block."""

    def update_block(entry: tuple) -> tuple:
        block, margins = entry
        deltas = {
            run: trees[run].mean.take(assign_leaves(trees[run], block[0]))
            for run in margins
        }
        return block, {run: margins[run] + weight * deltas[run] for run in margins}

    return state.map(update_block)


def _fit_next_trees(
    state: RDD, num_blocks: int, roots: Mapping[RunKey, Tree], first: bool
) -> dict[RunKey, Tree]:
    def compute_residuals(
        entry: tuple, active_runs: Container[RunKey]
    ) -> Iterator[tuple]:
        (codes, label, counts), margins = entry
        sign, weight = 2 * label - 1, counts.astype(float)
        for run, margin in margins.items():
            if run in active_runs:
                target = (
                    sign
                    if first
                    else quantize(4 * sign / (1 + np.exp(2 * sign * margin)))
                )
                yield run, codes, weight, target

    return grow_trees(
        state,
        num_blocks,
        compute_residuals,
        roots,
        {(depth, fold): depth for depth, fold in roots},
    )


@dataclass(frozen=True)
class BoostedClassifier(TreeLearner):
    """A gradient-boosted flight delay classifier. Smaller ensembles are prefixes of larger ones."""

    learning_rate: float = LEARNING_RATE

    target = LABEL_COLUMN
    loss_name = "log_loss"

    def _weights(self, num_trees: int) -> list[float]:
        if not 0 < self.learning_rate <= 1:
            raise ValueError("the learning rate must be above 0 and at most 1")
        return [1.0] + [float(self.learning_rate)] * (num_trees - 1)

    def _boost(
        self, train_sets: Sequence[TrainingSet], num_trees: int, depths: Sequence[int]
    ) -> dict[RunKey, list[Tree]]:
        """Fit trees for every depth and training set, sharing each pass over the data."""
        spark, roots, fold_rdds = train_sets[0].rows.sparkSession, {}, []
        for fold, train_set in enumerate(train_sets):
            runs = [(depth, fold) for depth in depths]
            roots |= dict.fromkeys(runs, Tree(train_set.bins.layout))
            fold_rdds.append(_init_margins(train_set, runs))
        num_partitions = task_count(
            spark, sum(train_set.size for train_set in train_sets)
        )
        state = spark.sparkContext.union(fold_rdds).coalesce(num_partitions)
        num_blocks = max(train_set.block_count() for train_set in train_sets)
        rounds = []
        with evolving(spark) as persist:
            for weight in self._weights(num_trees):
                rounds.append(
                    _fit_next_trees(persist(state), num_blocks, roots, first=not rounds)
                )
                state = _update_margins(state, rounds[-1], weight)
        return {run: [round_trees[run] for round_trees in rounds] for run in roots}

    def _model(self, train_set: TrainingSet, trees: Sequence[Tree]) -> TreeModel:
        spark = train_set.rows.sparkSession
        weights = self._weights(len(trees))
        gbt_model = ensemble(
            spark, GBTClassificationModel, trees, weights, train_set.bins
        )
        return TreeModel(
            gbt_model, self.target, train_set.vectorizer, train_set.target_range
        )

    def _grow(self, train_set: TrainingSet, trees: int, depth: int) -> TreeModel:
        return self._model(
            train_set, self._boost([train_set], trees, [depth])[depth, 0]
        )

    def _losses(
        self,
        folds: Sequence[tuple[TrainingSet, DataFrame]],
        sizes: Sequence[int],
        depths: Sequence[int],
    ) -> dict[RunKey, list[float]]:
        def evaluate(
            train_set: TrainingSet, val_df: DataFrame, trees: list[Tree]
        ) -> list[float]:
            deviances = self._model(train_set, trees).trees.evaluateEachIteration(
                val_df
            )
            # MLlib reports the deviance, which is twice the log loss.
            return [deviances[size - 1] / 2 for size in sizes]

        train_sets = [train_set for train_set, _ in folds]
        trees_by_run = self._boost(train_sets, sizes[-1], depths)
        jobs = [
            partial(evaluate, *folds[fold], trees)
            for (_, fold), trees in trees_by_run.items()
        ]
        return dict(
            zip(trees_by_run, run_concurrently(train_sets[0].rows.sparkSession, jobs))
        )
