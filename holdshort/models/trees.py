"""Shared preprocessing, prediction and tuning for random forests and gradient-boosted trees.

Trees are trained on every training row, with all categories one-hot encoded. Scoring uses MLlib,
but training uses aggregations because MLlib's estimators store and scan every one-hot feature of
every row.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice
from statistics import fmean
from typing import ClassVar

import numpy as np
from pyspark import RDD
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat, greatest, least, lit

from holdshort.errors import TrainingDataError
from holdshort.functions.scores import predicts_delay
from holdshort.models.bins import Bins, compute_split_thresholds
from holdshort.models.encoding import Features, indicator_name
from holdshort.models.examples import ALL_FEATURES, LABEL_COLUMN, DELAY_MINUTES_COLUMN
from holdshort.models.search import SearchResult, Trial, best_trial
from holdshort.operators.splits import SEED
from holdshort.session import run_concurrently, get_parallelism
from holdshort.sources.scratch import materialize
from holdshort.sources.small import collect_distinct_values

MAX_BINS = 32

# Every pass over the data launches all tasks, so aim for one task per core within these bounds.
MIN_TASK_ROWS, MAX_TASK_ROWS = 20_000, 4_000_000

# Maximum number of rows a task holds in memory at a time.
BLOCK_ROWS = 200_000

# Identifies one fit in a grid search: (depth, validation fold).
RunKey = tuple[int, int]


def task_count(spark: SparkSession, row_count: int, trees: int = 1) -> int:
    """Return the number of tasks for a pass that processes each row for ``trees`` trees."""
    cores = min(
        get_parallelism(spark), math.ceil(row_count * math.sqrt(trees) / MIN_TASK_ROWS)
    )
    return cores * math.ceil(row_count / cores / MAX_TASK_ROWS)


def _with_category_labels(df: DataFrame, cat_cols: Iterable[str]) -> DataFrame:
    """Label each category with its indicator name, because MLlib rejects empty labels."""
    labels = {
        f"{name}_label": concat(lit(indicator_name(name, "")), name)
        for name in cat_cols
    }
    return df.withColumns(labels)


@dataclass(frozen=True)
class Vectorizer:
    """Builds sparse ``features`` vectors: unscaled numeric features, then one-hot categories."""

    categories: Mapping[str, Sequence[str]]
    stages: PipelineModel

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Vectorizer":
        """Fit the encoding pipeline on all categories in the training data."""
        features = Features.of(train_df, columns)
        stages = []
        categories = {
            name: collect_distinct_values(train_df, name) for name in features.texts
        }
        for name, values in categories.items():
            labels = [indicator_name(name, value) for value in values]
            idx_col = f"{name}_place"
            stages.append(
                StringIndexerModel.from_labels(labels, f"{name}_label", idx_col, "keep")
            )
            stages.append(
                OneHotEncoder(inputCol=idx_col, outputCol=f"{name}_indicators")
            )
        input_cols = [*features.numbers, *(f"{name}_indicators" for name in categories)]
        stages.append(VectorAssembler(inputCols=input_cols, outputCol="features"))
        return cls(
            categories,
            Pipeline(stages=stages).fit(_with_category_labels(train_df, categories)),
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` column. Categories unseen in training are encoded as all zeros."""
        return self.stages.transform(_with_category_labels(df, self.categories))


@dataclass(frozen=True)
class TrainingSet:
    """``size`` rows of bin codes, ``label`` and ``copies``, plus the fitted preprocessing state."""

    rows: DataFrame
    size: int
    bins: Bins
    vectorizer: Vectorizer
    target_mean: float
    target_range: tuple[float, float]

    def block_count(self, trees: int = 1) -> int:
        """Return an upper bound on the number of `blocks`."""
        return (
            task_count(self.rows.sparkSession, self.size, trees)
            + self.size // BLOCK_ROWS
        )

    def blocks(self, trees: int = 1) -> RDD:
        """Return an RDD of (bin codes, labels, counts) arrays for training ``trees`` trees at once.

        Rows are partitioned by value for determinism, since random numbers are drawn row by row.
        They are sorted by categorical features first, so each block emits few distinct aggregates.
        """
        *code_cols, label, _ = self.rows.columns
        width = len(code_cols) + 2
        code_dtype = np.min_scalar_type(len(self.bins.layout.column))

        def pack_partition(rows: Iterator[Row]) -> Iterator[tuple]:
            while len(
                values := np.fromiter(
                    chain.from_iterable(islice(rows, BLOCK_ROWS)), float
                )
            ):
                *bin_codes, labels, counts = values.reshape(-1, width).T
                yield np.array(bin_codes, code_dtype), labels.copy(), counts.astype(int)

        num_tasks = task_count(self.rows.sparkSession, self.size, trees)
        keys = [*code_cols[::-1], label]
        partitioned_df = self.rows.repartition(num_tasks, *keys).sortWithinPartitions(
            *keys
        )
        return partitioned_df.rdd.mapPartitions(pack_partition)


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble that predicts either the delay label or the delay in minutes."""

    trees: Model
    target: str
    vectorizer: Vectorizer
    target_range: tuple[float, float]

    def score_vectors(self, vector_df: DataFrame, output_col: str) -> DataFrame:
        """Score ``features``, adding the predicted probability or minutes as ``output_col``."""
        is_classifier = self.trees.hasParam("probabilityCol")
        score = (
            vector_to_array("probability")[1] if is_classifier else col("prediction")
        )
        # Floating-point error can push the mean of pure leaves slightly outside the target range.
        low, high = map(lit, self.target_range)
        clipped = least(greatest(score, low), high)
        return self.trees.transform(vector_df).select(
            *vector_df.columns, clipped.alias(output_col)
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``. Classifiers predict 1 or 0 and also add the delay ``probability``."""
        output_col = (
            "prediction" if self.target == DELAY_MINUTES_COLUMN else "probability"
        )
        vector_df = self.vectorizer.transform(df)
        scored_df = self.score_vectors(vector_df, output_col).select(
            *df.columns, output_col
        )
        if self.target == DELAY_MINUTES_COLUMN:
            return scored_df
        return scored_df.withColumn(
            "prediction", predicts_delay(col(output_col)).cast("int")
        )


def _validate_ensemble_params(trees: int, depth: int) -> None:
    if trees < 1 or depth < 0:
        raise ValueError(
            "an ensemble needs at least one tree and a depth that is not negative"
        )


@dataclass(frozen=True)
class TreeLearner(ABC):
    """Base class for fitting and tuning a tree ensemble.

    Numeric features use up to ``max_bins`` quantiles as split candidates. A given ``seed``
    produces the same trees regardless of how the examples are partitioned or ordered.
    """

    seed: int = SEED
    max_bins: int = MAX_BINS

    target: ClassVar[str]
    loss_name: ClassVar[str]

    @abstractmethod
    def _grow(self, training_set: TrainingSet, trees: int, depth: int) -> TreeModel:
        """Train an ensemble with the given number of trees and depth."""

    @abstractmethod
    def _losses(
        self,
        folds: Sequence[tuple[TrainingSet, DataFrame]],
        sizes: Sequence[int],
        depths: Sequence[int],
    ) -> dict[RunKey, list[float]]:
        """Return losses on held-out ``features`` and ``label``, by ascending ensemble size."""

    def _prepare(self, examples: DataFrame, features: Sequence[str]) -> TrainingSet:
        target = col(self.target)
        summary_df = examples.agg(
            F.count("*"), avg(target), F.min(target), F.max(target)
        )
        count, mean, low, high = summary_df.first()
        if not count:
            raise TrainingDataError("there are no examples to train on")
        if self.target == LABEL_COLUMN and low == high:
            raise TrainingDataError("the examples must include both classes")
        vectorizer = Vectorizer.fit(examples, features)
        numeric_cols = Features.of(examples, features)[0]
        bins = Bins(
            compute_split_thresholds(examples, numeric_cols, self.max_bins),
            vectorizer.categories,
        )
        binned_df = materialize(
            bins.tally(vectorizer.transform(examples), self.target), "tally"
        )
        return TrainingSet(
            binned_df, binned_df.count(), bins, vectorizer, mean, (low, high)
        )

    def fit(
        self,
        examples: DataFrame,
        trees: int,
        depth: int,
        features: Sequence[str] = ALL_FEATURES,
    ) -> TreeModel:
        """Fit one ensemble on all the examples."""
        _validate_ensemble_params(trees, depth)
        return self._grow(self._prepare(examples, features), trees, depth)

    def _prepare_fold(
        self, examples: DataFrame, features: Sequence[str], fold: int
    ) -> tuple[TrainingSet, DataFrame]:
        validation_df = examples.where(col("fold") == fold)
        if validation_df.isEmpty():
            raise TrainingDataError(f"fold {fold} is empty")
        training_set = self._prepare(examples.where(col("fold") != fold), features)
        vector_df = training_set.vectorizer.transform(validation_df)
        label = col(self.target).alias("label")
        weight = lit(1.0).alias("weight")
        return training_set, vector_df.select("features", label, weight)

    def tune(
        self,
        examples: DataFrame,
        folds: int,
        features: Sequence[str] = ALL_FEATURES,
        *,
        sizes: Sequence[int],
        depths: Sequence[int],
    ) -> SearchResult[TreeModel]:
        """Tune the number of trees and their depth by cross-validating the loss over ``fold``.

        Categories and class weights are refitted on each fold's training rows. Only the largest
        ensemble is trained for each depth and fold, and these fits run concurrently.
        """
        spark, sizes, depths = (
            examples.sparkSession,
            sorted(set(sizes)),
            sorted(set(depths)),
        )
        _validate_ensemble_params(sizes[0], depths[0])
        prepared_folds = run_concurrently(
            spark,
            [
                partial(self._prepare_fold, examples, features, fold)
                for fold in range(folds)
            ],
        )
        losses = self._losses(prepared_folds, sizes, depths)
        trials = [
            Trial(
                {"trees": trees, "depth": depth},
                fmean(losses[depth, fold][index] for fold in range(folds)),
            )
            for depth in depths
            for index, trees in enumerate(sizes)
        ]
        model = self.fit(examples, **best_trial(trials).setting, features=features)
        return SearchResult(trials, self.loss_name, model)
