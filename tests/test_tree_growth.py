from unittest.mock import patch
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from holdshort.models import levels
from holdshort.models.bins import compute_split_thresholds
from holdshort.models.boosting import BoostedClassifier
from holdshort.models.examples import LABEL_COLUMN, DELAY_MINUTES_COLUMN
from holdshort.models.forests import ForestClassifier, ForestRegressor, bootstrap
from holdshort.sources.files import Folder
from holdshort.sources.scratch import STATES_PER_CHECKPOINT, evolving
from tests.support import collect_sorted_rows

FEATURES = ("dep_hour", "distance", "origin")


def _generate_flights(spark, num_rows, num_origins):
    """Generate synthetic flights whose delay is noise plus departure hour and origin effects."""
    features_df = spark.range(num_rows, numPartitions=2).selectExpr(
        "id",
        "pmod(hash(id, 0), 2) AS fold",
        "pmod(hash(id, 1), 24) AS dep_hour",
        "100D * pmod(hash(id, 2), 20) AS distance",
        f"concat('O', id % {num_origins}) AS origin",
    )
    delay_minutes = expr(
        "double(pmod(hash(id, 3), 60) + dep_hour + pmod(hash(origin), 40))"
    )
    return features_df.withColumns(
        {
            DELAY_MINUTES_COLUMN: delay_minutes,
            LABEL_COLUMN: (delay_minutes > 70).cast("int"),
        }
    )


def test_training_rows_stay_compact_with_high_cardinality_origin(spark):
    training_data = ForestRegressor()._prepare(
        _generate_flights(spark, 6_000, 2_000), FEATURES
    )
    blocks = training_data.blocks().collect()
    assert training_data.bins.feature_count == 2_002
    assert sum(row_counts.sum() for *_, row_counts in blocks) == 6_000
    assert sum(array.nbytes for block in blocks for array in block) <= 6_000 * 22


def test_split_thresholds_use_midpoints_or_quantiles(spark):
    df = spark.range(400).selectExpr(
        "id AS many", "least(id, 2) AS few", "7 AS constant"
    )
    expected = {"many": [99.5, 199.5, 299.5], "few": [0.5, 1.5], "constant": []}
    assert compute_split_thresholds(df, df.columns, max_bins=4) == expected


def test_shuffle_and_driver_aggregation_produce_same_forest(spark):
    flights_df = _generate_flights(spark, 20_000, 9)
    training_data = ForestRegressor()._prepare(flights_df, FEATURES)

    def fit_and_predict():
        return collect_sorted_rows(
            ForestRegressor()._grow(training_data, 4, 3).predict(flights_df),
            "id",
            "prediction",
        )

    with patch.object(levels, "MAX_FETCHED_SUMS", 0):
        shuffle_predictions = fit_and_predict()
    assert training_data.block_count(4) > 1 and shuffle_predictions == fit_and_predict()


def test_deep_tree_fits_training_data_exactly(spark):
    delay_minutes = expr("dep_hour * 20 + distance / 100")
    flights_df = _generate_flights(spark, 20_000, 1).withColumn(
        DELAY_MINUTES_COLUMN, delay_minutes
    )
    model = ForestRegressor().fit(flights_df, trees=1, depth=10, features=FEATURES)
    assert model.trees.totalNumNodes == 2 * 24 * 20 - 1
    assert (
        model.predict(flights_df)
        .where(f"prediction != {DELAY_MINUTES_COLUMN}")
        .isEmpty()
    )


def test_bootstrap_weights_deduplicated_rows_by_count(spark):
    flights_df = _generate_flights(spark, 500, 500).crossJoin(
        spark.range(300).toDF("copy")
    )
    training_data = ForestClassifier()._prepare(flights_df, FEATURES)
    ((_, _, sample_counts),) = bootstrap(
        training_data.blocks(), trees=100, seed=42
    ).collect()
    assert np.shape(sample_counts) == (100, 500)
    assert np.mean(sample_counts) == pytest.approx(300, rel=0.002)
    assert np.var(sample_counts) == pytest.approx(300, rel=0.03)


def test_forest_classifier_samples_sqrt_features_per_node(spark):
    flights_df = _generate_flights(spark, 4_000, 98).withColumn(
        LABEL_COLUMN, (col("dep_hour") >= 20).cast("int")
    )
    model = ForestClassifier().fit(flights_df, trees=400, depth=1, features=FEATURES)
    assert 25 <= model.trees.toDebugString.count("If (feature 0 <= 19.5)") <= 55


def test_boosting_matches_mllib_without_calling_mllib_fit(spark):
    flights_df = _generate_flights(spark, 8_000, 9)
    with patch.object(GBTClassifier, "fit", side_effect=AssertionError):
        model = BoostedClassifier().fit(
            flights_df, trees=12, depth=3, features=FEATURES
        )
    scored_df = model.score_vectors(model.vectorizer.transform(flights_df), "found")
    mllib_model = GBTClassifier(
        labelCol=LABEL_COLUMN, maxIter=12, maxDepth=3, stepSize=0.1
    ).fit(scored_df)
    abs_diff = F.abs(vector_to_array("probability")[1] - col("found"))
    assert mllib_model.transform(scored_df).agg(F.max(abs_diff)).first()[0] < 1e-7


def test_iterative_state_is_checkpointed_and_cleaned_up(spark):
    state_rdd = spark.sparkContext.parallelize([0], 1)
    with evolving(spark) as persist_state:
        for step in range(STATES_PER_CHECKPOINT):
            state_rdd = persist_state(state_rdd.map(lambda value: value + 1))
            assert state_rdd.collect() == [step + 1]
        checkpoint_dir, checkpoint_name = state_rdd.getCheckpointFile().rsplit("/", 1)
        assert Folder(spark, checkpoint_dir).has(checkpoint_name)
    assert (
        not Folder(spark, checkpoint_dir).has(checkpoint_name)
        and not state_rdd.is_cached
    )


def test_boosting_grid_search_shares_data_passes_across_fits(spark):
    def count_jobs(num_trees):
        sc, job_group_id = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group_id)
        try:
            flights_df = _generate_flights(spark, 2_000, 9)
            BoostedClassifier().tune(
                flights_df, 2, FEATURES, sizes=(num_trees,), depths=(2, 3)
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group_id))

    # Eight extra trees add 8 * 3 data passes to the refit. They add the same number to the grid
    # search if its fits share passes, and 8 * (2 + 3) * 2 otherwise.
    assert count_jobs(9) - count_jobs(1) == pytest.approx(2 * 8 * 3, abs=4)
