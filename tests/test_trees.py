import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, lit, when

from holdshort.errors import TrainingDataError
from holdshort.models.boosting import BoostedClassifier
from holdshort.models.examples import LABEL_COLUMN, DELAY_MINUTES_COLUMN, build_examples
from holdshort.models.forests import ForestClassifier, ForestRegressor
from holdshort.queries import models as queries
from holdshort.sources.datasets import dataset_path, read_dataset
from tests.support import get_final_plan, pairwise_auc, collect_sorted_rows

FEATURES = ("dep_hour", "distance", "origin")
LEARNERS = [ForestClassifier(), ForestRegressor(), BoostedClassifier()]


@pytest.fixture
def examples(spark):
    """Return synthetic flights, delayed if and only if they depart from BBB in the evening."""
    features_df = spark.range(4_000).selectExpr(
        "id",
        "int(id % 2) AS fold",
        "int(pmod(hash(id, 1), 24)) AS dep_hour",
        "double(pmod(hash(id, 2), 900)) AS distance",
        "array('AAA', 'BBB', 'it''s')[pmod(hash(id, 3), 3)] AS origin",
    )
    is_delayed = ((col("dep_hour") >= 16) & (col("origin") == "BBB")).cast("int")
    return features_df.withColumns(
        {LABEL_COLUMN: is_delayed, DELAY_MINUTES_COLUMN: is_delayed * 60.0}
    )


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
def test_trees_learn_feature_interaction(examples, learner):
    model = learner.fit(
        examples.where("fold = 0"), trees=10, depth=5, features=FEATURES
    )
    scored_pdf = model.predict(examples.where("fold = 1")).toPandas()
    assert len(scored_pdf) == 2_000
    assert np.isclose(scored_pdf["prediction"], scored_pdf[model.target]).mean() > 0.97
    unseen_origin_df = model.predict(examples.withColumn("origin", lit("NEW")))
    assert unseen_origin_df.where("prediction IS NOT NULL").count() == 4_000


def test_forest_predicts_after_session_uses_observation(examples):
    examples.observe(Observation(), count("*")).count()
    model = ForestClassifier().fit(examples, trees=2, depth=2, features=FEATURES)
    assert len(model.predict(examples).collect()) == 4_000


def test_seeded_forest_is_deterministic_regardless_of_partitioning(examples):
    def fit_and_predict(train_df, seed):
        model = ForestClassifier(seed).fit(
            train_df, trees=5, depth=3, features=FEATURES
        )
        return collect_sorted_rows(model.predict(examples), "id", "probability")

    assert (
        fit_and_predict(examples, 42)
        == fit_and_predict(examples.repartition(3), 42)
        != fit_and_predict(examples, 1)
    )


def test_heavily_duplicated_row_is_weighted_in_every_tree(examples):
    duplicate_values = {
        "dep_hour": 20,
        "distance": 9.0,
        "origin": "BBB",
        LABEL_COLUMN: 0,
        DELAY_MINUTES_COLUMN: 0.0,
    }
    duplicates_df = examples.withColumns(
        {name: lit(value) for name, value in duplicate_values.items()}
    )
    model = ForestRegressor().fit(
        examples.union(duplicates_df), trees=20, depth=5, features=FEATURES
    )
    assert model.predict(duplicates_df).first().prediction < 1


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
def test_one_hot_encoding_includes_rare_origins(spark, learner):
    flights_df = spark.range(6_000).selectExpr(
        "id",
        "concat('O', id % 300) AS origin",
        f"int(id % 300 = 7) AS {LABEL_COLUMN}",
        f"double(id % 300 = 7) AS {DELAY_MINUTES_COLUMN}",
    )
    num_trees = 200 if isinstance(learner, ForestClassifier) else 3
    model = learner.fit(flights_df, num_trees, depth=2, features=["origin"])
    assert model.trees.numFeatures == len(model.vectorizer.categories["origin"]) == 300
    scored_df = model.predict(flights_df)
    score_column = "probability" if learner.target == LABEL_COLUMN else "prediction"
    (_, on_time_mean), (_, delayed_mean) = collect_sorted_rows(
        scored_df.groupBy(LABEL_COLUMN).avg(score_column)
    )
    assert delayed_mean > on_time_mean + 0.02
    assert "Exchange" not in get_final_plan(
        scored_df
    ) and "Python" not in get_final_plan(scored_df)


def test_grid_search_loss_matches_independent_fits(examples):
    learner = BoostedClassifier()
    search_result = learner.tune(examples, 2, FEATURES, sizes=(2, 4), depths=(1, 2))
    assert search_result.best.setting == {"trees": 4, "depth": 2}
    losses = []
    for fold in (0, 1):
        model = learner.fit(examples.where(col("fold") != fold), 2, 1, FEATURES)
        scored_pdf = model.predict(examples.where(col("fold") == fold)).toPandas()
        losses.append(
            -np.log(
                1 - abs(scored_pdf[LABEL_COLUMN] - scored_pdf["probability"])
            ).mean()
        )
    assert search_result.trials[0] == (
        {"trees": 2, "depth": 1},
        pytest.approx(np.mean(losses)),
    )


@pytest.mark.parametrize("condition", ["false", f"{LABEL_COLUMN} = 0"])
def test_forest_classifier_requires_both_classes(examples, condition):
    with pytest.raises(TrainingDataError):
        ForestClassifier().fit(examples.where(condition), 2, 2, FEATURES)


@pytest.mark.parametrize(
    "learner", LEARNERS, ids=lambda learner: type(learner).__name__
)
def test_tune_raises_on_empty_fold(examples, learner):
    with pytest.raises(TrainingDataError, match="fold 2 is empty"):
        learner.tune(examples, 3, FEATURES, sizes=(2,), depths=(2,))


def test_holdout_labels_do_not_leak_into_scores(spark, odd_dir, tmp_path):
    modified_delay = when(
        col("record_id") % 5 == 0, 1200 - col(DELAY_MINUTES_COLUMN)
    ).otherwise(col(DELAY_MINUTES_COLUMN))
    flights_df = read_dataset(spark, odd_dir, "flights").withColumn(
        DELAY_MINUTES_COLUMN, modified_delay
    )
    flights_df.write.parquet(dataset_path(str(tmp_path), "flights"))
    scores_before, scores_after = (
        collect_sorted_rows(
            queries.forest_classifier(spark, input_dir), "record_id", "probability"
        )
        for input_dir in (odd_dir, str(tmp_path))
    )
    assert (
        scores_before == scores_after
        and len(scores_after) == build_examples(flights_df).count()
    )


def _get_train_test_scores(spark, data_dir, query):
    examples_df = build_examples(
        read_dataset(spark, data_dir, "flights"), ["record_id"]
    )
    scored_pdf = (
        query(spark, data_dir)
        .drop(LABEL_COLUMN, DELAY_MINUTES_COLUMN)
        .join(examples_df, "record_id")
        .toPandas()
    )
    assert len(scored_pdf) == examples_df.count()
    return (
        scored_pdf[scored_pdf["split"] == "train"],
        scored_pdf[scored_pdf["split"] == "test"],
    )


def _auc_gain_over_hour_baseline(test_pdf, score_column):
    return pairwise_auc(test_pdf[LABEL_COLUMN], test_pdf[score_column]) - pairwise_auc(
        test_pdf[LABEL_COLUMN], test_pdf["dep_hour"]
    )


def test_forest_classifier_is_balanced_and_beats_hour_baseline(spark, data_dir):
    train_pdf, test_pdf = _get_train_test_scores(
        spark, data_dir, queries.forest_classifier
    )
    assert 0.4 < train_pdf["probability"].mean() < 0.6
    assert _auc_gain_over_hour_baseline(test_pdf, "probability") > 0


def test_boosted_classifier_is_calibrated_and_beats_hour_baseline(spark, data_dir):
    train_pdf, test_pdf = _get_train_test_scores(
        spark, data_dir, queries.boosted_classifier
    )
    assert train_pdf["probability"].mean() == pytest.approx(
        train_pdf[LABEL_COLUMN].mean(), abs=0.01
    )
    assert _auc_gain_over_hour_baseline(test_pdf, "probability") > 0


def test_forest_regressor_is_unbiased_and_ranks_delays(spark, data_dir):
    train_pdf, test_pdf = _get_train_test_scores(
        spark, data_dir, queries.forest_regressor
    )
    assert train_pdf["prediction"].mean() == pytest.approx(
        train_pdf[DELAY_MINUTES_COLUMN].mean(), rel=0.03
    )
    assert _auc_gain_over_hour_baseline(test_pdf, "prediction") > -0.01
