from random import Random

import pytest

from holdshort.operators import metrics
from holdshort.queries import evaluation
from holdshort.sources.small import create_local_df
from tests.support import (
    SMALL_SCALE_SKEW_CONFIG,
    get_final_plan,
    pairwise_auc,
    collect_sorted_rows,
    run_sql,
    settings,
)

SCHEMA = "model STRING, label INT, score DOUBLE"


@pytest.fixture(scope="module")
def scored():
    """Return synthetic labels and spread, clustered, tied, skewed or constant scores per model."""
    rng = Random(3)
    labels = [int(rng.random() < 0.3) for _ in range(6_000)]
    noisy_scores = [(rng.random() + 0.3 * label) / 1.3 for label in labels]
    return {
        "spread": (labels, noisy_scores),
        "crowded": (labels, [0.5 + score * 1e-11 for score in noisy_scores]),
        "tied": (labels, [round(score, 1) for score in noisy_scores]),
        "hot": (labels, [max(score, 0.4) for score in noisy_scores]),
        "constant": (labels, [0.2] * len(labels)),
    }


@pytest.fixture(scope="module")
def pairs(spark, scored):
    rows = [
        (model, *pair) for model, columns in scored.items() for pair in zip(*columns)
    ]
    return create_local_df(spark, rows, SCHEMA)


@pytest.mark.parametrize(
    ("measure", "tolerance"),
    [(metrics.classification_metrics, 1e-12), (metrics.approximate_roc_auc, 0.0014)],
)
def test_auc_matches_pairwise_reference(pairs, scored, measure, tolerance):
    actual = dict(collect_sorted_rows(measure(pairs, ["model"]), "model", "roc_auc"))
    expected = {model: pairwise_auc(*columns) for model, columns in scored.items()}
    assert actual == pytest.approx(expected, abs=tolerance)


@pytest.mark.parametrize(
    "measure", [metrics.classification_metrics, metrics.approximate_roc_auc]
)
def test_auc_is_null_for_single_class(spark, measure):
    pairs_df = create_local_df(spark, [("a", 1, 0.9), ("a", 1, 0.1)], SCHEMA)
    assert measure(pairs_df, ["model"]).first().roc_auc is None


def test_score_at_threshold_is_negative_and_undefined_ratios_are_zero(spark):
    actual = metrics.confusion_metrics(
        create_local_df(spark, [("a", 0, 0.5)], SCHEMA)
    ).first()
    assert actual.asDict() == dict(
        tp=0, fp=0, fn=0, tn=1, accuracy=1, precision=0, recall=0, f1=0
    )


def test_log_loss_is_finite_for_confident_wrong_prediction(spark):
    actual = metrics.mean_log_loss(
        create_local_df(spark, [("a", 0, 1.0)], SCHEMA)
    ).first()
    assert actual.log_loss == pytest.approx(34.538776)


def test_select_best_by_f1_breaks_ties_by_name_and_handles_empty_input(spark):
    scores_df = create_local_df(
        spark, [("b", 0.5), ("a", 0.5), ("A", 0.4)], "model STRING, f1 DOUBLE"
    )
    assert collect_sorted_rows(metrics.select_best_by_f1(scores_df)) == [("a", 0.5, 3)]
    assert (
        collect_sorted_rows(metrics.select_best_by_f1(scores_df.where("f1 > 1"))) == []
    )


def test_classifier_pairs_use_skew_join_for_hot_key(spark):
    flights_df = spark.range(30_000).selectExpr(
        "id AS record_id", "20D AS arrdelayminutes"
    )
    scores_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS record_id",
        "'a' AS model",
        "'cls' AS task",
        "sin(id) AS score",
    )
    with settings(spark, SMALL_SCALE_SKEW_CONFIG):
        losses_df = metrics.mean_log_loss(
            metrics.build_classifier_pairs(scores_df, flights_df), ["model"]
        )
        assert "skew=true" in get_final_plan(losses_df)


def test_approx_auc_of_logged_models_is_within_tolerance(spark, data_dir):
    _, exact_rows = run_sql(evaluation.CLASSIFICATION_METRICS_SQL, data_dir)
    assert collect_sorted_rows(evaluation.approx_roc_auc(spark, data_dir)) == [
        (model, tp + fn, fp + tn, pytest.approx(auc, abs=0.0014))
        for model, tp, fp, fn, tn, *_, auc in sorted(exact_rows)
    ]
