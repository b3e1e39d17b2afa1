"""Queries that evaluate logged model scores against actual flight outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdshort.functions.flights import parse_flight_date
from holdshort.operators import metrics
from holdshort.queries import sql
from holdshort.sources.datasets import read_dataset


def _read_scores_and_flights(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "model_scores"), read_dataset(
        spark, data_dir, "flights"
    )


def _read_classifier_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.build_classifier_pairs(*_read_scores_and_flights(spark, data_dir))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and exact ROC AUC per classifier."""
    return metrics.classification_metrics(
        _read_classifier_pairs(spark, data_dir), ["model"]
    )


# AUC via the rank-sum formula. Requires each pair's mid_rank within its group.
_RANK_SUM_AUC = """
    (avg(mid_rank) FILTER (delayed) - (count(*) FILTER (delayed) + 1) / 2)
    / nullif(count(*) FILTER (NOT delayed), 0)
"""
_MID_RANK = "(rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank"

CLASSIFICATION_METRICS_SQL = f"""
WITH {sql.CONFUSION_CTE},
ranked AS (
    SELECT *, {_MID_RANK} FROM pairs WHERE task = 'cls'
    WINDOW by_score AS (PARTITION BY model ORDER BY score)
),
areas AS (SELECT model, {_RANK_SUM_AUC} AS roc_auc FROM ranked GROUP BY model)
SELECT * FROM confusion JOIN areas USING (model)
"""


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's F1 and exact ROC AUC per flight day."""
    scores, flights = _read_scores_and_flights(spark, data_dir)
    dated_flights = flights.where(parse_flight_date().isNotNull())
    pairs = metrics.build_classifier_pairs(scores, dated_flights, keep=["flightdate"])
    return metrics.classification_metrics(pairs, ["model", "flightdate"]).select(
        "model",
        "flightdate",
        metrics.pair_count().alias("pair_count"),
        ((col("tp") + col("fn")) / metrics.pair_count()).alias("delayed_share"),
        "f1",
        "roc_auc",
    )


DAILY_MODEL_QUALITY_SQL = f"""
WITH {sql.PAIRS_CTE},
ranked AS (
    SELECT *, {_MID_RANK} FROM pairs WHERE task = 'cls' AND {sql.FLIGHT_DATE} IS NOT NULL
    WINDOW by_score AS (PARTITION BY model, flightdate ORDER BY score)
)
SELECT model, flightdate, count(*) AS pair_count, avg(delayed::INT) AS delayed_share,
    2 * count(*) FILTER (delayed AND predicted)
        / greatest(count(*) FILTER (delayed) + count(*) FILTER (predicted), 1) AS f1,
    {_RANK_SUM_AUC} AS roc_auc
FROM ranked GROUP BY model, flightdate
"""


def best_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier with the highest F1 on the delayed class."""
    metrics_df = metrics.confusion_metrics(
        _read_classifier_pairs(spark, data_dir), ["model"]
    )
    return metrics.select_best_by_f1(metrics_df)


BEST_CLASSIFIER_SQL = f"""
WITH {sql.CONFUSION_CTE}
SELECT model, f1, count(*) OVER () AS models_compared FROM confusion ORDER BY f1 DESC, model LIMIT 1
"""


def classifier_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's mean log loss."""
    return metrics.mean_log_loss(_read_classifier_pairs(spark, data_dir), ["model"])


CLASSIFIER_LOG_LOSS_SQL = f"""
WITH {sql.PAIRS_CTE}
SELECT model, count(*) AS pair_count,
    avg(-ln(least(greatest(if(delayed, score, 1 - score), 1e-15), 1))) AS log_loss
FROM pairs WHERE task = 'cls' GROUP BY model
"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's ROC and precision-recall curves, one point per distinct score."""
    return metrics.roc_curve(_read_classifier_pairs(spark, data_dir), ["model"])


ROC_CURVE_SQL = f"""
WITH {sql.PAIRS_CTE},
points AS (
    SELECT DISTINCT model, score AS threshold,
        count(*) FILTER (delayed) OVER from_top AS tp,
        count(*) FILTER (NOT delayed) OVER from_top AS fp
    FROM pairs WHERE task = 'cls'
    WINDOW from_top AS (PARTITION BY model ORDER BY score DESC)
)
SELECT *, tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS recall,
    fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS false_positive_rate,
    tp / (tp + fp) AS "precision"
FROM points
"""


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each classifier's ROC AUC from quantile sketches, without sorting the scores."""
    return metrics.approximate_roc_auc(
        _read_classifier_pairs(spark, data_dir), ["model"]
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each regressor's RMSE, MAE and R2."""
    pairs = metrics.build_regressor_pairs(*_read_scores_and_flights(spark, data_dir))
    return metrics.regression_metrics(pairs, ["model"])


REGRESSION_METRICS_SQL = f"""
WITH {sql.PAIRS_CTE}
SELECT model, count(*) AS pair_count, sqrt(avg((score - arrdelayminutes) ** 2)) AS rmse,
    avg(abs(score - arrdelayminutes)) AS mae,
    1 - avg((score - arrdelayminutes) ** 2) / nullif(var_pop(arrdelayminutes), 0) AS r2
FROM pairs WHERE task = 'reg' GROUP BY model
"""
