"""Batch scoring of flights with saved models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if

from holdshort.models.examples import DELAY_MINUTES_COLUMN, build_examples, scorable
from holdshort.models.linear import LinearClassifier, LinearRegressor
from holdshort.operators.metrics import regression_metrics
from holdshort.plans.training import CLASSIFIER, REGRESSOR


def load_latest_models(
    spark: SparkSession, models_path: str
) -> tuple[LinearClassifier, LinearRegressor]:
    """Load the classifier and regressor from their latest completed training runs."""
    classifier_run = CLASSIFIER.experiment(spark, models_path).latest_run()
    regressor_run = REGRESSOR.experiment(spark, models_path).latest_run()
    return (
        LinearClassifier.load(spark, classifier_run.model_path),
        LinearRegressor.load(spark, regressor_run.model_path),
    )


def score(
    flights: DataFrame,
    classifier: LinearClassifier,
    regressor: LinearRegressor,
    keep: Sequence[str],
) -> DataFrame:
    """Return ``probability``, ``prediction`` and ``predicted_minutes`` per scorable raw flight.

    ``keep`` lists the input columns to pass through to the output.
    """
    minutes_df = regressor.predict(scorable(flights))
    scored_df = classifier.predict(
        minutes_df.withColumnRenamed("prediction", "predicted_minutes")
    )
    return scored_df.select(*keep, "probability", "prediction", "predicted_minutes")


def evaluate_per_delivery(
    updates_df: DataFrame, regressor: LinearRegressor
) -> DataFrame:
    """Compute regression metrics and count rows with an unseen origin for each delivery."""
    scored_df = regressor.predict(build_examples(updates_df, keep=["delivered_on"]))
    metrics_df = regression_metrics(
        scored_df.withColumnsRenamed(
            {DELAY_MINUTES_COLUMN: "label", "prediction": "score"}
        ),
        ["delivered_on"],
        count_if(~col("known_origin")).alias("unseen_origin_rows"),
        avg("score").alias("mean_prediction"),
    )
    return metrics_df.withColumnRenamed("pair_count", "scored_rows").drop("r2")
