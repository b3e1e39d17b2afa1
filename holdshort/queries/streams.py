"""Queries that run the streaming jobs until all of a dataset's files are processed."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.models.linear import LinearClassifier
from holdshort.operators.metrics import CONFUSION_COUNTS
from holdshort.plans.training import CLASSIFIER
from holdshort.queries import sql
from holdshort.sources.datasets import read_dataset
from holdshort.sources.schemas import RECORD_ID
from holdshort.sources.scratch import new_scratch_table
from holdshort.streaming import jobs
from holdshort.streaming.sinks import TableSink
from holdshort.streaming.sources import read_dataset_stream


def stream_route_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream flight counts and average delays by route and hour into a mart and return it."""
    sink = TableSink(new_scratch_table(spark, "route-mart"))
    updates_stream = read_dataset_stream(spark, data_dir, "flight_updates")
    jobs.maintain_delay_mart(updates_stream, sink).awaitTermination()
    return sink.table.read()


STREAM_ROUTE_MART_SQL = f"""
WITH {sql.CLEAN_UPDATES_CTE}
SELECT route, dep_hour, count(*) AS flight_count, {sql.MEAN_DELAYS} FROM updates GROUP BY ALL
"""


def stream_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream labelled feature rows into the training table and return them."""
    sink = TableSink(new_scratch_table(spark, "feature-mart"))
    jobs.append_features(
        read_dataset_stream(spark, data_dir, "flight_updates"), sink
    ).awaitTermination()
    return sink.table.read()


STREAM_FEATURE_MART_SQL = (
    f"WITH {sql.CLEAN_UPDATES_CTE} SELECT {sql.FEATURE_COLUMNS} FROM updates"
)


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved classifier's predictions into a scores table and return them."""
    sink = TableSink(new_scratch_table(spark, "scores"))
    model = LinearClassifier.named(
        read_dataset(spark, data_dir, "model_weights"), CLASSIFIER.name
    )
    flights_stream = read_dataset_stream(spark, data_dir, "flights")
    jobs.append_scores(flights_stream, model, sink, keep=[RECORD_ID]).awaitTermination()
    return sink.table.read()


STREAM_SCORE_FLIGHTS_SQL = f"""
WITH {sql.MARGINS_CTE}
SELECT record_id, 1 / (1 + exp(-log_odds)) AS probability, (log_odds > 0)::INT AS prediction,
    known_origin
FROM margins
"""


def stream_classifier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each classifier's confusion matrix, accuracy and F1 from a stream of its scores."""
    sink = TableSink(new_scratch_table(spark, "classifier-metrics"))
    scores_stream = read_dataset_stream(spark, data_dir, "model_scores")
    flights_df = read_dataset(spark, data_dir, "flights")
    jobs.maintain_classifier_metrics(scores_stream, flights_df, sink).awaitTermination()
    return sink.table.read().select("model", *CONFUSION_COUNTS, "accuracy", "f1")


STREAM_CLASSIFIER_COUNTS_SQL = f"""
WITH {sql.CONFUSION_CTE}
SELECT model, tp, fp, fn, tn, accuracy, f1 FROM confusion
"""
