"""Streaming jobs. They reuse the batch operators, so both modes produce the same tables.

No job sets a watermark, because late-arriving flights must always be counted. Only the delay
mart is stateful, and it keeps one row per group regardless of input volume.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES
from holdshort.models.examples import scorable
from holdshort.models.linear import LinearClassifier
from holdshort.operators.cleaning import SILVER_COLUMNS, clean
from holdshort.operators.marts import BY_ROUTE, select_features, compute_mean_delays
from holdshort.operators.merge import MERGE_KEY, Reach, keep_earliest_delivery
from holdshort.operators.metrics import (
    build_classifier_pairs,
    combine_confusion_metrics,
    confusion_metrics,
)
from holdshort.plans.bronze import append_csv
from holdshort.plans.gold import update_gold
from holdshort.plans.lakehouse import Storage
from holdshort.plans.silver import insert_unmatched
from holdshort.sources.schemas import RECORD_ID
from holdshort.sources.table import LoadStep, Table
from holdshort.streaming.sinks import TableSink
from holdshort.streaming.sources import micro_batch_to_export

SOURCE_FILE = "source_file"


def ingest_files(files: DataFrame, bronze: TableSink, rejects: Table) -> StreamingQuery:
    """Append valid lines from incoming CSV files to bronze and invalid lines to ``rejects``.

    If a file's schema does not match bronze, the stream fails before writing any of its data.
    """

    def write_batch(batch_df: DataFrame, step: LoadStep) -> None:
        append_csv(micro_batch_to_export(batch_df), bronze.table, rejects, step)

    return bronze.start(files, write_batch)


def maintain_lakehouse(
    files: DataFrame,
    storage: Storage,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
    interval: str | None = None,
) -> StreamingQuery:
    """Process incoming CSV files exactly once through bronze or quarantine, silver and the marts.

    Each table tracks its progress against its upstream, so the job can stop safely between any
    two stages. Bronze records each row's `SOURCE_FILE`. Duplicate flights within a micro-batch
    resolve to the first file by name, as if the files had been processed sequentially.
    """
    spark = files.sparkSession
    marts = list(storage.marts(threshold_minutes).values())
    bronze = Table(spark, storage.bronze)
    silver = Table(spark, storage.silver)
    rejects = Table(spark, storage.quarantine)

    def write_batch(batch_df: DataFrame, step: LoadStep) -> None:
        append_csv(micro_batch_to_export(batch_df), bronze, rejects, step, SOURCE_FILE)
        changes = bronze.news_for(silver)
        flights_df = clean(bronze.read(changes.version)).select(
            SOURCE_FILE, *SILVER_COLUMNS
        )
        deduplicated_df = keep_earliest_delivery(flights_df, delivery=SOURCE_FILE).drop(
            SOURCE_FILE
        )
        insert_unmatched(deduplicated_df, silver, step=changes.step)
        update_gold(spark, storage.silver, marts)

    return TableSink(bronze, "lakehouse", interval).start(files, write_batch)


def merge_deliveries(
    feed: DataFrame, silver: TableSink, key: Sequence[str] = MERGE_KEY
) -> StreamingQuery:
    """Merge complete deliveries, arriving oldest first, into silver, keeping the earliest per key.

    Keys are deduplicated against the target table, so the stream itself is stateless. Deliveries
    in the same micro-batch share one merge. A delivery must not span micro-batches: publish its
    files atomically and read them without a batch size limit.
    """

    def write_batch(batch_df: DataFrame, step: LoadStep) -> None:
        deduplicated_df = keep_earliest_delivery(batch_df, key).drop("delivered_on")
        insert_unmatched(deduplicated_df, silver.table, key=key, step=step)

    return silver.start(
        clean(feed).select("delivered_on", *SILVER_COLUMNS), write_batch
    )


def maintain_delay_mart(
    flights: DataFrame, mart: TableSink, group_by: Sequence[str] = BY_ROUTE
) -> StreamingQuery:
    """Maintain a mart of ``flight_count`` and mean delays per group."""
    return mart.mirror(
        compute_mean_delays(clean(flights), group_by, count("*").alias("flight_count"))
    )


def append_features(
    flights: DataFrame,
    mart: TableSink,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> StreamingQuery:
    """Append a labelled feature row for every clean flight."""
    return mart.append(select_features(clean(flights), threshold_minutes))


def append_scores(
    flights: DataFrame,
    classifier: LinearClassifier,
    scores: TableSink,
    keep: Sequence[str],
) -> StreamingQuery:
    """Append a prediction for every scorable flight, passing through the columns in ``keep``."""
    scored_df = classifier.predict(scorable(flights))
    return scores.append(
        scored_df.select(*keep, "probability", "prediction", "known_origin")
    )


def maintain_classifier_metrics(
    scores: DataFrame, flights: DataFrame, metrics: TableSink
) -> StreamingQuery:
    """Maintain confusion matrix counts and ratios per classifier; ``flights`` must be static.

    Each micro-batch's counts are added to the stored totals. A streaming aggregation would
    disable adaptive query execution, which the join needs to handle skew from frequently scored
    flights. For a small micro-batch, only the flights it references are shuffled.
    """
    table = metrics.table

    def write_batch(batch_df: DataFrame, step: LoadStep) -> None:
        pruned_flights_df = Reach.of(batch_df, [RECORD_ID]).narrow(flights)
        metrics_df = confusion_metrics(
            build_classifier_pairs(batch_df, pruned_flights_df), ["model"]
        )
        if table.exists():
            metrics_df = combine_confusion_metrics(
                metrics_df.unionByName(table.read()), ["model"]
            )
        table.overwrite(metrics_df, step)

    return metrics.start(scores, write_batch)
