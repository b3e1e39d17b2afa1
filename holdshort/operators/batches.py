"""Split an export into batches by flight date, and a feed into batches by delivery date."""

from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    dense_rank,
    floor,
    lit,
    row_number,
    when,
    zeroifnull,
)
from pyspark.sql.window import Window

from holdshort.functions.flights import parse_flight_date
from holdshort.sources.small import collect_distinct_values

DAYS_PER_BATCH = 7


def _require_positive(days_per_batch: int) -> None:
    if days_per_batch < 1:
        raise ValueError(f"a batch needs at least one day, not {days_per_batch}")


def count_rows_per_day(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``row_count`` per ``date``, grouping rows without a valid date under null.

    Rows are pre-aggregated by the raw date string, so only distinct strings have to be parsed.
    """
    return (
        flights.groupBy(*by, "flightdate")
        .count()
        .groupBy(*by, parse_flight_date().alias("date"))
        .agg(F.sum("count").alias("row_count"))
    )


def plan_day_batches(
    flights: DataFrame, days_per_batch: int = DAYS_PER_BATCH
) -> DataFrame:
    """Return ``first_day``, ``last_day``, ``day_count`` and ``row_count`` per ``batch_id``.

    Batches only include dates that have flights, so they are not calendar weeks. Rows without a
    valid date belong to no batch and are counted under a null ``batch_id``.
    """
    _require_positive(days_per_batch)
    # The window stays small: one row per calendar day, regardless of the number of flights.
    has_date = col("date").isNotNull()
    day_index = row_number().over(Window.partitionBy(has_date).orderBy("date")) - 1
    return (
        count_rows_per_day(flights)
        .withColumn(
            "batch_id", when(has_date, floor(day_index / days_per_batch).cast("int"))
        )
        .groupBy("batch_id")
        .agg(
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
            count("date").alias("day_count"),
            F.sum("row_count").alias("row_count"),
        )
    )


def summarize_export(
    flights: DataFrame, days_per_batch: int = DAYS_PER_BATCH
) -> DataFrame:
    """Return a single-row summary of the export's row counts, date range and batch counts.

    ``total_batches`` counts full batches; ``batches_written`` includes a final partial batch.
    """
    _require_positive(days_per_batch)
    day_count = count("date")
    undated_count = when(col("date").isNull(), col("row_count"))
    return count_rows_per_day(flights).agg(
        lit(days_per_batch).alias("batch_size_days"),
        zeroifnull(F.sum("row_count")).alias("total_rows"),
        zeroifnull(F.sum(undated_count)).alias("undated_rows"),
        day_count.alias("total_days"),
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        floor(day_count / days_per_batch).alias("total_batches"),
        ceil(day_count / days_per_batch).alias("batches_written"),
    )


def plan_delivery_batches(
    feed: DataFrame, loaded_days: DataFrame | None = None
) -> DataFrame:
    """Return ``row_count``, ``batch_id`` and ``outcome`` per ``delivered_on`` and ``date``.

    Each delivery is one batch. The outcome is 'loaded' or 'undated'. If ``loaded_days`` (with a
    ``date`` column) is given, dates in it or in an earlier delivery are marked
    'day_loaded_before' instead.
    """
    days_df = count_rows_per_day(feed, by=["delivered_on"])
    outcome = when(col("date").isNull(), "undated")
    if loaded_days is not None:
        days_df = days_df.join(
            loaded_days.distinct().withColumn("held", lit(True)), "date", "left"
        )
        is_redelivery = col("delivered_on") > F.min("delivered_on").over(
            Window.partitionBy("date")
        )
        outcome = outcome.when(col("held") | is_redelivery, "day_loaded_before")
    # The windows stay small: one row per delivery and day, regardless of the number of flights.
    batch_id = dense_rank().over(Window.orderBy("delivered_on")) - 1
    plan_df = days_df.withColumns(
        {"batch_id": batch_id, "outcome": outcome.otherwise("loaded")}
    )
    return plan_df.drop("held")


def deliveries(feed: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    """Yield each ``delivered_on`` date in the feed with its rows, oldest first."""
    for delivery_date in collect_distinct_values(feed, "delivered_on"):
        yield delivery_date, feed.where(col("delivered_on") == delivery_date)
