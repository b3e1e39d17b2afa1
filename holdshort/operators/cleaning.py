"""Cleaning rules that turn raw flights into silver rows, and reports on the dropped rows."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, lit, when
from pyspark.sql.window import Window

from holdshort.errors import StrictLoadError
from holdshort.functions.flights import (
    parse_departure_hour,
    parse_flight_date,
    has_departure_hour,
    iso_weekday,
    route,
)
from holdshort.sources.schemas import CARRIER, FLIGHT_NUMBER

SILVER_COLUMNS = (
    "flightdate",
    FLIGHT_NUMBER,
    "arrdelayminutes",
    "depdelayminutes",
    "distance",
    "dep_hour",
    "day_of_week",
    "route",
    "year",
    "origin",
    CARRIER,
)

# Predicates a completed flight must satisfy, keyed by drop reason. All are simple comparisons,
# so they are pushed down to the Parquet scan.
COMPLETION_RULES = {
    "cancelled": "cancelled = 0",
    "no_deptime": "deptime != ''",
    "no_arrtime": "arrtime != ''",
    "no_dep_delay": "depdelayminutes IS NOT NULL",
    "no_arr_delay": "arrdelayminutes IS NOT NULL",
}

# Data quality metrics computed over the completed flights.
CLEANING_COUNTS = (
    "count_if(has_day AND has_hour) AS clean_rows",
    "count_if(NOT has_day) AS unreadable_dates",
    "count_if(has_day AND NOT has_hour) AS unreadable_hours",
)

MAX_DISPLAY_FINDINGS = 5


def is_completed() -> Column:
    """Check that the flight was not cancelled and has departure and arrival times and delays."""
    return expr(" AND ".join(COMPLETION_RULES.values()))


def is_readable() -> Column:
    """Check that the flight date and departure hour can be parsed."""
    return parse_flight_date().isNotNull() & has_departure_hour()


def with_derived_columns(parseable_df: DataFrame) -> DataFrame:
    """Add ``dep_hour``, ``day_of_week`` and ``route`` to flights that pass `is_readable`."""
    return parseable_df.withColumns(
        {
            "dep_hour": parse_departure_hour(),
            "day_of_week": iso_weekday(col("flightdate").try_cast("date")),
            "route": route(),
        }
    )


def _completed_with_flags(flights: DataFrame) -> DataFrame:
    flags = {
        "has_day": parse_flight_date().isNotNull(),
        "has_hour": has_departure_hour(),
    }
    return flights.where(is_completed()).withColumns(flags)


def compute_cleaning_counts(flights: DataFrame) -> DataFrame:
    """Return the `CLEANING_COUNTS` metrics as a single row."""
    return _completed_with_flags(flights).selectExpr(*CLEANING_COUNTS)


def clean(flights: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Return completed, parseable flights with their derived columns. Duplicates are kept.

    ``observation`` collects the `compute_cleaning_counts` metrics during the first action on the
    result.
    """
    completed_df = _completed_with_flags(flights)
    if observation is not None:
        completed_df = completed_df.observe(observation, *map(expr, CLEANING_COUNTS))
    return with_derived_columns(
        completed_df.where("has_day AND has_hour").drop("has_day", "has_hour")
    )


def to_silver(flights: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Clean the flights and select the silver columns, so the scan can prune unused columns."""
    return clean(flights, observation).select(*SILVER_COLUMNS)


def count_rows_per_delivery(feed: DataFrame) -> DataFrame:
    """Count delivered and clean rows per ``delivered_on``."""
    return feed.groupBy("delivered_on").agg(
        count("*").alias("delivered_rows"),
        count_if(is_completed() & is_readable()).alias("clean_rows"),
    )


def summarize_drop_reasons(flights: DataFrame, by: str = CARRIER) -> DataFrame:
    """Return the count and share of rows kept, or dropped by each rule, per value of ``by``.

    A dropped row is attributed to the first rule it fails.
    """
    rules = {
        "bad_date": parse_flight_date().isNotNull(),
        **{reason: expr(rule) for reason, rule in COMPLETION_RULES.items()},
        "bad_deptime": has_departure_hour(),
    }
    drop_reasons = [
        when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items()
    ]
    return (
        flights.groupBy(by, coalesce(*drop_reasons, lit("kept")).alias("outcome"))
        .agg(count("*").alias("row_count"))
        .withColumn(
            "share", col("row_count") / F.sum("row_count").over(Window.partitionBy(by))
        )
    )


def find_unparseable_values(flights: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the dates and departure times that fail a strict load, with their row counts.

    Null dates are not reported, and a time is reported only if the flight would otherwise reach
    silver. ``extra_aggs`` are additional aggregates over the rows with each invalid value.
    """
    has_date = parse_flight_date().isNotNull()
    bad_date = col("flightdate").isNotNull() & ~has_date
    bad_time = is_completed() & ~has_departure_hour() & has_date
    return (
        flights.where(bad_date | bad_time)
        .groupBy(
            when(has_date, "deptime").otherwise("flightdate").alias("column_name"),
            when(has_date, col("deptime"))
            .otherwise(col("flightdate"))
            .alias("bad_value"),
        )
        .agg(count("*").alias("row_count"), *extra_aggs)
    )


def validate_parseable(flights: DataFrame) -> None:
    """Raise `StrictLoadError` if there are unparseable values, listing the most frequent ones."""
    findings = (
        find_unparseable_values(flights)
        .orderBy(desc("row_count"))
        .take(MAX_DISPLAY_FINDINGS)
    )
    if findings:
        messages = (
            f"{row.column_name} {row.bad_value!r} in {row.row_count} rows"
            for row in findings
        )
        raise StrictLoadError(f"unreadable values, among them: {', '.join(messages)}")
