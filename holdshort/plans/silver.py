"""Silver layer: completed flights with hour, weekday and route, loaded by an insert-only merge."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, desc
from pyspark.sql.types import DateType, IntegralType, StringType

from holdshort.operators.cleaning import (
    compute_cleaning_counts,
    count_rows_per_delivery,
    to_silver,
)
from holdshort.operators.merge import MERGE_KEY, Reach
from holdshort.sources.scratch import cached
from holdshort.sources.small import fetch_summary, create_local_df
from holdshort.sources.table import LoadStep, Table, Version

log = logging.getLogger(__name__)

PARTITION_BY = ("flightdate",)


@dataclass(frozen=True)
class MergeReport:
    """Row counts for one merge, including completed flights with an unparseable date or hour."""

    inserted_rows: int = 0
    clean_rows: int = 0
    unreadable_dates: int = 0
    unreadable_hours: int = 0


def _prune_partitions(merge_scope: Reach, version: Version) -> Version:
    """Prune manifest partitions, only for types that Python and Spark format identically."""
    for col_name, values in merge_scope.values.items():
        if isinstance(
            version.schema[col_name].dataType, (StringType, IntegralType, DateType)
        ):
            version = version.where(col_name, set(map(str, values)).__contains__)
    return version


def _insert(
    df: DataFrame, silver: Table, base_version: Version, step: LoadStep | None
) -> int:
    # Rebalancing writes a small partition as one file and splits a large one across many tasks.
    observation = Observation()
    df = df.hint("rebalance", *base_version.partition_by).observe(
        observation, count("*").alias("rows")
    )
    silver.publish(base_version.changed(add=silver.stage(df, base_version), step=step))
    return observation.get["rows"]


def insert_unmatched(
    source_df: DataFrame,
    silver: Table,
    *,
    key: Sequence[str] = MERGE_KEY,
    partition_by: Sequence[str] = PARTITION_BY,
    step: LoadStep | None = None,
) -> int:
    """Insert the rows whose merge key is not in the silver table and return the inserted count.

    The table is created if missing. Existing rows are never updated, and unmatched source rows are
    not deduplicated. A failed merge raises and leaves the table unchanged. Rows with a null key
    column never match, so rerunning a completed merge is only idempotent with the same ``step``.
    """
    base_version = silver.base_for(source_df, partition_by)
    if base_version.includes(step):
        return 0
    if not base_version.segments:
        return _insert(source_df, silver, base_version, step)
    with cached(source_df):
        merge_scope = Reach.of(source_df, key, base_version.partition_by)
        target_df = silver.read(_prune_partitions(merge_scope, base_version))
        return _insert(merge_scope.unmatched(target_df), silver, base_version, step)


def merge(
    flights: DataFrame,
    silver: Table,
    *,
    key: Sequence[str] = MERGE_KEY,
    partition_by: Sequence[str] = PARTITION_BY,
    step: LoadStep | None = None,
) -> MergeReport:
    """Clean raw flights and merge them into silver with `insert_unmatched`."""
    if silver.has_taken(step):
        return MergeReport()
    observation = Observation()
    clean_df = to_silver(flights, observation)
    inserted_rows = insert_unmatched(
        clean_df, silver, key=key, partition_by=partition_by, step=step
    )
    # Adaptive query execution discards an empty stage along with its observed metrics.
    counts = (
        observation.get
        if inserted_rows
        else compute_cleaning_counts(flights).first().asDict()
    )
    report = MergeReport(inserted_rows, **counts)
    log.info("%s: %s", silver.path, report)
    return report


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    key: Sequence[str] = MERGE_KEY,
    partition_by: Sequence[str] = PARTITION_BY,
) -> MergeReport:
    """Merge all bronze data, stored as a table or plain Parquet, into the silver table."""
    bronze = Table(spark, bronze_path)
    flights = bronze.read() if bronze.exists() else spark.read.parquet(bronze_path)
    return merge(flights, Table(spark, silver_path), key=key, partition_by=partition_by)


def update_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    *,
    key: Sequence[str] = MERGE_KEY,
    partition_by: Sequence[str] = PARTITION_BY,
) -> MergeReport:
    """Incrementally merge the rows appended to bronze since the last update.

    The cost scales with the size of the new data, and rows with a null key column are not
    reprocessed. This requires bronze to be append-only and never rewritten.
    """
    bronze = Table(spark, bronze_path)
    silver = Table(spark, silver_path)
    increment, _, step = bronze.news_for(silver)
    return merge(
        bronze.read(increment), silver, key=key, partition_by=partition_by, step=step
    )


def merge_deliveries(
    updates_df: DataFrame, silver: Table, key: Sequence[str] = MERGE_KEY
) -> DataFrame:
    """Merge updates one delivery at a time, oldest first, and return row counts for each.

    A previously merged delivery inserts nothing, and is rejected if its row count has
    changed since.
    """
    table_rows = silver.read().count() if silver.exists() else 0
    results = []
    counts = fetch_summary(
        count_rows_per_delivery(updates_df).dropna(), "deliveries"
    ).sort_by("delivered_on")
    for day, delivered_rows, clean_rows in zip(*counts.to_pydict().values()):
        flights = updates_df.where(col("delivered_on") == day)
        step = LoadStep(f"delivery {day}", extent=f"{delivered_rows} rows")
        inserted_rows = merge(flights, silver, key=key, step=step).inserted_rows
        table_rows += inserted_rows
        results.append(
            (
                day,
                delivered_rows,
                clean_rows,
                inserted_rows,
                clean_rows - inserted_rows,
                table_rows,
            )
        )
    return create_local_df(
        silver.spark,
        results,
        "delivered_on DATE, delivered_rows BIGINT, clean_rows BIGINT, inserted_rows BIGINT,"
        " skipped_rows BIGINT, table_rows BIGINT",
    )


def find_busiest_route(silver: Table) -> str | None:
    """Return the route with the most flights, breaking ties by name, or None if there are none."""
    route_counts = silver.read().dropna(subset=["route"]).groupBy("route").count()
    busiest = route_counts.orderBy(desc("count"), "route").first()
    return busiest.route if busiest else None


def get_route_flights(
    silver: Table, route: str | None, first_day: str, last_day: str
) -> DataFrame:
    """Return a route's flights within an inclusive date range (yyyy-MM-dd).

    Only partitions in the range are listed and read. In a clustered table, Parquet statistics
    also allow the files and pages of other routes to be skipped.
    """
    pruned_version = silver.version().where(
        "flightdate", lambda day: first_day <= day <= last_day
    )
    in_range = col("flightdate").between(first_day, last_day)
    return silver.read(pruned_version).where(in_range & (col("route") == route))
