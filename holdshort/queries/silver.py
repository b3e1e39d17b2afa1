"""Queries that build and merge into silver, and report on dropped and skipped rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshort.operators import cleaning, merge
from holdshort.plans import silver
from holdshort.queries import sql
from holdshort.sources.datasets import dataset_path, read_dataset
from holdshort.sources.schemas import CARRIER
from holdshort.sources.scratch import new_scratch_table
from holdshort.sources.table import Table


def create_silver_table(
    spark: SparkSession,
    data_dir: str,
    partition_by: Sequence[str] = silver.PARTITION_BY,
) -> Table:
    """Create a silver table containing the cleaned flights from the export."""
    table = new_scratch_table(spark, "silver")
    export_path = dataset_path(data_dir, "flights")
    silver.build_silver(spark, export_path, table.path, partition_by=partition_by)
    return table


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after the initial load, partitioned by flight date."""
    return create_silver_table(spark, data_dir).read()


SILVER_BUILD_SQL = (
    f"WITH {sql.CLEAN_FLIGHTS_CTE} SELECT {sql.SILVER_COLUMNS} FROM clean"
)


def silver_build_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver partitioned by year and carrier. An empty carrier is read back as null."""
    return create_silver_table(spark, data_dir, ("year", CARRIER)).read()


SILVER_BUILD_BY_CARRIER_SQL = f"""
SELECT * REPLACE (nullif({CARRIER}, '') AS {CARRIER}) FROM ({SILVER_BUILD_SQL})
"""


def silver_merge_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging all deliveries in one batch on flight date and flight number."""
    table = create_silver_table(spark, data_dir)
    silver.merge(read_dataset(spark, data_dir, "flight_updates"), table)
    return table.read()


SILVER_MERGE_INSERT_SQL = f"WITH {sql.MERGED_CTE} SELECT * FROM merged"


def silver_merge_flight_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after merging on the natural key: date, carrier, flight number and origin."""
    table = create_silver_table(spark, data_dir)
    silver.merge(
        read_dataset(spark, data_dir, "flight_updates"), table, key=merge.FLIGHT_KEY
    )
    return table.read()


SILVER_MERGE_FLIGHT_KEY_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}, {sql.CLEAN_UPDATES_CTE}
SELECT {sql.SILVER_COLUMNS} FROM clean
UNION ALL
SELECT {sql.SILVER_COLUMNS} FROM updates ANTI JOIN clean
    USING (flightdate, marketing_airline_network, flight_number_marketing_airline, origin)
"""


def silver_merge_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries sequentially and report inserted and skipped row counts for each."""
    updates_df = read_dataset(spark, data_dir, "flight_updates")
    return silver.merge_deliveries(updates_df, create_silver_table(spark, data_dir))


SILVER_MERGE_DELIVERIES_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}, {sql.CLEAN_UPDATES_CTE},
inserted AS (
    SELECT delivered_on
    FROM updates ANTI JOIN clean USING (flightdate, flight_number_marketing_airline)
    QUALIFY flight_number_marketing_airline IS NULL OR delivered_on
        = min(delivered_on) OVER (PARTITION BY flightdate, flight_number_marketing_airline)
),
counted AS (
    SELECT delivered_on, count(*) AS delivered_rows, count(*) FILTER ({sql.IS_CLEAN}) AS clean_rows,
        (SELECT count(*) FROM inserted i WHERE i.delivered_on = u.delivered_on) AS inserted_rows
    FROM flight_updates u GROUP BY delivered_on
)
SELECT *, clean_rows - inserted_rows AS skipped_rows,
    ((SELECT count(*) FROM clean) + sum(inserted_rows) OVER (ORDER BY delivered_on))::BIGINT
        AS table_rows
FROM counted
"""


def silver_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept for silver and the rows dropped by each cleaning rule, per carrier."""
    return cleaning.summarize_drop_reasons(read_dataset(spark, data_dir, "flights"))


SILVER_DROP_REASONS_SQL = f"""
WITH checked AS (
    SELECT {CARRIER},
        CASE
            WHEN {sql.FLIGHT_DATE} IS NULL THEN 'bad_date'
            WHEN cancelled IS DISTINCT FROM 0 THEN 'cancelled'
            WHEN coalesce(deptime, '') = '' THEN 'no_deptime'
            WHEN coalesce(arrtime, '') = '' THEN 'no_arrtime'
            WHEN depdelayminutes IS NULL THEN 'no_dep_delay'
            WHEN arrdelayminutes IS NULL THEN 'no_arr_delay'
            WHEN NOT {sql.HAS_HOUR} THEN 'bad_deptime'
            ELSE 'kept'
        END AS outcome
    FROM flights
)
SELECT {CARRIER}, outcome, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY {CARRIER}) AS share
FROM checked GROUP BY {CARRIER}, outcome
"""


def merge_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge keys (flight date, flight number) shared by multiple cleaned flights."""
    return merge.find_key_collisions(
        cleaning.clean(read_dataset(spark, data_dir, "flights"))
    )


MERGE_KEY_COLLISIONS_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}
SELECT flightdate, flight_number_marketing_airline, count(*) AS row_count,
    count(DISTINCT {CARRIER}) AS carrier_count, count(DISTINCT route) AS route_count
FROM clean WHERE flight_number_marketing_airline IS NOT NULL
GROUP BY flightdate, flight_number_marketing_airline HAVING count(*) > 1
"""


def merge_skipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicates, corrections and key collisions a merge would skip, per delivery."""
    updates_df = cleaning.clean(read_dataset(spark, data_dir, "flight_updates"))
    return merge.skipped_rows(
        updates_df, cleaning.clean(read_dataset(spark, data_dir, "flights"))
    )


MERGE_SKIPPED_ROWS_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}, {sql.CLEAN_UPDATES_CTE},
compared AS (
    SELECT u.delivered_on, u.place,
        (u.{CARRIER}, u.origin, u.dest) IS NOT DISTINCT FROM (c.{CARRIER}, c.origin, c.dest)
            AS same_flight,
        u.depdelayminutes = c.depdelayminutes AND u.arrdelayminutes = c.arrdelayminutes
            AS same_delays
    FROM (SELECT *, row_number() OVER () AS place FROM updates) u
    JOIN clean c USING (flightdate, flight_number_marketing_airline)
),
skipped AS (
    SELECT delivered_on,
        CASE
            WHEN bool_or(same_flight AND same_delays) THEN 'resent'
            WHEN bool_or(same_flight) THEN 'corrected'
            ELSE 'other_flight'
        END AS kind
    FROM compared GROUP BY delivered_on, place
)
SELECT delivered_on, kind, count(*) AS row_count FROM skipped GROUP BY delivered_on, kind
"""


def approx_daily_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of merge keys and routes, per flight date and overall."""
    return merge.estimate_key_counts(
        cleaning.clean(read_dataset(spark, data_dir, "flights"))
    )
