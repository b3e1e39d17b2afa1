"""Queries that profile an export and ingest it into bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from holdshort.operators import batches
from holdshort.operators.cleaning import find_unparseable_values
from holdshort.plans import bronze
from holdshort.queries import sql
from holdshort.session import spread
from holdshort.sources import csv
from holdshort.sources.csv_types import profile_column_types
from holdshort.sources.datasets import dataset_path, read_dataset
from holdshort.sources.schemas import FLIGHT_SCHEMA
from holdshort.sources.scratch import new_scratch_table


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the export's counts of rows, flight days and seven-day batches."""
    return batches.summarize_export(read_dataset(spark, data_dir, "flights"))


INGEST_SUMMARY_SQL = f"""
SELECT 7 AS batch_size_days, count(*) AS total_rows, count(*) - count(date) AS undated_rows,
    count(DISTINCT date) AS total_days, min(date) AS first_day, max(date) AS last_day,
    count(DISTINCT date) // 7 AS total_batches, (count(DISTINCT date) + 6) // 7 AS batches_written
FROM (SELECT {sql.FLIGHT_DATE} AS date FROM flights)
"""


def day_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches that a load would write, with their date ranges and row counts."""
    return batches.plan_day_batches(read_dataset(spark, data_dir, "flights"))


_BATCHED_CTE = f"""
dated AS (SELECT *, {sql.FLIGHT_DATE} AS date FROM flights),
batched AS (
    SELECT *, if(date IS NULL, NULL, (dense_rank() OVER (ORDER BY date NULLS LAST) - 1) // 7)::INT
        AS batch_id
    FROM dated
)
"""

DAY_BATCHES_SQL = f"""
WITH {_BATCHED_CTE}
SELECT batch_id, min(date) AS first_day, max(date) AS last_day, count(DISTINCT date) AS day_count,
    count(*) AS row_count
FROM batched GROUP BY batch_id
"""


def strict_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable dates and departure times that would fail a strict load."""
    flights = read_dataset(spark, data_dir, "flights")
    return find_unparseable_values(flights, F.min("record_id").alias("first_record_id"))


STRICT_VALUE_CHECK_SQL = f"""
WITH findings AS (
    SELECT 'flightdate' AS column_name, flightdate AS bad_value, record_id FROM flights
    WHERE flightdate IS NOT NULL AND {sql.FLIGHT_DATE} IS NULL
    UNION ALL
    SELECT 'deptime', deptime, record_id FROM flights
    WHERE {sql.FLIGHT_DATE} IS NOT NULL AND {sql.IS_COMPLETED} AND NOT {sql.HAS_HOUR}
)
SELECT column_name, bad_value, count(*) AS row_count, min(record_id) AS first_record_id
FROM findings GROUP BY column_name, bad_value
"""


def _read_split_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.split_flight_lines(
        spread(read_dataset(spark, data_dir, "flight_csv_lines"))
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's data type from all lines of the CSV export."""
    return profile_column_types(_read_split_lines(spark, data_dir))


CSV_COLUMN_TYPES_SQL = f"""
WITH {sql.CSV_FIELDS_CTE},
names AS (
    SELECT unnest(range(1, 21))::INT AS position, unnest({FLIGHT_SCHEMA.names}) AS column_name
),
cells AS (SELECT unnest(range(1, 21)) AS position, unnest(f) AS v FROM fields WHERE f IS NOT NULL),
kinds AS (
    SELECT position,
        CASE
            WHEN v IS NULL THEN 'empty'
            WHEN regexp_full_match(v, '-?(0|[1-9][0-9]{{0,17}})') THEN 'integer'
            WHEN regexp_full_match(v, '-?(0|[1-9][0-9]{{0,17}})[.][0-9]+') THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM cells
)
SELECT names.position, column_name,
    count(*) FILTER (kind = 'empty') AS empty_values,
    count(*) FILTER (kind = 'integer') AS integer_values,
    count(*) FILTER (kind = 'decimal') AS decimal_values,
    count(*) FILTER (kind = 'text') AS text_values,
    CASE
        WHEN text_values > 0 OR integer_values + decimal_values = 0 THEN 'STRING'
        WHEN decimal_values > 0 THEN 'DOUBLE'
        ELSE 'BIGINT'
    END AS inferred_type
FROM names LEFT JOIN kinds ON names.position = kinds.position
GROUP BY names.position, column_name
"""


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines and return them with their rejection reasons."""
    quarantine_table = new_scratch_table(spark, "quarantine")
    bronze.quarantine(
        csv.parse_fields(_read_split_lines(spark, data_dir)), quarantine_table
    )
    return quarantine_table.read()


CSV_REJECTED_LINES_SQL = f"""
WITH {sql.CSV_RECORDS_CTE}
SELECT file_name, line, reason FROM checked WHERE reason IS NOT NULL
"""


def bronze_ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export in batches of seven flight days and return the bronze rows."""
    table = new_scratch_table(spark, "bronze")
    bronze.ingest_parquet(spark, dataset_path(data_dir, "flights"), table.path)
    return table.read()


BRONZE_INGEST_BATCHES_SQL = (
    f"WITH {_BATCHED_CTE} SELECT * FROM batched WHERE date IS NOT NULL"
)


def bronze_append_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export, then each later delivery, and return the bronze rows."""
    table = new_scratch_table(spark, "bronze")
    bronze.append(read_dataset(spark, data_dir, "flights").drop("record_id"), table)
    bronze.append_deliveries(read_dataset(spark, data_dir, "flight_updates"), table)
    return table.read().drop("batch_id")


BRONZE_APPEND_DELIVERIES_SQL = f"""
WITH offered AS (
    SELECT * EXCLUDE (record_id) FROM flights
    UNION ALL
    SELECT * EXCLUDE (delivered_on) FROM flight_updates
)
SELECT *, {sql.FLIGHT_DATE} AS date FROM offered WHERE {sql.FLIGHT_DATE} IS NOT NULL
"""


def bronze_skip_loaded_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only new days from each delivery; report load date, loaded and skipped rows per day."""
    table = new_scratch_table(spark, "bronze")
    export_df = read_dataset(spark, data_dir, "flights").drop("record_id")
    updates_df = read_dataset(spark, data_dir, "flight_updates")
    bronze.append(export_df.withColumn("loaded_on", lit(None).cast("date")), table)
    updates_with_load_date = updates_df.withColumn("loaded_on", col("delivered_on"))
    bronze.append_deliveries(updates_with_load_date, table, new_days_only=True)

    loaded_counts = (
        table.read()
        .groupBy("date", "loaded_on")
        .agg(count("*").alias("row_count"), count("loaded_on").alias("taken"))
    )
    incoming_counts = batches.count_rows_per_day(updates_df).withColumnRenamed(
        "row_count", "offered"
    )
    skipped_rows = zeroifnull("offered") - col("taken")
    return loaded_counts.join(incoming_counts, "date", "left").select(
        "date", "loaded_on", "row_count", skipped_rows.alias("skipped_rows")
    )


BRONZE_SKIP_LOADED_DAYS_SQL = f"""
WITH offered AS (
    SELECT {sql.FLIGHT_DATE} AS date, NULL::DATE AS delivered_on FROM flights
    UNION ALL
    SELECT {sql.FLIGHT_DATE}, delivered_on FROM flight_updates
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY date ORDER BY delivered_on NULLS FIRST) = 1 AS stored
    FROM offered WHERE date IS NOT NULL
)
SELECT date, min(delivered_on) FILTER (stored) AS loaded_on, count(*) FILTER (stored) AS row_count,
    count(*) FILTER (NOT stored) AS skipped_rows
FROM ranked GROUP BY date
"""
