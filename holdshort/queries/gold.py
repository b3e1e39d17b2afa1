"""Queries that build and refresh the gold marts."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.operators.cleaning import to_silver
from holdshort.operators.marts import BY_AIRLINE, BY_ORIGIN, BY_ROUTE, union_with_source
from holdshort.plans import silver
from holdshort.plans.gold import DelayMart, build_gold, write_mart
from holdshort.plans.lakehouse import (
    AIRLINE_MART,
    FEATURE_MART,
    ROUTE_MART,
    Storage,
    refresh_gold,
)
from holdshort.queries import sql
from holdshort.queries.silver import create_silver_table
from holdshort.sources.datasets import read_dataset
from holdshort.sources.scratch import new_scratch_path
from holdshort.sources.table import Table

GROUPINGS = {
    ROUTE_MART: BY_ROUTE,
    AIRLINE_MART: BY_AIRLINE,
    "agg_origin_mart": BY_ORIGIN,
}


def _build_standard_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    mart = Storage(new_scratch_path(spark, "lakehouse")).marts()[name]
    return write_mart(to_silver(read_dataset(spark, data_dir, "flights")), mart).read()


def gold_route_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of average delays by route and departure hour."""
    return _build_standard_mart(spark, data_dir, ROUTE_MART)


GOLD_ROUTE_MART_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}
SELECT route, dep_hour, {sql.MEAN_DELAYS} FROM clean GROUP BY ALL
"""


def gold_airline_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mart of average delays by carrier and flight number."""
    return _build_standard_mart(spark, data_dir, AIRLINE_MART)


GOLD_AIRLINE_MART_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}
SELECT marketing_airline_network, flight_number_marketing_airline, {sql.MEAN_DELAYS}
FROM clean GROUP BY ALL
"""


def gold_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the labelled feature table used to train both delay models."""
    return _build_standard_mart(spark, data_dir, FEATURE_MART)


GOLD_FEATURE_MART_SQL = (
    f"WITH {sql.CLEAN_FLIGHTS_CTE} SELECT {sql.FEATURE_COLUMNS} FROM clean"
)


def gold_marts_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each mart in `GROUPINGS` from the silver table and union them, tagged by mart name."""
    storage = Storage(new_scratch_path(spark, "lakehouse"))
    marts = [
        DelayMart(storage.gold(name), columns) for name, columns in GROUPINGS.items()
    ]
    tables = build_gold(spark, create_silver_table(spark, data_dir).path, marts)
    union_df = union_with_source(
        {name: table.read() for name, table in zip(GROUPINGS, tables)}, "mart"
    )
    group_columns = (name for columns in GROUPINGS.values() for name in columns)
    return union_df.select("mart", *group_columns, "avg_arr_delay", "avg_dep_delay")


GOLD_MARTS_FROM_CONFIG_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}
SELECT
    CASE
        WHEN grouping(route) = 0 THEN 'agg_route_mart'
        WHEN grouping(origin) = 0 THEN 'agg_origin_mart'
        ELSE 'agg_airline_mart'
    END AS mart,
    route, dep_hour, marketing_airline_network, flight_number_marketing_airline, origin,
    day_of_week, {sql.MEAN_DELAYS}
FROM clean
GROUP BY GROUPING SETS (
    (route, dep_hour),
    (marketing_airline_network, flight_number_marketing_airline),
    (origin, day_of_week)
)
"""


def gold_refresh_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, merge the deliveries into silver, refresh gold and return the airline mart."""
    storage = Storage(new_scratch_path(spark, "lakehouse"))
    for dataset in ("flights", "flight_updates"):
        silver.merge(
            read_dataset(spark, data_dir, dataset), Table(spark, storage.silver)
        )
        refresh_gold(spark, storage)
    return Table(spark, storage.gold(AIRLINE_MART)).read()


GOLD_REFRESH_AFTER_MERGE_SQL = f"""
WITH {sql.MERGED_CTE}
SELECT marketing_airline_network, flight_number_marketing_airline, {sql.MEAN_DELAYS}
FROM merged GROUP BY ALL
"""
