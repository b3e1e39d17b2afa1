"""Pipeline runs that span multiple lakehouse layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdshort.models.examples import LABEL_COLUMN
from holdshort.operators.marts import reconcile_layers
from holdshort.operators.metrics import REGRESSION_METRICS, CLASSIFICATION_METRICS
from holdshort.plans import lakehouse
from holdshort.plans.bronze import append, ingest_parquet
from holdshort.plans.lakehouse import AIRLINE_MART, FEATURE_MART, ROUTE_MART, Storage
from holdshort.plans.silver import build_silver, update_silver
from holdshort.plans.training import CLASSIFIER, REGRESSOR
from holdshort.queries import sql
from holdshort.sources.datasets import dataset_path, read_dataset
from holdshort.sources.schemas import FLIGHT_SCHEMA
from holdshort.sources.scratch import new_scratch_path
from holdshort.sources.small import create_local_df
from holdshort.sources.table import Table

REPORTED_METRICS = {
    CLASSIFIER.name: CLASSIFICATION_METRICS,
    REGRESSOR.name: REGRESSION_METRICS,
}


def full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from ingestion to training and return one row of counts and test metrics."""
    storage = Storage(new_scratch_path(spark, "lakehouse"))
    training_results = lakehouse.run_all(
        spark, dataset_path(data_dir, "flights"), storage.root
    ).trained
    row_counts = lakehouse.count_table_rows(spark, storage)
    features_df = Table(spark, storage.gold(FEATURE_MART)).read()
    counts = {
        "bronze_rows": row_counts["bronze"],
        "silver_rows": row_counts["silver"],
        "route_mart_rows": row_counts[ROUTE_MART],
        "airline_mart_rows": row_counts[AIRLINE_MART],
        "delayed_rows": features_df.where(col(LABEL_COLUMN) == 1).count(),
    }
    metrics = {
        name: training_results[model_name].metrics[name]
        for model_name, metric_names in REPORTED_METRICS.items()
        for name in metric_names
    }
    schema = [
        *(f"{name} BIGINT" for name in counts),
        *(f"{name} DOUBLE" for name in metrics),
    ]
    return create_local_df(
        spark, [(*counts.values(), *metrics.values())], ", ".join(schema)
    )


def _load_bronze_and_silver(
    spark: SparkSession, data_dir: str, storage: Storage
) -> None:
    ingest_parquet(spark, dataset_path(data_dir, "flights"), storage.bronze)
    build_silver(spark, storage.bronze, storage.silver)


def lakehouse_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same export twice without a load ID and return table row counts after each run.

    On the second run, bronze doubles in size, silver reinserts only rows with a null flight
    number, and the marts are overwritten.
    """
    storage = Storage(new_scratch_path(spark, "lakehouse"))
    row_counts = []
    for _ in range(2):
        _load_bronze_and_silver(spark, data_dir, storage)
        lakehouse.refresh_gold(spark, storage)
        row_counts.append(lakehouse.count_table_rows(spark, storage))
    first_counts, second_counts = row_counts
    return create_local_df(
        spark,
        [(name, first_counts[name], second_counts[name]) for name in first_counts],
        "table_name STRING, rows_after_first BIGINT, rows_after_second BIGINT",
    )


LAKEHOUSE_RERUN_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}
SELECT 'bronze' AS table_name, count(*) AS rows_after_first, 2 * count(*) AS rows_after_second
FROM flights WHERE {sql.FLIGHT_DATE} IS NOT NULL
UNION ALL
SELECT unnest(['silver', 'ml_mart']), count(*),
    count(*) + 2 * count(*) FILTER (flight_number_marketing_airline IS NULL)
FROM clean
UNION ALL
SELECT 'agg_route_mart', count(*), count(*) FROM (SELECT DISTINCT route, dep_hour FROM clean)
UNION ALL
SELECT 'agg_airline_mart', count(*), count(*)
FROM (SELECT DISTINCT marketing_airline_network, flight_number_marketing_airline FROM clean)
"""


def silver_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after incrementally loading the export, then the deliveries, from bronze."""
    storage = Storage(new_scratch_path(spark, "lakehouse"))
    for dataset in ("flights", "flight_updates"):
        flights_df = read_dataset(spark, data_dir, dataset).select(*FLIGHT_SCHEMA.names)
        append(flights_df, Table(spark, storage.bronze))
        update_silver(spark, storage.bronze, storage.silver)
    return Table(spark, storage.silver).read()


SILVER_INCREMENTAL_UPDATE_SQL = f"WITH {sql.MERGED_CTE} SELECT * FROM merged"


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze and silver and reconcile their row counts with the export by flight date."""
    storage = Storage(new_scratch_path(spark, "lakehouse"))
    _load_bronze_and_silver(spark, data_dir, storage)
    bronze_df, silver_df = (
        Table(spark, path).read() for path in (storage.bronze, storage.silver)
    )
    return reconcile_layers(
        read_dataset(spark, data_dir, "flights"), bronze_df, silver_df
    )


LAYER_RECONCILIATION_SQL = f"""
SELECT flightdate, count(*) AS raw_rows, count({sql.FLIGHT_DATE}) AS bronze_rows,
    count(*) FILTER ({sql.IS_CLEAN}) AS silver_rows,
    sum(arrdelayminutes) FILTER ({sql.IS_CLEAN}) AS silver_arr_delay
FROM flights GROUP BY flightdate
"""
