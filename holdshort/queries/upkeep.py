"""Table maintenance queries: clustering, compaction, vacuum and file reports."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from holdshort.operators import file_reports
from holdshort.operators.batches import deliveries
from holdshort.operators.cleaning import to_silver
from holdshort.plans import silver, upkeep
from holdshort.queries import sql
from holdshort.queries.silver import create_silver_table
from holdshort.sources.datasets import read_dataset
from holdshort.sources.small import create_local_df
from holdshort.sources.table import Table

LOOKUP_WEEK = ("2024-01-08", "2024-01-14")

# Snapshot time of the file listing in the silver_files dataset.
LISTED_AT = datetime(2024, 2, 7, 12)


def silver_cluster_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster silver by route and return each row with its file and position in that file."""
    table = create_silver_table(spark, data_dir)
    upkeep.cluster(table)
    return table.read(positions=True)


def silver_route_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one week of flights on the busiest route from the clustered silver table."""
    table = create_silver_table(spark, data_dir)
    upkeep.cluster(table)
    return silver.get_route_flights(
        table, silver.find_busiest_route(table), *LOOKUP_WEEK
    )


SILVER_ROUTE_LOOKUP_SQL = f"""
WITH {sql.CLEAN_FLIGHTS_CTE}
SELECT {sql.SILVER_COLUMNS} FROM clean
WHERE flightdate BETWEEN '2024-01-08' AND '2024-01-14' AND route = (
    SELECT route FROM clean WHERE route IS NOT NULL
    GROUP BY route ORDER BY count(*) DESC, route LIMIT 1
)
"""


def silver_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every delivery to silver, compact it and return row and file stats per flight date."""
    table = create_silver_table(spark, data_dir)
    updates_df = read_dataset(spark, data_dir, "flight_updates")
    for _, batch_df in deliveries(updates_df):
        table.append(to_silver(batch_df).hint("rebalance", *silver.PARTITION_BY))
    partitions_before = table.version().partitions()
    upkeep.compact(table)

    file_stats = [
        (
            partition.removeprefix("flightdate="),
            sum(segment.file_count for segment in partitions_before[partition]),
            sum(segment.file_count for segment in segments),
            sum(segment.size_bytes for segment in segments),
        )
        for partition, segments in table.version().partitions().items()
    ]
    schema = (
        "flightdate STRING, files_before BIGINT, files_after BIGINT, bytes_after BIGINT"
    )
    row_stats_df = (
        table.read()
        .groupBy("flightdate")
        .agg(
            count("*").alias("row_count"),
            F.sum("arrdelayminutes").alias("arr_delay_sum"),
        )
    )
    return row_stats_df.join(create_local_df(spark, file_stats, schema), "flightdate")


def _get_table_stats(table: Table, stage: str) -> tuple:
    row_stats = (
        table.read().agg(count("*"), zeroifnull(F.sum("arrdelayminutes"))).first()
    )
    return stage, *row_stats, *upkeep.count_data_files(table)


def silver_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver row and file stats after each maintenance step and after retention expires."""
    table = create_silver_table(spark, data_dir)
    stats = [_get_table_stats(table, "loaded")]
    upkeep.cluster(table)
    stats.append(_get_table_stats(table, "clustered"))
    upkeep.compact(table)
    stats.append(_get_table_stats(table, "compacted"))
    upkeep.vacuum(table)
    stats.append(_get_table_stats(table, "vacuumed_now"))
    upkeep.vacuum(table, now=datetime.now(timezone.utc) + timedelta(hours=25))
    stats.append(_get_table_stats(table, "vacuumed_later"))
    return create_local_df(
        spark,
        stats,
        "stage STRING, row_count BIGINT, arr_delay_sum DOUBLE, live_files BIGINT,"
        " stored_files BIGINT",
    )


def vacuum_expired_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List a large table's unreferenced files that are past the retention period."""
    files_df = read_dataset(spark, data_dir, "silver_files")
    commits_df = read_dataset(spark, data_dir, "silver_commits")
    return file_reports.find_expired_files(files_df, commits_df, LISTED_AT)


_LAST_ACTIONS_CTE = """
last_actions AS (
    SELECT * FROM silver_commits
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY commit_version DESC) = 1
)
"""

VACUUM_EXPIRED_FILES_SQL = f"""
WITH {_LAST_ACTIONS_CTE}
SELECT file_path, f.size_bytes, if(file_action IS NULL, 'untracked', 'removed') AS reason
FROM silver_files f LEFT JOIN last_actions USING (file_path)
WHERE NOT regexp_matches(file_path, '(^|/)[._]') AND file_action IS DISTINCT FROM 'add'
    AND coalesce(committed_at, modified_at) < TIMESTAMP '2024-02-06 12:00:00'
"""


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each flight date partition of a large table needs compaction."""
    return file_reports.small_files(read_dataset(spark, data_dir, "silver_commits"))


SMALL_FILE_REPORT_SQL = f"""
WITH {_LAST_ACTIONS_CTE}
SELECT flightdate, count(*) AS live_files, sum(size_bytes)::BIGINT AS live_bytes,
    count(*) FILTER (size_bytes < 104857600) AS small_files,
    sum(if(size_bytes < 104857600, size_bytes, 0))::BIGINT AS small_bytes,
    small_files >= 2 AS needs_compaction
FROM last_actions WHERE file_action = 'add' GROUP BY flightdate
"""
