"""Read and write a table's Parquet directories, with settings tuned to their size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdshort.session import get_parallelism, defaults, estimate_size_bytes

# Listing a few hundred directories on the driver is faster than launching a listing job.
READ_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "512"}

# Spark's default open cost of 4 MiB per file dominates the size of small files, so all files of
# a hot partition end up in the same scan task.
WRITE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}

# Cap row groups: they cannot be split across tasks and could otherwise hold millions of narrow rows.
WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "500000",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Bounds on shuffle bytes per write task; the upper bound yields about 100 MiB of output.
MIN_TASK_BYTES = 8 * 1024**2
MAX_TASK_BYTES = 256 * 1024**2
MAX_OPEN_FILES = 16


def read_folders(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given directories under ``root``, deriving partition values from their paths."""
    reader = spark.read.schema(schema)
    with defaults(spark, READ_SETTINGS):
        return (reader.option("basePath", root) if folders else reader).parquet(
            *folders
        )


def _estimate_bytes_per_task(df: DataFrame) -> int:
    """Return Spark's estimated data size per core, clamped to the task size bounds."""
    bytes_per_core = estimate_size_bytes(df) // get_parallelism(df.sparkSession)
    return min(max(bytes_per_core, MIN_TASK_BYTES), MAX_TASK_BYTES)


def write_folder(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), presorted: bool = False
) -> None:
    """Write a DataFrame to a new Parquet directory.

    Rebalanced input is written by all cores: hot partitions are split into per-core chunks, and
    small partitions are not all coalesced into one task. Unless the input is ``presorted``, each
    task uses concurrent file writers instead of sorting by partition.
    """
    settings = dict(WRITE_SETTINGS)
    if partition_by and not presorted:
        settings |= {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
                _estimate_bytes_per_task(df)
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
        }
    with defaults(df.sparkSession, settings):
        df.write.options(**WRITE_OPTIONS).partitionBy(*partition_by).parquet(path)
