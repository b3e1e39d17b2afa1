"""Streaming file sources. Spark processes each new file in a directory once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from holdshort.sources.csv import Export
from holdshort.sources.datasets import dataset_path
from holdshort.sources.schemas import DATASET_SCHEMAS
from holdshort.sources.small import collect_distinct_values

# Split a backlog into micro-batches of this size so that a failure replays only one of them.
BYTES_PER_BATCH = 256 * 1024**3


def _build_stream_reader(
    spark: SparkSession, bytes_per_batch: int | None
) -> DataStreamReader:
    # By default Spark skips files over a week older than the newest; accept all late files instead.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxBytesPerTrigger", bytes_per_batch)
        if bytes_per_batch
        else reader
    )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bytes_per_batch: int | None = BYTES_PER_BATCH,
) -> DataFrame:
    """Read Parquet files as a stream. With no size limit, a batch includes all pending files."""
    return _build_stream_reader(spark, bytes_per_batch).schema(schema).parquet(path)


def read_dataset_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named dataset as a stream."""
    # A dataset may be a single file, which a streaming source accepts only through a glob pattern.
    return read_parquet_stream(
        spark, dataset_path(data_dir, f"{{{name}}}"), DATASET_SCHEMAS[name]
    )


def read_file_path_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the ``path`` of each new file in a directory tree without reading its contents."""
    schema = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
    reader = _build_stream_reader(spark, bytes_per_batch).option(
        "recursiveFileLookup", True
    )
    return reader.load(path, "binaryFile", schema).selectExpr(
        "_metadata.file_path AS path"
    )


def micro_batch_to_export(paths_df: DataFrame) -> Export:
    """Convert a `read_file_path_stream` micro-batch to a CSV export with per-file headers."""
    return Export.of(paths_df.sparkSession, collect_distinct_values(paths_df, "path"))
