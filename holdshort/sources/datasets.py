"""Read named Parquet datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdshort.sources.schemas import DATASET_SCHEMAS


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset using its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )
