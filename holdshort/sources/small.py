"""Transfer small summaries, never full tables, between Spark and the Python driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdshort.errors import TooManyRowsError

MAX_SUMMARY_ROWS = 2_000_000


def fetch_summary(
    df: DataFrame, description: str, max_rows: int = MAX_SUMMARY_ROWS
) -> pa.Table:
    """Collect an aggregate to Arrow. Raise if it exceeds ``max_rows``, to protect driver memory."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows:
        raise TooManyRowsError(f"there are more than {max_rows:,} {description}")
    return arrow_table


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted, distinct non-null values of a low-cardinality column, such as a date."""
    values = fetch_summary(df.select(column).dropna().distinct(), f"values of {column}")
    return sorted(values[column].to_pylist())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local tuples.

    Converting through Arrow gives Spark a size estimate for choosing a join strategy and avoids
    needing a Python worker to read the data.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
