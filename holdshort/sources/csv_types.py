"""Schema inference for CSV exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, get, lit, posexplode, when
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from holdshort.sources.csv import Export
from holdshort.sources.schemas import FLIGHT_SCHEMA, quoted

# A leading zero marks a code such as '0705', not a number; 18 digits always fit a BIGINT.
STRICT_INTEGER_PATTERN = r"-?(?:0|[1-9][0-9]{0,17})"

# Ordered from narrowest to widest: each type can hold the values of those before it.
WIDENING_TYPES = (LongType(), DoubleType(), StringType())


def _count_value_types(name: str) -> Column:
    field_ref = f"fields.{quoted(name)}"
    return expr(rf"""struct(
        count({field_ref}) AS filled,
        count_if({field_ref} RLIKE r'\A{STRICT_INTEGER_PATTERN}\z') AS integer_values,
        count_if({field_ref} LIKE '%.%' AND {field_ref} RLIKE r'\A{STRICT_INTEGER_PATTERN}\.[0-9]+\z') AS decimal_values
    )""")


def profile_column_types(split_df: DataFrame) -> DataFrame:
    """Count each column's empty, integer, decimal and text values and infer its type.

    All well-formed lines are scanned, since a single 'n/a' makes a column a string. This takes
    one pass, in which each task emits one row of partial counts.
    """
    names = split_df.schema["fields"].dataType.names
    counts_df = (
        split_df.where("fields IS NOT NULL")
        .agg(
            count("*").alias("lines"),
            array(*map(_count_value_types, names)).alias("columns"),
        )
        .select("lines", posexplode("columns"))
    )
    inferred_type = (
        when(col("text_values") > 0, "STRING")
        .when(col("decimal_values") > 0, "DOUBLE")
        .when(col("integer_values") > 0, "BIGINT")
        .otherwise("STRING")
    )
    return counts_df.select(
        (col("pos") + 1).alias("position"),
        get(lit(names), "pos").alias("column_name"),
        expr("lines - col.filled AS empty_values"),
        "col.integer_values",
        "col.decimal_values",
        expr("col.filled - col.integer_values - col.decimal_values AS text_values"),
    ).withColumn("inferred_type", inferred_type)


def _widest_type_sql(name: str) -> str:
    """Build SQL for the `WIDENING_TYPES` index a column requires; null if it has no values."""
    field_ref = f"fields.{quoted(name)}"
    return rf"""max(CASE
        WHEN {field_ref} RLIKE r'\A{STRICT_INTEGER_PATTERN}\z' THEN 0
        WHEN {field_ref} RLIKE r'\A{STRICT_INTEGER_PATTERN}\.[0-9]+\z' THEN 1
        WHEN {field_ref} IS NOT NULL THEN 2
    END)"""


def resolve_declared_schema(
    export: Export, schema: StructType = FLIGHT_SCHEMA
) -> StructType:
    """Build the export's schema from the declared types, defaulting other columns to string."""
    types = {column.name: column.dataType for column in schema}
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in export.names]
    )


def infer_schema(export: Export, schema: StructType = FLIGHT_SCHEMA) -> StructType:
    """Infer the export's schema from the values in all well-formed lines.

    Columns in ``schema`` keep their declared type, so invalid values are rejected instead of
    widening the column to string. Undeclared columns with no values default to string.
    """
    if undeclared := [name for name in export.names if name not in schema.names]:
        type_indices = (
            export.split().selectExpr(*map(_widest_type_sql, undeclared)).first()
        )
        non_empty = (
            (name, i) for name, i in zip(undeclared, type_indices) if i is not None
        )
        inferred_fields = (
            StructField(name, WIDENING_TYPES[i]) for name, i in non_empty
        )
        schema = StructType([*schema, *inferred_fields])
    return resolve_declared_schema(export, schema)
