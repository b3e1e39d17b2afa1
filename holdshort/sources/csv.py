"""Parse CSV flight exports: one record per line, with optionally double-quoted fields.

Spark's CSV reader silently pads short lines, closes unterminated quotes and accepts '1e3' or
'NaN' as numbers. Files are therefore read as text, which is equally splittable, and each line
is validated against the strict grammar below before it is passed to Spark's CSV parser.
Each file is parsed using its own header, so column order may differ between files.
"""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    from_csv,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import IntegralType, NumericType, StructField, StructType

from holdshort.errors import SchemaMismatchError
from holdshort.functions.flights import parse_flight_date
from holdshort.sources.files import url_to_literal_path, read_first_lines
from holdshort.sources.schemas import FLIGHT_SCHEMA, quoted
from holdshort.sources.small import create_local_df

# CSV grammar. Possessive quantifiers keep matching linear on very long remarks.
HEADER_PREFIX = "Year,"
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
INTEGER_PATTERN = r"\A-?[0-9]+\z"
DECIMAL_PATTERN = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
PARSER_OPTIONS = {"quote": '"', "escape": '"'}

# The reject reason column added by `parse_fields`, and its possible values.
REASON_COLUMN = "reason"
REJECT_REASONS = ("field_count", "bad_number", "missing_date", "bad_date")


def _split_fields(
    lines_df: DataFrame, columns: Sequence[str], fields_sql: str = "it"
) -> DataFrame:
    """Parse lines into a ``fields`` struct; ``fields_sql`` may reshape the parsed struct ``it``."""
    is_well_formed = col("line").rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{len(columns) - 1}}}+\z"
    )
    string_schema = ", ".join(f"{quoted(name)} STRING" for name in columns)
    parsed = when(
        is_well_formed, array(from_csv("line", string_schema, PARSER_OPTIONS))
    )
    non_blank_df = lines_df.where(trim("line") != "").withColumn("parsed", parsed)
    # A generator parses each line once; a projection would be re-evaluated in every later filter.
    fields_expr = f"explode_outer(transform(parsed, it -> {fields_sql})) AS fields"
    return non_blank_df.selectExpr("file_name", "line", fields_expr)


def split_flight_lines(lines_df: DataFrame) -> DataFrame:
    """Split raw lines like `Export.split`, assuming the column order of `FLIGHT_SCHEMA`."""
    return _split_fields(
        lines_df.where(~col("line").startswith(HEADER_PREFIX)), FLIGHT_SCHEMA.names
    )


def _parse_header(header: str, url: str) -> list[str]:
    raw_names = enumerate(next(csv.reader([header])), start=1)
    names = [
        raw_name.lower() or f"column_{position}" for position, raw_name in raw_names
    ]
    if missing := [name for name in FLIGHT_SCHEMA.names if name not in names]:
        raise SchemaMismatchError(f"the header of {url} lacks {missing}")
    if duplicates := sorted({name for name in names if names.count(name) > 1}):
        raise SchemaMismatchError(f"the header of {url} repeats {duplicates}")
    return names


@dataclass(frozen=True)
class Export:
    """A set of CSV files, with each file's header and each header's lowercase column names."""

    spark: SparkSession
    headers: Mapping[str, str]
    names_in: Mapping[str, Sequence[str]]

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Export":
        """Create an export from a file, directory or glob pattern."""
        return cls.of(
            spark, spark.read.text(path, recursiveFileLookup=True).inputFiles()
        )

    @classmethod
    def of(cls, spark: SparkSession, urls: Sequence[str]) -> "Export":
        """Read only the file headers. Raise on missing flight columns or duplicate names."""
        urls = sorted(urls)
        first_lines = zip(urls, read_first_lines(spark, urls))
        headers = {url: header for url, header in first_lines if header is not None}
        url_by_header = {header: url for url, header in headers.items()}
        return cls(
            spark,
            headers,
            {h: _parse_header(h, url) for h, url in url_by_header.items()},
        )

    @cached_property
    def names(self) -> list[str]:
        """All column names: the flight columns, then the rest in order of first appearance."""
        header_names = (name for names in self.names_in.values() for name in names)
        return list(dict.fromkeys([*FLIGHT_SCHEMA.names, *header_names]))

    def _lines(self, urls: Sequence[str]) -> DataFrame:
        text_df = self.spark.read.text([url_to_literal_path(url) for url in urls])
        lines_df = text_df.selectExpr(
            "_metadata.file_path AS file_name", "value AS line"
        )
        return lines_df.where(~col("line").isin(list(self.names_in)))

    def _places(self, header: str) -> str:
        """Build a SQL array with the header index of each column in `names`, or NULL if absent."""
        indices = {name: str(index) for index, name in enumerate(self.names_in[header])}
        return f"array({', '.join(indices.get(name, 'NULL') for name in self.names)})"

    def _split_files_of_width(self, width: int) -> DataFrame:
        """Split all files with ``width`` columns in one scan, looking up column order per file."""
        headers = [
            header for header, columns in self.names_in.items() if len(columns) == width
        ]
        layouts = {
            url: headers.index(h) for url, h in self.headers.items() if h in headers
        }
        lookup_rows = [(urlsplit(url).path, layout) for url, layout in layouts.items()]
        # Safe to broadcast: the lookup is no larger than the file listing Spark already holds.
        lookup_df = broadcast(
            create_local_df(self.spark, lookup_rows, "path STRING, layout INT")
        )
        path = regexp_replace("file_name", "^[^/]*(//[^/]*)?", "")
        lines_df = self._lines(list(layouts)).join(
            lookup_df, path == col("path"), "left"
        )
        indices = expr(f"array({', '.join(map(self._places, headers))})[layout]")

        positional_names = [f"field_{index}" for index in range(width)]
        field_refs = ", ".join(f"it.{name}" for name in positional_names)
        exprs = (
            f"texts[places[{i}]] AS {quoted(name)}" for i, name in enumerate(self.names)
        )
        fields_sql = f"transform(array(array({field_refs})), texts -> struct({', '.join(exprs)}))[0]"
        return _split_fields(
            lines_df.withColumn("places", indices), positional_names, fields_sql
        )

    def split(self) -> DataFrame:
        """Return ``file_name``, ``line`` and ``fields`` for every non-blank, non-header line.

        ``fields`` has one string per column in `names`, null if empty or absent from the file.
        The struct itself is null if the line has malformed quotes or its field count does not
        match the header.
        """
        if all(columns == self.names for columns in self.names_in.values()):
            return _split_fields(self._lines(list(self.headers)), self.names)
        widths = sorted({len(columns) for columns in self.names_in.values()})
        return reduce(DataFrame.union, map(self._split_files_of_width, widths))


def _is_bad_number(column: StructField) -> str:
    field_ref = f"fields.{quoted(column.name)}"
    if isinstance(column.dataType, IntegralType):
        return f"{field_ref} NOT RLIKE r'{INTEGER_PATTERN}' OR {field_ref} IS NOT NULL AND {_cast_field_sql(column)} IS NULL"
    return f"{field_ref} NOT RLIKE r'{DECIMAL_PATTERN}'"


def _cast_field_sql(column: StructField) -> str:
    return f"try_cast(fields.{quoted(column.name)} AS {column.dataType.simpleString()})"


def parse_fields(split_df: DataFrame, schema: StructType = FLIGHT_SCHEMA) -> DataFrame:
    """Cast each line's fields to a typed ``record`` and add its first reject reason, if any."""
    numeric_columns = (
        column for column in schema if isinstance(column.dataType, NumericType)
    )
    reason = (
        when(col("fields").isNull(), "field_count")
        .when(expr(" OR ".join(map(_is_bad_number, numeric_columns))), "bad_number")
        .when(col("flightdate").isNull(), "missing_date")
        .when(parse_flight_date().isNull(), "bad_date")
    )
    casts = ", ".join(
        f"{_cast_field_sql(column)} AS {quoted(column.name)}" for column in schema
    )
    return split_df.select("*", "fields.flightdate").select(
        "file_name",
        "line",
        reason.alias(REASON_COLUMN),
        expr(f"struct({casts}) AS record"),
    )


def get_valid_records(
    parsed_df: DataFrame, file_column: str | None = None
) -> DataFrame:
    """Return the valid flight records, with the source file name in ``file_column`` if given."""
    file_columns = [col("file_name").alias(file_column)] if file_column else []
    return parsed_df.where(col(REASON_COLUMN).isNull()).select(
        "record.*", *file_columns
    )


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line`` and ``reason`` for the lines that failed validation."""
    return parsed_df.where(col(REASON_COLUMN).isNotNull()).select(
        "file_name", "line", REASON_COLUMN
    )
