"""Synthetic flight builders and assertion helpers shared across test modules."""

import math
from contextlib import contextmanager

import duckdb
import numpy as np

from holdshort.sources.datasets import dataset_path
from holdshort.sources.schemas import DATASET_SCHEMAS, FLIGHT_SCHEMA
from holdshort.sources.small import create_local_df

HEADER = (
    "Year,FlightDate,Marketing_Airline_Network,Flight_Number_Marketing_Airline,Tail_Number,Origin,"
    "OriginCityName,Dest,DestCityName,CRSDepTime,DepTime,DepDelayMinutes,CRSArrTime,ArrTime,"
    "ArrDelayMinutes,Cancelled,Remarks,Diverted,AirTime,Distance"
)

# Lets adaptive query execution (AQE) detect skew in a few thousand rows, as it would in billions.
SMALL_SCALE_SKEW_CONFIG = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


def make_flight(flight_date="2024-01-01", number=1, carrier="J1", **changes):
    """Build a valid synthetic flight record, overriding any fields given in ``changes``."""
    values = (
        *(
            2024,
            flight_date,
            carrier,
            number,
            "QZ-1",
            "AAA",
            "Aville, QA",
            "BBB",
            "Bville, QB",
        ),
        *("0700", "0705", 5.0, "0900", "0920", 20.0, 0.0, None, 0.0, 100.0, 500.0),
    )
    return dict(zip(FLIGHT_SCHEMA.names, values, strict=True)) | changes


def make_dataframe(spark, rows, schema=FLIGHT_SCHEMA):
    return create_local_df(
        spark, [[row[name] for name in schema.names] for row in rows], schema
    )


def to_csv_fields(row):
    """Serialize each field of a flight record in the CSV export format."""

    def format_field(name, value):
        if value is None:
            return ""
        if isinstance(value, str) and name != "flightdate":
            return '"' + value.replace('"', '""') + '"'
        return f"{value:.2f}" if isinstance(value, float) else str(value)

    return {name: format_field(name, row[name]) for name in FLIGHT_SCHEMA.names}


def csv_line(row, **raw_fields):
    """Serialize a flight record as a CSV export line; ``raw_fields`` are inserted verbatim."""
    return ",".join((to_csv_fields(row) | raw_fields).values())


def _sort_key(value):
    if isinstance(value, (tuple, list)):
        return [(item is None, _sort_key(item)) for item in value]
    return round(value, 6) if isinstance(value, float) else value


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples in ascending order, nulls last."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_sort_key)


def collect_sorted_values(df, column):
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual, expected):
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_numeric = isinstance(left, float) and right is not None
            is_close = both_numeric and math.isclose(
                left, right, rel_tol=1e-9, abs_tol=1e-9
            )
            assert is_close or left == right, f"{actual_row} is not {expected_row}"


def run_sql(statement, data_dir):
    """Run a DuckDB statement on the datasets in ``data_dir`` and return column names and rows."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{dataset_path(data_dir, name)}'"
            )
        result = connection.sql(statement)
        return list(result.columns), result.fetchall()


def assert_matches_sql(df, statement, data_dir):
    columns, expected = run_sql(statement, data_dir)
    assert df.columns == columns, f"{df.columns} is not {columns}"
    assert_same_rows(collect_sorted_rows(df), expected)


def pairwise_auc(labels, scores):
    """Compute ROC AUC by comparing every positive (delayed) score with every negative score."""
    labels = np.asarray(labels, bool)
    scores = np.asarray(scores, float)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def get_final_plan(df):
    """Execute a query and return its final AQE physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, changes):
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
