from unittest.mock import patch

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from holdshort.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
)
from holdshort.sources.small import create_local_df
from holdshort.sources.table import LoadStep, Table
from tests.support import collect_sorted_rows, collect_sorted_values


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(MissingTableError):
        table.read()


def test_append_adds_and_overwrite_replaces(spark, table):
    table.append(spark.range(2))
    table.append(spark.range(1))
    assert collect_sorted_values(table.read(), "id") == [0, 0, 1]
    table.overwrite(table.read().select((col("id") + 5).alias("other")))
    assert collect_sorted_values(table.read(), "other") == [5, 5, 6]


def test_reads_have_snapshot_isolation(spark, table):
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.overwrite(spark.range(7, 8))
    assert (
        collect_sorted_values(snapshot_df, "id")
        == collect_sorted_values(table.read(table.version(0)), "id")
        == [0, 1]
    )


def test_columns_are_matched_by_name(spark, table):
    table.append(create_local_df(spark, [(1, "a")], "x INT, y STRING"))
    table.append(create_local_df(spark, [("b", 2)], "y STRING, x INT"))
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    "columns", [["id", "1 AS extra"], ["int(id) AS id"], ["id AS other"]]
)
def test_append_rejects_schema_mismatch(spark, table, columns):
    table.append(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        table.append(spark.range(1).selectExpr(*columns))
    assert table.version().number == 0


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(spark.range(1))
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id = 99, raise_error('stop'), id) AS id"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df)
    assert collect_sorted_values(table.read(), "id") == [0]


def test_writes_are_idempotent_per_load_step(spark, table):
    for step in (
        LoadStep("a", 0),
        LoadStep("a", 0),
        LoadStep("a", 1),
        LoadStep("b", 0),
        LoadStep("a", 0),
    ):
        table.append(spark.range(1), step=step)
    table.overwrite(spark.range(9), LoadStep("b", 0))
    assert table.read().count() == 3


def test_publish_from_stale_version_raises_concurrent_write_error(spark, table):
    table.append(spark.range(1))
    base_version = table.version()
    staged_segments = table.stage(spark.range(10, 11), base_version)
    table.append(spark.range(1, 2))
    with pytest.raises(ConcurrentWriteError):
        table.publish(base_version.changed(add=staged_segments))
    assert collect_sorted_values(table.read(), "id") == [0, 1]


def test_partition_values_round_trip(spark, table):
    partition_values = [
        "J1",
        "j1",
        "J1 ",
        " J1",
        "007",
        "1.50",
        "a/b",
        "%41",
        "x=y",
        "*",
        "{a,b}",
        "}",
        "é",
    ]
    df = create_local_df(
        spark, enumerate([*partition_values, None]), "id INT, part STRING"
    )
    table.append(df, partition_by=["part"])
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_empty_table_preserves_schema(spark, table):
    table.append(
        create_local_df(spark, [], "part STRING, id INT"), partition_by=["part"]
    )
    assert table.read().dtypes == [("part", "string"), ("id", "int")]
    assert table.read().count() == 0


def test_latest_version_lookup_avoids_listing_all_versions(spark, table):
    table.append(spark.range(1))
    for version_number in range(1, 40):
        table.publish(table.version())
        assert Table(spark, table.path).version().number == version_number
    reader = Table(spark, table.path)
    with patch.object(reader.folder, "has", wraps=reader.folder.has) as exists_spy:
        reader.version()
    assert exists_spy.call_count <= 12
