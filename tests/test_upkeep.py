from datetime import datetime, timedelta, timezone
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdshort.plans import silver, upkeep
from holdshort.queries import sql
from holdshort.queries import upkeep as queries
from holdshort.queries.silver import SILVER_BUILD_SQL
from tests.support import assert_matches_sql, collect_sorted_rows

SMALL_TARGET_BYTES = 30_000


def tomorrow():
    return datetime.now(timezone.utc) + timedelta(hours=25)


@pytest.fixture
def loaded(spark, table):
    """Return a table with many small files, skewed toward one date partition and one route."""
    skewed_df = spark.range(0, 12_000, 1, 20).selectExpr(
        "if(id % 50 < 2, concat('2024-01-0', 2 + id % 50), '2024-01-01') AS flightdate",
        "CASE WHEN id % 3 = 0 THEN 'HOT' WHEN id % 7 > 0 THEN hex(id % 211) END AS route",
        "xxhash64(id) AS filler",
    )
    table.append(skewed_df, partition_by=["flightdate"])
    return table


def assert_clustered(positions_df):
    pdf = positions_df.select(
        "flightdate", "file_name", "file_position", "route"
    ).toPandas()
    pdf["route"] = ("+" + pdf["route"]).fillna("")
    for _, partition_pdf in pdf.sort_values("file_position").groupby("flightdate"):
        routes_per_file = [
            list(file_pdf["route"])
            for _, file_pdf in partition_pdf.groupby("file_name")
        ]
        assert all(routes == sorted(routes) for routes in routes_per_file)
        route_ranges = sorted((routes[0], routes[-1]) for routes in routes_per_file)
        assert all(
            prev_range[1] <= next_range[0]
            for prev_range, next_range in pairwise(route_ranges)
        )


@pytest.mark.parametrize("target_bytes", [SMALL_TARGET_BYTES, upkeep.TARGET_FILE_BYTES])
def test_maintenance_clusters_files_and_preserves_rows(loaded, target_bytes):
    rows_before = collect_sorted_rows(loaded.read())
    assert upkeep.cluster(loaded, target_bytes=target_bytes) == 3
    upkeep.compact(loaded, target_bytes)
    assert collect_sorted_rows(loaded.read()) == rows_before
    assert_clustered(loaded.read(positions=True))
    assert upkeep.cluster(loaded, target_bytes=target_bytes) == 0
    assert upkeep.compact(loaded, target_bytes) == 0


def test_clustering_splits_skewed_route_across_files(loaded):
    upkeep.cluster(loaded, target_bytes=SMALL_TARGET_BYTES)
    hot_route_df = loaded.read(positions=True).where(
        "route = 'HOT' AND flightdate = '2024-01-01'"
    )
    assert hot_route_df.select("file_name").distinct().count() > 1


def test_partition_within_target_size_becomes_one_sorted_file(spark, table):
    ids_df = spark.range(0, 1_200_000, 1, 8)
    partition_df = ids_df.selectExpr(
        "'2024-01-01' AS flightdate", "hex(id % 97) AS route"
    )
    table.append(partition_df, partition_by=["flightdate"])
    upkeep.maintain(spark, table.path)
    assert upkeep.count_data_files(table)[0] == 1
    assert_clustered(table.read(positions=True))


def test_partition_over_max_sort_rows_is_split_regardless_of_byte_size(
    spark, table, monkeypatch
):
    duplicates_df = spark.range(0, 9_000, 1, 8).selectExpr(
        "'a day: 1' AS flightdate", "'HOT' AS route"
    )
    table.append(duplicates_df, partition_by=["flightdate"])
    monkeypatch.setattr(upkeep, "MAX_SORT_ROWS", 3_000)
    upkeep.maintain(spark, table.path)
    assert upkeep.count_data_files(table)[0] == 3
    monkeypatch.undo()
    assert upkeep.compact(table) == upkeep.count_data_files(table)[0] == 1


def test_vacuum_in_new_process_reports_expired_folders_without_deleting(
    loaded, monkeypatch
):
    replaced_folders = [segment.folder for segment in loaded.version().segments]
    upkeep.compact(loaded)
    monkeypatch.setattr("holdshort.sources.table._own_folders", {})
    assert upkeep.vacuum(loaded, now=tomorrow()) == upkeep.VacuumReport(
        [], replaced_folders
    )
    assert all(Path(loaded.path, folder).exists() for folder in replaced_folders)


def test_each_rewrite_batch_preserves_row_count(loaded, monkeypatch):
    monkeypatch.setattr(upkeep, "BYTES_PER_WAVE", 1)
    upkeep.cluster(loaded)
    assert [loaded.read(version).count() for version in loaded.history()] == [
        12_000
    ] * 4


def test_compaction_rewrites_only_partitions_with_new_rows(loaded):
    upkeep.cluster(loaded)
    loaded.append(loaded.read().where("flightdate = '2024-01-02'").orderBy("filler"))
    assert upkeep.compact(loaded) == 1
    assert upkeep.count_data_files(loaded)[0] == 3
    assert_clustered(loaded.read(positions=True))


def test_compaction_splits_large_partition_into_multiple_files(loaded):
    rows_before = collect_sorted_rows(loaded.read())
    upkeep.compact(loaded, SMALL_TARGET_BYTES)
    file_counts = sorted(segment.file_count for segment in loaded.version().segments)
    assert file_counts[:2] == [1, 1] and 1 < file_counts[2] < 10
    assert collect_sorted_rows(loaded.read()) == rows_before


def test_compaction_supports_unpartitioned_table(spark, table):
    table.append(spark.range(0, 40, 1, 4))
    upkeep.compact(table)
    assert upkeep.count_data_files(table) == (1, 5)


def test_vacuum_respects_retention_period(loaded):
    old_snapshot_df = loaded.read()
    upkeep.compact(loaded)
    assert upkeep.vacuum(loaded).removed == []
    assert old_snapshot_df.count() == 12_000
    assert len(upkeep.vacuum(loaded, now=tomorrow()).removed) == 3
    assert upkeep.count_data_files(loaded) == (3, 3)
    assert loaded.read().count() == 12_000


@pytest.mark.parametrize("leftover", ["flightdate=2024-01-01", "_temporary"])
def test_vacuum_reports_but_keeps_orphan_folders_from_other_processes(loaded, leftover):
    orphan_folder = f"data/write_id=earlier/{leftover}"
    Path(loaded.path, orphan_folder).mkdir(parents=True)
    assert upkeep.vacuum(loaded, now=tomorrow()) == upkeep.VacuumReport(
        [], [orphan_folder]
    )
    assert Path(loaded.path, orphan_folder).exists()


def test_route_lookup_prunes_partitions_outside_date_range(loaded):
    expected = (
        loaded.read().where("route = 'HOT' AND flightdate > '2024-01-01'").count()
    )
    for file in Path(loaded.path).glob("data/*/flightdate=2024-01-01/*.parquet"):
        file.write_text("corrupted on purpose, so that reading this file fails")
    assert (
        silver.get_route_flights(loaded, "HOT", "2024-01-02", "2024-01-03").count()
        == expected
    )


def test_clustered_silver_matches_clean_flights(spark, odd_dir):
    clustered_df = queries.silver_cluster_by_route(spark, odd_dir)
    assert_matches_sql(
        clustered_df.drop("file_name", "file_position"), SILVER_BUILD_SQL, odd_dir
    )
    assert_clustered(clustered_df)


def test_compacted_silver_has_one_file_per_partition(spark, odd_dir):
    partition_stats_df = queries.silver_compact(spark, odd_dir)
    expected_sql = f"""
        WITH {sql.CLEAN_FLIGHTS_CTE}, {sql.CLEAN_UPDATES_CTE}
        SELECT flightdate, count(*) AS row_count, sum(arrdelayminutes) AS arr_delay_sum
        FROM (FROM clean UNION ALL BY NAME FROM updates) GROUP BY flightdate
    """
    assert_matches_sql(
        partition_stats_df.select(partition_stats_df.columns[:3]), expected_sql, odd_dir
    )
    assert partition_stats_df.agg(
        F.max("files_before"), F.max("files_after")
    ).first() == (4, 1)


def test_maintenance_stages_preserve_data_and_reclaim_storage(spark, odd_dir):
    stages = queries.silver_maintenance(spark, odd_dir).collect()
    assert (
        len(
            {
                (stage.row_count, stage.arr_delay_sum, stage.live_files)
                for stage in stages
            }
        )
        == 1
    )
    assert [stage.stored_files / stage.live_files for stage in stages] == [
        1,
        2,
        2,
        2,
        1,
    ]
