import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, lit, sha1, spark_partition_id, when, xxhash64

from holdshort.errors import ChangedLoadError
from holdshort.operators import merge
from holdshort.operators.cleaning import to_silver
from holdshort.operators.merge import Reach
from holdshort.plans import bronze, silver
from holdshort.plans.silver import MergeReport
from holdshort.queries import sql
from holdshort.queries.silver import (
    MERGE_SKIPPED_ROWS_SQL,
    approx_daily_key_counts,
    merge_skipped_rows,
)
from holdshort.sources.datasets import read_dataset
from holdshort.sources.parquet import read_folders
from holdshort.sources.schemas import CARRIER, DATASET_SCHEMAS, FLIGHT_NUMBER
from holdshort.sources.table import LoadStep, Table
from tests.support import (
    SMALL_SCALE_SKEW_CONFIG,
    assert_matches_sql,
    get_final_plan,
    make_flight,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    settings,
    collect_sorted_values,
)


@pytest.fixture(params=[None, "MAX_BROADCAST_KEYS", "MAX_PRUNING_VALUES"])
def any_source_size(request, monkeypatch):
    """Run a test with the default size limits, then zero each one to simulate a large source."""
    if request.param:
        monkeypatch.setattr(merge, request.param, 0)


def test_dep_hour_is_parsed_without_correcting_invalid_times(spark):
    dep_times = [
        "0705",
        "7",
        "705",
        "2400",
        "2415",
        "7:05",
        " 930",
        " ",
        "",
        None,
        "n/a",
    ]
    flights_df = make_dataframe(
        spark,
        [
            make_flight(number=index, deptime=dep_time)
            for index, dep_time in enumerate(dep_times)
        ],
    )
    hours = collect_sorted_rows(to_silver(flights_df), FLIGHT_NUMBER, "dep_hour")
    assert hours == [(0, 7), (1, 7), (2, 70), (3, 0), (4, 24)]


def test_to_silver_derives_day_of_week_and_route(spark):
    flights_df = make_dataframe(
        spark, [make_flight("2024-01-01"), make_flight("2024-01-07", dest=None)]
    )
    assert collect_sorted_rows(to_silver(flights_df), "day_of_week", "route") == [
        (1, "AAABBB"),
        (7, None),
    ]


@pytest.mark.usefixtures("any_source_size")
def test_merge_inserts_only_unmatched_keys(spark, table):
    silver.merge(
        make_dataframe(spark, [make_flight(number=1), make_flight(number=None)]), table
    )
    segments_before = table.version().segments
    source_rows = [
        make_flight(number=1, carrier="K0"),
        *[make_flight(number=2)] * 2,
        make_flight(number=None),
    ]
    assert silver.merge(make_dataframe(spark, source_rows), table) == MergeReport(
        3, clean_rows=4
    )
    assert collect_sorted_values(table.read(), FLIGHT_NUMBER) == [1, 2, 2, None, None]
    assert table.version().segments[: len(segments_before)] == segments_before


@pytest.mark.usefixtures("any_source_size")
def test_merge_reports_counts_when_nothing_is_inserted(spark, table):
    silver.merge(make_dataframe(spark, [make_flight()]), table)
    assert silver.merge(make_dataframe(spark, [make_flight()]), table) == MergeReport(
        0, clean_rows=1
    )
    malformed_df = make_dataframe(
        spark, [make_flight("?"), make_flight("?"), make_flight(deptime="7:05")]
    )
    assert silver.merge(malformed_df, table) == MergeReport(
        unreadable_dates=2, unreadable_hours=1
    )
    assert silver.merge(make_dataframe(spark, []), table) == MergeReport()


def test_merge_on_flight_key_distinguishes_carriers(spark, table):
    for carrier in ("J1", "K0", "J1"):
        silver.merge(
            make_dataframe(spark, [make_flight(carrier=carrier)]),
            table,
            key=merge.FLIGHT_KEY,
        )
    assert collect_sorted_values(table.read(), CARRIER) == ["J1", "K0"]


def test_failed_merge_raises_and_retry_is_idempotent(spark, table, monkeypatch):
    def fail_publish(changed):
        raise ConnectionError

    silver.merge(make_dataframe(spark, [make_flight()]), table)
    source_df = make_dataframe(spark, [make_flight(), make_flight(number=None)])
    monkeypatch.setattr(table, "publish", fail_publish)
    with pytest.raises(ConnectionError):
        silver.merge(source_df, table, step=LoadStep("late"))
    assert table.read().count() == 1
    for _ in range(2):
        silver.merge(source_df, Table(spark, table.path), step=LoadStep("late"))
    assert collect_sorted_values(table.read(), FLIGHT_NUMBER) == [1, None]


def test_update_silver_processes_only_new_bronze_rows(spark, table, tmp_path):
    bronze_table = Table(spark, str(tmp_path / "bronze"))
    for day in ("2024-01-01", "2024-01-02"):
        bronze.append(
            make_dataframe(spark, [make_flight(day), make_flight(day, None)]),
            bronze_table,
        )
        assert silver.update_silver(
            spark, bronze_table.path, table.path
        ) == MergeReport(2, clean_rows=2)
    assert silver.update_silver(spark, bronze_table.path, table.path) == MergeReport()
    assert silver.build_silver(spark, bronze_table.path, table.path) == MergeReport(
        2, clean_rows=4
    )


def test_merge_rejects_replayed_delivery_with_extra_rows(spark, table):
    def make_delivery(flight_numbers):
        rows = [
            make_flight(number=number, delivered_on=date(2024, 2, 2))
            for number in flight_numbers
        ]
        return make_dataframe(spark, rows, DATASET_SCHEMAS["flight_updates"])

    reports = [
        silver.merge_deliveries(make_delivery([1, None]), table).first()
        for _ in range(2)
    ]
    assert [report.inserted_rows for report in reports] == [2, 0]
    with pytest.raises(ChangedLoadError, match="stored 2 rows, but now has 3 rows"):
        silver.merge_deliveries(make_delivery([1, None, 2]), table)


def test_merge_and_route_lookup_prune_date_partitions(spark, table):
    silver.merge(
        make_dataframe(spark, [make_flight(f"2024-01-0{day}") for day in range(1, 10)]),
        table,
    )
    with patch("holdshort.sources.table.read_folders", wraps=read_folders) as read_spy:
        late_df = make_dataframe(
            spark, [make_flight("2024-01-03"), make_flight("2024-01-03", 2)]
        )
        assert silver.merge(late_df, table).inserted_rows == 1
        assert (
            silver.get_route_flights(
                table, "AAABBB", "2024-01-07", "2024-01-08"
            ).count()
            == 2
        )
    scanned_days = [
        [path[-2:] for path in call.args[2]] for call in read_spy.call_args_list
    ]
    assert scanned_days == [["03"], ["07", "08"]]


def test_to_silver_prunes_columns_and_pushes_down_filters(spark, small_dir, capsys):
    to_silver(read_dataset(spark, small_dir, "flights")).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.search(r"ReadSchema: struct<(.*)>", plan)[1].split(",")) == 12
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "EqualTo(cancelled,0.0)" in pushed_filters
        and "IsNotNull(arrdelayminutes)" in pushed_filters
    )


def _keys(spark, row_count, hot_key_interval):
    key_col = (
        when(col("id") % hot_key_interval == 0, -1).otherwise(col("id")).alias("number")
    )
    return spark.range(0, row_count, 1, 8).select(
        key_col, sha1(col("id").cast("string"))
    )


def test_small_source_avoids_shuffle_join(spark):
    plan = get_final_plan(
        Reach.of(_keys(spark, 900, 3), ["number"]).unmatched(_keys(spark, 500, 3))
    )
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_large_source_uses_skew_join_for_hot_key(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 100)
    with settings(spark, SMALL_SCALE_SKEW_CONFIG):
        unmatched_df = Reach.of(_keys(spark, 30_000, 3), ["number"]).unmatched(
            _keys(spark, 3_000, 3)
        )
        assert "skew=true" in get_final_plan(unmatched_df)
        assert unmatched_df.count() == 18_000


def test_keep_earliest_delivery_uses_skew_join_for_hot_key(spark):
    updates_df = _keys(spark, 30_000, 3).withColumn(
        "delivered_on", spark_partition_id()
    )
    with settings(spark, SMALL_SCALE_SKEW_CONFIG):
        assert "skew=true" in get_final_plan(
            merge.keep_earliest_delivery(updates_df, ["number"])
        )


def test_merge_splits_only_skewed_partition_into_multiple_files(spark, table):
    columns = {name: lit(value) for name, value in make_flight().items()}
    columns["flightdate"] = when(col("id") % 100 == 0, "2024-01-01").otherwise(
        "2024-01-02"
    )
    columns[FLIGHT_NUMBER] = xxhash64("id")
    with settings(spark, SMALL_SCALE_SKEW_CONFIG):
        silver.merge(spark.range(0, 30_000, 1, 8).withColumns(columns), table)
    small_partition_files, skewed_partition_files = (
        segment.file_count for segment in table.version().segments
    )
    assert small_partition_files == 1 < skewed_partition_files


@pytest.mark.usefixtures("any_source_size")
def test_skipped_rows_are_independent_of_source_size(spark, odd_dir):
    assert_matches_sql(
        merge_skipped_rows(spark, odd_dir), MERGE_SKIPPED_ROWS_SQL, odd_dir
    )


@pytest.mark.parametrize("datasets", ["data_dir", "odd_dir"])
def test_approx_key_counts_are_within_tolerance(spark, request, datasets):
    dataset_dir = request.getfixturevalue(datasets)
    _, rows = run_sql(
        f"WITH {sql.CLEAN_FLIGHTS_CTE} SELECT flightdate, {FLIGHT_NUMBER}, route FROM clean",
        dataset_dir,
    )
    estimates = approx_daily_key_counts(spark, dataset_dir).collect()
    assert len(estimates) == len({day for day, _, _ in rows}) + 1
    for estimate in estimates:
        group_rows = [row for row in rows if estimate.flightdate in (None, row[0])]
        keys = {(day, number) for day, number, _ in group_rows if number is not None}
        routes = {route for _, _, route in group_rows} - {None}
        assert estimate.row_count == len(group_rows)
        assert estimate[2:] == pytest.approx((len(keys), len(routes)), rel=0.03)
