from datetime import date

import pytest

from holdshort.errors import ChangedLoadError, SchemaMismatchError, StrictLoadError
from holdshort.plans import bronze
from holdshort.plans.bronze import LoadReport
from holdshort.sources.schemas import DATASET_SCHEMAS
from holdshort.sources.table import Table
from tests.support import (
    HEADER,
    csv_line,
    make_flight,
    make_dataframe,
    collect_sorted_rows,
    collect_sorted_values,
)

DAYS = [
    "2024-01-09",
    "2024-01-01",
    "2024-03-01",
    "2024-01-02",
    "2024-01-01",
    "2024-03-02",
]


@pytest.fixture
def export(spark):
    return make_dataframe(
        spark, [make_flight(day) for day in (*DAYS, None, "2024-01-05 00:00:00")]
    )


def test_batches_group_distinct_flight_dates_in_order(export, table):
    report = bronze.load_in_batches(export, table, days_per_batch=2)
    assert report == LoadReport(6, {"undated": 2})
    stored_rows = collect_sorted_rows(table.read(), "flightdate", "batch_id")
    assert stored_rows == list(zip(sorted(DAYS), [0, 0, 0, 1, 1, 2]))
    assert [table.read(version).count() for version in table.history()] == [6, 5, 3]


def test_only_named_loads_are_idempotent(export, table):
    row_counts = [
        bronze.load_in_batches(export, table, load=name).loaded_rows
        for name in ("a", "a", None)
    ]
    assert row_counts == [6, 0, 6]
    assert table.read().count() == 12


def test_named_load_resumes_only_if_committed_batches_are_unchanged(spark, table):
    def load_days(days, days_per_batch=7):
        df = make_dataframe(spark, [make_flight(f"2024-01-{day:02d}") for day in days])
        return bronze.load_in_batches(
            df, table, days_per_batch, load="january"
        ).loaded_rows

    assert (load_days(range(1, 8)), load_days(range(1, 11))) == (7, 3)
    for changed_args in (
        [range(1, 21)],
        [range(1, 11), 5],
        [[1, *range(1, 11)]],
        [range(1, 8)],
        [[]],
    ):
        with pytest.raises(ChangedLoadError):
            load_days(*changed_args)
    assert table.read().count() == 10


@pytest.mark.parametrize("batches_per_pass", [1, 16])
def test_interrupted_load_resumes_from_last_commit(
    export, table, monkeypatch, batches_per_pass
):
    def fail_after_two_commits(version):
        if version.number == 1:
            raise ConnectionError
        return Table.publish(table, version)

    options = {
        "days_per_batch": 1,
        "load": "export",
        "batches_per_pass": batches_per_pass,
    }
    monkeypatch.setattr(table, "publish", fail_after_two_commits)
    with pytest.raises(ConnectionError):
        bronze.load_in_batches(export, table, **options)
    assert collect_sorted_values(table.read(), "flightdate") == sorted(DAYS)[:3]
    committed_segments = table.version().segments

    reopened_table = Table(table.spark, table.path)
    assert bronze.load_in_batches(export, reopened_table, **options).loaded_rows == 3
    assert collect_sorted_values(reopened_table.read(), "flightdate") == sorted(DAYS)
    assert reopened_table.version().segments[:2] == committed_segments


@pytest.mark.parametrize("dirt", [{"flightdate": ""}, {"deptime": "7:05"}])
def test_strict_load_fails_before_writing(spark, table, dirt):
    with pytest.raises(StrictLoadError):
        bronze.load_in_batches(
            make_dataframe(spark, [make_flight(), make_flight(**dirt)]),
            table,
            strict=True,
        )
    assert not table.exists()


def test_strict_load_tolerates_rows_excluded_from_silver(spark, table):
    rows = [make_flight(None), make_flight(deptime="n/a", cancelled=1.0)]
    assert (
        bronze.load_in_batches(
            make_dataframe(spark, rows), table, strict=True
        ).loaded_rows
        == 1
    )


def test_append_rejects_schema_mismatch(export, table):
    assert bronze.append(export, table) == LoadReport(6, {"undated": 2})
    with pytest.raises(SchemaMismatchError):
        bronze.append(export.drop("remarks"), table)


def test_append_deliveries_is_idempotent_with_new_days_only(spark, table):
    deliveries = [
        (2, "2024-01-01"),
        (2, "2024-01-01"),
        (3, "2024-01-01"),
        (3, "2024-01-02"),
    ]
    rows = [
        make_flight(flight_date, delivered_on=date(2024, 2, day))
        for day, flight_date in deliveries
    ]
    updates_df = make_dataframe(spark, rows, DATASET_SCHEMAS["flight_updates"])
    for expected_count in (3, 0):
        report = bronze.append_deliveries(updates_df, table, new_days_only=True)
        assert report == LoadReport(
            expected_count, {"day_loaded_before": 4 - expected_count}
        )
    assert [table.read(version).count() for version in table.history()] == [3, 3, 3, 2]


@pytest.fixture
def csv_export(tmp_path):
    # The second and third data rows are deliberately malformed.
    lines = [
        f"{HEADER},TaxiOut",
        f"{csv_line(make_flight())},12",
        "2024,x",
        f"{csv_line(make_flight('?'))},",
    ]
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    return str(tmp_path / "export.csv")


def test_ingest_csv_keeps_all_columns_and_quarantines_rejects(
    spark, csv_export, table, tmp_path
):
    quarantine = Table(spark, str(tmp_path / "rejects"))
    for _ in range(2):
        report = bronze.ingest_csv(
            spark,
            csv_export,
            table.path,
            load="export",
            quarantine_path=quarantine.path,
        )
    assert report.left_out == {
        "field_count": 1,
        "bad_number": 0,
        "missing_date": 0,
        "bad_date": 1,
    }
    assert collect_sorted_rows(table.read(), "deptime", "taxiout", "date") == [
        ("0705", 12, date(2024, 1, 1))
    ]
    assert collect_sorted_values(quarantine.read(), "reason") == [
        "bad_date",
        "field_count",
    ]


def test_strict_load_fails_on_malformed_lines(spark, csv_export, table):
    with pytest.raises(StrictLoadError):
        bronze.ingest_csv(spark, csv_export, table.path, strict=True)
    assert not table.exists()


@pytest.mark.parametrize("content", ["", HEADER])
def test_empty_export_creates_empty_table(spark, table, tmp_path, content):
    (tmp_path / "export.csv").write_text(content)
    assert (
        bronze.ingest_csv(spark, str(tmp_path / "export.csv"), table.path).loaded_rows
        == 0
    )
    assert table.read().isEmpty()
