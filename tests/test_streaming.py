"""Check that streaming jobs match batch results after incremental input and micro-batch replay."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from holdshort.models.linear import LinearClassifier
from holdshort.plans import silver, upkeep
from holdshort.plans.lakehouse import (
    ROUTE_MART,
    Storage,
    refresh_gold,
    count_table_rows,
)
from holdshort.queries import sql, streams
from holdshort.queries.bronze import CSV_REJECTED_LINES_SQL
from holdshort.sources.datasets import dataset_path, read_dataset
from holdshort.sources.table import Table
from holdshort.streaming import jobs
from holdshort.streaming.sinks import TableSink
from holdshort.streaming.sources import read_file_path_stream, read_parquet_stream
from tests.support import (
    HEADER,
    assert_matches_sql,
    csv_line,
    get_final_plan,
    make_flight,
    collect_sorted_rows,
    collect_sorted_values,
)


class FailsAfterPublishing(Table):
    """Table that raises after committing rows, before the stream can checkpoint the batch."""

    def publish(self, new_version):
        super().publish(new_version)
        raise ConnectionError


def run_in_stages(table, write_initial, write_remaining, start_query):
    write_initial()
    start_query(TableSink(table)).awaitTermination()
    write_remaining()
    with pytest.raises(StreamingQueryException):
        start_query(
            TableSink(FailsAfterPublishing(table.spark, table.path))
        ).awaitTermination()
    for _ in range(2):
        start_query(TableSink(table)).awaitTermination()
    return table.read()


@pytest.fixture
def streamed(spark, odd_dir, table, tmp_path):
    """Return a function that streams a dataset through a job, matching rows first, then the rest."""
    input_dir = str(tmp_path / "inbox")

    def run_stream(dataset, initial_filter, job):
        df = read_dataset(spark, odd_dir, dataset)
        return run_in_stages(
            table,
            lambda: df.where(initial_filter).write.parquet(input_dir),
            lambda: df.where(~initial_filter).write.mode("append").parquet(input_dir),
            lambda sink: job(read_parquet_stream(spark, input_dir, df.schema), sink),
        )

    return run_stream


def first_delivery():
    return col("delivered_on") == date(2024, 3, 2)


def test_csv_files_are_ingested_exactly_once(spark, odd_dir, table, tmp_path):
    lines_pdf = (
        read_dataset(spark, odd_dir, "flight_csv_lines").orderBy("line_no").toPandas()
    )
    files = list(lines_pdf.groupby("file_name")["line"])
    input_dir = Path(tmp_path, "inbox")
    quarantine_table = Table(spark, str(tmp_path / "rejects"))
    input_dir.mkdir()

    def write_files(new_files):
        for name, content in new_files:
            (input_dir / name).write_text("\n".join(content))

    result_df = run_in_stages(
        table,
        lambda: write_files(files[:1]),
        lambda: write_files(files[1:]),
        lambda sink: jobs.ingest_files(
            read_file_path_stream(spark, str(input_dir), 1), sink, quarantine_table
        ),
    )
    assert_matches_sql(
        result_df.drop("batch_id"), f"WITH {sql.CSV_RECORDS_CTE} FROM records", odd_dir
    )
    expected_sql = f"SELECT line, reason FROM ({CSV_REJECTED_LINES_SQL})"
    assert_matches_sql(quarantine_table.read().drop("file_name"), expected_sql, odd_dir)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


@pytest.mark.parametrize("header", [f"{HEADER},Gate", HEADER.replace("Year", "Gate")])
def test_stream_fails_on_bronze_schema_mismatch(spark, inbox, table, tmp_path, header):
    quarantine_table = Table(spark, str(tmp_path / "rejects"))

    def write_and_ingest(name, *lines):
        (inbox / name).write_text("\n".join(lines))
        file_stream = read_file_path_stream(spark, str(inbox))
        jobs.ingest_files(
            file_stream, TableSink(table), quarantine_table
        ).awaitTermination()

    swapped_header = HEADER.replace("ArrDelay", "DepDelay").replace(
        "DepDelay", "ArrDelay", 1
    )
    write_and_ingest("a b.csv", swapped_header, csv_line(make_flight()))
    with pytest.raises(StreamingQueryException, match="SchemaMismatchError"):
        write_and_ingest("b.csv", header, f"{csv_line(make_flight())},7", "2024,x")
    assert collect_sorted_rows(table.read(), "depdelayminutes", "arrdelayminutes") == [
        (20, 5)
    ]
    assert quarantine_table.read().isEmpty()


def test_lakehouse_stream_resumes_after_layer_failures_and_maintenance(
    spark, inbox, tmp_path
):
    storage = Storage(str(tmp_path / "lakehouse"))
    original_publish = Table.publish

    def write_file(index):
        """Write a CSV with flights numbered `index`, `index + 1` and null, and a malformed line."""
        flights = (
            make_flight(number=number, arrdelayminutes=index)
            for number in (index, index + 1, None)
        )
        (inbox / f"{index}.csv").write_text(
            "\n".join([HEADER, *map(csv_line, flights), "2024,x"])
        )

    def run_stream(failing_path=None):
        def publish_or_fail(table, new_version):
            if table.path == failing_path:
                raise ConnectionError
            return original_publish(table, new_version)

        with patch.object(Table, "publish", publish_or_fail):
            jobs.maintain_lakehouse(
                read_file_path_stream(spark, str(inbox)), storage
            ).awaitTermination()

    def assert_lakehouse_state(file_count):
        silver_count = 2 * file_count + 1
        total_delay = file_count * (file_count - 1)
        assert list(count_table_rows(spark, storage).values()) == [
            3 * file_count,
            silver_count,
            1,
            file_count + 2,
            silver_count,
        ]
        assert (
            collect_sorted_values(Table(spark, storage.quarantine).read(), "line")
            == ["2024,x"] * file_count
        )
        mart_df = Table(spark, storage.gold(ROUTE_MART)).read()
        assert collect_sorted_rows(mart_df, "flight_count", "avg_arr_delay") == [
            (silver_count, total_delay / silver_count)
        ]

    write_file(0)
    run_stream()
    write_file(2)
    write_file(1)
    for path in (storage.bronze, storage.silver, storage.gold(ROUTE_MART)):
        with pytest.raises(StreamingQueryException):
            run_stream(failing_path=path)
    run_stream()
    assert_lakehouse_state(3)
    upkeep.maintain(spark, storage.silver)
    write_file(3)
    run_stream()
    assert_lakehouse_state(4)
    refresh_gold(spark, storage)
    write_file(4)
    run_stream()
    assert_lakehouse_state(5)


def test_small_score_batch_shuffles_only_matching_flights(spark, odd_dir):
    with patch.object(
        jobs, "confusion_metrics", wraps=jobs.confusion_metrics
    ) as metrics_spy:
        streams.stream_classifier_counts(spark, odd_dir)
    plan = get_final_plan(metrics_spy.call_args.args[0])
    plan_above_scan = plan[: plan.index("arrdelayminutes#", plan.index("LeftSemi"))]
    assert "Exchange" not in plan_above_scan.rpartition("BroadcastHashJoin")[2]


def test_streamed_deliveries_match_sequential_batch_merges(
    spark, odd_dir, streamed, tmp_path
):
    batch_table = Table(spark, str(tmp_path / "batch"))
    silver.merge_deliveries(read_dataset(spark, odd_dir, "flight_updates"), batch_table)
    result_df = streamed("flight_updates", first_delivery(), jobs.merge_deliveries)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(batch_table.read())


def test_delay_mart_counts_each_flight_exactly_once(odd_dir, streamed):
    result_df = streamed("flight_updates", first_delivery(), jobs.maintain_delay_mart)
    assert_matches_sql(result_df, streams.STREAM_ROUTE_MART_SQL, odd_dir)


def test_feature_rows_are_appended_exactly_once(odd_dir, streamed):
    result_df = streamed("flight_updates", first_delivery(), jobs.append_features)
    assert_matches_sql(result_df, streams.STREAM_FEATURE_MART_SQL, odd_dir)


def test_stream_reads_multi_file_dataset(spark, odd_dir, tmp_path):
    updates_df = read_dataset(spark, odd_dir, "flight_updates")
    updates_df.repartition(3).write.parquet(
        dataset_path(str(tmp_path), "flight_updates")
    )
    result_df = streams.stream_feature_mart(spark, str(tmp_path))
    assert_matches_sql(result_df, streams.STREAM_FEATURE_MART_SQL, odd_dir)


def test_flights_are_scored_exactly_once(spark, odd_dir, streamed):
    model = LinearClassifier.named(
        read_dataset(spark, odd_dir, "model_weights"), "logreg"
    )
    result_df = streamed(
        "flights",
        col("record_id") < 300,
        lambda flights_df, sink: jobs.append_scores(
            flights_df, model, sink, ["record_id"]
        ),
    )
    assert_matches_sql(result_df, streams.STREAM_SCORE_FLIGHTS_SQL, odd_dir)


def test_scores_are_counted_exactly_once(spark, odd_dir, streamed):
    flights_df = read_dataset(spark, odd_dir, "flights")
    result_df = streamed(
        "model_scores",
        col("record_id") < 300,
        lambda scores_df, sink: jobs.maintain_classifier_metrics(
            scores_df, flights_df, sink
        ),
    )
    counts_df = result_df.drop("precision", "recall")
    assert_matches_sql(counts_df, streams.STREAM_CLASSIFIER_COUNTS_SQL, odd_dir)
