"""Bronze layer: every raw export record with a valid flight date, plus its parsed ``date``.

Bronze is the widest table, so ingestion avoids shuffling it. It is partitioned by ``batch_id``,
the index of the row's batch within its load.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when
from pyspark.sql.types import StructType

from holdshort.errors import StrictLoadError
from holdshort.functions.flights import parse_flight_date
from holdshort.operators.batches import (
    DAYS_PER_BATCH,
    plan_day_batches,
    plan_delivery_batches,
)
from holdshort.operators.cleaning import validate_parseable
from holdshort.sources import csv
from holdshort.sources.csv_types import resolve_declared_schema, infer_schema
from holdshort.sources.schemas import FLIGHT_SCHEMA
from holdshort.sources.scratch import workspace
from holdshort.sources.small import fetch_summary
from holdshort.sources.table import LoadStep, Table

log = logging.getLogger(__name__)

PARTITION_BY = ("batch_id",)
BATCHES_PER_PASS = 16


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a single call: rows loaded, and rows skipped by reason."""

    loaded_rows: int = 0
    left_out: Mapping[str, int] = field(default_factory=dict)


def _with_valid_date(flights: DataFrame) -> DataFrame:
    return flights.withColumn("date", parse_flight_date()).where(
        col("date").isNotNull()
    )


def _with_single_batch_id(flights: DataFrame) -> DataFrame:
    return _with_valid_date(flights).withColumn("batch_id", lit(0))


def _assign_batch_ids(flights: DataFrame, batches: Sequence[Row]) -> DataFrame:
    """Assign ``batch_id`` by date range, using a pushdown filter and a CASE instead of a join."""
    day = col("flightdate")
    in_range = flights.where(
        day.between(str(batches[0].first_day), str(batches[-1].last_day))
    )
    cases = (when(day <= str(batch.last_day), batch.batch_id) for batch in batches)
    return _with_valid_date(in_range).withColumn("batch_id", coalesce(*cases))


def _write_batches(
    df: DataFrame, bronze: Table, steps: Mapping[int, LoadStep | None]
) -> None:
    """Write several batches in one pass, then commit each as a separate table version."""
    version = bronze.base_for(df, PARTITION_BY)
    files_by_partition = version.only(bronze.stage(df, version)).partitions()
    for batch_id, step in steps.items():
        batch_files = files_by_partition.get(f"batch_id={batch_id}", ())
        version = bronze.publish(version.changed(add=batch_files, step=step))


def _build_batch_step(
    load: str | None, batches: Sequence[Row], batch_id: int
) -> LoadStep | None:
    """Build a named load's step from the date ranges and row counts of batches up to this one."""
    summaries = [
        f"{batch.row_count} rows of {batch.first_day}/{batch.last_day}"
        for batch in batches
    ]
    return (
        LoadStep(load, batch_id, ", ".join(summaries[: batch_id + 1]) or "no rows")
        if load
        else None
    )


def load_in_batches(
    flights: DataFrame,
    bronze: Table,
    days_per_batch: int = DAYS_PER_BATCH,
    *,
    load: str | None = None,
    batches_per_pass: int = BATCHES_PER_PASS,
    strict: bool = False,
) -> LoadReport:
    """Append an export to bronze in batches of flight dates, creating the table if needed.

    Pass a name in ``load`` to make the load resumable: a rerun with the same name skips committed
    batches, or fails if their date ranges or row counts have changed. Without a name, a rerun
    appends the export again.

    Each pass over the export writes ``batches_per_pass`` batches. A higher value means fewer
    passes but more work to repeat after a failure. ``strict`` rejects an export with an
    unparseable date or departure time before anything is written.
    """
    base_version = bronze.base_for(_with_single_batch_id(flights), PARTITION_BY)
    if strict:
        validate_parseable(flights)
    plan = plan_day_batches(flights, days_per_batch).collect()
    batches = sorted(batch for batch in plan if batch.batch_id is not None)
    last_committed = base_version.progress.get(load, -1)
    is_resumed = base_version.includes(_build_batch_step(load, batches, last_committed))
    pending = batches[last_committed + 1 :] if is_resumed else batches
    for start in range(0, len(pending), batches_per_pass):
        chunk = pending[start : start + batches_per_pass]
        steps = {
            batch.batch_id: _build_batch_step(load, batches, batch.batch_id)
            for batch in chunk
        }
        _write_batches(_assign_batch_ids(flights, chunk), bronze, steps)
    if not bronze.exists():
        bronze.publish(base_version)

    undated_count = sum(batch.row_count for batch in plan if batch.batch_id is None)
    report = LoadReport(
        sum(batch.row_count for batch in pending), {"undated": undated_count}
    )
    log.info("%s: %d batches written, %s", bronze.path, len(pending), report)
    return report


def append(
    flights: DataFrame, bronze: Table, step: LoadStep | None = None
) -> LoadReport:
    """Append flights to bronze as a single batch in one pass, creating the table if needed.

    Rows are not merged or deduplicated. Input that does not match the table schema is rejected.
    """
    if bronze.has_taken(step):
        return LoadReport()
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = F.count("*").alias("rows")
    batch = _with_single_batch_id(flights.observe(input_metrics, row_count)).observe(
        output_metrics, row_count
    )
    bronze.append(batch, PARTITION_BY, step)

    report = LoadReport(
        output_metrics.get["rows"],
        {"undated": input_metrics.get["rows"] - output_metrics.get["rows"]},
    )
    log.info("%s: %s", bronze.path, report)
    return report


def append_deliveries(
    feed: DataFrame, bronze: Table, *, new_days_only: bool = False
) -> LoadReport:
    """Append each delivery in a feed as `append` would, oldest first, but in a single pass.

    With ``new_days_only``, a delivery adds only dates not yet in bronze, so reloading it is
    idempotent.
    """
    base_version = bronze.base_for(
        _with_single_batch_id(feed.drop("delivered_on")), PARTITION_BY
    )
    loaded_days = bronze.read(base_version).select("date") if new_days_only else None
    plan = fetch_summary(
        plan_delivery_batches(feed, loaded_days), "days in the deliveries"
    )
    days_to_load = bronze.spark.createDataFrame(plan).where(col("outcome") == "loaded")
    df = (
        _with_valid_date(feed)
        .join(days_to_load, ["delivered_on", "date"])
        .select(*base_version.schema.names)
    )
    _write_batches(
        df, bronze, dict.fromkeys(sorted(plan["batch_id"].unique().to_pylist()))
    )

    outcome_counts = plan.to_pandas().groupby("outcome")["row_count"].sum().to_dict()
    report = LoadReport(outcome_counts.pop("loaded", 0), outcome_counts)
    log.info("%s: %s", bronze.path, report)
    return report


def _observe_reject_counts(parsed: DataFrame, observation: Observation) -> DataFrame:
    reason_col = col(csv.REASON_COLUMN)
    count_exprs = (
        count_if(reason_col == reason).alias(reason) for reason in csv.REJECT_REASONS
    )
    return parsed.observe(observation, *count_exprs)


def _get_known_schema(bronze: Table) -> StructType:
    return bronze.version().schema if bronze.exists() else FLIGHT_SCHEMA


@contextmanager
def _stage_parsed_export(
    export: csv.Export, schema: StructType
) -> Iterator[tuple[DataFrame, dict]]:
    """Stage the parsed export as temporary Parquet and yield it with reject counts by reason."""
    reject_metrics = Observation()
    parsed = _observe_reject_counts(
        csv.parse_fields(export.split(), schema), reject_metrics
    )
    rejected_text = when(col(csv.REASON_COLUMN).isNotNull(), col("line"))
    with workspace(export.spark, "csv") as staging:
        yield staging.store(
            parsed.withColumn("line", rejected_text)
        ), reject_metrics.get


def append_csv(
    export: csv.Export,
    bronze: Table,
    rejects: Table | None = None,
    step: LoadStep | None = None,
    file_column: str | None = None,
) -> LoadReport:
    """`append` valid CSV records, counting invalid ones and optionally writing them to ``rejects``.

    Columns are resolved from each file's header. Those in neither the flight nor the bronze schema
    remain strings, since later files could conflict with an inferred type. ``file_column`` names
    the column that stores each row's source file name.
    """
    if bronze.has_taken(step):
        return LoadReport()
    schema = resolve_declared_schema(export, _get_known_schema(bronze))
    if rejects is None:
        reject_metrics = Observation()
        parsed = _observe_reject_counts(
            csv.parse_fields(export.split(), schema), reject_metrics
        )
        report = append(csv.get_valid_records(parsed, file_column), bronze, step)
        reject_counts = reject_metrics.get
    else:
        with _stage_parsed_export(export, schema) as (parsed, reject_counts):
            flights = csv.get_valid_records(parsed, file_column)
            bronze.base_for(_with_single_batch_id(flights))
            # Commit bronze last, so its recorded step implies that both tables were written.
            quarantine(parsed, rejects, step)
            report = append(flights, bronze, step)
    log.info("%s: lines rejected: %s", bronze.path, reject_counts)
    return replace(report, left_out=reject_counts)


def quarantine(parsed: DataFrame, rejects: Table, step: LoadStep | None = None) -> None:
    """Append invalid lines to the ``rejects`` table with their source file and reject reason."""
    rejects.append(csv.rejected(parsed), step=step)


def ingest_parquet(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    days_per_batch: int = DAYS_PER_BATCH,
    *,
    load: str | None = None,
    strict: bool = False,
) -> LoadReport:
    """Load all columns of a Parquet export into bronze using `load_in_batches`."""
    export = spark.read.parquet(source_path)
    bronze = Table(spark, bronze_path)
    return load_in_batches(export, bronze, days_per_batch, load=load, strict=strict)


def ingest_csv(
    spark: SparkSession,
    source_path: str,
    bronze_path: str,
    days_per_batch: int = DAYS_PER_BATCH,
    *,
    load: str | None = None,
    strict: bool = False,
    quarantine_path: str | None = None,
) -> LoadReport:
    """Load all columns named in a CSV export's headers into bronze using `load_in_batches`.

    Flight columns and existing bronze columns keep their types; other types are inferred.
    Batching scans the export more than once, so the CSV is first parsed and staged as Parquet.
    ``strict`` also rejects an export with a malformed line.
    """
    export = csv.Export.at(spark, source_path)
    bronze = Table(spark, bronze_path)
    with _stage_parsed_export(
        export, infer_schema(export, _get_known_schema(bronze))
    ) as (parsed, reject_counts):
        if strict and any(
            count for reason, count in reject_counts.items() if reason != "missing_date"
        ):
            raise StrictLoadError(
                f"{source_path} has lines that cannot be read: {reject_counts}"
            )
        step = LoadStep(load, extent=f"the rejects {reject_counts}") if load else None
        should_quarantine = quarantine_path and not Table(
            spark, quarantine_path
        ).has_taken(step)
        flights = csv.get_valid_records(parsed)
        report = load_in_batches(
            flights, bronze, days_per_batch, load=load, strict=strict
        )
        if should_quarantine:
            quarantine(parsed, Table(spark, quarantine_path), step)
    log.info("%s: lines rejected: %s", bronze.path, reject_counts)
    return replace(report, left_out=reject_counts)
