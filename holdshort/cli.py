"""Command-line interface with one subcommand per job, all sharing one storage root."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from holdshort.errors import HoldshortError
from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES, is_delayed
from holdshort.models.examples import ALL_FEATURES, LABEL_COLUMN
from holdshort.models.linear import top_features
from holdshort.operators.batches import DAYS_PER_BATCH, summarize_export
from holdshort.operators.cleaning import to_silver
from holdshort.operators.file_reports import RETENTION
from holdshort.operators.merge import FLIGHT_KEY, MERGE_KEY
from holdshort.operators.splits import SEED, TEST_FRACTION
from holdshort.plans import experiments, lakehouse, scoring, silver, upkeep
from holdshort.plans.gold import DelayMart, build_gold
from holdshort.plans.training import CLASSIFIER, REGRESSOR
from holdshort.session import build_session
from holdshort.sources import csv
from holdshort.sources.csv_types import resolve_declared_schema
from holdshort.sources.table import Table
from holdshort.streaming.jobs import ingest_files, maintain_lakehouse
from holdshort.streaming.sinks import TableSink
from holdshort.streaming.sources import read_file_path_stream

log = logging.getLogger("holdshort")

SCORES_TABLE = "scores"
MAX_DISPLAY_ROWS = 100


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _read_export(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "parquet":
        return spark.read.parquet(args.source)
    export = csv.Export.at(spark, args.source)
    return csv.get_valid_records(
        csv.parse_fields(export.split(), resolve_declared_schema(export))
    )


def _run(spark: SparkSession, args: Namespace) -> None:
    """Process an export through all layers, train both models, and print expired directories."""
    report = lakehouse.run_all(
        spark,
        args.source,
        args.storage.root,
        source_format=args.format,
        days_per_batch=args.days_per_batch,
        threshold_minutes=args.threshold,
        load=args.load,
    )
    for path in report.expired:
        print(path)


def _show_summary(spark: SparkSession, args: Namespace) -> None:
    """Show an export's row, day and batch counts without ingesting it."""
    _show(summarize_export(_read_export(spark, args), args.days_per_batch))


def _load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Load an export into bronze, batched by flight date."""
    options = {
        "days_per_batch": args.days_per_batch,
        "load": args.load,
        "strict": args.strict,
    }
    lakehouse.ingest(spark, args.source, args.storage, args.format, **options)


def _stream_to_bronze(spark: SparkSession, args: Namespace) -> None:
    """Stream new CSV files from a directory into bronze, ingesting each exactly once."""
    bronze_sink = TableSink(Table(spark, args.storage.bronze), interval=args.interval)
    quarantine = Table(spark, args.storage.quarantine)
    ingest_files(
        read_file_path_stream(spark, args.source), bronze_sink, quarantine
    ).awaitTermination()


def _stream_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Stream new CSV files from a directory through bronze, silver and gold, each exactly once."""
    file_stream = read_file_path_stream(spark, args.source)
    maintain_lakehouse(
        file_stream, args.storage, args.threshold, args.interval
    ).awaitTermination()


def _update_silver(spark: SparkSession, args: Namespace) -> None:
    """Clean new bronze records and merge them into silver."""
    job = silver.build_silver if args.all else silver.update_silver
    options = {"key": args.key, "partition_by": args.partition_by}
    job(spark, args.storage.bronze, args.storage.silver, **options)


def _explain(spark: SparkSession, args: Namespace) -> None:
    """Show the cleaning query's plan, including column pruning and predicate pushdown."""
    to_silver(Table(spark, args.storage.bronze).read()).explain("formatted")


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Cluster and compact silver, and print expired silver and mart directories."""
    retention = timedelta(hours=args.retention_hours)
    for path in lakehouse.run_maintenance(
        spark, args.storage, args.cluster_by, retention
    ):
        print(path)


def _build_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the delay marts and the feature mart."""
    custom_marts = [
        DelayMart(args.storage.gold(name), columns) for name, *columns in args.mart
    ]
    build_gold(
        spark,
        args.storage.silver,
        [*args.storage.marts(args.threshold).values(), *custom_marts],
    )


def _train(spark: SparkSession, args: Namespace) -> None:
    """Tune, fit, evaluate and save both models, and show their most important features."""
    options = {
        "features": args.features,
        "test_share": args.test_share,
        "seed": args.seed,
    }
    for name, result in lakehouse.train_models(spark, args.storage, **options).items():
        print(f"{name}, saved in {result.run.folder}")
        _show(top_features(result.search.model.weights))


def _show_runs(spark: SparkSession, args: Namespace) -> None:
    """Show the parameters and metrics of each model's latest run."""
    for model_spec in (CLASSIFIER, REGRESSOR):
        experiment = model_spec.experiment(spark, args.storage.models)
        runs = experiment.runs()
        _show(runs.where(runs.run_id == experiment.latest_run().run_id))


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Tune linear and tree models on a sample of the feature mart, and compare them."""
    examples = lakehouse.read_examples(spark, args.storage)
    key = lakehouse.ROW_KEY
    options = {"sample_size": args.sample_size, "seed": args.seed}
    if args.models == "regressors":
        _show(experiments.compare_regressors(examples, key, **options))
    else:
        relabelled = examples.withColumn(
            LABEL_COLUMN, is_delayed(experiments.THRESHOLD_MINUTES)
        )
        _show(experiments.compare_classifiers(relabelled, key, **options))


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score an export with the latest models and overwrite the gold scores table."""
    models = scoring.load_latest_models(spark, args.storage.models)
    scores = scoring.score(_read_export(spark, args), *models, keep=FLIGHT_KEY)
    Table(spark, args.storage.gold(SCORES_TABLE)).overwrite(scores)


COLUMN_LIST_OPTIONS = {"nargs": "+", "metavar": "COLUMN"}
ARGUMENTS = {
    "source": dict(help="a file, folder or pattern"),
    "storage": dict(type=lakehouse.Storage, help="the lakehouse's root folder"),
    "models": dict(choices=("classifiers", "regressors")),
    "--format": dict(choices=lakehouse.SOURCE_FORMATS, default="csv"),
    "--days-per-batch": dict(type=int, default=DAYS_PER_BATCH),
    "--load": dict(help="a name for this load, which makes it safe to run again"),
    "--strict": dict(
        action="store_true", help="write nothing if any value is unreadable"
    ),
    "--interval": dict(
        help="how often to look, such as '1 minute'; by default only once"
    ),
    "--all": dict(
        action="store_true", help="offer all of bronze, not only what it has gained"
    ),
    "--key": dict(
        COLUMN_LIST_OPTIONS,
        default=MERGE_KEY,
        help="the columns that identify a flight",
    ),
    "--partition-by": dict(
        COLUMN_LIST_OPTIONS, default=silver.PARTITION_BY, help="for a new table"
    ),
    "--cluster-by": dict(COLUMN_LIST_OPTIONS, default=upkeep.CLUSTER_BY),
    "--retention-hours": dict(type=float, default=RETENTION / timedelta(hours=1)),
    "--threshold": dict(
        type=float, default=DELAY_THRESHOLD_MINUTES, help="minutes of a delay"
    ),
    "--mart": dict(action="append", nargs="+", default=[], metavar=("NAME", "COLUMN")),
    "--features": dict(COLUMN_LIST_OPTIONS, default=ALL_FEATURES),
    "--test-share": dict(type=float, default=TEST_FRACTION),
    "--sample-size": dict(type=int, default=experiments.SAMPLE_SIZE),
    "--seed": dict(type=int, default=SEED),
}
COMMANDS = {
    "run": (_run, "source storage --format --days-per-batch --threshold --load"),
    "summary": (_show_summary, "source --format --days-per-batch"),
    "bronze": (
        _load_bronze,
        "source storage --format --days-per-batch --load --strict",
    ),
    "watch": (_stream_to_bronze, "source storage --interval"),
    "follow": (_stream_pipeline, "source storage --interval --threshold"),
    "silver": (_update_silver, "storage --all --key --partition-by"),
    "explain": (_explain, "storage"),
    "maintain": (_maintain, "storage --cluster-by --retention-hours"),
    "gold": (_build_gold, "storage --threshold --mart"),
    "train": (_train, "storage --features --test-share --seed"),
    "runs": (_show_runs, "storage"),
    "compare": (_compare, "models storage --sample-size --seed"),
    "score": (_score, "source storage --format"),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser, using each handler's docstring as its subcommand's help text."""
    parser = ArgumentParser(
        prog="holdshort", description="A flight-delay lakehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments.split():
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(build_session(args.master), args)
    except HoldshortError as error:
        log.error("%s", error)
        return 1
    return 0
