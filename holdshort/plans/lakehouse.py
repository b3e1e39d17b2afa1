"""End-to-end pipeline from an export to trained models. Stages share data only through tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES
from holdshort.models.examples import complete
from holdshort.operators.batches import DAYS_PER_BATCH
from holdshort.operators.file_reports import RETENTION
from holdshort.operators.marts import BY_AIRLINE, BY_ROUTE
from holdshort.operators.splits import with_row_keys
from holdshort.plans.bronze import LoadReport, ingest_csv, ingest_parquet
from holdshort.plans.gold import DelayMart, FeatureMart, Mart, build_gold
from holdshort.plans.silver import update_silver
from holdshort.plans.training import CLASSIFIER, REGRESSOR, TrainingResult, train
from holdshort.plans.upkeep import CLUSTER_BY, maintain, vacuum
from holdshort.session import run_concurrently, spread
from holdshort.sources.scratch import materialize
from holdshort.sources.table import Table

SOURCE_FORMATS = ("csv", "parquet")
ROUTE_MART = "agg_route_mart"
AIRLINE_MART = "agg_airline_mart"
FEATURE_MART = "ml_mart"
ROW_KEY = "row_key"


@dataclass(frozen=True)
class Storage:
    """Paths of the lakehouse tables and models under a single root directory."""

    root: str

    @property
    def bronze(self) -> str:
        """Path of the bronze table, which holds raw records with a parsed date."""
        return f"{self.root}/bronze"

    @property
    def quarantine(self) -> str:
        """Path of the quarantine table, which holds rejected CSV lines."""
        return f"{self.root}/quarantine"

    @property
    def silver(self) -> str:
        """Path of the silver table, which holds cleaned flights."""
        return f"{self.root}/silver"

    @property
    def models(self) -> str:
        """Root path for experiments, their runs and saved models."""
        return f"{self.root}/models"

    def gold(self, mart_name: str) -> str:
        """Return the path of the given gold mart."""
        return f"{self.root}/gold/{mart_name}"

    def marts(
        self, threshold_minutes: float = DELAY_THRESHOLD_MINUTES
    ) -> dict[str, Mart]:
        """Return the standard mart definitions, keyed by name."""
        return {
            ROUTE_MART: DelayMart(self.gold(ROUTE_MART), BY_ROUTE),
            AIRLINE_MART: DelayMart(self.gold(AIRLINE_MART), BY_AIRLINE),
            FEATURE_MART: FeatureMart(self.gold(FEATURE_MART), threshold_minutes),
        }


@dataclass(frozen=True)
class RunReport:
    """A pipeline run's load report, expired folders needing manual removal and training results."""

    loaded: LoadReport
    expired: Sequence[str]
    trained: Mapping[str, TrainingResult]


def ingest(
    spark: SparkSession,
    source_path: str,
    storage: Storage,
    source_format: str,
    **options,
) -> LoadReport:
    """Load an export into bronze, forwarding ``options`` to `load_in_batches`."""
    if source_format not in SOURCE_FORMATS:
        raise ValueError(f"an export is one of {SOURCE_FORMATS}, not {source_format!r}")
    if source_format == "parquet":
        return ingest_parquet(spark, source_path, storage.bronze, **options)
    rejects_path = storage.quarantine
    return ingest_csv(
        spark, source_path, storage.bronze, quarantine_path=rejects_path, **options
    )


def run_maintenance(
    spark: SparkSession,
    storage: Storage,
    cluster_by: Sequence[str] = CLUSTER_BY,
    retention: timedelta = RETENTION,
) -> list[str]:
    """Maintain silver and vacuum the marts. Return the expired folders left by earlier runs."""
    silver = storage.silver
    marts = (Table(spark, mart.path) for mart in storage.marts().values())
    reports = {
        silver: maintain(spark, silver, cluster_by=cluster_by, retention=retention)
    }
    reports |= {mart.path: vacuum(mart, retention) for mart in marts if mart.exists()}
    return [
        f"{path}/{name}"
        for path, report in reports.items()
        for name in report.left_to_remove
    ]


def refresh_gold(
    spark: SparkSession,
    storage: Storage,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
) -> dict[str, Table]:
    """Rebuild the standard marts from the silver table and return them keyed by name."""
    marts = storage.marts(threshold_minutes)
    return dict(zip(marts, build_gold(spark, storage.silver, list(marts.values()))))


def count_table_rows(spark: SparkSession, storage: Storage) -> dict[str, int]:
    """Return the row counts of bronze, silver and each standard mart."""
    mart_paths = {name: mart.path for name, mart in storage.marts().items()}
    paths = {"bronze": storage.bronze, "silver": storage.silver, **mart_paths}

    def count_rows(path: str) -> int:
        return Table(spark, path).read().count()

    return dict(
        zip(
            paths,
            run_concurrently(
                spark, [partial(count_rows, path) for path in paths.values()]
            ),
        )
    )


def read_examples(spark: SparkSession, storage: Storage) -> DataFrame:
    """Read the feature mart's complete rows and add a unique `ROW_KEY` column.

    The mart has no ID column. The generated key is independent of file layout, so a given seed
    reproduces the same split as long as the mart's rows are unchanged.
    """
    mart_df = Table(spark, storage.gold(FEATURE_MART)).read()
    return materialize(spread(with_row_keys(complete(mart_df), ROW_KEY)), "examples")


def train_models(
    spark: SparkSession, storage: Storage, **options
) -> Mapping[str, TrainingResult]:
    """Train the classifier and regressor on the feature mart, forwarding ``options`` to `train`."""
    examples = read_examples(spark, storage)
    specs = (CLASSIFIER, REGRESSOR)
    jobs = [
        partial(train, spec, examples, ROW_KEY, storage.models, **options)
        for spec in specs
    ]
    return {
        spec.name: result for spec, result in zip(specs, run_concurrently(spark, jobs))
    }


def run_all(
    spark: SparkSession,
    source_path: str,
    storage_path: str,
    *,
    source_format: str = "parquet",
    days_per_batch: int = DAYS_PER_BATCH,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
    load: str | None = None,
) -> RunReport:
    """Run the bronze, silver, maintenance and gold stages, then train both delay models.

    Silver is updated incrementally from bronze. Passing a ``load`` name makes the run safe to
    retry, because completed batches are skipped. Without one, the export is appended again.
    """
    storage = Storage(storage_path)
    options = {"days_per_batch": days_per_batch, "load": load}
    load_report = ingest(spark, source_path, storage, source_format, **options)
    update_silver(spark, storage.bronze, storage.silver)
    expired_folders = run_maintenance(spark, storage)
    refresh_gold(spark, storage, threshold_minutes)
    return RunReport(load_report, expired_folders, train_models(spark, storage))
