"""Experiment tracking: a table of parameters and metrics, and an artifact directory per run::

<models>/<experiment>/runs/                          one row per run and logged value
<models>/<experiment>/<run id>/model/                the model with its preprocessing
<models>/<experiment>/<run id>/feature_importance/   CSV
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from holdshort.errors import MissingModelError
from holdshort.sources.small import create_local_df
from holdshort.sources.table import Table

LOG_SCHEMA = (
    "experiment STRING, run_id STRING, logged_at TIMESTAMP, kind STRING, key STRING,"
    " text STRING, value DOUBLE"
)


@dataclass(frozen=True)
class Run:
    """A training run and its artifact paths."""

    run_id: str
    folder: str

    @property
    def model_path(self) -> str:
        """Output path for the fitted model."""
        return f"{self.folder}/model"

    @property
    def importance_path(self) -> str:
        """Output path for the feature importances."""
        return f"{self.folder}/feature_importance"


class Experiment:
    """A named group of comparable training runs."""

    def __init__(self, spark: SparkSession, models_path: str, name: str):
        self.name = name
        self._folder = f"{models_path}/{name}"
        self._log = Table(spark, f"{self._folder}/runs")

    def _run(self, run_id: str) -> Run:
        return Run(run_id, f"{self._folder}/{run_id}")

    def new_run(self) -> Run:
        """Allocate a run ID and artifact path. The run is not tracked until it is logged."""
        return self._run(uuid4().hex)

    def log(
        self,
        run: Run,
        params: Mapping[str, str | float],
        metrics: Mapping[str, float | None],
    ) -> None:
        """Log a finished run, storing numbers in column ``value`` and strings in ``text``."""
        run_metadata = (self.name, run.run_id, datetime.now(timezone.utc))
        rows = [
            (
                *run_metadata,
                kind,
                key,
                *((value, None) if isinstance(value, str) else (None, value)),
            )
            for kind, entries in (("param", params), ("metric", metrics))
            for key, value in entries.items()
        ]
        self._log.append(create_local_df(self._log.spark, rows, LOG_SCHEMA).coalesce(1))

    def runs(self) -> DataFrame:
        """Return the parameters and metrics of all logged runs."""
        if not self._log.exists():
            raise MissingModelError(f"experiment {self.name} has no finished run yet")
        return self._log.read()

    def latest_run(self) -> Run:
        """Return the most recently logged run."""
        return self._run(self.runs().agg(max_by("run_id", "logged_at")).first()[0])
