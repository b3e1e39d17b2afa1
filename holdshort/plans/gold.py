"""Gold layer: full and incremental builds of mean-delay marts and labelled features from silver."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES
from holdshort.operators.marts import (
    select_features,
    compute_mean_delays,
    compute_running_delays,
)
from holdshort.session import run_concurrently
from holdshort.sources.table import News, Table


@dataclass(frozen=True)
class DelayMart:
    """A table of mean arrival and departure delay per group of flights."""

    path: str
    group_by: Sequence[str]

    def rows(self, silver: DataFrame) -> DataFrame:
        """Compute the mean delays per group from silver."""
        return compute_mean_delays(silver, self.group_by)

    def take(self, silver: DataFrame, changes: News, table: Table) -> None:
        """Add new silver rows to each group's count and sums, or rebuild on a full refresh."""
        previous_totals = table.read() if changes.increment else None
        table.overwrite(
            compute_running_delays(silver, self.group_by, previous_totals), changes.step
        )


@dataclass(frozen=True)
class FeatureMart:
    """The feature table for training; ``is_delayed`` flags delays at or above the threshold."""

    path: str
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES

    def rows(self, silver: DataFrame) -> DataFrame:
        """Select the features and label from silver."""
        return select_features(silver, self.threshold_minutes)

    def take(self, silver: DataFrame, changes: News, table: Table) -> None:
        """Append features for new silver rows, or overwrite the table on a full refresh."""
        write = table.append if changes.increment else table.overwrite
        write(self.rows(silver), step=changes.step)


Mart = DelayMart | FeatureMart


def write_mart(silver: DataFrame, mart: Mart) -> Table:
    """Rebuild a mart from the given silver rows, overwriting its table."""
    table = Table(silver.sparkSession, mart.path)
    table.overwrite(mart.rows(silver))
    return table


def build_gold(
    spark: SparkSession, silver_path: str, marts: Sequence[Mart]
) -> list[Table]:
    """Rebuild all marts concurrently from a single snapshot of the silver table.

    Each mart scans only the few columns it needs, which is cheaper than caching silver.
    """
    silver = Table(spark, silver_path).read()
    return run_concurrently(
        spark, [partial(write_mart, silver, mart) for mart in marts]
    )


def update_gold(spark: SparkSession, silver_path: str, marts: Sequence[Mart]) -> None:
    """Incrementally update each mart with the silver rows added since its last update.

    A mart gets a full refresh if it is new, if `build_gold` has overwritten it, or if maintenance
    has rewritten silver's files. Delay marts also store each group's ``flight_count`` and sums.
    """

    def update_mart(mart: Mart) -> None:
        silver = Table(spark, silver_path)
        table = Table(spark, mart.path)
        changes = silver.news_for(table)
        mart.take(silver.read(changes.version), changes, table)

    run_concurrently(spark, [partial(update_mart, mart) for mart in marts])
