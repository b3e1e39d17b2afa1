"""Gold table transformations and cross-layer reconciliation."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit

from holdshort.functions.flights import DELAY_THRESHOLD_MINUTES, is_delayed
from holdshort.sources.schemas import CARRIER, FLIGHT_NUMBER

BY_ROUTE = ("route", "dep_hour")
BY_AIRLINE = (CARRIER, FLIGHT_NUMBER)
BY_ORIGIN = ("origin", "day_of_week")

# Silver columns included in the feature mart in addition to the label.
FEATURE_MART_COLUMNS = (
    "arrdelayminutes",
    "distance",
    "dep_hour",
    "day_of_week",
    FLIGHT_NUMBER,
    "origin",
)


def compute_mean_delays(
    silver: DataFrame, group_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return any ``extra_aggs`` followed by the mean arrival and departure delay per group.

    Partial aggregation runs before the shuffle, so skewed keys add no extra cost.
    """
    return silver.groupBy(*group_by).agg(
        *extra_aggs,
        avg("arrdelayminutes").alias("avg_arr_delay"),
        avg("depdelayminutes").alias("avg_dep_delay"),
    )


def compute_running_delays(
    silver: DataFrame, group_by: Sequence[str], previous_df: DataFrame | None
) -> DataFrame:
    """Incrementally update the mean delays, counts and sums in ``previous_df`` with new rows."""
    sums_df = silver.select(
        *group_by,
        lit(1).alias("flight_count"),
        col("arrdelayminutes").alias("arr_delay_sum"),
        col("depdelayminutes").alias("dep_delay_sum"),
    )
    sums_df = (
        sums_df
        if previous_df is None
        else sums_df.union(previous_df.select(*sums_df.columns))
    )
    return sums_df.groupBy(*group_by).agg(
        (F.sum("arr_delay_sum") / F.sum("flight_count")).alias("avg_arr_delay"),
        (F.sum("dep_delay_sum") / F.sum("flight_count")).alias("avg_dep_delay"),
        *(F.sum(name).alias(name) for name in sums_df.columns[len(group_by) :]),
    )


def select_features(
    silver: DataFrame,
    threshold_minutes: float = DELAY_THRESHOLD_MINUTES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ``keep`` columns, model features and both targets (delay minutes and label)."""
    label = is_delayed(threshold_minutes).alias("is_delayed")
    return silver.select(*keep, *FEATURE_MART_COLUMNS, label)


def union_with_source(
    sources: Mapping[object, DataFrame], source_col: str
) -> DataFrame:
    """Union by name, storing each DataFrame's key in ``source_col``. Missing columns are null."""
    tagged_dfs = (
        df.select(lit(key).alias(source_col), "*") for key, df in sources.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs)


def reconcile_layers(
    export: DataFrame, bronze: DataFrame, silver: DataFrame
) -> DataFrame:
    """Return layer row counts and total silver arrival delay per ``flightdate``, valid or not."""
    layers = {
        "raw": export.select("flightdate"),
        "bronze": bronze.select("flightdate"),
        "silver": silver.select("flightdate", "arrdelayminutes"),
    }
    return (
        union_with_source(layers, "layer")
        .groupBy("flightdate")
        .agg(
            *(count_if(col("layer") == name).alias(f"{name}_rows") for name in layers),
            F.sum("arrdelayminutes").alias("silver_arr_delay"),
        )
    )
