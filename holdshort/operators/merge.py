"""Key matching for the insert-only merge, and reports on key collisions and skipped rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from holdshort.sources.schemas import CARRIER, FLIGHT_NUMBER

# The default key omits the carrier, so different carriers' flights with the same date and number
# collide. FLIGHT_KEY distinguishes them.
MERGE_KEY = ("flightdate", FLIGHT_NUMBER)
FLIGHT_KEY = ("flightdate", CARRIER, FLIGHT_NUMBER, "origin")

DELAY_COLUMNS = ("depdelayminutes", "arrdelayminutes")

# Columns compared between source and target rows at each match level, from loosest to strictest.
MATCH_LEVELS = {
    "same_key": MERGE_KEY,
    "same_flight": (*MERGE_KEY, CARRIER, "origin", "dest"),
    "same_row": (*MERGE_KEY, CARRIER, "origin", "dest", *DELAY_COLUMNS),
}

# Partition pruning is skipped if the source has more distinct partition values than this.
MAX_PRUNING_VALUES = 20_000

# Keys are broadcast only if the source row count is known and does not exceed this limit.
MAX_BROADCAST_KEYS = 1_000_000

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def _aggregate_by_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key, for use as the lookup side of a potentially skewed join.

    Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly
    from a shuffle. Grouping on a struct stops the join from reusing this aggregation's shuffle.
    """
    grouped = df.groupBy(struct(*key).alias("key")).agg(count("*"), *aggregates)
    return grouped.select("key.*", *grouped.columns[2:])


@dataclass(frozen=True)
class Reach:
    """Source statistics used to prune the merge target and choose a join strategy."""

    source: DataFrame
    key: Sequence[str]
    values: Mapping[str, list]
    is_small: bool

    @classmethod
    def of(
        cls, source: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> "Reach":
        """Collect statistics by counting source rows by the partition columns in the key."""
        if not key:
            raise ValueError("a merge needs at least one key column")
        prune_by = [name for name in partition_by if name in key]
        counts = (
            source.groupBy(*prune_by).count().limit(MAX_PRUNING_VALUES + 1).toArrow()
        )
        if counts.num_rows > MAX_PRUNING_VALUES:
            return cls(source, key, {}, is_small=False)
        values = {name: counts[name].unique().to_pylist() for name in prune_by}
        return cls(
            source, key, values, sum(counts["count"].to_pylist()) <= MAX_BROADCAST_KEYS
        )

    def narrow(self, target: DataFrame) -> DataFrame:
        """Prefilter the target before any shuffle, retaining every row that matches a source key.

        Only partitions present in the source are read. For a small source, such as a daily
        delivery, a broadcast semi-join on the key hash filters the target further.
        """
        for name, values in self.values.items():
            target = target.where(col(name).isin(values))
        if not self.is_small:
            return target
        key_hash = xxhash64(*self.key)
        source_hashes = broadcast(self.source.select(key_hash.alias("key_hash")))
        return target.join(source_hashes, key_hash == col("key_hash"), "left_semi")

    def unmatched(self, target: DataFrame) -> DataFrame:
        """Return source rows whose key is not in the target. Keys containing nulls never match.

        A small source matches at most one key per row, so the target keys are broadcast and the
        join needs no shuffle. A large source uses a sort-merge join, where AQE handles skew.
        """
        target_keys = _aggregate_by_key(self.narrow(target), self.key)
        target_keys = target_keys.hint("broadcast" if self.is_small else "merge")
        return self.source.join(target_keys, list(self.key), "left_anti").select(
            *self.source.columns
        )


def keep_earliest_delivery(
    feed: DataFrame, key: Sequence[str] = MERGE_KEY, delivery: str = "delivered_on"
) -> DataFrame:
    """Keep the rows from each key's earliest delivery, plus all rows with a null in their key.

    Merging the result once is equivalent to merging the deliveries sequentially.
    """
    first_deliveries = _aggregate_by_key(
        feed, key, F.min(delivery).alias("first_delivery")
    )
    same_key = [col(f"feed.{name}") == col(f"firsts.{name}") for name in key]
    is_later = col(delivery) > col("first_delivery")
    return feed.alias("feed").join(
        first_deliveries.alias("firsts"), [*same_key, is_later], "left_anti"
    )


def find_key_collisions(silver: DataFrame, key: Sequence[str] = MERGE_KEY) -> DataFrame:
    """Return duplicate keys with their row counts and distinct carrier and route counts."""
    return (
        silver.dropna(subset=list(key))
        .groupBy(*key)
        .agg(
            count("*").alias("row_count"),
            count_distinct(CARRIER).alias("carrier_count"),
            count_distinct("route").alias("route_count"),
        )
        .where(col("row_count") > 1)
    )


def _explode_match_levels(df: DataFrame, *keep: str) -> DataFrame:
    """Explode each row into one signature per `MATCH_LEVELS` entry, with ignored columns null."""
    columns = MATCH_LEVELS["same_row"]
    signatures = (
        struct(
            lit(level).alias("level"),
            *(
                name if name in match_columns else lit(None).alias(name)
                for name in columns
            ),
        )
        for level, match_columns in MATCH_LEVELS.items()
    )
    # Cast to string, as floating-point join keys add a shuffle. Adding 0 normalizes -0.0 to 0.0.
    normalized = df.withColumns(
        {name: (col(name) + 0.0).cast("string") for name in DELAY_COLUMNS}
    )
    exploded = normalized.select(*keep, explode(array(*signatures)).alias("signature"))
    # Struct equality is null-safe, as required here. The hash gives the join a cheap sort key.
    return exploded.withColumn("hash", xxhash64("signature"))


def skipped_rows(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Count the cleaned rows that a merge on `MERGE_KEY` would skip, by delivery and ``kind``.

    A skipped row is 'resent' if the target has the same flight with the same delays, 'corrected'
    if the delays differ, and 'other_flight' if only the date and flight number match.

    To avoid join fan-out on hot keys, signature counts are joined to the target's distinct
    signatures at each match level. The count per kind is derived from differences between levels.
    """
    target = Reach.of(feed, MERGE_KEY, ["flightdate"]).narrow(target)
    feed_signatures = _explode_match_levels(
        feed.dropna(subset=list(MERGE_KEY)), "delivered_on"
    )
    signature_counts = feed_signatures.groupBy(
        "hash", "signature", "delivered_on"
    ).count()
    target_signatures = (
        _explode_match_levels(target).select("hash", "signature").distinct()
    )
    # Use an inner join: Spark would push a semi-join below the aggregation that reduces duplicates.
    matched = signature_counts.join(
        target_signatures.hint("merge"), ["hash", "signature"]
    )
    same_key, same_flight, same_row = (
        F.sum(when(col("signature.level") == level, col("count")).otherwise(0))
        for level in MATCH_LEVELS
    )
    return (
        matched.groupBy("delivered_on")
        .agg(
            same_row.alias("resent"),
            (same_flight - same_row).alias("corrected"),
            (same_key - same_flight).alias("other_flight"),
        )
        .unpivot("delivered_on", None, "kind", "row_count")
        .where(col("row_count") > 0)
    )


def estimate_key_counts(silver: DataFrame) -> DataFrame:
    """Return exact row counts and approximate distinct merge keys and routes, daily and in total.

    Daily fixed-size HyperLogLog sketches are built in one pass. The total row (null date) unions
    the route sketches and sums the merge key counts, since merge keys are disjoint across days.
    """
    # Hash the routes because the sketch ignores empty strings.
    route_hash = when(col("route").isNotNull(), xxhash64("route"))
    daily = silver.groupBy("flightdate").agg(
        count("*").alias("rows"),
        hll_sketch_agg(FLIGHT_NUMBER, SKETCH_BITS).alias("numbers"),
        hll_sketch_agg(route_hash, SKETCH_BITS).alias("routes"),
    )
    return daily.rollup("flightdate").agg(
        F.sum("rows").alias("row_count"),
        F.sum(hll_sketch_estimate("numbers")).alias("merge_keys"),
        hll_sketch_estimate(hll_union_agg("routes")).alias("routes"),
    )
