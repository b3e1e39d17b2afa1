"""Exact-size random samples, train/test splits and folds, without sorting the rows.

Each row's random draw is a 64-bit hash of its key and the seed, so a subset of exactly k rows is
the k smallest hashes. The k-th smallest hash is found by radix selection: each pass builds a finer
histogram of the bucket that contains it. Two passes handle 250 million rows and three handle a
trillion. Rows are then assigned by comparing their hash with a few constant cutoffs. The rows are
never shuffled, and the result is deterministic regardless of row order, file layout or retries.

Sizes are exact as long as the key is unique. Rows that share a key get the same assignment.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.window import Window

from holdshort.session import get_parallelism
from holdshort.sources.small import fetch_summary

SEED = 42
TEST_FRACTION = 0.2

BITS_PER_PASS = 12
MAX_LISTED_DRAWS = 65_536
COPIES_PER_SLICE = 65_536

# Maps the row count of each stratum to that stratum's split sizes.
SplitSizesFn = Callable[[Mapping[Hashable, int]], Mapping[Hashable, Sequence[int]]]


@dataclass(frozen=True)
class _Bucket:
    """A histogram bucket of a stratum's hashes for which ``hash >> shift == prefix``."""

    stratum: Hashable
    prefix: int
    shift: int
    size: int

    def contains(self, other: "_Bucket") -> bool:
        same_prefix = other.prefix >> (self.shift - other.shift) == self.prefix
        return same_prefix and other.stratum == self.stratum


def _build_histogram(hashes: DataFrame, shift: int) -> list[_Bucket]:
    counts = hashes.groupBy(
        "stratum", shiftright("draw", shift).alias("prefix")
    ).count()
    rows = fetch_summary(counts, "buckets of draws").sort_by("prefix").to_pylist()
    return [_Bucket(row["stratum"], row["prefix"], shift, row["count"]) for row in rows]


def _find_bucket_by_rank(buckets: Sequence[_Bucket], rank: int) -> tuple[_Bucket, int]:
    """Return the bucket containing the hash at zero-based ``rank``, and its rank in that bucket."""
    for bucket in buckets:
        if rank < bucket.size:
            return bucket, rank
        rank -= bucket.size
    raise RuntimeError("the rows changed while they were being split")


def _find_hashes_at_ranks(
    hashes: DataFrame,
    histogram: Sequence[_Bucket],
    target_ranks: Iterable[tuple[Hashable, int]],
) -> list[_Bucket]:
    """Return one bucket per (stratum, rank), whose prefix is the full hash at that rank."""
    matches = [
        _find_bucket_by_rank(
            [bucket for bucket in histogram if bucket.stratum == stratum], rank
        )
        for stratum, rank in target_ranks
    ]
    shift = 64 - BITS_PER_PASS
    while matches and shift:
        in_buckets = shiftright("draw", shift).isin(
            [bucket.prefix for bucket, _ in matches]
        )
        can_collect = all(bucket.size <= MAX_LISTED_DRAWS for bucket, _ in matches)
        shift = 0 if can_collect else max(shift - BITS_PER_PASS, 0)
        sub_buckets = _build_histogram(hashes.where(in_buckets), shift)
        matches = [
            _find_bucket_by_rank(list(filter(bucket.contains, sub_buckets)), rank)
            for bucket, rank in matches
        ]
    return [bucket for bucket, _ in matches]


def _build_cutoff_conditions(
    df: DataFrame, draw: Column, stratify_by: str | None, sizes: SplitSizesFn
) -> list[Column]:
    """Return one condition per split boundary, true if a row's hash is at or above the cutoff.

    Cutoffs divide each stratum according to ``sizes``. At least one condition is always returned,
    even if no row satisfies it.
    """
    stratum = col(stratify_by) if stratify_by else lit("all")
    hashes = df.select(stratum.alias("stratum"), draw.alias("draw"))
    histogram = _build_histogram(hashes, 64 - BITS_PER_PASS)
    totals = Counter()
    for bucket in histogram:
        totals[bucket.stratum] += bucket.size
    cutoff_ranks = {
        (index, name): (name, rank)
        for name, split_sizes in sizes(totals).items()
        for index, rank in enumerate(accumulate(split_sizes))
        if rank < totals[name]
    }
    cutoff_cases = defaultdict(list)
    for (index, name), cutoff in zip(
        cutoff_ranks, _find_hashes_at_ranks(hashes, histogram, cutoff_ranks.values())
    ):
        cutoff_cases[index].append(when(stratum.eqNullSafe(name), cutoff.prefix))
    conditions = [
        (draw >= coalesce(*cases)).eqNullSafe(True) for cases in cutoff_cases.values()
    ]
    return conditions or [lit(False)]


def _count_cutoffs_passed(conditions: Sequence[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), lit(0))


def _seeded_hash(salt: str, key: str, seed: int) -> Column:
    """Hash the key with a salt and seed. Distinct BIGINT keys never collide."""
    return xxhash64(lit(f"{salt} {seed}"), key)


def _split_evenly(total: int, num_parts: int) -> list[int]:
    if num_parts < 1:
        raise ValueError(f"rows need at least one fold, not {num_parts}")
    return [(total + index) // num_parts for index in reversed(range(num_parts))]


def _allocate_test_counts(
    totals: Mapping[Hashable, int], test_share: float
) -> dict[Hashable, int]:
    """Allocate test rows across strata by the largest remainder method, rounding the total up."""
    total_rows = sum(totals.values())
    test_rows = math.ceil(Fraction(str(test_share)) * total_rows)
    quotas = {name: test_rows * size // total_rows for name, size in totals.items()}
    by_remainder = sorted(
        totals, key=lambda name: (-(test_rows * totals[name] % total_rows), str(name))
    )
    for name in by_remainder[: test_rows - sum(quotas.values())]:
        quotas[name] += 1
    return quotas


def sample(df: DataFrame, size: int, key: str, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows uniformly without replacement, or all if there are fewer."""
    if size < 0:
        raise ValueError(f"a sample cannot have {size} rows")
    key_hash = _seeded_hash("sample", key, seed)
    (is_excluded,) = _build_cutoff_conditions(
        df, key_hash, None, lambda totals: dict.fromkeys(totals, [size])
    )
    return df.where(~is_excluded)


def with_folds(
    df: DataFrame,
    folds: int,
    key: str,
    seed: int = SEED,
    stratify_by: str | None = None,
) -> DataFrame:
    """Add a random zero-based ``fold``. Within a stratum, fold sizes differ by at most one row."""

    def get_fold_sizes(totals):
        return {name: _split_evenly(total, folds) for name, total in totals.items()}

    conditions = _build_cutoff_conditions(
        df, _seeded_hash("folds", key, seed), stratify_by, get_fold_sizes
    )
    return df.withColumn("fold", _count_cutoffs_passed(conditions))


def with_split(
    df: DataFrame,
    key: str,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
    stratify_by: str | None = None,
    folds: int | None = None,
) -> DataFrame:
    """Add ``split``: 'test' for a random fraction of the rows, rounded up, else 'train'.

    Test rows are allocated proportionally to each stratum, to within one row. With ``folds``, the
    same passes also assign training rows a ``fold`` as `with_folds` does; test rows get null.
    """
    if not 0 <= test_share <= 1:
        raise ValueError(f"the test share must lie between 0 and 1, not {test_share}")

    def get_split_sizes(totals):
        return {
            name: [
                quota,
                *_split_evenly(totals[name] - quota, 1 if folds is None else folds),
            ]
            for name, quota in _allocate_test_counts(totals, test_share).items()
        }

    is_train, *fold_conditions = _build_cutoff_conditions(
        df, _seeded_hash("split", key, seed), stratify_by, get_split_sizes
    )
    split_df = df.withColumn("split", when(is_train, "train").otherwise("test"))
    if folds is None:
        return split_df
    return split_df.withColumn(
        "fold", when(is_train, _count_cutoffs_passed(fold_conditions))
    )


def with_fixed_split(df: DataFrame, key: str, modulus: int = 5) -> DataFrame:
    """Add ``split``: 'test' where the integer key is a multiple of ``modulus``, else 'train'.

    Unlike `with_split`, this keeps assignments stable when rows are added or removed.
    """
    return df.withColumn(
        "split", when(col(key) % modulus == 0, "test").otherwise("train")
    )


def get_train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training set."""
    return split_df.where(col("split") == "train")


def get_test_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the test set."""
    return split_df.where(col("split") == "test")


def with_fixed_folds(df: DataFrame, folds: int, key: str) -> DataFrame:
    """Add ``fold`` as the integer key modulo ``folds``, so it is independent of other rows."""
    return df.withColumn("fold", pmod(key, lit(folds)).cast("int"))


def compute_class_weights(
    df: DataFrame, label_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each class's ``row_count`` and balanced (inverse-frequency) ``weight``."""
    group_window = Window.partitionBy(*by)
    class_size = col("row_count")
    return (
        df.groupBy(*by, label_col)
        .agg(count("*").alias("row_count"))
        .withColumn(
            "weight",
            F.sum(class_size).over(group_window)
            / (count("*").over(group_window) * class_size),
        )
    )


def with_row_keys(df: DataFrame, key: str) -> DataFrame:
    """Add a deterministic surrogate ``key`` that depends only on the table's content.

    The key hashes a row's values and its index among its duplicates. Duplicates are counted and
    then regenerated, with large groups split into slices and repartitioned to avoid skew.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    is_large = col("copies") > COPIES_PER_SLICE
    slice_starts = explode(sequence(lit(1), "copies", lit(COPIES_PER_SLICE)))
    large_groups = counts.where(is_large).withColumn("first", slice_starts)
    small_groups = counts.where(~is_large).withColumn("first", lit(1))
    slices = large_groups.repartition(get_parallelism(df.sparkSession)).union(
        small_groups
    )
    slice_end = least("copies", col("first") + COPIES_PER_SLICE - 1)
    numbered = slices.withColumn("copy", explode(sequence("first", slice_end)))
    return numbered.select(*df.columns, xxhash64(*df.columns, "copy").alias(key))
