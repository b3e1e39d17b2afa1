"""Exact deduplication using most-significant-digit (MSD) radix partitioning.

All texts start in one group. Each pass splits every unresolved group by its next chunk of bytes
(the radix digit). A group is resolved once it holds one text or its texts are fully consumed. Texts
that end in the same group are byte-identical, so there is no risk of hash collisions. Most texts
are resolved in the first pass, which needs only their first chunk. The rest are then read in full,
and the chunk size grows to keep the number of passes low.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    when,
)

from holdshort.llm.columns import ascii_lower, text_or_empty
from holdshort.llm.joins import join_by_id, filter_kept_documents, salt_hot_keys
from holdshort.sources.scratch import Workspace, materialize, workspace

INITIAL_CHUNK_BYTES = 256
CHUNK_GROWTH_FACTOR = 8
MAX_CHUNK_BYTES = 1024**2
BUCKET_KEYS = ["group", "digit"]


def _find_shared_buckets(
    texts: DataFrame, chunk_size: int, work: Workspace
) -> DataFrame:
    """Find (group, digit) buckets with multiple texts and assign them group ids for the next pass.

    Partial aggregation shuffles one row per bucket per task, regardless of the duplicate count.
    The ids are checkpointed so that task retries cannot change them.
    """
    chunks = texts.withColumn("digit", substring("rest", 1, chunk_size))
    buckets = chunks.groupBy(BUCKET_KEYS).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    shared_buckets = buckets.where("group_size > 1")
    return work.store(
        shared_buckets.withColumn("subgroup", monotonically_increasing_id())
    )


def _assign_buckets(texts: DataFrame, buckets: DataFrame, chunk_size: int) -> DataFrame:
    """Assign texts to buckets. ``rest`` holds the bytes after the chunk, or null once resolved."""
    chunks = texts.withColumn("digit", substring("rest", 1, chunk_size))
    chunks, buckets = salt_hot_keys(
        chunks, buckets, BUCKET_KEYS, "group_size", "doc_id"
    )
    joined = chunks.join(buckets, [*BUCKET_KEYS, "salt"], "left")
    is_unresolved = col("subgroup").isNotNull() & (length("digit") == chunk_size)
    return joined.select(
        "doc_id",
        "carried",
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("subgroup").alias("group"),
        when(is_unresolved, substring("rest", chunk_size + 1, length("rest"))).alias(
            "rest"
        ),
    )


def _open(bucketed: DataFrame) -> DataFrame:
    return bucketed.where("rest IS NOT NULL").drop("keep_id", "group_size")


def find_exact_duplicates(
    documents: DataFrame,
    carry: Sequence[str] = (),
    first_digit: int = INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept) and the ``carry`` columns per (doc_id, text) row.

    Texts of any length are compared in full, ignoring ASCII case; null is treated as empty. The
    largest doc_id in each group is kept. Duplicate rows each count toward the group size and get
    the same result. A null doc_id is kept only if its group has no non-null id.
    """
    passthrough = (struct(*carry) if carry else lit(0)).alias("carried")

    def assign_initial_group(df: DataFrame, text: Column) -> DataFrame:
        text_bytes = ascii_lower(text).cast("binary").alias("rest")
        return df.select(
            "doc_id", passthrough, lit(0).cast("long").alias("group"), text_bytes
        )

    chunk_size = first_digit
    prefixes = assign_initial_group(
        documents, substring(text_or_empty(), 1, chunk_size)
    )
    with workspace(documents.sparkSession, "radix") as work:
        buckets = _find_shared_buckets(prefixes, chunk_size, work)
        bucketed = work.store(_assign_buckets(prefixes, buckets, chunk_size))
        resolved = [bucketed.where("rest IS NULL")]
        unresolved = join_by_id(documents, _open(bucketed).select("doc_id")).select(
            "document.*"
        )
        texts = work.store(
            _open(
                _assign_buckets(
                    assign_initial_group(unresolved, text_or_empty()),
                    buckets,
                    chunk_size,
                )
            )
        )
        while not texts.isEmpty():
            chunk_size = min(chunk_size * CHUNK_GROWTH_FACTOR, MAX_CHUNK_BYTES)
            bucketed = work.store(
                _assign_buckets(
                    texts, _find_shared_buckets(texts, chunk_size, work), chunk_size
                )
            )
            resolved.append(bucketed.where("rest IS NULL"))
            texts = _open(bucketed)
        groups = reduce(DataFrame.union, resolved).select(
            *("doc_id", "keep_id", "group_size"),
            col("doc_id").eqNullSafe(col("keep_id")).alias("kept"),
            *(col("carried")[name].alias(name) for name in carry),
        )
        return materialize(groups, "copies")


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, preserving all columns.

    Each distinct text with a kept or null id appears exactly once.
    """
    return filter_kept_documents(documents, find_exact_duplicates(documents))
