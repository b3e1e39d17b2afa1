"""Helpers for joining results back to wide rows on potentially skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType

ROWS_PER_SALT, MAX_SALTED_KEYS = 10_000, 100_000


def salt_hot_keys(
    df: DataFrame,
    key_counts: DataFrame,
    keys: Sequence[str],
    size: str,
    id_col: str,
    summaries: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` join key to ``df`` and its per-key summaries, scaled by each key's ``size``.

    ``summaries`` defaults to ``key_counts``. Duplicates compress so well that adaptive query
    execution (AQE) underestimates their skew. Only hashes of the hottest keys are broadcast; any
    remaining keys get salt 0 and are left to AQE.
    """
    key_hash = xxhash64(*keys)
    hot_keys = key_counts.where(col(size) > ROWS_PER_SALT).groupBy(
        key_hash.alias("hot_key")
    )
    salt_counts = hot_keys.agg(ceil(F.max(size) / ROWS_PER_SALT).alias("salts"))
    top_keys = broadcast(
        salt_counts.orderBy(desc("salts"), "hot_key").limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("salts", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(top_keys, key_hash == col("hot_key"), "left")
        return joined.select(*side.columns, salt.alias("salt"))

    row_salt = pmod(xxhash64(id_col), n_salts)
    all_salts = sequence(lit(0), n_salts - 1)
    summaries = key_counts if summaries is None else summaries
    return add_salt(df, row_salt), add_salt(summaries, explode(all_salts))


def allow_skew_join(aggregated: DataFrame) -> DataFrame:
    """Enable AQE skew join handling when an aggregate is joined back to its input rows.

    AQE splits skewed partitions only if both sides come directly from a shuffle, not if the join
    reuses the aggregate's partitioning. The rebalance hint forces that shuffle.
    """
    return aggregated.hint("rebalance")


def _measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of numbers, strings and numeric arrays."""
    row_bytes = lit(8 * (len(df.columns) + 1))
    for field in df.schema:
        if isinstance(field.dataType, ArrayType):
            row_bytes += 8 * zeroifnull(array_size(field.name))
        elif isinstance(field.dataType, StringType):
            row_bytes += zeroifnull(octet_length(field.name))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _broadcast_if_small(
    decisions: DataFrame, max_broadcast_bytes: int | None = None
) -> DataFrame:
    """Broadcast ``decisions`` if it fits the size limit, by default the session's threshold.

    Spark's own estimate uses file sizes, where ids compress about 20x. Larger inputs use a shuffle
    hash join, so the texts are shuffled once and never sorted.
    """
    sql_conf = decisions.sparkSession._jsparkSession.sessionState().conf()
    threshold = max_broadcast_bytes or sql_conf.autoBroadcastJoinThreshold()
    is_small = _measure_size_bytes(decisions) <= threshold
    return decisions.hint("broadcast" if is_small else "shuffle_hash").alias("decision")


def _null_safe_conditions(keys: Sequence[str]) -> list[Column]:
    return [col(f"document.{key}").eqNullSafe(col(f"decision.{key}")) for key in keys]


def join_decisions(
    documents: DataFrame,
    decisions: DataFrame,
    keys: Sequence[str],
    how: str,
    max_broadcast_bytes: int | None = None,
) -> DataFrame:
    """Null-safe join wide rows (aliased ``document``) to narrow rows (aliased ``decision``)."""
    hinted = _broadcast_if_small(decisions, max_broadcast_bytes)
    return documents.alias("document").join(hinted, _null_safe_conditions(keys), how)


def join_by_id(
    documents: DataFrame, decisions: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Inner join on doc_id and ``keys`` like `join_decisions`, deduplicating identical decisions.

    Up to 64 adjacent integer ids with the same decision are packed into one bitmap. With dense ids,
    this allows a broadcast join for a corpus about 40x larger, without shuffling its texts.
    """

    def get_block_and_bit(id_col: str) -> tuple[Column, Column]:
        if not isinstance(documents.schema["doc_id"].dataType, IntegralType):
            return col(id_col), lit(1)
        return expr(f"bigint({id_col}) >> 6"), expr(
            f"1L << int(zeroifnull({id_col} & 63))"
        )

    block, bit = get_block_and_bit("doc_id")
    grouped = decisions.groupBy(
        block.alias("id_block"), *decisions.drop("doc_id").columns
    )
    bitmaps = _broadcast_if_small(grouped.agg(bit_or(bit).alias("id_bits")))
    block, bit = get_block_and_bit("document.doc_id")
    in_block = block.eqNullSafe(col("decision.id_block"))
    is_set = bit.bitwiseAND(col("decision.id_bits")) != 0
    return documents.alias("document").join(
        bitmaps, [in_block, is_set, *_null_safe_conditions(keys)]
    )


def has_unique_ids(df: DataFrame) -> bool:
    """Return whether doc_id is unique, treating null as a value."""
    return df.groupBy("doc_id").count().where("count > 1").isEmpty()


def filter_kept_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents whose doc_id is ``kept`` or null, deduplicated on (doc_id, text).

    ``decisions`` must have one row per row of ``documents``. Deduplication is skipped when ids are
    unique, which avoids comparing texts.
    """
    kept_ids = decisions.where(col("kept") | col("doc_id").isNull()).select("doc_id")
    filtered = join_by_id(documents, kept_ids).select("document.*")
    return (
        filtered
        if has_unique_ids(decisions)
        else filtered.dropDuplicates(["doc_id", "text"])
    )
