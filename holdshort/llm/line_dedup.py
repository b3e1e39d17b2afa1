"""Cross-document line deduplication that sorts line hashes instead of text.

Line hashes are range-partitioned and sorted by document and position, so a single streaming pass
sees each line's first occurrence before its duplicates. The result is a run-length encoded keep
bitmap per document, which can be stored and applied the next time the text is read.
"""

from string import whitespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    desc,
    first,
    flatten,
    get,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from holdshort.llm.columns import (
    HASH_COLUMNS,
    ascii_lower,
    let,
    text_or_empty,
    hash_128,
)
from holdshort.llm.joins import join_decisions
from holdshort.sources.scratch import Workspace, materialize, workspace

MIN_KEY_CHARS = 10
DOCUMENT_KEYS = ["doc_id", "text_hash"]

# A line is a hot key if it fills about a tenth of a range partition, estimated from a sample of
# SAMPLED_PER_RANGE rows per partition.
SAMPLED_PER_RANGE, HOT_PER_RANGE = 200, 10


def _text_hash() -> Column:
    return xxhash64(text_or_empty()).alias("text_hash")


def _explode_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return one row per line: its position, key hash and whether the key meets ``min_chars``."""
    lines = documents.select(
        "doc_id", _text_hash(), text_or_empty().alias("text")
    ).select(*DOCUMENT_KEYS, posexplode(split("text", "\n")).alias("position", "line"))
    stripped = btrim("line", lit(whitespace))
    keyed = lines.select(*DOCUMENT_KEYS, "position", ascii_lower(stripped).alias("key"))
    is_long = length("key") >= min_chars
    return keyed.select(
        *DOCUMENT_KEYS, "position", is_long.alias("is_long"), *hash_128(col("key"))
    )


def _find_hot_line_owners(lines: DataFrame, work: Workspace) -> DataFrame:
    """Return the smallest doc_id for each line frequent enough to skew its range partition.

    The result is capped at ten times the partition count. Sampling only detects the hot lines:
    their owners are computed from all rows, and any line the sample misses is handled by the sort.
    """
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = lines.sample(
        min(1.0, n_partitions * SAMPLED_PER_RANGE / max(lines.count(), 1)), seed=0
    )
    frequent_keys = (
        sample.groupBy(HASH_COLUMNS)
        .count()
        .where(col("count") >= SAMPLED_PER_RANGE / HOT_PER_RANGE)
    )
    hot_keys = frequent_keys.orderBy(desc("count")).limit(n_partitions * HOT_PER_RANGE)
    hot_lines = lines.join(broadcast(hot_keys), HASH_COLUMNS, "left_semi")
    return work.store(
        hot_lines.groupBy(HASH_COLUMNS).agg(F.min("doc_id").alias("owner"))
    )


def _find_duplicate_lines(lines: DataFrame, work: Workspace) -> DataFrame:
    """Return every occurrence of a line outside the first document that contains it."""
    hot_owners = broadcast(_find_hot_line_owners(lines, work))
    window = (
        Window.partitionBy(*HASH_COLUMNS)
        .orderBy("doc_id", "position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned = lines.join(hot_owners, HASH_COLUMNS, "left_anti").repartitionByRange(
        *HASH_COLUMNS
    )
    with_owner = partitioned.withColumn("owner", first("doc_id").over(window))
    return with_owner.unionByName(lines.join(hot_owners, HASH_COLUMNS)).where(
        "doc_id != owner"
    )


def _run_boundaries(dropped: Column) -> Column:
    """Return the sorted start and exclusive end positions of each run of dropped lines."""
    shifted = transform(dropped, lambda position: position + 1)
    starts = array_except(dropped, shifted)
    ends = array_except(shifted, dropped)
    return sort_array(concat(starts, ends))


def build_keep_bitmaps(
    documents: DataFrame, min_chars: int = MIN_KEY_CHARS
) -> DataFrame:
    """Return (doc_id, text_hash, n_dropped, keep_flips) for each distinct (doc_id, text).

    A line's deduplication key is the line trimmed of ASCII whitespace with A-Z lowercased. Lines
    whose key has at least ``min_chars`` code points are kept only in the smallest doc_id containing
    that key, including any repeats within that document. The bitmap starts as "keep" at line 0 and
    toggles at each position in ``keep_flips``, so the array is empty if no lines are dropped.

    A null or empty text counts as one empty line. Rows with the same id count as one document, and
    ``text_hash`` distinguishes their bitmaps. Rows with a null id keep all their lines and do not
    affect other documents.
    """
    with workspace(documents.sparkSession, "lines") as work:
        lines = work.store(_explode_lines(documents, min_chars))
        duplicates = _find_duplicate_lines(
            lines.where("is_long AND doc_id IS NOT NULL").drop("is_long"), work
        )
        all_documents = lines.where("position = 0").select(
            *DOCUMENT_KEYS, lit(None).alias("position")
        )
        positions = duplicates.select(*DOCUMENT_KEYS, "position").union(all_documents)
        per_document = positions.groupBy(DOCUMENT_KEYS).agg(
            collect_set("position").alias("dropped")
        )
        bitmaps = per_document.select(
            *DOCUMENT_KEYS,
            size("dropped").cast("long").alias("n_dropped"),
            _run_boundaries(col("dropped")).alias("keep_flips"),
        )
        return materialize(bitmaps, "line-bitmaps")


def _join_kept_lines(lines: Column, flips: Column) -> Column:
    def slice_kept_run(run_index: Column) -> Column:
        start = coalesce(get(flips, 2 * run_index - 1), lit(0))
        end = coalesce(get(flips, 2 * run_index), size(lines))
        return F.slice(lines, start + 1, end - start)

    run_indices = sequence(lit(0), shiftright(size(flips), 1))
    return concat_ws("\n", flatten(transform(run_indices, slice_kept_run)))


def apply_keep_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return (doc_id, text, n_lines, n_dropped) for each row, with duplicate lines removed.

    A text is left unchanged if it has no bitmap or was modified after its bitmap was built. Null
    texts and texts with every line dropped become empty strings.
    """
    texts = documents.select("doc_id", _text_hash(), text_or_empty().alias("text"))
    lines = split("text", "\n")
    deduped_text = let(
        lines, lambda line_array: _join_kept_lines(line_array, col("keep_flips"))
    )
    return join_decisions(texts, bitmaps, DOCUMENT_KEYS, "left").select(
        "document.doc_id",
        when(col("n_dropped") > 0, deduped_text).otherwise(col("text")).alias("text"),
        size(lines).cast("long").alias("n_lines"),
        coalesce("n_dropped", lit(0)).alias("n_dropped"),
    )
