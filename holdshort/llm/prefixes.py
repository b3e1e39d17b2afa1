"""Prefix filtering: select each document's rarest shingles by corpus-wide document frequency."""

import hashlib
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod
from pyspark.sql.pandas.types import from_arrow_schema

from holdshort.llm.counting import MESSAGE_SCHEMA, DistributedCounter
from holdshort.llm.words import shingle_sets

BLOCK_BYTES = 8 * 1024**2
ROW_OVERHEAD_BYTES = 64

PARITIES = ("low_parities", "high_parities")
PREFIX_TYPE = pa.struct(dict.fromkeys(("shingle", "rest", *PARITIES), pa.int64()))
PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "prefix": pa.list_(PREFIX_TYPE),
        "text": pa.string(),
    }
)


def _prefix_entries(
    sorted_shingles: np.ndarray, start: int, end: int
) -> pa.StructArray:
    """Build prefix entries with filter metadata for a slice of shingles sorted rarest first.

    ``rest`` is the length of the suffix starting at each shingle. The suffix is hashed into 128
    buckets, and the parity bits flag those with an odd count. In the suffix filter, each bit that
    differs between two suffixes implies at least one shingle that they do not share.
    """
    bits = np.uint64(1) << (sorted_shingles & np.uint64(63))
    is_high = (sorted_shingles & np.uint64(64)).astype(bool)
    parities = [
        np.bitwise_xor.accumulate((bits * mask)[::-1])[::-1]
        for mask in (~is_high, is_high)
    ]
    fields = [sorted_shingles, np.arange(len(sorted_shingles), 0, -1), *parities]
    columns = [field[start:end].astype(np.int64) for field in fields]
    return pa.StructArray.from_arrays(columns, fields=list(PREFIX_TYPE))


@dataclass(frozen=True)
class _BlockProcessor:
    """Emits a document block's shingles for counting, then builds profiles from the counts."""

    width: int
    threshold: Fraction
    census: DistributedCounter

    def messages(self, block: pa.Table) -> pa.Table:
        shingles = np.concatenate(list(shingle_sets(block["text"], self.width)))
        return self.census.messages(block["block"][0].as_py(), shingles)

    def profiles(self, block: pa.Table, replies: pa.Table) -> pa.Table:
        doc_shingles = list(shingle_sets(block["text"], self.width))
        sizes = [len(shingles) for shingles in doc_shingles]
        all_frequencies = self.census.frequencies(np.concatenate(doc_shingles), replies)
        frequencies_by_doc = np.split(all_frequencies, np.cumsum(sizes)[:-1])
        empty_prefix = pa.array([], PREFIX_TYPE)
        fingerprints = [None] * len(doc_shingles)
        prefixes = [empty_prefix] * len(doc_shingles)
        for row in np.flatnonzero(block["doc_id"].is_valid()).tolist():
            shingles, frequencies, size = (
                doc_shingles[row],
                frequencies_by_doc[row],
                sizes[row],
            )
            num_singletons = size - np.count_nonzero(frequencies)
            prefix_length = size - math.ceil(self.threshold * size) + 1
            if size and num_singletons < prefix_length:
                sorted_shingles = shingles[np.argsort(frequencies, kind="stable")]
                fingerprints[row] = hashlib.blake2b(shingles, digest_size=16).digest()
                prefixes[row] = _prefix_entries(
                    sorted_shingles, num_singletons, prefix_length
                )
        offsets = np.cumsum([0, *map(len, prefixes)], dtype=np.int32)
        prefix = pa.ListArray.from_arrays(offsets, pa.concat_arrays(prefixes))
        text = pc.if_else(np.diff(offsets) > 0, block["text"], None)
        return pa.table(
            [block["doc_id"], sizes, fingerprints, prefix, text], schema=PROFILE_SCHEMA
        )


def build_prefix_profiles(
    documents: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return (doc_id, n_shingles, fingerprint, prefix, text) for each (doc_id, text) row.

    Two shingle sets that meet the similarity threshold must overlap in their prefixes (their
    rarest shingles). Shingles unique to one document are dropped from the prefix. A document with
    an empty prefix cannot match any other, so its text and ``fingerprint`` (the hash of its
    shingle set) are null.
    """
    texts = documents.select(col("doc_id").cast("long"), "text")
    row_bytes = coalesce(octet_length("text"), lit(0)) + ROW_OVERHEAD_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    num_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_blocks = num_partitions * max(
        math.ceil(total_bytes / block_bytes / num_partitions), 1
    )
    counter = DistributedCounter(num_blocks, num_partitions)
    processor = _BlockProcessor(shingle_size, threshold, counter)

    def group_by_block() -> GroupedData:
        """Group texts by block. Both calls produce the same plan, so Spark reuses the shuffle."""
        block_id = pmod(F.hash("doc_id", "text"), lit(num_blocks))
        return counter.grouped(texts.withColumn("block", block_id), "block")

    messages = group_by_block().applyInArrow(
        lambda block: processor.messages(block), MESSAGE_SCHEMA
    )
    return (
        group_by_block()
        .cogroup(counter.replies(messages))
        .applyInArrow(
            lambda block, replies: processor.profiles(block, replies),
            from_arrow_schema(PROFILE_SCHEMA),
        )
    )
