"""Sequence packing by power-of-two decomposition (Pouransari et al., 2024).

Each tokenized document is split into chunks according to the binary decomposition of its length.
Each chunk is a training sequence, and chunks of equal length form a bucket from which batches are
sampled. Sequences are never padded and never span documents. Tokens are written once, by the task
that produced them; only the counts used to assign sequence IDs are shuffled.
"""

import os
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from holdshort.llm.joins import join_decisions
from holdshort.llm.tokens import (
    ID_BYTES,
    WordTokenCache,
    encode_by_word,
    encode_texts,
    encodes_words_independently,
)
from holdshort.llm.words import iter_slices, to_utf8
from holdshort.session import spread
from holdshort.sources.scratch import materialize, workspace
from holdshort.sources.small import fetch_summary

MAX_LENGTH = 4096
ENCODE_BATCH_BYTES = 4 * 1024**2

# Offsets for up to a million partitions are broadcast; above that, the join shuffles the chunks.
MAX_NUMBER_BYTES = 512 * 1024**2

PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
        "task": pa.int32(),
        "rank_in_task": pa.int64(),
    }
)


def piece_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Decompose ``num_tokens`` into descending powers of two, each at most ``max_length``."""
    num_full_chunks, remainder = divmod(num_tokens, max_length)
    powers = [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]
    return [max_length] * num_full_chunks + powers


def _tokenize_and_split(
    vocabulary: Broadcast,
    end: bytes,
    max_length: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk a partition's documents, indexing the chunks of each length from 0."""
    # Each task has one core, so tokenizer threads would only add overhead.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer, word_cache = vocabulary.value
    encode = (
        encode_texts
        if word_cache is None
        else partial(encode_by_word, known=word_cache)
    )
    partition_id = TaskContext.get().partitionId()
    counts_by_length = {}
    for batch in batches:
        for row_slice in iter_slices(batch["text"], ENCODE_BATCH_BYTES):
            chunks = []
            encoded = encode(tokenizer, to_utf8(batch["text"][row_slice]))
            for doc_id, text_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded
            ):
                token_ids, start = text_ids + end, 0
                num_tokens = len(token_ids) // ID_BYTES
                for length in piece_lengths(num_tokens, max_length):
                    chunk = token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
                    rank = counts_by_length.get(length, 0)
                    chunks.append(
                        (doc_id, start, length, num_tokens, chunk, partition_id, rank)
                    )
                    counts_by_length[length], start = rank + 1, start + length
            yield pa.record_batch(list(map(list, zip(*chunks))), PIECE_SCHEMA)
    # Release unused memory, since this worker may now sit idle while others run.
    pa.default_memory_pool().release_unused()


def _compute_partition_offsets(chunks: DataFrame, max_length: int) -> DataFrame:
    """Return the starting sequence_id and bucket_index for each partition and chunk length."""
    counts = chunks.groupBy("task", "length").count()
    totals = counts.groupBy("length").agg(F.sum("count").alias("pieces"))
    buckets = fetch_summary(totals, "lengths", max_length.bit_length()).to_pylist()
    bucket_offset = sum(
        when(col("length") < bucket["length"], bucket["pieces"])
        .otherwise(0)
        .cast("long")
        for bucket in buckets
    )
    index = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - col(
        "count"
    )
    return counts.select(
        "task",
        "length",
        (index + bucket_offset).alias("first_id"),
        index.alias("first_index"),
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_path: str,
    eos_token_id: int,
    max_length: int = MAX_LENGTH,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize (doc_id, text) rows and split them into training sequences.

    Returns (sequence_id, length, bucket_index, doc_id, start, doc_tokens, ids).

    Each text is tokenized in full and followed by ``eos_token_id``; null or empty text yields only
    that token. ``ids`` holds the chunk at token offset ``start``, as little-endian unsigned
    32-bit integers. ``sequence_id`` is contiguous from 0, longest bucket first, and
    ``bucket_index`` is contiguous from 0 within each bucket; both follow input order. Rows are
    packed independently and are not deduplicated, and ``doc_id`` may be null.

    ``by_word`` encodes each distinct word once, which is several times faster. It requires a
    tokenizer that drops whitespace and splits on punctuation; others raise ``ValueError``.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    spark = documents.sparkSession
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if by_word and not encodes_words_independently(tokenizer):
        raise ValueError(f"{tokenizer_path} does not encode words independently")
    # Python workers retain their copy of a broadcast, so the word cache persists across tasks.
    vocabulary = spark.sparkContext.broadcast(
        (tokenizer, WordTokenCache() if by_word else None)
    )
    chunk_fn = partial(
        _tokenize_and_split,
        vocabulary,
        eos_token_id.to_bytes(ID_BYTES, "little"),
        max_length,
    )
    texts = spread(documents.select(col("doc_id").cast("long"), "text"))
    with workspace(spark, "packing"):
        chunks = materialize(
            texts.mapInArrow(chunk_fn, from_arrow_schema(PIECE_SCHEMA)), "pieces"
        )
        offsets = materialize(
            _compute_partition_offsets(chunks, max_length), "piece-numbers"
        )
    return join_decisions(
        chunks, offsets, ["task", "length"], "inner", MAX_NUMBER_BYTES
    ).select(
        (col("first_id") + col("rank_in_task")).alias("sequence_id"),
        "document.length",
        (col("first_index") + col("rank_in_task")).alias("bucket_index"),
        *("doc_id", "start", "doc_tokens", "ids"),
    )
