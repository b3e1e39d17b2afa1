"""Distributed counting that gives each corpus block the global frequency of each of its keys.

One row per key would be many times larger than the text. Instead, each block sends each bucket one
packed message of local counts and receives one byte per key, so even a key that occurs in every
document costs only one entry per block. When there are so many buckets that messages would hold
only a few keys, they are routed through relays, which merge messages from many blocks and route
the replies back. No task holds much more than one block's worth of data.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

from holdshort.llm.words import run_starts, tally

MAX_FAN_OUT = 4096
HALF_KEY_BITS = np.uint64(32)

MESSAGE_SCHEMA = "sender int, receiver int, keys binary, counts binary"
REPLY_SCHEMA = "sender int, receiver int, frequencies binary"


def _pack_arrays(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` between consecutive ``bounds`` into one binary value."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _unpack_arrays(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_numpy()), dtype)


def _build_messages(
    sender: int, keys: np.ndarray, counts: np.ndarray, span: int
) -> pa.Table:
    """Partition sorted keys into one message per receiver, each covering ``span`` buckets.

    When ``span`` is 1 the receiver is the bucket itself and needs only the keys' low 32 bits.
    """
    receivers = (keys >> HALF_KEY_BITS).astype(np.int32) // span * span + sender % span
    starts = np.flatnonzero(run_starts(receivers))
    bounds = np.append(starts, len(keys))
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int32),
            "receiver": receivers[starts],
            "keys": _pack_arrays(keys.astype(np.uint32) if span == 1 else keys, bounds),
            "counts": _pack_arrays(
                np.minimum(counts, 2**16 - 1).astype(np.uint16), bounds
            ),
        }
    )


def _merge_counts(
    messages: pa.Table, key_dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, their total counts, and each entry's index into those keys."""
    keys, inverse = np.unique(
        _unpack_arrays(messages["keys"], key_dtype), return_inverse=True
    )
    return (
        keys,
        np.bincount(inverse, _unpack_arrays(messages["counts"], np.uint16)),
        inverse,
    )


def _build_replies(messages: pa.Table, frequencies: np.ndarray) -> pa.Table:
    entry_counts = (
        pc.binary_length(messages["counts"]).to_numpy() // np.uint16().itemsize
    )
    packed = _pack_arrays(frequencies, np.append(0, np.cumsum(entry_counts)))
    return messages.select(["sender", "receiver"]).append_column("frequencies", packed)


def _lookup_frequencies(keys: np.ndarray, replies: pa.Table) -> np.ndarray:
    frequencies = _unpack_arrays(replies.sort_by("receiver")["frequencies"], np.uint8)
    return frequencies[np.unique(keys, return_inverse=True)[1]]


def _reply_from_bucket(messages: pa.Table) -> pa.Table:
    _, totals, inverse = _merge_counts(messages, np.uint32)
    frequencies = np.minimum(np.ceil(8 * np.log2(totals)), 255).astype(np.uint8)
    return _build_replies(messages, frequencies[inverse])


def _reply_from_relay(messages: pa.Table, replies: pa.Table) -> pa.Table:
    return _build_replies(
        messages,
        _lookup_frequencies(_unpack_arrays(messages["keys"], np.uint64), replies),
    )


@dataclass(frozen=True)
class DistributedCounter:
    """Key counter over ``blocks`` blocks and the same number of buckets, run on ``tasks`` tasks."""

    blocks: int
    tasks: int

    def _spans(self) -> list[int]:
        """Return the number of buckets per receiver at each hop."""
        hops = max(math.ceil(math.log(self.blocks, MAX_FAN_OUT)), 1)
        return [
            math.ceil(self.blocks ** (1 / hops)) ** level
            for level in reversed(range(hops))
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Combine each hash's bucket id and low 32 bits. Collisions can only cause overcounting."""
        buckets = ((hashes >> HALF_KEY_BITS) * np.uint64(self.blocks)) >> HALF_KEY_BITS
        return buckets << HALF_KEY_BITS | hashes.astype(np.uint32)

    def grouped(self, df: DataFrame, number: str) -> GroupedData:
        """Distribute groups evenly across tasks; hash partitioning so few keys would cause skew."""
        return df.repartitionById(self.tasks, number).groupBy(number)

    def messages(self, block_id: int, hashes: np.ndarray) -> pa.Table:
        """Build a block's outgoing count messages from its 64-bit hashes."""
        return _build_messages(block_id, *tally(self._keys(hashes)), self._spans()[0])

    def replies(self, messages: DataFrame, spans: Sequence[int] = ()) -> GroupedData:
        """Return the replies to all messages, grouped by original sender."""
        received = self.grouped(messages, "receiver")
        next_spans = (spans or self._spans())[1:]
        if not next_spans:
            return self.grouped(
                received.applyInArrow(_reply_from_bucket, REPLY_SCHEMA), "sender"
            )

        def forward(group: pa.Table) -> pa.Table:
            return _build_messages(
                group["receiver"][0].as_py(),
                *_merge_counts(group, np.uint64)[:2],
                next_spans[0]
            )

        forwarded = self.grouped(messages, "receiver").applyInArrow(
            forward, MESSAGE_SCHEMA
        )
        cogrouped = received.cogroup(self.replies(forwarded, next_spans))
        return self.grouped(
            cogrouped.applyInArrow(_reply_from_relay, REPLY_SCHEMA), "sender"
        )

    def frequencies(self, hashes: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Look up each hash's log-scaled frequency in a block's replies; 0 means one occurrence."""
        return _lookup_frequencies(self._keys(hashes), replies)
