"""Hashing the words of many texts at once, for use inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1024**2

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# For `bytes.translate`: turns every ASCII character but the letters into a space.
LETTERS_ONLY = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)


def to_utf8(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The bytes of each text; null counts as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of whole texts of about ``size`` bytes, which keep the arrays made from them small."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit values after which every bit depends on every other."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def run_starts(ascending: np.ndarray) -> np.ndarray:
    """True wherever a sorted array takes a new value."""
    is_new = np.ones(len(ascending), bool)
    is_new[1:] = ascending[1:] != ascending[:-1]
    return is_new


def tally(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values, ascending, and how often each occurs."""
    ascending = np.sort(values)
    starts = np.flatnonzero(run_starts(ascending))
    return ascending[starts], np.diff(starts, append=len(ascending))


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit hashes of all words, which ASCII white space separates, and each text's bounds.

    The words of text ``i`` are ``hashes[bounds[i] : bounds[i + 1]]``. A word is read eight bytes
    at a time, and each piece is scrambled with its distance from the word's end.
    """
    joined = b" ".join([b"", *texts, b" " * 8])
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))

    pieces = (ends - starts + 7) >> 3
    first_piece = np.cumsum(pieces) - pieces
    at = np.repeat(starts - 8 * first_piece, pieces) + 8 * np.arange(pieces.sum())
    left = (np.repeat(ends, pieces) - at).view(np.uint64)
    eight_bytes = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))[at]
    own_bytes = eight_bytes << (
        np.uint64(64) - np.uint64(8) * np.minimum(left, np.uint64(8))
    )
    return np.add.reduceat(mix64(own_bytes + left * GOLDEN_GAMMA), first_piece), bounds


def _hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of the ``width`` words from each position on; missing words count as zero."""
    padded = np.concatenate([words, np.zeros(width - 1, np.uint64)])
    combined = words
    for shift in range(1, width):
        combined = combined * GOLDEN_GAMMA + padded[shift : shift + len(words)]
    return mix64(combined)


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of ``width`` words, A to Z lowered.

    A text with fewer words has one shingle of them all, and a text without words has none.
    """
    for part in iter_slices(texts):
        words, bounds = hash_words([text.lower() for text in to_utf8(texts[part])])
        windows = _hash_windows(words, width)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start < width:
                yield _hash_windows(words[start:end], width)[:1]
            else:
                shingles = np.sort(windows[start : end - width + 1])
                yield shingles[run_starts(shingles)]
