"""Turning batches of texts into token ids with a `tokenizers` vocabulary, inside tasks."""

from collections.abc import Sequence
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from holdshort.llm.words import to_utf8

ID_BYTES = 4
MAX_KNOWN_WORDS = 690_000
MAX_KNOWN_WORD_BYTES = 32
ENCODE_BATCH_SIZE = 256

PROBE_TEXT = "It's  one\tword, then\nanother... (Ünï) x2,5 end."


def encode_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    """Each text's ids as little-endian unsigned 32-bit integers, without special tokens added."""
    encoded = []
    for start in range(0, len(texts), ENCODE_BATCH_SIZE):
        decoded = [
            text.decode(errors="replace")
            for text in texts[start : start + ENCODE_BATCH_SIZE]
        ]
        for encoding in tokenizer.encode_batch_fast(decoded, add_special_tokens=False):
            ids = encoding.ids
            encoded.append(pack(f"<{len(ids)}I", *ids))
    return encoded


def _split_words(texts: Sequence[bytes]) -> pa.ListArray:
    """Cut at ASCII white space, and between a small letter and a full stop or comma after it."""
    codes = np.frombuffer(b"".join(texts), np.uint8)
    marks = np.flatnonzero((codes[1:] == ord(".")) | (codes[1:] == ord(",")))
    cuts = marks[(codes[marks] >= ord("a")) & (codes[marks] <= ord("z"))] + 1
    bounds = np.cumsum([0, *map(len, texts)])
    spaced = pa.LargeStringArray.from_buffers(
        len(texts),
        pa.py_buffer(bounds + np.searchsorted(cuts, bounds)),
        pa.py_buffer(np.insert(codes, cuts, ord(" "))),
    )
    return pc.ascii_split_whitespace(spaced)


class WordTokenCache:
    """The ids of the words met so far, packed in arrays at a third of a dictionary's size."""

    def __init__(self):
        self.words = self.ids = pa.array([], pa.large_binary())

    def __len__(self) -> int:
        return len(self.words)

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        short = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= MAX_KNOWN_WORD_BYTES
        )
        fitting = short[: MAX_KNOWN_WORDS - len(self)]
        if len(fitting):
            self.words, self.ids = (
                pa.concat_arrays([self.words, words.take(fitting)]),
                pa.concat_arrays([self.ids, ids.take(fitting)]),
            )

    def encode(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """The ids of each of some distinct words. New ones are remembered while there is room."""
        places = pc.index_in(self.words, words)
        old_places = places.drop_null().to_numpy()
        is_new = np.ones(len(words), bool)
        is_new[old_places] = False
        new_words = words.filter(is_new)
        new_ids = pa.array(
            encode_texts(tokenizer, to_utf8(new_words)), pa.large_binary()
        )
        ids = pa.concat_arrays([self.ids.filter(places.is_valid()), new_ids])
        self._remember(new_words, new_ids)
        return ids.take(np.argsort(np.append(old_places, np.flatnonzero(is_new))))


def encode_by_word(
    tokenizer: Tokenizer, texts: Sequence[bytes], known: WordTokenCache
) -> list[bytes]:
    """Like `encode_texts`, but the tokenizer sees only distinct words that are not ``known`` yet.

    See `encodes_words_alone`.
    """
    split = _split_words(texts)
    coded = split.values.view(pa.large_binary()).dictionary_encode()
    in_order = known.encode(tokenizer, coded.dictionary).take(coded.indices)
    by_text = pa.ListArray.from_arrays(split.offsets, in_order)
    return to_utf8(pc.binary_join(by_text, pa.scalar(b"", pa.large_binary())))


def encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Whether, on a probe, a word's ids depend neither on white space nor on its neighbours."""
    probe = [PROBE_TEXT.encode()]
    return encode_by_word(tokenizer, probe, WordTokenCache()) == encode_texts(
        tokenizer, probe
    )
