import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdshort.llm import queries, tokens
from holdshort.llm.packing import pack_sequences, piece_lengths
from holdshort.llm.tokens import WordTokenCache, encode_by_word
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows

FRAGMENTS = [
    "a",
    "Z",
    "é",
    "é",
    "́",
    "Σ",
    "İ",
    "'s",
    "'",
    ".",
    ",",
    "7",
    "<|endoftext|>",
]
SPACES = [" ", "\n", "\v", " ", "\x1c", "\x85", "\0"]


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_token_bytes(tokenizer, text, *suffix_ids):
    token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*token_ids, *suffix_ids], "<u4").tobytes()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))


def test_piece_lengths_are_full_sequences_then_powers_of_two():
    assert piece_lengths(2 * 4096 + 1024 + 4 + 1, 4096) == [4096, 4096, 1024, 4, 1]
    assert piece_lengths(4096, 4096) == [4096]
    assert piece_lengths(1, 4096) == [1]


@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS + SPACES)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_encoding_by_word_matches_full_text_encoding(tokenizer, texts):
    cache = WordTokenCache()
    expected = [encode_token_bytes(tokenizer, text) for text in texts]
    for _ in range(2):
        assert (
            encode_by_word(tokenizer, [text.encode() for text in texts], cache)
            == expected
        )


def test_encodes_cached_and_uncached_words_even_when_cache_is_full(
    tokenizer, monkeypatch
):
    monkeypatch.setattr(tokens, "MAX_KNOWN_WORDS", 100)
    cache = WordTokenCache()
    for text in (f"{'long' * 20} {prose(seed)}" for seed in range(10)):
        assert encode_by_word(tokenizer, [text.encode()], cache) == [
            encode_token_bytes(tokenizer, text)
        ]
    assert len(cache) == 100 and b"long" * 20 not in cache.words.to_pylist()


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_pieces_reconstruct_documents_and_are_indexed_by_bucket(spark, name, by_word):
    texts = [
        None,
        "",
        " ",
        "one",
        "one",
        prose(0, 30_000),
        *(prose(i, i) for i in range(60)),
    ]
    rows = [*enumerate(texts), (None, "a text without an id")]
    packed_df = pack_sequences(
        documents(spark, rows), tokenizer_path(name), 2, 64, by_word
    )
    pieces = packed_df.orderBy("sequence_id").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    reconstructed = defaultdict(bytes)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            len(reconstructed[piece.doc_id]) == 4 * piece.start
            and len(piece.ids) == 4 * piece.length
        )
        reconstructed[piece.doc_id] += piece.ids
    assert reconstructed == {
        doc_id: encode_token_bytes(tokenizer, text, 2) for doc_id, text in rows
    }
    assert all(
        4 * piece.doc_tokens == len(reconstructed[piece.doc_id]) for piece in pieces
    )

    lengths = [piece.length for piece in pieces]
    assert lengths == sorted(lengths, reverse=True) and set(lengths) == {
        2**exponent for exponent in range(7)
    }
    assert [piece.sequence_id for piece in pieces] == list(range(len(pieces)))
    assert all(
        piece.sequence_id - piece.bucket_index == lengths.index(piece.length)
        for piece in pieces
    )


def test_duplicate_rows_are_packed_separately_and_empty_input_returns_no_rows(spark):
    packed_df = queries.training_sequences(documents(spark, [(1, "one"), (1, "one")]))
    assert collect_sorted_rows(packed_df, "sequence_id", "start", "length") == [
        (0, 0, 2),
        (1, 0, 2),
    ]
    assert queries.training_sequences(documents(spark, [])).isEmpty()


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="independently"):
        pack_sequences(
            documents(spark, []), tokenizer_path("byte_bpe_50k.json"), 2, by_word=True
        )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(
            documents(spark, []), tokenizer_path("byte_bpe_50k.json"), 2, max_length=100
        )


def test_query_reports_checksum_of_each_piece(spark, small_dir, tokenizer):
    rows = collect_sorted_rows(queries.read_corpus(spark, small_dir), "doc_id", "text")
    token_bytes_by_id = {
        doc_id: encode_token_bytes(tokenizer, text, 2) for doc_id, text in rows
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    assert sum(4 * piece.length for piece in pieces) == sum(
        map(len, token_bytes_by_id.values())
    )
    for piece in pieces:
        piece_bytes = token_bytes_by_id[piece.doc_id][
            4 * piece.start : 4 * (piece.start + piece.length)
        ]
        assert (piece.ids_crc32, piece.offset) == (zlib.crc32(piece_bytes), 0)
