import random
import re
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdshort.llm import counting, joins, queries
from holdshort.llm.jaccard import (
    _SimilarityJoin,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from holdshort.llm.prefixes import build_prefix_profiles
from holdshort.llm.words import shingle_sets
from tests.llm.corpus import documents, lowercase_ascii, prose
from tests.llm.graphs import find_connected_components
from tests.support import assert_same_rows, get_final_plan, collect_sorted_rows


def shingles(text, width):
    words = re.findall("[^ \t-\r]+", lowercase_ascii(text))
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs_brute_force(shingles_by_id, threshold):
    for (left_id, a), (right_id, b) in combinations(sorted(shingles_by_id.items()), 2):
        if (overlap := len(a & b)) and 100 * overlap >= round(100 * threshold) * len(
            a | b
        ):
            yield left_id, right_id, overlap, len(a | b)


def dedup_brute_force(rows, width, threshold):
    shingles_by_id = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids = find_connected_components(
        shingles_by_id,
        [
            pair[:2]
            for pair in find_similar_pairs_brute_force(shingles_by_id, threshold)
        ],
    )
    return [
        (
            doc_id,
            len(shingles_by_id[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id, _ in rows
    ]


def generate_near_duplicates(seed, count):
    """Generate documents by slightly editing earlier ones, so many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = [prose(i, 20 + 15 * i).split() for i in range(8)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            start = rng.randrange(len(words))
            words[start : start + rng.randint(0, 2)] = prose(
                rng.random(), rng.randint(0, 2)
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(100, 9999), count), map(" ".join, texts)))


def make_numbered_text(num_words):
    return " ".join(f"w{i}" for i in range(num_words))


EDGE_CASE_ROWS = list(
    enumerate(
        [
            *(
                None,
                None,
                "",
                " \t\n",
                "one",
                "ONE ",
                "one two",
                "one\vtwo",
                "two one",
                "É",
                "é",
            ),
            *(
                "a a a a a a a",
                "a a a a a",
                "one two",
                make_numbered_text(12),
                make_numbered_text(11),
                make_numbered_text(10),
            ),
            *(prose(50, 150_000), prose(50, 149_000)),
        ]
    )
)


@given(
    st.lists(st.none() | st.text("aAé\0 \n ") | st.text("ab ", min_size=30)),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [
        set(hashes.tolist())
        for hashes in shingle_sets(pa.array(texts, pa.string()), width)
    ]
    unhashed = [shingles(text, width) for text in texts]
    actual, expected = (
        [len(a & b) for a in sets for b in sets] for sets in (hashed, unhashed)
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_components_match_brute_force(spark, width, threshold):
    rows = [*generate_near_duplicates(width, 300), *EDGE_CASE_ROWS, EDGE_CASE_ROWS[4]]
    result_df = jaccard_components(
        documents(spark, rows), width, threshold, block_bytes=50_000
    )
    assert_same_rows(
        collect_sorted_rows(result_df), dedup_brute_force(rows, width, threshold)
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = [*generate_near_duplicates(0, 300), *EDGE_CASE_ROWS]
    representatives = {
        shingles(text, 3): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    pairs_df, members_df = jaccard_pairs(documents(spark, rows), 3, 0.8)
    assert collect_sorted_rows(pairs_df) == list(
        find_similar_pairs_brute_force(
            {doc_id: shingle_set for shingle_set, doc_id in representatives.items()},
            0.8,
        )
    )
    expected = [
        (
            doc_id,
            (
                representatives[shingle_set]
                if (shingle_set := shingles(text, 3))
                else doc_id
            ),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(members_df, "doc_id", "representative") == sorted(
        expected
    )


def test_near_duplicate_cluster_has_bounded_and_unique_candidate_pairs(
    spark, monkeypatch
):
    base_words = prose(0, 200).split()
    candidate_pairs = []
    original_verified = _SimilarityJoin.verified
    variants = (
        [*base_words[: i % 200], f"own{i}", *base_words[i % 200 :]] for i in range(1500)
    )
    rows = list(enumerate(map(" ".join, variants)))

    def spy_verified(join, pairs_df):
        candidate_pairs.extend(collect_sorted_rows(pairs_df, "one", "other"))
        return original_verified(join, pairs_df)

    monkeypatch.setattr(_SimilarityJoin, "verified", spy_verified)
    assert collect_sorted_rows(
        drop_near_duplicates(documents(spark, rows)), "doc_id"
    ) == [(0,)]
    assert len(candidate_pairs) == len(set(candidate_pairs)) < 5 * len(rows)


def test_handles_null_and_duplicate_ids_in_joined_input(spark):
    text, other_text = prose(1), prose(2)
    input_df = documents(
        spark, [(None, text), (3, text), (3, text), (4, text), (5, other_text)]
    )
    joined_df = input_df.join(spark.range(9).toDF("doc_id"), "doc_id", "left")
    deduped_df = drop_near_duplicates(joined_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [(3,), (5,), (None,)]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_multi_stage_fan_out_preserves_prefixes_and_reuses_exchanges(
    spark, small_dir, monkeypatch
):
    corpus_df = queries.read_corpus(spark, small_dir).join(
        spark.range(999).toDF("doc_id"), "doc_id"
    )

    def collect_profiles(min_reused_exchanges):
        profiles_df = build_prefix_profiles(
            corpus_df, 1, Fraction(1, 2), block_bytes=25_000
        )
        assert (
            get_final_plan(profiles_df).count("ReusedExchange") >= min_reused_exchanges
        )
        return collect_sorted_rows(profiles_df)

    baseline = collect_profiles(min_reused_exchanges=1)
    monkeypatch.setattr(counting, "MAX_FAN_OUT", 3)
    assert (
        collect_profiles(min_reused_exchanges=3) == baseline
        and sum(len(row[3]) for row in baseline) > 1000
    )


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(queries.read_corpus(spark, data_dir), "doc_id", "text")
    assert collect_sorted_rows(
        queries.similar_documents(spark, data_dir)
    ) == dedup_brute_force(rows, 3, 0.9)


def test_salting_preserves_large_exact_and_near_duplicate_clusters(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
    near_duplicates = [f"{prose(1, 80)} w{i}" for i in range(100)]
    rows = list(
        enumerate([*near_duplicates, *[prose(2)] * 100, *map(prose, range(3, 103))])
    )
    result_df = jaccard_components(documents(spark, rows))
    assert_same_rows(collect_sorted_rows(result_df), dedup_brute_force(rows, 5, 0.8))
