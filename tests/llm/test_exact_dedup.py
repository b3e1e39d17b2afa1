from collections import defaultdict

import pytest

from holdshort.llm import joins, queries
from holdshort.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import assert_matches_sql, documents, lowercase_ascii, prose
from tests.support import assert_same_rows, collect_sorted_rows

LONG_TEXT = prose(1, 60_000)
TEXTS = [
    *(
        None,
        "",
        None,
        " ",
        "a",
        "A",
        "a\0",
        "abcd",
        "ABCD",
        "abcde",
        "abc",
        "É",
        "é",
        "é",
    ),
    *(
        "abcé",
        "abcè",
        "x" * 256,
        "X" * 256,
        "x" * 257,
        "x" * 255 + "é",
        "x" * 255 + "è",
    ),
    *(LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT + ".", LONG_TEXT + "!"),
    *["The Same"] * 200,
]
ROWS = [
    *enumerate(TEXTS),
    (4, "a"),
    (4, "another"),
    (None, "abc"),
    (None, "only without an id"),
]


def dedup_brute_force(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowercase_ascii(text)].append(doc_id)
    for ids in ids_by_text.values():
        keep_id = max(
            (member_id for member_id in ids if member_id is not None), default=None
        )
        yield from ((doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids)


@pytest.mark.parametrize("first_digit", [4, 256])
def test_groups_by_full_text_regardless_of_radix_digit_boundaries(spark, first_digit):
    result_df = find_exact_duplicates(documents(spark, ROWS), first_digit=first_digit)
    assert_same_rows(collect_sorted_rows(result_df), list(dedup_brute_force(ROWS)))


def test_large_duplicate_group_is_salted_and_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 50)
    rows = [(i, prose(max(i, 999))) for i in range(3000)]
    input_df = documents(spark, rows).select("doc_id", "text")
    counts_df = input_df.groupBy("text").count()
    salted_df, _ = joins.salt_hot_keys(input_df, counts_df, ["text"], "count", "doc_id")
    assert salted_df.groupBy("text", "salt").count().where("count > 75").isEmpty()
    assert_same_rows(
        collect_sorted_rows(find_exact_duplicates(input_df)),
        list(dedup_brute_force(rows)),
    )


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(1, "a"), (2, "A"), (2, "A"), (3, None), (4, ""), (5, "b"), (None, "b")]
    input_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (2, "A"),
        (4, ""),
        (5, "b"),
        (None, "b"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, data_dir)
