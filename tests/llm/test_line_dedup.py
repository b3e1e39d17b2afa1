import random

from holdshort.llm import queries
from holdshort.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.llm.corpus import (
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    lowercase_ascii,
    prose,
)
from tests.support import assert_same_rows, collect_sorted_rows


def dedup_brute_force(rows):
    def normalize_line(line):
        return lowercase_ascii(line.strip(" \t\n\v\f\r"))

    min_id_by_line = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for line in (text or "").split("\n"):
            min_id_by_line.setdefault(normalize_line(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if len(normalize_line(line)) < 10
            or doc_id in (None, min_id_by_line.get(normalize_line(line)))
        ]
        yield doc_id, "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def run_line_dedup(spark, rows):
    input_df = documents(spark, rows)
    return apply_keep_bitmaps(input_df, build_keep_bitmaps(input_df))


def test_edge_case_rows_match_brute_force(spark):
    rows = [
        (5, "a shared line\nown line number five\na shared line"),
        (7, " \tA SHARED Line\r\nshort\n\nété à la mer\n"),
        (8, "ÉTÉ À LA MER\nshort\n a shared line\n😀😀😀😀😀😀😀😀😀\n123456789"),
        (
            9,
            "😀😀😀😀😀😀😀😀😀\n123456789\n1234567890\nonly here, twice\nonly here, twice",
        ),
        *((10, "1234567890"), (10, "1234567890"), (10, "other text\na shared line")),
        *(
            (11, None),
            (12, ""),
            (13, "\n"),
            (None, "a shared line"),
            (None, "claimed by nobody"),
        ),
        (14, "claimed by nobody"),
        (-3, "\n".join(f"line number {i}" for i in range(0, 60_000, 2))),
        (15, "\n".join(f"line number {i}" for i in range(60_000))),
    ]
    assert_same_rows(
        collect_sorted_rows(run_line_dedup(spark, rows)), list(dedup_brute_force(rows))
    )


def test_skewed_line_frequencies_match_brute_force(spark):
    rng = random.Random(0)
    lines = [prose(seed, 4) for seed in range(400)]
    weights = [1 / (1 + rank) ** 1.3 for rank in range(400)]
    ids = rng.sample(range(9999), 900)
    rows = [(doc_id, "\n".join(rng.choices(lines, weights, k=8))) for doc_id in ids]
    assert_same_rows(
        collect_sorted_rows(run_line_dedup(spark, rows)), list(dedup_brute_force(rows))
    )


def test_bitmaps_encode_runs_and_do_not_apply_to_modified_text(spark):
    rows = [
        (1, "first shared\nsecond shared"),
        (2, "own\nfirst shared\nsecond shared\nown"),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows))
    assert collect_sorted_rows(bitmaps_df, "doc_id", "n_dropped", "keep_flips") == [
        (1, 0, []),
        (2, 2, [1, 3]),
    ]
    result_df = apply_keep_bitmaps(documents(spark, [(2, "a\nb\nc")]), bitmaps_df)
    assert collect_sorted_rows(result_df) == [(2, "a\nb\nc", 3, 0)]
    assert_no_python_udfs(result_df)


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []).isEmpty()


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.repeated_lines(spark, data_dir)
    assert_matches_sql(result_df, queries.REPEATED_LINES_SQL, data_dir)
