from collections import Counter

import pytest

from holdshort.operators import splits
from holdshort.queries import features, sql
from tests.support import assert_matches_sql, collect_sorted_rows, collect_sorted_values


@pytest.fixture
def rows(spark):
    return spark.range(-3, 10_000).selectExpr("id", "int(pmod(id, 10) < 3) AS label")


@pytest.mark.parametrize("size", [0, 1, 4_000, 10_003, 20_000])
def test_sample_returns_exact_size(rows, size):
    sampled_ids = collect_sorted_values(splits.sample(rows, size, "id"), "id")
    assert len(set(sampled_ids)) == len(sampled_ids) == min(size, 10_003)


def test_sample_is_uniformly_distributed(rows):
    sampled_ids = collect_sorted_values(splits.sample(rows, 5_000, "id"), "id")
    bucket_counts = Counter(key // 1000 for key in sampled_ids if key >= 0)
    assert all(440 < count < 560 for count in bucket_counts.values())


def test_multi_pass_refinement_assigns_same_folds(rows, monkeypatch):
    expected = collect_sorted_rows(
        splits.with_folds(rows, 3, "id", stratify_by="label")
    )
    monkeypatch.setattr(splits, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splits, "MAX_LISTED_DRAWS", 8)
    assert (
        collect_sorted_rows(splits.with_folds(rows, 3, "id", stratify_by="label"))
        == expected
    )


@pytest.mark.parametrize(
    ("count", "held_out"), [(0, 0), (1, 1), (5, 1), (6, 2), (15, 3)]
)
def test_split_rounds_up_test_set_size(spark, count, held_out):
    assert (
        splits.get_test_rows(splits.with_split(spark.range(count), "id")).count()
        == held_out
    )


def test_split_depends_on_seed_but_not_partitioning(rows):
    baseline = collect_sorted_rows(splits.with_split(rows, "id"))
    assert collect_sorted_rows(splits.with_split(rows.repartition(5), "id")) == baseline
    assert collect_sorted_rows(splits.with_split(rows, "id", seed=1)) != baseline


def test_stratified_split_and_folds_preserve_class_proportions(rows):
    split_df = splits.with_split(rows, "id", stratify_by="label", folds=3)
    assert Counter(collect_sorted_rows(split_df, "label", "split", "fold")) == {
        (0, "test", None): 1401,
        (1, "test", None): 600,
        **{(0, "train", fold): size for fold, size in enumerate([1868, 1867, 1867])},
        **{(1, "train", fold): 800 for fold in range(3)},
    }


def test_folds_handle_null_and_small_strata(spark):
    df = spark.range(8).selectExpr("id", "if(id < 2, 'rare', NULL) AS kind")
    sizes = Counter(
        collect_sorted_rows(
            splits.with_folds(df, 3, "id", stratify_by="kind"), "kind", "fold"
        )
    )
    assert sizes == {
        ("rare", 0): 1,
        ("rare", 1): 1,
        (None, 0): 2,
        (None, 1): 2,
        (None, 2): 2,
    }


def test_invalid_sizes_raise_value_error(rows):
    with pytest.raises(ValueError):
        splits.with_split(rows, "id", test_share=1.5)
    with pytest.raises(ValueError):
        splits.with_folds(rows, 0, "id")
    with pytest.raises(ValueError):
        splits.sample(rows, -1, "id")


@pytest.mark.parametrize("query", [features.random_split, features.stratified_split])
def test_split_holds_out_20_percent_of_clean_flights(spark, odd_dir, query):
    split_df = query(spark, odd_dir)
    expected_sql = f"WITH {sql.CLEAN_FLIGHTS_CTE} SELECT record_id FROM clean"
    assert_matches_sql(split_df.select("record_id"), expected_sql, odd_dir)
    assert splits.get_test_rows(split_df).count() == (split_df.count() + 4) // 5


def test_stratified_folds_are_balanced_within_each_class(spark, odd_dir):
    sizes = Counter(
        collect_sorted_rows(
            features.stratified_folds(spark, odd_dir), "is_delayed", "fold"
        )
    )
    for label in (0, 1):
        fold_sizes = [sizes[label, fold] for fold in range(3)]
        assert 0 < min(fold_sizes) >= max(fold_sizes) - 1


def test_sample_larger_than_table_returns_all_rows(spark, odd_dir):
    expected_sql = f"""
        WITH {sql.CLEAN_FLIGHTS_CTE}
        SELECT * REPLACE ((arrdelayminutes >= 1)::INT AS is_delayed)
        FROM (SELECT record_id, {sql.FEATURE_COLUMNS} FROM clean)
    """
    assert_matches_sql(
        features.sample_feature_rows(spark, odd_dir), expected_sql, odd_dir
    )


def test_row_keys_are_unique_for_duplicates_and_independent_of_partitioning(
    rows, monkeypatch
):
    values_df = rows.selectExpr("if(label = 1, NULL, id % 3000) AS value")
    keyed_rows = collect_sorted_rows(splits.with_row_keys(values_df, "key"))
    assert [value for value, _ in keyed_rows] == collect_sorted_values(
        values_df, "value"
    )
    assert len({key for _, key in keyed_rows}) == len(keyed_rows)
    monkeypatch.setattr(splits, "COPIES_PER_SLICE", 7)
    assert (
        collect_sorted_rows(splits.with_row_keys(values_df.repartition(3), "key"))
        == keyed_rows
    )
