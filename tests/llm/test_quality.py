import numpy as np
import pytest

from holdshort.llm import queries
from holdshort.llm.ordinal import SparseRows, fit_cumulative_logit
from holdshort.llm.quality import _collect_examples, fit_quality_model, grade_documents
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows

GRADES = (1, 2, 4, 5)
RATINGS = "doc_id long, grade int"


def generate_graded_text(seed):
    """Generate deliberately corrupted text, with more noise for lower grades."""
    words = prose(seed, 60).split()
    num_noisy = 15 * (3 - seed % 4)
    return " ".join(
        [*(f"{word.upper()}$$" for word in words[:num_noisy]), *words[num_noisy:]]
    )


@pytest.fixture(scope="module")
def rated(spark):
    texts = [(doc_id, generate_graded_text(doc_id)) for doc_id in range(400)]
    grades = [(doc_id, GRADES[doc_id % 4]) for doc_id in range(400)]
    dirty_texts = [texts[0], (None, "a"), (500, None)]
    dirty_grades = [(None, 9), (1, None), (500, 9), (501, 9)]
    return documents(spark, texts + dirty_texts), documents(
        spark, grades * 2 + dirty_grades, RATINGS
    )


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality_model(*rated)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -0.7, 0.0]
    thresholds = [-1.0, 0.2, 2.0]
    dense = rng.standard_normal((40_000, 3))
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    rows = SparseRows(
        np.full(len(dense), 3), np.tile(np.arange(3), len(dense)), dense.ravel()
    )
    fitted_weights, fitted_thresholds = fit_cumulative_logit(
        rows, ranks, 3, penalty=0.0
    )
    assert fitted_weights == pytest.approx(weights, abs=0.05)
    assert fitted_thresholds == pytest.approx(thresholds, abs=0.05)


def test_predicts_grades_for_held_out_texts(spark, model):
    assert tuple(model.grades) == GRADES and (np.diff(model.thresholds) > 0).all()
    input_df = documents(
        spark, [(i, generate_graded_text(i)) for i in range(1000, 1200)]
    )
    predictions = (
        grade_documents(input_df, model, min_grade=4).orderBy("doc_id").toPandas()
    )
    true_grades = np.array(GRADES)[predictions.doc_id % 4]
    assert np.abs(predictions.expected_grade - true_grades).mean() < 0.25
    assert (predictions.kept == (true_grades >= 4)).mean() > 0.95
    assert (predictions.kept == (predictions.tail_probability >= 0.5)).all()


def test_grades_edge_case_rows(spark, model):
    long_text = prose(3, 200_000)
    input_df = documents(
        spark, [(1, None), (2, ""), (3, " \n"), (None, long_text), (None, long_text)]
    )
    actual = collect_sorted_rows(grade_documents(input_df, model, min_grade=2))
    assert actual[:3] == [(doc_id, 1.0, 0.0, False) for doc_id in (1, 2, 3)]
    assert actual[3] == actual[4] and actual[3][3]
    assert grade_documents(documents(spark, []), model, min_grade=2).isEmpty()


def test_sample_respects_max_examples_and_max_entries(rated):
    assert (
        _collect_examples(*rated, max_examples=10**6, max_entries=10**9).num_rows == 400
    )
    assert (
        48
        < _collect_examples(*rated, max_examples=50, max_entries=10**9).num_rows
        <= 50
    )
    assert (
        900
        < sum(_collect_examples(*rated, 50, max_entries=1000)["size"].to_pylist())
        <= 1000
    )


def test_fit_handles_single_grade_and_empty_ratings(spark):
    input_df = documents(spark, [(1, "some text")])
    single_grade_model = fit_quality_model(
        input_df, documents(spark, [(1, 3)], RATINGS)
    )
    assert collect_sorted_rows(
        grade_documents(input_df, single_grade_model, 3, min_probability=1.0)
    ) == [(1, 3.0, 1.0, True)]
    empty_model = fit_quality_model(input_df, documents(spark, [], RATINGS))
    assert collect_sorted_rows(grade_documents(input_df, empty_model, min_grade=3)) == [
        (1, None, None, True)
    ]


def test_flags_held_out_junk_and_toxic_documents(spark, data_dir):
    corpus_df = queries.read_corpus(spark, data_dir)
    ratings_df = queries.graded_labels(queries.read_corpus(spark, data_dir, "labels"))
    model = fit_quality_model(corpus_df, ratings_df.where("doc_id % 4 > 0"))
    graded_df = grade_documents(corpus_df, model, queries.CLEAN)
    held_out = graded_df.join(ratings_df.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert (held_out.kept == (held_out.grade == queries.CLEAN)).mean() > 0.9
    assert held_out.groupby("grade").expected_grade.mean().is_monotonic_increasing
    assert queries.document_grades(spark, data_dir).count() == corpus_df.count()
