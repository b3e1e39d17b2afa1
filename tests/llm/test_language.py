import zlib

import pytest

from holdshort.llm import queries
from holdshort.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import SYLLABLES, documents, prose
from tests.support import collect_sorted_rows, collect_sorted_values

SCHEMA = "doc_id long, text string, lang string"


def make_labelled_rows(seeds):
    languages = list(SYLLABLES)
    return [
        (seed, prose(seed, 40, languages[seed % 3]), languages[seed % 3])
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "west"),
        (1, "", "west"),
        (2, "unlabelled words", None),
    ]
    return fit_language_model(
        documents(spark, [*make_labelled_rows(range(150)), *edge_case_rows], SCHEMA)
    )


def test_identifies_language_of_held_out_texts(spark, model):
    rows = make_labelled_rows(range(1000, 1090))
    predictions_df = identify_languages(documents(spark, rows, SCHEMA), model)
    assert model.dictionaries.keys() == SYLLABLES.keys()
    expected = [(doc_id, language, False) for doc_id, _, language in rows]
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "rejected")
        == expected
    )
    scores = collect_sorted_values(predictions_df, "score")
    assert 0.1 < min(scores) and max(scores) < 1


def test_rejects_non_alphabetic_and_ambiguous_texts(spark, model):
    noisy_text = prose(7, 40, "south").upper().replace(" ", "!! ")
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + ² ½ 😀"),
        (4, "文字のない言語"),
        (None, noisy_text),
        (None, noisy_text),
    ]
    input_df = documents(spark, rows)
    predictions = collect_sorted_rows(identify_languages(input_df, model))
    assert predictions[:3] == [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    assert predictions[3] == (4, next(iter(model.dictionaries)), 0.0, True)
    assert predictions[4] == predictions[5] and predictions[4][1] == "south"
    identified_df = drop_unidentified(input_df, model)
    assert (
        identified_df.columns == input_df.columns
        and collect_sorted_values(identified_df, "text") == [noisy_text] * 2
    )


def test_long_text_is_classified_without_truncation(spark, model):
    text = f"{prose(1, 20_000, 'north')} {prose(2, 200_000, 'south')}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "south"
    )


def test_sample_is_bounded_and_invariant_to_partitioning_and_duplicates(spark):
    training_df = documents(spark, make_labelled_rows(range(150)), SCHEMA)
    small_model = fit_language_model(
        training_df, excerpts_per_language=5, excerpt_chars=50
    )
    assert all(
        len(dictionary.decode()) <= 5 * 51 + 1
        for dictionary in small_model.dictionaries.values()
    )
    assert small_model == fit_language_model(
        training_df.union(training_df).repartition(5), 5, 50
    )


def test_handles_single_language_and_empty_models(spark):
    input_df = documents(spark, [(1, prose(999)), (2, prose(999, language="east"))])
    single_language_model = fit_language_model(
        documents(spark, make_labelled_rows(range(0, 150, 3)), SCHEMA)
    )
    assert collect_sorted_rows(
        identify_languages(input_df, single_language_model), "doc_id", "rejected"
    ) == [(1, False), (2, True)]
    empty_model = fit_language_model(documents(spark, [], SCHEMA))
    assert collect_sorted_rows(identify_languages(input_df, empty_model)) == [
        (doc_id, "und", 0.0, False) for doc_id in (1, 2)
    ]
    assert identify_languages(documents(spark, []), single_language_model).isEmpty()


def test_query_is_accurate_on_held_out_split(spark, data_dir):
    predictions_df = queries.document_languages(spark, data_dir)
    rows = predictions_df.join(queries.read_corpus(spark, data_dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == row.lang and not row.rejected for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
