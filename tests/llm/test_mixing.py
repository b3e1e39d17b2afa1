from collections import Counter

import numpy as np
import pytest

from holdshort.llm import queries
from holdshort.llm.mixing import (
    compute_domain_posteriors,
    sample_mix,
    fit_domain_model,
    fit_mix,
    power_law_weights,
)
from tests.llm.corpus import SYLLABLES, assert_no_python_udfs, documents, prose
from tests.support import collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"
LANGUAGES = ["north"] * 7 + ["south"] * 2 + ["east"]
ROWS = [
    *((i, prose(i, 3 + i % 50, LANGUAGES[i % 10]), "aab"[i % 3]) for i in range(1500)),
    *((i, f"{prose(i, 3)} {prose(i, 3, 'east')}", None) for i in range(1500, 1600)),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (prose(-i, 50, language), language) for i in range(40) for language in SYLLABLES
    ]
    edge_case_rows = [(None, "west"), ("words without a label", None)]
    return fit_domain_model(
        documents(spark, rows + edge_case_rows, "text string, topic string"), "topic"
    )


def mix_to_arrays(mix):
    rates = mix.rates.orderBy("doc_id").toPandas()
    return rates, np.stack(rates.posterior), (rates.rate * rates.n_tokens).to_numpy()


def test_expected_tokens_meet_domain_and_source_targets(spark, model):
    input_df = documents(spark, ROWS, SCHEMA)
    mix = fit_mix(
        input_df,
        model,
        power_law_weights(0),
        {"a": 49, "b": 50, None: 1, "absent": 9},
        budget=0.8,
    )
    rates, posteriors, expected_tokens = mix_to_arrays(mix)
    token_budget = 0.8 * rates.n_tokens.sum()
    assert rates.n_tokens.tolist() == [len(text.split()) for _, text, _ in ROWS]
    assert rates.rate.between(0, 4).all() and (abs(rates.copies - rates.rate) < 1).all()
    assert expected_tokens @ posteriors == pytest.approx(
        [token_budget / 3] * 3, rel=0.01
    )
    assert expected_tokens[rates.source == "b"].sum() == pytest.approx(
        token_budget / 2, rel=0.01
    )
    assert (rates.copies * rates.n_tokens) @ posteriors == pytest.approx(
        [token_budget / 3] * 3, rel=0.1
    )
    domain_totals = collect_sorted_rows(
        mix.totals.where("facet = 'domain'"), "name", "expected"
    )
    assert dict(domain_totals) == pytest.approx(
        dict(zip(mix.domains, expected_tokens @ posteriors))
    )

    mixed_df = sample_mix(input_df, mix)
    assert mixed_df.columns == input_df.columns
    expected_counts = +Counter(dict(zip(ROWS, rates.copies)))
    assert (
        Counter(collect_sorted_rows(mixed_df, "doc_id", "text", "source"))
        == expected_counts
    )


def test_infeasible_targets_yield_least_squares_rates(spark, model):
    mix = fit_mix(
        documents(spark, ROWS, SCHEMA), model, {"east": 3, "south": 1}, max_rate=2
    )
    rates, posteriors, expected_tokens = mix_to_arrays(mix)
    token_counts = rates.n_tokens.to_numpy()
    targets = token_counts.sum() * np.array([0.75, 0, 0.25])
    available_tokens = token_counts @ posteriors
    reference_rates = np.ones(len(token_counts))
    for _ in range(5000):
        residuals = reference_rates * token_counts @ posteriors - targets
        reference_rates = np.clip(
            reference_rates - posteriors @ (residuals / available_tokens), 0, 2
        )
    actual_loss, reference_loss = (
        (errors**2 / available_tokens).sum()
        for errors in (expected_tokens @ posteriors - targets, residuals)
    )
    assert actual_loss == pytest.approx(reference_loss, rel=1e-3)
    assert (rates.rate.min(), rates.rate.max()) == (0, 2)


@pytest.mark.parametrize(("crossing", "texts"), [(10, 40), (3, 30), (0, 20 / 0.6)])
def test_budget_none_selects_largest_budget_allowed_by_targets(
    spark, model, crossing, texts
):
    # 10% of the mix must be "south" documents from source a; with none, the targets are infeasible.
    language_source_pairs = [("north", "a"), ("south", "b")] * 20 + [
        ("south", "a")
    ] * crossing
    rows = [
        (i, prose(i, 400, language), source)
        for i, (language, source) in enumerate(language_source_pairs)
    ]
    weights = {"north": 1, "south": 1}, {"a": 6, "b": 4}
    mix = fit_mix(
        documents(spark, rows, SCHEMA), model, *weights, budget=None, max_rate=1
    )
    totals, (_, _, expected_tokens) = mix.totals.toPandas(), mix_to_arrays(mix)
    assert totals.target[totals.facet == "source"].sum() == pytest.approx(
        400 * texts, rel=0.01
    )
    assert expected_tokens.sum() == pytest.approx(400 * texts, rel=0.01)
    assert np.allclose(totals.expected, totals.target, rtol=0.01, atol=1) == bool(
        crossing
    )


def test_posteriors_are_accurate_for_single_domain_texts_and_uncertain_for_mixed(
    spark, model
):
    posteriors_df = compute_domain_posteriors(documents(spark, ROWS, SCHEMA), model)
    assert_no_python_udfs(posteriors_df)
    posteriors = np.array(
        [
            posterior
            for _, posterior in collect_sorted_rows(
                posteriors_df, "doc_id", "posterior"
            )
        ]
    )
    assert posteriors.sum(axis=1) == pytest.approx(1)
    predicted_domains = np.array(model.domains)[posteriors[:1500].argmax(axis=1)]
    assert np.mean(predicted_domains == LANGUAGES * 150) > 0.99
    assert np.median(posteriors[1500:].max(axis=1)) < 0.95


def test_assigns_sampling_rates_to_edge_case_rows(spark, model):
    text = prose(1, 10)
    rows = [
        (1, None, "a"),
        (2, " ", None),
        (3, text, "a"),
        (4, text, "a"),
        (4, text, "a"),
    ]
    rows += [(None, prose(2, 100_000, "south"), "a")]
    mix = fit_mix(
        documents(spark, rows, SCHEMA), model, power_law_weights(1), budget=2.0
    )
    actual = collect_sorted_rows(mix.rates, "doc_id", "n_tokens", "copies")
    assert actual == [(1, 0, 2), (2, 0, 2), (3, 10, 2), (4, 20, 2), (None, 100_000, 2)]
    assert sample_mix(documents(spark, rows, SCHEMA), mix).count() == 2 * len(rows)


def test_same_id_is_sampled_separately_per_source(spark, model):
    input_df = documents(spark, [(1, prose(1), "a"), (1, prose(1), None)], SCHEMA)
    mix = fit_mix(input_df, model, power_law_weights(1), {"a": 3, None: 1}, budget=2.0)
    assert collect_sorted_rows(sample_mix(input_df, mix), "source") == [("a",)] * 3 + [
        (None,)
    ]


def test_handles_empty_input_and_rejects_invalid_weights(spark, model):
    empty_df = documents(spark, [], SCHEMA)
    input_df = documents(spark, ROWS[:9], SCHEMA)
    assert sample_mix(
        empty_df,
        fit_mix(empty_df, model, power_law_weights(0.5), power_law_weights(0.5)),
    ).isEmpty()
    empty_model = fit_domain_model(empty_df, "source")
    assert (
        collect_sorted_rows(
            fit_mix(input_df, empty_model, power_law_weights(0)).rates,
            "posterior",
            "rate",
        )
        == [([1], 1)] * 9
    )
    with pytest.raises(ValueError, match="weights"):
        fit_mix(input_df, model, {"no such domain": 1})


def test_query_upsamples_rare_languages_and_preserves_token_count(spark, data_dir):
    rates = queries.source_mix(spark, data_dir).toPandas()
    assert len(rates) == queries.read_corpus(spark, data_dir).count()
    assert rates.rate @ rates.n_tokens == pytest.approx(rates.n_tokens.sum(), rel=0.01)
    domain_stats = rates.groupby("domain").agg({"n_tokens": "sum", "rate": "mean"})
    smallest_domain_rate, *_, largest_domain_rate = domain_stats.sort_values(
        "n_tokens"
    ).rate
    assert largest_domain_rate < 1 < smallest_domain_rate
