"""Resample a corpus to target mixture weights using soft domain assignments.

A naive Bayes classifier trained on a labelled table gives each document a posterior over domains.
Sampled at rate ``r``, a document contributes ``r * tokens * posterior`` to each domain and
``r * tokens`` to its source. The rates minimise the squared residuals between those totals and
their targets, each divided by its available tokens, subject to ``0 <= r <= max_rate``.

The solver uses accelerated gradient descent with lazy projection: updates accumulate unprojected,
and each rate is clipped to its bounds when used. A document's accumulated update is then linear in
its memberships, so each iteration is one aggregation and no per-document state is rewritten.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    explode_outer,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    lower,
    pmod,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from holdshort.llm.columns import let
from holdshort.llm.excerpts import sample_excerpts
from holdshort.llm.joins import has_unique_ids, join_by_id
from holdshort.session import spread
from holdshort.sources.scratch import cached, materialize
from holdshort.sources.small import fetch_summary, create_local_df

# The broadcast classifier has at most WORD_BUCKETS * MAX_DOMAINS values, or 32 MiB.
WORD_BUCKETS, MAX_DOMAINS = 2**16, 64
MAX_SOURCES = 100_000
EXCERPTS_PER_DOMAIN, EXCERPT_CHARS = 512, 1000
SMOOTHING = 0.1
DEFAULT_DOMAIN = "all"
MAX_STEPS, TOLERANCE = 200, 1e-3
# Targets conflict if their joint budget is below this fraction of what each allows individually.
MIN_JOINT_SHARE = 0.5

Weights = Mapping[str | None, float] | Callable[[float], float]


@dataclass(frozen=True)
class DomainModel:
    """Domain names and a (bucket, log_odds) table of per-domain log-likelihoods of hashed words."""

    domains: Sequence[str]
    words: DataFrame


@dataclass(frozen=True)
class Mix:
    """Fitted sampling rates, with expected and target token totals.

    ``rates`` has columns (doc_id, source, n_tokens, posterior, rate, copies). ``totals`` has
    (facet, name, available, target, expected), in tokens, for each domain and each weighted source.
    """

    domains: Sequence[str]
    rates: DataFrame
    totals: DataFrame


def power_law_weights(exponent: float) -> Weights:
    """Weight by available tokens raised to ``exponent``: 1 preserves the mix, 0 is uniform."""
    return lambda tokens: tokens**exponent


def _explode_word_buckets(df: DataFrame, text_col: str, *keys: str) -> DataFrame:
    """Return one row per word with its hash bucket. Texts without words get a null bucket."""
    words = df.select(
        *keys, explode_outer(split(lower(text_col), r"\s+")).alias("word")
    )
    bucket = when(col("word") != "", pmod(F.hash("word"), lit(WORD_BUCKETS)))
    return words.select(*keys, bucket.alias("bucket"))


def fit_domain_model(
    labelled: DataFrame,
    label_col: str,
    excerpts_per_domain: int = EXCERPTS_PER_DOMAIN,
    excerpt_chars: int = EXCERPT_CHARS,
) -> DomainModel:
    """Fit a naive Bayes model on a bounded sample of the rows that have both text and a label.

    If there are no such rows, all documents are assigned to the single domain ``all``.
    """
    sample = sample_excerpts(labelled, label_col, excerpts_per_domain, excerpt_chars)
    words = _explode_word_buckets(sample, "excerpt", "label").dropna()
    counts = materialize(words.groupBy("label", "bucket").count(), "domain-words")
    domain_totals = fetch_summary(
        counts.groupBy("label").sum("count"), "domains", MAX_DOMAINS
    )
    domain_totals = dict(sorted(zip(*domain_totals.to_pydict().values()))) or {
        DEFAULT_DOMAIN: 0
    }

    def log_likelihood(domain: str) -> Column:
        word_count = F.sum(when(col("label") == domain, col("count")).otherwise(0))
        return log(
            (word_count + SMOOTHING)
            / (domain_totals[domain] + SMOOTHING * WORD_BUCKETS)
        )

    log_likelihoods = array(*map(log_likelihood, domain_totals)).alias("log_odds")
    return DomainModel(
        list(domain_totals), counts.groupBy("bucket").agg(log_likelihoods)
    )


def _softmax(scores: Column) -> Column:
    def normalize(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: transform(values, lambda x: x / denominator)
        )

    exp_scores = let(
        array_max(scores),
        lambda max_score: transform(scores, lambda x: exp(x - max_score)),
    )
    return let(exp_scores, normalize)


def compute_domain_posteriors(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Return (doc_id, source, n_tokens, posterior) for each (doc_id, source), using all its words.

    Words are far from independent, so the summed log-likelihood is divided by the square root of
    the token count. This keeps a mixed-domain text from collapsing onto one domain. A text without
    words gets a uniform posterior.
    """
    texts = spread(documents.select("doc_id", col("source").cast("string"), "text"))
    words = _explode_word_buckets(texts, "text", "doc_id", "source")
    word_scores = words.join(broadcast(model.words), "bucket", "left")
    n_tokens = count("bucket")
    scores = [
        coalesce(try_divide(F.sum(col("log_odds")[domain]), sqrt(n_tokens)), lit(0.0))
        for domain in range(len(model.domains))
    ]
    scored = word_scores.groupBy("doc_id", "source").agg(
        n_tokens.alias("n_tokens"), array(*scores).alias("scores")
    )
    return scored.withColumn("posterior", _softmax(col("scores"))).drop("scores")


@dataclass(frozen=True)
class _RateProblem:
    """Sampling rate optimisation, parameterised by one offset per domain, then one per source."""

    members: DataFrame
    domains: int
    sources: int
    max_rate: float
    base_rate: float = 1.0

    def _shifted(self, base: float, offsets: np.ndarray) -> Column:
        # One string is much faster to send to the JVM than many literals, and is constant-folded.
        lookup = split(lit(",".join(map(str, offsets))), ",").cast("array<double>")
        domain_offset = sum(
            col("posterior")[i] * lookup[i] for i in range(self.domains)
        )
        return base + domain_offset + lookup[col("source_index") + self.domains]

    def rate(self, offsets: np.ndarray) -> Column:
        unprojected = self._shifted(self.base_rate, offsets)
        return least(greatest(unprojected, lit(0.0)), lit(self.max_rate))

    def totals(self, rate: Column) -> np.ndarray:
        """Return the expected token count for each domain, followed by each source."""
        sampled_tokens = rate * col("n_tokens")
        sums = [
            F.sum(sampled_tokens * col("posterior")[i]) for i in range(self.domains)
        ]
        grouped = self.members.groupBy("source_index").agg(array(*sums).alias("tokens"))
        token_matrix = np.zeros((self.sources, self.domains))
        for row in fetch_summary(grouped, "sources", self.sources).to_pylist():
            token_matrix[row["source_index"]] = row["tokens"]
        return np.concatenate([token_matrix.sum(axis=0), token_matrix.sum(axis=1)])

    def solve(
        self, targets: np.ndarray, step_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Iterate until the targets are met or the totals converge; return (offsets, totals)."""
        offsets = previous = np.zeros(len(targets))
        totals = self.totals(self.rate(offsets))
        momentum_steps = 0
        for _ in range(MAX_STEPS):
            step = step_sizes * (targets - totals)
            if np.abs(step).max() <= TOLERANCE * self.base_rate:
                break
            updated = offsets + step
            momentum_steps = (
                momentum_steps + 1
                if (targets - totals) @ (updated - previous) > 0
                else 1
            )
            offsets = updated + (momentum_steps - 1) / (momentum_steps + 2) * (
                updated - previous
            )
            previous = updated
            prev_totals = totals
            totals = self.totals(self.rate(offsets))
            if (
                np.abs(step_sizes * (totals - prev_totals)).max()
                <= TOLERANCE**2 * self.base_rate
            ):
                break
        return offsets, totals

    def ceiling(self, unit_targets: np.ndarray, duals: np.ndarray) -> float:
        """Return an upper bound on the feasible budget by weak duality.

        For any ``duals``, the weighted targets cannot exceed the best achievable weighted totals.
        """
        best_rate = when(self._shifted(0.0, duals) > 0, self.max_rate).otherwise(0.0)
        target_value = duals @ unit_targets
        return (
            float(duals @ self.totals(best_rate) / target_value)
            if target_value > 0
            else np.inf
        )

    def solve_largest(
        self, available: np.ndarray, unit_targets: np.ndarray, step_sizes: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the largest feasible multiple of ``unit_targets``, with its offsets and totals.

        The scarcest domain or source sets the initial upper bound. Each fit's residuals tighten it.
        """
        min_ratio = min(
            available[unit_targets > 0] / unit_targets[unit_targets > 0], default=1
        )
        budget = upper_bound = self.max_rate * float(min_ratio)
        solutions = []
        while budget >= MIN_JOINT_SHARE * upper_bound:
            offsets, totals = replace(self, base_rate=budget).solve(
                budget * unit_targets, step_sizes
            )
            solutions.append((budget, offsets, totals))
            residuals = step_sizes * (budget * unit_targets - totals)
            targets_met = np.abs(residuals).max() <= TOLERANCE * budget
            if (
                targets_met
                or (next_budget := self.ceiling(unit_targets, residuals))
                > (1 - TOLERANCE) * budget
            ):
                return solutions[-1]
            budget = next_budget
        return solutions[0]


def _normalize_weights(
    weights: Weights, names: Sequence[str | None], available: np.ndarray
) -> np.ndarray:
    """Normalize weights to sum to 1 over the names that have tokens."""
    raw_weights = np.zeros(len(names))
    for i in np.flatnonzero(available):
        raw_weights[i] = (
            weights(available[i]) if callable(weights) else weights.get(names[i], 0)
        )
    if (raw_weights < 0).any() or (available.any() and not raw_weights.any()):
        raise ValueError(
            f"weights must not be negative, and one of {list(names)} needs some"
        )
    return raw_weights / (raw_weights.sum() or 1)


def fit_mix(
    documents: DataFrame,
    model: DomainModel,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    budget: float | None = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> Mix:
    """Fit a sampling rate and sample a copy count for each document in (doc_id, source, text).

    The target size is ``budget`` times the corpus's count of whitespace-delimited tokens. Weights
    are a mapping of names to proportions or a function of the available tokens. Omitted names get
    zero weight, names without tokens are ignored, and sources are unconstrained without
    ``source_weights``. Infeasible targets are approximated by least squares; see `Mix.totals`.

    If ``budget`` is None, the largest budget that meets all targets is used. If domain and source
    targets conflict, it falls back to the largest budget that each target allows individually, to
    avoid discarding most of the corpus.

    ``copies`` is the rate stochastically rounded using a hash of the id. Documents with the same
    posterior and source get the same rate. Null is treated as a distinct source, and a null or
    empty text has no tokens. Rows with the same id and source, null or not, count as one document.
    """
    if (budget is not None and budget <= 0) or max_rate <= 0:
        raise ValueError("the budget and the greatest rate must be positive")
    spark = documents.sparkSession
    n_domains = len(model.domains)
    posteriors = materialize(compute_domain_posteriors(documents, model), "posteriors")
    distinct_sources = fetch_summary(
        posteriors.select("source").distinct(), "sources", MAX_SOURCES
    )
    sources = distinct_sources.sort_by("source")["source"].to_pylist()
    source_lookup = create_local_df(
        spark, enumerate(sources), "source_index int, name string"
    )
    members = posteriors.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    )
    problem = _RateProblem(members, n_domains, len(sources), float(max_rate))

    facets = [("domain", model.domains, domain_weights, slice(0, n_domains))]
    if source_weights is not None:
        facets.append(("source", sources, source_weights, slice(n_domains, None)))
    with cached(members):
        available = problem.totals(lit(1.0))
        unit_targets, step_sizes = np.zeros((2, len(available)))
        for _, names, weights, indices in facets:
            unit_targets[indices] = available[indices].sum() * _normalize_weights(
                weights, names, available[indices]
            )
            # Memberships sum to 1 in each facet, so the number of facets bounds the curvature.
            step_sizes[indices] = 1 / (len(facets) * np.maximum(available[indices], 1))
        if budget is None:
            budget, offsets, expected = problem.solve_largest(
                available, unit_targets, step_sizes
            )
            problem = replace(problem, base_rate=budget)
        else:
            problem = replace(problem, base_rate=min(budget, max_rate))
            offsets, expected = problem.solve(budget * unit_targets, step_sizes)

    uniform_noise = pmod(xxhash64(lit(seed), "doc_id", "source"), lit(2**40)) / 2**40
    rates = members.select(*posteriors.columns, problem.rate(offsets).alias("rate"))
    totals = [
        (facet, *row)
        for facet, names, _, indices in facets
        for row in zip(
            names, available[indices], budget * unit_targets[indices], expected[indices]
        )
    ]
    schema = (
        "facet string, name string, available double, target double, expected double"
    )
    rates_with_copies = rates.withColumn("copies", floor(col("rate") + uniform_noise))
    return Mix(model.domains, rates_with_copies, create_local_df(spark, totals, schema))


def sample_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row the mix was fitted on ``copies`` times, preserving all columns."""
    keys = [] if has_unique_ids(mix.rates) else ["source"]
    copy_counts = mix.rates.where("copies > 0").select("doc_id", *keys, "copies")
    return join_by_id(documents, materialize(copy_counts, "drawn"), keys).select(
        inline(array_repeat(struct("document.*"), col("decision.copies").cast("int")))
    )
