"""Document quality grading with ordinal cumulative-link regression on hashed text features.

A single weight vector scores each text, and ascending thresholds convert the score into the
probability of reaching each grade. Use the expected grade to rank documents, and the probability
of reaching a chosen grade to filter them.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col, lit, xxhash64

from holdshort.errors import TrainingDataError
from holdshort.llm.ordinal import SparseRows, fit_cumulative_logit, sigmoid
from holdshort.llm.words import (
    LETTERS_ONLY,
    hash_words,
    run_starts,
    mix64,
    iter_slices,
    tally,
    to_utf8,
)
from holdshort.session import spread
from holdshort.sources.scratch import workspace
from holdshort.sources.small import fetch_summary

NUM_FEATURES = 2**18
MAX_EXAMPLES = 20_000
MAX_ENTRIES = 4_000_000
MAX_GRADES = 32
PENALTY = 0.01

# Pseudocount (in average occurrences) added per feature and grade to downweight rare features.
SMOOTHING = 2
MIN_RELEVANCE = 1.0

# `bytes.translate` table: maps uppercase letters to "A", digits to "9" and other letters to "a".
SHAPE_TABLE = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


@dataclass(frozen=True)
class QualityModel:
    """P(grade >= grades[k + 1]) = sigmoid(features . weights - thresholds[k])."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, features: SparseRows) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and grade g."""
        return sigmoid(
            features.times(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )


def _text_shape(text: bytes) -> bytes:
    """Map characters to their classes and collapse runs: "Hello, WORLD!!" becomes "Aa, A!"."""
    classes = np.frombuffer(text.translate(SHAPE_TABLE), np.uint8)
    return classes[run_starts(classes)].tobytes()


def hash_features(texts: list[bytes]) -> SparseRows:
    """Return L2-normalized square-root counts of each text's hashed words and word shapes.

    All consecutive word repetitions map to one shared feature, regardless of the word.
    """
    words, word_offsets = hash_words(
        [text.lower().translate(LETTERS_ONLY) for text in texts]
    )
    shapes, shape_offsets = hash_words([_text_shape(text) for text in texts])
    word_rows, shape_rows = (
        np.repeat(np.arange(len(texts)), np.diff(offsets))
        for offsets in (word_offsets, shape_offsets)
    )
    words[~(run_starts(words) | run_starts(word_rows))] = 0
    rows = np.concatenate([word_rows, shape_rows])
    columns = np.concatenate([words, mix64(shapes)]).view(np.int64) & (NUM_FEATURES - 1)
    flat_indices, counts = tally(rows * NUM_FEATURES + columns)
    entry_rows, entry_columns = np.divmod(flat_indices, NUM_FEATURES)
    values = np.sqrt(counts / np.bincount(rows)[entry_rows]).astype(np.float32)
    return SparseRows(
        np.bincount(entry_rows, minlength=len(texts)), entry_columns, values
    )


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            features = hash_features(to_utf8(batch["text"][chunk]))
            offsets = np.append(0, np.cumsum(features.sizes)).astype(np.int32)
            yield pa.record_batch(
                {
                    "draw": batch["draw"][chunk],
                    "grade": batch["grade"][chunk],
                    "size": features.sizes,
                    "columns": pa.ListArray.from_arrays(
                        offsets, features.columns.astype(np.int32)
                    ),
                    "values": pa.ListArray.from_arrays(offsets, features.values),
                }
            )


def _collect_examples(
    documents: DataFrame, ratings: DataFrame, max_examples: int, max_entries: int
) -> pa.Table:
    """Collect features and grades for a hash-ordered sample of rated texts, within both limits."""
    grades_df = (
        ratings.select("doc_id", col("grade").cast("double")).dropna().distinct()
    )
    matched_df = grades_df.join(documents.select("doc_id"), "doc_id", "left_semi")
    hashed_df = matched_df.withColumn("draw", xxhash64("doc_id", "grade"))
    sample_df = broadcast(hashed_df.orderBy("draw").limit(max_examples))
    texts_df = documents.select("doc_id", "text").dropna().join(sample_df, "doc_id")
    examples_df = texts_df.groupBy("draw", "grade").agg(F.max("text").alias("text"))
    schema = (
        "draw long, grade double, size long, columns array<int>, values array<float>"
    )
    with workspace(documents.sparkSession, "examples") as scratch:
        features_df = scratch.store(examples_df.mapInArrow(_featurize_examples, schema))
        sizes = fetch_summary(
            features_df.select("draw", "size"), "examples", max_examples
        )
        sizes = sizes.sort_by("draw")
        overflow = sizes["draw"].to_numpy()[
            np.cumsum(sizes["size"].to_numpy()) > max_entries
        ]
        capped_df = (
            features_df.where(col("draw") < int(overflow[0]))
            if len(overflow)
            else features_df
        )
        return capped_df.toArrow().sort_by("draw")


def _feature_relevance(rows: SparseRows, ranks: np.ndarray) -> np.ndarray:
    """Score how unevenly each feature is distributed across grades, using log-count ratios.

    Scaling features by this score (Wang and Manning, 2012) lets a few abusive words outweigh the
    hundreds of rare words that the model could otherwise overfit to. Features with a roughly
    even distribution are excluded from the model.
    """
    flat_indices = np.repeat(ranks, rows.sizes) * NUM_FEATURES + rows.columns
    totals = np.bincount(
        flat_indices, rows.values, (ranks.max() + 1) * NUM_FEATURES
    ).reshape(-1, NUM_FEATURES)
    observed = totals * len(flat_indices) / (totals.sum() or 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / max(
        len(flat_indices), 1
    )
    return np.ptp(np.log((observed + SMOOTHING) / (expected + SMOOTHING)), axis=0) ** 2


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = PENALTY,
) -> QualityModel:
    """Fit on (doc_id, text) rows and their (doc_id, grade) ratings; higher grades are better.

    The sample has at most ``max_examples`` full texts and ``max_entries`` feature entries in total.
    Ratings with a null field or no matching text are ignored. Identical ratings are deduplicated,
    but a document's distinct grades all count. If an id has several texts, the maximum is used.
    """
    examples = _collect_examples(documents, ratings, max_examples, max_entries)
    grades, ranks = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) > MAX_GRADES:
        raise TrainingDataError(
            f"there are more than {MAX_GRADES} grades; round the ratings"
        )
    if not len(grades):
        return QualityModel(grades, np.zeros(NUM_FEATURES), np.zeros(0))
    columns, values = (
        examples[name].combine_chunks().flatten() for name in ("columns", "values")
    )
    rows = SparseRows(
        examples["size"].to_numpy(), np.asarray(columns, np.intp), values.to_numpy()
    )
    relevance = _feature_relevance(rows, ranks)
    weights = np.zeros(NUM_FEATURES)
    is_relevant = relevance >= MIN_RELEVANCE
    scaled = replace(rows, values=rows.values * relevance[rows.columns]).restricted(
        is_relevant
    )
    weights[is_relevant], thresholds = fit_cumulative_logit(
        scaled, ranks, is_relevant.sum(), penalty
    )
    return QualityModel(grades, weights * relevance, thresholds)


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score (doc_id, text) rows and return (doc_id, expected_grade, tail_probability, kept).

    ``tail_probability`` is P(grade >= ``min_grade``), and a row is kept if it is at least
    ``min_probability``. Long texts are not truncated. Null or blank text gets the lowest grade
    with probability 1. A model fitted without ratings returns null scores and keeps every row.
    Scoring depends only on the text, so ids may be null or duplicated.
    """

    @arrow_udf("expected_grade double, tail_probability double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), len(model.grades)))
        for chunk in iter_slices(texts):
            features = hash_features(to_utf8(texts[chunk]))
            tail_probs = model.tails(features)
            tail_probs[features.sizes == 0, 1:] = 0
            probs[chunk] = -np.diff(tail_probs, append=0)
        tail_prob = np.clip(probs[:, model.grades >= min_grade].sum(axis=1), 0, 1)
        names = ["expected_grade", "tail_probability"]
        return pa.StructArray.from_arrays(
            [(probs * model.grades).sum(axis=1), tail_prob], names
        )

    prediction = (
        predict("text") if len(model.grades) else lit(None).cast(predict.returnType)
    )
    graded_df = spread(documents.select("doc_id", "text")).select(
        "doc_id", prediction.alias("verdict")
    )
    is_kept = coalesce(col("verdict.tail_probability") >= min_probability, lit(True))
    return graded_df.select("doc_id", "verdict.*", is_kept.alias("kept"))
