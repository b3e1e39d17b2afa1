"""Compression-based language identification.

Each language's model is a Zstandard raw-content dictionary of concatenated excerpts. A text is
compressed with every dictionary, and the language with the smallest output is predicted.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from holdshort.llm.excerpts import sample_excerpts
from holdshort.llm.words import LETTERS_ONLY, iter_slices, to_utf8
from holdshort.session import spread
from holdshort.sources.small import fetch_summary

UNDETERMINED = "und"
EXCERPTS_PER_LANGUAGE = 512
EXCERPT_CHARS = 512
MAX_LANGUAGES = 256
MIN_MARGIN = 0.02
COMPRESSION_LEVEL = 5

# Compress in segments; otherwise a long text matches its own history instead of the dictionary.
SEGMENT_BYTES = 1024

# Zstandard stores very short input uncompressed. This padding makes it encode even a single word.
COMPRESSIBLE_TAIL = bytes(32)
BLANK_DICTIONARY = b" " * 32

PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries keyed by language, in tie-breaking order."""

    dictionaries: Mapping[str, bytes]


def _normalize_text(text: str) -> bytes:
    """Lowercase, strip ASCII digits and punctuation, and surround words with single spaces."""
    return b" ".join([b"", *text.lower().encode().translate(LETTERS_ONLY).split(), b""])


def fit_language_model(
    labelled: DataFrame,
    excerpts_per_language: int = EXCERPTS_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Build dictionaries from a bounded sample of (text, lang), ignoring rows missing either.

    The product of the three limits caps the data collected and broadcast; fitting fails if it is
    exceeded. Languages are ordered for tie-breaking by descending dictionary size, then by name.
    """
    sample = sample_excerpts(labelled, "lang", excerpts_per_language, excerpt_chars)
    collected = fetch_summary(sample, "excerpts", max_languages * excerpts_per_language)
    collected = collected.sort_by([("label", "ascending"), ("slot", "ascending")])
    excerpts: dict[str, list[str]] = {}
    for language, excerpt in zip(
        collected["label"].to_pylist(), to_utf8(collected["excerpt"])
    ):
        excerpts.setdefault(language, []).append(excerpt.decode(errors="replace"))
    contents = [
        (language, _normalize_text(" ".join(texts)))
        for language, texts in excerpts.items()
    ]
    return LanguageModel(dict(sorted(contents, key=lambda entry: -len(entry[1]))))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=SEGMENT_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class _Classifier:
    """Per-task language classifier. A single-language model uses a blank dictionary as baseline."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self.languages = list(dictionaries)
        self.min_margin = min_margin
        baseline = [BLANK_DICTIONARY] if len(dictionaries) == 1 else []
        self.compressors = [
            _build_compressor(content)
            for content in (*dictionaries.values(), *baseline)
        ]
        self.framing = len(
            _build_compressor(BLANK_DICTIONARY).compress(COMPRESSIBLE_TAIL)
        )

    def guess(self, text: str) -> tuple[str, float, bool]:
        has_letter = any(map(str.isalpha, text))
        if not (has_letter and self.languages):
            return UNDETERMINED, 0.0, not has_letter
        normalized = _normalize_text(text)
        offsets = range(0, len(normalized), SEGMENT_BYTES)
        segments = [
            normalized[i : i + SEGMENT_BYTES] + COMPRESSIBLE_TAIL for i in offsets
        ]
        sizes = [
            sum(map(len, map(compressor.compress, segments)))
            for compressor in self.compressors
        ]
        best_index = min(range(len(self.languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_index)
        saved_bytes = min(sizes) - best_size
        payload_bytes = min(sizes) - self.framing * len(segments)
        margin = max(saved_bytes, 0) / max(payload_bytes, saved_bytes, 1)
        return self.languages[best_index], margin, margin < self.min_margin


def _predict_language(
    documents: DataFrame, model: LanguageModel, min_margin: float
) -> Column:
    dictionaries = documents.sparkSession.sparkContext.broadcast(
        dict(model.dictionaries)
    )

    @arrow_udf(PREDICTION_SCHEMA)
    def classify_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        classifier = _Classifier(dictionaries.value, min_margin)
        for batch in batches:
            texts = (
                text for chunk in iter_slices(batch) for text in to_utf8(batch[chunk])
            )
            predictions = [
                classifier.guess(text.decode(errors="replace")) for text in texts
            ]
            yield pa.array(predictions, PREDICTION_TYPE)

    return classify_language("text")


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict each document's language from its full text.

    Returns (doc_id, lang_pred, score, rejected) for each input row of (doc_id, text).

    ``score`` is the margin: the fraction of bytes the best language saves over the runner-up. Below
    ``min_margin``, as in a tie, the prediction is still returned but marked ``rejected``. A text
    that is null or has no letters is ``und``, scores 0 and is rejected. If the model has no
    languages, all other texts are also ``und`` but are not rejected. Only the text is used, so ids
    may be null or duplicated.
    """
    prediction = _predict_language(documents, model, min_margin).alias("guess")
    predictions = spread(documents.select("doc_id", "text")).select(
        "doc_id", prediction
    )
    return predictions.select("doc_id", "guess.*")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that `identify_languages` rejects, preserving all columns."""
    return spread(documents).where(
        ~_predict_language(documents, model, min_margin)["rejected"]
    )
