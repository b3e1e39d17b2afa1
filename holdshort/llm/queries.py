"""Predefined queries that run the text operators on a directory of Parquet datasets.

Each query takes ``(spark, data_dir)`` and reads the full ``documents``, ``embeddings`` or
``pages`` dataset. Queries that can be expressed in SQL have an equivalent DuckDB query in an
adjacent ``*_SQL`` constant, and the tests compare the two results.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    crc32,
    length,
    lit,
    sha2,
    when,
)

from holdshort.llm.columns import ascii_lower, text_or_empty
from holdshort.llm.embedding_dedup import find_near_duplicate_vectors
from holdshort.llm.exact_dedup import find_exact_duplicates
from holdshort.llm.jaccard import jaccard_components
from holdshort.llm.language import fit_language_model, identify_languages
from holdshort.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from holdshort.llm.mixing import Mix, fit_domain_model, fit_mix, power_law_weights
from holdshort.llm.packing import pack_sequences
from holdshort.llm.page_diff import extract_main_text
from holdshort.llm.pseudonyms import pseudonymize
from holdshort.llm.quality import fit_quality_model, grade_documents
from holdshort.sources.datasets import dataset_path

log = logging.getLogger(__name__)

KEY_SETTING = "spark.holdshort.pseudonyms.secret"
DEMONSTRATION_KEY = "for demonstration only"
MIX_EXPONENT = 0.7
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
JUNK, TOXIC, CLEAN = range(3)


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the named Parquet dataset from ``data_dir``."""
    return spark.read.parquet(dataset_path(data_dir, name))


def balanced_mix(documents: DataFrame, budget: float | None, max_rate: float) -> Mix:
    """Fit a mix that upsamples small sources and languages, learning soft domains from ``lang``."""
    model = fit_domain_model(documents, "lang")
    weights = power_law_weights(MIX_EXPONENT)
    return fit_mix(documents, model, weights, weights, budget, max_rate)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling rate and copies (at most 4) in a corpus-sized balanced mix."""
    mix = balanced_mix(read_corpus(spark, data_dir), budget=1.0, max_rate=4.0)
    top_domain_index = array_position("posterior", array_max("posterior")) - 1
    return mix.rates.withColumn("domain", lit(list(mix.domains))[top_domain_index])


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key in the `KEY_SETTING` session config."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        log.warning("%s is not set, so anybody can undo these pseudonyms", KEY_SETTING)
    return pseudonymize(read_corpus(spark, data_dir), key or DEMONSTRATION_KEY)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at cosine similarity 0.9."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), cosine=0.9
    )


REPEATED_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return line counts and a hash of the remaining text."""
    documents = read_corpus(spark, data_dir)
    deduplicated_df = apply_keep_bitmaps(documents, build_keep_bitmaps(documents))
    digest = sha2("text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a word-trigram Jaccard threshold of 0.9."""
    return jaccard_components(read_corpus(spark, data_dir), width=3, threshold=0.9)


EXACT_DUPLICATES_SQL = """
WITH lowered AS (
    SELECT doc_id, translate(coalesce(text, ''),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM lowered WINDOW copies AS (PARTITION BY text)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id to keep. The digest is output only."""
    digest = sha2(ascii_lower(text_or_empty()), 256)
    documents = read_corpus(spark, data_dir).withColumn("text_sha256", digest)
    return find_exact_duplicates(documents, carry=["text_sha256"])


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 75% that are not ``held_out``."""
    documents = read_corpus(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions_df = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build sequences of up to 4,096 tokens, with their token ids and a checksum of the ids.

    Each holds one chunk at ``offset`` 0. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` env var.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return pack_sequences(documents, path, END_ID, by_word=True).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", lit(0).cast("long").alias("offset"), "bucket_index", "ids"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source document and token range of each training sequence."""
    return training_sequences(read_corpus(spark, data_dir)).drop("ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts_df.select("page_id", "url", "text", n_chars, "n_shared_lines")


def graded_labels(labels: DataFrame) -> DataFrame:
    """Map labels to (doc_id, grade), ordered junk < toxic < clean; null if a needed flag is missing."""
    toxicity_grade = when(col("toxic") == 1, TOXIC).when(col("toxic") == 0, CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, toxicity_grade)
    return labels.select("doc_id", grade.alias("grade"))


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, marking it as kept if P(clean) is at least 0.5."""
    documents = read_corpus(spark, data_dir)
    model = fit_quality_model(
        documents, graded_labels(read_corpus(spark, data_dir, "labels"))
    )
    return grade_documents(documents, model, min_grade=CLEAN)
