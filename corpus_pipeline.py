"""Five-stage pipeline that turns raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` and processes the previous stage's full
output. Its result is checkpointed as Parquet in the shared directory, so losing an executor only
recomputes part of one stage. Every stage except the last preserves the input schema.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from holdshort.llm.exact_dedup import drop_exact_duplicates
from holdshort.llm.jaccard import drop_near_duplicates
from holdshort.llm.language import drop_unidentified, fit_language_model
from holdshort.llm.mixing import sample_mix
from holdshort.llm.queries import balanced_mix, read_corpus, training_sequences
from holdshort.session import build_session
from holdshort.sources.scratch import materialize, workspace


def identified_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents for which compression-based language identification is inconclusive."""
    return drop_unidentified(docs, fit_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring ASCII case and keeping the largest doc_id per group."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample as many tokens as the source and language weights allow without upsampling."""
    return sample_mix(docs, balanced_mix(docs, budget=None, max_rate=1.0))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into token id sequences with power-of-two lengths."""
    return training_sequences(docs)


STAGES = [
    ("language_id", identified_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training sequences."""
    docs = read_corpus(spark, sf_dir)
    *intermediate_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "corpus") as work:
        for _, stage in intermediate_stages:
            docs = work.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the training sequences, partitioned by length."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    run(build_session(), args.data_dir).write.partitionBy("length").parquet(args.output)


if __name__ == "__main__":
    main()
