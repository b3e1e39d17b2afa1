import corpus_pipeline
from holdshort.llm.queries import read_corpus
from holdshort.sources.datasets import dataset_path
from holdshort.sources.scratch import materialize
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_values

SCHEMA = "doc_id long, text string, lang string, source string"


def test_each_stage_drops_expected_rows_and_preserves_columns(spark):
    languages = ["north", "north", "north", "south"] * 50
    clean = [
        (i, prose(i, 100, lang), lang, "abb"[i % 3]) for i, lang in enumerate(languages)
    ]
    unidentified = [
        (300, None, None, None),
        (301, "", "north", "a"),
        (302, "12 34", "north", "a"),
    ]
    duplicates = [(-1, clean[0][1].upper(), None, None), clean[2]]
    near_duplicate = (303, f"{clean[1][1]} one more", "north", "a")
    docs_df = documents(
        spark, [*clean, *unidentified, *duplicates, near_duplicate], SCHEMA
    )

    columns, ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, ""), name)
        ids_by_stage[name] = collect_sorted_values(docs_df, "doc_id")
    assert ids_by_stage["language_id"] == sorted([-1, 2, *range(200), 303])
    assert ids_by_stage["exact_dedup"] == [*range(200), 303]
    assert ids_by_stage["near_dedup"] == list(range(200))
    # All 50 "south" documents are kept at a target share of 31.7%, giving 158 documents in total.
    assert (
        ids_by_stage["mixing"] == sorted(set(ids_by_stage["packing"]))
        and 146 < len(ids_by_stage["mixing"]) < 170
    )
    assert sum(
        languages[doc_id] == "south" for doc_id in ids_by_stage["mixing"]
    ) > 0.27 * len(ids_by_stage["mixing"])


def test_mixing_keeps_all_rows_when_corpus_matches_target_weights(spark):
    rows = [(i, prose(i), "north", "ab"[i % 2]) for i in range(200)]
    mixed_df = corpus_pipeline.mixed(spark, documents(spark, rows, SCHEMA), "")
    assert collect_sorted_values(mixed_df, "doc_id") == list(range(200))


def test_pipeline_writes_token_sequences_partitioned_by_length(
    spark, small_dir, tmp_path
):
    corpus_pipeline.main([small_dir, str(tmp_path / "sequences")])
    sequences = spark.read.parquet(str(tmp_path / "sequences")).toPandas()
    assert (tmp_path / "sequences" / "length=256").is_dir()
    assert sorted(sequences.sequence_id) == list(range(len(sequences)))
    assert (sequences.ids.map(len) == 4 * sequences.length).all()
    assert (
        0.4 < sequences.doc_id.nunique() / read_corpus(spark, small_dir).count() < 0.75
    )


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(dataset_path(str(tmp_path), "documents"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
