import pytest
from pyspark.sql.functions import xxhash64

from holdshort.llm.joins import join_by_id, join_decisions
from holdshort.sources.small import create_local_df
from tests.llm.corpus import documents
from tests.support import (
    assert_same_rows,
    get_final_plan,
    collect_sorted_rows,
    settings,
)

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
IDS = {
    "long": [None, -(2**63), *range(-130, 130), 2**63 - 2, 2**63 - 1],
    "byte": [*range(-128, 128), None],
    "string": [None, "", "a", "b", "7"],
}


@pytest.mark.parametrize("bound", ["-1", "1m"])
@pytest.mark.parametrize("id_type", IDS)
def test_bitmap_join_matches_each_row_to_its_decision_once(spark, id_type, bound):
    ids = IDS[id_type]
    decisions_by_id = {doc_id: i % 2 for i, doc_id in enumerate(ids) if i % 3 != 1}
    input_df = documents(
        spark,
        [(doc_id, "x") for doc_id in ids * 2],
        f"doc_id {id_type}, id_bits string",
    )
    decisions_df = create_local_df(
        spark, [*decisions_by_id.items()] * 2, f"doc_id {id_type}, copies int"
    )
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: bound}):
        joined_df = join_by_id(input_df, decisions_df)
        assert joined_df.select("document.*").columns == input_df.columns
        assert_same_rows(
            collect_sorted_rows(joined_df, "doc_id", "decision.copies"),
            [*decisions_by_id.items()] * 2,
        )


def test_broadcasts_dense_id_bitmaps_but_not_sparse_bitmaps_or_id_lists(spark):
    dense_df = spark.range(10_000).toDF("doc_id")
    sparse_df = dense_df.select(xxhash64("doc_id").alias("doc_id"))
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "4k"}):
        assert "BroadcastHashJoin" in get_final_plan(join_by_id(dense_df, dense_df))
        assert "Broadcast" not in get_final_plan(join_by_id(sparse_df, sparse_df))
        assert "Broadcast" not in get_final_plan(
            join_decisions(dense_df, dense_df, ["doc_id"], "left_semi")
        )
