import random
from itertools import pairwise

from pyspark.sql.functions import col, when

from holdshort.llm.components import _large_star, connected_components
from holdshort.sources.scratch import workspace
from holdshort.sources.small import create_local_df
from tests.llm.graphs import find_connected_components
from tests.support import (
    SMALL_SCALE_SKEW_CONFIG,
    get_final_plan,
    collect_sorted_rows,
    settings,
)


def test_chains_hubs_and_edge_cases_match_depth_first_search(spark):
    rng = random.Random(0)
    chain_edges = list(pairwise(rng.sample(range(200), 200)))
    hub_edges = [(999, node) for node in range(300, 600)]
    random_edges = [
        (rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(150)
    ]
    edges = [
        *chain_edges,
        *hub_edges,
        *random_edges,
        (700, 700),
        (701, 702),
        (702, 701),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with workspace(spark, "test") as scratch:
        edges_df = create_local_df(spark, [*edges, (1, None)], "a long, b long")
        result_df = connected_components(edges_df, scratch)
        assert collect_sorted_rows(result_df) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def test_high_degree_node_triggers_skew_join(spark):
    low = when(col("id") % 3 == 0, -1).otherwise(col("id") - 1)
    edges_df = spark.range(0, 150_000, 1, 8).select(
        col("id").alias("high"), low.alias("low")
    )
    with settings(spark, SMALL_SCALE_SKEW_CONFIG):
        assert "skew=true" in get_final_plan(
            _large_star(edges_df).where("xxhash64(high, low) = 0")
        )
