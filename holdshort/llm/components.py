"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from holdshort.llm.joins import allow_skew_join
from holdshort.sources.scratch import Workspace


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return allow_skew_join(
        edges.groupBy("high").agg(F.min("low")).toDF(node_col, "lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    src = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = edges.join(_min_neighbours(edges, "high"), "high")
    return joined.select(src.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.where("is_high = 1 AND edges > 1").isEmpty()


def connected_components(input_edges: DataFrame, work: Workspace) -> DataFrame:
    """Return (node, component_id) for each connected node except the smallest in its component.

    ``input_edges`` has two id columns. A high-degree node's neighbours are never collected: its
    minimum uses partial aggregation, and adaptive query execution splits skewed join partitions.
    """
    pairs = input_edges.toDF("one", "other").where("one != other")
    ordered = pairs.select(greatest("one", "other"), least("one", "other")).toDF(
        "high", "low"
    )
    edges = work.store(ordered.distinct())
    while not _is_star_forest(edges):
        edges = work.store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component_id")
