"""Exact Jaccard similarity join on word n-grams using prefix filtering (Xiao et al., 2008).

Documents are joined on their prefix shingles, ordered rarest first. Length, positional and suffix
filters prune most matches, and each remaining candidate pair is verified once on the full texts.

Identical shingle sets are first deduplicated to one representative. To cluster documents, each is
compared with one leader per prefix shingle, then only with candidates that are still in a different
component. A cluster of near-duplicates therefore costs a few pairs per member without losing
connectivity.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    expr,
    first,
    greatest,
    inline,
    least,
    min_by,
    struct,
    when,
)

from holdshort.llm.components import connected_components
from holdshort.llm.joins import filter_kept_documents, salt_hot_keys
from holdshort.llm.prefixes import BLOCK_BYTES, PARITIES, build_prefix_profiles
from holdshort.llm.words import shingle_sets
from holdshort.sources.scratch import Workspace, materialize, workspace

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8


class _SimilarityJoin:
    """Stages of a similarity self-join. Join conditions alias the two sides as ``a`` and ``b``."""

    def __init__(
        self,
        documents: DataFrame,
        width: int,
        threshold: float,
        block_bytes: int,
        work: Workspace,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        ratio = Fraction(threshold).limit_denominator(10**6)
        self.top, self.bottom = ratio.as_integer_ratio()
        self.width, self.work = width, work
        self.profiles = work.store(
            build_prefix_profiles(documents, width, ratio, block_bytes)
        )
        first_aggs = [
            first(name).alias(name) for name in ("n_shingles", "prefix", "text")
        ]
        grouped = self.profiles.where("fingerprint IS NOT NULL").groupBy("fingerprint")
        self.sets = work.store(
            grouped.agg(
                F.min("doc_id").alias("node"), count("*").alias("copies"), *first_aggs
            )
        )

    def postings(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode prefixes to one row per shingle. ``reach`` is the largest matchable set size."""
        entries = sets.select("node", "n_shingles", *extra_cols, inline("prefix"))
        max_match_size = expr(
            f"{self.top + self.bottom} * rest DIV {self.top} - n_shingles"
        )
        return entries.withColumn("reach", max_match_size)

    def candidates(self, matches: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the length, positional and suffix filters.

        A similar pair always passes at its first shared shingle. ``hub`` is the pair's set on side
        ``b``, which may appear in a very large number of pairs.
        """
        a_size = col("a.n_shingles")
        b_size = col("b.n_shingles")
        length_ok = self.bottom * least(a_size, b_size) >= self.top * greatest(
            a_size, b_size
        )
        hamming_distance = sum(
            expr(f"bit_count(a.{name} ^ b.{name})") for name in PARITIES
        )
        twice_max_overlap = col("a.rest") + col("b.rest") - hamming_distance
        suffix_ok = (self.top + self.bottom) * twice_max_overlap >= 2 * self.top * (
            a_size + b_size
        )
        filtered = matches.where(length_ok & _passes_positional_filter() & suffix_ok)
        pairs = filtered.groupBy(
            least("a.node", "b.node"), greatest("a.node", "b.node")
        )
        return pairs.agg(F.min("b.node")).toDF("one", "other", "hub")

    def pairs_with_leaders(self) -> DataFrame:
        """Return candidate pairs between each set and the leaders of its prefix shingles.

        A shingle's leader is the set whose ``reach`` exceeds its own size by the most.
        """
        postings = self.postings(self.sets)
        sort_key = struct(col("n_shingles") - col("reach"), col("node"))
        eligible_key = when(col("reach") >= col("n_shingles"), sort_key)
        leader = min_by(struct(*postings.drop("shingle").columns), eligible_key).alias(
            "b"
        )
        leaders = postings.groupBy("shingle").agg(leader, count("*").alias("holders"))
        leaders = self.work.store(leaders.where("holders > 1 AND b IS NOT NULL"))
        postings, leaders = salt_hot_keys(
            postings, leaders, ["shingle"], "holders", "node"
        )
        matches = postings.alias("a").join(leaders, ["shingle", "salt"])
        return self.candidates(matches.where("a.node != b.node"))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate pairs whose sets belong to different components.

        The positional filter is applied first to each component's best-case bounds, then to each
        distinct size and position within it. Only groups that pass are expanded to individual sets.
        """
        postings = self.postings(_with_component(self.sets, components), "component_id")
        bounds = postings.groupBy("shingle", "component_id").agg(
            F.min("n_shingles").alias("n_shingles"), F.max("reach").alias("reach")
        )
        bounds = self.work.store(bounds)
        # The smaller set of a pair needs reach >= its own size, which prunes most positions.
        index_bounds = bounds.where("reach >= n_shingles").alias("b")
        a_is_larger = expr(
            "(a.n_shingles, a.component_id) > (b.n_shingles, b.component_id)"
        )
        component_pairs = (
            bounds.alias("a")
            .join(index_bounds, "shingle")
            .where(a_is_larger & _passes_positional_filter())
        )
        component_pairs = self.work.store(
            component_pairs.select(
                "shingle", "a.component_id", col("b.component_id").alias("host")
            )
        )
        join_keys = ["shingle", "host"]
        group_keys = ["shingle", "host", "n_shingles", "reach"]
        index = postings.withColumnRenamed("component_id", "host").join(
            component_pairs, join_keys, "semi"
        )
        index = self.work.store(index.select(*group_keys, struct("*").alias("b")))
        probes = postings.select("shingle", "component_id", struct("*").alias("a"))
        probes = probes.join(component_pairs, ["shingle", "component_id"])
        groups = index.select(group_keys).distinct().alias("b")
        matched_probes = (
            probes.join(groups, join_keys)
            .where(_passes_positional_filter())
            .alias("admitted")
        )
        return self.candidates(matched_probes.join(index, group_keys))

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return (one, other, n_shared, n_union) for the stored pairs that meet the threshold."""
        width = self.width

        @arrow_udf("n_shared long, n_union long")
        def compute_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
            n_shared, n_union = np.zeros((2, len(left_texts)), np.int64)
            set_pairs = zip(
                shingle_sets(left_texts, width), shingle_sets(right_texts, width)
            )
            for i, (left, right) in enumerate(set_pairs):
                n_shared[i] = len(np.intersect1d(left, right, assume_unique=True))
                n_union[i] = len(left) + len(right) - n_shared[i]
            return pa.StructArray.from_arrays(
                [n_shared, n_union], ["n_shared", "n_union"]
            )

        # Join the hub's text last so it is shuffled once per salt rather than once per pair.
        texts = self.sets.select("node", "text")
        pair_counts = pairs.groupBy("hub").count()
        spokes = pairs.withColumn("spoke", expr("if(hub = one, other, one)"))
        spokes = spokes.join(texts.toDF("spoke", "spoke_text"), "spoke")
        hubs = texts.toDF("hub", "hub_text")
        spokes, hubs = salt_hot_keys(
            spokes, pair_counts, ["hub"], "count", "spoke", hubs
        )
        joined = spokes.join(hubs, ["hub", "salt"])
        sizes = joined.select(
            "one", "other", compute_overlap("spoke_text", "hub_text").alias("sizes")
        )
        overlaps = self.work.store(sizes.select("one", "other", "sizes.*"))
        return overlaps.where(
            self.bottom * col("n_shared") >= self.top * col("n_union")
        )

    def by_document(self, sets: DataFrame, label_col: str) -> DataFrame:
        """Assign each document its set's label, or its own doc_id if it has no fingerprint."""
        docs = self.profiles.select("doc_id", "n_shingles", "fingerprint")
        singletons = docs.where("fingerprint IS NULL").withColumn(
            label_col, col("doc_id")
        )
        labels = sets.select("fingerprint", label_col)
        docs, labels = salt_hot_keys(
            docs, self.sets, ["fingerprint"], "copies", "doc_id", labels
        )
        labelled = docs.join(labels, ["fingerprint", "salt"]).drop("salt")
        return labelled.unionByName(singletons).select(
            "doc_id", "n_shingles", label_col
        )


def _passes_positional_filter() -> Column:
    """Check that both sets have enough shingles remaining to reach the required overlap."""
    return expr("a.n_shingles <= b.reach AND b.n_shingles <= a.reach")


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.drop("text").join(components, "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "node"))


def jaccard_components(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns (doc_id, n_shingles, component_id, kept) for each input row of (doc_id, text).

    A text's shingles are its distinct n-grams of ``width`` words, split on ASCII whitespace with
    A-Z lowercased and compared by 64-bit hash; a shorter text has one shingle. Two texts share an
    edge if their Jaccard similarity is at least ``threshold``. ``component_id`` is the smallest
    doc_id in the component, and that document is marked ``kept``.

    Null, empty and blank texts match nothing, and neither do rows with a null id. Rows with the
    same id share its edges and component. ``documents`` must be deterministic across reads.
    """
    with workspace(documents.sparkSession, "jaccard") as work:
        join = _SimilarityJoin(documents, width, threshold, block_bytes, work)
        leader_pairs = work.store(join.pairs_with_leaders())
        components = connected_components(
            join.verified(leader_pairs).select("one", "other"), work
        )
        remaining_pairs = work.store(
            join.pairs_across(components).join(leader_pairs, ["one", "other"], "anti")
        )
        if not remaining_pairs.isEmpty():
            edges = join.verified(remaining_pairs).select("one", "other")
            components = connected_components(components.union(edges), work)
        clustered = join.by_document(
            _with_component(join.sets, components), "component_id"
        )
        is_kept = col("doc_id").eqNullSafe(col("component_id"))
        return materialize(clustered.withColumn("kept", is_kept), "near-copies")


def jaccard_pairs(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all similarity edges between distinct shingle sets, and a document-to-set mapping.

    Edges are defined as in `jaccard_components` and have columns (one, other, n_shared, n_union),
    with each set identified by its smallest doc_id. The mapping has columns (doc_id, n_shingles,
    representative). The edge count is quadratic in the size of a near-duplicate cluster, so use
    `jaccard_components` if only the clusters are needed.
    """
    with workspace(documents.sparkSession, "jaccard") as work:
        join = _SimilarityJoin(documents, width, threshold, block_bytes, work)
        singletons = join.sets.select("node", col("node").alias("component_id"))
        edges = materialize(
            join.verified(work.store(join.pairs_across(singletons))), "links"
        )
        sets = join.sets.withColumnRenamed("node", "representative")
        return edges, materialize(join.by_document(sets, "representative"), "members")


def drop_near_duplicates(
    documents: DataFrame,
    width: int = SHINGLE_WORDS,
    threshold: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Return the documents that `jaccard_components` keeps, preserving all columns.

    For each kept or null id, one row per distinct text is retained.
    """
    return filter_kept_documents(
        documents, jaccard_components(documents, width, threshold)
    )
