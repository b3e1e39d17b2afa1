"""Near-duplicate embedding detection with binary-code filtering and double-precision verification.

Identical vectors are deduplicated, then each distinct vector is quantized and assigned to a few
overlapping cells. Only the codes are shuffled to the cells, where confidence bounds on the
estimated cosine similarity select candidate pairs. Full vectors are joined in only to verify those.

An oversized cell is split into parts, and each pair of parts forms a tile of bounded size. Tiles
return a match count and a component root per vector, never pairs. Vectors in the same ball around
a dense cluster's centre are known to match, so tiles that would compare them are skipped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    flatten,
    forall,
    greatest,
    least,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    size,
    struct,
    transform,
    xxhash64,
)

from holdshort.llm.binary_codes import CODE_FIELDS, Codes, VectorQuantizer
from holdshort.llm.columns import HASH_COLUMNS, hash_128
from holdshort.llm.components import connected_components
from holdshort.llm.joins import salt_hot_keys
from holdshort.llm.vector_cells import (
    NO_BALL,
    CellGrids,
    assign_balls,
    assign_cells,
    find_dense_centres,
    to_scaled_matrix,
    unit_vectors_by_dimension,
)
from holdshort.sources.scratch import Workspace, materialize, workspace

COSINE_THRESHOLD = 0.9
CELL_RECALL, DEVIATIONS = 0.999, 4.0
CELL_ROWS = 256
BALL_SAMPLE_SIZE = ENCODED_AT_ONCE = 2048

CELL_KEYS = ["dimensions", "cell"]
TILE_KEYS = [*CELL_KEYS, "low_part", "high_part"]
INDEX_SCHEMA = (
    "vec_id long, copies long, hash_high long, hash_low long, embedding {}, ball long, "
    "cells array<long>, signs binary, factor float, levels binary, step float"
)


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side functions that index vectors, generate candidate pairs and verify them."""

    cosine: float
    deviations: float
    grids: CellGrids
    centres: Sequence[np.ndarray]
    seed: int

    def index(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = lru_cache(4)(VectorQuantizer)
        get_directions = lru_cache(4)(self.grids.directions)
        for batch in batches:
            for start in range(0, len(batch), ENCODED_AT_ONCE):
                for rows, vectors in unit_vectors_by_dimension(
                    batch.slice(start, ENCODED_AT_ONCE)
                ):
                    cells = assign_cells(
                        vectors, get_directions(vectors.shape[1], self.seed)
                    )
                    yield pa.record_batch(
                        {
                            **dict(zip(rows.column_names, rows.columns)),
                            "ball": assign_balls(vectors, self.centres, self.cosine),
                            "cells": pa.array(list(cells)),
                            **get_quantizer(vectors.shape[1], self.seed).encode(
                                vectors
                            ),
                        }
                    )

    def _doubts(self, tile: pa.Table) -> np.ndarray:
        """Return a mask of the tile's candidate pairs, which neither vector's code rules out."""
        codes = Codes.of(tile)
        part = tile["part"].to_numpy()
        may_match = codes.may_reach(codes, self.cosine, self.deviations)
        sides = (
            np.arange(len(tile))
            if tile["low_part"][0] == tile["high_part"][0]
            else part
        )
        return may_match & may_match.T & (sides[:, None] != sides)

    def suspects(self, tile: pa.Table) -> pa.Table:
        return tile.select([*TILE_KEYS, "part", "row"]).filter(
            self._doubts(tile).any(axis=1)
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Verify candidate pairs exactly, counting each pair only in its first shared cell."""
        left_idx, right_idx = np.nonzero(
            np.triu(self._doubts(tile) & ~_shares_earlier_cell(tile))
        )
        vectors = to_scaled_matrix(tile["embedding"])
        adjacency = np.zeros((len(tile),) * 2, bool)
        norms = np.linalg.norm(vectors, axis=1)
        for start in range(0, len(left_idx), len(tile)):
            left = left_idx[start : start + len(tile)]
            right = right_idx[start : start + len(tile)]
            cosines = (vectors[left] * vectors[right]).sum(axis=1) / (
                norms[left] * norms[right]
            )
            adjacency[left, right] = adjacency[right, left] = cosines >= self.cosine
        matches = pa.table(
            {
                "row": tile["row"],
                "vec_id": tile["vec_id"],
                "root": tile["vec_id"].take(_find_component_roots(adjacency)),
                "links": adjacency @ tile["copies"].to_numpy(),
            }
        )
        return matches.filter(adjacency.any(axis=1))


def _shares_earlier_cell(tile: pa.Table) -> np.ndarray:
    """Return a mask of pairs that also share a cell with a lower id than this tile's cell."""
    cells = np.asarray(pc.list_flatten(tile["cells"])).reshape(len(tile), -1)
    rows, cols = np.nonzero(cells < tile["cell"][0].as_py())
    earlier_cells, inverse = np.unique(cells[rows, cols], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_cells)), np.float32)
    membership[rows, inverse] = 1
    return membership @ membership.T > 0


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.arange(len(adjacency))
    while True:
        min_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]


def _is_valid_vector() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_normalizable = is_finite & exists("embedding", lambda x: x != 0)
    return col("vec_id").isNotNull() & coalesce(is_normalizable, lit(False))


def _tiles(index: DataFrame, part_rows: int, work: Workspace) -> DataFrame:
    """Replicate each code to every tile it belongs to. Most cells consist of a single tile."""
    members = index.withColumn("cell", explode("cells"))
    sizes = members.groupBy(*CELL_KEYS, "ball").agg(
        ceil(count("*") / part_rows).alias("parts")
    )
    by_cell = sizes.groupBy(CELL_KEYS).agg(
        collect_list(struct("ball", "parts")).alias("layout")
    )
    single_tile_layout = array(
        struct(lit(NO_BALL).alias("ball"), lit(1).alias("parts"))
    )
    layouts = work.store(by_cell.where(col("layout") != single_tile_layout))

    def get_part_id(ball: Column, part: Column) -> Column:
        return shiftleft(ball - NO_BALL, 32) + part

    def list_part_ids(group: Column) -> Column:
        first_id = get_part_id(group["ball"], lit(0))
        return sequence(first_id, first_id + group["parts"] - 1)

    layout, ball = col("layout"), col("ball")
    part_id = get_part_id(ball, pmod(xxhash64("row"), map_from_entries(layout)[ball]))
    groups_to_compare = F.filter(
        layout, lambda group: (ball == NO_BALL) | (group["ball"] != ball)
    )
    parts_to_compare = flatten(transform(groups_to_compare, list_part_ids))
    paired = members.join(layouts, CELL_KEYS, "left").select(
        *(*CELL_KEYS, "row", *CODE_FIELDS),
        coalesce(part_id, lit(0)).alias("part"),
        explode(coalesce(parts_to_compare, lit([0]))).alias("partner"),
    )
    tile_cols = {
        "low_part": least("part", "partner"),
        "high_part": greatest("part", "partner"),
    }
    return paired.withColumns(tile_cols).drop("partner")


def _find_tile_edges(
    index: DataFrame, search: _SimilaritySearch, part_rows: int, work: Workspace
) -> DataFrame:
    """Return (row, vec_id, root, links) for each tile in which a vector has matches."""
    candidates = (
        _tiles(index, part_rows, work)
        .groupBy(TILE_KEYS)
        .applyInArrow(
            lambda tile: search.suspects(tile),
            "dimensions int, cell long, low_part long, high_part long, part long, row long",
        )
    )
    vectors = index.select(
        "row", "vec_id", "copies", "embedding", "cells", *CODE_FIELDS
    )
    return (
        candidates.join(vectors, "row")
        .groupBy(TILE_KEYS)
        .applyInArrow(
            lambda tile: search.links(tile),
            "row long, vec_id long, root long, links long",
        )
    )


def _find_ball_edges(index: DataFrame) -> DataFrame:
    """Return (row, vec_id, root, links) for each vector assigned to a ball.

    The bounded sample yields at most a few hundred balls, so they are safe to broadcast.
    """
    members = index.where(col("ball") != NO_BALL).select(
        "row", "vec_id", "copies", "ball"
    )
    balls = members.groupBy("ball").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("all")
    )
    match_count = (col("all") - col("copies")).alias("links")
    return members.join(broadcast(balls), "ball").select(
        "row", "vec_id", "root", match_count
    )


def _summarize_distinct_vectors(
    index: DataFrame, links: DataFrame, work: Workspace
) -> DataFrame:
    components = connected_components(links.select("vec_id", "root"), work)
    counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    joined = index.join(counts, "row", "left").join(
        components, expr("vec_id = node"), "left"
    )
    return joined.select(
        *HASH_COLUMNS,
        "copies",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = COSINE_THRESHOLD,
    cell_recall: float = CELL_RECALL,
    deviations: float = DEVIATIONS,
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each (vec_id, embedding) row.

    Vectors match only if their cosine similarity is at least ``cosine``. Pairs exactly at the
    threshold share a cell with probability ``cell_recall``, and closer pairs with higher
    probability. Candidate filtering misses a match only if an estimate is off by ``deviations``
    standard deviations. ``n_links`` counts directly matching rows, and ``component_id`` is the
    smallest vec_id in the connected component; that row is marked ``kept``.

    Null, empty and zero vectors, vectors with null or non-finite elements, and rows with a null id
    never match. Vectors of different dimensions never match each other. Duplicate rows match each
    other, and rows with the same id share a component.
    """
    if not (0 < cosine < 1 and 0 < cell_recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    valid_vectors = df.where(_is_valid_vector())
    hashes = hash_128(col("embedding"))
    deduplicated = valid_vectors.groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), count("*").alias("copies")
    )
    with workspace(vectors.sparkSession, "vectors") as work:
        distinct = work.store(
            deduplicated.select("vec_id", "copies", *hashes, "embedding")
        )
        num_distinct = distinct.count()
        sampled = distinct.where(
            pmod("hash_low", lit(max(num_distinct, 1))) < BALL_SAMPLE_SIZE
        )
        sample = (
            sampled.orderBy(HASH_COLUMNS)
            .limit(BALL_SAMPLE_SIZE)
            .select("embedding")
            .toArrow()
        )
        grids = CellGrids.sized(num_distinct, cell_rows, cosine, cell_recall)
        search = _SimilaritySearch(
            cosine, deviations, grids, find_dense_centres(sample, cosine), seed
        )

        encoded = distinct.mapInArrow(
            search.index, INDEX_SCHEMA.format(df.dtypes[1][1])
        )
        index_cols = {
            "row": monotonically_increasing_id(),
            "dimensions": size("embedding"),
        }
        index = work.store(encoded.withColumns(index_cols))
        edges = _find_tile_edges(index, search, 2 * cell_rows, work).union(
            _find_ball_edges(index)
        )
        summary = work.store(
            _summarize_distinct_vectors(index, work.store(edges), work)
        )

        hashed = valid_vectors.select("vec_id", *hashes)
        hashed, summary = salt_hot_keys(
            hashed, summary, HASH_COLUMNS, "copies", "vec_id"
        )
        results = hashed.join(summary, [*HASH_COLUMNS, "salt"]).drop(
            *HASH_COLUMNS, "salt", "copies"
        )
        invalid_rows = df.where(~_is_valid_vector()).select("vec_id", lit(0), "vec_id")
        is_kept = col("vec_id").eqNullSafe(col("component_id"))
        return materialize(
            results.union(invalid_rows).withColumn("kept", is_kept), "near-vectors"
        )
