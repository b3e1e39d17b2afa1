import numpy as np
import pyarrow as pa
import pytest

from holdshort.llm import embedding_dedup, joins, queries
from holdshort.llm.binary_codes import Codes, VectorQuantizer
from holdshort.llm.embedding_dedup import find_near_duplicate_vectors
from holdshort.llm.vector_cells import CellGrids, assign_cells
from tests.llm.corpus import documents
from tests.llm.graphs import find_connected_components
from tests.support import collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>"


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_at_cosines(rng, vectors, cosines):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def dedup_brute_force(vectors):
    adjacency = (normalize(vectors) @ normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, degree, component_ids[i], i == component_ids[i])
        for i, degree in enumerate(adjacency.sum(1))
    ]


def run_vector_dedup(spark, vectors, **options):
    input_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    return collect_sorted_rows(find_near_duplicate_vectors(input_df, **options))


def test_estimates_are_unbiased_over_rotations():
    rng = np.random.default_rng(0)
    base_vector = np.eye(64)[:1]
    pair = np.vstack([base_vector, random_vectors_at_cosines(rng, base_vector, 0.7)])
    codes_per_seed = (
        Codes.of(pa.table(VectorQuantizer(64, seed).encode(pair)))
        for seed in range(1500)
    )
    assert np.mean(
        [codes.estimates(codes)[0, 1] for codes in codes_per_seed]
    ) == pytest.approx(0.7, abs=0.006)


@pytest.mark.parametrize("dimensions", [40, 64, 200])
def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs(dimensions):
    rng = np.random.default_rng(0)
    encoder = VectorQuantizer(dimensions, 0)
    base_vectors = normalize(rng.standard_normal((1000, dimensions)))
    a, b = (
        Codes.of(pa.table(encoder.encode(batch)))
        for batch in (base_vectors, random_vectors_at_cosines(rng, base_vectors, 0.9))
    )
    candidate_mask = a.may_reach(b, 0.9, deviations=4.0)
    assert candidate_mask.diagonal().mean() >= 0.999 and candidate_mask.mean() < 0.002


def test_cells_maintain_recall_when_sized_for_100_million_vectors():
    rng = np.random.default_rng(0)
    grids = CellGrids.sized(10**8, 256, 0.9, recall=0.999)
    base_vectors = normalize(rng.standard_normal((1000, 64)))
    batches = (base_vectors, random_vectors_at_cosines(rng, base_vectors, 0.9))
    cells = zip(
        *(assign_cells(batch, grids.directions(64, seed=0)) for batch in batches)
    )
    assert (
        np.mean([bool(set(a) & set(b)) for a, b in cells]) >= 0.995 and grids.count < 20
    )


def test_pairs_near_threshold_have_high_recall_and_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            7
            * random_vectors_at_cosines(
                rng, base_vectors, rng.uniform(0.89, 0.91, 2000)
            ),
        ]
    )
    actual, expected = np.array(
        [run_vector_dedup(spark, vectors), dedup_brute_force(vectors)]
    )[:, :, 1]
    assert (actual <= expected).all() and actual.sum() >= 0.99 * expected.sum()


def test_clusters_chains_and_duplicates_match_brute_force_in_split_cells(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize(rng.standard_normal((300, 32)))
    cluster = random_vectors_at_cosines(
        rng, np.repeat(base_vectors[:1], 200, axis=0), rng.uniform(0.96, 1, 200)
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(random_vectors_at_cosines(rng, chain[-1], 0.94))
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, *chain, cluster[:9], base_vectors[5:9]])
    )
    assert run_vector_dedup(spark, vectors, cell_rows=16) == dedup_brute_force(vectors)


def test_tight_cluster_is_counted_without_pairwise_comparisons(spark, monkeypatch):
    rng = np.random.default_rng(3)
    original_tiles = embedding_dedup._tiles
    tile_counts = []

    def spy_tiles(*args):
        tile_counts.append((tiles_df := original_tiles(*args)).count())
        return tiles_df

    monkeypatch.setattr(embedding_dedup, "_tiles", spy_tiles)
    cluster = random_vectors_at_cosines(
        rng, np.repeat(np.eye(64)[:1], 5000, axis=0), 0.99
    )
    assert run_vector_dedup(spark, cluster) == [
        (i, 4999, 0, i == 0) for i in range(5000)
    ]
    assert tile_counts == [0]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (None, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
    ]
    rows += [(21, [3e300, 4e300]), (22, [3e-300, 4e-300])]
    rows += [(23, [-3.0, -4.0]), (24, [3.0, 4.0, 0.0])]
    assert collect_sorted_rows(
        find_near_duplicate_vectors(documents(spark, rows, SCHEMA))
    ) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        *((vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, 22)),
        *((vec_id, 0, vec_id, True) for vec_id in (23, 24, None)),
    ]
    assert find_near_duplicate_vectors(documents(spark, [], SCHEMA)).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = collect_sorted_rows(
        queries.read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    vectors = np.array([embedding for _, embedding in rows])
    assert collect_sorted_rows(
        queries.embedding_duplicates(spark, data_dir)
    ) == dedup_brute_force(vectors)


def test_salting_preserves_edges_of_heavily_duplicated_vector(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 7)
    vectors = np.random.default_rng(0).standard_normal((300, 64))
    vectors[1::3] = vectors[1]
    vectors[0] = 2 * vectors[1]
    assert run_vector_dedup(spark, vectors) == dedup_brute_force(vectors)
