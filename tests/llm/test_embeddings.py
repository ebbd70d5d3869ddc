"""Tests comparing embedding nearest-neighbour search and deduplication with brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from metaferry.llm import embedding_dedup, jobs
from metaferry.llm.binary_codes import Quantizer
from metaferry.llm.collision_index import CollisionIndex, LSHConfig
from metaferry.llm.embedding_dedup import embedding_components
from metaferry.llm.neighbours import measure_recall, nearest_neighbours
from metaferry.llm.tables import read_table
from metaferry.sources.local import create_local_dataframe
from tests.llm.corpus import find_connected_components
from tests.support import assert_rows_equal, rows

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
] * 2


def embeddings(spark, vectors):
    df = create_local_dataframe(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return df.withColumns(
        dict.fromkeys(["id", "vector", "score", "key"], F.lit("clash"))
    )


def rotate_vectors(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return (
        cosines[:, None] * unit_vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal
    )


def brute_force_cosine_clusters(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = find_connected_components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()]


def test_nearest_neighbours_across_multiple_shards_and_blocks(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 32)) * rng.choice([0.01, 1, 100], (1500, 1))
    vectors[1000:] = vectors[0]
    df = embeddings(spark, vectors.tolist())
    neighbours = nearest_neighbours(
        df, df.where("vec_id % 20 = 0"), shard_rows=400, block_rows=30
    )

    hits, neighbours = 0, sorted(rows(neighbours))
    for query_id in range(0, 1500, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*[row for row in neighbours if row[0] == query_id])
        assert ranks == tuple(range(1, 11)) and scores == pytest.approx(
            distances[list(ids)], rel=1e-12
        )
        assert list(zip(scores, ids)) == sorted(zip(scores, ids))
        hits += len({*ids} & {*distances.argsort(kind="stable")[:10]})
    assert hits >= 0.97 * 750


def test_lsh_index_verifies_few_candidates_on_clustered_data():
    rng = np.random.default_rng(1)
    centroids = np.repeat(rng.normal(size=(100, 32)), 40, axis=0)
    vectors = centroids + rng.normal(size=centroids.shape) / 9
    candidates, _ = CollisionIndex(vectors, LSHConfig()).search(vectors[0], 10)
    assert 10 <= len(candidates) <= 80


def test_nearest_embeddings_job_recall_on_sample_data(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    vectors_df = read_table(spark, data_dir, "embeddings")
    result_df = jobs.nearest_embeddings(spark, data_dir)
    assert (
        measure_recall(result_df, vectors_df, vectors_df.where("vec_id % 100 = 0"))
        >= 0.95
    )


def test_nearest_neighbours_handles_invalid_vectors_and_duplicate_rows(spark):
    df = embeddings(
        spark, [[1.0, 0.0], [1.0, 3.0], [5.0, 0.0], [1.0, 0.0, 0.0], *INVALID_VECTORS]
    )
    result_df = nearest_neighbours(
        df.union(df), df.union(df).where("vec_id not in (1, 2)")
    )
    assert_rows_equal(result_df, [(0, 1, 1, 3.0), (0, 2, 2, 4.0)])
    assert nearest_neighbours(df.limit(0), df).isEmpty()
    assert nearest_neighbours(df, df.limit(0)).isEmpty()


@pytest.mark.parametrize("cosine", [0.0, 0.95])
def test_quantizer_estimates_are_unbiased_and_bounds_prune_dissimilar_pairs(cosine):
    rng = np.random.default_rng(1)
    quantizer = Quantizer()
    vectors = rng.normal(size=(2000, 64))
    rotated = rotate_vectors(rng, vectors, np.full(2000, cosine))
    codes = quantizer.encode(vectors), quantizer.encode(rotated)
    assert quantizer.estimate(*codes).diagonal().mean() == pytest.approx(
        cosine, abs=0.005
    )
    left, right = quantizer.may_reach(*codes, 0.95, 4.3).listed()
    assert len(left) == (left == right).sum() == (2000 if cosine else 0)


def test_duplicate_clusters_match_brute_force(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(300, 48))
    near_threshold = rotate_vectors(
        rng, base_vectors[:150], rng.uniform(0.945, 0.955, 150)
    )
    dense_cluster = rotate_vectors(
        rng, base_vectors[[299] * 250], rng.uniform(0.96, 0.99, 250)
    )
    vectors = np.vstack(
        [
            base_vectors,
            7 * near_threshold,
            dense_cluster,
            dense_cluster[[0] * 100],
            base_vectors[200:210],
        ]
    )
    vectors = rng.permutation(vectors)

    result_df = embedding_components(embeddings(spark, vectors.tolist()), cell_rows=50)
    assert_rows_equal(result_df, brute_force_cosine_clusters(vectors))


def test_finds_all_edges_between_adjacent_cliques_and_boundary_vectors(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(200, 48))
    nearby_centre = rotate_vectors(rng, base_vectors[:1], np.array([0.955]))
    clique_a, clique_b = (
        rotate_vectors(rng, centres[[0] * 250], np.full(250, 0.997))
        for centres in (base_vectors, nearby_centre)
    )
    boundary_vectors = rotate_vectors(
        rng, base_vectors[[0] * 80], rng.uniform(0.93, 0.99, 80)
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, clique_a, 9 * clique_b, boundary_vectors, clique_a[:30]]
        )
    )

    result_df = embedding_components(embeddings(spark, vectors.tolist()), cell_rows=50)
    assert_rows_equal(result_df, brute_force_cosine_clusters(vectors))


def test_near_identical_vectors_are_counted_without_tile_comparisons(
    spark, monkeypatch
):
    original_per_tile = embedding_dedup._per_tile
    assignment_counts = []

    def spy_per_tile(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_per_tile(assignments_df, *args)

    monkeypatch.setattr(embedding_dedup, "_per_tile", spy_per_tile)
    near_duplicates = rotate_vectors(
        np.random.default_rng(3), np.ones((2000, 16)), np.full(2000, 1 - 1e-12)
    )
    result_df = embedding_components(
        embeddings(spark, (near_duplicates * 1e200).tolist()), cell_rows=50
    )
    assert_rows_equal(result_df, [(n, 1999, 0, n == 0) for n in range(2000)])
    assert assignment_counts == [0, 0]


def test_deduplication_handles_edge_case_vectors_and_duplicate_rows(spark):
    df = embeddings(
        spark,
        [[1e300, 1e299], [1e-300, 0.0], [1.0, 0.0, 0.0], [-2.0], *INVALID_VECTORS],
    )
    expected = [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        *[(3, 1, 3, True)] * 2,
    ]
    expected += [(n, 0, n, True) for n in range(4, 4 + len(INVALID_VECTORS))]
    assert_rows_equal(embedding_components(df.union(df.where("vec_id = 3"))), expected)
    assert embedding_components(df.limit(0)).isEmpty()
