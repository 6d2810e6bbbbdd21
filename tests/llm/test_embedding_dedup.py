"""Test similarity edges and connected components against brute-force cosine similarity."""

import numpy as np
import pytest

from starshelf.llm.embedding_dedup import cluster_embeddings
from starshelf.llm.quantizer import fit_quantizer, normalise_vectors
from starshelf.llm.queries import embedding_duplicates
from tests.llm.corpus import read_sample_rows
from tests.llm.links import find_component_labels
from tests.support import to_multiset, make_dataframe

FIELDS = "vec_id bigint, embedding array<double>, label int"


def rotate_vectors(vectors, cosines, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalise_vectors(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def expected_adjacency_matrix(vectors, labels):
    unit_vectors = normalise_vectors(vectors)
    labels = np.asarray(labels)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def collect_embedding_groups(spark, vectors, labels, **options):
    embeddings_df = make_dataframe(
        spark, zip(range(len(vectors)), vectors.tolist(), labels), FIELDS
    )
    return sorted(
        cluster_embeddings(embeddings_df, 0.93, within="label", **options).collect()
    )


def test_recall_holds_for_out_of_sample_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = normalise_vectors(rng.normal(size=(2_000, 64)))
    vectors = np.vstack(
        [originals, rotate_vectors(originals, rng.uniform(0.92, 0.95, 2_000), rng)]
    )
    labels = [0] * len(vectors)
    rows = collect_embedding_groups(spark, vectors, labels, sample_vectors=1_500)
    actual = np.array([row.n_links for row in rows])
    expected = expected_adjacency_matrix(vectors, labels).sum(axis=1)
    assert (actual <= expected).all()
    assert actual.sum() >= 0.98 * expected.sum()
    assert actual.sum() / expected.sum() == pytest.approx(
        rows[0].expected_recall, abs=0.015
    )


@pytest.mark.usefixtures("large_input_plans")
def test_dense_cluster_across_many_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = normalise_vectors(rng.normal(size=(1, 20))).repeat(150, axis=0)
    cluster = rotate_vectors(centre, rng.uniform(0.94, 1, 150), rng) * rng.uniform(
        1, 9, (150, 1)
    )
    vectors = np.vstack(
        [cluster, cluster[:30], cluster[:5], rng.normal(size=(100, 20))]
    )
    labels = rng.integers(2, size=len(vectors)).tolist()
    adjacency = expected_adjacency_matrix(vectors, labels)
    rows = collect_embedding_groups(
        spark, vectors, labels, recall=1, sample_vectors=48, tile_rows=16
    )
    assert [row.n_links for row in rows] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in rows] == find_component_labels(adjacency)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_lookup_distance_error_is_bounded_by_quantization_error():
    vectors = normalise_vectors(np.random.default_rng(3).normal(size=(900, 32)))
    quantizer = fit_quantizer(vectors[:600], 1, 0.93, 0.9, seed=0)
    _, codes, errors = quantizer.encode(vectors)
    exact_distances = np.sqrt(np.maximum(2 - 2 * vectors @ vectors.T, 0))
    assert (
        abs(quantizer.distances(vectors, 0, codes) - exact_distances)
        <= errors[:, None] + 1e-6
    ).all()
    assert errors.mean() < 0.6


def test_handles_edge_case_vectors(spark):
    nan, inf = float("nan"), float("inf")
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, nan],
        [1.0, inf],
        [1.0, -inf],
    ]
    singleton_rows = [
        (10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)
    ]
    singleton_rows += [
        (30, [1.0, 0.0], None),
        (31, [1.0, 0.0], None),
        (32, [1.0, 0.0], 2),
    ]
    singleton_rows += [(33, [1.0, *[0.0] * 20], 1)]
    connected_rows = [
        (2, [1.0, 0.0]),
        (2, [1.0, -0.0]),
        (None, [1e300, 1e299]),
        (3, [1e-300, 0.0]),
    ]
    embeddings_df = make_dataframe(
        spark, [*singleton_rows, *((*row, 1) for row in connected_rows)], FIELDS
    )
    clusters_df = cluster_embeddings(
        embeddings_df.selectExpr("*", "1 AS node", "2 AS scope"), 0.93, within="label"
    )
    expected = [(row[0], 0, row[0], True) for row in singleton_rows]
    expected += [(row[0], 3, 2, row[0] == 2) for row in connected_rows]
    assert to_multiset(clusters_df.drop("expected_recall")) == to_multiset(expected)
    assert cluster_embeddings(embeddings_df.limit(0), 0.93).collect() == []


def test_query_returns_neighbour_count_for_every_vector(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    adjacency = expected_adjacency_matrix(
        [row["embedding"] for row in rows], [row["label"] for row in rows]
    )
    expected = zip((row["vec_id"] for row in rows), adjacency.sum(axis=1).tolist())
    assert to_multiset(
        embedding_duplicates(spark, sample_dir).select("vec_id", "n_links")
    ) == to_multiset(expected)
