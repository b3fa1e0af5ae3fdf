"""Test pivot-index embedding deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from starmart.llm import embedding_dedup
from starmart.llm.embedding_dedup import IndexSettings, cluster_embeddings, link_recall
from tests.llm.corpora import min_node_per_component, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    """Return a vector of random magnitude with the given cosine similarity to ``vector``."""
    direction = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= direction * (orthogonal @ direction)
    orthogonal /= np.linalg.norm(orthogonal)
    return (cosine * direction + math.sqrt(1 - cosine**2) * orthogonal) * rng.uniform(
        0.1, 10
    )


def brute_force_links(points, labels):
    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    is_link = (normalized @ normalized.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(is_link, False)
    return is_link


def make_vectors_df(spark, points, labels):
    return table(
        spark, zip(range(len(points)), points.tolist(), labels.tolist()), VECTORS_SCHEMA
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(1500, 64))
    above_threshold = [
        make_vector_at_cosine(rng, base, 0.980001) for base in base_vectors[:1000]
    ]
    below_threshold = [
        make_vector_at_cosine(rng, base, 0.979999) for base in base_vectors[1000:]
    ]
    points = np.vstack([base_vectors, above_threshold, below_threshold])
    labels = np.arange(3000) % 3
    vectors_df = make_vectors_df(spark, points, labels)
    clusters_df = cluster_embeddings(vectors_df)
    actual = np.array([row.n_links for row in sorted(clusters_df.collect())])
    expected = brute_force_links(points, labels).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.95 * expected.sum()
    assert link_recall(vectors_df, clusters_df, probes=3000) == pytest.approx(
        actual.sum() / expected.sum()
    )


def test_skewed_cluster_has_exact_link_counts_across_tiles(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=32)
    near_duplicates = [
        make_vector_at_cosine(rng, centre, rng.uniform(0.985, 1)) for _ in range(150)
    ]
    points = np.vstack([near_duplicates, [centre] * 50, rng.normal(size=(400, 32))])
    labels = (np.arange(600) % 10 == 0).astype(int)
    is_link = brute_force_links(points, labels)
    cluster_ids = min_node_per_component(range(600), np.argwhere(is_link).tolist())
    clusters_df = cluster_embeddings(
        make_vectors_df(spark, points, labels), IndexSettings(chunk_size=40)
    )
    expected = [
        (i, is_link[i].sum(), cluster_ids[i], cluster_ids[i] == i) for i in range(600)
    ]
    assert sorted(clusters_df.collect()) == expected


def test_chunking_long_lists_preserves_links_and_bounds_replication(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base_vectors = rng.normal(size=(1000, 64))
    points = np.vstack(
        [
            base_vectors,
            [make_vector_at_cosine(rng, base, 0.981) for base in base_vectors],
        ]
    )
    vectors_df = make_vectors_df(spark, points, np.zeros(2000, int))
    original_search = embedding_dedup._search
    shuffle_counts = []

    def search_spy(tiles, settings):
        shuffle_counts.append(tiles.count())
        return original_search(tiles, settings)

    monkeypatch.setattr(embedding_dedup, "_search", search_spy)
    baseline_df, chunked_df = (
        cluster_embeddings(vectors_df, IndexSettings(chunk_size=n)) for n in (512, 10)
    )
    assert sorted(chunked_df.collect()) == sorted(baseline_df.collect())
    # Cross joining all chunks of each list would replicate every vector about 50 times.
    assert shuffle_counts[0] <= 4 * 2000 and shuffle_counts[1] <= 20 * 2000


def test_links_vectors_when_all_are_nearly_parallel(spark):
    vectors_df = table(
        spark, [(vec_id, [1.0, vec_id / 100], 1) for vec_id in range(5)], VECTORS_SCHEMA
    )
    assert sorted(cluster_embeddings(vectors_df).collect()) == [
        (n, 4, 0, n == 0) for n in range(5)
    ]


def test_handles_invalid_vectors_nulls_and_duplicate_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *((10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *((vec_id, [1.0, 2.0], None) for vec_id in (30, 31)),
        *[(1, [1.0, 2.0], 1)] * 2,
        (2, [1e200, 2e200], 1),
        (3, [1.0, 2.0], 2),
        (4, [1.0, 2.0, 0.0], 1),
        (None, [1.0, 2.0], 1),
    ]
    vectors_df = table(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS digest", "0 AS n_links"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(10, 22), 30, 31, 3, 4, None)
    ]
    expected = [*singletons, (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    assert Counter(cluster_embeddings(vectors_df).collect()) == Counter(expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, [], VECTORS_SCHEMA)).collect() == []
