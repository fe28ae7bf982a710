from __future__ import annotations

import numpy as np
import pytest

from riskloom.llm import embedding_dedup
from riskloom.llm.embedding_dedup import GraphSettings, find_near_duplicates
from riskloom.llm.pruned_graph import build_graph, greedy_search, robust_prune
from riskloom.llm.vector_shards import assign_overlapping_shards
from tests.llm.support import make_dirty_df
from tests.support import to_pandas, collect_sorted_tuples


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def embeddings(spark, vectors, labels):
    rows = [
        (vec_id, vector, label)
        for vec_id, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    ).coalesce(2)


def test_robust_prune_drops_candidate_occluded_by_nearer_neighbour():
    angles = np.array([0, 0.3, 0.4, -0.5])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    distances = np.where(np.arange(4) == 0, np.inf, 2 - 2 * points[:1] @ points.T)
    assert robust_prune(points, distances, degree=3, alpha=1.2).tolist() == [
        [False, True, False, True]
    ]


def test_greedy_search_finds_near_duplicates_with_few_distance_computations():
    rng = np.random.default_rng(0)
    points = unit(rng.normal(size=(1000, 16))).astype(np.float32)
    adjacency = build_graph(points, degree=16, beam=16, alpha=1.2, seed=0)
    distances = greedy_search(
        points,
        adjacency,
        unit(points + rng.normal(0, 0.02, points.shape)).astype(np.float32),
        16,
    )
    assert adjacency.sum(axis=1).max() <= 16
    assert np.mean(distances.argmin(axis=1) == np.arange(1000)) > 0.98
    assert np.isfinite(distances).mean() < 0.3


def test_sharded_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = unit(rng.normal(size=(500, 32)))
    cluster_ids = np.concatenate(
        [np.arange(500), rng.integers(1, 200, 300), np.zeros(300, int)]
    )
    points = centroids[cluster_ids] + rng.normal(0, 0.02, (len(cluster_ids), 32))
    points = rng.permutation(
        np.concatenate([points, points[495:505], 3 * points[[600] * 30]])
    )
    labels = (points @ centroids[0] > -0.1).astype(int)
    adjacency = (unit(points) @ unit(points).T >= 0.98) & (labels[:, None] == labels)
    roots = np.arange(len(points))
    for _ in range(10):
        roots = np.where(adjacency, roots, len(points)).min(axis=1)

    embeddings_df = embeddings(spark, points.tolist(), labels.tolist())
    result = find_near_duplicates(embeddings_df, settings=GraphSettings(shard_size=200))
    clusters = to_pandas(result.classes).sort_values("vec_id")
    expected_degrees = adjacency.sum(axis=1) - 1
    assert (
        clusters.n_links <= expected_degrees
    ).all() and clusters.n_links.sum() >= 0.99 * expected_degrees.sum()
    assert (roots[clusters.component_id] == roots).all() and np.mean(
        clusters.component_id == roots
    ) >= 0.98
    assert clusters.kept.equals(clusters.vec_id == clusters.component_id)
    assert result.recall == pytest.approx(
        np.mean((clusters.n_links / expected_degrees).dropna()), abs=0.01
    )


def test_invalid_vectors_and_different_labels_do_not_match(spark):
    valid = [
        [1.0, 0.0],
        [1.0, 0.0],
        [1e300, 1e299],
        [1.0, 0.21],
        [1.0, 0.0],
        [1.0, 0.0, 0.0],
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ] * 2
    embeddings_df = embeddings(
        spark,
        valid + invalid + [[1.0, 0.0]] * 2,
        [1, 1, 1, 1, 2, 1] + [1] * 12 + [None] * 2,
    )
    matched = [(0, 2, 0, True), (1, 2, 0, False), (2, 3, 0, False), (3, 1, 0, False)]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in range(4, 20)]
    assert (
        collect_sorted_tuples(
            find_near_duplicates(make_dirty_df(embeddings_df, "vec_id")).classes
        )
        == matched + singletons
    )


def test_shard_size_is_bounded_for_identical_vectors(spark, monkeypatch):
    monkeypatch.setattr("riskloom.llm.vector_shards._DEEPEST_SPLIT", 1)
    identical_df = spark.range(60, numPartitions=1).selectExpr(
        "id AS vec_id", "0L AS shard", "array(1D, 0D) AS vector"
    )
    assignments = to_pandas(
        assign_overlapping_shards(identical_df, shard_size=30, overlap=2, radius=0.2)
    )
    assert assignments.shard.value_counts().max() <= 30
    assert sorted(assignments.vec_id[assignments.home]) == list(range(60))


def test_recall_is_none_without_near_duplicates(spark):
    assert (
        find_near_duplicates(embeddings(spark, np.eye(3).tolist(), [0] * 3)).recall
        is None
    )


def test_recall_audit_fails_on_missed_pairs_outside_dominant_cluster(
    spark, monkeypatch
):
    cluster_ids = np.concatenate([np.zeros(200, int), [1, 1, 2, 2]])
    points = np.eye(8)[cluster_ids] + np.random.default_rng(0).normal(
        0, 0.01, (len(cluster_ids), 8)
    )
    original_search = embedding_dedup._search
    monkeypatch.setattr(
        embedding_dedup,
        "_search",
        lambda *args: original_search(*args).where("vec_id < 200"),
    )
    with pytest.raises(RuntimeError, match="0.333"):
        find_near_duplicates(
            embeddings(spark, points.tolist(), [0] * len(points)), audit_size=20
        )


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicates(embeddings(spark, [], [])).classes.count() == 0
