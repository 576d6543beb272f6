import hashlib

import numpy as np
import pytest

from tallyhouse.llm import clustering, queries
from tallyhouse.llm.clustering import Clustering, assign_clusters, cluster_vectors
from tallyhouse.llm.gap_heaps import GapHeaps, accumulate_drift
from tallyhouse.llm.vectors import floored_means
from tests.llm.support import (
    UNUSABLE_VECTORS,
    run_reference_sql,
    embeddings,
    reference_kmeans,
    load_embeddings,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_values


def initial_centroids(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    return points[
        sorted(
            range(len(points)),
            key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest(),
        )[:k]
    ]


@pytest.mark.parametrize(
    ("width", "spread"), [(1, 4), (2, 3), (3, 1_000), (20, 50), (2, 10**9), (2, 10**13)]
)
@pytest.mark.parametrize("clusters", [1, 2, 7])
def test_heap_assignments_match_full_scan_in_every_iteration(width, spread, clusters):
    points = np.random.default_rng(width).integers(-spread, spread, (400, width))
    centroids = points[:clusters]
    drift = np.zeros(clusters, np.int64)
    heaps = GapHeaps.unassigned(points, clusters)
    for _ in range(12):
        heaps.reassign(points, centroids, drift)
        assert heaps.clusters().tolist() == reference_kmeans(points, centroids, 0)[1]
        heaps, means = GapHeaps.from_entries(
            heaps.entries(), heaps.totals
        ), floored_means(heaps.totals, centroids)
        assert means.tolist() == reference_kmeans(points, centroids, 1)[0]
        centroids, drift = means, accumulate_drift(drift, centroids, means)


def test_query_matches_reference_kmeans(spark, large_sample):
    points = np.floor(1024 * load_embeddings(large_sample)[0]).astype(int)
    centroids, clusters, distances = reference_kmeans(
        points, initial_centroids(points, 8, 3), 10
    )
    inertia = np.bincount(clusters, distances).astype(int).tolist()
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        {
            "vec_id": vec_id,
            "cluster": cluster,
            "distance": distance,
            "inertia": sum(inertia),
        }
        | {"cluster_inertia": inertia[cluster], "centroid_sha256": digests[cluster]}
        for vec_id, (cluster, distance) in enumerate(zip(clusters, distances))
    ]
    assert_same_rows(queries.embedding_clusters(spark, large_sample), expected)


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.embedding_clusters(spark, sample),
        run_reference_sql(sample, "embedding_clusters"),
    )


def test_skewed_input_across_many_tiles_rescans_few_vectors_in_late_iterations(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "TILE_VALUES", 500)
    points = np.random.default_rng(3).integers(-5_000, 5_000, (3_000, 2))
    points[::3] = 40, -7
    result = cluster_vectors(
        embeddings(spark, points).repartition(3), 6, 2, rounds=8, steps=1
    )
    centroids, clusters, distances = reference_kmeans(
        points, initial_centroids(points, 6, 0), 8
    )
    assert result.centroids.tolist() == centroids
    assert collect_values(
        result.members.orderBy("vec_id"), "cluster", "distance"
    ) == list(zip(clusters, distances))
    assert result.rescanned[0] == len(points) and result.rescanned[-1] < len(points) / 3


def test_saved_clustering_resumes_training_and_assigns_new_vectors(spark, tmp_path):
    points, new_points = np.split(
        np.random.default_rng(4).integers(-900, 900, (400, 2)), 2
    )
    cluster_vectors(embeddings(spark, points / 4), 5, 2, rounds=1, steps=4).save(
        f"{tmp_path}/clusters"
    )
    saved = Clustering.load(spark, f"{tmp_path}/clusters")
    resumed = assign_clusters(embeddings(spark, points / 4), saved, rounds=2)
    assert (
        resumed.centroids.tolist()
        == reference_kmeans(points, initial_centroids(points, 5, 0), 3)[0]
    )
    members = assign_clusters(
        with_clashing_columns(embeddings(spark, new_points / 4), "cluster"), saved
    ).members.orderBy("vec_id")
    assert collect_values(members, "cluster", "distance") == list(
        zip(*reference_kmeans(new_points, saved.centroids, 0)[1:])
    )
    unchanged = assign_clusters(embeddings(spark, UNUSABLE_VECTORS), saved, rounds=1)
    assert (
        unchanged.members.isEmpty()
        and unchanged.centroids.tolist() == saved.centroids.tolist()
    )


def test_handles_duplicate_large_and_invalid_vectors(spark):
    valid_rows = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, [1e7, 0])]
    df = with_clashing_columns(
        embeddings(spark, [*valid_rows, (3, []), (4, [1, 2, 3]), *UNUSABLE_VECTORS]),
        "cluster",
        "distance",
    )
    result = cluster_vectors(df, 8, 2)
    assert sorted(result.centroids.tolist()) == [
        [512, -2],
        [512, -2],
        [10_240_000_000, 0],
    ]
    duplicate_cluster, outlier_cluster = map(
        result.centroids.tolist().index, ([512, -2], [10_240_000_000, 0])
    )
    assert sorted(collect_values(result.members, *result.members.columns)) == [
        (1, duplicate_cluster, 0),
        (1, duplicate_cluster, 0),
        (2, outlier_cluster, 0),
    ]


def test_empty_table_has_no_clusters(spark, tmp_path):
    embeddings(spark, UNUSABLE_VECTORS).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert (
        collect_values(
            queries.embedding_clusters(spark, str(tmp_path)), "centroid_sha256"
        )
        == []
    )
    assert cluster_vectors(embeddings(spark, []), 8, 2).centroids.shape == (0, 2)
