import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.llm.neighbours import (
    VectorIndex,
    add_vectors,
    build_index,
    calibrate,
    deepen_index,
    search_index,
)
from tests.llm.support import (
    UNUSABLE_VECTORS,
    embeddings,
    load_embeddings,
    with_clashing_columns,
)
from tests.support.tables import collect_values


def brute_force_neighbours(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    top_k = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * matrix[query_id], axis=1)[:, -1]
        candidates = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ]
        top_k += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(candidates[:k], 1)
        ]
    return top_k


def listed(df) -> list[tuple]:
    return sorted(collect_values(df, "query_id", "rank", "vec_id", "score"))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of ground-truth neighbours retrieved with their exact scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(query, *hit) for query, _, *hit in actual}
        & {(query, *hit) for query, _, *hit in expected}
    ) / len(expected)


def test_tree_assigns_each_vector_to_one_leaf_and_all_leaves_are_reachable():
    sample = np.random.default_rng(1).normal(size=(2_000, 5))
    tree = KMeansTree.fit(
        np.vstack([sample, np.ones((1_000, 5))]), branching=4, leaf_size=20
    )
    assert (
        np.bincount(tree.leaves_of(sample)).max() <= 20
        and max(map(len, tree.children)) == 4
    )
    assert sorted(tree.best_bins(sample[0])) == list(range(len(tree.leaf)))


@pytest.mark.parametrize("folder", ["sample", "large_sample"])
def test_query_meets_recall_target(spark, request, folder):
    folder = request.getfixturevalue(folder)
    matrix, _ = load_embeddings(folder)
    actual = listed(queries.approximate_neighbours(spark, folder))
    assert (
        recall(actual, brute_force_neighbours(matrix, range(0, len(matrix), 20), 20))
        >= 0.95
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_calibration_meets_held_out_recall_with_few_leaves_on_clusters_with_varying_norms(
    spark,
):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(60, 16))[rng.integers(60, size=8_000)] + rng.normal(
        0, 0.3, (8_000, 16)
    )
    matrix *= rng.lognormal(0, 0.3, (8_000, 1))
    df = embeddings(spark, matrix)
    index = build_index(df, leaf_size=16, sample_values=3_000 * 16)
    low_recall, high_recall = (
        calibrate(index, df.filter("vec_id >= 400"), 10, target)
        for target in (0.6, 0.95)
    )
    assert (
        index.leaf_sizes.sum() == len(matrix)
        and low_recall.leaves < high_recall.leaves < len(index.leaf_sizes) / 8
    )
    actual = listed(
        search_index(index, df.filter("vec_id < 400"), 10, high_recall.leaves)
    )
    assert 0.93 <= recall(actual, brute_force_neighbours(matrix, range(400), 10)) < 1


def test_deepening_reduces_rows_scanned_when_table_is_much_larger_than_sample(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(400, 32))[rng.integers(400, size=16_000)] + rng.normal(
        0, 0.2, (16_000, 32)
    )
    df = embeddings(spark, matrix)
    shallow_index = build_index(df, sample_values=800 * 32, tree_values=0)

    def measure_rows_scanned(index: VectorIndex) -> float:
        n_leaves = calibrate(index, df.filter("vec_id >= 200"), 10).leaves
        actual = listed(search_index(index, df.filter("vec_id < 200"), 10, n_leaves))
        assert (
            index.leaf_sizes.sum() == len(matrix)
            and recall(actual, brute_force_neighbours(matrix, range(200), 10)) >= 0.93
        )
        return np.mean(
            [
                index.leaf_sizes[list(index.tree.best_bins(query))[:n_leaves]].sum()
                for query in matrix[:200]
            ]
        )

    assert (
        measure_rows_scanned(
            deepen_index(shallow_index, sample_values=800 * 32, leaf_rows=50)
        )
        < measure_rows_scanned(shallow_index) / 4
    )


def test_deepening_respects_budget_regardless_of_partitioning_and_keeps_hot_vector_duplicates(
    spark,
):
    matrix = np.random.default_rng(6).normal(size=(3_000, 4))
    matrix[::3] = matrix[0]
    df = embeddings(spark, matrix)
    size_limits = {"sample_values": 200 * 4, "leaf_rows": 10, "tree_values": 100 * 4}
    index = build_index(df, **size_limits)
    repartitioned_index = build_index(df.repartition(5), **size_limits)
    assert (
        80 < len(index.tree.children) <= 100
        and index.tree.as_lists() == repartitioned_index.tree.as_lists()
    )
    result = search_index(index, df.filter("vec_id < 30"), 5, leaves=100)
    assert listed(result) == brute_force_neighbours(matrix, range(30), 5)


def test_exhaustive_search_across_shards_and_passes_matches_brute_force_with_hot_vector(
    spark, monkeypatch
):
    for name, value in {
        "SHELF_VALUES": 6 * 50,
        "TASK_QUERIES": 12,
        "PASS_VISITS": 1,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    matrix = np.random.default_rng(3).normal(size=(600, 6))
    matrix[::3] = 3 * matrix[0]
    df = embeddings(spark, matrix).repartition(3)
    result = search_index(
        build_index(df, leaf_size=10), df.filter("vec_id % 10 = 0"), 7, leaves=1_000
    )
    assert listed(result) == brute_force_neighbours(matrix, range(0, 600, 10), 7)


def test_saved_index_supports_upserts(spark, tmp_path):
    matrix = np.random.default_rng(4).normal(size=(300, 4))
    original_index = build_index(embeddings(spark, matrix[:200]), leaf_size=10)
    original_index.save(f"{tmp_path}/index")
    index = VectorIndex.load(spark, f"{tmp_path}/index")
    assert list(index.tree.best_bins(matrix[0])) == list(
        original_index.tree.best_bins(matrix[0])
    )
    assert index.leaf_sizes.tolist() == original_index.leaf_sizes.tolist()

    matrix[150:200] *= -2
    df = embeddings(spark, matrix)
    index = add_vectors(
        add_vectors(index, df.filter("vec_id >= 150")),
        embeddings(spark, UNUSABLE_VECTORS),
    )
    assert collect_values(index.rows.orderBy("id"), "id", "leaf") == list(
        enumerate(original_index.tree.leaves_of(matrix))
    )
    result = search_index(index, df.filter("vec_id % 10 = 0"), 5, leaves=1_000)
    assert listed(result) == brute_force_neighbours(matrix, range(0, 300, 10), 5)
    with pytest.raises(ValueError, match="cannot hold a vector of 5"):
        add_vectors(index, embeddings(spark, np.ones((1, 5))))


def test_search_handles_edge_case_rows_and_probes_extra_leaves_to_fill_top_k(spark):
    valid_rows = [
        (1, [2, 3]),
        (1, [7, 7]),
        (2, [5]),
        (4, [1, 1, 9]),
        (4, [1, 1, 9]),
        (5, [1, 1]),
        (6, [-1, 0]),
    ]
    df = with_clashing_columns(
        embeddings(spark, [*valid_rows, (7, []), (8, [0, -0.0]), *UNUSABLE_VECTORS]),
        "query_id",
    )
    result = search_index(
        build_index(df, leaf_size=1),
        df.filter("vec_id NOT BETWEEN 2 AND 6"),
        20,
        leaves=1,
    )
    assert listed(result) == [(1, 1, 2, 10), (1, 2, 4, 5), (1, 3, 5, 5), (1, 4, 6, -2)]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])], [(1, [1.0])]])
def test_returns_no_rows_without_vectors_candidates_or_queries(
    spark, tmp_path, vectors
):
    embeddings(spark, vectors).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert listed(queries.approximate_neighbours(spark, str(tmp_path))) == []
