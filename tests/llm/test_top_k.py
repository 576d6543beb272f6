import random

import numpy as np
import pytest

from tallyhouse.llm import queries, top_k
from tallyhouse.llm.top_k import Effort, nearest_by_inner_product
from tests.llm.support import (
    UNUSABLE_VECTORS,
    run_reference_sql,
    embeddings,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_values


def run_top_k(spark, query_vectors, vectors, k, num_partitions=3, **options):
    vectors = with_clashing_columns(embeddings(spark, vectors), "query_id").repartition(
        num_partitions
    )
    neighbors_df = nearest_by_inner_product(
        embeddings(spark, query_vectors), vectors, k, **options
    )
    return sorted(collect_values(neighbors_df, "query_id", "rank", "vec_id", "score"))


def brute_force_top_k(query_vectors, vectors, k):
    neighbors = []
    for query_id, query in query_vectors:
        scores = sorted(
            (-sum(map(int.__mul__, query, vec)), vec_id)
            for vec_id, vec in vectors
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbors


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.nearest_embeddings(spark, sample),
        run_reference_sql(sample, "nearest_embeddings"),
    )


@pytest.mark.parametrize(
    ("lists", "spread"), [(1, 2), (3, 2), (2, 1_000_000_000), (9, 50)]
)
def test_matches_brute_force_across_lists_and_tiles_with_ties_and_skew(
    spark, monkeypatch, lists, spread
):
    for name, value in {
        "TILE_VALUES": 7 * 60,
        "HEAD_ENTRIES": 5,
        "TILE_ENTRIES": 100 * lists,
    }.items():
        monkeypatch.setattr(top_k, name, value)
    rng = random.Random(lists)
    vectors = [
        (n, [1] * 7 if n % 3 == 0 else [rng.randint(-spread, spread) for _ in range(7)])
        for n in range(240)
    ]
    query_vectors = vectors[::10]
    assert run_top_k(
        spark, query_vectors, vectors, 4, lists=lists
    ) == brute_force_top_k(query_vectors, vectors, 4)


def test_computes_small_fraction_of_entries_after_cutoff(spark):
    matrix = np.random.default_rng(1).integers(-50, 51, (12_000, 64))
    metrics = Effort.on(spark)
    actual = run_top_k(spark, matrix[:40], matrix, 5, effort=metrics)
    scores = matrix[:40] @ matrix.T - 10**9 * np.eye(40, len(matrix), dtype=int)
    assert [score for *_, score in actual] == np.sort(scores)[
        :, :-6:-1
    ].ravel().tolist()
    assert (
        metrics.gathering.value == 2 * scores.size
        and metrics.resolving.value < 0.05 * 2 * scores.size
    )


def test_prunes_low_norm_vectors_before_scoring(spark):
    rng = np.random.default_rng(2)
    metrics = Effort.on(spark)
    matrix = (rng.normal(size=(6_000, 8)) * rng.lognormal(4, 1.5, (6_000, 1))).astype(
        int
    )
    vectors = list(enumerate(matrix.tolist()))
    assert run_top_k(
        spark, vectors[:30], vectors, 3, 1, effort=metrics
    ) == brute_force_top_k(vectors[:30], vectors, 3)
    assert metrics.gathering.value + metrics.resolving.value < 0.1 * 2 * 30 * len(
        vectors
    )


def test_finds_top_vector_outside_list_heads_with_all_negative_scores(
    spark, monkeypatch
):
    monkeypatch.setattr(top_k, "HEAD_ENTRIES", 2)
    vectors = [
        (n, [-1, -100 - n] if n % 2 else [-100 - n, -1]) for n in range(1, 40)
    ] + [(50, [-21, -20])]
    assert run_top_k(spark, [(0, [1, 1])], vectors, 1) == [(0, 1, 50, -41)]


def test_large_components_are_scored_exactly(spark):
    vectors = [
        (1, [0.5, 0]),
        (2, [1e7, 0]),
        (3, [-1e30, 0]),
        (4, [1e30, -1e30, 3]),
        (5, [-0.001, 0]),
    ]
    expected = [
        (0, 1, 2, 655_360_000_000),
        (0, 2, 4, 196_608),
        (0, 3, 1, 32_768),
        (0, 4, 5, -256),
    ]
    assert run_top_k(spark, [(0, [1, 1, 1])], vectors, 4, 1, steps=256) == expected


@pytest.mark.parametrize("component", [1e30, -1e30])
def test_raises_when_returned_score_overflows_bigint(spark, component):
    with pytest.raises(Exception, match="does not fit a bigint"):
        run_top_k(spark, [(0, [1])], [(1, [component])], 1, 1)


def test_handles_edge_case_rows(spark):
    valid_vectors = [(1, [2, 3]), (2, [5]), (3, []), (4, [1, 1, 9]), (4, [1, 1, 9])]
    query_vectors = [(1, [2, 3]), (1, [7, 7]), *UNUSABLE_VECTORS]
    expected = [(1, 1, 2, 10), (1, 2, 4, 5), (1, 3, 4, 5), (1, 4, 3, 0)]
    assert (
        run_top_k(spark, query_vectors, valid_vectors + UNUSABLE_VECTORS, 5) == expected
    )
    assert run_top_k(spark, query_vectors, valid_vectors, 1, skip_own_id=False) == [
        (1, 1, 1, 13)
    ]
    assert (
        run_top_k(spark, [], valid_vectors, 5)
        == run_top_k(spark, query_vectors, [], 5)
        == []
    )
