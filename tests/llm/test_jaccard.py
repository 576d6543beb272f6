import hashlib
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard, jaccard_index, queries
from tallyhouse.llm.arrays import lengths_to_offsets, hash64, get_parent_indices
from tallyhouse.llm.jaccard import (
    find_near_duplicate_components,
    find_similar_pairs,
    remove_near_duplicates,
)
from tallyhouse.llm.segments import SizeBands, allocate_segment_budget, segment_sets
from tests.llm.support import (
    run_reference_sql,
    documents,
    random_words,
    with_clashing_columns,
)
from tests.support.tables import assert_same_rows, collect_values


@pytest.fixture
def tiny_tasks(monkeypatch, as_if_large):
    """Lower the size limits so a few documents span many blocks, forcing pair search to use the index."""
    monkeypatch.setattr(jaccard, "COUNTED_BYTES", 8_000)
    for name, value in {
        "BLOCK_SETS": 2,
        "BLOCK_SHINGLES": 32,
        "VISITOR_SHINGLES": 900,
    }.items():
        monkeypatch.setattr(jaccard_index, name, value)


def make_near_duplicates(seed: int) -> list[str]:
    """Generate texts of varying length with edited, truncated and exact copies, a shared passage, and one large cluster."""
    rng, texts = random.Random(seed), []
    passage = random_words(rng, 45)
    for length, n_copies in [
        (120, 40),
        *((length, 5) for length in (1, 4, 5, 6, 9, 14, 20, 31, 47, 70, 200)),
    ]:
        original = random_words(rng, length)
        for _ in range(n_copies):
            words = original[
                : rng.randint(length - length // 4, length)
            ] + random_words(rng, rng.choice([0, 0, 1, 3]))
            for _ in range(rng.randrange(1 + length // 30)):
                words[rng.randrange(len(words))] = rng.choice(["the", "of"])
            texts.append(" ".join(words))
        texts.append(" ".join(passage + random_words(rng, length)))
    return rng.sample(texts, len(texts))


def brute_force_similar_pairs(
    texts: list[str], threshold: float, width: int
) -> list[tuple[int, int, int, int]]:
    tokenized = [text.split() for text in texts]
    sets = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        for words in tokenized
    ]
    pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )
    return [
        pair for pair in pairs if Fraction(pair[2], pair[3]) >= Fraction(str(threshold))
    ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_any_budget_allocation_finds_pairs_at_threshold(threshold):
    rng = np.random.default_rng(4)
    bands = SizeBands(threshold)
    for union_size in [*range(1, 200), 5_000] * 3:
        max_diff = int(union_size * (1 - Fraction(str(threshold))))
        universe = hash64(rng.integers(2**62, size=union_size))
        n_larger_only = rng.integers((max_diff + 1) // 2, max_diff + 1)
        larger = universe[: union_size - max_diff + n_larger_only]
        smaller = universe[n_larger_only:]
        sets = segment_sets(
            np.append(larger, smaller),
            lengths_to_offsets([len(larger), len(smaller)]),
            bands,
        )
        placement = get_parent_indices(sets.bounds)
        is_probe = sets.owner[placement] == 0
        is_indexed = (sets.owner[placement] == 1) & ~sets.is_guest[placement]

        exact_match = np.isin(sets.whole, sets.whole[is_indexed])
        differs_by_one = np.isin(sets.whole, sets.shortened[is_indexed[sets.segment]])
        differs_by_one[
            sets.segment[np.isin(sets.shortened, sets.whole[is_indexed])]
        ] = True
        # Adversarial costs: allocate the budget to non-matching segments wherever possible.
        allocation = allocate_segment_budget(
            sets, exact_match.astype(int), differs_by_one.astype(int)
        )
        assert (
            is_probe
            & ((allocation > 0) & exact_match | (allocation == 2) & differs_by_one)
        ).any()


@pytest.mark.parametrize(("threshold", "width"), [(0.8, 5), (0.6, 1)])
def test_similar_pairs_match_brute_force(spark, tiny_tasks, threshold, width):
    texts = make_near_duplicates(width)
    pairs, members = find_similar_pairs(
        documents(spark, texts).repartition(3), threshold, width
    )
    original_ids = [texts.index(text) for text in texts]
    expected = [
        pair
        for pair in brute_force_similar_pairs(texts, threshold, width)
        if all(original_ids[i] == i for i in pair[:2])
    ]
    assert sorted(collect_values(pairs, *pairs.columns)) == expected
    assert sorted(collect_values(members, "doc_id", "original_id")) == list(
        enumerate(original_ids)
    )


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    edges, component_ids = brute_force_similar_pairs(texts, 0.8, 5), list(
        range(len(texts))
    )
    for a, b, *_ in edges:
        low, high = sorted([component_ids[a], component_ids[b]])
        component_ids = [low if label == high else label for label in component_ids]
    return [
        (doc_id, component_ids[doc_id], sum(doc_id in edge[:2] for edge in edges))
        for doc_id in range(len(texts))
    ]


def make_near_duplicates_with_chain() -> list[str]:
    rng = random.Random(6)
    words = random_words(rng, 400)
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 10)]
    return make_near_duplicates(6) + rng.sample(chain, len(chain))


def test_components_and_link_counts_match_brute_force(spark, tiny_tasks):
    texts = make_near_duplicates_with_chain()
    result = find_near_duplicate_components(documents(spark, texts), count_links=True)
    assert sorted(
        collect_values(result, "doc_id", "component_id", "n_links")
    ) == brute_force_clusters(texts)


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int, vocab_size: int = 10**9
) -> str:
    words = list(original)
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = random_words(
            rng, rng.choice([0, 1, 1, 1, 2]) if vocab_size < 100 else 1, vocab_size
        )
    return " ".join(words)


@pytest.mark.parametrize("block_shingles", [32, 300])
def test_preclustering_preserves_components(
    spark, tiny_tasks, monkeypatch, block_shingles
):
    monkeypatch.setattr(jaccard_index, "BLOCK_SETS", 4)
    monkeypatch.setattr(jaccard_index, "BLOCK_SHINGLES", block_shingles)
    rng = random.Random(block_shingles)
    original = random_words(rng, 70)
    template = random_words(rng, 60)
    texts = make_near_duplicates_with_chain() + [
        apply_random_edits(rng, original, rng.randint(1, 4), 2) for _ in range(150)
    ]
    texts += [
        " ".join(template[rng.randrange(9) :] + random_words(rng, rng.randrange(4, 16)))
        for _ in range(50)
    ]
    result = find_near_duplicate_components(documents(spark, texts))
    assert result.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(collect_values(result, "doc_id", "component_id")) == [
        row[:2] for row in brute_force_clusters(texts)
    ]


def make_large_groups(size: int) -> dict[str, list[tuple[str, int]]]:
    """Generate `size` similar texts per scenario, each paired with the index of the first text in its component."""
    rng = random.Random(7)
    long_doc = random_words(rng, 300)
    short_doc = random_words(rng, 104)
    template = random_words(rng, 200)
    base_docs = [random_words(rng, 300) for _ in range(5)]
    return {
        "one large group": [
            (apply_random_edits(rng, long_doc, 1), 0) for _ in range(size)
        ],
        "linked only through the original": [
            (apply_random_edits(rng, short_doc, 2 * bool(n)), 0) for n in range(size)
        ],
        "middling groups": [
            (apply_random_edits(rng, base_docs[n % 5], 2), n % 5) for n in range(size)
        ],
        "only boilerplate in common": [
            (" ".join(template + random_words(rng, 28 + n % 9, 10**9)), n)
            for n in range(size)
        ],
        "just under the threshold": [
            (
                " ".join(
                    f"{n}-{i}" if i % 36 == 9 + n % 20 else word
                    for i, word in enumerate(long_doc)
                ),
                n,
            )
            for n in range(size)
        ],
    }


def test_index_work_scales_near_linearly_with_group_size(spark, monkeypatch):
    row_counts = {"_followed_lists": [], "_visits": []}

    def record_row_counts(func, counts):
        return lambda *args: counts.append((df := func(*args)).count()) or df

    for name, counts in row_counts.items():
        monkeypatch.setattr(
            jaccard_index, name, record_row_counts(getattr(jaccard_index, name), counts)
        )
    for size in (600, 3_000):
        cases = [
            (text, i * size + root_id)
            for i, group in enumerate(make_large_groups(size).values())
            for text, root_id in group
        ]
        result = find_near_duplicate_components(
            documents(spark, [text for text, _ in cases])
        )
        assert collect_values(result.orderBy("doc_id"), "component_id") == [
            root_id for _, root_id in cases
        ]
    for small_count, large_count in row_counts.values():
        assert large_count <= 6 * small_count and large_count <= len(cases)


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.near_duplicates(spark, sample),
        run_reference_sql(sample, "near_duplicates"),
    )


def test_link_counts_match_reference_sql(spark, sample):
    result = find_near_duplicate_components(
        queries.read_table(spark, sample, "documents"), count_links=True
    )
    assert_same_rows(result, run_reference_sql(sample, "near_duplicates_with_links"))


def test_edge_case_rows(spark):
    long_text = " ".join(f"w{i}" for i in range(200_000))
    cases = {
        (-(2**63), "Two\tWORDS "): (1, -(2**63), 1),
        (2**63 - 1, "two words"): (1, -(2**63), 1),
        (1, None): (0, 1, 0),
        (2, None): (0, 2, 0),
        (3, " \n"): (0, 3, 0),
        (4, "É"): (1, 4, 0),
        (5, "é"): (1, 5, 0),
        (6, "a b c d e f g h"): (4, 6, 1),
        (7, "a b c d e f g h i"): (5, 6, 1),
        (8, "again " * 50): (1, 8, 0),
        (9, long_text): (199_996, 9, 1),
        (10, long_text + " more"): (199_997, 9, 1),
        (11, "MD5 e"): (1, 11, 0),
    }
    extra_rows = [(None, "two words"), (8, "again " * 50), (11, "MD5 a")]
    result = find_near_duplicate_components(
        with_clashing_columns(documents(spark, [*cases, *extra_rows]), "component_id"),
        count_links=True,
    )
    assert sorted(collect_values(result, *result.columns)) == sorted(
        (doc_id, *expected) for (doc_id, _), expected in cases.items()
    )


def test_empty_input_returns_no_components(spark):
    assert (
        collect_values(find_near_duplicate_components(documents(spark, [])), "doc_id")
        == []
    )


def test_deduplication_keeps_the_compared_row_of_each_component(spark):
    duplicate_text, compared_text = sorted(
        ["one text", "another"], key=lambda text: hashlib.md5(text.encode()).digest()
    )
    expected = [
        (1, duplicate_text),
        (3, compared_text),
        (4, None),
        (5, None),
        (6, ""),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (3, duplicate_text),
                (2, duplicate_text.upper()),
                (1, duplicate_text),
                *expected,
            ],
        )
    )
    result = remove_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted(collect_values(result, "doc_id", "text"), key=str) == sorted(
        expected, key=str
    )
