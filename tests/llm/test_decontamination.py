"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import QuotationRule, find_quotations
from tallyhouse.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.support import documents, random_words, table, with_clashing_columns
from tests.support.tables import collect_values

ITEMS_SCHEMA = "item_id bigint, text string"


def quotations(spark, texts, items, **options) -> list[list[dict]]:
    docs = with_clashing_columns(documents(spark, texts), "quotations")
    result = find_quotations(
        docs, with_clashing_columns(table(spark, ITEMS_SCHEMA, items)), **options
    )
    return collect_values(result.orderBy("doc_id"), "quotations")


@pytest.mark.parametrize("sizes", [[1, 7, 255], [301]])
def test_fingerprints_match_bitwise_majority(sizes):
    hashes = np.random.default_rng(1).integers(2**64, size=5_000, dtype=np.uint64)
    hashes[4_000:4_400] = 2**64 - 1
    for size, fingerprints in zip(sizes, window_fingerprints(hashes, sizes)):
        assert len(fingerprints) == len(hashes) - size + 1
        for start in (0, 777, 4_095, 4_096, len(fingerprints) - 1):
            window = hashes[start : start + size].tolist()
            assert fingerprints[start] == sum(
                1 << bit
                for bit in range(64)
                if 2 * sum(h >> bit & 1 for h in window) > size
            )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = random.Random(radius)
    indexed = [rng.getrandbits(64) for _ in range(40)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randrange(2)))
        for _ in range(3_000)
    )
    probes = [rng.choice(indexed) ^ mask for mask in flip_masks]
    batches = HammingIndex(np.array(indexed, np.uint64), radius).near(
        np.array(probes, np.uint64)
    )
    actual = {pair for batch in batches for pair in zip(*batch)}
    assert actual == {
        (i, j)
        for i in range(3_000)
        for j in range(40)
        if (probes[i] ^ indexed[j]).bit_count() <= radius
    }


def test_finds_items_regardless_of_length_offset_and_block(spark):
    rng = random.Random(2)
    items = [random_words(rng, length, 10**9) for length in (*range(1, 70), 300)]
    offsets = [rng.choice([0, 1, 50]) for _ in items]
    texts = [
        " ".join(random_words(rng, n) + item + random_words(rng, rng.choice([0, 9])))
        for item, n in zip(items, offsets)
    ]
    actual = quotations(
        spark, texts, list(enumerate(map(" ".join, items))), block_words=1_000
    )
    assert actual == [
        [
            {
                "item_id": item_id,
                "similarity": 1,
                "first_word": offset,
                "n_words": len(item),
            }
        ]
        for item_id, (item, offset) in enumerate(zip(items, offsets))
    ]


def test_finds_edited_quotations_but_not_shuffled_or_partial_ones(spark):
    rng = random.Random(3)
    items = [random_words(rng, 54) for _ in range(40)]
    edited = [item[:20] + ["changed"] + item[21:] for item in items]
    negatives = [rng.sample(item, 54) for item in items] + [item[:30] for item in items]
    texts = [
        " ".join(random_words(rng, 30) + words + random_words(rng, 30))
        for words in edited + negatives
    ]
    actual = quotations(spark, texts, list(enumerate(map(" ".join, items))))
    assert [[match["similarity"] for match in matches] for matches in actual] == [
        [0.9]
    ] * 40 + [[]] * 80


def brute_force_window_similarity(
    texts: list[list[str]], items: list[list[str]]
) -> dict[tuple[int, int], float]:
    """Return the highest window similarity for each (text, item) pair that shares a shingle."""

    def build_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingles_by_item = list(map(build_shingles, items))
    best_scores = {}
    item_frequency = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )

    def sum_idf(shingles: set[tuple]) -> int:
        return sum(
            int(1000 * math.log2(1 + len(items) / item_frequency[shingle]))
            for shingle in shingles
        )

    for doc_id, (words, doc_shingles) in enumerate(
        zip(texts, map(build_shingles, texts))
    ):
        for item_id, item_shingles in enumerate(shingles_by_item):
            if item_shingles & doc_shingles:
                windows = (
                    build_shingles(words[i : i + len(items[item_id])])
                    for i in range(len(words))
                )
                best_scores[doc_id, item_id] = max(
                    sum_idf(item_shingles & window) for window in windows
                ) / sum_idf(item_shingles)
    return best_scores


def test_edited_quotation_recall_against_brute_force(spark, record_property):
    rng, texts = random.Random(5), []
    template = random_words(rng, 9)
    items = [
        template * (n % 3 == 0) + random_words(rng, rng.randrange(12, 120), 500)
        for n in range(100)
    ]
    for words in map(list, items * 10):
        for _ in range(rng.randint(1, 1 + len(words) // 25)):
            offset, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
                [(1, 1), (1, 0), (0, 1), (2, 3)]
            )
            words[offset : offset + num_deleted] = random_words(rng, num_inserted)
        words = words[: len(words) - rng.choice([0, 0, len(words) // 8])]
        texts.append(
            random_words(rng, rng.choice([0, 20]))
            + words
            + random_words(rng, rng.choice([0, 20]))
        )
    expected = {
        pair: similarity
        for pair, similarity in brute_force_window_similarity(texts, items).items()
        if similarity >= 0.8
    }

    matches_by_doc = quotations(
        spark, list(map(" ".join, texts)), list(enumerate(map(" ".join, items)))
    )
    actual = {
        (doc_id, match["item_id"]): match["similarity"]
        for doc_id, matches in enumerate(matches_by_doc)
        for match in matches
    }
    record_property("found of expected", (len(actual), len(expected)))
    assert (
        actual.items() <= expected.items() and len(actual) >= 0.95 * len(expected) > 400
    )


@pytest.mark.parametrize(
    ("before", "item", "after"),
    [
        (
            "老师在课堂上问我们",
            "哪一条河流经古城并且在春天时常淹没两岸的农田",
            "大家都答不上来",
        ),
        ("先生は", "どのカフェでコーヒーを飲むのが一番すきですか", "と聞いた"),
        ("ครูถามว่า", "แม่น้ำสายใดไหลผ่านเมืองเก่า", "แต่ไม่มีใครตอบ"),
    ],
)
def test_finds_items_in_scripts_without_spaces(spark, before, item, after):
    actual = quotations(
        spark, [before + item + after, before + item[:9] + after], [(1, f"{item}？")]
    )
    assert actual == [
        [
            {
                "item_id": 1,
                "similarity": 1,
                "first_word": len(before),
                "n_words": len(item),
            }
        ],
        [],
    ]


def test_downweights_template_shared_by_all_items(spark):
    rng = random.Random(4)
    template = random_words(rng, 50)
    items = list(
        enumerate(" ".join(template + random_words(rng, 8)) for _ in range(60))
    )
    template_matches, item_matches = quotations(
        spark, [" ".join(template + random_words(rng, 8)), items[7][1]], items
    )
    assert template_matches == [] and [match["item_id"] for match in item_matches] == [
        7
    ]
    assert (
        len(
            quotations(
                spark,
                [" ".join(template + random_words(rng, 8))],
                items,
                rule=QuotationRule(0.4),
            )[0]
        )
        > 50
    )


def test_query_flags_exactly_the_documents_containing_an_item(spark, sample):
    docs, benchmark = (
        pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        for name in ("documents", "benchmark")
    )
    items = [" ".join(item["text"].lower().split()) for item in benchmark]
    expected = {
        doc["doc_id"]: any(
            item in " ".join(doc["text"].lower().split()) for item in items
        )
        for doc in docs
    }
    assert any(expected.values())
    assert (
        dict(
            collect_values(
                queries.benchmark_contamination(spark, sample), "doc_id", "contaminated"
            )
        )
        == expected
    )


def test_handles_edge_case_documents_and_items(spark):
    item = "Which river flows through the old town of Zürich?"
    reformatted = "WHICH river — flows through\nthe “old town” of ZÜRICH"
    texts = [None, "", "Which river flows through", "the old town of Zürich"]
    texts += [f"{reformatted} {item}", "x " * 1_500_000 + item]
    actual = quotations(
        spark, texts, [(1, item), (1, item), (None, item), (2, None), (3, "?!")]
    )
    positions = [
        [(match["item_id"], match["first_word"]) for match in matches]
        for matches in actual
    ]
    assert positions == [
        [],
        [],
        [],
        [],
        [(None, 0), (1, 0)],
        [(None, 1_500_000), (1, 1_500_000)],
    ]


def test_empty_tables(spark):
    assert quotations(spark, ["some text"], []) == [[]]
    assert quotations(spark, [], [(1, "an item")]) == []
