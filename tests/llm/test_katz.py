import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import katz, ngram_tables, parcels, queries
from tallyhouse.llm.katz import KatzModel, fit_katz, score_texts
from tallyhouse.llm.ngram_tables import Shards, salt_requests
from tests.llm.support import run_reference_sql, documents, with_clashing_columns
from tests.support.tables import collect_rows, collect_values

END, UNKNOWN = " end", " unknown"


class ReferenceKatz:
    """Pure-Python reference implementation of Katz backoff that scores one token at a time."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        self.counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.ngrams(text)
            for n in range(1, order + 1)
        )
        self.count_of_counts = Counter(
            (len(ngram), count) for ngram, count in self.counts.items()
        )
        self.followers = {}
        for ngram in self.counts:
            self.followers.setdefault(ngram[:-1], []).append(ngram[-1])

    def ngrams(self, text: str) -> list[tuple]:
        tokens = [None] * (self.order - 1) + text.lower().split() + [END]
        return [
            tuple(tokens[i : i + self.order])
            for i in range(len(tokens) - self.order + 1)
        ]

    def discounted(self, ngram: tuple) -> float:
        count = self.counts[ngram]
        n = [self.count_of_counts[len(ngram), r] for r in range(7)]
        if count > 5 or 6 * n[6] >= n[1]:
            return count
        discounted_count = (
            count
            * ((count + 1) * n[count + 1] / n[count] / count - 6 * n[6] / n[1])
            / (1 - 6 * n[6] / n[1])
        )
        discounted_count = round(1024 * discounted_count) / 1024
        return discounted_count if 0 < discounted_count <= count else count

    def probability(self, context: tuple, word: str) -> float:
        seen_words = self.followers.get(context, [])
        total = sum(self.counts[*context, next_word] for next_word in seen_words)
        discounted_total = sum(
            self.discounted((*context, next_word)) for next_word in seen_words
        )
        total += discounted_total == total
        if word in seen_words:
            return self.discounted((*context, word)) / total
        if not context:
            return 1 - discounted_total / total
        unseen_mass = 1 - sum(
            self.probability(context[1:], next_word) for next_word in seen_words
        )
        return (
            (1 - discounted_total / total)
            * self.probability(context[1:], word)
            / unseen_mass
        )

    def score(self, text: str) -> float:
        return sum(
            log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.ngrams(text)
        )


def skewed_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(12)))
        for _ in range(count)
    ]


@pytest.fixture
def tiny_tasks(monkeypatch):
    """Lower the size limits to force many shards, blocks and replicas, and leave most words without a compact ID."""
    monkeypatch.setattr(katz, "SHARD_TOKENS", 200)
    monkeypatch.setattr(katz, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(ngram_tables, "SHORT_NUMBERS", 3)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, tiny_tasks, order):
    train_texts = skewed_texts(1, 120)
    texts = skewed_texts(1, 10) + skewed_texts(2, 30)
    model = fit_katz(documents(spark, train_texts), order)
    reference = ReferenceKatz(train_texts, order)
    assert model.shards.count > 1 and model.totals.freed(order)[1] > 0
    scores = collect_values(
        score_texts(documents(spark, texts * 8), model).orderBy("doc_id"), "score"
    )
    assert scores == pytest.approx(
        [reference.score(text) for text in texts] * 8, abs=1e-9
    )


def test_splitting_hot_shards_preserves_scores(
    spark, tiny_tasks, as_if_large, monkeypatch
):
    monkeypatch.setattr(ngram_tables, "FAN_IN", 3)
    train_texts = skewed_texts(1, 150)
    texts = skewed_texts(1, 10) + skewed_texts(2, 30)
    model = fit_katz(documents(spark, train_texts).repartition(6))
    reference = ReferenceKatz(train_texts, 2)
    assert model.shards.count > 3
    scores = collect_values(
        score_texts(documents(spark, texts).repartition(6), model).orderBy("doc_id"),
        "score",
    )
    assert scores == pytest.approx([reference.score(text) for text in texts], abs=1e-9)


def make_skewed_count_messages(spark, shards: Shards, n_senders: int):
    """Build messages in which each sender reports a count of 2 for hot word ID 7 and 1 for a word unique to it."""
    batches = (
        shards.addressed(np.array([[7], [100 + sender]]), np.array([2, 1]))
        for sender in range(n_senders)
    )
    rows = [
        row | {"asker": sender}
        for sender, batch in enumerate(batches)
        for row in batch.to_pylist()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_hot_word_counts_are_preaggregated_to_limit_fan_in(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "FAN_IN", 20)
    shards, counts = Shards(200), {}
    preaggregated = shards.thinned(
        make_skewed_count_messages(spark, shards, 600).drop("asker"), 600, values=1
    ).toArrow()
    for address, n_messages in Counter(preaggregated["address"].to_pylist()).items():
        assert n_messages <= 20
        words, (sums,) = shards.summed(
            preaggregated.filter(preaggregated["address"].to_numpy() == address),
            values=1,
        )
        counts.update(zip(words[:, 0].tolist(), sums.tolist()))
    assert counts == {7: 1200} | dict.fromkeys(range(100, 700), 1)


def test_salting_replicates_only_the_hot_shard(spark, monkeypatch):
    monkeypatch.setattr(ngram_tables, "FAN_IN", 50)
    shards = Shards(200)
    shard_table = spark.range(200).selectExpr("id AS address", "X'' AS parcel")
    requests, replicas = salt_requests(
        make_skewed_count_messages(spark, shards, 580), shard_table, 580, replicas=1
    )
    request_counts, replicas = Counter(
        collect_values(requests, "address", "lane")
    ), collect_values(replicas, "address", "lane")
    assert max(request_counts.values()) < 75 and set(request_counts) <= set(replicas)
    (hot_shard,) = shards.address_of(np.array([[7]]))
    assert Counter(address for address, _ in replicas) == dict.fromkeys(
        range(200), 1
    ) | {hot_shard: 12}


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKatz(skewed_texts(1, 120) + ["always together"] * 9, 3)
    for context in [
        (None, None),
        ("w1", "w1"),
        ("w1", "w7"),
        (None, "always"),
        (UNKNOWN, "w2"),
        (UNKNOWN, UNKNOWN),
    ]:
        assert sum(
            reference.probability(context, word)
            for word in [*reference.followers[()], UNKNOWN]
        ) == pytest.approx(1)


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample
):
    actual = sorted(
        collect_rows(queries.document_probabilities(spark, sample)),
        key=lambda row: row["doc_id"],
    )
    folds = pa.Table.from_pylist(
        [{"doc_id": n, "held_out": zlib.crc32(b"%d" % n) % 7 == 2} for n in range(1000)]
    )
    expected = sorted(
        run_reference_sql(sample, "add_one_scores", folds=folds),
        key=lambda row: row["doc_id"],
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert row == pytest.approx(expected_row | {"score": row["score"]})
    held_out = [row for row in actual if row["held_out"]]
    assert (
        sum(row["base_score"] for row in held_out)
        < sum(row["score"] for row in held_out)
        < 0
    )


def test_saved_model_scores_edge_case_rows(spark, tmp_path):
    train_texts = ["a b", "a b", "A\tB c", "", "b a"]
    fit_katz(with_clashing_columns(documents(spark, [*train_texts, None]))).save(
        str(tmp_path / "model")
    )
    reference = ReferenceKatz([*train_texts, ""], 2)
    rows = [
        (1, None),
        (2, ""),
        (3, "a b"),
        (3, "a b"),
        (4, "É new"),
        (None, "c " * 1_000_000),
    ]
    model = KatzModel.load(spark, str(tmp_path / "model"))
    scored = score_texts(
        with_clashing_columns(documents(spark, rows), "n_tokens"), model
    )
    *short_rows, long_row = collect_values(
        scored.orderBy(scored.doc_id.asc_nulls_last()),
        "doc_id",
        "n_tokens",
        "n_known",
        "score",
    )
    assert [row[:3] for row in short_rows] == [
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 3),
        (3, 3, 3),
        (4, 3, 1),
    ]
    assert [row[3] for row in short_rows] == pytest.approx(
        [reference.score(text or "") for _, text in rows[:-1]]
    )
    extra_token_score = reference.score("c c") - reference.score("c")
    assert long_row == (
        None,
        1_000_001,
        1_000_001,
        pytest.approx(reference.score("c") + 999_999 * extra_token_score),
    )


def test_empty_inputs(spark):
    empty_model = fit_katz(documents(spark, []))
    assert collect_values(
        score_texts(documents(spark, ["a b"]), empty_model),
        "n_known",
        "base_score",
        "score",
    ) == [(0, 0, 0)]
    assert collect_values(score_texts(documents(spark, []), empty_model), "score") == []
