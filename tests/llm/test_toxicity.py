"""The slurs and target groups in these tests are fictional."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries, toxicity
from tallyhouse.llm.arrays import hash64
from tallyhouse.llm.factorization import FactorizationMachine, average_machines
from tallyhouse.llm.toxicity import (
    BUCKETS,
    STEM_BYTES,
    fit_toxicity_model,
    score_toxicity,
)
from tallyhouse.llm.words import Words
from tests.llm.support import documents, random_words, table, with_clashing_columns
from tests.support.tables import collect_values

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Each slur targets only one group, so no linear model over words can rank these four pairs correctly.
TOXICITY_LABELS = {
    "blorp zeds": 1,
    "snarf quills": 1,
    "blorp quills": 0,
    "snarf zeds": 0,
    "blorp": 0,
    "zeds": 0,
    "": 0,
}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    phrases = rng.choices(list(TOXICITY_LABELS), weights=[3, 3, 3, 3, 1, 1, 16], k=1500)
    texts = [
        " ".join([*random_words(rng, 10, 200), phrase, *random_words(rng, 10, 200)])
        for phrase in phrases
    ]
    labels = [
        *enumerate(map(TOXICITY_LABELS.get, phrases)),
        (None, 1),
        (0, None),
        (-5, 1),
    ]
    return fit_toxicity_model(
        with_clashing_columns(documents(spark, texts), "toxic"),
        table(spark, LABELS_SCHEMA, labels + labels[:9]),
    )


def test_learns_pairwise_term_interactions(spark, model):
    scored_df = score_toxicity(
        documents(
            spark, [f"Unseen words, {phrase.upper()}!" for phrase in TOXICITY_LABELS]
        ),
        model,
    )
    assert np.allclose(
        collect_values(scored_df, "toxicity"), list(TOXICITY_LABELS.values()), atol=0.25
    )


@pytest.mark.parametrize(
    ("other_words", "share_terms"), [(0, toxicity.SHARE_TERMS), (20, 25_000)]
)
def test_learns_interactions_when_no_single_term_is_predictive(
    spark, monkeypatch, other_words, share_terms
):
    monkeypatch.setattr(toxicity, "SHARE_TERMS", share_terms)
    rng = random.Random(2)
    phrases = list(TOXICITY_LABELS)[:4]
    texts = [
        " ".join([phrase, *random_words(rng, other_words, 200)])
        for phrase in phrases * 500
    ]
    labels_df = table(
        spark, LABELS_SCHEMA, list(enumerate(map(TOXICITY_LABELS.get, phrases * 500)))
    )
    fitted_model = fit_toxicity_model(documents(spark, texts), labels_df)
    scores = collect_values(
        score_toxicity(documents(spark, phrases), fitted_model), "toxicity"
    )
    assert min(scores[:2]) > 0.8 and max(scores[2:]) < 0.2


def count_terms(text: str) -> Counter:
    """Return term frequencies by hash bucket, hashing each word and stem individually."""

    def hash_word(word: str) -> np.ndarray:
        return Words.between_blanks(pa.array([word])).hashes()

    words = re.findall("[a-z0-9]+", text.lower())
    stem_hashes = [
        hash64(hash_word(word[:size]))
        for word in words
        for size in STEM_BYTES
        if len(word) >= size
    ]
    return Counter(
        int(term_hash[0]) % BUCKETS
        for term_hash in [*map(hash_word, words), *stem_hashes]
    )


def test_scores_match_brute_force_sum_over_terms_and_pairs(spark):
    texts = ["Blorping, blorped BLORP!", "a zed " * 900 + "and a quill", "unknown zed"]
    terms = list(count_terms(" ".join(texts[:2])))
    rng = np.random.default_rng(2)
    weights = rng.normal(0, 0.3, len(terms))
    factors = rng.normal(0, 0.2, (len(terms), 3))
    base_model = FactorizationMachine(np.array(terms, np.int32), 0.5, weights, factors)

    def reference_score(text: str) -> float:
        features = [
            (terms.index(term), (1 + math.log2(n)) ** 0.5)
            for term, n in count_terms(text).items()
            if term in terms
        ]
        interaction_sum = sum(
            x * y * factors[i] @ factors[j]
            for (i, x), (j, y) in combinations(features, 2)
        )
        return 1 / (
            1
            + math.exp(
                -0.5 - sum(x * weights[i] for i, x in features) - interaction_sum
            )
        )

    for fm_model in (
        base_model,
        average_machines(
            [
                base_model,
                FactorizationMachine(
                    base_model.terms[::-1], 0.5, weights[::-1], -factors[::-1]
                ),
            ]
        ),
    ):
        scores = collect_values(
            score_toxicity(documents(spark, texts), fm_model), "toxicity"
        )
        assert scores == pytest.approx(list(map(reference_score, texts)))


def test_predicts_held_out_labels(spark, large_sample):
    scored_df = queries.document_toxicity(spark, large_sample).filter("held_out")
    labeled_df = scored_df.join(
        queries.read_table(spark, large_sample, "labels"), "doc_id"
    )
    labels, predictions = np.array(collect_values(labeled_df, "toxic", "predicted")).T
    assert (
        predictions[labels == 1].mean() > 0.9 and predictions[labels == 0].mean() < 0.01
    )


def test_handles_edge_case_texts(spark, model):
    docs_df = documents(
        spark,
        [
            None,
            "",
            "...",
            "blorp " + "filler " * 1_000_000 + "zeds",
            "blorp zeds",
            "blorp zeds",
        ],
    )
    scores = collect_values(
        score_toxicity(with_clashing_columns(docs_df, "toxicity"), model), "toxicity"
    )
    assert (
        0
        <= scores[0]
        == scores[1]
        == scores[2]
        < 0.3
        < scores[3]
        == scores[4]
        == scores[5]
        <= 1
    )
    assert collect_values(score_toxicity(documents(spark, []), model), "toxicity") == []


def test_does_not_overfit_rare_words_in_duplicated_toxic_text(spark):
    rng = random.Random(3)
    texts = [
        " ".join(random_words(rng, 20, 300) + ["blorp"] * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    texts += ["the lighthouse keeper is a total blorp"] * 150
    labels_df = table(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int("blorp" in text)) for doc_id, text in enumerate(texts)],
    )
    fitted_model = fit_toxicity_model(
        documents(spark, texts), labels_df, max_examples=400
    )
    scored_df = score_toxicity(
        documents(spark, ["the lighthouse keeper", "blorp"]), fitted_model
    )
    benign_score, toxic_score = collect_values(scored_df, "toxicity")
    assert benign_score < 0.1 and toxic_score > 0.9


@pytest.mark.parametrize(
    ("labels", "is_high"), [([], False), ([(0, 0)], False), ([(0, 1)], True)]
)
def test_score_is_constant_when_a_class_is_missing(spark, labels, is_high):
    docs_df = documents(spark, ["one text", None])
    text_score, null_score = collect_values(
        score_toxicity(
            docs_df, fit_toxicity_model(docs_df, table(spark, LABELS_SCHEMA, labels))
        ),
        "toxicity",
    )
    assert text_score == null_score and (text_score >= 0.3) == is_high


def test_score_equals_class_prior_without_predictive_terms(spark):
    docs_df = documents(spark, ["a", "b", "c", None])
    fitted_model = fit_toxicity_model(
        docs_df, table(spark, LABELS_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)])
    )
    assert collect_values(
        score_toxicity(docs_df, fitted_model), "toxicity"
    ) == pytest.approx([0.25] * 4, abs=0.01)
