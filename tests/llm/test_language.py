import re
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.arrays import hash64
from tallyhouse.llm.language import (
    identify_language,
    fit_thresholds,
    fit_language_model,
)
from tests.llm.support import FOREIGN_TEXTS, documents, table, with_clashing_columns
from tests.support.tables import collect_values

EXAMPLES = [
    (
        "The quick brown fox jumps over the lazy dog, and then it thinks about the weather.",
        "en",
    ),
    (
        "Der schnelle braune Fuchs springt über den faulen Hund und denkt dann über das Wetter nach.",
        "de",
    ),
    ("Быстрая бурая лиса прыгает через ленивую собаку и думает о погоде.", "ru"),
    ("no language is given for this one", None),
    (None, "nothing"),
    ("1234", "digits"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, "text string, lang string", EXAMPLES))


def profile(text: str) -> np.ndarray:
    """Compute the normalized reference hypervector for a text, one trigram at a time."""

    def encode_char(character: str) -> np.ndarray:
        return 1 - 2.0 * np.unpackbits(
            hash64(ord(character) << 32 | np.arange(32)).view(np.uint8)
        )

    words = [f"\0{word}\0" for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    hypervector = sum(
        round(4 * count**0.5)
        * np.roll(encode_char(first), 128)
        * np.roll(encode_char(second), 64)
        * encode_char(third)
        for (first, second, third), count in counts.items()
    )
    return hypervector / np.linalg.norm(hypervector)


def test_scores_match_cosine_similarity_of_reference_hypervectors(spark, model):
    texts = ["THE DOG thinks; the dog jumps", "Über den Hund", "лиса думает"]
    predictions = collect_values(
        identify_language(documents(spark, texts), model), "lang_pred", "lang_score"
    )
    for text, (example, language), (predicted, score) in zip(
        texts, EXAMPLES, predictions
    ):
        assert predicted == language and score == pytest.approx(
            profile(text) @ profile(example)
        )


def test_identifies_language_of_held_out_documents(spark, sample):
    result = queries.document_languages(spark, sample).join(
        queries.read_table(spark, sample, "documents"), "doc_id"
    )
    rows = collect_values(result, "held_out", "lang", "lang_pred", "score")
    assert len(rows) == 1000 and all(0 <= score <= 1 for *_, score in rows)
    assert (
        np.mean(
            [lang == predicted for held_out, lang, predicted, _ in rows if held_out]
        )
        > 0.99
    )


def test_thresholds_reject_unseen_languages(spark, sample):
    docs = queries.read_table(spark, sample, "documents")
    examples = docs.filter("doc_id % 2 = 0")
    calibrated_model = fit_thresholds(fit_language_model(examples), examples)
    assert (
        np.mean(
            collect_values(
                identify_language(docs.filter("doc_id % 2 = 1"), calibrated_model),
                "lang_fits",
            )
        )
        > 0.98
    )
    assert not any(
        collect_values(
            identify_language(
                documents(spark, [*FOREIGN_TEXTS, None, "1"]), calibrated_model
            ),
            "lang_fits",
        )
    )


def test_language_with_few_examples_has_no_threshold(spark, model):
    examples = with_clashing_columns(
        table(
            spark, "text string, lang string", [*EXAMPLES, ("not in the model", "xx")]
        )
    )
    assert (
        not fit_thresholds(model, examples).floors.any()
        and not fit_thresholds(model, examples.limit(0)).floors.any()
    )


def test_edge_case_texts(spark, model):
    mostly_german = "the fox " * 50 + "1 " * 2_000_000 + EXAMPLES[1][0] * 200
    docs = documents(
        spark, [None, "", "12 + 3 = ²!", "the fox", "the fox", mostly_german]
    )
    result = identify_language(
        with_clashing_columns(docs, "lang_pred", "lang_score").drop("doc_id"), model
    )
    predictions = collect_values(result, "lang_pred", "lang_score", "score")
    assert model.languages == ("de", "en", "ru")
    assert (
        predictions[:3] == [("und", 0, "clash")] * 3
        and predictions[3] == predictions[4]
        and predictions[5][0] == "de"
    )


def test_invalid_utf8_bytes_are_treated_as_non_letters(spark, model):
    # Synthetic corrupted text.
    docs = spark.sql("SELECT concat('the fox', CAST(X'FFC3' AS string)) AS text")
    assert collect_values(identify_language(docs, model), "lang_pred") == ["en"]


def test_ties_resolve_to_first_language_in_sort_order(spark):
    tied_model = fit_language_model(
        table(
            spark,
            "text string, lang string",
            [("same words", "b"), ("same words", "a")],
        )
    )
    assert collect_values(
        identify_language(documents(spark, ["words"]), tied_model), "lang_pred"
    ) == ["a"]


def test_empty_inputs(spark, model):
    empty_model = fit_language_model(table(spark, "text string, lang string", []))
    assert collect_values(
        identify_language(documents(spark, ["words"]), empty_model),
        "lang_pred",
        "lang_score",
    ) == [("und", 0)]
    assert (
        collect_values(identify_language(documents(spark, []), model), "lang_pred")
        == []
    )
