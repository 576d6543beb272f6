import os
import random
import zlib
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokens
from tallyhouse.llm.packing import (
    PackingCosts,
    find_optimal_cuts,
    pack_documents,
    build_padded_sequences,
)
from tests.llm.support import documents, with_clashing_columns
from tests.support.tables import collect_rows, collect_values

SMALL_WINDOW_COSTS = PackingCosts(window=32, after_sentence=4, inside_sentence=12)
FRAGMENTS = [
    *" \n\t\r\xa0\x85 　\x1c\x00.'àÀ中😀1",
    "word",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file())


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(Path(queries.tokenizer_file()).read_text())


def token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encoded(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def sort_and_check_pieces(pieces, window: int) -> list[dict]:
    """Return pieces sorted by sequence and offset, asserting that each sequence is contiguous and fits the window."""
    pieces = sorted(
        collect_rows(pieces), key=lambda piece: (piece["sequence_id"], piece["offset"])
    )
    for _, sequence in groupby(pieces, lambda piece: piece["sequence_id"]):
        sequence_length = 0
        for piece in sequence:
            assert piece["offset"] == sequence_length and piece["length"] > 0
            sequence_length += piece["length"]
        assert sequence_length <= window
    return pieces


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_per_word_encoding_matches_full_text_encoding(encoder, tokenizer, texts):
    assert encoded(encoder, texts) == [token_ids(tokenizer, text) for text in texts]


def test_word_cache_eviction_preserves_token_ids(encoder, tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 200)
    for text in (
        "one two three four five six seven eight nine ten",
        "ten nine two eleven one",
    ):
        assert encoded(encoder, [text]) == [token_ids(tokenizer, text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  Words.\nMore", ""]
    word_tokenizer = Tokenizer.from_file(str(path))
    assert encoded(tokens.Encoder(path.read_text()), texts) == [
        token_ids(word_tokenizer, text) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cut_cost_matches_quadratic_dp(seed):
    rng = random.Random(seed)
    positions = np.cumsum([0] + [rng.randint(1, 10) for _ in range(60)]).tolist()
    penalty = {position: rng.choice([0, 3, 9]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + 10 - (end - start) + penalty[end]
            for start in min_cost
            if end - start <= 10
        )
    cuts = find_optimal_cuts(positions, list(penalty.values()), 10)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= 10
    assert (
        sum(10 - (end - start) + penalty[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


def test_query_packs_every_token_once_with_little_padding(spark, sample, tokenizer):
    docs = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    remaining_ids = {
        doc["doc_id"]: [*token_ids(tokenizer, doc["text"]), 0] for doc in docs
    }
    pieces = sort_and_check_pieces(queries.packed_pieces(spark, sample), 1024)
    for piece in pieces:
        ids = remaining_ids[piece["doc_id"]]
        assert piece["doc_tokens"] - piece["start"] == len(ids)
        assert piece["ids_crc32"] == zlib.crc32(np.array(ids[: piece["length"]], "<u4"))
        del ids[: piece["length"]]
    assert not any(remaining_ids.values())
    assert sum(piece["length"] for piece in pieces) > 0.98 * 1024 * len(
        {piece["sequence_id"] for piece in pieces}
    )


def test_cuts_prefer_document_then_sentence_then_word_boundaries(spark, tokenizer):
    sentence = " one two three four five six."
    docs = documents(spark, [sentence * 3, sentence * 3, sentence * 6])
    pieces = sort_and_check_pieces(
        pack_documents(docs, queries.tokenizer_file(), SMALL_WINDOW_COSTS), 32
    )
    texts = [
        tokenizer.decode(np.frombuffer(piece["ids"], "<u4").tolist())
        for piece in pieces
    ]
    assert all(
        text.startswith(" one") and text.rstrip("!").endswith("six.") for text in texts
    )
    unsplit_pieces = sort_and_check_pieces(
        pack_documents(
            documents(spark, [sentence * 3] * 2),
            queries.tokenizer_file(),
            SMALL_WINDOW_COSTS,
        ),
        32,
    )
    assert [(piece["start"], piece["offset"]) for piece in unsplit_pieces] == [
        (0, 0),
        (0, 0),
    ]


def test_edge_case_rows_are_packed_in_order_regardless_of_partitioning(
    spark, tokenizer
):
    rows = [
        (None, "no id"),
        (-(2**62), None),
        (1, ""),
        (2, "endless " * 20_000),
        (3, "a"),
        (3, "b"),
        (3, "b"),
    ]
    rows += [(4, "Hot id, many rows.")] * 200 + [
        (10 * i, f"Text {i}. More.") for i in range(1, 300)
    ]
    docs = with_clashing_columns(documents(spark, rows[::-1]), "start", "ids")
    pieces = sort_and_check_pieces(
        pack_documents(
            docs, queries.tokenizer_file(), SMALL_WINDOW_COSTS, run_bytes=8000
        ),
        32,
    )
    expected = [
        (doc_id, token)
        for doc_id, text in rows
        for token in [*token_ids(tokenizer, text), 0]
    ]
    assert [
        (piece["doc_id"], token)
        for piece in pieces
        for token in np.frombuffer(piece["ids"], "<u4")
    ] == expected
    assert pieces == sort_and_check_pieces(
        pack_documents(
            docs.repartition(3),
            queries.tokenizer_file(),
            SMALL_WINDOW_COSTS,
            run_bytes=8000,
        ),
        32,
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        collect_rows(pack_documents(documents(spark, []), queries.tokenizer_file()))
        == []
    )


def test_sequences_are_padded_unless_length_is_a_power_of_two(spark):
    pieces = pack_documents(
        documents(spark, [" a" * 9, " a" * 9, " a" * 15]),
        queries.tokenizer_file(),
        SMALL_WINDOW_COSTS,
    )
    sequences = collect_values(
        build_padded_sequences(pieces, 32, pad_id=7).orderBy("sequence_id"),
        "offsets",
        "ids",
    )
    assert [
        (offsets, np.frombuffer(ids, "<u4").tolist()) for offsets, ids in sequences
    ] == [
        ([0, 10], ([257] * 9 + [0]) * 2 + [7] * 12),
        ([0], [257] * 15 + [0]),
    ]
