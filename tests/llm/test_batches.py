"""Test the NumPy helpers against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import factorize_rows, find_rows
from tallyhouse.llm.words import Words, slice_by_bytes

TEXTS = st.lists(st.text("aAb\x00É\xa0 \t\n\x0b\x1c", max_size=30), max_size=6)
ROWS = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1), st.integers(0, 3), st.integers(120, 17_000)
    ),
    max_size=30,
)
no_deadline = settings(deadline=None, database=None)


def split(text: str) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text.replace("A", "a"))


@no_deadline
@given(TEXTS)
def test_tokenization_and_shingling_match_reference(texts):
    words = Words.between_blanks(pa.array(["cut off", *texts], pa.string())[1:])
    tokenized = [
        [word.decode() for word in words.passage(*span)]
        for span in zip(words.bounds, words.bounds[1:])
    ]
    assert tokenized == list(map(split, texts))

    expected = [
        [tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))]
        for tokens in tokenized
    ]
    shingles = sum(expected, [])
    for values, bounds in (words.shingle_hashes(3), words.shingle_numbers(3)):
        assert np.diff(bounds).tolist() == list(map(len, expected))
        assert (
            len(set(zip(values.tolist(), shingles)))
            == len(set(values.tolist()))
            == len(set(shingles))
        )


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)] + [
        "x" * length for length in range(1, 42)
    ]
    assert len(
        set(Words.between_blanks(pa.array([" ".join(variants * 2)])).hashes())
    ) == len(variants)


def test_alphanumeric_words_ignore_case_and_punctuation_in_any_script():
    assert (
        Words.alphanumeric(pa.array(["«ÉTÉ»—l’an 2000_x!"])).passage(0, 5)
        == "été l an 2000 x".encode().split()
    )


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["x" * size for size in (300, 5000, 0, 300, 300, 900)])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 1000)] == [
        (0, 2),
        (2, 5),
        (5, 6),
    ]


@no_deadline
@given(ROWS)
def test_serialized_rows_round_trip_per_destination(rows):
    matrix = np.array(rows, np.int64).reshape(-1, 3)
    serialized = parcels.addressed(matrix, matrix[:, 1])
    for i, destination in enumerate(serialized["address"].to_pylist()):
        expected = [list(row) for row in rows if row[1] == destination]
        assert (
            parcels.deserialize_rows(serialized["parcel"][i : i + 1], 3).tolist()
            == expected
        )
    assert (
        sum(serialized["n_rows"].to_pylist())
        == len(parcels.deserialize_rows(serialized["parcel"], 3))
        == len(rows)
    )


@no_deadline
@given(ROWS)
def test_find_rows_returns_factorized_codes(rows):
    matrix = np.array(rows + rows[::2], np.int64).reshape(-1, 3)[:, 1:]
    distinct, codes = factorize_rows(matrix)
    assert (
        len(distinct) == len({row[1:] for row in rows})
        and (distinct[codes] == matrix).all()
    )
    assert find_rows(np.vstack([matrix, [[9, 9]]]), distinct).tolist() == [*codes, -1]
