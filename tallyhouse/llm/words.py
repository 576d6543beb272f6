"""Vectorized tokenization and shingling of text batches, without creating a Python object per word."""

import re
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from tallyhouse.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize_rows,
    hash64,
    ranges,
)

# Bytes of text that a Python task processes at once. Its working memory is a few dozen times larger.
BATCH_BYTES = 2 << 20

# Scripts written without spaces between words, plus the kana prolonged sound and voicing marks.
_UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}ーｰﾞﾟ"
# In UTF-8, every character of those scripts starts with one of these lead bytes.
_MAY_BE_UNSPACED = re.compile(b"[\xe0\xe1\xe3-\xf0]")

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_fold_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps `separators` to spaces."""
    upper = string.ascii_uppercase.encode()
    lower = string.ascii_lowercase.encode()
    return bytes.maketrans(upper + separators, lower + b" " * len(separators))


_WHITESPACE_FOLD_TABLE = _build_fold_table(string.whitespace.encode())
_SYMBOL_FOLD_TABLE = _build_fold_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def sanitize_text(column: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as the Python tasks expect."""
    return coalesce(make_valid_utf8(column), lit(""))


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    if not len(texts):
        return b"", np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts of about `target_bytes`. Each text counts as at least 256 bytes."""
    offsets = lengths_to_offsets(np.maximum(pc.binary_length(texts).to_numpy(), 256))[
        :-1
    ]
    _, starts = np.unique(offsets // target_bytes, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    return (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], target_bytes)
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts. Words are byte spans of `data`; `bounds` holds each text's word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_blanks(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, lowercasing A-Z."""
        return cls._split(texts, _WHITESPACE_FOLD_TABLE)

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercased runs of Unicode letters, marks and digits; split unspaced scripts per character."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]+", " "
        )
        if _MAY_BE_UNSPACED.search(to_utf8_buffer(normalized)[0]):
            normalized = pc.replace_substring_regex(
                normalized, f"[{_UNSPACED_SCRIPTS}]", r" \0 "
            )
        return cls._split(normalized, _SYMBOL_FOLD_TABLE)

    @classmethod
    def _split(cls, texts: pa.Array, fold_table: bytes) -> "Words":
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = to_utf8_buffer(
            pc.binary_join_element_wise(empty, texts, space)
        )
        data = data.translate(fold_table) + b" " * 8
        in_word = np.frombuffer(data, np.uint8) != _SPACE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def stems(self, length: int) -> "Words":
        """Truncate each word to its first `length` bytes, dropping shorter words."""
        indices = np.flatnonzero(self.ends - self.starts >= length)
        return Words(
            self.data,
            self.starts[indices],
            self.starts[indices] + length,
            np.searchsorted(indices, self.bounds),
        )

    def passage(self, start: int, end: int) -> list[bytes]:
        """Return the words with indices in [`start`, `end`)."""
        return (
            self.data[self.starts[start] : self.ends[end - 1]].split()
            if start < end
            else []
        )

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word, covering all of its bytes."""
        chunks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = (
            chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64) * GOLDEN_GAMMA

        long_word_idx = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_counts)
        offsets = 8 * ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            hash64(tail_chunks + offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return hash64(hashes)

    def shingle_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every shingle of `width` words, and each text's shingle offsets.

        A text with fewer than `width` words yields one shingle; a text with no words yields none.
        """
        padded, shingle_starts, bounds = self._shingled(self.hashes(), width)
        num_windows = max(len(padded) - width + 1, 0)
        rolling_hashes = padded[:num_windows].copy()
        for step in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded[step : step + num_windows]
        return hash64(rolling_hashes[shingle_starts]), bounds

    def shingle_numbers(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like `shingle_hashes`, but return collision-free, zero-based IDs that are valid only within this batch."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        spans = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, self.data))],
        )
        word_ids = (
            spans.take(np.arange(0, len(spans), 2))
            .dictionary_encode()
            .indices.to_numpy()
        )
        padded, shingle_starts, bounds = self._shingled(word_ids + 1, width)
        return (
            factorize_rows(padded[shingle_starts[:, None] + np.arange(width)])[1],
            bounds,
        )

    def _shingled(
        self, values: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `values` zero-padded after each text, the shingle start indices, and each text's shingle offsets."""
        word_counts = np.diff(self.bounds)
        text_starts = self.bounds + (width - 1) * np.arange(len(self.bounds))
        padded = np.zeros(text_starts[-1], values.dtype)
        padded[ranges(text_starts[:-1], word_counts)] = values
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        return (
            padded,
            ranges(text_starts[:-1], shingle_counts),
            lengths_to_offsets(shingle_counts),
        )
