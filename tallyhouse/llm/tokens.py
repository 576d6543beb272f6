"""Batch tokenization using a tokenizer definition from the `tokenizers` library."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.llm.arrays import lengths_to_offsets
from tallyhouse.llm.words import to_utf8_buffer

# Limits the word cache to about 60 MB per Python worker.
_REMEMBERED_BYTES = 60 << 20
_WORD_BATCH_SIZE = 256
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

_SENTENCE_END_ANYWHERE = re.compile("[\n。！？]$")
_SENTENCE_END_BEFORE_SPACE = re.compile("[.!?…][\"'”’»)]*$")
# Possible second-to-last bytes in the UTF-8 encoding of non-ASCII whitespace.
_UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


class Encoder:
    """Encodes texts to exactly the ids the tokenizer would produce, without adding special tokens.

    Byte-level tokenizers never merge across word boundaries, so each distinct word is encoded once
    and cached, which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_at_words(json.loads(definition))
        self._words = pa.array([], pa.large_string())
        self._word_ids = pa.array([], _TOKEN_IDS_TYPE)

        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        # A byte-level vocabulary represents each byte as one character.
        tokens = (
            (
                added_tokens[i].content.encode()
                if i in added_tokens
                else self._tokenizer.id_to_token(i) or ""
            )
            for i in ids
        )
        self._bytes = np.array(list(map(len, tokens)))
        decoded_tokens = self._tokenizer.decode_batch([[token_id] for token_id in ids])
        self._ends_anywhere = np.array(
            [bool(_SENTENCE_END_ANYWHERE.search(text)) for text in decoded_tokens]
        )
        self._may_end = self._ends_anywhere | [
            bool(_SENTENCE_END_BEFORE_SPACE.search(text)) for text in decoded_tokens
        ]
        self._follows_space = np.array(
            [text[:1].isspace() or not self._by_word for text in decoded_tokens]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offsets into them."""
        if self._by_word:
            words, word_offsets = _words(texts)
            words = words.dictionary_encode()
            id_lists = self._recalled(words.dictionary).take(words.indices)
        else:
            id_lists = self._encoded(texts)
            word_offsets = np.arange(len(texts) + 1)
        return (
            id_lists.flatten().to_numpy(),
            lengths_to_offsets(id_lists.value_lengths().to_numpy())[word_offsets],
        )

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return the exclusive end offsets of lines and sentences within `ids`."""
        candidate_idx = np.flatnonzero(self._may_end[ids[:-1]])
        return (
            candidate_idx[
                self._ends_anywhere[ids[candidate_idx]]
                | self._follows_space[ids[candidate_idx + 1]]
            ]
            + 1
        )

    def _encoded(self, texts: pa.Array) -> pa.Array:
        # Encode one text at a time so the tokenizer does not spawn threads in a single-core task.
        encode = self._tokenizer.encode_batch_fast
        return pa.array(
            [
                encode([text], add_special_tokens=False)[0].ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )

    def _encoded_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated chunks, which is twice as fast, then split the ids per word by byte offset."""
        data, offsets = to_utf8_buffer(words)
        is_chunk_boundary = ~_word_start_mask(data)[offsets]
        is_chunk_boundary[::_WORD_BATCH_SIZE] = True
        ids = self._encoded(_cut(data, offsets[is_chunk_boundary])).flatten()
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._bytes[ids.to_numpy()]), offsets),
            ids,
        )

    def _recalled(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct words, encoding only the cache misses."""
        input_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encoded_words(words.take(misses))]
        )
        id_lists = self._word_ids.take(cache_idx)
        # Evict the newest entries, since the words seen first tend to be the most frequent.
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._word_ids = self._words[:half], self._word_ids[:half]
        return id_lists


def _splits_at_words(definition: dict) -> bool:
    """Return whether encoding each word with its leading whitespace always matches encoding the whole text."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not definition.get("normalizer")
        and model["type"] == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and set(ByteLevel.alphabet()) <= set(model["vocab"])
        and not any(
            token["rstrip"] or re.search(r"\s", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and each text's offsets into them."""
    data, text_offsets = to_utf8_buffer(texts)
    is_start = _word_start_mask(data)
    is_start[text_offsets] = True
    starts = np.flatnonzero(is_start)
    return _cut(data, starts), np.searchsorted(starts, text_offsets)


def _word_start_mask(data: bytes) -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking spaces and newlines known not to follow whitespace."""
    byte_values = np.frombuffer(data, np.uint8)
    separators = (
        np.flatnonzero(
            ((byte_values[1:] == ord(" ")) | (byte_values[1:] == ord("\n")))
            & (byte_values[:-1] > ord(" "))
        )
        + 1
    )
    after_non_ascii = separators[byte_values[separators - 1] > 127]
    is_start = np.zeros(len(byte_values) + 1, bool)
    is_start[separators] = True
    is_start[
        after_non_ascii[np.isin(byte_values[after_non_ascii - 2], _UNICODE_SPACE_BYTES)]
    ] = False
    return is_start


def _cut(data: bytes, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )
