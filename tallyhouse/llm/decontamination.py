"""Detect benchmark items quoted in documents, to prevent evaluation data from leaking into training data.

A sliding window moves over each document one word at a time. A window is a candidate if its SimHash is
within a few bits of one of an item's fingerprints, and candidates are verified by exact shingle comparison.
The window size is the shortest span of the item that can count as a quotation, rounded down by at most
20% so that a few sizes cover all items. Every window of each item is indexed, so a verbatim quotation
matches a fingerprint exactly and is always found. An edited quotation is found as long as one of its
windows is within the Hamming radius.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and layout.
In Chinese, Japanese, Thai and other scripts without spaces, each character is a word.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat, expr, sort_array

from tallyhouse.llm.arrays import factorize_rows, ranges
from tallyhouse.llm.simhash import HammingIndex, window_fingerprints
from tallyhouse.llm.tables import written, materialize_with_metrics
from tallyhouse.llm.words import Words, slice_by_bytes, sanitize_text

_MATCHES_TYPE = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"
_MATCHES_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "item_id": pa.int64(),
            "similarity": pa.float64(),
            "first_word": pa.int64(),
            "n_words": pa.int64(),
        }
    )
)
# Insertions and deletions shift a quotation, so inexact matches at most _NEAR_MISS below the similarity
# threshold are rescored at offsets of up to _SHIFT words in either direction.
_NEAR_MISS, _SHIFT = 0.2, 4


@dataclass(frozen=True)
class QuotationRule:
    """Criteria for matching a document window to a benchmark item.

    Similarity is weighted containment: the weight of the item's distinct shingles found in the window,
    divided by their total weight. Shingles are IDF-weighted across items, so a shared question template
    contributes little. `radius` is the maximum Hamming distance between candidate 64-bit fingerprints.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    radius: int = 7


def find_quotations(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: QuotationRule = QuotationRule(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    block_words: int = 1_000_000,
) -> DataFrame:
    """Add a `quotations` column listing the benchmark items each document quotes, sorted by integer item id.

    Each match has the `item_id` and the `similarity`, `first_word` (zero-based) and `n_words` of its best
    window, with ties going to the earliest. Texts are searched in full, regardless of length. Null or
    empty texts and items without words never match. An item shorter than a shingle must appear in
    full. Items are deduplicated, and a null item id is reported as null. An existing `quotations`
    column is replaced, and all other columns pass through.

    Documents are not shuffled. Items are broadcast in blocks of about `block_words` words, and each
    block requires one pass over the documents.
    """
    if not 0 <= rule.radius < 32:
        raise ValueError("the radius must be from 0 to 31 bits")
    # Filtering before materializing would rerun the tokenizer UDF in a second Python worker that stays alive on its executor.
    tokenized_df = benchmark.select(
        col(item_id_column).cast("bigint"), _words(item_text_column)
    ).toDF("item_id", "words")
    items, metrics = materialize_with_metrics(
        tokenized_df.distinct(),
        items="count_if(size(words) > 0)",
        words="coalesce(sum(size(words)), 0)",
    )
    items = items.filter("size(words) > 0")
    weighted_df = _with_idf_weights(items, metrics["items"], rule.shingle_words)
    num_blocks = metrics["words"] // block_words + 1
    for block_idx in range(num_blocks):
        block_df = weighted_df.filter(
            f"pmod(xxhash64(item_id, text), {num_blocks}) = {block_idx}"
        )
        matches = _match_quotations(block_df, rule, sanitize_text(text_column))
        if block_idx:
            docs = written(docs)
            matches = concat("quotations", matches)
        docs = docs.withColumn("quotations", sort_array(matches))
    return docs


def _words(column: str) -> Column:
    @arrow_udf("array<string>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = Words.alphanumeric(texts)
        return pa.array(
            map(words.passage, words.bounds[:-1], words.bounds[1:]),
            pa.list_(pa.string()),
        )

    return tokenize(sanitize_text(column))


def _with_idf_weights(items: DataFrame, num_items: int, width: int) -> DataFrame:
    """Return each item's `text` and a map of its distinct `shingles` to their IDF weights across all items."""
    starts_expr = f"sequence(1, greatest(size(words) - {width} + 1, 1))"
    shingles_df = items.selectExpr(
        "struct(item_id, xxhash64(words) AS digest) AS item",
        f"explode(array_distinct(transform({starts_expr}, at -> array_join(slice(words, at, {width}), ' ')))) AS shingle",
    )
    weights_df = shingles_df.groupBy("shingle").agg(
        expr(f"bigint(1000 * log2(1 + {num_items} / count(*))) AS weight")
    )
    return (
        shingles_df.join(weights_df, "shingle")
        .groupBy("item")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(binary(shingle), weight))) AS shingles"
            )
        )
        .join(
            items.selectExpr("struct(item_id, xxhash64(words) AS digest) AS item", "*"),
            "item",
        )
        .selectExpr("item_id", "array_join(words, ' ') AS text", "shingles")
    )


def _match_quotations(items: DataFrame, rule: QuotationRule, text: Column) -> Column:
    # Workers cache broadcast values across tasks, so each worker builds the index only once.
    items_bc = items.sparkSession.sparkContext.broadcast({"items": items.toArrow()})

    @arrow_udf(_MATCHES_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        if "index" not in items_bc.value:
            items_bc.value["index"] = _ItemIndex(items_bc.value["items"], rule)
        index = items_bc.value["index"]
        return pa.array(
            [
                matches
                for chunk in slice_by_bytes(texts)
                for matches in index.search(texts[chunk])
            ],
            _MATCHES_ARROW_TYPE,
        )

    return search(text)


def _round_window_sizes(lengths: np.ndarray) -> np.ndarray:
    """Round each length down to a scale of sizes about 25% apart. Sizes are odd to avoid ties in SimHash bits."""
    sizes = [1]
    while sizes[-1] < lengths.max(initial=0):
        sizes.append(max(sizes[-1] + 2, sizes[-1] * 5 // 4 | 1))
    return np.array(sizes)[np.searchsorted(sizes, lengths, "right") - 1]


class _ItemIndex:
    """An index of the window fingerprints of a block of benchmark items, grouped by window size."""

    def __init__(self, items: pa.Table, rule: QuotationRule):
        self._items, self._rule = items, rule
        words = Words.between_blanks(items["text"].combine_chunks())
        hashes = words.hashes()
        self._lengths = np.diff(words.bounds)
        max_missing_words = (1 - rule.min_similarity) * np.maximum(
            self._lengths - rule.shingle_words, 0
        )
        window_sizes = _round_window_sizes(
            self._lengths - np.ceil(max_missing_words).astype(np.int64)
        )
        self._by_size = {}
        for size in np.unique(window_sizes).tolist():
            item_indices = np.flatnonzero(window_sizes == size)
            window_counts = self._lengths[item_indices] - size + 1
            window_items = np.repeat(item_indices, window_counts)
            offsets = ranges(0, window_counts)
            (fingerprints,) = window_fingerprints(hashes, [size])
            self._by_size[size] = (
                HammingIndex(
                    fingerprints[words.bounds[window_items] + offsets], rule.radius
                ),
                window_items,
                offsets,
            )

    def search(self, texts: pa.Array) -> list[list[dict]]:
        words = Words.alphanumeric(texts)
        candidate_starts = defaultdict(set)
        for text_idx, item_idx, start in self._candidates(words):
            candidate_starts[text_idx, item_idx].add(start)
        matches = [[] for _ in range(len(texts))]
        for (text_idx, item_idx), starts in candidate_starts.items():
            best = self._best_window(words, text_idx, item_idx, sorted(starts))
            if self._rule.min_similarity - _NEAR_MISS <= best["similarity"] < 1:
                nearby_starts = range(
                    max(best["first_word"] - _SHIFT, 0), best["first_word"] + _SHIFT + 1
                )
                best = self._best_window(
                    words,
                    text_idx,
                    item_idx,
                    [words.bounds[text_idx] + start for start in nearby_starts],
                )
            if best["similarity"] >= self._rule.min_similarity:
                matches[text_idx].append(best)
        return matches

    def _candidates(self, words: Words) -> Iterator[list[int]]:
        """Yield [text index, item index, implied start position] for window pairs within the Hamming radius."""
        fingerprints = window_fingerprints(words.hashes(), list(self._by_size))
        for probes, (size, (index, window_items, offsets)) in zip(
            fingerprints, self._by_size.items()
        ):
            for window_start, match_idx in index.near(probes):
                text_idx = np.searchsorted(words.bounds, window_start, "right") - 1
                start = np.maximum(
                    window_start - offsets[match_idx], words.bounds[text_idx]
                )
                within_text = window_start + size <= words.bounds[text_idx + 1]
                yield from factorize_rows(
                    np.column_stack([text_idx, window_items[match_idx], start])[
                        within_text
                    ]
                )[0].tolist()

    def _best_window(
        self, words: Words, text_idx: int, item_idx: int, starts: list[int]
    ) -> dict:
        weights = dict(self._items["shingles"][item_idx].as_py())
        item_length = int(self._lengths[item_idx])
        width = min(self._rule.shingle_words, item_length)
        total_weight = sum(weights.values())
        best = {"item_id": self._items["item_id"][item_idx].as_py(), "similarity": -1.0}
        for start in starts:
            window = words.passage(
                start, min(start + item_length, words.bounds[text_idx + 1])
            )
            shingles = {
                b" ".join(window[i : i + width]) for i in range(len(window) - width + 1)
            }
            similarity = (
                sum(weights.get(shingle, 0) for shingle in shingles) / total_weight
            )
            if similarity > best["similarity"]:
                best |= {
                    "similarity": similarity,
                    "first_word": start - words.bounds[text_idx],
                    "n_words": len(window),
                }
            if similarity == 1:
                break
        return best
