"""Sliding-window SimHash fingerprints and an index for Hamming radius search.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (CVPR 2012).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, ranges

# Small enough for a batch's bit counts to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 4096
_COMPARISON_BATCH_SIZE = 1 << 20
_MAX_KEY_BITS = 20


def window_fingerprints(
    hashes: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Return the SimHash (bitwise majority) of every sliding window of hashes, for each window size.

    All sizes share the same prefix sums of bit counts. Several counters are packed into one integer;
    an overflow carries into the adjacent counter, but cancels out when the prefix sums are subtracted.
    """
    max_size = max(window_sizes, default=1)
    counter_dtype = np.min_scalar_type(max_size)
    batch_size = max(_WINDOW_BATCH_SIZE, max_size)
    fingerprints = [
        np.empty(max(len(hashes) - size + 1, 0), np.uint64) for size in window_sizes
    ]
    for start in range(0, len(hashes), batch_size):
        batch = hashes[start : start + batch_size + max_size - 1]
        bits = (
            np.unpackbits(batch.view(np.uint8))
            .astype(counter_dtype, copy=False)
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        prefix_sums = np.zeros((len(batch) + 1, bits.shape[1]), np.uint64)
        np.cumsum(bits, axis=0, out=prefix_sums[1:])
        for size, output in zip(window_sizes, fingerprints):
            end_sums = prefix_sums[size : size + batch_size]
            counts = (end_sums - prefix_sums[: len(end_sums)]).view(counter_dtype)
            output[start : start + len(end_sums)] = np.packbits(
                counts > size // 2
            ).view(np.uint64)
    return fingerprints


class HammingIndex:
    """Index for finding all fingerprints within Hamming distance `radius` of a query.

    Fingerprints are split into `radius // 2 + 1` blocks, so any two within the radius differ by at
    most one bit in some block. Each block's hash table indexes a fingerprint under its own key and
    all keys one bit away, so a query needs only one lookup per table.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        num_blocks = radius // 2 + 1
        key_bits = min(64 // num_blocks, _MAX_KEY_BITS)
        self._fingerprints = fingerprints
        self._radius = radius
        self._mask = (1 << key_bits) - 1
        flip_masks = np.append(0, 1 << np.arange(key_bits))
        self._tables = []
        for shift in range(0, 64 // num_blocks * num_blocks, 64 // num_blocks):
            keys = (self._keys(fingerprints, shift)[:, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=1 << key_bits)
            postings = (np.argsort(keys) // len(flip_masks)).astype(np.int32)
            self._tables.append(
                (
                    shift,
                    bucket_sizes > 0,
                    lengths_to_offsets(bucket_sizes).astype(np.int32),
                    postings,
                )
            )

    def near(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, fingerprint indices) within the radius. Pairs are not deduplicated."""
        for shift, is_occupied, offsets, postings in self._tables:
            keys = self._keys(queries, shift)
            hits = np.flatnonzero(is_occupied[keys])
            starts = offsets[keys[hits]]
            lengths = offsets[keys[hits] + 1] - starts
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(lengths) // _COMPARISON_BATCH_SIZE))
                + 1
            )
            for batch_hits, batch_starts, batch_lengths in zip(
                *(np.split(values, split_points) for values in (hits, starts, lengths))
            ):
                query_idx = np.repeat(batch_hits, batch_lengths)
                candidate_idx = postings[ranges(batch_starts, batch_lengths)]
                matches = np.flatnonzero(
                    np.bitwise_count(
                        queries[query_idx] ^ self._fingerprints[candidate_idx]
                    )
                    <= self._radius
                )
                yield query_idx[matches], candidate_idx[matches]

    def _keys(self, fingerprints: np.ndarray, shift: int) -> np.ndarray:
        return fingerprints.view(np.int64) >> shift & self._mask
