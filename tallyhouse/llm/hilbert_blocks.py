"""Exact, block-wise nearest-codeword search for large batches of low-dimensional integer vectors.

Points are sorted along a Hilbert curve and split into fixed-size blocks, so each block has a small
bounding box. A block's reference codeword is the one that minimizes the distance to the farthest corner
of the box. A codeword is pruned if it is farther away than the reference even at its most favourable
corner, since it cannot be nearest anywhere in the box. The remaining candidates form the block's
*shortlist*. A block with one candidate is aggregated from its precomputed sum without reading any points.
Unlike a tree, this flat index is built with a single sort and searched with vectorized operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.vectors import integer_type, magnitude

BLOCK_POINTS = 32

_KEY_BITS, _AXIS_BITS = 63, 8


class HilbertBlocks(NamedTuple):
    """`points` indexed by (axis, block, offset), with their Hilbert sort `order`. The last block is edge-padded.

    `low`, `high` and `sums` are indexed by (axis, block) and hold the bounding box and the sum excluding padding.
    """

    points: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "HilbertBlocks":
        """Build the blocks from an integer matrix with at least one row."""
        order = np.argsort(hilbert_keys(points), kind="stable").astype(
            np.min_scalar_type(len(points) - 1)
        )
        sorted_points = points[order].T
        sums = np.add.reduceat(
            sorted_points,
            np.arange(0, len(points), BLOCK_POINTS),
            axis=1,
            dtype=np.int64,
        )
        padded = np.pad(
            sorted_points, [(0, 0), (0, -len(points) % BLOCK_POINTS)], "edge"
        )
        blocks = padded.reshape(len(sorted_points), -1, BLOCK_POINTS)
        return cls(blocks, order, blocks.min(axis=2), blocks.max(axis=2), sums)

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Return a (block, codeword) mask of the codewords that may be nearest, or tied, within each bounding box."""
        dtype = self._kernel_type(codebook)
        bounds = np.stack([self.low, self.high], axis=1).astype(dtype)[..., None]
        max_distances, min_excess = np.zeros(
            (2, self.low.shape[1], len(codebook)), dtype
        )
        for axis_bounds, coords in zip(bounds, codebook.astype(dtype).T):
            max_distances += np.maximum(*(axis_bounds - coords) ** 2)
        reference = max_distances.argmin(axis=1, keepdims=True)
        for axis_bounds, coords in zip(bounds, codebook.astype(dtype).T):
            min_excess += np.minimum(
                *(axis_bounds - coords) ** 2 - (axis_bounds - coords[reference]) ** 2
            )
        return min_excess <= 0

    def totals(self, codebook: np.ndarray) -> np.ndarray:
        """Return one row per codeword: the number of points nearest to it, followed by their coordinate sums."""
        is_candidate = self.shortlists(codebook)
        totals = np.zeros((len(codebook), codebook.shape[1] + 1), np.int64)
        is_valid = np.arange(self.points[0].size).reshape(-1, BLOCK_POINTS) < len(
            self.order
        )
        has_one_candidate = is_candidate.sum(axis=1) == 1
        block_totals = np.column_stack([is_valid.sum(axis=1), self.sums.T])
        np.add.at(
            totals,
            is_candidate[has_one_candidate].argmax(axis=1),
            block_totals[has_one_candidate],
        )
        for block_ids, codes, _ in self._evaluated(
            codebook, is_candidate & ~has_one_candidate[:, None]
        ):
            mask = is_valid[block_ids]
            for column, values in zip(totals.T, [mask, *self.points[:, block_ids]]):
                np.add.at(column, codes[mask], values[mask].astype(np.int64))
        return totals

    def encoded(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest codeword index and squared distance, in input order. Ties use the lower index."""
        codes, errors = (
            np.empty(self.points[0].shape, dtype)
            for dtype in (np.int64, self._kernel_type(codebook))
        )
        for block_ids, block_codes, block_errors in self._evaluated(
            codebook, self.shortlists(codebook)
        ):
            codes[block_ids], errors[block_ids] = block_codes, block_errors
        inverse_order = np.argsort(self.order, kind="stable")
        return codes.ravel()[inverse_order], errors.ravel()[inverse_order]

    def _evaluated(
        self, codebook: np.ndarray, is_candidate: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Batch blocks by candidate count and yield (block ids, nearest codeword indices, squared distances)."""
        dtype = self._kernel_type(codebook)
        candidate_counts = is_candidate.sum(axis=1)
        for count in np.unique(candidate_counts[candidate_counts > 0]):
            block_ids = np.flatnonzero(candidate_counts == count)
            points = self.points[:, block_ids].astype(dtype)
            candidates = np.nonzero(is_candidate[block_ids])[1].reshape(-1, count)
            codes = errors = None
            for candidate in candidates.T:
                distances = (
                    (points - codebook[candidate].T[:, :, None].astype(dtype)) ** 2
                ).sum(axis=0, dtype=dtype)
                if errors is None:
                    codes = np.broadcast_to(candidate[:, None], distances.shape)
                    errors = distances
                else:
                    codes = np.where(distances < errors, candidate[:, None], codes)
                    errors = np.minimum(distances, errors)
            yield block_ids, codes, errors

    def _kernel_type(self, codebook: np.ndarray) -> type:
        """Return the smallest integer type that holds every squared distance without overflow."""
        span = max(magnitude(self.low), magnitude(self.high)) + magnitude(codebook)
        return integer_type(span**2 * len(self.low))


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """Return each point's Hilbert index on a grid that covers all the points.

    Based on Skilling, "Programming the Hilbert curve" (2004). The grid has up to 256 cells per axis,
    or fewer if the key would overflow. Only the first 63 dimensions are used.
    """
    axes = points[:, :_KEY_BITS].T.astype(np.int64)
    bits = min(_AXIS_BITS, _KEY_BITS // len(axes))
    axes -= axes.min(axis=1, keepdims=True)
    axes = np.ascontiguousarray(
        axes >> max(int(axes.max()).bit_length() - bits, 0), np.uint8
    )

    # Starting at the most significant bit, rotate and reflect the lower bits to match their cell's orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_mask
            swap_mask = (axes[0] ^ axis) & (low_mask ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask

    # The interleaved bits are the Gray code of the Hilbert index.
    keys = np.zeros(len(points), np.int64)
    parity = np.zeros(len(points), np.uint8)
    for level in reversed(range(bits)):
        for axis in axes:
            parity ^= axis >> level & 1
            keys = keys << 1 | parity
    return keys
