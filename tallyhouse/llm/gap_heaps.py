"""Per-cluster min-heaps that track which vectors may be reassigned in a k-means iteration.

Based on Hamerly and Drake, "Accelerating Lloyd's algorithm for k-means clustering" (2015). A vector's
*gap* is a lower bound on its distance to any other centroid minus an upper bound on the distance to its
own. Its assignment cannot change while the gap is positive. An iteration shrinks a cluster's gaps by at
most the cluster's *drift*: the shift of its centroid plus the largest shift of any other centroid.

Gaps therefore never need updating. A vector's heap key is its gap plus the cumulative drift when the gap
was computed, and it expires once the cumulative drift reaches that key. All bounds are conservatively
rounded to integers, so the assignments exactly match a brute-force search over all centroids.
"""

import heapq
from dataclasses import dataclass
from itertools import chain

import numpy as np

from tallyhouse.llm.vectors import MAX_TILE_ROWS, integer_type, magnitude

# Fixed-point scale of the bounds, in steps per unit of distance.
_RESOLUTION = 16
# Safety margin that exceeds the relative error of the square root of a rounded value.
_ROUNDING = 2.0**-48
# Heap entries are packed as key * MAX_TILE_ROWS + row. Clamping a key is safe: it only expires early.
_MAX_KEY = (1 << 62) // MAX_TILE_ROWS
_DISTANCE_BATCH_SIZE = 1 << 20


@dataclass
class GapHeaps:
    """K-means state for one tile. Each cluster has a heap and a `totals` row: its count, then its coordinate sums."""

    heaps: list[list[int]]
    totals: np.ndarray

    @classmethod
    def unassigned(cls, points: np.ndarray, num_clusters: int) -> "GapHeaps":
        """Create the initial state, with every vector in the first cluster and already expired."""
        totals = np.zeros((num_clusters, points.shape[1] + 1), np.int64)
        totals[0] = len(points), *points.sum(axis=0, dtype=np.int64)
        return cls(
            [list(range(len(points))), *([] for _ in range(num_clusters - 1))], totals
        )

    @classmethod
    def from_entries(cls, entries: np.ndarray, totals: np.ndarray) -> "GapHeaps":
        return cls(
            [heap.tolist() for heap in np.split(entries, np.cumsum(totals[:-1, 0]))],
            totals.copy(),
        )

    def entries(self) -> np.ndarray:
        """Concatenate all heaps into one array, preserving heap order."""
        return np.fromiter(chain.from_iterable(self.heaps), np.int64)

    def clusters(self) -> np.ndarray:
        """Return the cluster label of each vector."""
        return np.repeat(np.arange(len(self.heaps)), self.totals[:, 0])[
            np.argsort(self.entries() % MAX_TILE_ROWS)
        ]

    def reassign(
        self, points: np.ndarray, centroids: np.ndarray, drift: np.ndarray
    ) -> int:
        """Move each expired vector to the heap of its nearest centroid and return how many had expired."""
        expired = [
            self._pop_expired(heap, int(cluster_drift))
            for heap, cluster_drift in zip(self.heaps, drift)
        ]
        rows = np.fromiter(chain.from_iterable(expired), np.int64) % MAX_TILE_ROWS
        old_labels = np.repeat(np.arange(len(expired)), list(map(len, expired)))
        batch_size = _DISTANCE_BATCH_SIZE // len(centroids) + 1
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            batch_old_labels = old_labels[start : start + batch_size]
            new_labels, gaps = _nearest_and_gap(points[batch_rows], centroids)
            entries = (
                np.minimum(gaps + drift[new_labels], _MAX_KEY) * MAX_TILE_ROWS
                + batch_rows
            )
            for cluster, entry in zip(new_labels.tolist(), entries.tolist()):
                heapq.heappush(self.heaps[cluster], entry)
            changed = np.flatnonzero(new_labels != batch_old_labels)
            deltas = np.column_stack(
                [np.ones(len(changed), np.int64), points[batch_rows[changed]]]
            )
            np.subtract.at(self.totals, batch_old_labels[changed], deltas)
            np.add.at(self.totals, new_labels[changed], deltas)
        return len(rows)

    @staticmethod
    def _pop_expired(heap: list[int], drift: int) -> list[int]:
        expired = []
        min_valid_entry = (drift + 1) * MAX_TILE_ROWS
        while heap and heap[0] < min_valid_entry:
            expired.append(heapq.heappop(heap))
        return expired


def accumulate_drift(
    drift: np.ndarray, old_centroids: np.ndarray, new_centroids: np.ndarray
) -> np.ndarray:
    """Return each cluster's cumulative drift after a centroid update."""
    shifts = _upper_bound(
        ((new_centroids - old_centroids).astype(np.float64) ** 2).sum(axis=1)
    )
    largest, second_largest = np.sort(np.append(shifts, 0))[[-1, -2]]
    return np.minimum(
        drift + shifts + np.where(shifts == largest, second_largest, largest), _MAX_KEY
    ).astype(np.int64)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return exact squared point-to-centroid distances. float64 is by far the fastest, and is exact below 2**53."""
    bound = (magnitude(points) + magnitude(centroids)) ** 2 * points.shape[1]
    dtype = np.float64 if bound < 1 << 53 else integer_type(bound)
    points = points.astype(dtype)
    centroids = centroids.astype(dtype)
    return (
        (points**2).sum(axis=1, keepdims=True)
        - 2 * (points @ centroids.T)
        + (centroids**2).sum(axis=1)
    )


def _nearest_and_gap(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = squared_distances(points, centroids)
    nearest = distances.argmin(axis=1)
    rows = np.arange(len(points))
    distances = distances.astype(np.float64)
    upper = _upper_bound(distances[rows, nearest])
    distances[rows, nearest] = np.inf
    lower = np.floor(np.sqrt(distances.min(axis=1)) * _RESOLUTION * (1 - _ROUNDING))
    return nearest, np.clip(lower - upper, 0, _MAX_KEY).astype(np.int64)


def _upper_bound(squared: np.ndarray) -> np.ndarray:
    return np.ceil(np.sqrt(squared) * _RESOLUTION * (1 + _ROUNDING))
