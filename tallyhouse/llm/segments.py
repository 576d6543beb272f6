"""Pigeonhole signatures for the Jaccard similarity join.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins"
(VLDB 2015). Sets are grouped into bands by size, and each band hash-partitions the shingle universe
into its own number of segments. Two similar sets differ in at most H shingles. If a budget of H + 1
units is allocated over one set's segments, with 0, 1 or 2 each, then in some segment the sets differ
by less than its allocation: they either match exactly there or differ by a single shingle deletion.
"""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tallyhouse.llm.arrays import lengths_to_offsets, hash64, get_parent_indices, ranges


class SizeBands:
    """Set size bands for a similarity threshold. Similar sets fall in the same band or in adjacent bands."""

    def __init__(self, threshold: float):
        ratio = Fraction(str(threshold)).limit_denominator(10_000)
        if not Fraction(1, 10) <= ratio <= 1:
            raise ValueError("the similarity threshold must be from 0.1 to 1")
        self.threshold = ratio
        self._over = ratio.numerator
        self._under = ratio.denominator
        edges = [1]
        while edges[-1] < 1 << 31:
            edges.append(int(edges[-1] * max(Fraction(3, 2), 1 / ratio)) + 1)
        self.lowest = np.array(edges[:-1])
        self.highest = np.array(edges[1:]) - 1
        # Use 25% more segments than the pigeonhole principle requires, so a set can skip its frequent ones.
        self.segments = (
            5 * (self.distance(self.highest, self.largest_partner(self.highest)) + 1)
            + 3
        ) // 4

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * self._under // self._over

    def distance(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of these sizes."""
        return (
            (size + other_size)
            * (self._under - self._over)
            // (self._under + self._over)
        )

    def are_similar(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return intersection * self._under >= union * self._over


@dataclass(frozen=True)
class SegmentedSets:
    """A batch of sets partitioned into segments.

    Each set has a primary *assignment* to its own band, and is replicated to the band below
    (`is_guest`) if that band could contain a similar set. Empty sets have no assignments.
    """

    # Per assignment: the set index, whether it is a replica, and its segment offsets.
    owner: np.ndarray
    is_guest: np.ndarray
    bounds: np.ndarray
    # Per assignment: H for any candidate in this band, and for candidates no larger than the set.
    distance_to_any: np.ndarray
    distance_to_smaller: np.ndarray
    # Per segment: the signature of its band, index and shingles.
    whole: np.ndarray
    # Per shingle of an assignment: its segment, and that segment's signature with the shingle deleted.
    segment: np.ndarray
    shortened: np.ndarray


def deduplicate_shingles(
    shingles: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles and their offsets. Sorts `shingles` in place."""
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    unique_idx = np.flatnonzero(is_new[:-1])
    return shingles[unique_idx], np.searchsorted(unique_idx, bounds)


def segment_sets(
    hashes: np.ndarray, set_bounds: np.ndarray, bands: SizeBands
) -> SegmentedSets:
    """Partition sets of shingle hashes into segments and compute their signatures.

    A signature is a sum of hashes, so deleting a shingle just subtracts its hash.
    """
    sizes = np.diff(set_bounds)
    primary_band = np.searchsorted(bands.lowest, sizes, "right") - 1
    primaries = np.flatnonzero(sizes)
    replicas = np.flatnonzero(
        (primary_band > 0)
        & (sizes <= bands.largest_partner(bands.highest[primary_band - 1]))
    )
    set_idx = np.append(primaries, replicas)
    is_replica = np.repeat([False, True], [len(primaries), len(replicas)])
    band = primary_band[set_idx] - is_replica
    size = sizes[set_idx]

    n_segments = bands.segments[band]
    bounds = lengths_to_offsets(n_segments)
    shingles = hashes[ranges(set_bounds[set_idx], size)]
    segment = (
        (shingles >> 32) * np.repeat(n_segments.astype(np.uint64), size) >> 32
    ).view(np.int64)
    segment += np.repeat(bounds[:-1], size)
    signatures = hash64(ranges(band << 40, n_segments))
    np.add.at(signatures, segment, shingles)
    return SegmentedSets(
        owner=set_idx,
        is_guest=is_replica,
        bounds=bounds,
        distance_to_any=bands.distance(
            size, np.where(is_replica, bands.highest[band], bands.largest_partner(size))
        ),
        distance_to_smaller=bands.distance(size, np.minimum(size, bands.highest[band])),
        whole=signatures.view(np.int64),
        segment=segment,
        shortened=(signatures[segment] - shingles).view(np.int64),
    )


def allocate_segment_budget(
    sets: SegmentedSets, first_cost: np.ndarray, second_cost: np.ndarray
) -> np.ndarray:
    """Greedily allocate H + 1 units per band assignment, cheapest first, giving each segment 0, 1 or 2.

    The costs are for a segment's first and second units. The second is never allocated before the first.
    """
    cost = np.append(first_cost, np.maximum(first_cost, second_cost))
    cost_order = np.lexsort((cost, np.tile(get_parent_indices(sets.bounds), 2)))
    selected = cost_order[ranges(2 * sets.bounds[:-1], sets.distance_to_smaller + 1)]
    return np.bincount(selected % len(first_cost), minlength=len(first_cost))
