"""Hierarchical k-means tree with best-bin-first search.

Based on Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data" (2014). The
search keeps all unexplored branches in a single priority queue and always expands the highest-scoring
one next. For inner product search, a node's score is the query's inner product with its centroid plus
a few standard deviations of the inner products within the node, so that nodes with high variance or
large-norm vectors are expanded early enough.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_LLOYD_ITERATIONS = 12
# Number of standard deviations above its node's mean that a near neighbour is expected to score.
_OPTIMISM = 3.0


class KMeansTree(NamedTuple):
    """A tree storing each node's centroid, per-axis standard deviation (`spread`) and `children`. Node 0 is the root.

    `leaf` maps childless nodes to leaf ids. Ids are assigned depth first, so nearby leaves have similar ids.
    """

    centroids: np.ndarray
    spread: np.ndarray
    children: list[range]
    leaf: dict[int, int]

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        branching: int,
        leaf_size: int,
        max_nodes: float = math.inf,
    ) -> "KMeansTree":
        """Split the sample's distinct vectors by k-means until no leaf has more than `leaf_size` of them.

        The largest node is split first, and at most `max_nodes` nodes are created below the root.
        """
        sample = np.unique(sample, axis=0)
        rng = np.random.default_rng(0)
        centroids = [np.zeros(sample.shape[1])]
        spread = [0.0]
        children = [range(0)]
        heap = [(-len(sample), 0, sample)]
        while heap:
            _, node, points = heapq.heappop(heap)
            clusters = _split(
                points,
                min(
                    branching,
                    -(-len(points) // leaf_size),
                    max_nodes + 1 - len(children),
                ),
                rng,
            )
            if len(clusters) < 2:
                continue
            children[node] = range(len(centroids), len(centroids) + len(clusters))
            parent_variance = points.var(axis=0).mean()
            for child, (centroid, members) in zip(children[node], clusters):
                # Small clusters underestimate their variance, so add the parent's as one pseudo-observation.
                spread.append(
                    np.sqrt(
                        ((members - centroid) ** 2).mean()
                        + parent_variance / len(members)
                    )
                )
                centroids.append(centroid)
                children.append(range(0))
                heapq.heappush(heap, (-len(members), child, members))
        return cls(
            np.array(centroids), np.array(spread), children, _assign_leaf_ids(children)
        )

    def grafted(self, subtrees: Mapping[int, "KMeansTree"]) -> "KMeansTree":
        """Return a new tree with each subtree rooted at the leaf whose id is its key in `subtrees`."""
        centroids = [self.centroids]
        spread = [self.spread]
        children = list(self.children)
        for node, leaf_id in self.leaf.items():
            if subtree := subtrees.get(leaf_id):
                offset = len(children) - 1
                children[node], *descendant_ranges = (
                    range(child_ids.start + offset, child_ids.stop + offset)
                    for child_ids in subtree.children
                )
                children += descendant_ranges
                centroids.append(subtree.centroids[1:])
                spread.append(subtree.spread[1:])
        return KMeansTree(
            np.concatenate(centroids),
            np.concatenate(spread),
            children,
            _assign_leaf_ids(children),
        )

    def as_lists(self) -> dict[str, list]:
        """Return the tree as a JSON-serializable dict of lists."""
        return {
            "centroids": self.centroids.tolist(),
            "spread": self.spread.tolist(),
            "children": [
                [child_ids.start, child_ids.stop] for child_ids in self.children
            ],
            "leaves": sorted(self.leaf, key=self.leaf.get),
        }

    @classmethod
    def from_lists(
        cls, centroids: list, spread: list, children: list, leaves: list
    ) -> "KMeansTree":
        leaf_ids = {node: leaf_id for leaf_id, node in enumerate(leaves)}
        return cls(
            np.array(centroids),
            np.array(spread),
            [range(*bounds) for bounds in children],
            leaf_ids,
        )

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id, found by greedily descending to the nearest child."""
        leaf_ids = np.empty(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if child_ids := self.children[node]:
                nearest = _nearest_centroids(
                    points[rows], self.centroids[child_ids.start : child_ids.stop]
                )
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaf_ids[rows] = self.leaf[node]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order, expanding nodes lazily as leaves are consumed."""
        margin = _OPTIMISM * np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            if child_ids := self.children[node]:
                child_slice = slice(child_ids.start, child_ids.stop)
                for branch in zip(
                    (
                        -(self.centroids[child_slice] @ query)
                        - margin * self.spread[child_slice]
                    ).tolist(),
                    child_ids,
                ):
                    heapq.heappush(heap, branch)
            else:
                yield self.leaf[node]


def _assign_leaf_ids(children: list[range]) -> dict[int, int]:
    leaf_ids, stack = {}, [0]
    while stack:
        if child_ids := children[node := stack.pop()]:
            stack += child_ids
        else:
            leaf_ids[node] = len(leaf_ids)
    return leaf_ids


def _split(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run Lloyd's algorithm and return up to `max_clusters` (centroid, assigned points) pairs."""
    if max_clusters < 2:
        return []
    centroids = points[rng.choice(len(points), max_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        membership = (
            _nearest_centroids(points, centroids) == np.arange(len(centroids))[:, None]
        )
        membership = membership[membership.any(axis=1)]
        centroids = membership @ points / membership.sum(axis=1, keepdims=True)
    nearest = _nearest_centroids(points, centroids)
    return [
        (centroids[cluster], points[nearest == cluster])
        for cluster in np.unique(nearest)
    ]


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)
