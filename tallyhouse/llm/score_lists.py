"""What one tile of vectors does in each phase of the threshold search. `top_k` has the job.

The lists hold doubles, which are exact for all but huge components. Every comparison leaves a margin
for their rounding, and the scores that count are computed with integers as wide as they need.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.vectors import top_k_per_query

_ENTRY_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 13
# The longest vectors of a tile are scored first. Their best scores tell how short a vector can still matter.
_LEADING_SHARE = 64
# Products of components under this size stay finite.
_MAX_COMPONENT = 2.0**480


class ListHeads(NamedTuple):
    """By list and query: the `rows` and `entries` at its head, and a `bound` on the entries that follow.

    Only a query's first `reach` vectors are in its lists. The rest are too short to be among its best.
    """

    rows: np.ndarray
    entries: np.ndarray
    bound: np.ndarray
    reach: np.ndarray


class Vectors(NamedTuple):
    """Whole numbers as doubles, from the longest vector to the shortest."""

    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, matrix: np.ndarray) -> "Vectors":
        if np.abs(matrix).max(initial=0) >= _MAX_COMPONENT:
            raise ValueError("a component is too large to be multiplied")
        lengths = np.linalg.norm(matrix, axis=1)
        order = np.argsort(-lengths, kind="stable")
        return cls(ids[order], matrix[order], lengths[order])


@dataclass
class ScoreLists:
    """The lists of some queries over one tile. `computed` counts the entries that have been worked out."""

    queries: Vectors
    tile: Vectors
    k: int
    lists: int
    skip_own_id: bool
    computed: int = 0

    def gather(self, depth: int) -> tuple[ListHeads, np.ndarray]:
        """Phase 1: the heads of all lists, and for each query k scores that as many vectors surely reach."""
        count = len(self.queries.ids)
        depth = min(max(depth, self.k), len(self.tile.ids))
        shape = (self.lists, count, depth)
        heads = ListHeads(
            np.zeros(shape, np.uint16),
            np.full(shape, -np.inf),
            np.full(shape[:2], -np.inf),
            self._reach(),
        )
        surely = np.full((count, self.k), -np.inf)
        by_reach = np.argsort(heads.reach)
        for asking in self._in_steps(by_reach):
            heads.reach[asking] = reach = heads.reach[asking].max()
            entries = [
                self._entries(number, asking, reach) for number in range(self.lists)
            ]
            is_head = np.zeros((len(asking), reach), bool)
            kept = min(depth, reach)
            for number, own in enumerate(entries):
                rows = np.argpartition(own, -kept, axis=1)[:, -kept:]
                heads.rows[number, asking, :kept] = rows
                heads.entries[number, asking, :kept] = values = np.take_along_axis(
                    own, rows, axis=1
                )
                heads.bound[number, asking] = (
                    values.min(axis=1) if kept < reach else -np.inf
                )
                np.put_along_axis(is_head, rows, True, axis=1)
            query, row = np.nonzero(is_head)
            completed = np.full((len(asking), self.lists * kept + self.k), -np.inf)
            place = np.arange(len(query)) - np.searchsorted(query, query)
            completed[query, place] = sum(
                own[query, row] for own in entries
            ) - self._margin(asking[query], row)
            surely[asking] = np.sort(completed, axis=1)[:, -self.k :]
        return heads, surely

    def resolve(
        self, heads: ListHeads, cutoffs: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Phases 2 and 3: of the vectors that may reach a query's cutoff, its best as (query, id, exact score)."""
        for asking in self._in_steps(np.arange(len(self.queries.ids))):
            query, row = self._survivors(
                heads, asking, cutoffs[asking] - self._margin(asking, 0)
            )
            self.computed += self.lists * len(query)
            yield top_k_per_query(
                query, self.tile.ids[row], self._exact_scores(query, row), self.k
            )

    def _survivors(
        self, heads: ListHeads, asking: np.ndarray, cutoff: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """A vector that reaches the cutoff has an equal share of it in some list, so those entries suffice."""
        threshold = cutoff / self.lists
        size = len(self.tile.ids)
        is_hopeful = heads.entries[:, asking].max(axis=2).sum(axis=0) >= cutoff
        sent = []
        for number in range(self.lists):
            # Only a list whose head ends above the threshold has to be scored again.
            bound = heads.bound[number, asking]
            entries = heads.entries[number, asking]
            goes_on = is_hopeful & (bound >= threshold) & (bound > -np.inf)
            query, place = np.nonzero(
                (is_hopeful & ~goes_on)[:, None] & _meets_threshold(entries, threshold)
            )
            found = [
                (
                    query * size + heads.rows[number, asking[query], place],
                    entries[query, place],
                )
            ]
            if len(again := np.flatnonzero(goes_on)):
                entries = self._entries(
                    number, asking[again], heads.reach[asking[again]].max()
                )
                query, row = np.nonzero(_meets_threshold(entries, threshold[again]))
                found.append((again[query] * size + row, entries[query, row]))
            sent.append(list(map(np.concatenate, zip(*found))))

        pairs = np.unique(np.concatenate([pair for pair, _ in sent]))
        query, row = np.divmod(pairs, size)
        at_most = np.tile(threshold[query], (self.lists, 1))
        for known, (pair, entries) in zip(at_most, sent):
            known[np.searchsorted(pairs, pair)] = entries
        survives = at_most.sum(axis=0) >= cutoff[query]
        return asking[query[survives]], row[survives]

    def _reach(self) -> np.ndarray:
        """For each query, how many vectors are long enough to beat its k-th best among the longest few."""
        size = len(self.tile.ids)
        leading = max(len(self.tile.ids) // _LEADING_SHARE, 2 * self.k)
        reach = np.full(len(self.queries.ids), size)
        if 4 * leading > size or 2 * self.tile.lengths[-1] > self.tile.lengths[0]:
            return reach
        for asking in self._in_steps(np.flatnonzero(self.queries.lengths)):
            scores = sum(
                self._entries(number, asking, leading) for number in range(self.lists)
            )
            to_beat = np.partition(scores, -self.k, axis=1)[
                :, -self.k
            ] - 2 * self._margin(asking, 0)
            reach[asking] = np.searchsorted(
                -self.tile.lengths, -to_beat / self.queries.lengths[asking], "right"
            )
        return reach

    def _entries(self, number: int, asking: np.ndarray, reach: int) -> np.ndarray:
        """One list of some queries over the first vectors, with minus infinity for a query's own id."""
        self.computed += len(asking) * int(reach)
        width = self.tile.matrix.shape[1]
        own = slice(number * width // self.lists, (number + 1) * width // self.lists)
        entries = self.queries.matrix[asking, own] @ self.tile.matrix[:reach, own].T
        if self.skip_own_id:
            entries[self.queries.ids[asking, None] == self.tile.ids[:reach]] = -np.inf
        return entries

    def _exact_scores(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        is_wide = self.queries.lengths[query] * self.tile.lengths[row] >= 2.0**52
        scores = np.zeros(len(query), object if is_wide.any() else np.int64)
        for pairs in (np.flatnonzero(~is_wide), np.flatnonzero(is_wide)):
            for part in (
                pairs[first : first + _PAIR_BATCH_SIZE]
                for first in range(0, len(pairs), _PAIR_BATCH_SIZE)
            ):
                factors = self.queries.matrix[query[part]], self.tile.matrix[row[part]]
                if is_wide[part[0]]:
                    scores[part] = np.multiply(
                        *map(np.frompyfunc(int, 1, 1), factors)
                    ).sum(axis=1)
                else:
                    scores[part] = np.einsum("ij,ij->i", *factors).astype(np.int64)
        return scores

    def _margin(self, query: np.ndarray, row: np.ndarray | int) -> np.ndarray:
        """More than rounding can change a score by. The margin of row 0 holds for all rows."""
        roundings = self.tile.matrix.shape[1] + self.lists
        return (
            self.queries.lengths[query] * self.tile.lengths[row] * roundings * 2.0**-50
        )

    def _in_steps(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        step = _ENTRY_BATCH_SIZE // (self.lists * len(self.tile.ids)) + 1
        return (queries[first : first + step] for first in range(0, len(queries), step))


def _meets_threshold(entries: np.ndarray, threshold: np.ndarray) -> np.ndarray:
    return (entries >= threshold[:, None]) & (entries > -np.inf)
