"""Streaming top-k inner product search for a batch of queries."""

import numpy as np

from tallyhouse.llm.vectors import top_k_per_query

_SCORE_BATCH_SIZE = 1 << 20
_PAIR_BATCH_SIZE = 1 << 13


class TopKAccumulator:
    """Tracks the top `k` vectors for each query, excluding any with the query's own id.

    Candidates are selected with a matrix product, whose rounding depends on a vector's position in the
    matrix. Every candidate that could reach the top k within that error is therefore rescored by
    sequential summation, so identical vectors tie exactly regardless of partitioning.
    """

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._error = (
            np.linalg.norm(queries, axis=1) * (queries.shape[1] + 2) * 2.0**-51
        )
        self._least_scores = np.full((len(queries), k), -np.inf)
        self._found = [[np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]]
        self._waiting = 0

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, vectors: np.ndarray
    ) -> None:
        """Score `vectors` against the queries at `query_indices`. Each query-vector pair must be offered at most once."""
        norms = np.linalg.norm(vectors, axis=1)
        batch_size = _SCORE_BATCH_SIZE // (len(ids) + self._k) + 1
        for batch_indices in (
            query_indices[start : start + batch_size]
            for start in range(0, len(query_indices), batch_size)
        ):
            scores = self._queries[batch_indices] @ vectors.T
            error = self._error[batch_indices, None] * norms
            is_not_self = self._query_ids[batch_indices, None] != ids
            lower_bounds = np.hstack(
                [
                    self._least_scores[batch_indices],
                    np.where(is_not_self, scores - error, -np.inf),
                ]
            )
            self._least_scores[batch_indices] = top_bounds = np.partition(
                lower_bounds, -self._k, axis=1
            )[:, -self._k :]
            pair_queries, pair_vectors = np.nonzero(
                is_not_self & (scores + error >= top_bounds[:, :1])
            )
            for start in range(0, len(pair_queries), _PAIR_BATCH_SIZE):
                query_rows = batch_indices[
                    pair_queries[start : start + _PAIR_BATCH_SIZE]
                ]
                vector_rows = pair_vectors[start : start + _PAIR_BATCH_SIZE]
                self._found.append(
                    [
                        query_rows,
                        ids[vector_rows],
                        np.cumsum(
                            self._queries[query_rows] * vectors[vector_rows], axis=1
                        )[:, -1]
                        + 0,
                    ]
                )
            self._waiting += len(pair_queries)
            if self._waiting > _SCORE_BATCH_SIZE:
                self._trim()

    def columns(self) -> dict[str, np.ndarray]:
        """Return the top-k results as `query_id`, `vec_id` and `score` columns."""
        self._trim()
        ((query_indices, vec_id, score),) = self._found
        return {
            "query_id": self._query_ids[query_indices],
            "vec_id": vec_id,
            "score": score,
        }

    def _trim(self) -> None:
        self._found, self._waiting = [
            top_k_per_query(*map(np.concatenate, zip(*self._found)), self._k)
        ], 0
