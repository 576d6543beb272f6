"""Shared helpers for vector operators: filtering invalid vectors, tiling and exact arithmetic.

A tile is a matrix of a few thousand vectors. It is stored as a single row of binary values, so
multi-pass jobs can read it back without per-vector overhead.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    factorize_rows,
    get_parent_indices,
    ranges,
)

# Below this magnitude, the sum of a tile's components fits in 64 bits.
MAX_COMPONENT = 1 << 46
MAX_TILE_ROWS = 1 << 16


def filter_finite_vectors(
    rows: DataFrame, id_column: str, vector_column: str, *extra_columns: Column
) -> DataFrame:
    """Select `id` and `vector` (as doubles), dropping rows where either is null or a component is null or non-finite."""
    vectors_df = rows.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
        *extra_columns,
    )
    # arrays_overlap returns null instead of false if the vector contains a null, so those rows are dropped too.
    non_finite_expr = "array(double('nan'), double('inf'), double('-inf'))"
    return vectors_df.filter(
        f"id IS NOT NULL AND NOT arrays_overlap(vector, {non_finite_expr})"
    )


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest `vector` for each `id`."""
    return vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def tiles(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Rebatch the input into batches of exactly `rows` rows. The last batch may be smaller."""
    buffer, num_buffered = [], 0
    for batch in batches:
        while len(batch):
            buffer.append(batch[: rows - num_buffered])
            num_buffered = num_buffered + len(buffer[-1])
            batch = batch[len(buffer[-1]) :]
            if num_buffered == rows:
                yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]
                buffer, num_buffered = [], 0
    if num_buffered:
        yield pa.Table.from_batches(buffer).combine_chunks().to_batches()[0]


def tile_rows(values: int, width: int) -> int:
    """Return the number of vectors of dimension `width` in a tile of about `values` elements."""
    return min(max(values // max(width, 1), 1), MAX_TILE_ROWS)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix of doubles with `width` columns, zero-padding or truncating as needed."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    row_idx = get_parent_indices(lengths_to_offsets(lengths))
    col_idx = ranges(0, lengths)
    in_bounds = col_idx < width
    matrix = np.zeros((len(vectors), width))
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def quantize_matrix(matrix: np.ndarray, steps: int) -> np.ndarray:
    """Quantize each component to `floor(steps * x)`, using the smallest integer dtype that fits all values."""
    quantized = np.floor(matrix * steps)
    if magnitude(quantized) >= MAX_COMPONENT:
        raise ValueError(
            f"a component times {steps} reaches {MAX_COMPONENT}, beyond which sums would not be exact"
        )
    return quantized.astype(integer_type(magnitude(quantized)))


def magnitude(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def integer_type(max_magnitude: int) -> type:
    """Return the smallest integer dtype that fits `max_magnitude`, or `object` (Python ints) beyond 64 bits."""
    return next(
        (
            dtype
            for dtype in (np.int16, np.int32, np.int64)
            if max_magnitude < np.iinfo(dtype).max
        ),
        object,
    )


def as_bigints(values: np.ndarray, description: str) -> np.ndarray:
    if integer_type(magnitude(values)) is object:
        raise ValueError(f"{description} does not fit a bigint")
    return values.astype(np.int64)


def summed(tiles_df: DataFrame, column: str) -> np.ndarray:
    """Return the exact element-wise sum of a bigint array column across all tiles, as Python integers."""
    by_position = tiles_df.select(posexplode(column)).groupBy("pos")
    totals = (
        by_position.agg(expr("sum(CAST(col AS decimal(28, 0))) AS total"))
        .toArrow()
        .sort_by("pos")
    )
    return np.array([int(total) for total in totals["total"].to_pylist()], object)


def floored_means(totals: np.ndarray, previous_centroids: np.ndarray) -> np.ndarray:
    """Compute each centroid as `floor(sum / count)` from its count followed by its sums. Empty clusters are unchanged."""
    totals = totals.reshape(
        *previous_centroids.shape[:-1], previous_centroids.shape[-1] + 1
    )
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(
        counts > 0, sums // np.maximum(counts, 1), previous_centroids
    ).astype(np.int64)


def top_k_candidates(ids: np.ndarray, matrix: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of rows that can be in any query's top `k` if ties go to the smaller id and one id is excluded.

    Among duplicate vectors, keeps those with the k + 1 smallest ids, with at most k rows per id.
    """
    _, vector_codes = factorize_rows(np.ascontiguousarray(matrix).view(np.int64))
    order = np.lexsort((ids, vector_codes))
    vector_codes = vector_codes[order]
    ids = ids[order]
    _, pair_codes = factorize_rows(np.column_stack([vector_codes, ids]))
    in_smallest_ids = (
        pair_codes - pair_codes[np.searchsorted(vector_codes, vector_codes)] <= k
    )
    return np.sort(
        order[
            in_smallest_ids
            & (np.arange(len(pair_codes)) - np.searchsorted(pair_codes, pair_codes) < k)
        ]
    )


def top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the `k` highest-scoring pairs for each query, breaking ties by smaller id."""
    order = np.lexsort((vec_ids, -np.unique(scores, return_inverse=True)[1], query_ids))
    top_k_idx = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return [query_ids[top_k_idx], vec_ids[top_k_idx], scores[top_k_idx]]


def rank_top_k(scores: DataFrame, k: int) -> DataFrame:
    """Return the top k rows by `score` per `query_id`, with their `rank`. Each task emits at most k rows per query."""
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scores.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k}"
    )
