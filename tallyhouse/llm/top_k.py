"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

Based on Cao and Wang, "Efficient top-k query calculation in distributed networks" (PODC 2004). Vectors
are split into tiles and dimensions into m slices. For a given query, each slice of a tile produces
a list of partial scores, and a vector's score is the sum of its m entries.

1. Each tile computes its lists, pruning vectors whose norm is too small to qualify. It stores each
   list's head with a bound on the remaining entries, and computes full scores for the heads. The k-th
   best of these across all tiles is the cutoff, a lower bound on the true k-th best score.
2. The cutoffs are broadcast. A vector that reaches a cutoff scores at least cutoff / m in some list, so
   only entries above that uniform threshold are needed. They are read from the stored heads, unless a
   list's bound reaches the threshold, and give an upper bound on each vector's score.
3. Only vectors whose upper bound reaches the cutoff are scored exactly and ranked.

Candidate vectors are never shuffled, and each tile emits at most k rows per query regardless of ties.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, posexplode, raise_error

from tallyhouse.llm import vectors
from tallyhouse.llm.arrays import serialize_arrays, deserialize_arrays
from tallyhouse.llm.score_lists import ListHeads, ScoreLists, Vectors
from tallyhouse.llm.tables import (
    new_folder,
    written,
    materialize_and_clean_up,
    materialize_with_metrics,
)

TILE_VALUES = 1 << 20
# Entries stored per list and per tile. The per-tile limit determines the query block size.
HEAD_ENTRIES, TILE_ENTRIES = 128, 1 << 20

_LISTS_SCHEMA = "tile binary, heads binary, surely array<double>"
_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
_SCORE_OVERFLOW_MESSAGE = "a score among the best does not fit a bigint"


@dataclass(frozen=True)
class Effort:
    """Accumulators counting partial scores computed before (`gathering`) and after (`resolving`) cutoffs are known."""

    gathering: Accumulator
    resolving: Accumulator

    @classmethod
    def on(cls, spark: SparkSession) -> "Effort":
        return cls(spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0))


def nearest_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    steps: int = 1,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    lists: int = 2,
    effort: Effort | None = None,
) -> DataFrame:
    """Return the top `k` candidates per query as `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    Both inputs need an integer id and a numeric array; other columns are ignored. Each component x is
    cast to double and quantized to `floor(steps * x)`. Ties go to the smaller id, and a query with
    fewer than `k` candidates returns all of them. Shorter vectors are zero-padded. Rows are dropped
    if the id, the vector or a component is null, or a component is non-finite. Duplicate candidates
    are ranked separately. Queries are deduplicated by id, keeping the lexicographically smallest vector.
    Empty inputs produce no rows. Raises an error if a score in the result overflows a bigint.

    Queries are broadcast in blocks of a few thousand. Increasing `lists` loosens the per-list
    threshold but does not change the result.
    """
    if k < 1 or lists < 1:
        raise ValueError("k and lists must be at least 1")
    spark = candidates.sparkSession
    candidates = vectors.filter_finite_vectors(candidates, id_column, vector_column)
    queries, metrics = materialize_with_metrics(
        vectors.deduplicate_by_id(
            vectors.filter_finite_vectors(queries, id_column, vector_column)
        ),
        rows="count(*)",
        width="greatest(max(size(vector)), 1)",
    )
    search = _Search(
        k, lists, steps, metrics["width"], skip_own_id, effort or Effort.on(spark)
    )
    num_blocks = (
        metrics["rows"]
        * max(lists * max(HEAD_ENTRIES, k), metrics["width"] // 8)
        // TILE_ENTRIES
        + 1
    )
    output_path = new_folder(spark)
    for block_id in range(num_blocks):
        block = queries.filter(
            f"pmod(xxhash64(id), {num_blocks}) = {block_id}"
        ).toArrow()
        results_df = materialize_and_clean_up(
            spark,
            partial(_search_query_block, search, block, candidates),
            f"{output_path}/block-{block_id}",
        )
    return spark.read.schema(results_df.schema).parquet(f"{output_path}/block-*")


@dataclass(frozen=True)
class _Search:
    """Executor-side search tasks. Vectors are truncated to `width`, beyond which all query components are zero."""

    k: int
    lists: int
    steps: int
    width: int
    skip_own_id: bool
    effort: Effort

    def whole(self, lists: pa.Array) -> np.ndarray:
        return np.floor(vectors.as_matrix(lists, self.width) * self.steps)

    def _lists(self, queries: Broadcast, tile: Vectors) -> ScoreLists:
        return ScoreLists(
            Vectors(*queries.value), tile, self.k, self.lists, self.skip_own_id
        )

    def gather(
        self,
        batches: Iterator[pa.RecordBatch],
        queries: Broadcast,
        tile_rows: int,
        depth: int,
    ) -> Iterator[pa.RecordBatch]:
        for batch in vectors.tiles(batches, tile_rows):
            ids = batch["id"].to_numpy()
            matrix = self.whole(batch["vector"])
            candidate_idx = vectors.top_k_candidates(ids, matrix, self.k)
            tile = Vectors.of(ids[candidate_idx], matrix[candidate_idx])
            score_lists = self._lists(queries, tile)
            heads, lower_bounds = score_lists.gather(depth)
            self.effort.gathering.add(score_lists.computed)
            serialized = {
                "tile": [serialize_arrays(*tile)],
                "heads": [serialize_arrays(*heads)],
            }
            yield pa.record_batch(
                {
                    **serialized,
                    "surely": pa.array([lower_bounds.ravel()], pa.list_(pa.float64())),
                }
            )

    def resolve(
        self, batches: Iterator[pa.RecordBatch], queries: Broadcast, cutoffs: Broadcast
    ) -> Iterator[pa.RecordBatch]:
        """Compute exact scores. Scores above the bigint range raise; those below it become null and rank last."""
        for tile, heads in (
            pair for batch in batches for pair in zip(batch["tile"], batch["heads"])
        ):
            score_lists = self._lists(queries, Vectors(*deserialize_arrays(tile)))
            for query_idx, vec_ids, scores in score_lists.resolve(
                ListHeads(*deserialize_arrays(heads)), cutoffs.value
            ):
                if (scores >= 1 << 63).any():
                    raise ValueError(_SCORE_OVERFLOW_MESSAGE)
                is_too_low = scores < -(1 << 63)
                scores = pa.array(
                    np.where(is_too_low, 0, scores).astype(np.int64), mask=is_too_low
                )
                yield pa.record_batch(
                    {
                        "query_id": score_lists.queries.ids[query_idx],
                        "vec_id": vec_ids,
                        "score": scores,
                    }
                )
            self.effort.resolving.add(score_lists.computed)


def _search_query_block(
    search: _Search, block: pa.Table, candidates: DataFrame
) -> DataFrame:
    """Run the three TPUT phases for one block of queries."""
    broadcast = candidates.sparkSession.sparkContext.broadcast
    queries = broadcast(
        tuple(Vectors.of(block["id"].to_numpy(), search.whole(block["vector"])))
    )
    size_kwargs = {
        "tile_rows": vectors.tile_rows(TILE_VALUES, search.width),
        "depth": HEAD_ENTRIES,
    }
    tiles_df = written(
        candidates.mapInArrow(
            partial(search.gather, queries=queries, **size_kwargs), _LISTS_SCHEMA
        )
    )

    lower_bounds_df = tiles_df.select(posexplode("surely"))
    lower_bounds_df = lower_bounds_df.selectExpr(
        f"pos DIV {search.k} AS query_id", "pos AS vec_id", "col AS score"
    )
    kth_best = (
        vectors.rank_top_k(lower_bounds_df, search.k)
        .filter(f"rank = {search.k}")
        .toArrow()
    )
    cutoffs = np.full(len(block), -np.inf)
    cutoffs[kth_best["query_id"].to_numpy()] = kth_best["score"].to_numpy()

    resolve = partial(search.resolve, queries=queries, cutoffs=broadcast(cutoffs))
    top_k_df = vectors.rank_top_k(
        tiles_df.drop("surely").mapInArrow(resolve, _SCORES_SCHEMA), search.k
    )
    return top_k_df.withColumn(
        "score", coalesce("score", raise_error(_SCORE_OVERFLOW_MESSAGE))
    )
