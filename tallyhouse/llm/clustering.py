"""Exact k-means over integer vectors, where each round rescans only the vectors that may change cluster.

Vectors are split into tiles, which are materialized once and cached on the executors. Each tile has
its own `gap_heaps`. Every round joins the heaps to their tiles and rewrites the heaps (eight bytes per
vector), so losing an executor only requires recomputing one round for its tiles. Only the centroids and
their sums pass through the driver. Integer arithmetic makes the result independent of partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, sha2, size

from tallyhouse.llm import vectors
from tallyhouse.llm.arrays import serialize_arrays, deserialize_arrays
from tallyhouse.llm.gap_heaps import GapHeaps, accumulate_drift
from tallyhouse.llm.tables import (
    load_with_model,
    save_with_model,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from tallyhouse.plans.parallelism import default_parallelism

TILE_VALUES = 1 << 20
_TILES_PER_TASK = 16

_HEAPS_SCHEMA = "tile bigint, heaps binary, totals array<bigint>, rescanned bigint"
_MEMBER_SCHEMA = "vec_id bigint, cluster int, distance bigint"


@dataclass(frozen=True)
class Clustering:
    """A k-means result: integer `centroids`, and `members` with each vector's `vec_id`, `cluster` and squared `distance`.

    `rescanned` holds the number of vectors compared with the centroids in each round.
    """

    centroids: np.ndarray
    steps: int
    members: DataFrame
    rescanned: list[int]

    def save(self, folder: str) -> None:
        """Save the centroids and members to a new folder that outlives the Spark application."""
        model = {
            "shape": self.centroids.shape,
            "centroids": self.centroids.ravel().tolist(),
        }
        save_with_model(
            self.members, folder, **model, steps=self.steps, rescanned=self.rescanned
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Clustering":
        members_df, model = load_with_model(spark, folder)
        centroids = np.array(model["centroids"], np.int64).reshape(model["shape"])
        return cls(centroids, model["steps"], members_df, model["rescanned"])


def cluster_vectors(
    rows: DataFrame,
    clusters: int,
    dimensions: int,
    rounds: int = 10,
    steps: int = 1024,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Run k-means on the vectors of length `dimensions`, quantizing each component x to `floor(steps * x)`.

    Centroids are initialized to the vectors with the smallest SHA-256 of `<seed>:<id>`, in hash order.
    Each round assigns every vector to its nearest centroid, breaking ties by lowest index, and updates
    each centroid to the floor of its cluster's mean. Empty clusters keep their centroid. A final
    assignment runs after the last round, or as soon as the centroids stop changing.

    Rows with a null id, a null vector, a null or non-finite component, or the wrong vector length are
    dropped. Duplicate rows are kept, and initial centroids with the same id are ordered by vector. With
    fewer vectors than `clusters`, there is one centroid per vector, so empty input produces none.
    Other columns are ignored. A distance that overflows bigint raises an error.
    """
    if min(clusters, dimensions) < 1 or rounds < 0:
        raise ValueError(
            "clusters and dimensions must be at least 1, and rounds at least 0"
        )
    valid_df = _filter_valid_vectors(rows, dimensions, id_column, vector_column)
    seeds = (
        valid_df.orderBy(sha2(concat(lit(f"{seed}:"), "id"), 256), "vector")
        .limit(clusters)
        .toArrow()
    )
    centroids = vectors.quantize_matrix(
        vectors.as_matrix(seeds["vector"], dimensions), steps
    ).astype(np.int64)
    return _run_kmeans(valid_df, centroids, steps, rounds)


def assign_clusters(
    rows: DataFrame,
    clustering: Clustering,
    rounds: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> Clustering:
    """Assign vectors to the centroids of an existing clustering, after training on them for `rounds` more rounds.

    Given the same vectors, this resumes the clustering exactly where it stopped. Rows are filtered as in
    `cluster_vectors`. If there are no valid rows or no centroids, `members` is empty.
    """
    if rounds < 0:
        raise ValueError("rounds must be at least 0")
    valid_df = _filter_valid_vectors(
        rows, clustering.centroids.shape[1], id_column, vector_column
    )
    return _run_kmeans(valid_df, clustering.centroids, clustering.steps, rounds)


def _filter_valid_vectors(
    rows: DataFrame, dimensions: int, id_column: str, vector_column: str
) -> DataFrame:
    return vectors.filter_finite_vectors(rows, id_column, vector_column).filter(
        size("vector") == dimensions
    )


def _run_kmeans(
    valid_df: DataFrame, centroids: np.ndarray, steps: int, rounds: int
) -> Clustering:
    spark = valid_df.sparkSession
    dimensions = centroids.shape[1]
    if not len(centroids) or valid_df.isEmpty():
        return Clustering(
            centroids, steps, spark.createDataFrame([], _MEMBER_SCHEMA), []
        )

    to_tiles = partial(
        _build_tiles,
        rows=vectors.tile_rows(TILE_VALUES, dimensions),
        dimensions=dimensions,
        steps=steps,
    )
    state = _KMeansState(centroids, np.zeros(len(centroids), np.int64), [])
    members_df = materialize_and_clean_up(
        spark,
        lambda: state.members(
            valid_df.mapInArrow(to_tiles, "tile bigint, points binary"), rounds
        ),
    )
    state.tiles.unpersist()
    return Clustering(state.centroids, steps, members_df, state.rescanned)


@dataclass
class _KMeansState:
    """Driver-side state maintained across k-means rounds."""

    centroids: np.ndarray
    drift: np.ndarray
    rescanned: list[int]
    tiles: DataFrame | None = None

    def members(self, tiles: DataFrame, rounds: int) -> DataFrame:
        tiles, metrics = materialize_with_metrics(tiles, tiles="count(*)")
        num_partitions = max(
            min(metrics["tiles"], default_parallelism(tiles.sparkSession)),
            metrics["tiles"] // _TILES_PER_TASK,
        )
        # Caching preserves the partitioning and sort order, so each round's join shuffles only the heaps.
        self.tiles = (
            tiles.repartition(num_partitions, "tile")
            .sortWithinPartitions("tile")
            .persist()
        )
        state_df = self.tiles.selectExpr("*", "binary(NULL) AS heaps")
        for _ in range(rounds):
            heaps_df, metrics = materialize_with_metrics(
                state_df.mapInArrow(self._task(_update_heaps), _HEAPS_SCHEMA),
                rescanned="sum(rescanned)",
            )
            state_df = self.tiles.join(heaps_df.hint("merge"), "tile")
            self.rescanned.append(metrics["rescanned"])
            new_centroids = vectors.floored_means(
                vectors.summed(heaps_df, "totals"), self.centroids
            )
            if (new_centroids == self.centroids).all():
                break
            self.centroids, self.drift = new_centroids, accumulate_drift(
                self.drift, self.centroids, new_centroids
            )
        return state_df.mapInArrow(self._task(_assign_members), _MEMBER_SCHEMA)

    def _task(self, function) -> partial:
        return partial(
            function,
            shared=self.tiles.sparkSession.sparkContext.broadcast(
                (self.centroids, self.drift)
            ),
        )


def _build_tiles(
    batches: Iterator[pa.RecordBatch], rows: int, dimensions: int, steps: int
) -> Iterator[pa.RecordBatch]:
    for tile_id, tile in enumerate(
        vectors.tiles(batches, rows), TaskContext.get().partitionId() << 32
    ):
        points = vectors.quantize_matrix(
            vectors.as_matrix(tile["vector"], dimensions), steps
        )
        yield pa.record_batch(
            {
                "tile": [tile_id],
                "points": [serialize_arrays(tile["id"].to_numpy(), points)],
            }
        )


def _reassign_tiles(
    batches: Iterator[pa.RecordBatch], centroids: np.ndarray, drift: np.ndarray
) -> Iterator[tuple]:
    """Reassign each tile's vectors and yield (tile id, vector ids, points, updated heaps, rescanned vector count)."""
    for tile in (tile for batch in batches for tile in batch.to_struct_array()):
        ids, points = deserialize_arrays(tile["points"])
        if tile["heaps"].is_valid:
            totals = tile["totals"].values.to_numpy().reshape(len(centroids), -1)
            heaps = GapHeaps.from_entries(*deserialize_arrays(tile["heaps"]), totals)
        else:
            heaps = GapHeaps.unassigned(points, len(centroids))
        yield tile["tile"].as_py(), ids, points, heaps, heaps.reassign(
            points, centroids, drift
        )


def _update_heaps(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    for tile_id, _, _, heaps, num_rescanned in _reassign_tiles(batches, *shared.value):
        heap_columns = {
            "heaps": [serialize_arrays(heaps.entries())],
            "totals": [heaps.totals.ravel()],
        }
        yield pa.record_batch(
            {"tile": [tile_id], **heap_columns, "rescanned": [num_rescanned]}
        )


def _assign_members(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    centroids, drift = shared.value
    for _, ids, points, heaps, _ in _reassign_tiles(batches, centroids, drift):
        cluster_ids = heaps.clusters()
        residuals = points - centroids[cluster_ids]
        residuals = residuals.astype(
            vectors.integer_type(vectors.magnitude(residuals) ** 2 * residuals.shape[1])
        )
        squared_distances = vectors.as_bigints(
            (residuals**2).sum(axis=1), "a squared distance"
        )
        yield pa.record_batch(
            {
                "vec_id": ids,
                "cluster": cluster_ids.astype(np.int32),
                "distance": squared_distances,
            }
        )
