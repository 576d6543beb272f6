"""Approximate maximum inner product search, with recall calibrated on the data.

The upper levels of a `kmeans_tree` are fitted to a bounded sample. For each leaf that is oversized on
the full table, a task fits a subtree to that leaf's vectors, and then every vector is assigned to a
leaf. Calibration finds the exact neighbours of a query sample by brute force, and increases the number
of probed leaves until the target recall is reached.

For search, adjacent leaves are packed into logical partitions of similar size (the `shelf` column), and
a leaf too large for one is split across several. A query is routed only to the partitions containing
its leaves, and hot partitions are replicated across tasks. This keeps tasks small and avoids collecting
a full table to the driver.
"""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count_distinct, expr, size

from tallyhouse.llm import vectors
from tallyhouse.llm.arrays import lengths_to_offsets, ranges
from tallyhouse.llm.kmeans_tree import KMeansTree
from tallyhouse.llm.leaderboard import TopKAccumulator
from tallyhouse.llm.tables import (
    bounded_sample,
    load_with_model,
    new_folder,
    save_with_model,
    written,
    materialize_and_clean_up,
    materialize_with_metrics,
)
from tallyhouse.plans.parallelism import broadcast_if_small, default_parallelism

# Target number of vector components per search partition, and of queries per task.
SHELF_VALUES, TASK_QUERIES = 1 << 19, 2048
# Maximum partition probes shuffled per pass. The index's vector count is used instead if it is larger.
PASS_VISITS = 1 << 22
# Default limits: vector components per sample, centroid components per tree, and vectors per leaf.
SAMPLE_VALUES = 1 << 21
TREE_VALUES = 1 << 21
LEAF_ROWS = 256

_SCORES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_PROBE_SCHEMA = "shelf bigint, id bigint, vector array<double>, leaves array<int>"
# The calibrated recall minus this many standard errors must reach the target.
_CONFIDENCE_Z_SCORE = 2
_SAMPLING_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class VectorIndex:
    """A k-means `tree`, the indexed `rows` (`id`, `vector`, `leaf`), and the vector count of each leaf."""

    tree: KMeansTree
    rows: DataFrame
    leaf_sizes: np.ndarray

    @property
    def width(self) -> int:
        return self.tree.centroids.shape[1]

    @classmethod
    def of(cls, tree: KMeansTree, rows: DataFrame) -> "VectorIndex":
        counts = rows.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(len(tree.leaf), np.int64)
        leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
        return cls(tree, rows, leaf_sizes)

    def save(self, folder: str) -> None:
        """Write the index to a new folder that persists after the application ends."""
        save_with_model(self.rows, folder, **self.tree.as_lists())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        rows, tree = load_with_model(spark, folder)
        return cls.of(KMeansTree.from_lists(**tree), rows)


@dataclass(frozen=True)
class Calibration:
    """The number of `leaves` to probe per query, and the resulting `recall` on the sampled queries."""

    leaves: int
    recall: float


def build_index(
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    branching: int = 16,
    leaf_size: int = 48,
    sample_values: int = SAMPLE_VALUES,
    leaf_rows: int = LEAF_ROWS,
    tree_values: int = TREE_VALUES,
) -> VectorIndex:
    """Index the vectors in a tree whose upper levels are fitted to a sample of at most `sample_values` components.

    Each node has up to `branching` children, and each leaf up to `leaf_size` sampled vectors.
    Leaves with more than `leaf_rows` vectors in the full table are split further; see `deepen_index`.

    A row is dropped if its id, its vector or any component is null, if any component is non-finite, or
    if the vector is all zeros. Shorter vectors are zero-padded. Duplicate ids keep the smallest vector.
    Other columns are ignored, and an empty table produces an index that returns no results.
    """
    valid_df = _filter_valid_vectors(rows, id_column, vector_column)
    num_rows, num_ids, width = valid_df.agg(
        F.count("*"), count_distinct("id"), F.max(size("vector"))
    ).first()
    valid_df = valid_df if num_rows == num_ids else vectors.deduplicate_by_id(valid_df)
    width = width or 1
    sample = bounded_sample(valid_df, max(sample_values // width, 1), "id").toArrow()[
        "vector"
    ]
    tree = KMeansTree.fit(vectors.as_matrix(sample, width), branching, leaf_size)
    return deepen_index(
        VectorIndex.of(tree, _assign_leaves(valid_df, tree)),
        branching,
        sample_values,
        leaf_rows,
        tree_values,
    )


def deepen_index(
    index: VectorIndex,
    branching: int = 16,
    sample_values: int = SAMPLE_VALUES,
    leaf_rows: int = LEAF_ROWS,
    tree_values: int = TREE_VALUES,
) -> VectorIndex:
    """Return an index in which leaves with more than `leaf_rows` vectors are split to about that size.

    Each oversized leaf gets one task, which fits a subtree to a sample of up to roughly `sample_values`
    components. The tree is broadcast, so growth stops at `tree_values` centroid components; this budget
    is allocated in proportion to leaf size. Identical vectors cannot be split and stay in one leaf.
    """
    oversized_leaves = np.flatnonzero(index.leaf_sizes > leaf_rows)
    sizes = index.leaf_sizes[oversized_leaves]
    node_budget = max(tree_values // index.width - len(index.tree.children), 0)
    subtrees = {}
    if len(oversized_leaves) and node_budget:
        sample_fractions = np.minimum(max(sample_values // index.width, 1) / sizes, 1)
        plan = pa.table(
            {
                "leaf": oversized_leaves,
                "drawn": sample_fractions,
                "nodes": node_budget * sizes // sizes.sum(),
            }
        )
        rows_to_split = index.rows.join(
            index.rows.sparkSession.createDataFrame(plan).hint("broadcast"), "leaf"
        )
        samples = rows_to_split.filter(
            f"nodes > 1 AND pmod(xxhash64(leaf, id), {_SAMPLING_HASH_RANGE}) < drawn * {_SAMPLING_HASH_RANGE}"
        )
        fit_subtree = partial(
            _fit_subtree, width=index.width, branching=branching, leaf_rows=leaf_rows
        )
        subtrees_df = samples.groupBy("leaf").applyInArrow(
            lambda sample: fit_subtree(sample), "leaf bigint, tree string"
        )
        subtrees = {
            leaf: KMeansTree.from_lists(**json.loads(tree))
            for leaf, tree in subtrees_df.collect()
        }
    tree = index.tree.grafted(subtrees)
    return VectorIndex.of(tree, written(_assign_leaves(index.rows, tree)))


def add_vectors(
    index: VectorIndex,
    rows: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Upsert vectors by id and return the updated index.

    Only the new vectors are written. Rows are filtered and deduplicated as in `build_index`, but a vector
    longer than the index width raises an error. The tree is not refitted, so deepen and recalibrate the
    index after large additions.
    """
    valid_df = vectors.deduplicate_by_id(
        _filter_valid_vectors(rows, id_column, vector_column)
    )
    added_df = written(_assign_leaves(valid_df, index.tree))
    num_added, max_width = added_df.agg(F.count("*"), F.max(size("vector"))).first()
    if num_added and max_width > index.width:
        raise ValueError(
            f"an index of {index.width} components cannot hold a vector of {max_width}"
        )
    unchanged_df = index.rows.join(
        broadcast_if_small(added_df.select("id"), num_added), "id", "left_anti"
    )
    return VectorIndex.of(index.tree, unchanged_df.unionByName(added_df))


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    max_queries: int = 500,
) -> Calibration:
    """Find the fewest leaves to probe to reach the target `recall` at `k`, allowing for sampling error.

    Ground truth is computed by brute force over all vectors, for at most `max_queries` queries sampled
    by id hash. If there are no queries or no neighbours, the result is one leaf.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and the recall above 0 and at most 1")
    sample = bounded_sample(
        vectors.deduplicate_by_id(
            _filter_valid_vectors(queries, id_column, vector_column)
        ),
        max_queries,
        "id",
    ).toArrow()
    ids = sample["id"].to_numpy()
    matrix = vectors.as_matrix(sample["vector"], index.width)
    scan = partial(
        _brute_force_search,
        shared=queries.sparkSession.sparkContext.broadcast((ids, matrix)),
        k=k,
    )
    ground_truth = vectors.rank_top_k(
        index.rows.mapInArrow(scan, _SCORES_SCHEMA), k
    ).withColumnRenamed("vec_id", "id")
    ground_truth = (
        index.rows.join(ground_truth.hint("broadcast"), "id")
        .select("query_id", "leaf")
        .toArrow()
    )
    if not len(ground_truth):
        return Calibration(1, 1.0)

    query_ids = ground_truth["query_id"].to_numpy()
    leaf_ids = ground_truth["leaf"].to_numpy()
    targets = [
        (query, leaves)
        for query_id, query in zip(ids, matrix)
        if (leaves := leaf_ids[query_ids == query_id].tolist())
    ]
    hits = sorted(
        (rank, query_index)
        for query_index, target in enumerate(targets)
        for rank in _leaf_probe_ranks(index.tree, *target)
    )
    hit_counts = np.zeros(len(targets))
    neighbour_counts = np.array([len(leaves) for _, leaves in targets])
    for num_probes, hits_at_rank in groupby(hits, itemgetter(0)):
        np.add.at(hit_counts, [query_index for _, query_index in hits_at_rank], 1)
        recalls = hit_counts / neighbour_counts
        if (
            recalls.mean() - _CONFIDENCE_Z_SCORE * recalls.std() / np.sqrt(len(recalls))
            >= recall
        ):
            break
    return Calibration(num_probes, float(recalls.mean()))


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    leaves: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` vectors in its best `leaves` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    The score is the double-precision inner product, with ties broken by the smaller id. A query never
    matches its own id. Additional leaves are probed until there are k candidates or none remain. Queries
    are filtered and deduplicated as in `build_index`, and empty input produces an empty result.
    """
    if min(k, leaves) < 1:
        raise ValueError("k and leaves must be at least 1")
    spark = queries.sparkSession
    num_vectors = int(index.leaf_sizes.sum())
    layout = _Shelves.of(
        index.leaf_sizes,
        min(
            vectors.tile_rows(SHELF_VALUES, index.width),
            num_vectors // default_parallelism(spark) + 1,
        ),
    )
    queries, metrics = materialize_with_metrics(
        vectors.deduplicate_by_id(
            _filter_valid_vectors(queries, id_column, vector_column)
        ),
        rows="count(*)",
    )
    shared = spark.sparkContext.broadcast((tuple(index.tree), tuple(layout)))
    route_queries = partial(_visits, shared=shared, leaves=leaves, k=k)
    partitioned_vectors = index.rows.join(
        spark.createDataFrame(layout.as_table()).hint("broadcast"), "leaf"
    ).selectExpr("first + pmod(xxhash64(id), count) AS shelf", "id", "vector", "leaf")

    def run_pass(pass_queries: DataFrame, num_queries: int) -> DataFrame:
        num_tasks = max(
            num_queries // TASK_QUERIES,
            min(num_queries // 64 + 1, default_parallelism(spark)),
        )
        probes = written(
            pass_queries.repartition(num_tasks).mapInArrow(route_queries, _PROBE_SCHEMA)
        )
        salt_counts = written(
            probes.groupBy("shelf").agg(
                expr(f"int(ceil(count(*) / {TASK_QUERIES})) AS shares")
            )
        )
        salted_probes = probes.join(salt_counts, "shelf").withColumn(
            "share", expr("pmod(hash(id), shares)")
        )
        replicated_vectors = partitioned_vectors.join(salt_counts, "shelf").withColumn(
            "share", expr("explode(sequence(0, shares - 1))")
        )
        grouped = salted_probes.unionByName(
            replicated_vectors, allowMissingColumns=True
        ).groupBy("shelf", "share")
        width = index.width
        return vectors.rank_top_k(
            grouped.applyInArrow(
                lambda rows: _search_partition(rows, width, k), _SCORES_SCHEMA
            ),
            k,
        )

    num_passes = (
        metrics["rows"] * layout.most_visited(leaves) // max(num_vectors, PASS_VISITS)
        + 1
    )
    folder = new_folder(spark)
    for pass_index in range(num_passes):
        pass_queries = queries.filter(
            f"pmod(xxhash64(id), {num_passes}) = {pass_index}"
        )
        results = materialize_and_clean_up(
            spark,
            partial(run_pass, pass_queries, metrics["rows"] // num_passes),
            f"{folder}/pass-{pass_index}",
        )
    return spark.read.schema(results.schema).parquet(f"{folder}/pass-*")


class _Shelves(NamedTuple):
    """The search partition layout: each leaf's size, its `first` partition, and the `count` of partitions it spans."""

    leaf_sizes: np.ndarray
    first: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, leaf_sizes: np.ndarray, partition_rows: int) -> "_Shelves":
        """Assign leaves to partitions by cumulative row offset, keeping each under twice `partition_rows`."""
        return cls(
            leaf_sizes,
            lengths_to_offsets(leaf_sizes)[:-1] // partition_rows,
            -(-leaf_sizes // partition_rows),
        )

    def as_table(self) -> pa.Table:
        return pa.table(
            {
                "leaf": np.arange(len(self.first), dtype=np.int32),
                "first": self.first,
                "count": self.count,
            }
        )

    def most_visited(self, leaves: int) -> int:
        """Return the maximum number of partitions that this many leaves can span."""
        return int(
            min(np.sort(self.count)[-leaves:].sum(), (self.first + self.count).max())
        )


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    finite = vectors.filter_finite_vectors(rows, id_column, vector_column)
    return finite.filter("array_min(vector) < 0 OR array_max(vector) > 0")


def _assign_leaves(valid_df: DataFrame, tree: KMeansTree) -> DataFrame:
    broadcast_tree = valid_df.sparkSession.sparkContext.broadcast(tuple(tree))
    width = tree.centroids.shape[1]

    @arrow_udf("int")
    def find_leaf(vector_array: pa.Array) -> pa.Array:
        return pa.array(
            KMeansTree(*broadcast_tree.value).leaves_of(
                vectors.as_matrix(vector_array, width)
            )
        )

    return valid_df.select("id", "vector", find_leaf("vector").alias("leaf"))


def _fit_subtree(
    sample: pa.Table, width: int, branching: int, leaf_rows: int
) -> pa.Table:
    (plan,) = sample.select(["leaf", "drawn", "nodes"])[:1].to_pylist()
    leaf_size = max(int(leaf_rows * plan["drawn"]), 1)
    tree = KMeansTree.fit(
        vectors.as_matrix(sample["vector"], width), branching, leaf_size, plan["nodes"]
    )
    return pa.table({"leaf": [plan["leaf"]], "tree": [json.dumps(tree.as_lists())]})


def _leaf_probe_ranks(
    tree: KMeansTree, query: np.ndarray, leaves: list[int]
) -> Iterator[int]:
    """Yield the 1-based rank of each given leaf in the query's probe order, lowest rank first."""
    remaining = Counter(leaves)
    for rank, leaf in enumerate(tree.best_bins(query), 1):
        yield from [rank] * remaining.pop(leaf, 0)
        if not remaining:
            return


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, k: int
) -> Iterator[pa.RecordBatch]:
    query_ids, queries = shared.value
    top_k = TopKAccumulator(query_ids, queries, k)
    for batch in filter(len, batches):
        ids = batch["id"].to_numpy()
        matrix = vectors.as_matrix(batch["vector"], queries.shape[1])
        candidates = vectors.top_k_candidates(ids, matrix, k)
        top_k.offer(np.arange(len(queries)), ids[candidates], matrix[candidates])
    yield pa.record_batch(top_k.columns())


def _visits(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, leaves: int, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and probed partition, listing the leaves to search in that partition."""
    tree = KMeansTree(*shared.value[0])
    layout = _Shelves(*shared.value[1])
    sizes = layout.leaf_sizes.tolist()

    def select_leaves(query: np.ndarray) -> list[int]:
        selected, num_candidates = [], 0
        for leaf in tree.best_bins(query):
            selected.append(leaf)
            num_candidates += sizes[leaf]
            if len(selected) >= leaves and num_candidates > k:
                break
        return selected

    for batch in vectors.tiles(
        batches, vectors.tile_rows(1 << 14, layout.most_visited(leaves))
    ):
        query_leaves = [
            select_leaves(query)
            for query in vectors.as_matrix(batch["vector"], tree.centroids.shape[1])
        ]
        leaf_ids = np.concatenate(query_leaves)
        query_indices = np.repeat(np.arange(len(batch)), list(map(len, query_leaves)))
        counts = layout.count[leaf_ids]
        partition_ids = ranges(layout.first[leaf_ids], counts)
        leaf_ids = np.repeat(leaf_ids, counts)
        query_indices = np.repeat(query_indices, counts)
        order = np.lexsort((partition_ids, query_indices))
        partition_ids = partition_ids[order]
        leaf_ids = leaf_ids[order].astype(np.int32)
        query_indices = query_indices[order]
        group_starts = np.flatnonzero(
            np.diff(partition_ids, prepend=-1) | np.diff(query_indices, prepend=-1)
        )
        probes = batch.take(query_indices[group_starts]).add_column(
            0, "shelf", pa.array(partition_ids[group_starts])
        )
        yield probes.append_column(
            "leaves",
            pa.ListArray.from_arrays(np.append(group_starts, len(leaf_ids)), leaf_ids),
        )


def _search_partition(rows: pa.Table, width: int, k: int) -> pa.Table:
    """Given a partition's vectors and a subset of its probes, return each query's top `k` in its probed leaves."""
    vector_rows = rows.filter(rows["leaf"].is_valid()).sort_by("leaf")
    probes = rows.filter(rows["leaves"].is_valid())
    top_k = TopKAccumulator(
        probes["id"].to_numpy(), vectors.as_matrix(probes["vector"], width), k
    )
    ids = vector_rows["id"].to_numpy()
    matrix = vectors.as_matrix(vector_rows["vector"], width)
    candidates = vectors.top_k_candidates(ids, matrix, k)
    candidate_leaves = vector_rows["leaf"].to_numpy()[candidates]
    query_leaves = probes["leaves"].combine_chunks()
    order = np.argsort(query_leaves.flatten().to_numpy(), kind="stable")
    probed_leaves = query_leaves.flatten().to_numpy()[order]
    query_indices = pc.list_parent_indices(query_leaves).to_numpy()[order]
    for leaf in np.intersect1d(candidate_leaves, probed_leaves):
        leaf_candidates = candidates[
            slice(*np.searchsorted(candidate_leaves, [leaf, leaf + 1]))
        ]
        top_k.offer(
            query_indices[slice(*np.searchsorted(probed_leaves, [leaf, leaf + 1]))],
            ids[leaf_candidates],
            matrix[leaf_candidates],
        )
    return pa.table(top_k.columns())
