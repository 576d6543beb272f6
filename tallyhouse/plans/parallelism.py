"""Helpers for using all cores and avoiding unnecessary shuffles of large tables."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.staging import stage_with_metrics

# Maximum rows to broadcast: tens of megabytes, assuming a few numeric columns per row.
BROADCAST_ROWS = 500_000


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def has_few_splits(df: DataFrame) -> bool:
    """Return whether the scan has fewer input splits than there are cores."""
    return df.rdd.getNumPartitions() < default_parallelism(df.sparkSession)


def spread(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan before expensive per-row work, if it has fewer splits than cores.

    A few megabytes of compressed JSON or workbooks form a single split but take seconds to parse.
    Large inputs already have enough splits and are not shuffled.
    """
    return (
        rows.repartition(default_parallelism(rows.sparkSession), key)
        if has_few_splits(rows)
        else rows
    )


def is_broadcastable(row_count: int) -> bool:
    """Return whether `row_count` narrow rows are within the broadcast threshold."""
    return row_count <= BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` allows it; otherwise return it unchanged."""
    return rows.hint("broadcast") if is_broadcastable(row_count) else rows


def prepare_skew_join_lookup(rows: DataFrame) -> DataFrame:
    """Prepare a narrow lookup table with a unique key for a join with potentially skewed data.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case
    after an aggregation or join on the same key. Staging the lookup restores that shuffle and also
    provides a row count, so a small lookup is broadcast instead.
    """
    rows, metrics = stage_with_metrics(rows, rows="count(*)")
    return broadcast_if_small(rows, metrics["rows"])


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
