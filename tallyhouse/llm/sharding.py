"""Deterministically shuffle a table into shards using a Feistel permutation of its row numbers.

Based on Black and Rogaway, "Ciphers with arbitrary finite domains" (2002). A Feistel network permutes
a domain whose size is the row count rounded up to a perfect square. Out-of-range results are permuted
again until they are valid row numbers (cycle walking). Dividing the permuted number gives the shard
and slot, so the mapping works in both directions without a lookup table. Everything runs in Spark SQL.
"""

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.tables import pack_columns, written, materialize_with_metrics
from tallyhouse.operators.ordering import row_number, running, running_sum
from tallyhouse.plans.parallelism import is_broadcastable, broadcast_if_small

# Small slices keep the row-numbering tasks balanced.
_SLICE_ROWS = 16
_ADDED_COLUMNS = ("row_number", "shard", "slot")


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection on the integers in [0, `size`)."""

    size: int
    seed: int = 0
    rounds: int = 6

    def forward(self, row_idx: Column) -> Column:
        """Map a row number to its shuffled position."""
        return self._walked(row_idx, self._encrypt)

    def backward(self, position: Column) -> Column:
        """Map a shuffled position, `slot * shards + shard`, back to its row number."""
        return self._walked(position, self._decrypt)

    @property
    def _side(self) -> int:
        return isqrt(max(self.size - 1, 0)) + 1

    def _scramble(self, half: Column, round_number: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_number, half), lit(self._side)
        )

    def _halves(self, value: Column) -> tuple[Column, Column]:
        return call_function("div", value, lit(self._side)), value % self._side

    def _encrypt(self, value: Column) -> Column:
        def apply_round(state: Column, round_number: Column) -> Column:
            left, right = self._halves(state)
            return (
                right * self._side
                + (left + self._scramble(right, round_number)) % self._side
            )

        return aggregate(sequence(lit(1), lit(self.rounds)), value, apply_round)

    def _decrypt(self, value: Column) -> Column:
        def invert_round(state: Column, round_number: Column) -> Column:
            left, right = self._halves(state)
            return (
                pmod(right - self._scramble(left, round_number), lit(self._side))
                * self._side
                + left
            )

        return aggregate(sequence(lit(self.rounds), lit(1)), value, invert_round)

    def _walked(self, value: Column, cipher) -> Column:
        """Apply the cipher until the value is in range (cycle walking).

        A walk visits each out-of-range value at most once, so their count bounds the number of steps.
        Both that count and the number of rows that need cycle walking are below `2 * sqrt(size)`.
        """
        max_steps = self._side**2 - self.size
        steps = array_repeat(lit(True), max_steps)

        def cycle_walk(start: Column) -> Column:
            return aggregate(
                steps,
                start,
                lambda acc, _: when(acc < self.size, acc).otherwise(cipher(acc)),
            )

        first_pass = array(cipher(value.cast("bigint")))
        return transform(
            first_pass, lambda x: when(x < self.size, x).otherwise(cycle_walk(x))
        )[0]


def assign_shards(
    rows: DataFrame, shards: int, key_column: str | None = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `row_number` (zero-based), `shard` and `slot` (zero-based, contiguous) to every row.

    Shard row counts differ by at most one. Rows are numbered in key order, so the result depends
    on the data, the seed and the number of shards, but not on partitioning. Null keys sort first,
    ties are broken by a content hash, and duplicate rows each get their own slot. Other columns pass
    through, including nulls, unless they share a name with one of the three added columns. Empty
    input returns no rows.

    If the keys are unique and small enough to broadcast back to the scan, only the keys are sorted.
    Otherwise the rows are range-partitioned by key in a single shuffle. Without a `key_column`, the
    rows of an unfiltered Parquet table are numbered in storage order, by file name and row index.
    This never shuffles the rows, whatever the table size, and is reproducible while the files are unchanged.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    numbered_df, n_rows = (
        _number_rows_by_key(rows, key_column)
        if key_column
        else _number_rows_in_storage_order(rows)
    )
    position = FeistelPermutation(n_rows, seed).forward(col("row_number"))
    return numbered_df.select(
        "row", "row_number", position.alias("position")
    ).selectExpr(
        "row.*",
        "row_number",
        f"int(position % {shards}) AS shard",
        f"position DIV {shards} AS slot",
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, file_bytes: int = 128 << 20
) -> int:
    """Write the result of `assign_shards` to a new directory, partitioned as `shard=S/part=P` and sorted by slot.

    Each row is shuffled directly to the task that writes its part, which holds about `file_bytes` of
    string data. Returns n, the number of slots per part. Part P starts at slot `P * n`, so a reader can
    resume from any slot. An existing `part` column is overwritten.
    """
    varlen_columns = [
        f"`{name.replace('`', '``')}`"
        for name, dtype in sharded_df.dtypes
        if dtype in ("string", "binary")
    ]
    size = sum(
        (coalesce(octet_length(name), lit(0)) for name in varlen_columns),
        lit(8 * len(sharded_df.columns)),
    )
    n_rows, avg_row_bytes, max_shard = sharded_df.agg(
        count("*"), avg(size), F.max("shard")
    ).first()
    slots_per_part = max(int(file_bytes / (avg_row_bytes or 1)), 1)
    shards = (max_shard or 0) + 1
    (
        sharded_df.withColumn("part", expr(f"slot DIV {slots_per_part}"))
        .repartitionById(
            n_rows // slots_per_part + shards, expr(f"int(part * {shards} + shard)")
        )
        .sortWithinPartitions("shard", "part", "slot")
        .write.partitionBy("shard", "part")
        .parquet(output_dir)
    )
    return slots_per_part


def _number_rows_by_key(rows: DataFrame, key_column: str) -> tuple[DataFrame, int]:
    """Return each `row` with its `row_number` in key order, and the total row count."""
    keyed_df = rows.select(
        col(key_column).alias("key"), pack_columns(rows, *_ADDED_COLUMNS).alias("row")
    )
    n_rows, n_keys = keyed_df.agg(count("*"), count_distinct("key")).first()
    if (
        n_keys == n_rows
        and is_broadcastable(n_rows)
        and dict(keyed_df.dtypes)["key"] in ("int", "bigint")
    ):
        key_ranks = written(
            running(
                keyed_df.select("key"), [], ["key"], _SLICE_ROWS, place=row_number()
            )
        )
        ranked_df = keyed_df.join(key_ranks.hint("broadcast"), "key")
    else:
        # Unique keys need no tiebreaker, so two of the three scans avoid reading full rows.
        sort_keys = ["key"] if n_keys == n_rows else ["key", "xxhash64(to_json(row))"]
        ranked_df = running(keyed_df, [], sort_keys, _SLICE_ROWS, place=row_number())
    return ranked_df.selectExpr("row", "place - 1 AS row_number"), n_rows


def _number_rows_in_storage_order(rows: DataFrame) -> tuple[DataFrame, int]:
    indexed_df = rows.select(
        "_metadata.file_path",
        "_metadata.row_index",
        pack_columns(rows, *_ADDED_COLUMNS).alias("row"),
    )
    file_stats, metrics = materialize_with_metrics(
        indexed_df.groupBy("file_path").agg(
            count("*").alias("n_rows"), F.max("row_index").alias("last_row")
        ),
        files="count(*)",
        size="coalesce(sum(n_rows), 0)",
        gaps="count_if(last_row >= n_rows)",
    )
    if metrics["gaps"]:
        raise ValueError(
            "filtered rows have no gapless stored order; name a key column"
        )
    file_offsets = running(
        file_stats, [], ["file_path"], first_row=running_sum("n_rows", False)
    )
    joined_df = indexed_df.join(
        broadcast_if_small(file_offsets, metrics["files"]), "file_path"
    )
    return (
        joined_df.selectExpr("row", "first_row + row_index AS row_number"),
        metrics["size"],
    )
