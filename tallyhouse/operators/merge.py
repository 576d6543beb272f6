"""Bulk upserts that give the same result as applying the records sequentially.

Each batch is first reduced to one row per key. This is a plain aggregation, so a skewed key is
partially aggregated before the shuffle, and the join with the stored rows is one-to-one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.cleansing import field_default
from tallyhouse.plans.parallelism import is_broadcastable
from tallyhouse.schema import Field, Table


@dataclass(frozen=True)
class Upsert:
    """Column-level rules for upserting each key's records in `seq` order.

    Columns in `first` are set on insert. Those in `last` are overwritten by every record, even with
    null, and those in `last_known` only by non-null values. Any other column keeps its stored value,
    or takes its default on insert.

    With a `mark_prefix`, the table also tracks the `seq` that each value came from, in sequence
    columns with that prefix. Applying batches is then idempotent and order-independent.
    """

    table: Table
    first: tuple[str, ...] = ()
    last: tuple[str, ...] = ()
    last_known: tuple[str, ...] = ()
    mark_prefix: str | None = None

    def in_any_order(self, mark_prefix: str = "", seq_type: str = "bigint") -> Upsert:
        """Return an order-independent copy of this upsert, with sequence columns added to its table."""
        upsert = replace(self, mark_prefix=mark_prefix)
        return replace(
            upsert,
            table=self.table.with_fields(
                *(Field(name, seq_type) for name in upsert._marks())
            ),
        )

    def fold(self, records: DataFrame, *extra_aggs: str) -> DataFrame:
        """Reduce the records to one net change per key, with any additional SQL aggregates."""
        aggregates = [
            *(f"min_by({name}, seq) AS {name}" for name in self.first),
            *(f"max_by({name}, seq) AS {name}" for name in self.last),
            *(
                f"max_by({name}, {_seq_if_not_null(name)}) AS {name}"
                for name in self.last_known
            ),
            *(
                f"{seq_expr} AS {seq_col}"
                for seq_col, seq_expr in self._marks().items()
            ),
            *extra_aggs,
        ]
        return records.groupBy(*self.table.key).agg(*map(expr, aggregates))

    def merge(
        self, stored: DataFrame, net_changes: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        """Merge the output of `fold` into the stored rows, flagging inserted keys with `is_new`.

        `extra_exprs` are additional SQL columns, which can reference the aliases `stored` and `batch`.
        """
        stored = stored.selectExpr("*", "true AS _present").alias("stored")
        batch = net_changes.selectExpr("*", "true AS _present").alias("batch")
        return stored.join(batch, list(self.table.key), "full").selectExpr(
            *(f"{self._merged(field)} AS {field.name}" for field in self.table.fields),
            "stored._present IS NULL AS is_new",
            *extra_exprs,
        )

    def apply(
        self, stored: DataFrame, records: DataFrame, *extra_exprs: str
    ) -> DataFrame:
        """Reduce the records to one row per key and merge them into the stored rows."""
        return self.merge(stored, self.fold(records), *extra_exprs)

    def apply_counted(
        self, stored: DataFrame, records: DataFrame, max_records: int
    ) -> DataFrame:
        """Like `apply`, but merge only the affected stored rows if `max_records` is small enough to broadcast."""
        if not is_broadcastable(max_records):
            return self.apply(stored, records)
        key = list(self.table.key)
        batch_keys = records.select(*key).hint("broadcast")
        unchanged = stored.join(batch_keys, key, "left_anti").selectExpr(
            "*", "false AS is_new"
        )
        return self.apply(
            stored.join(batch_keys, key, "left_semi"), records
        ).unionByName(unchanged)

    def _mark(self, name: str) -> str:
        return f"{self.mark_prefix}{name}_seq"

    def _marks(self) -> dict[str, str]:
        """Map each sequence column to its SQL aggregate."""
        if self.mark_prefix is None:
            return {}
        seq_aggs = {self._mark("first"): "min(seq)"} if self.first else {}
        seq_aggs[self._mark("last")] = "max(seq)"
        return seq_aggs | {
            self._mark(name): f"max({_seq_if_not_null(name)})"
            for name in self.last_known
        }

    def _merged(self, field: Field) -> str:
        name = field.name
        first_seq_col = self._mark("first")
        if name in self.table.key:
            return name
        if name in self.first or name == first_seq_col:
            # A stored row with a null sequence value predates all records.
            is_earlier = (
                f"batch.{first_seq_col} < stored.{first_seq_col}"
                if self._marks()
                else "false"
            )
            use_batch_value = f"stored._present IS NULL OR {is_earlier}"
        elif name in self.last:
            use_batch_value = f"batch._present AND {self._is_later('last')}"
        elif name in self.last_known:
            use_batch_value = f"batch.{name} IS NOT NULL AND {self._is_later(name)}"
        elif name in self._marks():
            return f"greatest(stored.{name}, batch.{name})"
        else:
            return f"IF(stored._present, stored.{name}, {field_default(field)})"
        return f"IF({use_batch_value}, batch.{name}, stored.{name})"

    def _is_later(self, name: str) -> str:
        seq_col = self._mark(name)
        return (
            f"coalesce(batch.{seq_col} > stored.{seq_col}, true)"
            if self._marks()
            else "true"
        )


def _seq_if_not_null(name: str) -> str:
    return f"IF({name} IS NOT NULL, seq, NULL)"


def first_per_key(rows: DataFrame, key: Sequence[str], *order: str) -> DataFrame:
    """Deduplicate by key, keeping the first row in `order`. Spark also deduplicates per task before the shuffle."""
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(order)}) AS _place"
    return rows.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")
