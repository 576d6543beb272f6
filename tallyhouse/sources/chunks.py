"""Send rows from the executors to an external receiver as JSON arrays of bounded size."""

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.plans.staging import staged
from tallyhouse.sources.task_files import whole_file

CHUNK_ROWS = 200
# Bytes of JSON per Arrow batch passed to a Python task, rounded up to whole chunks. Each chunk is a
# single row at that point, so Spark's default limits would allow thousands of them in one batch.
BATCH_BYTES = 1 << 20
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Takes a chunk's name and JSON array and returns whether the chunk was accepted. Spark may run a
# task twice, so receivers must treat the name as an idempotency key. Raising an exception fails
# the task, which Spark then retries; return False to skip a chunk instead.
Receiver = Callable[[str, str], bool]


@dataclass(frozen=True)
class FolderReceiver:
    """Receiver that writes each chunk to `<name>.json`, unless `refuses` returns True for any of its rows."""

    folder: str
    refuses: Callable[[dict], bool] | None = None

    def __call__(self, name: str, payload: str) -> bool:
        if self.refuses and any(
            map(self.refuses, json.loads(payload, parse_float=Decimal))
        ):
            return False
        with whole_file(f"{self.folder}/{name}.json") as stream:
            stream.write(payload.encode())
        return True


def deliver_chunks(
    rows: DataFrame,
    chunk_key: Sequence[str],
    receiver: Receiver,
    *agg_exprs: str,
    item: str = "item",
    full_rows: int | None = None,
) -> DataFrame:
    """Eagerly send all chunks and return one receipt per chunk. A rejected chunk does not block the others.

    Rows are grouped into chunks by `chunk_key`; the caller must bound the chunk size. Each chunk contains
    its rows' `item` values (a `json_object` SQL expression) ordered by `place`, and is named
    `<first key>/<other keys joined by dashes>`. A receipt contains the key, `row_count`, the SQL
    aggregates in `agg_exprs`, `accepted` and `accepted_rows`. Receipts are checkpointed, so reading
    them does not resend any chunks.

    Rows produced by `running`, with their `slice_number` as `slice`, can avoid another full shuffle. If
    `full_rows` (the row count of a full chunk) is set, each slice sends its full chunks directly and only
    the partial chunks at its boundaries are shuffled. In that case `agg_exprs` must support
    re-aggregating their own output, e.g. `sum(n) AS n`.

    The session's Arrow batch size is limited to `BATCH_BYTES` for the duration of the call, so each
    task holds only a few chunks in Python memory at a time.
    """
    rows = rows.withColumn("row_count", lit(1))
    if full_rows is None:
        receipts_df = _send_chunks(
            _aggregate_items(rows, chunk_key, agg_exprs, item), chunk_key, receiver
        )
    else:
        is_full = f"row_count = {full_rows}"
        slice_chunks_df = _aggregate_items(
            rows, [*chunk_key, "slice"], agg_exprs, item
        ).drop("slice")
        slice_chunks_df = _send_chunks(
            slice_chunks_df, chunk_key, receiver, only=is_full
        )
        boundary_chunks_df = _aggregate_items(
            slice_chunks_df.filter(f"NOT ({is_full})"), chunk_key, agg_exprs, "item"
        )
        receipts_df = slice_chunks_df.filter(is_full).unionByName(
            _send_chunks(boundary_chunks_df, chunk_key, receiver)
        )
    return receipts_df.selectExpr(
        "* EXCEPT (place, item)", "IF(accepted, row_count, 0) AS accepted_rows"
    )


def _aggregate_items(
    rows: DataFrame, key: Sequence[str], agg_exprs: Sequence[str], item: str
) -> DataFrame:
    """Aggregate to one row per key, with items joined by commas. The output can be re-aggregated."""
    sorted_items = f"sort_array(collect_list(struct(place, {item} AS item))).item"
    item_aggs = ("min(place) AS place", f"array_join({sorted_items}, ',') AS item")
    return rows.groupBy(*key).agg(
        *map(expr, ("CAST(sum(row_count) AS int) AS row_count", *agg_exprs, *item_aggs))
    )


def _send_chunks(
    chunks_df: DataFrame,
    chunk_key: Sequence[str],
    receiver: Receiver,
    only: str = "true",
) -> DataFrame:
    """Send chunks matching the `only` predicate and add an `accepted` column. Unsent chunks keep their `item`."""
    payloads_df = chunks_df.selectExpr(
        "* EXCEPT (item)",
        f"concat({chunk_key[0]}, '/', concat_ws('-', {', '.join(chunk_key[1:])})) AS _name",
        f"IF({only}, concat('[', item, ']'), NULL) AS _payload",
        f"IF({only}, NULL, item) AS item",
    )
    receiver_columns = ["_name", "_payload"]
    schema = StructType(
        [field for field in payloads_df.schema if field.name not in receiver_columns]
    )

    def send_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            accepted_flags = [
                receiver(name.as_py(), payload.as_py()) if payload.is_valid else None
                for name, payload in zip(*batch.select(receiver_columns).columns)
            ]
            yield batch.drop_columns(receiver_columns).append_column(
                "accepted", pa.array(accepted_flags, pa.bool_())
            )

    with _limit_arrow_batch_size(chunks_df.sparkSession):
        return staged(
            payloads_df.mapInArrow(send_batches, schema.add("accepted", BooleanType()))
        )


@contextmanager
def _limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    previous_limit = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None)
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)
    try:
        yield
    finally:
        if previous_limit is None:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)
        else:
            spark.conf.set(_ARROW_BATCH_BYTES_CONF, previous_limit)
