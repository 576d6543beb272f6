"""Delivery of the ledgers to an external receiver."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.json_values import json_object
from tallyhouse.functions.measures import money_sum
from tallyhouse.operators.ordering import row_number, running, slice_number
from tallyhouse.schema import LEDGER
from tallyhouse.sources.chunks import CHUNK_ROWS, Receiver, deliver_chunks


def deliver_ledgers(
    ledger: DataFrame, receiver: Receiver, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Send each feed's entries as consecutive, time-ordered chunks and return the delivery receipts."""
    if chunk_rows < 1:
        raise ValueError("a chunk holds at least one row")
    entries = running(
        ledger,
        ["feed"],
        ["create_time", "user_id"],
        place=row_number(),
        slice=slice_number(),
    )
    entries = entries.selectExpr(
        "*",
        f"(place - 1) div {chunk_rows} AS chunk_no",
        "create_time AS first_time",
        "create_time AS last_time",
    )
    return deliver_chunks(
        entries,
        ["feed", "chunk_no"],
        receiver,
        "min(first_time) AS first_time",
        "max(last_time) AS last_time",
        f"{money_sum('amount')} AS amount",
        item=json_object([name for name in LEDGER.columns if name != "feed"]),
        full_rows=chunk_rows,
    )


def accepted_per_feed(receipts: DataFrame) -> DataFrame:
    """Return the sent and accepted row counts for each feed."""
    return receipts.groupBy("feed").agg(
        expr("sum(row_count) AS sent_rows"), expr("sum(accepted_rows) AS accepted_rows")
    )


def has_negative_amount(entry: dict) -> bool:
    """Return whether the amount is negative, a booking error. Used as a `FolderReceiver` rejection rule."""
    return entry["amount"] < 0
