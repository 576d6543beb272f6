"""Streaming job that syncs feed records into the users, ledger and wallets.

Rows track the `seq` that each value came from, so the result is independent of delivery order,
duplicates and batch boundaries. Staff edits and batch syncs preserve those sequence numbers.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.feeds.records import ACCOUNT_COLUMNS, normalize_json_records
from tallyhouse.feeds.sync import publish_sync
from tallyhouse.feeds.upserts import STREAM_UPSERTS, StagingBatch
from tallyhouse.plans.parallelism import spread
from tallyhouse.schema import LEDGER
from tallyhouse.sources.store import Tables
from tallyhouse.streaming.runner import Stream


def sync_tables(tables: Tables, records: DataFrame) -> Tables:
    """Upsert the records into the users, the ledger and the wallets, and log the count per feed."""
    staging_rows = normalize_json_records(spread(records, "seq"))
    batch = StagingBatch.of(
        staging_rows.selectExpr("seq", "fetched_at", *LEDGER.columns, *ACCOUNT_COLUMNS)
    )
    feed_counts = batch.rows.groupBy("feed").agg(
        expr("count(*) AS synced"),
        expr("concat('seq ', min(seq), ' to ', max(seq)) AS source"),
        expr("CAST(NULL AS string) AS error"),
        expr("max(fetched_at) AS fetched_at"),
    )
    return publish_sync(tables, "stream", batch, STREAM_UPSERTS, feed_counts)


SYNC_STREAM = Stream("sync", sync_tables)
