"""Sync individual tables from feed records, with row-level audit columns.

Each function publishes only the affected partitions and returns the full table.
The audit columns are stored alongside the declared schema columns and are not visible to
other readers.
"""

from pyspark.sql import DataFrame

from tallyhouse.feeds.fields import FIELD_NAMES
from tallyhouse.feeds.records import (
    ACCOUNT_COLUMNS,
    STAGING_COLUMNS,
    normalize_json_records,
)
from tallyhouse.feeds.upserts import (
    UPSERT_PAYMENT,
    UPSERT_USER,
    UPSERT_WALLET,
    StagingBatch,
    balances,
    sightings,
)
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.merge import Upsert
from tallyhouse.plans.staging import stage_with_metrics
from tallyhouse.schema import LEDGER, TEXT, USERS, WALLET, WALLETS, Field, Table
from tallyhouse.sources.parts import id_range_start, in_ranges, on_days
from tallyhouse.sources.store import UserIdRanges, Tables

_IS_NEW = Field("is_new", "boolean")
_AUDIT_FIELDS = (_IS_NEW, Field("records", "bigint"), Field("stored_status", TEXT))


def sync_users(tables: Tables, records: DataFrame) -> DataFrame:
    """Upsert users from the records, flagging inserted users with `is_new`."""
    return _sync_per_user(
        tables,
        USERS,
        UPSERT_USER,
        sightings(normalize_json_records(records, *ACCOUNT_COLUMNS)),
    )


def sync_wallets(tables: Tables, records: DataFrame) -> DataFrame:
    """Upsert each user's last received balance, flagging inserted wallets with `is_new`."""
    return _sync_per_user(
        tables,
        WALLETS,
        UPSERT_WALLET,
        balances(normalize_json_records(records, *FIELD_NAMES[WALLET])),
    )


def sync_ledger(tables: Tables, records: DataFrame, feed: str) -> DataFrame:
    """Upsert one feed's payments and return that feed's full ledger.

    Each entry includes `is_new`, `records` (the number of distinct records applied) and
    `stored_status` (the status before the upsert).
    """
    feed_filter = f"feed = {literal(feed)}"
    audited_table = UPSERT_PAYMENT.table.with_fields(*_AUDIT_FIELDS)
    batch = StagingBatch.of(
        normalize_json_records(
            records.filter(feed_filter), *STAGING_COLUMNS
        ).selectExpr("seq", *LEDGER.columns)
    )
    merged_df = UPSERT_PAYMENT.merge(
        tables.read(UPSERT_PAYMENT.table, batch.days),
        UPSERT_PAYMENT.fold(batch.payments.distinct(), "count(*) AS records"),
        "coalesce(batch.records, 0) AS records",
        "stored.status AS stored_status",
    )
    merged_df = tables.publish(overwrite_days={audited_table: merged_df}).read(
        LEDGER.with_fields(*_AUDIT_FIELDS), batch.days
    )
    unaffected_df = tables.read(LEDGER).filter(f"NOT {on_days(batch.days)}")
    return merged_df.union(
        unaffected_df.selectExpr("*", "false", "0L", "status")
    ).filter(feed_filter)


def _sync_per_user(
    tables: Tables, table: Table, upsert: Upsert, rows: DataFrame
) -> DataFrame:
    rows, batch_metrics = stage_with_metrics(
        rows.drop("record"), size="count(*)", ranges=f"collect_set({id_range_start()})"
    )
    ranges = batch_metrics["ranges"]
    merged_ranges = UserIdRanges(
        ranges,
        upsert.apply_counted(
            tables.read(upsert.table, ranges=ranges), rows, batch_metrics["size"]
        ),
    )
    published = tables.publish(
        overwrite_ranges={upsert.table.with_fields(_IS_NEW): merged_ranges}
    )
    unaffected_df = tables.read(table).filter(f"NOT {in_ranges(ranges)}")
    return published.read(table.with_fields(_IS_NEW), ranges=ranges).union(
        unaffected_df.selectExpr("*", "false")
    )
