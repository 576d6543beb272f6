"""Feed job entry points that run against a directory of tables.

Jobs treat `location` as read-only and publish any writes to `output`.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.feeds import audit, status
from tallyhouse.feeds.compaction import FLAGGED_RECORDS, KEPT, compact_log
from tallyhouse.feeds.landing import land_records, scan_day
from tallyhouse.feeds.record_sync import sync_ledger, sync_users, sync_wallets
from tallyhouse.feeds.records import STAGING_COLUMNS
from tallyhouse.feeds.rollforward import get_current_financials, roll_forward
from tallyhouse.feeds.sync import (
    backfill,
    sync_replacing,
    sync_responses,
    synced_rows,
    get_synced_rows_with_lineage,
)
from tallyhouse.functions.sql_text import literal
from tallyhouse.plans.parallelism import spread
from tallyhouse.plans.staging import output_folder
from tallyhouse.schema import (
    DEPOSITS,
    FEED_RECORDS,
    FEEDS,
    LANDED_FILES,
    LEDGER,
    PAGED_FILES,
    WALLET,
    WITHDRAWALS,
)
from tallyhouse.sources.chunks import FolderReceiver
from tallyhouse.sources.store import Tables, publish_result
from tallyhouse.sources.workbooks import HAS_ZIP_SIGNATURE, ingest_workbooks

_LEDGER_COLUMNS = ("user_id", "create_time", *LEDGER.value_columns)


def feed_backfill(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Backfill day by day from the landed workbooks and return the user, ledger and wallet rows."""
    tables = Tables.working_copy(spark, location, output)
    return synced_rows(backfill(tables, tables.read(LANDED_FILES), first_day, last_day))


def feed_sync_replace(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Deliver the landed workbooks to a directory in chunks, replace entire rows and return the result."""
    tables = Tables.working_copy(spark, location, output)
    receiver = FolderReceiver(f"{tables.location}/delivered")
    return synced_rows(
        sync_replacing(tables, tables.read(LANDED_FILES), receiver), with_users=False
    )


def sync_deposits(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert deposit records and return the deposit ledger with the number of records applied to each entry."""
    tables = Tables.working_copy(spark, location, output)
    return sync_ledger(tables, _read_feed_records(tables, DEPOSITS), DEPOSITS).select(
        *_LEDGER_COLUMNS, "is_new", "records"
    )


def sync_withdrawals(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert withdrawal records and return the withdrawal ledger with each entry's previous status."""
    tables = Tables.working_copy(spark, location, output)
    ledger_df = sync_ledger(
        tables, _read_feed_records(tables, WITHDRAWALS), WITHDRAWALS
    )
    return ledger_df.select(*_LEDGER_COLUMNS, "is_new", "stored_status")


def sync_wallet(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Reduce balance changes to one current wallet per user and return all wallets."""
    tables = Tables.working_copy(spark, location, output)
    return sync_wallets(tables, _read_feed_records(tables, WALLET))


def discover_feed_users(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Insert new users from the feeds, update existing users' names and phones, and return all users."""
    tables = Tables.working_copy(spark, location, output)
    return sync_users(tables, _read_feed_records(tables, *FEEDS))


def normalize_feed_records(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Parse and validate records, write them partitioned by outcome and feed, and return all rows."""
    validated_df = audit.validate_records(
        _read_feed_records(Tables.open(spark, location), *FEEDS)
    )
    classified_df = validated_df.selectExpr(
        "*", "IF(reject_reason IS NULL, 'accepted', 'rejected') AS outcome"
    )
    published_df = publish_result(
        classified_df, "staging_rows", output, partition_by=("outcome", "feed")
    )
    return published_df.selectExpr("seq", "feed", *STAGING_COLUMNS, "reject_reason")


def workbook_ingest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the typed cells of all landed workbooks and write a report of unreadable files to `output`."""
    workbooks_df = _read_landed_files(spark, location).filter(
        f"status_code = 200 AND {HAS_ZIP_SIGNATURE}"
    )
    cells_df, unreadable_df = ingest_workbooks(workbooks_df)
    publish_result(unreadable_df, "unreadable_files", output)
    return cells_df


def sync_status(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write and return the status line of every sync run."""
    return publish_result(
        status.get_run_status(_read_landed_files(spark, location)),
        "sync_status",
        output,
    )


def workbook_sync_status(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write and return the backfill and replace-mode status lines of every run."""
    return publish_result(
        status.get_workbook_run_status(_read_landed_files(spark, location)),
        "workbook_sync_status",
        output,
    )


def feed_health(spark: SparkSession, location: str) -> DataFrame:
    """Report whether each feed succeeded, failed or was missing in each sync run."""
    return status.get_run_health(_read_landed_files(spark, location))


def feed_outages(spark: SparkSession, location: str) -> DataFrame:
    """Report each feed's periods of consecutive failures and when it recovered."""
    return status.find_outages(_read_landed_files(spark, location))


def feed_field_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report each feed's field names and value types, flagging fields that no sync reads."""
    return audit.detect_schema_drift(
        _read_feed_records(Tables.open(spark, location), *FEEDS)
    )


def wallet_stale_balances(spark: SparkSession, location: str) -> DataFrame:
    """Find wallets where the last-arriving record overwrites a newer balance."""
    return audit.find_stale_wallets(
        _read_feed_records(Tables.open(spark, location), WALLET)
    )


def feed_coverage(
    spark: SparkSession,
    location: str,
    page_size: int = status.PAGE_SIZE,
    as_of: date | None = None,
) -> DataFrame:
    """Report whether each package, feed and day was fully fetched or needs a backfill."""
    return status.compute_coverage(
        _read_landed_files(spark, location), page_size, as_of
    )


def paged_feed_coverage(
    spark: SparkSession, location: str, as_of: date | None = None
) -> DataFrame:
    """Compute `feed_coverage` for responses that record their own page size, which is larger for backfills."""
    return status.compute_coverage(
        Tables.open(spark, location).read(PAGED_FILES), as_of=as_of
    )


def ledger_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Find stored payments whose amount or status would be overwritten by the pending records."""
    tables = Tables.open(spark, location)
    return audit.find_ledger_corrections(
        tables, _read_feed_records(tables, DEPOSITS, WITHDRAWALS)
    )


def same_second_payments(spark: SparkSession, location: str) -> DataFrame:
    """Find payments that a sync would merge because one user made them in the same second."""
    return audit.find_payment_key_collisions(
        _read_feed_records(Tables.open(spark, location), DEPOSITS, WITHDRAWALS)
    )


def financials_rollforward(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Apply feed payments and balances to the lifetime metrics and return the metrics with their deltas."""
    tables = Tables.working_copy(spark, location, output)
    return get_current_financials(roll_forward(tables, tables.read(FEED_RECORDS)))


def compact_feed_log(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write and return the records a sync needs to rebuild the same tables, with their retention flags."""
    return compact_log(Tables.open(spark, location).read(FEED_RECORDS), output).result(
        KEPT
    )[FLAGGED_RECORDS.columns]


def _read_landed_files(spark: SparkSession, location: str) -> DataFrame:
    return Tables.open(spark, location).read(LANDED_FILES)


def _read_feed_records(tables: Tables, *feeds: str) -> DataFrame:
    records = tables.read(FEED_RECORDS)
    return spread(records.filter(records.feed.isin(*feeds)), "seq")
