"""Query entry points for the streaming jobs. Each processes all available input and returns the result.

`location` is never modified. A later call with the same `output` resumes the same stream.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.accounts.export import export_if_changed, read_export
from tallyhouse.feeds.sync import synced_rows
from tallyhouse.plans.staging import output_folder
from tallyhouse.sources.store import Tables
from tallyhouse.streaming.account_edits import build_edit_stream
from tallyhouse.streaming.live_totals import TOTALS_STREAM, current_totals
from tallyhouse.streaming.monitors import (
    CASHOUT_ALERTS,
    CASHOUT_STREAM,
    WINDOW_STREAM,
    payment_windows,
)
from tallyhouse.streaming.runner import Stream
from tallyhouse.streaming.table_sync import SYNC_STREAM
from tallyhouse.streaming.withdrawal_history import HISTORY_STREAM, WITHDRAWAL_HISTORY


def continuous_sync(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Stream the feed records into the users, ledgers and wallets, and return the synced rows."""
    return synced_rows(_process_backlog(SYNC_STREAM, spark, location, output))


def stream_summary(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the summary totals, updated incrementally from new and corrected feed records."""
    return current_totals(_process_backlog(TOTALS_STREAM, spark, location, output))


def stream_payment_windows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return payment volume and failures per 20-minute window, deduplicating refetched payments."""
    return payment_windows(_process_backlog(WINDOW_STREAM, spark, location, output))


def stream_quick_cashouts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return alerts for withdrawals requested within 30 minutes of a deposit to the same account."""
    return _process_backlog(CASHOUT_STREAM, spark, location, output).read(
        CASHOUT_ALERTS
    )


def stream_withdrawal_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return each withdrawal's status history, flagging changes that follow a final status."""
    return _process_backlog(HISTORY_STREAM, spark, location, output).read(
        WITHDRAWAL_HISTORY
    )


def refresh_export(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Stream the staff requests, export after each batch of changes, and return the latest export."""
    output = output_folder(spark, output)
    export_folder = f"{output}/export"
    tables = _process_backlog(build_edit_stream(export_folder), spark, location, output)
    return read_export(export_if_changed(tables, export_folder)).drop("position")


def _process_backlog(
    stream: Stream, spark: SparkSession, location: str, output: str | None
) -> Tables:
    tables = Tables.working_copy(spark, location, output)
    return stream.run_once(tables, tables.plain_path(stream.source))
