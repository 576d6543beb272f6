"""Query entry points for ledger analytics over a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.payments import estimates, trends
from tallyhouse.payments.delivery import (
    accepted_per_feed,
    deliver_ledgers,
    has_negative_amount,
)
from tallyhouse.payments.reconciliation import reconcile
from tallyhouse.payments.statements import review_queue, build_statements
from tallyhouse.schema import LEDGER, USERS
from tallyhouse.sources.chunks import FolderReceiver, Receiver
from tallyhouse.sources.store import Tables


def account_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each account's recorded lifetime totals and balance against the ledgers and its wallet."""
    return reconcile(Tables.open(spark, location))


def account_statement(spark: SparkSession, location: str) -> DataFrame:
    """Return each account's statement of completed payments with a running net total."""
    return build_statements(_read_ledger(spark, location))


def daily_cash_flow(spark: SparkSession, location: str) -> DataFrame:
    """Return daily deposits and withdrawals, the running net, and total and first-time depositor counts."""
    return trends.cash_flow(_read_ledger(spark, location))


def payment_channel_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly volume, success rate and completion time for each payment route."""
    return trends.route_performance(_read_ledger(spark, location))


def signup_cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return deposit retention for cohorts defined by signup month and acquisition channel."""
    tables = Tables.open(spark, location)
    return trends.cohort_retention(tables.read(USERS), tables.read(LEDGER))


def approx_active_payers(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily, weekly and monthly counts of distinct paying accounts."""
    return estimates.active_payers(_read_ledger(spark, location))


def approx_amount_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment amounts for each route."""
    return estimates.amount_percentiles(_read_ledger(spark, location))


def approx_busiest_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Return the accounts that make at least 1% of a month's payments, with estimated counts."""
    return estimates.busiest_accounts(_read_ledger(spark, location))


def batched_sink(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    receiver: Receiver | None = None,
) -> DataFrame:
    """Deliver the ledgers in chunks of 200, publish accepted counts per feed and return the receipts.

    The default receiver writes to a directory under `output` and rejects negative amounts.
    """
    output_tables = Tables.results(spark, output)
    receiver = receiver or FolderReceiver(
        f"{output_tables.location}/delivered", has_negative_amount
    )
    receipts = deliver_ledgers(_read_ledger(spark, location), receiver)
    output_tables.publish({"accepted_per_feed": accepted_per_feed(receipts)})
    return receipts


def _read_ledger(spark: SparkSession, location: str) -> DataFrame:
    return Tables.open(spark, location).read(LEDGER)
