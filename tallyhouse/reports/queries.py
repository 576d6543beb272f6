"""Query entry points for running reports on a directory of tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from tallyhouse.functions.measures import as_money_total
from tallyhouse.plans.parallelism import union_all
from tallyhouse.plans.staging import output_folder
from tallyhouse.reports import rankings
from tallyhouse.reports.rankings import DEFAULT_LIMIT, IDLE_DAYS
from tallyhouse.sources.store import Tables

# The key column and amount expression that summarize each report's rows in the overview.
_HEADLINE_COLUMNS = {
    "top_depositors": ("user_id", "total_deposits"),
    "top_withdrawals": ("user_id", "total_withdrawals"),
    "high_balance_users": ("user_id", "balance"),
    "zero_deposit_users": ("user_id", "0"),
    "agent_performance": ("agent_id", "referred_deposits"),
    "channel_performance": ("channel", "total_deposits"),
    "city_financials": ("city", "total_deposits"),
    "new_users_summary": ("date", "total_deposits"),
}


def top_depositors(
    spark: SparkSession, location: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the accounts with the largest lifetime deposits."""
    return rankings.top_depositors(Tables.open(spark, location), limit)


def top_withdrawals(
    spark: SparkSession, location: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the accounts with the largest lifetime withdrawals."""
    return rankings.top_withdrawals(Tables.open(spark, location), limit)


def high_balance_users(
    spark: SparkSession, location: str, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the accounts with the highest balances."""
    return rankings.high_balance_users(Tables.open(spark, location), limit)


def zero_deposit_users(spark: SparkSession, location: str) -> DataFrame:
    """Return the 100 newest non-test accounts that have never deposited."""
    return rankings.zero_deposit_users(Tables.open(spark, location))


def agent_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 50 approved agents by direct referrals, with their referrals' total deposits."""
    return rankings.agent_performance(Tables.open(spark, location))


def channel_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return account, deposit and balance metrics for each acquisition channel."""
    return rankings.channel_performance(Tables.open(spark, location))


def city_financials(spark: SparkSession, location: str) -> DataFrame:
    """Return the top 20 cities by total deposits, with total withdrawals and average balance."""
    return rankings.city_financials(Tables.open(spark, location))


def new_users_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return signup counts, depositor counts and total deposits for the latest 30 signup dates."""
    return rankings.new_users_summary(Tables.open(spark, location))
