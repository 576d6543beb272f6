"""The nine business reports.

Reports use the lifetime totals in `user_financials`, which are set by rosters and staff edits and
never updated by feeds; `payments.reconciliation` shows where they differ from the ledger. Ties are
broken by ascending ID or label, so results are deterministic for the same input tables.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import as_money_total, day_of, money_mean, money_sum
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.ordering import with_position, top_n
from tallyhouse.operators.top_matches import top_matches, with_details
from tallyhouse.plans.parallelism import run_concurrently
from tallyhouse.schema import AGENTS, DEVICES, FINANCIALS, USERS
from tallyhouse.sources.store import Tables

DEFAULT_LIMIT = 20
MAX_LIMIT = 100
IDLE_DAYS = 7

_IDENTITY_COLUMNS = ("user_id", "username", "phone", "city")


def top_depositors(tables: Tables, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the accounts with the largest positive lifetime deposits."""
    depositors_df = tables.read(FINANCIALS).filter("total_deposits > 0")
    return _top_users_by(
        tables, depositors_df, limit, "total_deposits", "recharge_count", "balance"
    )


def top_withdrawals(tables: Tables, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the accounts with the largest positive lifetime withdrawals."""
    withdrawers_df = tables.read(FINANCIALS).filter("total_withdrawals > 0")
    return _top_users_by(
        tables, withdrawers_df, limit, "total_withdrawals", "total_deposits", "balance"
    )


def high_balance_users(tables: Tables, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the accounts with the highest balances. Null balances sort first."""
    metric_columns = ("balance", "total_deposits", "total_withdrawals", "frozen_amount")
    return _top_users_by(tables, tables.read(FINANCIALS), limit, *metric_columns)


def inactive_users(
    tables: Tables, as_of: datetime, idle_days: int = IDLE_DAYS, limit: int = MAX_LIMIT
) -> DataFrame:
    """Return accounts with active status that have been idle for over `idle_days`, longest idle first.

    Accounts with no recorded activity are excluded.
    """
    cutoff = literal(as_of - timedelta(days=idle_days))
    idle_df = tables.read(DEVICES).filter(f"last_active_time < {cutoff}")
    lookup_dfs = [
        tables.read(USERS).filter("user_status = 0").select(*_IDENTITY_COLUMNS),
        tables.read(FINANCIALS).select("user_id", "balance", "total_deposits"),
    ]
    sort_keys = ("last_active_time", "user_id")
    return top_matches(
        idle_df.select(*sort_keys),
        lookup_dfs,
        "user_id",
        _validate_limit(limit),
        *sort_keys,
    ).select(
        "position", *_IDENTITY_COLUMNS, "last_active_time", "balance", "total_deposits"
    )


def zero_deposit_users(tables: Tables, limit: int = MAX_LIMIT) -> DataFrame:
    """Return the newest non-test accounts whose lifetime deposits are exactly 0."""
    profile_columns = (*_IDENTITY_COLUMNS, "reg_channel", "create_time")
    non_test_df = tables.read(USERS).filter("is_test = 0").select(*profile_columns)
    zero_deposit_df = (
        tables.read(FINANCIALS).filter("total_deposits = 0").select("user_id")
    )
    latest_df = top_matches(
        non_test_df,
        [zero_deposit_df],
        "user_id",
        _validate_limit(limit),
        "create_time DESC NULLS FIRST",
        "user_id",
    )
    enriched_df = with_details(latest_df, "user_id", tables.read(DEVICES))
    return enriched_df.select("position", *profile_columns, "last_active_time").orderBy(
        "position"
    )


def agent_performance(tables: Tables, limit: int = 50) -> DataFrame:
    """Return the top approved agents by direct referrals, with their referrals' total deposits."""
    agents_df = tables.read(AGENTS)
    referral_totals_df = (
        agents_df.filter("inviter_user_id IS NOT NULL")
        .join(tables.read(FINANCIALS), "user_id", "left")
        .groupBy(expr("inviter_user_id AS user_id"))
        .agg(expr("count(*) AS referrals"), expr("sum(total_deposits) AS deposits"))
    )
    approved_df = (
        agents_df.filter("agent_status = 3")
        .join(tables.read(USERS), "user_id")
        .join(referral_totals_df, "user_id", "left")
        .selectExpr(
            "user_id AS agent_id",
            "username",
            "city",
            "agent_level",
            "coalesce(referrals, 0) AS referrals",
            f"{as_money_total('coalesce(deposits, 0)')} AS referred_deposits",
        )
    )
    return top_n(approved_df, _validate_limit(limit), "referrals DESC", "agent_id")


def channel_performance(tables: Tables) -> DataFrame:
    """Rank acquisition channels by total deposits. Averages ignore null values."""
    channels_df = _user_totals(
        tables,
        "reg_channel AS channel",
        "count(*) AS user_count",
        f"{money_sum('total_deposits')} AS total_deposits",
        f"{money_mean('total_deposits')} AS avg_deposit",
        f"{money_mean('balance')} AS avg_balance",
        "count_if(total_deposits > 0) AS deposited_users",
    )
    ranked_df = with_position(channels_df, "total_deposits DESC", "channel NULLS LAST")
    return ranked_df.fillna({"channel": "Unknown"})


def city_financials(tables: Tables, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Return the top cities by total deposits, with total withdrawals and average balance."""
    cities_df = _user_totals(
        tables,
        "city",
        "count(*) AS user_count",
        f"{money_sum('total_deposits')} AS total_deposits",
        f"{money_sum('total_withdrawals')} AS total_withdrawals",
        f"{money_mean('balance')} AS avg_balance",
    )
    ranked_df = top_n(
        cities_df, _validate_limit(limit), "total_deposits DESC", "city NULLS LAST"
    )
    return ranked_df.fillna({"city": "Unknown"})


def new_users_summary(tables: Tables, days: int = 30) -> DataFrame:
    """Return signup counts, depositor counts and total deposits for the latest dates with signups."""
    signups_df = _user_totals(
        tables,
        f"{day_of('create_time')} AS date",
        "count(*) AS new_users",
        "count_if(total_deposits > 0) AS deposited",
        f"{money_sum('total_deposits')} AS total_deposits",
    )
    return top_n(signups_df.filter("date IS NOT NULL"), days, "date DESC")


def publish_reports(
    tables: Tables,
    output: str,
    as_of: datetime,
    idle_days: int = IDLE_DAYS,
    limit: int = DEFAULT_LIMIT,
) -> Tables:
    """Write one table per report, replacing the previous reports only after all writes succeed."""
    report_args = {
        top_depositors: [limit],
        top_withdrawals: [limit],
        high_balance_users: [limit],
        inactive_users: [as_of, idle_days],
        zero_deposit_users: [],
        agent_performance: [],
        channel_performance: [],
        city_financials: [],
        new_users_summary: [],
    }
    results = run_concurrently(
        tables.spark,
        lambda report: report(tables, *report_args[report]),
        list(report_args),
    )
    report_dfs = {
        report.__name__: result for report, result in zip(report_args, results)
    }
    return Tables.open(tables.spark, output).publish(
        report_dfs, notes={"as_of": as_of.isoformat()}
    )


def _validate_limit(limit: int) -> int:
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"a report lists from 0 to {MAX_LIMIT} rows, not {limit}")
    return limit


def _top_users_by(
    tables: Tables, financials_df: DataFrame, limit: int, *columns: str
) -> DataFrame:
    """Return the top users, ranked by the first of `columns` in descending order."""
    metrics_df = financials_df.select("user_id", *columns)
    users_df = tables.read(USERS).select(*_IDENTITY_COLUMNS)
    sort_keys = (f"{columns[0]} DESC NULLS FIRST", "user_id")
    top_users_df = top_matches(
        metrics_df, [users_df], "user_id", _validate_limit(limit), *sort_keys
    )
    return top_users_df.select("position", *_IDENTITY_COLUMNS, *columns)


def _user_totals(tables: Tables, group_expr: str, *agg_exprs: str) -> DataFrame:
    """Aggregate all users, including those without financials. Null keys form their own group."""
    accounts_df = tables.read(USERS).join(tables.read(FINANCIALS), "user_id", "left")
    return accounts_df.groupBy(expr(group_expr)).agg(*map(expr, agg_exprs))
