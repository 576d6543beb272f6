"""Dashboard panels. All of them include test and banned accounts.

Each panel reads one or two columns and aggregates them before the shuffle, so row numbering only
runs on one row per day, code or label.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import day_of, money_sum
from tallyhouse.operators.ordering import with_position, top_n
from tallyhouse.plans.parallelism import union_all
from tallyhouse.schema import AGENTS, CHAT, DEVICES, FINANCIALS, LEDGER, USERS, WALLETS
from tallyhouse.sources.store import Tables

# Agent application stages, keyed by agent_status.
AGENT_STAGES = {0: "Not Applied", 1: "Pending", 2: "Rejected", 3: "Approved"}

# Bucket boundaries for the distribution panels.
BALANCE_BOUNDS = (100, 500, 1000, 5000)
DEPOSIT_BOUNDS = (500, 1000, 5000, 10000)


def summary(tables: Tables) -> DataFrame:
    """Return a single row of summary totals.

    Payments are included regardless of status, so these totals may differ from the lifetime totals
    in the reports. The last three columns are dashboard placeholders and are always 0.
    """
    account_counts = tables.read(USERS).selectExpr(
        "count(*) AS total_users",
        "count_if(user_status = 0) AS active_users",
        "count_if(user_status = 1) AS banned_users",
        "count_if(is_test = 1) AS test_users",
    )
    payment_totals = tables.read(LEDGER).selectExpr(
        "sum(IF(feed = 'deposits', amount, NULL)) AS total_deposits",
        "sum(IF(feed = 'withdrawals', amount, NULL)) AS total_withdrawals",
        "count_if(feed = 'deposits') AS total_recharges",
    )
    wallet_totals = tables.read(WALLETS).selectExpr("sum(balance) AS total_balance")
    amount_columns = ("total_deposits", "total_withdrawals", "total_balance")
    return union_all([account_counts, payment_totals, wallet_totals]).selectExpr(
        *(f"sum({name}) AS {name}" for name in account_counts.columns),
        *(f"{money_sum(name)} AS {name}" for name in amount_columns),
        "sum(total_recharges) AS total_recharges",
        "0 AS approved_agents",
        "0 AS total_frozen",
        "0 AS avg_deposit",
    )


def registrations_over_time(tables: Tables) -> DataFrame:
    """Count signups per day, oldest first. Days with no signups are omitted."""
    return with_position(_count_per_day(tables.read(USERS), "create_time"), "date")


def daily_active_users(tables: Tables, days: int = 30) -> DataFrame:
    """Count accounts by last active date, for the latest `days` such dates. Each account is counted once."""
    return top_n(
        _count_per_day(tables.read(DEVICES), "last_active_time"), days, "date DESC"
    )


def top_cities(tables: Tables, limit: int = 15) -> DataFrame:
    """Return the cities with the most accounts."""
    counts = tables.read(USERS).groupBy("city").count()
    return _label_nulls_as_unknown(
        top_n(counts, limit, "count DESC", "city NULLS LAST"), "city", "city"
    )


def platform_split(tables: Tables) -> DataFrame:
    """Count accounts by signup platform."""
    return _split(tables.read(USERS), "reg_source", "platform")


def channel_split(tables: Tables) -> DataFrame:
    """Count accounts by acquisition channel."""
    return _split(tables.read(USERS), "reg_channel", "channel")


def im_status(tables: Tables) -> DataFrame:
    """Count accounts by chat status. Values are not normalized, so '1' and '1.0' are distinct."""
    return _split(tables.read(CHAT), "im_user_status", "status")


def agent_funnel(tables: Tables) -> DataFrame:
    """Count accounts by agent application stage. Each unknown code gets its own row."""
    counts = (
        tables.read(AGENTS)
        .filter("agent_status IS NOT NULL")
        .groupBy("agent_status")
        .count()
    )
    when_clauses = " ".join(
        f"WHEN {code} THEN '{stage}'" for code, stage in AGENT_STAGES.items()
    )
    return with_position(counts, "agent_status").selectExpr(
        "position",
        f"CASE agent_status {when_clauses} ELSE 'Unknown' END AS status",
        "count",
    )


def member_levels(tables: Tables) -> DataFrame:
    """Count accounts by membership level, in numeric order."""
    counts = tables.read(AGENTS).groupBy("member_level").count()
    level_expr = (
        "concat('Level ', coalesce(CAST(member_level AS string), 'Unknown')) AS level"
    )
    return with_position(counts, "member_level NULLS LAST").selectExpr(
        "position", level_expr, "count"
    )


def balance_distribution(tables: Tables) -> DataFrame:
    """Count accounts by balance bucket."""
    return _count_per_bucket(tables.read(FINANCIALS), "balance", "0", BALANCE_BOUNDS)


def deposit_distribution(tables: Tables) -> DataFrame:
    """Count accounts by lifetime deposit bucket."""
    return _count_per_bucket(
        tables.read(FINANCIALS), "total_deposits", "No Deposit", DEPOSIT_BOUNDS
    )


def share_of_total(tables: Tables) -> DataFrame:
    """Return the slices of the three pie charts with integer percentages, rounded half up."""
    charts = {
        "platform": platform_split,
        "channel": channel_split,
        "im_status": im_status,
    }
    return union_all(
        panel(tables)
        .toDF("position", "label", "count")
        .selectExpr(
            f"'{chart}' AS chart",
            "*",
            "CAST((200 * count + sum(count) OVER ()) div (2 * sum(count) OVER ()) AS int) AS percent",
        )
        for chart, panel in charts.items()
    )


PANELS: tuple[Callable[[Tables], DataFrame], ...] = (
    summary,
    registrations_over_time,
    top_cities,
    agent_funnel,
    balance_distribution,
    member_levels,
    platform_split,
    channel_split,
    deposit_distribution,
    im_status,
    daily_active_users,
)


def publish_dashboard(tables: Tables, output: str) -> Tables:
    """Write one table per panel; they replace the previous panels only when all are complete."""
    panels = {panel.__name__: panel(tables) for panel in PANELS}
    return Tables.open(tables.spark, output).publish(panels)


def _count_per_day(rows: DataFrame, timestamp_column: str) -> DataFrame:
    dates = rows.filter(f"{timestamp_column} IS NOT NULL").selectExpr(
        f"{day_of(timestamp_column)} AS date"
    )
    return dates.groupBy("date").count()


def _split(rows: DataFrame, column: str, alias: str) -> DataFrame:
    counts = with_position(
        rows.groupBy(column).count(), "count DESC", f"{column} NULLS LAST"
    )
    return _label_nulls_as_unknown(counts, column, alias)


def _label_nulls_as_unknown(counts: DataFrame, column: str, alias: str) -> DataFrame:
    """Replace null with 'Unknown' after grouping, so that a stored 'Unknown' keeps its own row."""
    return counts.selectExpr(
        "position", f"coalesce({column}, 'Unknown') AS {alias}", "count"
    )


def _count_per_bucket(
    rows: DataFrame, amount_column: str, zero_label: str, bounds: Sequence[int]
) -> DataFrame:
    """Count rows per bucket, ordered by each bucket's minimum amount.

    Zero has its own bucket. Negative amounts go in the lowest non-zero bucket, nulls in the
    highest, and an amount equal to a boundary in the bucket above it.
    """
    when_clauses = " ".join(
        f"WHEN {amount_column} < {high} THEN '{low}-{high}'"
        for low, high in zip((1, *bounds), bounds)
    )
    bucket_expr = f"CASE WHEN {amount_column} = 0 THEN '{zero_label}' {when_clauses} ELSE '{bounds[-1]}+' END AS range"
    counts = rows.groupBy(expr(bucket_expr)).agg(
        expr("count(*) AS count"), expr(f"min({amount_column}) AS lowest")
    )
    return with_position(counts, "lowest NULLS LAST").drop("lowest")
