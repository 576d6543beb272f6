"""Payment trends by day, payment route and signup cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import (
    as_money_total,
    day_of,
    money_sum,
    month_of,
    whole_seconds_between,
)
from tallyhouse.operators.ordering import running, running_sum
from tallyhouse.payments.entries import COMPLETED, COMPLETED_DEPOSIT, UNSUCCESSFUL
from tallyhouse.plans.parallelism import (
    broadcast_if_small,
    prepare_skew_join_lookup,
    union_all,
)
from tallyhouse.plans.staging import staged, stage_with_metrics


def cash_flow(ledger: DataFrame) -> DataFrame:
    """Return daily completed cash flow with total and first-time depositor counts, including inactive days.

    The ledger is pre-aggregated by depositor and day, which limits skew to at most one row per
    account per calendar day.
    """
    depositor = expr("IF(feed = 'deposits', user_id, NULL) AS depositor")
    active_days = (
        ledger.filter(COMPLETED)
        .groupBy(depositor, expr(f"{day_of('create_time')} AS day"))
        .agg(expr("sum(amount) AS amount"))
        .selectExpr("*", "day = min(day) OVER (PARTITION BY depositor) AS is_first")
        .groupBy("day")
        .agg(
            expr(f"{money_sum('amount', where='depositor IS NOT NULL')} AS deposits"),
            expr(f"{money_sum('amount', where='depositor IS NULL')} AS withdrawals"),
            expr("count(depositor) AS depositors"),
            expr("count_if(is_first AND depositor IS NOT NULL) AS first_depositors"),
        )
        .selectExpr(
            "*",
            "deposits - withdrawals AS net",
            "sum(deposits - withdrawals) OVER (ORDER BY day) AS running_net",
            "coalesce(lead(day) OVER (ORDER BY day) - 1, day) AS last_quiet_day",
        )
    )
    amount_cols = ("deposits", "withdrawals", "net")
    count_cols = ("depositors", "first_depositors")
    return active_days.selectExpr(
        "*", "explode(sequence(day, last_quiet_day)) AS date"
    ).selectExpr(
        "date",
        *(
            f"{as_money_total(f'IF(date = day, {name}, 0)')} AS {name}"
            for name in amount_cols
        ),
        f"{as_money_total('running_net')} AS running_net",
        *(f"IF(date = day, {name}, 0) AS {name}" for name in count_cols),
    )


def route_performance(ledger: DataFrame) -> DataFrame:
    """Return volume, success rate and exact median completion time per feed, month and route.

    The median is computed from a histogram of one-second bins, which is built before the shuffle.
    """
    histogram = staged(_completion_histogram(ledger))
    totals = histogram.groupBy("route").agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("entries", "completed", "unsuccessful")
        ),
        expr(f"{money_sum('amount')} AS completed_amount"),
        expr(
            "try_divide(sum(completed), sum(completed + unsuccessful)) AS success_rate"
        ),
        expr("(sum(timed) + 1) div 2 AS middle"),
    )
    bins = running(
        histogram.select("route", "seconds", "timed"),
        ["route"],
        ["seconds"],
        up_to=running_sum("timed"),
    )
    # A route with no known completion times has a single bin, with null seconds.
    return (
        bins.join(prepare_skew_join_lookup(totals), "route")
        .filter("middle = 0 OR middle > up_to - timed AND middle <= up_to")
        .selectExpr(
            "route.*",
            *totals.drop("route", "middle").columns,
            "seconds AS median_seconds",
        )
    )


def _completion_histogram(ledger: DataFrame) -> DataFrame:
    """Count entries per `route` and completion time in `seconds`, which is null when unknown."""
    duration = whole_seconds_between("create_time", "update_time")
    seconds = expr(
        f"IF({COMPLETED} AND update_time >= create_time, {duration}, NULL) AS seconds"
    )
    return (
        ledger.groupBy(
            "feed", expr(f"{month_of('create_time')} AS month"), "channel", seconds
        )
        .agg(
            expr("count(*) AS entries"),
            expr(f"count_if({COMPLETED}) AS completed"),
            expr(f"count_if({UNSUCCESSFUL}) AS unsuccessful"),
            expr(f"{money_sum('amount', where=COMPLETED)} AS amount"),
        )
        .selectExpr(
            "struct(feed, month, channel) AS route",
            "IF(seconds IS NULL, 0, entries) AS timed",
            "* EXCEPT (feed, month, channel)",
        )
    )


def cohort_retention(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return monthly retention and deposit totals per signup month and channel, excluding test accounts."""
    cohort_cols = ["cohort_month", "reg_channel"]
    members = users.filter(
        "create_time IS NOT NULL AND is_test IS DISTINCT FROM 1"
    ).selectExpr(
        "user_id",
        "create_time AS signed_up",
        f"{month_of('create_time')} AS cohort_month",
        "reg_channel",
    )
    member_counts = members.selectExpr(*cohort_cols, "0 AS month_no", "1L AS members")
    cohort_window = f"PARTITION BY {', '.join(cohort_cols)} ORDER BY month_no"
    return (
        union_all(
            [
                member_counts,
                _deposits_since_signup(members, ledger.filter(COMPLETED_DEPOSIT)),
            ]
        )
        .groupBy(*cohort_cols, "month_no")
        .agg(
            expr("sum(members) AS members"),
            expr("coalesce(sum(depositors), 0) AS depositors"),
            expr(f"{money_sum('amount')} AS deposits"),
        )
        .selectExpr(
            *cohort_cols,
            "month_no",
            f"sum(members) OVER ({cohort_window}) AS cohort_size",
            "depositors",
            "deposits",
            f"depositors / sum(members) OVER ({cohort_window}) AS retention",
            f"{as_money_total(f'sum(deposits) OVER ({cohort_window})')} AS cumulative_deposits",
        )
    )


def _deposits_since_signup(members: DataFrame, deposits: DataFrame) -> DataFrame:
    """Return partial `depositors` and `amount` totals, to be summed per cohort and `month_no`.

    Deposits are pre-aggregated per account and month so that high-volume accounts do not skew the
    join with members. Only when a month has deposits both before and after signup are the
    pre-signup deposits read again and subtracted.
    """
    group_cols = ["cohort_month", "reg_channel", "month_no"]
    month = expr(f"{month_of('create_time')} AS month")
    monthly_totals, metrics = stage_with_metrics(
        deposits.groupBy("user_id", month)
        .agg(
            expr("sum(amount) AS amount"),
            expr("min(create_time) AS earliest"),
            expr("max(create_time) AS latest"),
        )
        .join(members, "user_id")
        .filter("latest >= signed_up")
        .selectExpr(
            "*",
            "CAST(months_between(month, cohort_month) AS int) AS month_no",
            "IF(earliest < signed_up, struct(user_id, signed_up), NULL) AS straddler",
        )
        .groupBy(*group_cols, "straddler")
        .agg(expr("count(*) AS depositors"), expr("sum(amount) AS amount")),
        straddlers="count(straddler)",
    )
    if not metrics["straddlers"]:
        return monthly_totals
    users_to_adjust = monthly_totals.filter("straddler IS NOT NULL").select(
        *group_cols, "straddler.*"
    )
    pre_signup_deposits = deposits.join(
        broadcast_if_small(users_to_adjust, metrics["straddlers"]), "user_id"
    ).filter(f"create_time < signed_up AND {month_of('create_time')} = cohort_month")
    return union_all(
        [
            monthly_totals,
            pre_signup_deposits.selectExpr(*group_cols, "-amount AS amount"),
        ]
    )
