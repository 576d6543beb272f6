"""Churn prediction for recent depositors.

Time is bucketed into 30-day periods aligned to the cutoff. Each account and period with a deposit
is one example, with features as of the period's end and a label from the following period.
The model trains on the examples whose label period ended by the cutoff.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import days_between
from tallyhouse.functions.sql_text import literal
from tallyhouse.models.classifier import Classifier, log_scale
from tallyhouse.payments.entries import COMPLETED_DEPOSIT, UNSUCCESSFUL

PERIOD_DAYS = 30

_FEATURES = {
    "recency": log_scale("idle_days"),
    "deposits": log_scale("deposit_count"),
    "paying_days": log_scale("paid_days"),
    "paying_days_ever": log_scale("paid_days_ever"),
    "typical_amount": log_scale("amount / deposit_count"),
    "failure_share": "failures / (failures + deposit_count)",
    "tenure": log_scale("tenure_days"),
    "account_age": log_scale("coalesce(age_days, tenure_days)"),
    "pace": "ln(daily_pace)",
    # Expected number of deposit days since the last deposit, at the account's historical rate.
    "missed_days": log_scale("idle_days * daily_pace"),
    "channel": "reg_channel",
    "platform": "reg_source",
}

CHURN = Classifier("churn", ("user_id",), "churned", tuple(_FEATURES))


def churn_examples(ledger: DataFrame, users: DataFrame, cutoff: datetime) -> DataFrame:
    """Build scoring examples from the last period before `cutoff` and training examples from earlier ones."""
    period_end = f"(period + 1) * {PERIOD_DAYS}"
    deposit_day = f"IF({COMPLETED_DEPOSIT}, day, NULL)"
    user_window = "OVER (PARTITION BY user_id ORDER BY period)"
    periods = (
        ledger.filter("feed = 'deposits'")
        .selectExpr("*", f"{days_between(literal(cutoff), 'create_time')} AS day")
        .filter(f"day < {PERIOD_DAYS}")
        .groupBy("user_id", expr(f"floor(day / {PERIOD_DAYS}) AS period"))
        .agg(
            expr(f"count({deposit_day}) AS deposit_count"),
            expr(f"min({deposit_day}) AS first_day"),
            expr(f"max({deposit_day}) AS last_day"),
            expr(
                f"bit_count(bit_or(shiftleft(1, pmod(int(floor({deposit_day})), {PERIOD_DAYS})))) AS paid_days"
            ),
            expr(f"sum(IF({COMPLETED_DEPOSIT}, amount, 0)) AS amount"),
            expr(f"count_if({UNSUCCESSFUL}) AS failures"),
        )
        .filter("deposit_count > 0")
        .selectExpr(
            "*",
            f"lead(period) {user_window} IS DISTINCT FROM period + 1 AS churned",
            f"sum(paid_days) {user_window} AS paid_days_ever",
            f"{period_end} - min(first_day) {user_window} AS tenure_days",
            f"{period_end} - last_day AS idle_days",
        )
        .filter("period < 0")
    )
    enriched = periods.join(users, "user_id", "left").selectExpr(
        "*",
        f"{period_end} - {days_between(literal(cutoff), 'create_time')} AS age_days",
        "paid_days_ever / (tenure_days - idle_days + 7) AS daily_pace",
    )
    features = (f"{sql} AS {name}" for name, sql in _FEATURES.items())
    return enriched.selectExpr(
        "user_id", "churned", "period < -1 AS is_training", *features
    )
