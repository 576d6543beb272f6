"""Predict withdrawal rejections so that the riskiest withdrawals can be reviewed first."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import days_between
from tallyhouse.functions.sql_text import literal
from tallyhouse.models.classifier import Classifier, log_scale
from tallyhouse.operators.ordering import running, running_sum
from tallyhouse.payments.entries import COMPLETED, REJECTED
from tallyhouse.plans.parallelism import prepare_skew_join_lookup

_DECIDED = f"feed = 'withdrawals' AND ({COMPLETED} OR {REJECTED})"

_FEATURES = {
    "size": log_scale("abs(amount)"),
    "route": "channel",
    "account_age": """CASE
        WHEN age_days IS NULL THEN 'unknown' WHEN age_days < 1 THEN 'day' WHEN age_days < 7 THEN 'week'
        WHEN age_days < 30 THEN 'month' ELSE 'older'
    END""",
    "shared_marks": "concat(IF(shares_phone, 'phone', ''), IF(shares_device, 'device', ''))",
    "deposits_before": log_scale("deposits"),
    "takes_out_more": "IF(taken_out > paid_in, 1D, 0D)",
    "cash_out_ratio": f"least({log_scale('taken_out')} - {log_scale('paid_in')}, 2D)",
    "rejection_odds": "ln((rejections + 1) / (decisions - rejections + 6))",
}

REJECTION = Classifier(
    "rejection", ("user_id", "create_time"), "rejected", tuple(_FEATURES)
)


def withdrawal_examples(
    ledger: DataFrame, profiles: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build examples from completed or rejected withdrawals: before `cutoff` for training, the rest for scoring.

    Features use the account's ledger entries up to each withdrawal. To prevent leakage of its own
    or a later label, outcomes are only taken from earlier withdrawals made before the cutoff.
    """
    is_label_known = f"{_DECIDED} AND create_time < {literal(cutoff)}"
    history = running(
        ledger.select("user_id", "feed", "create_time", "amount", "status", "channel"),
        ["user_id"],
        ["create_time", "feed"],
        deposits=running_sum("IF(feed = 'deposits', 1, 0)"),
        paid_in=running_sum("IF(feed = 'deposits', amount, NULL)"),
        taken_out=running_sum("IF(feed = 'withdrawals', amount, NULL)"),
        decisions=running_sum(f"IF({is_label_known}, 1, 0)", include_row=False),
        rejections=running_sum(
            f"IF({is_label_known} AND {REJECTED}, 1, 0)", include_row=False
        ),
    )
    return (
        history.filter(_DECIDED)
        .join(prepare_skew_join_lookup(profiles.drop("reg_channel")), "user_id", "left")
        .selectExpr("*", f"{days_between('signed_up', 'create_time')} AS age_days")
        .selectExpr(
            "user_id",
            "create_time",
            f"{REJECTED} AS rejected",
            f"create_time < {literal(cutoff)} AS is_training",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )
