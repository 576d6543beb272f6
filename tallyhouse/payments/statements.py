"""Chronological payment history per account. Skewed accounts need no special handling."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import (
    as_money_total,
    seconds_between,
    whole_seconds_between,
)
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.ordering import (
    previous_non_null,
    row_number,
    running,
    running_sum,
)
from tallyhouse.payments.entries import (
    COMPLETED,
    COMPLETED_DEPOSIT,
    OPEN_WITHDRAWAL,
    SIGNED_AMOUNT,
)

# 'deposits' sorts before 'withdrawals', so deposits come first when timestamps tie.
_CHRONOLOGICAL_ORDER = ["create_time", "feed"]


def build_statements(ledger: DataFrame) -> DataFrame:
    """Return each account's completed payments as numbered statement lines with a running net total."""
    lines = running(
        ledger.filter(COMPLETED).selectExpr(
            "user_id", "feed", "create_time", f"{SIGNED_AMOUNT} AS signed_amount"
        ),
        ["user_id"],
        _CHRONOLOGICAL_ORDER,
        line_no=row_number(),
        net=running_sum("signed_amount"),
        previous_time=previous_non_null("create_time"),
    )
    return lines.selectExpr(
        "user_id",
        "line_no",
        "feed",
        "create_time",
        "signed_amount",
        f"{as_money_total('net')} AS running_net",
        f"{whole_seconds_between('previous_time', 'create_time')} AS seconds_since_previous",
    )


def review_queue(ledger: DataFrame, users: DataFrame, as_of: datetime) -> DataFrame:
    """Return open withdrawals with their wait time and the account's completed history at request time.

    Open withdrawals are ordered together with completed payments and take their history from the
    running measures, which avoids joining each withdrawal to all of its account's payments.
    """
    timeline = ledger.filter(f"{COMPLETED} OR {OPEN_WITHDRAWAL}")
    with_history = running(
        timeline.select("user_id", "feed", "create_time", "amount", "status"),
        ["user_id"],
        _CHRONOLOGICAL_ORDER,
        last_deposit_time=previous_non_null(
            f"IF({COMPLETED_DEPOSIT}, create_time, NULL)"
        ),
        last_deposit_amount=previous_non_null(f"IF({COMPLETED_DEPOSIT}, amount, NULL)"),
        net=running_sum(f"IF({COMPLETED}, {SIGNED_AMOUNT}, NULL)"),
    )
    hours_waiting = f"floor({seconds_between('create_time', literal(as_of))} / 3600)"
    return (
        with_history.filter(OPEN_WITHDRAWAL)
        .join(users.select("user_id", "user_status"), "user_id", "left")
        .selectExpr(
            "user_id",
            "create_time",
            "amount",
            "status",
            f"CAST({hours_waiting} AS bigint) AS hours_waiting",
            "user_status",
            "last_deposit_time",
            "last_deposit_amount",
            f"{as_money_total('net')} AS net_paid_in",
        )
    )
