"""Predict whether a new account will deposit in its first week, using only its signup profile."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import day_of
from tallyhouse.functions.sql_text import literal
from tallyhouse.models.classifier import Classifier
from tallyhouse.payments.entries import COMPLETED_DEPOSIT

CONVERSION_DAYS = 7

_CATEGORIES = {
    "channel": "reg_channel",
    "platform": "reg_source",
    "gave_email": "coalesce(email, '') <> ''",
    "sex": "gender",
    "edition": "package_id",
    "age_decade": f"datediff({day_of('create_time')}, {day_of('birth_date')}) div 3652",
    "weekend": f"weekday({day_of('create_time')}) >= 5",
}

FIRST_DEPOSIT = Classifier(
    "first_deposit", ("user_id",), "converted", tuple(_CATEGORIES)
)


def signup_examples(
    users: DataFrame, ledger: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Build examples: signups in [`start`, `end`) for scoring, those whose first week ended earlier for training."""
    week = timedelta(days=CONVERSION_DAYS)
    signups = users.filter(
        f"create_time < {literal(start - week)} OR create_time >= {literal(start)} AND create_time < {literal(end)}"
    )
    # The conversion window cannot fit between two deposits in the same calendar week, so only each
    # week's first and last deposit are needed. This limits the join to one row per account and week.
    week_no = expr(
        f"floor(unix_date({day_of('create_time')}) / {CONVERSION_DAYS}) AS week_no"
    )
    weekly_deposits = (
        ledger.filter(COMPLETED_DEPOSIT)
        .groupBy("user_id", week_no)
        .agg(expr("min(create_time) AS earliest"), expr("max(create_time) AS latest"))
    )
    converted_users = (
        weekly_deposits.join(signups.select("user_id", "create_time"), "user_id")
        .filter(
            f"latest >= create_time AND earliest < create_time + INTERVAL {CONVERSION_DAYS} DAYS"
        )
        .groupBy("user_id")
        .agg(expr("true AS paid"))
    )
    return signups.join(converted_users, "user_id", "left").selectExpr(
        "user_id",
        "paid IS NOT NULL AS converted",
        f"create_time < {literal(start)} AS is_training",
        *(
            f"coalesce(CAST({sql} AS string), '(none)') AS {name}"
            for name, sql in _CATEGORIES.items()
        ),
    )
