"""Account attributes that do not depend on payment history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.network.shared_identity import IS_REAL_DEVICE


def account_profiles(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Return each user's `signed_up`, `reg_channel`, and `shares_phone` and `shares_device` flags.

    An unshared identifier maps to a single account, so those accounts are found by aggregation and
    anti-joined on user ID. This avoids joining on phone or device, which can be heavily skewed.
    """
    phone_flags = _flag_shared_identifier(
        users.filter("phone <> ''"), "phone", "shares_phone"
    )
    device_flags = _flag_shared_identifier(
        devices.filter(IS_REAL_DEVICE), "device_id", "shares_device"
    )
    return (
        users.selectExpr("user_id", "create_time AS signed_up", "reg_channel")
        .join(phone_flags, "user_id", "left")
        .join(device_flags, "user_id", "left")
    )


def _flag_shared_identifier(
    df: DataFrame, identifier_col: str, flag_col: str
) -> DataFrame:
    unshared = df.groupBy(identifier_col).agg(
        expr("IF(count(*) = 1, min(user_id), NULL) AS user_id")
    )
    return df.join(unshared, "user_id", "left_anti").selectExpr(
        "user_id", f"true AS {flag_col}"
    )
