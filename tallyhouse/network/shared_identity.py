"""Identity resolution: link accounts that belong to one person through shared phones and devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.operators.components import connected_components
from tallyhouse.plans.parallelism import prepare_skew_join_lookup
from tallyhouse.plans.staging import staged

# Reported by the app when it lacks permission to read the device ID.
PLACEHOLDER_DEVICE = "dev-0000000000000000"
IS_REAL_DEVICE = f"device_id NOT IN ('', '{PLACEHOLDER_DEVICE}')"


def linked_groups(users: DataFrame, devices: DataFrame) -> DataFrame:
    """Group users linked by a shared phone or device, directly or transitively.

    To avoid a pairwise self-join, each user is mapped to the smallest user ID with the same phone and
    the smallest with the same device. Connected components only needs an edge where those two differ.
    """
    accounts = users.join(devices.filter(IS_REAL_DEVICE), "user_id", "left")
    identifiers = accounts.selectExpr(
        "user_id", "user_status", "posexplode(array(phone, device_id)) AS (kind, mark)"
    ).filter("mark <> ''")
    shared_identifiers = (
        identifiers.groupBy("kind", "mark")
        .agg(expr("min(user_id) AS first_user"), expr("count(*) AS sharers"))
        .filter("sharers > 1")
        .drop("sharers")
    )
    edges = staged(
        identifiers.join(prepare_skew_join_lookup(shared_identifiers), ["kind", "mark"])
        .groupBy("user_id", "user_status")
        .agg(expr("min(first_user) AS a"), expr("max(first_user) AS b"))
    )
    members = edges.join(
        connected_components(edges).toDF("a", "joined"), "a", "left"
    ).selectExpr("user_id", "user_status", "coalesce(joined, a) AS component")
    members = staged(members)
    groups = members.groupBy("component").agg(
        expr("min(user_id) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count_if(user_status = 1) AS banned_in_group"),
    )
    return members.join(prepare_skew_join_lookup(groups), "component").select(
        "user_id", *groups.columns[1:]
    )
