"""Player follow-ups that are due, by service desk."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallyhouse.functions.measures import day_of
from tallyhouse.functions.sql_text import literal
from tallyhouse.operators.ordering import row_number, running
from tallyhouse.plans.staging import staged
from tallyhouse.schema import CHAT, DEVICES, FOLLOWUP, USERS
from tallyhouse.sources.store import Tables


def get_due_followups(tables: Tables, as_of: datetime) -> DataFrame:
    """Return each desk's queue of active users with a follow-up due, most overdue first.

    A contact at or after the scheduled time completes the follow-up. Users without a desk share one queue.
    """
    due_df = tables.read(FOLLOWUP).filter(f"""next_flow_up_time <= {literal(as_of)}
            AND (flow_up_time IS NULL OR flow_up_time < next_flow_up_time)""")
    pending_df = (
        due_df.join(tables.read(USERS).filter("user_status = 0"), "user_id")
        .join(tables.read(CHAT), "user_id", "left")
        .join(tables.read(DEVICES), "user_id", "left")
        .selectExpr(
            "user_id",
            "im_customer AS desk",
            "username",
            "phone",
            "next_flow_up_time",
            f"datediff({literal(as_of.date())}, {day_of('next_flow_up_time')}) AS days_overdue",
            "last_active_time",
        )
    )
    sort_keys = ["next_flow_up_time", "user_id"]
    ranked_df = running(staged(pending_df), ["desk"], sort_keys, position=row_number())
    return ranked_df.select("user_id", "desk", "position", *pending_df.columns[2:])
