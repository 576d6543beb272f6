"""Aggregations over the sales hierarchy, where each account references four levels of upline agents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import money_sum

LEVELS = (1, 2, 3, 4)


def team_totals(agents: DataFrame, financials: DataFrame) -> DataFrame:
    """Aggregate member counts and amounts per agent and level; level 0 is the whole team, deduplicated."""
    membership_exprs = []
    for level in LEVELS:
        upline_col = f"agent_level{level}"
        is_duplicate = (
            " OR ".join(f"{upline_col} = agent_level{n}" for n in range(1, level))
            or "false"
        )
        membership_exprs += [
            f"{upline_col}, {level}",
            f"IF({is_duplicate}, NULL, {upline_col}), 0",
        ]
    stack_expr = f"stack({len(membership_exprs)}, {', '.join(membership_exprs)}) AS (agent_id, level)"
    return (
        agents.filter(" OR ".join(f"agent_level{level} <> 0" for level in LEVELS))
        .join(financials, "user_id", "left")
        .selectExpr(stack_expr, "total_deposits", "total_withdrawals")
        .filter("agent_id <> 0")
        .groupBy("agent_id", "level")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(total_deposits > 0) AS depositors"),
            expr(f"{money_sum('total_deposits')} AS total_deposits"),
            expr(f"{money_sum('total_withdrawals')} AS total_withdrawals"),
        )
    )
