"""Referral graph analysis. Inviters are entered manually, so chains can be very deep and contain cycles."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.functions.measures import as_money_total, money_sum, descending_time_key
from tallyhouse.operators.ordering import (
    row_number,
    running,
    running_with_known_count,
    running_max,
)
from tallyhouse.operators.parent_links import (
    find_cycle_members,
    find_roots,
    subtree_totals,
)
from tallyhouse.plans.parallelism import (
    broadcast_if_small,
    prepare_skew_join_lookup,
    union_all,
)
from tallyhouse.plans.staging import staged, stage_with_metrics
from tallyhouse.schema import AGENTS, FINANCIALS, USERS
from tallyhouse.sources.store import Tables


def direct_invitees(tables: Tables, inviter_user_id: int | None = None) -> DataFrame:
    """List the direct invitees of one or all inviters, newest first, with their deposits and balance."""
    inviter_filter = (
        "IS NOT NULL" if inviter_user_id is None else f"= {int(inviter_user_id)}"
    )
    output_cols = (
        "user_id",
        "username",
        "phone",
        "city",
        "create_time",
        "total_deposits",
        "balance",
    )
    invitees = (
        tables.read(AGENTS)
        .filter(f"inviter_user_id {inviter_filter}")
        .join(tables.read(USERS), "user_id")
        .join(tables.read(FINANCIALS), "user_id", "left")
        .select("inviter_user_id", *output_cols)
    )
    order_by = [descending_time_key("create_time"), "user_id"]
    ranked = running(
        staged(invitees), ["inviter_user_id"], order_by, position=row_number()
    )
    return ranked.select("inviter_user_id", "position", *output_cols)


def invitation_roots(agents: DataFrame) -> DataFrame:
    """Find the root of each account's referral chain.

    'rooted' accounts reach `root_id` in `depth` hops. The others are in a cycle ('in_loop') or descend
    from one ('below_loop'); their root is the cycle's smallest ID and their depth is the distance to the cycle.
    """
    graph = _InvitationGraph.of(agents)
    return (
        find_roots(graph.forest, graph.accounts)
        .join(graph.loops.withColumnRenamed("node", "root"), "root", "left")
        .selectExpr(
            "node AS user_id",
            "CASE WHEN loop IS NULL THEN 'rooted' WHEN depth = 0 THEN 'in_loop' ELSE 'below_loop' END AS state",
            "coalesce(loop, root) AS root_id",
            "depth",
        )
    )


def downlines(agents: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute downline size, maximum depth and total deposits for each account with descendants."""
    graph = _InvitationGraph.of(agents, financials.select("user_id", "total_deposits"))

    # Pre-aggregate invitees per inviter to prune the leaf nodes, which make up most of the graph.
    nodes = graph.forest.selectExpr(
        "node", "parent", "loop", "place", "total_deposits AS own_deposits"
    )
    invitees = graph.forest.filter("parent IS NOT NULL").selectExpr(
        "parent AS node", "1 AS invitee", "total_deposits"
    )
    inviters, metrics = stage_with_metrics(
        union_all([nodes, invitees])
        .groupBy("node")
        .agg(
            *(expr(f"max({name}) AS {name}") for name in nodes.columns[1:]),
            expr("count(invitee) AS size"),
            expr(f"{money_sum('total_deposits')} AS weight"),
            expr("coalesce(max(invitee), 0) AS height"),
        )
        .filter("size > 0 OR loop IS NOT NULL"),
        inviters="count(*)",
    )
    inviter_attributes = inviters.selectExpr(
        "node", "loop", "place", "own_deposits", "size AS direct"
    )
    subtrees = staged(
        subtree_totals(inviters, metrics["inviters"]).join(inviter_attributes, "node")
    )
    cycle_totals = _aggregate_cycle_totals(
        subtrees.filter("loop IS NOT NULL"), graph.accounts_in_loops
    )
    return (
        union_all([subtrees.filter("loop IS NULL"), cycle_totals])
        .filter("size > 0")
        .selectExpr(
            "node AS user_id",
            "direct AS direct_invitees",
            "size AS downline_size",
            "CAST(height AS int) AS max_depth",
            f"{as_money_total('weight')} AS downline_deposits",
        )
    )


def _aggregate_cycle_totals(members: DataFrame, num_members: int) -> DataFrame:
    """Extend each cycle member's subtree totals to cover the whole cycle and all its subtrees.

    The member at position (`place`) q reaches the one at position p in q - p hops, plus the cycle
    length if q < p. The deepest descendant is therefore under the member with the greatest
    `place + height`, either among all members or among those at lower positions.
    """
    cycle_stats = members.groupBy("loop").agg(
        expr("count(*) AS length"),
        expr("sum(size + 1) AS all_size"),
        expr("sum(weight + coalesce(own_deposits, 0)) AS all_weight"),
        expr("max(place + height) AS farthest"),
    )
    preceding_max = running_max("place + height", include_row=False)
    return (
        running_with_known_count(
            members, num_members, ["loop"], ["place"], farthest_lower=preceding_max
        )
        .join(prepare_skew_join_lookup(cycle_stats), "loop")
        .selectExpr(
            "node",
            "direct + IF(length > 1, 1, 0) AS direct",
            "all_size - 1 AS size",
            "all_weight - coalesce(own_deposits, 0) AS weight",
            "greatest(farthest, farthest_lower + length) - place AS height",
        )
    )


@dataclass(frozen=True)
class _InvitationGraph:
    """The referral graph as a `forest` in which cycle members are roots."""

    forest: DataFrame
    loops: DataFrame
    accounts: int
    accounts_in_loops: int

    @classmethod
    def of(cls, agents: DataFrame, attributes: DataFrame | None = None) -> Self:
        """Build the graph from `agents`, left-joining the optional per-user `attributes`."""
        accounts = agents.select("user_id", "inviter_user_id")
        accounts = (
            accounts
            if attributes is None
            else accounts.join(attributes, "user_id", "left")
        )
        attribute_cols = accounts.columns[2:]
        # A null, 0 or deleted inviter produces no edge. Rows without an inviter use their own ID
        # as the join key, which avoids skewing them all into one partition.
        keyed = accounts.selectExpr(
            "*", "IF(inviter_user_id <> 0, inviter_user_id, user_id) AS sought"
        )
        links = keyed.join(
            agents.selectExpr("user_id AS sought", "true AS is_known"), "sought", "left"
        ).selectExpr(
            "user_id AS node",
            "IF(is_known, nullif(inviter_user_id, 0), NULL) AS parent",
            *attribute_cols,
        )
        links, metrics = stage_with_metrics(links, accounts="count(*)")

        cycle_members, num_members = find_cycle_members(links, metrics["accounts"])
        cycle_members = broadcast_if_small(cycle_members, num_members)
        forest = links.join(cycle_members, "node", "left").selectExpr(
            "node",
            "IF(loop IS NULL, parent, NULL) AS parent",
            "loop",
            "place",
            *attribute_cols,
        )
        return cls(forest, cycle_members, metrics["accounts"], num_members)
