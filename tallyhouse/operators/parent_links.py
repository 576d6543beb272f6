"""Pointer-jumping traversal of graphs in which each node has at most one parent.

Every node points to its ancestor n hops up. Each iteration follows several such pointers, which
multiplies n, so the number of iterations is logarithmic in the depth. An iteration produces at most
one row per node, never one per ancestor-descendant pair, and is staged to shared storage.

All functions take rows (`node`, `parent`), where the parent is another row's node or null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.plans.parallelism import broadcast_if_small, union_all
from tallyhouse.plans.staging import stage_iteration

# Factor by which pointer distance grows per iteration. An iteration's joins reuse one shuffle of the pointers.
_STRIDE = 4


def find_cycle_members(links: DataFrame, node_count: int) -> tuple[DataFrame, int]:
    """Return the nodes that lie on a cycle, and their count, in a graph of `node_count` rows.

    Each row has `loop`, the cycle's smallest node, and `place`, the number of hops to that node.
    An iteration keeps only nodes with both an outgoing and an incoming pointer, which quickly prunes
    most acyclic nodes. Once it drops no node and finds no smaller `loop`, only cycles remain.
    """
    state = links.filter("parent IS NOT NULL").selectExpr(
        "node", "parent AS up", "node AS loop", "0L AS place"
    )
    distance, remaining = 1, node_count
    while True:
        pointers = state.toDF("up", "next", "low", "low_place").filter(
            "next IS NOT NULL"
        )
        targets = state.selectExpr("up AS node").distinct()
        advanced = state.join(
            broadcast_if_small(targets, remaining), "node", "left_semi"
        )
        for jump in range(1, _STRIDE):
            advanced = advanced.join(
                broadcast_if_small(pointers, remaining), "up"
            ).selectExpr(
                "node",
                "next AS up",
                "least(loop, low) AS loop",
                f"IF(low < loop, low_place + {jump * distance}, place) AS place",
            )
        state, metrics = stage_iteration(
            advanced, count="count(*)", lowered=f"count_if(place >= {distance})"
        )
        if metrics["count"] in (0, remaining) and not metrics["lowered"]:
            return state.drop("up"), metrics["count"]
        distance = _STRIDE * distance
        remaining = metrics["count"]


def find_roots(forest: DataFrame, node_count: int) -> DataFrame:
    """Return each node's `root` and `depth` in an acyclic graph of `node_count` rows."""
    state = forest.selectExpr(
        "node",
        "coalesce(parent, node) AS root",
        "IF(parent IS NULL, 0, 1) AS depth",
        "parent IS NULL AS done",
    )
    finished, remaining = [], node_count
    while remaining:
        pointers = union_all([*finished, state]).toDF(
            "root", "next", "further", "arrived"
        )
        pointers = broadcast_if_small(pointers.filter("next IS NOT NULL"), node_count)
        finished.append(state.filter("done"))
        advanced = state.filter("NOT done")
        for _ in range(1, _STRIDE):
            advanced = advanced.join(pointers, "root").selectExpr(
                "node",
                "next AS root",
                "depth + further AS depth",
                "done OR arrived AS done",
            )
        state, metrics = stage_iteration(advanced, left="count_if(NOT done)")
        remaining = metrics["left"]
    return union_all([*finished, state]).drop("done")


def subtree_totals(forest: DataFrame, node_count: int) -> DataFrame:
    """Aggregate over each node and all its descendants in an acyclic graph.

    `size` and `weight` are summed. `height` is the subtree's maximum of height plus distance to the
    node. A node that points n hops up holds the totals of all nodes fewer than n hops below it, and
    propagates them to each ancestor on its jump path; partial sums are computed before the shuffle.
    """
    aggregates = [
        expr("sum(size) AS size"),
        expr("sum(weight) AS weight"),
        expr("max(height) AS height"),
    ]
    state = forest.selectExpr("node", "parent AS up", "size", "weight", "height")
    finished, distance, remaining = [], 1, node_count
    while remaining:
        finished.append(state.filter("up IS NULL"))
        active = state.filter("up IS NOT NULL")
        pointers = broadcast_if_small(
            active.selectExpr("node AS at", "up AS next"), remaining
        )
        advanced = active.selectExpr(
            "array(node) AS path", "up", "size", "weight", "height"
        )
        for _ in range(1, _STRIDE):
            # Rows that have passed their root join on their own node to avoid skew from null join keys.
            advanced = advanced.selectExpr("*", "coalesce(up, path[0]) AS at").join(
                pointers, "at", "left"
            )
            advanced = advanced.selectExpr(
                "array_append(path, up) AS path",
                "IF(up IS NULL, NULL, next) AS up",
                "size",
                "weight",
                "height",
            )
        contributions = (
            advanced.selectExpr("*", "posexplode(path) AS (jump, node)")
            .filter("node IS NOT NULL")
            .selectExpr(
                "node",
                "IF(jump = 0, up, NULL) AS up",
                "size",
                "weight",
                f"height + jump * {distance}L AS height",
            )
        )
        aggregated = contributions.groupBy("node").agg(
            expr("max(up) AS up"), *aggregates
        )
        state, metrics = stage_iteration(aggregated, left="count(up)")
        distance = _STRIDE * distance
        remaining = metrics["left"]
    return union_all([*finished, state]).groupBy("node").agg(*aggregates)
