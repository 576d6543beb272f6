"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration merges every node into the neighbour with the lowest hash. This shrinks any graph, including
long chains and large stars, by a constant factor on average, so the number of iterations is
logarithmic and the total work is linear.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyhouse.plans.parallelism import broadcast_if_small
from tallyhouse.plans.staging import staged, stage_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with its `component`.

    A component is identified by one of its nodes. Nodes that have only self-loops are excluded.
    """
    contractions = []
    for salt in count():
        unique_edges = (
            edges.filter("a <> b")
            .selectExpr("least(a, b) AS low", "greatest(a, b) AS high")
            .distinct()
        )
        edges, metrics = stage_iteration(
            unique_edges.toDF("a", "b"), nodes_at_most="2 * count(*)"
        )
        if contractions and not metrics["nodes_at_most"]:
            break
        merge_targets = _choose_merge_targets(edges, salt, metrics["nodes_at_most"])
        contractions.append(merge_targets)
        edges = (
            edges.join(merge_targets.toDF("a", "leader_a"), "a")
            .join(merge_targets.toDF("b", "leader_b"), "b")
            .selectExpr("leader_a AS a", "leader_b AS b")
        )

    # Propagate labels back from the last, smallest contraction, so each join is only as large as its iteration.
    labels = contractions.pop()
    for merge_targets in reversed(contractions):
        labels = merge_targets.join(
            labels.toDF("component", "final"), "component", "left"
        ).selectExpr("node", "coalesce(final, component) AS component")
    return labels


def _choose_merge_targets(edges: DataFrame, salt: int, max_nodes: int) -> DataFrame:
    """Map each `node` to its merge target by following its lowest-hash neighbour (or itself) for two hops."""
    lower_hash_expr = f"IF(xxhash64(a, {salt}) < xxhash64(b, {salt}), a, b) AS lower"
    first_hop = staged(
        edges.selectExpr("explode(array(a, b)) AS node", lower_hash_expr)
        .groupBy("node")
        .agg(expr(f"min_by(lower, xxhash64(lower, {salt})) AS choice"))
    )
    second_hop = broadcast_if_small(first_hop.toDF("choice", "component"), max_nodes)
    return broadcast_if_small(
        first_hop.join(second_hop, "choice").select("node", "component"), max_nodes
    )
