"""PageRank with a fixed number of iterations.

In each iteration, every node in a layer receives the same base amount from teleportation and dangling nodes. A score
is therefore the sum over k of the base amount k iterations ago, times the damped flow that reaches the node in k hops
when every node sends 1. Only nodes at the end of a k-hop path have such a flow, so the iterations soon touch only a
small part of the graph, and none needs a layer-wide aggregation. The base amounts are derived at the end from the
constraint that each layer's scores sum to 1.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ownerline.operators.graph.edges import (
    HOPS_PER_CHECKPOINT,
    NODE_KEY,
    get_inner_edges,
    join_on_endpoint,
)
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import materialize


def _compute_flows(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the ``flow`` reaching each node after 0 to ``iterations`` ``hops``, omitting unreached nodes."""
    node_weights = edges.groupBy("layer", col("src").alias("node")).agg(
        expr(f"double({damping}) / count(*) AS share")
    )
    weighted_edges = materialize(join_on_endpoint(edges, "src", node_weights))
    inner_edges = materialize(get_inner_edges(weighted_edges))

    def sum_incoming_flow(contributions: DataFrame) -> DataFrame:
        return contributions.groupBy("layer", col("dst").alias("node")).agg(
            expr("sum(flow * share) AS flow")
        )

    nodes = materialize(
        weighted_edges.selectExpr(
            "layer", "explode(array(src, dst)) AS node"
        ).distinct()
    )
    materialized_flows = [nodes.selectExpr("*", "double(1) AS flow", "0 AS hops")]
    pending_flows = []
    flow = sum_incoming_flow(weighted_edges.selectExpr("*", "1 AS flow"))
    for hops in range(1, iterations + 1):
        pending_flows.append(flow.selectExpr("*", f"{hops} AS hops"))
        if len(pending_flows) == HOPS_PER_CHECKPOINT or hops == iterations:
            materialized_flows.append(
                materialize(reduce(DataFrame.unionByName, pending_flows))
            )
            flow = materialized_flows[-1].where(f"hops = {hops}").drop("hops")
            pending_flows = []
        flow = sum_incoming_flow(join_on_endpoint(inner_edges, "src", flow))
    return reduce(DataFrame.unionByName, materialized_flows)


def _compute_base_amounts(flows: DataFrame, iterations: int) -> DataFrame:
    """Compute each layer's ``bases``, latest iteration first, so the array can be indexed by hop count."""
    hop_totals = flows.groupBy("layer", "hops").agg(expr("sum(flow) AS total"))
    layer_totals = hop_totals.groupBy("layer").agg(
        expr("map_from_entries(collect_list(struct(hops, total))) AS totals")
    )
    propagated_mass = "aggregate(transform(bases, (base, k) -> base * coalesce(totals[k + 1], 0)), 0D, (a, b) -> a + b)"
    next_bases = f"concat(array((1 - {propagated_mass}) / totals[0]), bases)"
    bases = f"aggregate(sequence(0, {iterations}), cast(array() AS array<double>), (bases, step) -> {next_bases})"
    return layer_totals.selectExpr("layer", f"{bases} AS bases")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's ``score`` within its layer after exactly ``iterations`` steps from a uniform distribution."""
    flows = _compute_flows(edges, iterations, damping)
    flows_with_bases = splittable_join(
        flows, _compute_base_amounts(flows, iterations), ["layer"]
    )
    return flows_with_bases.groupBy(*NODE_KEY).agg(
        expr("sum(flow * bases[hops]) AS score")
    )
