"""Fold a graph's pendant trees into per-node summary statistics.

A node belongs to a pendant tree if it has one outgoing edge, is not on a cycle, and all its upstream nodes also belong
to that tree. Every path out of such a tree uses the same edge, so its size and height are enough to summarize it.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ownerline.operators.graph.edges import EDGE_KEY, NODE_KEY, join_on_endpoint
from ownerline.sources.scratch import MaterializedTable, materialize


class FoldedGraph(NamedTuple):
    """A graph split into ``core`` edges and per-node statistics of pendant ``trees``: ``roots``, ``nodes``, ``height``.

    ``edge_count`` is the number of edges in the original graph.
    """

    core: DataFrame
    trees: DataFrame
    edge_count: int


def _aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Aggregate ``size``, ``height`` and ``is_tangled`` over everything upstream of each node along ``jump`` edges.

    Uses pointer jumping: each node sends its aggregates to its jump target, then the jump distance doubles. This needs
    one row per node and a logarithmic number of iterations. Nodes that still receive messages once the receiver count
    stops changing are on a cycle.
    """
    stride, previous_receiver_count = 1, None
    while True:
        active_nodes = nodes.where("jump IS NOT NULL")
        messages = active_nodes.selectExpr(
            "layer", "jump", "size", f"height + {stride}", "is_tangled", "NULL", "true"
        )
        node_states = join_on_endpoint(
            nodes, "jump", active_nodes.selectExpr(*NODE_KEY, "jump AS further"), "left"
        ).selectExpr(
            *NODE_KEY,
            "size",
            "height",
            "is_tangled",
            "further AS jump",
            "false AS receives",
        )
        merged = (
            node_states.union(messages)
            .groupBy(*NODE_KEY)
            .agg(
                expr("sum(size) AS size"),
                *[
                    F.max(name).alias(name)
                    for name in ("height", "is_tangled", "jump", "receives")
                ],
            )
        )
        updated = MaterializedTable(merged, receivers="count_if(receives)")
        if updated.measured["receivers"] in (0, previous_receiver_count):
            return updated.frame.selectExpr(
                *NODE_KEY, "size", "height", "is_tangled OR receives AS is_tangled"
            )
        nodes = updated.frame
        stride = 2 * stride
        previous_receiver_count = updated.measured["receivers"]


def fold_trees(edges: DataFrame) -> FoldedGraph:
    """Split a graph into pendant trees and core edges. Leaves, which make up most nodes, are only counted."""
    endpoints = edges.selectExpr("layer", "stack(2, src, 1, dst, 0) AS (node, out)")
    degrees = endpoints.groupBy(*NODE_KEY).agg(
        expr("sum(out) = 1 AS is_single"), expr("count(*) = 1 AS is_leaf")
    )
    flagged_edges = materialize(join_on_endpoint(edges, "src", degrees))
    incoming = flagged_edges.selectExpr(
        "layer",
        "dst AS node",
        "int(is_leaf) AS leaves",
        "NOT is_single AS is_tangled",
        "NULL AS jump",
    )
    outgoing = flagged_edges.where("is_single AND NOT is_leaf").selectExpr(
        "layer", "src", "0", "false", "dst"
    )
    inner_nodes = (
        incoming.union(outgoing)
        .groupBy(*NODE_KEY)
        .agg(
            expr("1 + sum(leaves) AS size"),
            expr("max(leaves) AS height"),
            expr("any(is_tangled) AS is_tangled"),
            expr("max(jump) AS jump"),
        )
    )
    classified_edges = join_on_endpoint(
        flagged_edges, "src", _aggregate_subtrees(inner_nodes), "left"
    ).selectExpr(
        *EDGE_KEY, "is_leaf OR is_single AND NOT is_tangled AS hangs", "size", "height"
    )
    classified_edges = MaterializedTable(classified_edges)
    trees = (
        classified_edges.frame.where("hangs")
        .groupBy("layer", col("dst").alias("node"))
        .agg(
            expr("count(*) AS roots"),
            expr("sum(coalesce(size, 1)) AS nodes"),
            expr("1 + max(coalesce(height, 0)) AS height"),
        )
    )
    return FoldedGraph(
        classified_edges.frame.where("NOT hangs").select(*EDGE_KEY),
        trees,
        classified_edges.rows,
    )
