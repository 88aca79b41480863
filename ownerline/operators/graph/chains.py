"""Contract each chain in a graph into a single edge weighted by its length.

A link is a node with in-degree and out-degree 1. A chain is a maximal path of links from a start node (``foot``) to
an end node (``head``). These endpoints are not links and may be the same node. In a cycle made up entirely of links,
the minimum node serves as both endpoints.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.operators.graph.edges import EDGE_KEY, NODE_KEY, join_on_endpoint
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import MaterializedTable, materialize


class ContractedGraph(NamedTuple):
    """The ``edges`` between the remaining nodes, each with its ``length``, and the contracted ``links``.

    Each link row has the ``chain`` ID (the minimum link), ``foot``, ``head`` and ``length`` of its chain, and its
    ``position`` from the foot. ``nodes`` and ``height`` describe its upstream part of the chain, including attached
    trees. ``height_beyond`` is the longest path to the head from the downstream links and their trees, and is null
    for the last link.
    """

    edges: DataFrame
    links: DataFrame


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk with the one starting at its ``jump`` pointer. A shared minimum node indicates a cycle."""
    next_walks = walks.selectExpr("layer", "way", "node AS jump", "struct(*) AS next")
    return splittable_join(
        walks, next_walks, ["jump", "layer", "way"], "left"
    ).selectExpr(
        *NODE_KEY,
        "way",
        "height",
        "coalesce(next.jump, jump) AS jump",
        "steps + coalesce(next.steps, 0) AS steps",
        "nodes + coalesce(1 + next.nodes, 0) AS nodes",
        "greatest(farthest, way * steps + greatest(next.height, next.farthest)) AS farthest",
        "least(lowest, next.lowest) AS lowest",
        "CASE WHEN next IS NULL THEN 'arrived' WHEN lowest = next.lowest THEN 'ring' ELSE next.state END AS state",
    )


def _run_pointer_jumping(walks: DataFrame) -> MaterializedTable:
    """Double the walks until each exits its chain or completes a cycle, which takes O(log n) iterations."""
    while True:
        doubled = MaterializedTable(
            _double_walks(walks),
            open="count_if(state = 'open')",
            rings="count_if(state = 'ring')",
        )
        if not doubled.measured["open"]:
            return doubled
        walks = doubled.frame


def _walk_to_chain_ends(edges: DataFrame, trees: DataFrame) -> DataFrame:
    """Walk from every link backward to its ``foot`` (``way`` 1) and forward to its ``head`` (``way`` -1).

    ``farthest`` is the maximum of tree height plus ``way`` times distance over the other links visited.
    """
    neighbours = edges.selectExpr(
        "layer", "stack(2, dst, src, NULL, src, NULL, dst) AS (node, below, above)"
    )
    degrees = neighbours.groupBy(*NODE_KEY).agg(
        expr("max(below) AS below"),
        expr("max(above) AS above"),
        expr("count(below) = 1 AND count(above) = 1 AS is_link"),
    )
    initial_walks = materialize(
        join_on_endpoint(degrees.where("is_link"), "node", trees, "left")
    ).selectExpr(
        *NODE_KEY,
        "stack(2, 1, below, -1, above) AS (way, jump)",
        "coalesce(height, 0) AS height",
        "1 AS steps",
        "coalesce(nodes, 0) AS nodes",
        "int(NULL) AS farthest",
        "node AS lowest",
        "'open' AS state",
    )
    walks = _run_pointer_jumping(initial_walks)
    if not walks.measured["rings"]:
        return walks.frame
    cut_cycle_walks = join_on_endpoint(
        initial_walks,
        "node",
        walks.frame.where("state = 'ring' AND node <> lowest").select(*NODE_KEY),
        "left_semi",
    )
    return walks.frame.where("state = 'arrived'").unionByName(
        _run_pointer_jumping(cut_cycle_walks).frame
    )


def contract_chains(edges: DataFrame, trees: DataFrame) -> ContractedGraph:
    """Replace each chain with one edge. ``trees`` gives the ``nodes`` and ``height`` of each node's attached trees.

    Only the shortest of any parallel edges is kept. A chain that starts and ends at the same node produces no edge.
    """
    paired_walks = (
        _walk_to_chain_ends(edges, trees)
        .selectExpr(*NODE_KEY, "struct(*) AS walk")
        .groupBy(*NODE_KEY)
        .agg(
            expr("max_by(walk, walk.way) AS down"), expr("min_by(walk, walk.way) AS up")
        )
    )
    links = materialize(
        paired_walks.selectExpr(
            *NODE_KEY,
            "least(down.lowest, up.lowest) AS chain",
            "down.jump AS foot",
            "up.jump AS head",
            "down.steps + up.steps AS length",
            "down.steps AS position",
            "down.nodes",
            "greatest(down.height, down.farthest) AS height",
            "up.steps + up.farthest AS height_beyond",
        )
    )
    edges_from_non_links = join_on_endpoint(
        edges, "src", links.select(*NODE_KEY), "left_anti"
    )
    contracted_edges = join_on_endpoint(
        edges_from_non_links, "dst", links.select(*NODE_KEY, "head", "length"), "left"
    ).selectExpr(
        "layer", "src", "coalesce(head, dst) AS dst", "coalesce(length, 1) AS length"
    )
    shortest_edges = (
        contracted_edges.where("src <> dst")
        .groupBy(*EDGE_KEY)
        .agg(expr("min(length) AS length"))
    )
    return ContractedGraph(materialize(shortest_edges), links)
