"""Upstream node counts and maximum distances per node, computed without enumerating most reachable pairs.

Every path out of a pendant tree or a chain passes through one node, so the subgraph can be summarized as a load on that
node: a count of ``nodes`` and a ``height``. Trees are always folded this way. If the remaining core has more reachable
pairs than the graph has edges, its chains are also contracted and only pairs of branch nodes are enumerated. Both
strategies produce the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.operators.graph.chains import contract_chains
from ownerline.operators.graph.edges import NODE_KEY, join_on_endpoint
from ownerline.operators.graph.paths import shortest_paths
from ownerline.operators.graph.trees import fold_trees
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import materialize


def _aggregate_loads(loads: DataFrame) -> DataFrame:
    """Aggregate loads by node. ``chain`` is the tallest chain, and ``height_otherwise`` is the height excluding it."""
    tallest_chains = (
        loads.where("chain IS NOT NULL")
        .groupBy(*NODE_KEY)
        .agg(expr("max_by(chain, struct(height, chain)) AS tallest"))
    )
    totals = (
        join_on_endpoint(loads, "node", tallest_chains, "left")
        .groupBy(*NODE_KEY)
        .agg(
            expr("sum(nodes) AS nodes"),
            expr("max(height) AS height"),
            expr("max(tallest) AS chain"),
            expr(
                "max(if(chain = tallest, height_otherwise, height)) AS height_otherwise"
            ),
        )
    )
    return materialize(totals)


def _compute_local_loads(trees: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Compute the load on each non-chain node from its pendant trees and the chains it is the ``head`` of."""
    tree_loads = join_on_endpoint(
        trees, "node", chain_nodes.select(*NODE_KEY), "left_anti"
    ).selectExpr(
        *NODE_KEY, "nodes", "height", "NULL AS chain", "height AS height_otherwise"
    )
    chain_loads = chain_nodes.where("position = length - 1").selectExpr(
        "layer", "head", "nodes + 1", "height + 1", "chain", "0"
    )
    return _aggregate_loads(tree_loads.union(chain_loads))


def _propagate_loads(
    paths: DataFrame, loads: DataFrame, *extra_exprs: str
) -> DataFrame:
    """Return each path's contribution to its destination: the source node plus that node's load."""
    return join_on_endpoint(paths, "src", loads, "left").selectExpr(
        "layer",
        "dst AS node",
        "1 + coalesce(nodes, 0) AS nodes",
        "depth + coalesce(height, 0) AS height",
        *extra_exprs,
    )


def _compute_link_totals(
    chain_nodes: DataFrame, paths: DataFrame, branch_totals: DataFrame
) -> DataFrame:
    """Compute each chain node's totals from earlier nodes in its chain, the ``foot`` and the foot's upstream nodes.

    If a return path (``back``) leads from ``head`` to ``foot``, the foot's totals already include the whole chain. Only
    the nodes later in the chain then reach the node through that return path.
    """
    return_paths = paths.selectExpr("layer", "src AS head", "dst AS foot", "depth")
    enriched = splittable_join(
        chain_nodes, return_paths, ["head", "foot", "layer"], "left"
    )
    enriched = join_on_endpoint(
        enriched,
        "foot",
        branch_totals.selectExpr(*NODE_KEY, "struct(*) AS base"),
        "left",
    ).selectExpr(
        "*",
        "if(head = foot, 0, depth) AS back",
        "coalesce(if(base.chain = chain, base.height_otherwise, base.height), 0) AS height_outside",
    )
    return enriched.selectExpr(
        *NODE_KEY,
        "coalesce(base.nodes, 0) + if(back IS NULL, 1 + nodes, 0) AS nodes",
        "greatest(height, position + greatest(height_outside, back + height_beyond)) AS height",
    )


def _compute_contracted_totals(core: DataFrame, trees: DataFrame) -> DataFrame:
    contracted_edges, chain_nodes = contract_chains(core, trees)
    paths = materialize(shortest_paths(contracted_edges, "length"))
    loads = _compute_local_loads(trees, chain_nodes)
    branch_totals = _aggregate_loads(
        loads.union(
            _propagate_loads(
                paths, loads, "chain", "depth + coalesce(height_otherwise, 0)"
            )
        )
    )
    return branch_totals.select(*NODE_KEY, "nodes", "height").union(
        _compute_link_totals(chain_nodes, paths, branch_totals)
    )


def compute_reach_totals(edges: DataFrame) -> DataFrame:
    """For each node with ``edges_in``, count the other ``nodes`` that reach it and their max distance (``height``)."""
    core, trees, edge_count = fold_trees(edges)
    if (paths := shortest_paths(core, budget=edge_count)) is not None:
        partial_totals = [trees, _propagate_loads(paths, trees)]
    else:
        trees = materialize(trees)
        partial_totals = [
            trees.select(*NODE_KEY, "roots"),
            _compute_contracted_totals(core, trees),
        ]
    contributions = core.selectExpr("layer", "dst AS node", "1L AS roots")
    for partial_df in partial_totals:
        contributions = contributions.unionByName(partial_df, allowMissingColumns=True)
    return contributions.groupBy(*NODE_KEY).agg(
        expr("sum(roots) AS edges_in"),
        expr("sum(nodes) AS nodes"),
        expr("max(height) AS height"),
    )
