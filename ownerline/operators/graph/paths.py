"""Shortest paths."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.operators.graph.edges import (
    EDGE_KEY,
    get_inner_edges,
    join_on_endpoint,
    get_endpoint_nodes,
)
from ownerline.operators.skew import TILE_ROWS, many_to_many_join, splittable_join
from ownerline.sources.scratch import MaterializedTable

# Pointer jumping only reduces the iteration count, so these limits do not affect results.
_JUMPS_PER_NODE = 4
_MAX_JUMP_LENGTH = 1 << 20

# Depth is packed as length * _LENGTH_UNIT + hop count, so both can be summed and compared as a single value.
_LENGTH_UNIT = 1 << 32


def _max_frequency_sql(node_expr: str) -> str:
    """Return SQL for an upper bound on the paths per node: the sketch's top count plus its maximum error."""
    return f"coalesce(get(approx_top_k(xxhash64(layer, {node_expr}), 1, 10000), 0).count, 0) + count(*) / 2000"


_MAX_JOIN_KEY_FREQUENCY = _max_frequency_sql("if(is_finished, src, dst)")
_MAX_ENDPOINT_FREQUENCY = (
    f"greatest({_max_frequency_sql('src')}, {_max_frequency_sql('dst')})"
)


def _extend_paths(
    paths: DataFrame, steps: DataFrame, join_fn=many_to_many_join
) -> DataFrame:
    """Extend each path with every step that starts at its destination. Extra columns come from ``steps``.

    Nodes with many incoming paths and outgoing steps cause join fan-out. Pass a cheaper ``join_fn`` if steps are few.
    """
    prefixes = paths.selectExpr("layer", "src", "dst AS via", "depth AS so_far")
    joined = join_fn(prefixes, steps.withColumnRenamed("src", "via"), ["via", "layer"])
    return joined.selectExpr(
        *[
            "depth + so_far AS depth" if name == "depth" else name
            for name in steps.columns
        ]
    )


def _choose_join_strategy(*tables: MaterializedTable):
    """Choose a join function, skipping skew detection if the tables' write-time metrics show no hot keys."""
    return (
        many_to_many_join
        if sum(table.measured["busiest"] for table in tables) > TILE_ROWS
        else splittable_join
    )


def _keep_shortest_paths(*paths: DataFrame) -> DataFrame:
    merged = reduce(DataFrame.unionByName, paths)
    return merged.groupBy(*[name for name in merged.columns if name != "depth"]).agg(
        expr("min(depth) AS depth")
    )


def shortest_paths(
    edges: DataFrame, length_expr: str = "1", budget: float = math.inf
) -> DataFrame | None:
    """Return the shortest distance, as ``depth``, from each node to every other reachable node.

    ``length_expr`` is a SQL expression for the edge length, which must be a positive integer. The search runs on the
    inner edges, and each path's first edge is prepended afterwards. The search radius, in hops, doubles each iteration
    while the frontier is about the size of the graph. With higher fan-out it grows one hop at a time, keeping the join
    no larger than in a breadth-first search. Returns None if the search exceeds ``budget`` paths before finishing.
    """
    direct_paths = edges.selectExpr(
        *EDGE_KEY, f"({length_expr}) * {_LENGTH_UNIT} + 1 AS depth"
    )
    hops_expr = f"depth % {_LENGTH_UNIT}"
    inner_edges = MaterializedTable(
        get_inner_edges(direct_paths), busiest=_MAX_ENDPOINT_FREQUENCY
    )
    path_tables = [inner_edges]
    known_paths = inner_edges.frame
    frontier = inner_edges.frame
    frontier_size = inner_edges.rows
    radius = 1
    while frontier_size:
        steps, stride = (
            (known_paths, radius)
            if frontier_size <= 2 * inner_edges.rows
            else (inner_edges.frame, 1)
        )
        extended = _extend_paths(frontier, steps, _choose_join_strategy(*path_tables))
        longer_paths = _keep_shortest_paths(known_paths, extended).where(
            f"{hops_expr} > {radius} AND src <> dst"
        )
        radius += stride
        new_paths = MaterializedTable(
            longer_paths,
            rim=f"count_if({hops_expr} = {radius})",
            busiest=_MAX_ENDPOINT_FREQUENCY,
        )
        path_tables.append(new_paths)
        known_paths = known_paths.unionByName(new_paths.frame)
        frontier = new_paths.frame.where(f"{hops_expr} = {radius}")
        frontier_size = new_paths.measured["rim"]
        if frontier_size and sum(table.rows for table in path_tables) > budget:
            return None
    paths = _keep_shortest_paths(
        direct_paths, _extend_paths(direct_paths, known_paths)
    ).where("src <> dst")
    return paths.selectExpr(*EDGE_KEY, f"int(depth DIV {_LENGTH_UNIT}) AS depth")


def _resolve_finished_paths(steps: DataFrame) -> DataFrame:
    """Return the shortest paths made of any number of unfinished ``steps`` followed by one marked ``is_finished``.

    Finished paths are propagated to predecessors until convergence, which is exact for any graph, including cyclic
    ones. To traverse long chains quickly, nodes with few successors also use pointer jumping, doubling the jump length
    each iteration. Intermediate nodes are never stored, so the work stays proportional to the output size.
    """
    edges = MaterializedTable(
        steps.selectExpr(*EDGE_KEY, "is_finished", "1 AS depth"),
        busiest=_MAX_JOIN_KEY_FREQUENCY,
    )
    direct_paths = edges.frame
    convergence_metrics = {
        "found": "count_if(is_finished)",
        "length": "sum(if(is_finished, depth, NULL))",
    }
    inner_edges = paths = MaterializedTable(
        get_inner_edges(direct_paths),
        **convergence_metrics,
        busiest=_MAX_JOIN_KEY_FREQUENCY,
    )
    while paths.measured["found"]:
        finished = paths.frame.where("is_finished")
        unfinished = paths.frame.where(
            f"NOT is_finished AND depth < {min(inner_edges.rows, _MAX_JUMP_LENGTH)}"
        )
        high_fanout_nodes = (
            unfinished.groupBy("layer", "src")
            .count()
            .where(f"count > {_JUMPS_PER_NODE}")
        )
        jumps = splittable_join(
            unfinished, high_fanout_nodes, ["src", "layer"], "left_anti"
        )
        prefixes = inner_edges.frame.where("NOT is_finished").unionByName(jumps)
        extended_paths = _extend_paths(
            prefixes, finished, _choose_join_strategy(inner_edges, paths)
        )
        extended_jumps = _extend_paths(jumps, jumps, splittable_join)
        previous_paths, paths = paths, MaterializedTable(
            _keep_shortest_paths(finished, extended_paths, extended_jumps),
            **convergence_metrics,
            busiest=_MAX_JOIN_KEY_FREQUENCY,
        )
        if previous_paths is not inner_edges:
            previous_paths.discard()
        if all(
            paths.measured[name] == previous_paths.measured[name]
            for name in convergence_metrics
        ):
            break
    indirect_paths = _extend_paths(
        direct_paths.where("NOT is_finished"),
        paths.frame.where("is_finished"),
        _choose_join_strategy(edges, paths),
    )
    return _keep_shortest_paths(direct_paths.where("is_finished"), indirect_paths).drop(
        "is_finished"
    )


def shortest_paths_to_sinks(edges: DataFrame) -> DataFrame:
    """Return the shortest distance, as ``depth``, from each node to every reachable sink (no outgoing edges)."""
    flagged_edges = join_on_endpoint(
        edges,
        "dst",
        get_endpoint_nodes(edges, "src").selectExpr("*", "true AS goes_on"),
        "left",
    )
    return _resolve_finished_paths(
        flagged_edges.selectExpr("*", "goes_on IS NULL AS is_finished")
    )


def shortest_paths_to_targets(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest distance, as ``depth``, from each node to every other reachable node in ``targets``."""
    terminal_edges = join_on_endpoint(edges, "dst", targets, "left_semi").selectExpr(
        "*", "true AS is_finished"
    )
    intermediate_edges = join_on_endpoint(
        edges, "dst", get_endpoint_nodes(edges, "src"), "left_semi"
    ).selectExpr("*", "false AS is_finished")
    return _resolve_finished_paths(
        terminal_edges.unionByName(intermediate_edges)
    ).where("src <> dst")
