"""Connected and strongly connected components. A node's random priority is a seeded hash of its name."""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.operators.graph.edges import (
    EDGE_KEY,
    HOPS_PER_CHECKPOINT,
    NODE_KEY,
    get_inner_edges,
    join_on_endpoint,
    get_endpoint_nodes,
)
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import MaterializedTable, materialize

_ITERATIONS_PER_SEED = 5
# Trimming continues while a pass retains at most this fraction of the edges.
_TRIM_RATIO_THRESHOLD = 0.8


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Remap each node's component in ``earlier`` through ``later``, leaving unmatched components unchanged."""
    remapped = join_on_endpoint(
        earlier, "component", later.selectExpr(*NODE_KEY, "component AS final"), "left"
    )
    return remapped.selectExpr(*NODE_KEY, "coalesce(final, component) AS component")


def _merge_by_random_priority(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum-hash node among itself and its neighbours, then apply that mapping again."""
    min_endpoint_expr = (
        f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst) AS lower"
    )
    candidates = edges.selectExpr(
        "layer", min_endpoint_expr, "explode(array(src, dst)) AS node"
    )
    mapping = candidates.groupBy("node", "layer").agg(
        expr(f"min_by(lower, xxhash64({seed}, lower)) AS component")
    )
    return _compose_component_mappings(mapping, mapping)


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct undirected edges between different components of ``mapping``."""
    mapped_edges = join_on_endpoint(
        join_on_endpoint(edges, "src", mapping.toDF(*NODE_KEY, "one")),
        "dst",
        mapping.toDF(*NODE_KEY, "other"),
    )
    cross_edges = mapped_edges.where("one <> other")
    return cross_edges.selectExpr(
        "layer", "least(one, other) AS src", "greatest(one, other) AS dst"
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with its ``component``, identified by an arbitrary member. Edge direction is ignored.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): merging by random priority shrinks any graph by
    a constant factor. Each seed is reused for a few iterations, because a hub that has acquired a low hash then
    absorbs all its neighbours at once.
    """
    mappings = []
    for iteration in count():
        mappings.append(
            materialize(
                _merge_by_random_priority(edges, seed=iteration // _ITERATIONS_PER_SEED)
            )
        )
        remaining_edges = MaterializedTable(_contract_edges(edges, mappings[-1]))
        if not remaining_edges.rows:
            return reduce(_compose_component_mappings, reversed(mappings))
        edges = remaining_edges.frame


def _bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge twice: ``forward`` from its source and backward from its target."""
    return edges.selectExpr(
        "layer", "stack(2, true, src, dst, false, dst, src) AS (forward, node, other)"
    )


def _trim_sources_and_sinks(edges: DataFrame, edge_count: int) -> MaterializedTable:
    """Drop source and sink nodes, which cannot be on a cycle, until a pass removes too few edges or none remain."""
    while True:
        arcs = active_arcs = _bidirectional_edges(edges)
        for _ in range(HOPS_PER_CHECKPOINT):
            node_flags = active_arcs.groupBy(*NODE_KEY).agg(
                expr("any(forward) AND any(NOT forward) AS has_both")
            )
            inner_nodes = node_flags.where("has_both").select(*NODE_KEY)
            active_arcs = join_on_endpoint(arcs, "other", inner_nodes, "left_semi")
        trimmed = MaterializedTable(
            join_on_endpoint(
                join_on_endpoint(edges, "src", inner_nodes, "left_semi"),
                "dst",
                inner_nodes,
                "left_semi",
            )
        )
        if not 0 < trimmed.rows <= _TRIM_RATIO_THRESHOLD * edge_count:
            return trimmed
        edges, edge_count = trimmed.frame, trimmed.rows


def _propagate_min_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with the minimum-hash node reachable forward (``ahead``) and backward (``behind``).

    Labels propagate between neighbours until convergence. To traverse long paths quickly, each node also reads the
    labels of its current label node and of its ``jump`` pointer, whose distance doubles in every iteration.
    """
    arcs = _bidirectional_edges(edges)
    label_key = ["layer", "forward", "node"]
    min_label = expr(f"min(struct(xxhash64({seed}, label), label)).label AS label")
    initial_labels = arcs.selectExpr(
        *NODE_KEY,
        "stack(3, forward, other, true, node, false, node) AS (forward, label)",
    )
    labels = MaterializedTable(
        initial_labels.groupBy(*label_key).agg(
            min_label, expr("coalesce(max(nullif(label, node)), node) AS jump")
        )
    )
    while True:
        pointers = labels.frame.selectExpr(
            *label_key,
            "stack(3, node, false, label, false, jump, true) AS (other, is_jump)",
        )
        lookups = pointers.unionByName(arcs.selectExpr("*", "false AS is_jump"))
        candidate_labels = splittable_join(
            lookups,
            labels.frame.withColumnRenamed("node", "other"),
            ["other", "layer", "forward"],
        )
        updated_labels = candidate_labels.groupBy(*label_key).agg(
            min_label,
            expr("max(if(is_jump, jump, NULL)) AS jump"),
            expr("max(if(other = node, label, NULL)) AS before"),
        )
        previous_labels = labels
        labels = MaterializedTable(updated_labels, changed="count_if(label <> before)")
        previous_labels.discard()
        if not labels.measured["changed"]:
            return labels.frame.groupBy(*NODE_KEY).agg(
                expr("max(if(forward, label, NULL)) AS ahead"),
                expr("max(if(forward, NULL, label)) AS behind"),
            )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return the edges that lie on cycles, each with its ``component``, identified by an arbitrary member.

    Mutually reachable nodes share the same forward and backward minimum labels, so edges whose endpoints differ in
    either label are removed. A component is resolved when its two labels are the same node; the remaining edges
    are processed again with a new seed.
    """
    component_edges = edges.limit(0).selectExpr(*EDGE_KEY, "src AS component")
    inner_edges = MaterializedTable(
        join_on_endpoint(
            get_inner_edges(edges), "dst", get_endpoint_nodes(edges, "src"), "left_semi"
        )
    )
    unresolved_edges = inner_edges.frame
    edge_count = inner_edges.rows
    seed = 0
    while (
        edge_count
        and (candidates := _trim_sources_and_sinks(unresolved_edges, edge_count)).rows
    ):
        labels = _propagate_min_labels(candidates.frame, seed)
        edge_labels = join_on_endpoint(
            join_on_endpoint(candidates.frame, "src", labels),
            "dst",
            labels.toDF(*NODE_KEY, "dst_ahead", "dst_behind"),
        )
        same_label_edges = MaterializedTable(
            edge_labels.where("ahead = dst_ahead AND behind = dst_behind"),
            open="count_if(ahead <> behind)",
        )
        component_edges = component_edges.unionByName(
            same_label_edges.frame.where("ahead = behind").selectExpr(
                *EDGE_KEY, "ahead AS component"
            )
        )
        unresolved_edges = same_label_edges.frame.where("ahead <> behind").select(
            *EDGE_KEY
        )
        edge_count = same_label_edges.measured["open"]
        seed = seed + 1
    return component_edges
