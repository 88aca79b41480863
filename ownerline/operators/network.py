"""Network analysis of the registry's control links, with one graph per year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ownerline.functions.cells import non_empty
from ownerline.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from ownerline.operators.graph.edges import (
    EDGE_KEY,
    NODE_KEY,
    join_on_endpoint,
    get_endpoint_nodes,
)
from ownerline.operators.graph.page_rank import page_rank
from ownerline.operators.graph.paths import (
    shortest_paths_to_targets,
    shortest_paths_to_sinks,
)
from ownerline.operators.graph.reach import compute_reach_totals
from ownerline.operators.history import get_yearly_links
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import materialize


def _build_control_edges(control_links: DataFrame) -> DataFrame:
    """Build edges from each company to its controllers, using the year as the layer."""
    return materialize(get_yearly_links(control_links).toDF(*EDGE_KEY))


def find_ultimate_owners(control_links: DataFrame) -> DataFrame:
    """Find each company's ultimate owners per year. If all its paths end in cycles, it gets a row with a null owner."""
    edges = _build_control_edges(control_links)
    companies = edges.select("layer", "src").distinct()
    return companies.join(
        shortest_paths_to_sinks(edges), ["layer", "src"], "left"
    ).toDF("year", "bvd_id", "owner_id", "depth")


def compute_indirect_holdings(control_links: DataFrame) -> DataFrame:
    """Compute each controller's direct and total company counts and its hierarchy depth per year.

    Most companies belong to simple trees or chains with one controller each, and are only counted. Reachable pairs are
    enumerated among jointly held companies and the companies where their control paths meet.
    """
    return compute_reach_totals(get_yearly_links(control_links).toDF(*EDGE_KEY)).toDF(
        "year", "owner_id", "direct_companies", "all_companies", "max_level"
    )


def find_business_groups(control_links: DataFrame) -> DataFrame:
    """Find each year's business groups (weakly connected components), identified by their lowest member ID."""
    edges = _build_control_edges(control_links)
    companies = get_endpoint_nodes(edges, "src").selectExpr("*", "true AS is_company")
    members = materialize(connected_components(edges).join(companies, NODE_KEY, "left"))
    groups = members.groupBy("layer", "component").agg(
        expr("min(node) AS group_id"),
        expr("count(*) AS group_size"),
        expr("count(is_company) AS group_companies"),
    )
    return splittable_join(members, groups, ["layer", "component"]).selectExpr(
        "layer AS year",
        "node AS entity_id",
        "group_id",
        "group_size",
        "group_companies",
    )


def find_control_cycles(control_links: DataFrame) -> DataFrame:
    """Find each year's control cycles (strongly connected components) and count the external owners of each."""
    edges = _build_control_edges(control_links)
    component_key = ["layer", "component"]
    members = materialize(
        strongly_connected_components(edges)
        .selectExpr("layer", "src AS node", "component")
        .distinct()
    )
    member_edges = join_on_endpoint(
        join_on_endpoint(edges, "src", members),
        "dst",
        members.toDF(*NODE_KEY, "owner_ring"),
        "left",
    )
    external_owner_counts = member_edges.groupBy(*component_key).agg(
        expr("count(DISTINCT if(owner_ring = component, NULL, dst)) AS outside_owners")
    )
    cycles = members.groupBy(*component_key).agg(
        expr("min(node) AS ring_id"), expr("count(*) AS ring_size")
    )
    return splittable_join(
        members, cycles.join(external_owner_counts, component_key), component_key
    ).selectExpr(
        "layer AS year", "node AS bvd_id", "ring_id", "ring_size", "outside_owners"
    )


def check_guo_chains(panel: DataFrame, control_links: DataFrame) -> DataFrame:
    """Check whether each company's ultimate owner in the panel is reachable through the registry's control links."""
    edges = _build_control_edges(control_links)
    guo_rows = panel.where(non_empty("guo_bvd_id")).where("year IS NOT NULL")
    claims = materialize(
        guo_rows.selectExpr(
            "model", "year AS layer", "bvd_id AS src", "guo_bvd_id AS dst"
        ).distinct()
    )
    guo_paths = shortest_paths_to_targets(edges, get_endpoint_nodes(claims, "dst"))
    controlled_nodes = get_endpoint_nodes(edges, "src")
    flagged_claims = join_on_endpoint(
        claims, "src", controlled_nodes.selectExpr("*", "true AS has_links"), "left"
    )
    flagged_claims = join_on_endpoint(
        flagged_claims,
        "dst",
        controlled_nodes.selectExpr("*", "true AS is_controlled"),
        "left",
    )
    return flagged_claims.join(guo_paths, EDGE_KEY, "left").selectExpr(
        "model",
        "src AS bvd_id",
        "layer AS year",
        "dst AS guo_bvd_id",
        """CASE WHEN src = dst THEN 'self' WHEN has_links IS NULL THEN 'no_links' WHEN depth IS NULL THEN 'unreachable'
                WHEN is_controlled THEN 'intermediate' ELSE 'confirmed' END AS verdict""",
        "depth",
    )


def compute_owner_influence(
    control_links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each entity's PageRank per year, with rank flowing from companies to their controllers."""
    edges = get_yearly_links(control_links).toDF(*EDGE_KEY)
    return page_rank(edges, iterations, damping).toDF("year", "entity_id", "score")
