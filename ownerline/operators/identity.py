"""Entity resolution for company IDs and names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from ownerline.functions.cells import non_empty
from ownerline.operators.dictionary import extract_name_mentions
from ownerline.operators.graph.components import connected_components
from ownerline.operators.graph.paths import shortest_paths_to_sinks
from ownerline.operators.skew import splittable_join
from ownerline.sources.scratch import materialize


def resolve_current_ids(firm_years: DataFrame) -> DataFrame:
    """Map each former company ID to its current ID by following ID changes, or to null if they lead to a cycle."""
    id_changes = firm_years.where(non_empty("old_bvdidnumber", "bvd_id_number")).where(
        "old_bvdidnumber <> bvd_id_number"
    )
    next_ids = materialize(
        id_changes.groupBy(col("old_bvdidnumber").alias("old_id")).agg(
            expr("int(count(DISTINCT bvd_id_number)) AS successors"),
            expr("max_by(bvd_id_number, struct(year, row_no)) AS next_id"),
        )
    )
    sink_paths = shortest_paths_to_sinks(
        next_ids.selectExpr("0 AS layer", "old_id AS src", "next_id AS dst")
    )
    current_ids = sink_paths.selectExpr(
        "src AS old_id", "dst AS current_id", "depth AS hops"
    )
    return next_ids.join(current_ids, "old_id", "left").selectExpr(
        "*", "current_id IS NULL AS loops"
    )


def cluster_aliases(ownership_names: DataFrame, control_links: DataFrame) -> DataFrame:
    """Assign each name to a cluster, using the connected components of the name-ID pairs.

    Each name is represented by its lowest ID, so all nodes are IDs and only names with multiple IDs produce edges.
    """
    controller_names = control_links.selectExpr(
        "explode(array(orbis_controlling_name, controlling_firm_name)) AS name",
        "controlling_bvd_id AS bvd_id",
    ).where(non_empty("name", "bvd_id"))
    mentions = (
        extract_name_mentions(ownership_names)
        .select("name", "bvd_id")
        .unionByName(controller_names)
    )
    name_id_pairs = materialize(mentions.groupBy("name", "bvd_id").count())
    names = materialize(
        name_id_pairs.groupBy("name").agg(
            expr("min(bvd_id) AS node"), expr("sum(count) AS mentions")
        )
    )
    alias_edges = splittable_join(name_id_pairs, names, ["name"]).where(
        "bvd_id <> node"
    )
    components = materialize(
        connected_components(
            alias_edges.selectExpr("0 AS layer", "bvd_id AS src", "node AS dst")
        )
    )

    members = splittable_join(names, components, ["node"], "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        expr("min(node) AS cluster_id"),
        expr("count(*) AS cluster_names"),
        expr("min_by(name, struct(-mentions, name)) AS canonical_name"),
    )
    clusters = clusters.join(
        components.groupBy("component").count(), "component", "left"
    )
    return splittable_join(members, clusters, ["component"]).selectExpr(
        "name",
        "cluster_id",
        "cluster_names",
        "coalesce(count, 1) AS cluster_ids",
        "canonical_name",
    )
