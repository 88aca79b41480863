"""Graph key columns and helpers for joining edges to nodes."""

from pyspark.sql import DataFrame

from ownerline.operators.skew import splittable_join

EDGE_KEY = ["layer", "src", "dst"]
NODE_KEY = ["layer", "node"]

# Number of cheap steps chained in one query plan before its lineage is truncated.
HOPS_PER_CHECKPOINT = 5


def get_endpoint_nodes(edges: DataFrame, endpoint: str) -> DataFrame:
    """Return the distinct nodes per layer in the given endpoint column."""
    return edges.selectExpr("layer", f"{endpoint} AS node").distinct()


def join_on_endpoint(
    edges: DataFrame, endpoint: str, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a node table to the edges on the given endpoint column and layer."""
    return splittable_join(
        edges, nodes.withColumnRenamed("node", endpoint), [endpoint, "layer"], how
    )


def get_inner_edges(edges: DataFrame) -> DataFrame:
    """Return edges whose source has an incoming edge. Most companies control no others, so this subset is small."""
    return join_on_endpoint(edges, "src", get_endpoint_nodes(edges, "dst"), "left_semi")
