import random
from collections import Counter
from itertools import pairwise

import pytest

from ownerline.operators.graph.components import (
    connected_components,
    strongly_connected_components,
)
from ownerline.operators.graph.paths import shortest_paths_to_sinks, shortest_paths
from ownerline.queries import names, network
from tests.brute_force.graphs import Graph, build_yearly_graphs
from tests.support import assert_same_rows, collect_tuples

TABLES = ["awkward-1"]


def test_ultimate_owners(spark, tables):
    expected = []
    for year, graph in build_yearly_graphs(tables).items():
        for company in graph.onward:
            sinks = [
                (owner, depth)
                for owner, depth in graph.depths(company).items()
                if owner not in graph.onward
            ]
            expected += [
                {"year": year, "bvd_id": company, "owner_id": owner, "depth": depth}
                for owner, depth in sinks or [(None, None)]
            ]
    assert_same_rows(network.ultimate_owners(spark, tables.folder), expected)


def test_indirect_holdings(spark, tables):
    holding_depths = {}
    for year, graph in build_yearly_graphs(tables).items():
        for company in graph.onward:
            for owner, depth in graph.depths(company).items():
                holding_depths.setdefault((year, owner), []).append(depth)
    expected = [
        {
            "year": year,
            "owner_id": owner,
            "direct_companies": depths.count(1),
            "all_companies": len(depths),
            "max_level": max(depths),
        }
        for (year, owner), depths in holding_depths.items()
    ]
    assert_same_rows(network.indirect_holdings(spark, tables.folder), expected)


def test_business_groups(spark, tables):
    expected = []
    for year, graph in build_yearly_graphs(tables).items():
        for group in graph.components():
            summary = {
                "group_id": min(group),
                "group_size": len(group),
                "group_companies": len(group & graph.onward.keys()),
            }
            expected += [
                {"year": year, "entity_id": member} | summary for member in group
            ]
    assert_same_rows(network.business_groups(spark, tables.folder), expected)


def test_control_cycles(spark, tables):
    expected = []
    for year, graph in build_yearly_graphs(tables).items():
        for scc in graph.rings():
            external_owners = {
                owner for member in scc for owner in graph.onward[member]
            } - scc
            summary = {
                "ring_id": min(scc),
                "ring_size": len(scc),
                "outside_owners": len(external_owners),
            }
            expected += [{"year": year, "bvd_id": member} | summary for member in scc]
    assert_same_rows(network.control_cycles(spark, tables.folder), expected)


def test_guo_chain_check(spark, tables):
    graphs = build_yearly_graphs(tables)
    claims = tables.sql(
        "SELECT DISTINCT model, bvd_id, year, guo_bvd_id FROM panel_release WHERE year IS NOT NULL AND guo_bvd_id <> ''"
    )
    for claim in claims:
        graph = graphs.get(claim["year"], Graph())
        company = claim["bvd_id"]
        owner = claim["guo_bvd_id"]
        claim["depth"] = graph.depths(company).get(owner)
        conditions = {
            "self": owner == company,
            "no_links": company not in graph.onward,
            "unreachable": claim["depth"] is None,
            "intermediate": owner in graph.onward,
        }
        claim["verdict"] = next(
            (verdict for verdict, applies in conditions.items() if applies), "confirmed"
        )
    assert_same_rows(network.guo_chain_check(spark, tables.folder), claims)


def test_owner_influence(spark, tables):
    expected = [
        {"year": year, "entity_id": entity, "score": score}
        for year, graph in build_yearly_graphs(tables).items()
        for entity, score in graph.page_rank().items()
    ]
    assert_same_rows(network.owner_influence(spark, tables.folder), expected)


def test_owner_alias_clusters(spark, tables):
    pairs = [
        (row["name"], row["bvd_id"]) for row in tables.sql(names.NAME_MENTIONS_SQL)
    ]
    for column in ("orbis_controlling_name", "controlling_firm_name"):
        pairs += [
            (row[column], row["controlling_bvd_id"]) for row in tables["control_links"]
        ]
    pairs = [pair for pair in pairs if all(pair)]
    mention_counts = Counter(name for name, _ in pairs)
    expected = []
    for cluster in Graph(
        (("name", name), ("id", bvd_id)) for name, bvd_id in pairs
    ).components():
        aliases, ids = (
            [value for kind, value in cluster if kind == target_kind]
            for target_kind in ("name", "id")
        )
        summary = {
            "cluster_id": min(ids),
            "cluster_names": len(aliases),
            "cluster_ids": len(ids),
        }
        summary["canonical_name"] = min(
            aliases, key=lambda name: (-mention_counts[name], name)
        )
        expected += [{"name": name} | summary for name in aliases]
    assert_same_rows(names.cluster_owner_aliases(spark, tables.folder), expected)


@pytest.fixture(scope="module")
def hard_shapes(spark):
    """Return an edge DataFrame and matching reference graphs, with one topology per layer.

    The layers are a long path, a long cycle with an exit edge, a chain of cycles,
    a bidirectional star and a dense random graph.
    """
    rng = random.Random(0)
    layers = [
        list(pairwise(range(130))),
        [*pairwise([*range(70), 0]), (35, 100), (101, 0)],
        [
            edge
            for i in range(0, 30, 3)
            for edge in [*pairwise([i, i + 1, i + 2, i]), (i, i + 3)]
        ],
        [edge for spoke in range(1, 40) for edge in [(0, spoke), (spoke, 0)]]
        + list(pairwise([1, *range(50, 56)])),
        [tuple(rng.sample(range(60), 2)) for _ in range(130)],
    ]
    rows = sorted(
        {
            (layer, str(source), str(target))
            for layer, edges in enumerate(layers)
            for source, target in edges
        }
    )
    graphs = [
        Graph(row[1:] for row in rows if row[0] == layer)
        for layer in range(len(layers))
    ]
    return (
        spark.createDataFrame(rows, "layer int, src string, dst string").cache(),
        graphs,
    )


def test_shortest_paths_match_brute_force(hard_shapes):
    edges_df, graphs = hard_shapes
    expected = sorted(
        (layer, source, target, depth)
        for layer, graph in enumerate(graphs)
        for source in graph.onward
        for target, depth in graph.depths(source).items()
    )
    assert collect_tuples(shortest_paths(edges_df)) == expected
    assert collect_tuples(shortest_paths_to_sinks(edges_df)) == [
        path for path in expected if path[2] not in graphs[path[0]].onward
    ]


def test_components_match_brute_force(hard_shapes):
    def collect_components(df) -> set:
        members = {}
        for layer, node, component in df.collect():
            members.setdefault((layer, component), set()).add(node)
        return {(layer, frozenset(nodes)) for (layer, _), nodes in members.items()}

    edges_df, graphs = hard_shapes
    expected_components = {
        (layer, frozenset(group))
        for layer, graph in enumerate(graphs)
        for group in graph.components()
    }
    assert collect_components(connected_components(edges_df)) == expected_components
    expected_sccs = {
        (layer, scc) for layer, graph in enumerate(graphs) for scc in graph.rings()
    }
    assert (
        collect_components(
            strongly_connected_components(edges_df).select("layer", "src", "component")
        )
        == expected_sccs
    )
