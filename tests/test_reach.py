"""Tests for per-node reachability totals computed with tree reduction and chain contraction."""

import random
from collections import defaultdict
from itertools import count, pairwise

from ownerline.operators.graph.paths import shortest_paths
from ownerline.operators.graph.reach import compute_reach_totals
from ownerline.sources.scratch import MaterializedTable
from tests.brute_force.graphs import Graph
from tests.support import collect_tuples

EDGE_SCHEMA = "layer int, src string, dst string"


def generate_subdivided_graph(seed: int) -> set[tuple[str, str]]:
    """Generate a small random graph, possibly cyclic, with edges subdivided into chains and random trees attached."""
    rng, node_ids, edges = random.Random(seed), count(10), []
    for _ in range(rng.randint(1, 7)):
        chain_nodes = [next(node_ids) for _ in range(rng.choice([0, 0, 1, 2, 6]))]
        edges += pairwise([rng.randrange(5), *chain_nodes, rng.randrange(5)])
    for _ in range(rng.randint(0, 6)):
        edges += pairwise(
            [*[next(node_ids) for _ in range(rng.randint(1, 5))], rng.choice(edges)[0]]
        )
    labels = rng.sample(range(100), 100)
    return {
        (str(labels[source]), str(labels[target]))
        for source, target in edges
        if source != target
    }


def test_reach_totals_match_brute_force_search(spark):
    layers = {seed: generate_subdivided_graph(seed) for seed in range(400)}
    distances = defaultdict(list)
    for layer, graph in zip(layers, map(Graph, layers.values())):
        for source in graph.onward:
            for target, depth in graph.depths(source).items():
                distances[layer, target].append(depth)
    edges_df = spark.createDataFrame(
        [(layer, *edge) for layer in layers for edge in layers[layer]], EDGE_SCHEMA
    )
    expected = sorted(
        (*node, depths.count(1), len(depths), max(depths))
        for node, depths in distances.items()
    )
    assert collect_tuples(compute_reach_totals(edges_df)) == expected


def test_long_forked_chain_and_cycle_do_not_materialize_all_pairs(spark, monkeypatch):
    chain_length = 20_000
    row_counts = []
    original_init = MaterializedTable.__init__

    def record_row_count(table, *args, **kwargs):
        original_init(table, *args, **kwargs)
        row_counts.append(table.rows)

    monkeypatch.setattr(MaterializedTable, "__init__", record_row_count)
    chain = [(0, str(node), str(node + 1)) for node in range(chain_length)] + [
        (0, "0", "partner")
    ]
    cycle = [(1, str(node), str((node + 1) % 500)) for node in range(500)]
    assert collect_tuples(
        compute_reach_totals(spark.createDataFrame(chain + cycle, EDGE_SCHEMA))
    ) == sorted(
        [(0, "partner", 1, 1, 1)]
        + [(0, str(node), 1, node, node) for node in range(1, chain_length + 1)]
        + [(1, str(node), 1, 499, 499) for node in range(500)]
    )
    assert max(row_counts) <= 2 * len(chain + cycle)


def test_skips_contraction_for_graph_with_few_pairs(spark, monkeypatch):
    monkeypatch.delattr("ownerline.operators.graph.reach.contract_chains")
    edges = [(0, *edge) for edge in ("ab", "bc", "cd", "ce", "df", "ef", "ge")]
    totals = collect_tuples(
        compute_reach_totals(spark.createDataFrame(edges, EDGE_SCHEMA)).drop("layer")
    )
    assert totals == [
        ("b", 1, 1, 1),
        ("c", 1, 2, 2),
        ("d", 1, 3, 3),
        ("e", 2, 4, 3),
        ("f", 2, 6, 4),
    ]


def test_shortest_paths_minimize_weight_not_hop_count(spark):
    edges = [(0, source, target, 1) for source, target in pairwise("abcdefg")] + [
        (0, "b", "f", 9),
        (0, "c", "e", 1),
    ]
    paths_df = shortest_paths(
        spark.createDataFrame(edges, f"{EDGE_SCHEMA}, length int"), "length"
    )
    assert collect_tuples(paths_df.where("src = 'a'"), "dst", "depth") == list(
        zip("bcdefg", [1, 2, 3, 3, 4, 5])
    )
