"""Test connected components, shortest paths and PageRank against brute-force reference implementations."""

import random
from itertools import pairwise

import numpy as np
import pytest

from routetally.operators.components import connected_components
from routetally.operators.pagerank import pagerank
from routetally.operators.paths import shortest_paths
from routetally.plans.network import airport_network_popularity
from routetally.plans.shared_sql import LINKS
from routetally.session import settings
from tests.support import run_sql, tuples


def make_chain_edges(prefix, length):
    return list(pairwise(f"{prefix}{i:04}" for i in range(length)))


def make_mixed_graph():
    """Build a graph with a hub large enough to be salted, random edges, a directed chain and disconnected cycles."""
    rng = random.Random(3)
    spokes = [f"s{i}" for i in range(3000)]
    edges = [("hub", spoke) for spoke in spokes] + [
        (spoke, "hub") for spoke in spokes[::2]
    ]
    edges += [tuple(rng.sample(spokes, 2)) for _ in range(500)]
    edges += [
        ("s1", "c0000"),
        ("s2", "c0000"),
        *make_chain_edges("c", 6),
        ("source", "c0003"),
    ]
    edges += [
        ("p", "q"),
        ("q", "p"),
        ("o", "p"),
        ("x", "y"),
        ("y", "z"),
        ("z", "x"),
        ("w", "x"),
    ]
    return sorted(set(edges))


@pytest.fixture(autouse=True)
def no_broadcasts(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


def reference_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }


def exact_pagerank(edges, damping=0.85):
    nodes, endpoint_indices = np.unique(
        np.array(edges, dtype=object), return_inverse=True
    )
    src, dst = endpoint_indices.reshape(-1, 2).T
    out_degree = np.bincount(src, minlength=len(nodes))
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(300):
        contributions = np.bincount(
            dst, scores[src] / out_degree[src], len(nodes)
        ) + scores[out_degree == 0].sum() / len(nodes)
        scores = (1 - damping) / len(nodes) + damping * contributions
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize(
    "edges",
    [make_mixed_graph(), make_chain_edges("n", 400), [("a", "a")]],
    ids=["mixed", "chain", "loop"],
)
def test_connected_components(spark, edges):
    labels = tuples(connected_components(make_edges_df(spark, edges)))
    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, set()).add(node)
    assert len(labels) == len({node for edge in edges for node in edge})
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)


def reference_shortest_paths(edges, origin):
    paths, frontier = {origin: (None, 0)}, {origin}
    while frontier:
        frontier_edges = [
            (src, dst)
            for src, dst in sorted(edges, reverse=True)
            if src in frontier and dst not in paths
        ]
        paths.update({dst: (src, paths[src][1] + 1) for src, dst in frontier_edges})
        frontier = {dst for _, dst in frontier_edges}
    return sorted((node, *path) for node, path in paths.items())


def run_shortest_paths(spark, edges, origin):
    return shortest_paths(
        make_edges_df(spark, edges), spark.createDataFrame([(origin,)], "node string")
    )


def test_shortest_paths(spark):
    assert sorted(
        tuples(run_shortest_paths(spark, make_mixed_graph(), "s0"))
    ) == reference_shortest_paths(make_mixed_graph(), "s0")


def test_shortest_paths_converges_in_few_iterations_on_long_chain(spark):
    rng = random.Random(5)
    edges = make_chain_edges("n", 400)
    edges += [(dst, src) for src, dst in rng.sample(edges, 300)]
    # Add detours of equal, shorter and longer length to exercise tie-breaking and path selection.
    for i in range(0, 390, 9):
        detour = f"{rng.choice('az')}{i}"
        edges += [(f"n{i:04}", detour), (detour, f"n{i + rng.randint(1, 3):04}")]
    paths_df = run_shortest_paths(spark, edges, "n0000")
    assert sorted(tuples(paths_df)) == reference_shortest_paths(edges, "n0000")
    assert len({path.split("/")[-2] for path in paths_df.inputFiles()}) < 30


def test_shortest_paths_advances_one_hop_per_iteration_before_hub(spark):
    spokes = [f"s{i}" for i in range(200)]
    edges = [
        *make_chain_edges("n", 12),
        ("n0011", "hub"),
        *(pair for s in spokes for pair in (("hub", s), (s, "hub"))),
    ]
    paths_df = run_shortest_paths(spark, edges, "n0000")
    assert sorted(tuples(paths_df)) == reference_shortest_paths(edges, "n0000")
    assert any("/step=13/" in path for path in paths_df.inputFiles())


def test_pagerank_is_within_tolerance_at_every_node(spark):
    scores = dict(tuples(pagerank(make_edges_df(spark, make_mixed_graph()))))
    assert scores == pytest.approx(exact_pagerank(make_mixed_graph()), rel=0.001, abs=0)
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_airport_popularity(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = exact_pagerank(tuples(run_sql(data_dir, LINKS)))
    assert dict(tuples(airport_network_popularity(spark, data_dir))) == pytest.approx(
        expected, rel=0.001, abs=0
    )


@pytest.mark.parametrize("few_edges", [20, 10**6])
def test_connected_components_passes_only_contracted_graph_to_callback(
    spark, few_edges
):
    edges = make_chain_edges("a", 150) + make_chain_edges("b", 3)
    captured_graphs = []

    def label_components(contracted_df):
        captured_graphs.append(tuples(contracted_df))
        rows = [
            (node, min(component))
            for component in reference_connected_components(captured_graphs[-1])
            for node in component
        ]
        return spark.createDataFrame(rows, "node string, component string")

    labels = tuples(
        connected_components(make_edges_df(spark, edges), label_components, few_edges)
    )
    assert {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    } == reference_connected_components(edges)
    (contracted_edges,) = captured_graphs
    assert len(contracted_edges) <= min(few_edges, 0.75 * len(edges))
