"""Test the graph algorithms against single-machine reference implementations."""

import random
from itertools import combinations

import pytest

from tests.brute_force import (
    reference_components,
    reference_modularity,
    reference_pagerank,
)
from tests.builders import make_df
from tests.comparison import assert_same_rows
from watchstats.graph.communities import detect_communities
from watchstats.graph.components import connected_components
from watchstats.graph.pagerank import pagerank


def make_graph_dfs(spark, nodes, edges):
    node_rows = [(node,) for node in nodes]
    return make_df(spark, node_rows, "node string"), make_df(
        spark, edges, "src string, dst string, weight double"
    )


def assert_components(spark, nodes, edges):
    component_by_node = reference_components(nodes, edges)
    expected = [
        (node, root, list(component_by_node.values()).count(root))
        for node, root in component_by_node.items()
    ]
    assert_same_rows(
        connected_components(*make_graph_dfs(spark, nodes, edges)), expected
    )


def test_components_with_stars_self_loops_and_isolated_nodes(spark, either_route):
    edges = [("hub", leaf) for leaf in "abcxyz"] + [
        ("z", "🍿"),
        ("～", "🍿"),
        ("loop", "loop"),
        ("", "q"),
        ("q", ""),
    ]
    assert_components(
        spark, {node for edge in edges for node in edge} | {"alone"}, edges
    )


def test_components_with_long_chain(spark):
    nodes = [f"n{n:04}" for n in range(500)]
    assert_components(
        spark, nodes, [edge for edge in zip(nodes, nodes[1:]) if edge[0] != "n0400"]
    )


def test_pagerank_with_cycle_hub_and_dangling_nodes(spark, either_route):
    edges = [
        ("a", "b", 1.0),
        ("b", "a", 0.5),
        ("b", "hub", 0.5),
        *[("hub", leaf, 0.25) for leaf in "axyz"],
    ]
    nodes = ["a", "b", "hub", "x", "y", "z", "alone"]
    scores = dict(pagerank(*make_graph_dfs(spark, nodes, edges)).collect())
    assert scores == pytest.approx(reference_pagerank(nodes, edges), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_without_edges_is_uniform(spark):
    assert_same_rows(
        pagerank(*make_graph_dfs(spark, "ab", [])), [("a", 0.5), ("b", 0.5)]
    )


def test_ring_of_cliques_yields_one_community_per_clique(spark, either_route):
    cliques = [[f"{name}{n}" for n in range(5)] for name in "abcd"]
    edges = [(*pair, 1.0) for clique in cliques for pair in combinations(clique, 2)]
    edges += [(cliques[n - 1][0], cliques[n][1], 1.0) for n in range(4)] + [
        ("x", "y", 1.0)
    ]
    expected = [
        (node, group[0], len(group))
        for group in [*cliques, ["x", "y"]]
        for node in group
    ]
    assert_same_rows(detect_communities(make_graph_dfs(spark, [], edges)[1]), expected)


def test_communities_approach_modularity_of_weak_planted_partition(spark):
    rng = random.Random(0)
    edges = []
    while len(edges) < 4000:
        src, dst = rng.sample(range(400), 2)
        if src % 8 == dst % 8 or rng.random() < 0.12:
            edges.append((str(src), str(dst), 1.0))
    community_by_node = {
        row.node: row.community
        for row in detect_communities(make_graph_dfs(spark, [], edges)[1]).collect()
    }
    assert (
        0.4
        < reference_modularity(
            {node: int(node) % 8 for node in community_by_node}, edges
        )
        < 0.43
    )
    assert reference_modularity(community_by_node, edges) > 0.3
