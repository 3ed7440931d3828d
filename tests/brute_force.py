"""Single-machine reference implementations of the library's distributed algorithms."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable

import numpy as np


def group_values(rows: Iterable, key: Callable, value: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(value(row))
    return dict(groups)


def titles_by_viewer(plays: Iterable) -> dict[str, set[str]]:
    plays_with_title = [play for play in plays if play.content_id is not None]
    return {
        user: set(titles)
        for user, titles in group_values(
            plays_with_title, lambda p: p.user_id, lambda p: p.content_id
        ).items()
    }


def reference_components(
    nodes: Iterable[str], edges: Iterable[tuple]
) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for a, b, *_ in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component = {}
    for root in sorted(nodes):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if node not in component:
                component[node] = root
                frontier.extend(neighbours[node])
    return component


def reference_pagerank(nodes: list[str], edges: Iterable[tuple]) -> dict[str, float]:
    node_index = {node: i for i, node in enumerate(nodes)}
    num_nodes = len(nodes)
    transition_matrix = np.zeros((num_nodes, num_nodes))
    for src, dst, weight in edges:
        transition_matrix[node_index[dst], node_index[src]] = weight
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / num_nodes
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(num_nodes) - 0.85 * transition_matrix,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def reference_modularity(labels: dict, edges: list[tuple]) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    degrees = Counter()
    for a, b, weight in edges:
        degrees[labels[a]] += weight
        degrees[labels[b]] += weight
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )
