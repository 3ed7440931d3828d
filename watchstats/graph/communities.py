"""Modularity-based community detection with a parallel version of the Louvain method (Blondel et al., 2008).

Each node moves to the neighbouring community with the highest modularity gain. Once gains stall, each community is
contracted into a single node and the process repeats on the coarsened graph, until a level has no improving move.
"""

from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.graph.components import connected_components
from watchstats.graph.edges import (
    symmetrize_edges,
    compose_label_mappings,
    relabel_edges,
)
from watchstats.operators.skew import HotKeys, salted_join
from watchstats.operators.windows import KeyedRows
from watchstats.scratch import (
    materialize,
    materialize_with_aggregates,
    release_materialized,
)

# Fraction of nodes allowed to move per iteration. If all moved at once, neighbours could swap labels indefinitely.
_MOVE_FRACTION = 0.85
# A level has stalled when an iteration gains less than this fraction of the level's cumulative modularity gain.
_STALL_FRACTION = 0.05
# Modularity is at most 1, so gains below this threshold are floating-point error.
_EPSILON = 1e-13


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each `node` of an undirected weighted graph with its `community` and the community's `size`.

    Every community is connected and is identified by its smallest node ID.
    """
    graph = _Graph.of(symmetrize_edges(edges))
    # Moving a node can disconnect its former community. Splitting that into components can only increase modularity.
    unique_edges = graph.links.filter("src < dst").select(
        "src", "dst", F.struct("src", "dst").alias("edge")
    )
    labels = materialize(_search(graph))
    internal_edges = (
        relabel_edges(unique_edges, labels, graph.hubs)
        .filter("src = dst")
        .select("edge.*")
    )
    return connected_components(
        labels.select("node"), internal_edges
    ).withColumnRenamed("component", "community")


def modularity_labels(edges: DataFrame) -> DataFrame:
    """Return a Louvain `label` for each `node`. Unlike `detect_communities`, disconnected communities are not split."""
    return _search(_Graph.of(symmetrize_edges(edges)))


@dataclass(frozen=True)
class _Graph:
    """The graph at one Louvain level. `links` contains each edge in both directions, with the `degree` of its `src`."""

    links: DataFrame
    hubs: HotKeys
    nodes: int
    volume: float

    @classmethod
    def of(cls, edges: DataFrame) -> "_Graph":
        merged_edges, stats = materialize_with_aggregates(
            edges.groupBy("src", "dst").agg(
                F.sum("weight").cast("double").alias("weight")
            ),
            nodes=F.count_distinct("src"),
            volume=F.sum("weight"),
        )
        hot_nodes = HotKeys.find(merged_edges, ["src"], at_most=stats.nodes)
        edges_with_degree = (
            KeyedRows.of(merged_edges, ["src"], hot=hot_nodes)
            .with_aggregates(degree=F.sum("weight"))
            .rows()
        )
        return cls(materialize(edges_with_degree), hot_nodes, stats.nodes, stats.volume)

    def crowded(self, assignments: DataFrame) -> HotKeys:
        return HotKeys.find(assignments, ["label"], at_most=self.nodes)


class _Grouping(NamedTuple):
    """A community assignment with each node's best move, the total modularity, and the node with the highest gain."""

    choices: DataFrame
    modularity: float
    best_gain: float
    best_node: object

    @classmethod
    def of(cls, graph: _Graph, assignments: DataFrame) -> "_Grouping":
        best_moves, stats = materialize_with_aggregates(
            _compute_best_moves(graph, assignments),
            modularity=F.zeroifnull(F.sum("modularity")),
            best_gain=F.zeroifnull(F.max("gain")),
            best_node=F.max_by("node", F.struct("gain", "node")),
        )
        return cls(best_moves, *stats)


def _search(graph: _Graph) -> DataFrame:
    level_mappings, node_count = [], graph.nodes
    while True:
        assignments = graph.links.select(
            F.col("src").alias("node"), F.col("src").alias("label"), "degree"
        ).distinct()
        singletons = _Grouping.of(graph, assignments)
        optimized = _run_local_moving(graph, singletons)
        level_mappings.append(optimized.choices.select("node", "label"))
        if optimized is singletons:
            return compose_label_mappings(level_mappings, node_count).select(
                "node", "label"
            )
        graph = _Graph.of(relabel_edges(graph.links, level_mappings[-1], graph.hubs))


def _run_local_moving(graph: _Graph, singletons: _Grouping) -> _Grouping:
    """Run the local moving phase until gains stall. Return `singletons` itself only if no move improves modularity.

    Simultaneous moves can conflict. When they do, the fraction of nodes allowed to move is reduced, down to just the
    highest-gain node, whose move is guaranteed to improve modularity.
    """
    best, move_fraction = singletons, _MOVE_FRACTION
    for iteration in count():
        if best.best_gain <= _EPSILON:
            return best
        candidate = _Grouping.of(
            graph,
            (
                _apply_sampled_moves(best, move_fraction, iteration)
                if iteration
                else _apply_initial_moves(graph, best.choices)
            ),
        )
        gain = candidate.modularity - best.modularity
        if gain > _EPSILON or not move_fraction:
            best, candidate = candidate, best
        elif iteration:
            move_fraction = move_fraction / 2 if move_fraction * graph.nodes > 1 else 0
        release_materialized(candidate.choices)
        if best is not singletons and (
            not move_fraction
            or gain < _STALL_FRACTION * (best.modularity - singletons.modularity)
        ):
            return best


def _compute_best_moves(graph: _Graph, assignments: DataFrame) -> DataFrame:
    """Compute each node's current `modularity` contribution, best target label (`choice`) and `gain` from moving."""
    sized_assignments = (
        KeyedRows.of(assignments, ["label"], hot=graph.crowded(assignments))
        .with_aggregates(size=F.sum("degree"))
        .rows()
    )
    neighbours = sized_assignments.select(F.col("node").alias("dst"), "label", "size")
    # One row per node and candidate community. Rows from `sized_assignments` have a null `dst` and represent not moving.
    candidate_moves = (
        salted_join(graph.links, neighbours, ["dst"], spread_by=["src"], hot=graph.hubs)
        .withColumnRenamed("src", "node")
        .unionByName(sized_assignments, allowMissingColumns=True)
        .groupBy("node", "degree", "label")
        .agg(
            F.bool_or(F.col("dst").isNull()).alias("is_own"),
            F.zeroifnull(
                F.sum(F.when(F.col("dst") != F.col("node"), F.col("weight")))
            ).alias("pull"),
            F.zeroifnull(F.sum("weight")).alias("pull_with_loop"),
            F.max("size").alias("size"),
        )
    )
    degree = F.col("degree")
    size = F.col("size")
    is_own = F.col("is_own")
    volume = F.lit(graph.volume)
    score = (
        2
        * (
            F.col("pull")
            - degree * F.when(is_own, size - degree).otherwise(size) / volume
        )
        / volume
    )
    return candidate_moves.groupBy("node", "degree").agg(
        F.max(F.when(is_own, F.col("label"))).alias("label"),
        F.max(
            F.when(is_own, (F.col("pull_with_loop") - degree * size / volume) / volume)
        ).alias("modularity"),
        F.max_by("label", F.struct(score, is_own, "label")).alias("choice"),
        (F.max(score) - F.max(F.when(is_own, score))).alias("gain"),
    )


def _apply_initial_moves(graph: _Graph, best_moves: DataFrame) -> DataFrame:
    """Apply the first moves of a level, using pointer jumping because each target singleton may also be moving."""
    targets = best_moves.select("node", "degree", F.col("choice").alias("label"))
    next_targets = best_moves.select(
        F.col("node").alias("label"), F.col("choice").alias("onward")
    )
    joined = salted_join(
        targets, next_targets, ["label"], spread_by=["node"], hot=graph.crowded(targets)
    )
    # If two nodes target each other, break the cycle by assigning both the smaller ID.
    label = F.when(
        F.col("onward") == F.col("node"), F.least("node", "label")
    ).otherwise(F.col("label"))
    assignments = joined.select("node", label.alias("label"), "degree")
    return compose_label_mappings([assignments, assignments], graph.nodes)


def _apply_sampled_moves(
    grouping: _Grouping, move_fraction: float, iteration: int
) -> DataFrame:
    may_move = (
        F.xxhash64("node", F.lit(iteration)) / 2.0**64 + 0.5 < move_fraction
    ) | (F.col("node") == grouping.best_node)
    label = F.when(may_move, F.col("choice")).otherwise(F.col("label"))
    return grouping.choices.select("node", label.alias("label"), "degree")
