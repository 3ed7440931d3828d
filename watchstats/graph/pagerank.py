"""PageRank by power iteration, with a convergence criterion that bounds the relative error of every score."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.operators.skew import HotKeys, salted_join
from watchstats.scratch import (
    materialize,
    materialize_with_aggregates,
    release_materialized,
)

# Number of iterations chained into one query plan, so that they reuse a single shuffle of the edges.
_ITERATIONS_PER_PLAN = 6


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute the PageRank `score` of each `node` within the relative `tolerance`. Scores are positive and sum to 1.

    Each node's outgoing edge weights must sum to 1. Dangling nodes distribute their score evenly across all nodes.

    The scores are proportional to the solution of `mass = base + damping * inflow(mass)` for any constant `base`, so
    the dangling mass does not need to be aggregated in every iteration. Once no mass changes by more than `e * base`
    in an iteration, each is within a factor of `1 +- e` of that solution.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    source_nodes = edges.select(
        F.col("src").alias("node"), F.lit(True).alias("sends")
    ).distinct()
    nodes, counts = materialize_with_aggregates(
        nodes.join(source_nodes, "node", "left"),
        nodes=F.count("*"),
        senders=F.count("sends"),
    )
    if not counts.nodes:
        return nodes.select("node", F.lit(0.0).alias("score"))
    hot_nodes = HotKeys.find(edges, ["src"], at_most=counts.nodes)

    def iterate(ranks: DataFrame, base: float) -> DataFrame:
        source_ranks = ranks.select(F.col("node").alias("src"), "mass")
        edges_with_rank = salted_join(
            edges, source_ranks, ["src"], spread_by=["dst"], hot=hot_nodes
        )
        contributions = edges_with_rank.select(
            F.col("dst").alias("node"),
            (damping * F.col("mass") * F.col("weight")).alias("mass"),
        )
        return (
            contributions.union(nodes.select("node", F.lit(base)))
            .groupBy("node")
            .agg(F.sum("mass").alias("mass"))
        )

    ranks = nodes.select("node", F.lit(1.0).alias("mass"))
    total_mass = counts.nodes
    non_dangling_mass = counts.senders
    while True:
        # Choose the base that keeps the total mass constant, which speeds up convergence.
        base = (total_mass - damping * non_dangling_mass) / counts.nodes
        starting_ranks = ranks
        for _ in range(_ITERATIONS_PER_PLAN):
            previous_ranks, ranks = ranks, iterate(ranks, base)
        ranks, (total_mass, non_dangling_mass, max_delta) = materialize_with_aggregates(
            ranks.join(
                previous_ranks.select("node", F.col("mass").alias("before")), "node"
            ).join(nodes, "node"),
            total=F.sum("mass"),
            on_senders=F.zeroifnull(F.sum(F.when(F.col("sends"), F.col("mass")))),
            moved=F.max(F.abs(F.col("mass") - F.col("before"))),
        )
        release_materialized(starting_ranks)
        if max_delta <= base * tolerance / 2:
            return ranks.select("node", (F.col("mass") / total_mass).alias("score"))
