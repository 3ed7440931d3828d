"""Connected components by iterative graph contraction.

Based on Boegeholz, Brand and Todor, "In-database connected component analysis" (2020): each node is merged into the
lowest-ranked node in its neighbourhood. With a new random ranking, this removes a constant fraction of the nodes, so
even a long path takes a logarithmic number of iterations, and the graph never grows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.graph.edges import (
    symmetrize_edges,
    compose_label_mappings,
    relabel_edges,
)
from watchstats.operators.skew import HotKeys
from watchstats.operators.windows import KeyedRows
from watchstats.scratch import materialize, materialize_with_aggregates


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's `component` (its smallest node ID) and the component's `size`. `nodes` must be distinct."""
    label_mappings, edge_counts = [], []
    while True:
        symmetric_edges, stats = materialize_with_aggregates(
            symmetrize_edges(edges.filter("src != dst")).distinct(), links=F.count("*")
        )
        edge_counts.append(stats.links)
        if not stats.links:
            break
        representatives = _pick_representatives(
            symmetric_edges, step=len(label_mappings)
        )
        # Pointer jumping to the representative's own representative stays within the component and saves iterations.
        label_mappings.append(
            materialize(
                compose_label_mappings([representatives, representatives], stats.links)
            )
        )
        edges = relabel_edges(
            symmetric_edges.filter("src < dst"),
            label_mappings[-1],
            HotKeys.find(symmetric_edges, ["src"], at_most=stats.links),
        )

    labelled_nodes = nodes.withColumn("label", F.col("node"))
    if label_mappings:
        roots = compose_label_mappings(label_mappings, nodes_at_most=edge_counts[0])
        labelled_nodes = materialize(
            nodes.join(roots, "node", "left").withColumn(
                "label", F.coalesce("label", "node")
            )
        )
    groups = KeyedRows.of(
        labelled_nodes,
        ["label"],
        hot=HotKeys.find(labelled_nodes, ["label"], at_most=edge_counts[0]),
    )
    return (
        groups.with_aggregates(component=F.min("node"), size=F.count("*"))
        .rows()
        .select("node", "component", "size")
    )


def _pick_representatives(edges: DataFrame, step: int) -> DataFrame:
    # Even steps rank by node ID instead of by hash, which contracts a star centred on its smallest node in one step.
    def rank(endpoint: str) -> Column:
        node_hash = F.xxhash64(endpoint, F.lit(step)) if step % 2 else F.lit(0)
        return F.struct(node_hash.alias("shuffled"), F.col(endpoint).alias("node"))

    min_rank = F.min(F.least(rank("src"), rank("dst")))
    return edges.groupBy(F.col("src").alias("node")).agg(
        min_rank["node"].alias("label")
    )
