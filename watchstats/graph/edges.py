"""Edge and label transformations shared by the graph algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.operators.skew import HotKeys, prepare_lookup, salted_join


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, preserving its other columns."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(
        F.inline(directions),
        *[name for name in edges.columns if name not in ("src", "dst")],
    )


def join_node_attributes(
    edges: DataFrame, nodes: DataFrame, hot_nodes: HotKeys | None = None
) -> DataFrame:
    """Join `nodes` to both endpoints, using its first column as the join key. Each other `x` becomes `src_x` and `dst_x`.

    If `hot_nodes` is omitted, the size of `nodes` is checked first and it is broadcast if small enough.
    """
    if hot_nodes is None:
        nodes, hot_nodes = prepare_lookup(nodes)
    for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
        lookup = nodes.toDF(
            endpoint, *[f"{endpoint}_{name}" for name in nodes.columns[1:]]
        )
        edges = salted_join(
            edges, lookup, [endpoint], spread_by=[other_endpoint], hot=hot_nodes
        )
    return edges


def relabel_edges(edges: DataFrame, labels: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Replace both endpoints of each edge with the `label` of the corresponding `node`."""
    labelled_edges = join_node_attributes(
        edges, labels.select("node", "label"), hot_nodes
    )
    return labelled_edges.drop("src", "dst").withColumnsRenamed(
        {"src_label": "src", "dst_label": "dst"}
    )


def compose_label_mappings(
    mappings: Sequence[DataFrame], nodes_at_most: int
) -> DataFrame:
    """Compose `node`-to-`label` mappings from first to last. A label with no match in the next mapping is final."""
    composed = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        next_labels = composed.select(
            F.col("node").alias("label"), F.col("label").alias("onward")
        )
        hot_labels = HotKeys.find(mapping, ["label"], at_most=nodes_at_most)
        joined = salted_join(
            mapping, next_labels, ["label"], "left", spread_by=["node"], hot=hot_labels
        )
        composed = joined.withColumn("label", F.coalesce("onward", "label")).drop(
            "onward"
        )
    return composed
