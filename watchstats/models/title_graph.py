"""Graph models of the catalogue, with titles as nodes and viewers' transitions between titles as edges."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.graph.communities import detect_communities, modularity_labels
from watchstats.graph.edges import symmetrize_edges
from watchstats.graph.pagerank import pagerank
from watchstats.operators.sessions import (
    extract_title_transitions,
    aggregate_title_transitions,
)
from watchstats.operators.windows import KeyedRows


def compute_title_pagerank(plays: DataFrame) -> DataFrame:
    """Compute the PageRank of every title, with edges weighted by transition probability. Scores sum to 1."""
    titles = plays.select(F.col("content_id").alias("node")).dropna().distinct()
    edges = aggregate_title_transitions(plays).select(
        "from_content_id", "to_content_id", "probability"
    )
    return pagerank(titles, edges.toDF("src", "dst", "weight")).toDF(
        "content_id", "score"
    )


def detect_title_communities(plays: DataFrame) -> DataFrame:
    """Group titles into connected communities, such that most transitions stay within a community."""
    return detect_communities(_build_transition_edges(plays)).toDF(
        "content_id", "community_id", "community_titles"
    )


def assign_title_themes(plays: DataFrame) -> DataFrame:
    """Assign each title that appears in a transition its community label as `theme`."""
    return modularity_labels(_build_transition_edges(plays)).toDF("content_id", "theme")


def _build_transition_edges(plays: DataFrame) -> DataFrame:
    return (
        extract_title_transitions(plays)
        .select("from_content_id", "to_content_id", F.lit(1))
        .toDF("src", "dst", "weight")
    )


def count_co_occurrences(
    timelines: KeyedRows, reach: int, stretch: Column
) -> DataFrame:
    """Count how often two different titles, `src` and `dst`, occur at most `reach` plays apart, in either order.

    Both plays must have the same value of `stretch`. The cost is linear in the number of plays.
    """
    lag_columns = [f"earlier_{lag}" for lag in range(1, reach + 1)]
    play = F.struct("content_id", stretch.alias("stretch"))
    for lag_column in lag_columns:
        timelines = timelines.with_previous(lag_column, play)
        play = F.col(lag_column)
    lagged_play = F.col("other")
    pairs = (
        timelines.rows()
        .withColumn("other", F.explode(F.array(*lag_columns)))
        .filter(
            (lagged_play.stretch == stretch)
            & (lagged_play.content_id != F.col("content_id"))
        )
        .select(lagged_play.content_id.alias("src"), F.col("content_id").alias("dst"))
    )
    return (
        symmetrize_edges(pairs).groupBy("src", "dst").agg(F.count("*").alias("weight"))
    )
