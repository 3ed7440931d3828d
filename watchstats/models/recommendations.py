"""Recommend unwatched titles with an item-to-item model.

Two titles are related if viewers tend to play them close together. A candidate's score is its maximum affinity to any
title the viewer has played, weighted by how often they played that title.

The result is exact, but no viewer is scored against the whole catalogue. For a viewer with n titles, each title's top
n + places neighbors already include enough unwatched titles to fill the list, so lower-ranked neighbors are pruned.
That still leaves about n * n candidate scores. A first pass over a few neighbors per title therefore computes a lower
bound on the viewer's last-ranked score, and only the candidates that meet it are shuffled and compared.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.graph.edges import join_node_attributes
from watchstats.models.title_graph import count_co_occurrences
from watchstats.operators.sessions import build_timelines
from watchstats.operators.skew import lookup_join, salted_join
from watchstats.operators.windows import KeyedRows, top_per_group
from watchstats.schema import PAIR_KEYS
from watchstats.scratch import materialize


def compute_related_titles(plays: DataFrame) -> DataFrame:
    """Build the item-to-item model: one row per title and related `candidate`, with `affinity` and a 1-based `rank`."""
    plays_with_title = plays.filter(F.col("content_id").isNotNull())
    edges = materialize(
        count_co_occurrences(
            build_timelines(plays_with_title, "content_id"),
            reach=2,
            stretch=F.lit(True),
        )
    )
    edges = join_node_attributes(
        edges, edges.groupBy("src").agg(F.sum("weight").alias("volume"))
    )
    # Asymmetric cosine similarity: penalizes popular candidates, but less than standard cosine would.
    affinity = F.col("weight") / (
        F.col("src_volume") ** 0.75 * F.col("dst_volume") ** 0.25
    )
    scored = edges.select(
        F.col("src").alias("content_id"),
        F.col("dst").alias("candidate"),
        affinity.alias("affinity"),
    )
    scored = materialize(scored.withColumn("weaker", -F.col("affinity")))
    ranked = KeyedRows.of(
        scored, ["content_id"], order=["weaker", "candidate"]
    ).with_running_total("rank", F.lit(1))
    return ranked.rows().drop("weaker")


def recommend_titles(plays: DataFrame, places: int = 10) -> DataFrame:
    """Recommend `places` unwatched titles per viewer, or fewer if the catalogue does not have enough.

    If the model yields too few candidates, the list is backfilled with the most popular titles, with negative scores.
    """
    profile = materialize(
        plays.filter(F.col("content_id").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("plays"))
    )
    viewer_counts = materialize(
        profile.groupBy("content_id").agg(F.count("*").alias("viewers"))
    )
    recommendations = materialize(
        _top_candidates(profile, compute_related_titles(plays), places)
    )
    fallbacks = _popular_fallback_titles(
        profile.select(*PAIR_KEYS), recommendations, viewer_counts, places
    )
    return _top_k_per_user(recommendations.unionByName(fallbacks), places).select(
        "user_id", "place", "content_id", "score"
    )


def _top_k_per_user(scored: DataFrame, places: int) -> DataFrame:
    return top_per_group(scored, ["user_id"], [F.desc("score"), "content_id"], places)


def _top_candidates(profile: DataFrame, model: DataFrame, places: int) -> DataFrame:
    """Return the highest-scoring unwatched titles for each viewer."""
    model = materialize(model).withColumn("tier", _rank_bucket(F.col("rank")))
    history = materialize(
        KeyedRows.of(profile, ["user_id"]).with_aggregates(titles=F.count("*")).rows()
    )

    top_neighbors = model.filter(F.col("rank") <= 2 * places + 1)
    first_pass = _top_unwatched_candidates(
        _score_candidates(
            history, top_neighbors, F.ceil(2 * places / F.col("titles")) + 1
        ),
        profile,
        places,
    )
    # More candidates can only raise the last-ranked score. Viewers with a short first-pass list get no lower bound.
    lower_bounds = first_pass.filter(F.col("place") == places).select(
        "user_id", F.col("score").alias("floor")
    )
    history_with_bounds = materialize(
        salted_join(
            history, lower_bounds, ["user_id"], "left", spread_by=["content_id"]
        )
    )
    candidates = _score_candidates(
        history_with_bounds, model, F.col("titles") + places
    ).filter(F.col("score") >= F.zeroifnull("floor"))
    return _top_unwatched_candidates(candidates, profile, places).drop("place")


def _score_candidates(
    history: DataFrame, model: DataFrame, max_rank: Column
) -> DataFrame:
    """Compute a `score` for each `candidate` among the top `max_rank` neighbors of each played title."""
    bucketed_history = history.withColumn(
        "tier", F.explode(F.sequence(F.lit(0), _rank_bucket(max_rank)))
    )
    candidates = salted_join(
        bucketed_history, model, ["content_id", "tier"], spread_by=["user_id"]
    ).filter(F.col("rank") <= max_rank)
    return candidates.withColumn("score", F.log1p("plays") * F.col("affinity"))


def _top_unwatched_candidates(
    candidates: DataFrame, profile: DataFrame, places: int
) -> DataFrame:
    """Return each viewer's top unwatched candidates, ranked by maximum score."""
    # Played titles are unioned in with a null score, which flags them as watched without a second join.
    candidate_scores = candidates.select(
        F.col("candidate").alias("content_id"), "user_id", "score"
    )
    scored = (
        candidate_scores.unionByName(
            profile.select(*PAIR_KEYS), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_watched"),
        )
    )
    return _top_k_per_user(
        scored.filter(~F.col("is_watched")).drop("is_watched"), places
    )


def _rank_bucket(rank: Column) -> Column:
    """Map ranks to buckets that double in width, so a join reads only about as many neighbors as it needs."""
    return F.length(F.bin(F.shiftright(rank, 4) + 1)) - 1


def _popular_fallback_titles(
    watched: DataFrame,
    recommendations: DataFrame,
    viewer_counts: DataFrame,
    places: int,
) -> DataFrame:
    """For viewers with too few recommendations, return the most popular titles not yet played or recommended."""
    users_with_full_list = (
        recommendations.groupBy("user_id").count().filter(F.col("count") == places)
    )
    excluded = salted_join(
        watched.unionByName(recommendations.select(*PAIR_KEYS)),
        users_with_full_list,
        ["user_id"],
        "left",
        spread_by=["content_id"],
    )
    excluded = materialize(excluded.filter(F.col("count").isNull()).drop("count"))

    popularity = viewer_counts.select(
        F.lit(0).alias("chart"),
        (-F.col("viewers")).alias("fewer_viewers"),
        "content_id",
    )
    ranked = KeyedRows.of(
        popularity, ["chart"], order=["fewer_viewers", "content_id"]
    ).with_running_total("rank", F.lit(1))
    # A viewer with n excluded titles needs the top n + places popularity ranks. Their first row generates ranks 1 to
    # places + 1 and each later row adds one more, so no single row has to hold the full sequence.
    row_number = F.col("nth")
    numbered = (
        KeyedRows.of(excluded, ["user_id"], order=["content_id"])
        .with_running_total("nth", F.lit(1))
        .rows()
    )
    ranks = numbered.select(
        "user_id",
        F.explode(
            F.sequence(
                F.when(row_number > 1, row_number + places).otherwise(1),
                row_number + places,
            )
        ),
    )
    candidates = lookup_join(
        ranks.toDF("user_id", "rank"), ranked.rows(), ["rank"], spread_by=["user_id"]
    )
    return candidates.join(excluded, list(PAIR_KEYS), "left_anti").select(
        *PAIR_KEYS, (-F.col("rank")).alias("score")
    )
