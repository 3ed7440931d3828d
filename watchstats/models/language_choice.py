"""Predict the audio language of a play, so that the player can preselect it.

The prediction is a weighted vote over the historical language shares from three sources: the viewer's plays of the same
title, all of the viewer's plays, and all plays of the title. Sources with few plays are down-weighted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import most_frequent_value, round_for_ranking
from watchstats.operators.cleaning import filter_known_language
from watchstats.operators.skew import HotKeys, salted_join
from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN, PAIR_KEYS
from watchstats.scratch import materialize


class _VoteSource(NamedTuple):
    keys: tuple[str, ...]
    weight: float
    plays_for_half_weight: int


_VOTE_SOURCES = (
    _VoteSource(PAIR_KEYS, 1.0, 2),
    _VoteSource(("user_id",), 1.0, 2),
    _VoteSource(("content_id",), 0.5, 5),
)

# Smaller than the default, because the join attaches a vote for each of the source's languages to every pair.
_PAIRS_PER_SLICE = 5000


def predict_languages(history: DataFrame, upcoming: DataFrame) -> DataFrame:
    """Return a `predicted_language` for each upcoming play, based only on its viewer and title.

    If both are unseen, fall back to the most frequent language, which is null only if `history` has no known language.
    """
    counts = materialize(
        filter_known_language(history).groupBy(*PAIR_KEYS, LANGUAGE_COLUMN).count()
    )
    global_counts = counts.groupBy(LANGUAGE_COLUMN).agg(F.sum("count").alias("count"))
    (fallback_language,) = global_counts.agg(
        most_frequent_value(F.col(LANGUAGE_COLUMN), F.col("count"))
    ).first()

    pairs_df = materialize(upcoming.select(*PAIR_KEYS).distinct())
    # Keep one row per pair throughout. Titles have the largest vote maps, so join them last to avoid reshuffling those.
    scores_df = pairs_df.withColumn("tally", F.create_map().cast("map<string,double>"))
    for source in _VOTE_SOURCES:
        hot_keys = HotKeys.find(pairs_df, source.keys, rows_per_slice=_PAIRS_PER_SLICE)
        joined_df = salted_join(
            scores_df,
            _compute_votes(counts, source),
            source.keys,
            "left",
            spread_by=PAIR_KEYS,
            hot=hot_keys,
        )
        scores_df = joined_df.select(
            *PAIR_KEYS, _merge_votes(F.col("tally"), F.col("votes")).alias("tally")
        )
    # A struct join key makes the join null-safe, so plays with a null title also match their prediction.
    join_key = F.struct(*PAIR_KEYS).alias("pair")
    top_languages_df = scores_df.select(
        join_key, _top_voted_language(F.col("tally")).alias("choice")
    )
    predictions_df = salted_join(
        upcoming.select(ORDER_COLUMN, join_key),
        top_languages_df,
        ["pair"],
        "left",
        spread_by=[ORDER_COLUMN],
    )
    prediction = F.coalesce("choice", F.lit(fallback_language)).alias(
        "predicted_language"
    )
    return predictions_df.select(
        ORDER_COLUMN, "pair.user_id", "pair.content_id", prediction
    )


def _compute_votes(counts: DataFrame, source: _VoteSource) -> DataFrame:
    """Return one row per key of `source`, with a map from each observed language to its weighted vote."""
    language_counts = counts.groupBy(*source.keys, LANGUAGE_COLUMN).agg(
        F.sum("count").alias("count")
    )
    aggregated_df = (
        (counts if source.keys == PAIR_KEYS else language_counts)
        .groupBy(*source.keys)
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct(LANGUAGE_COLUMN, "count"))
            ).alias("plays"),
            (F.sum("count") + source.plays_for_half_weight).alias("evidence"),
        )
    )
    votes = F.transform_values(
        "plays", lambda _, count: source.weight * count / F.col("evidence")
    )
    return aggregated_df.select(*source.keys, votes.alias("votes"))


def _merge_votes(scores: Column, votes: Column) -> Column:
    """Sum two vote maps by language. `votes` is null when the source has no match for the key."""
    zero = F.lit(0.0)
    return F.coalesce(
        F.map_zip_with(
            scores, votes, lambda _, a, b: F.coalesce(a, zero) + F.coalesce(b, zero)
        ),
        scores,
    )


def _top_voted_language(scores: Column) -> Column:
    """Return the highest-scoring language, breaking ties in ascending order, or null if there are no votes."""
    candidates = F.transform(
        F.map_entries(scores),
        lambda entry: F.struct(
            -round_for_ranking(entry.value), entry.key.alias(LANGUAGE_COLUMN)
        ),
    )
    return F.array_min(candidates)[LANGUAGE_COLUMN]
