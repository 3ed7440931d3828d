"""Sessionize each viewer's plays and compute title-to-title transitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import highest_usage_play, total_usage
from watchstats.functions.times import minutes_interval
from watchstats.operators.windows import KeyedRows
from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN
from watchstats.scratch import materialize

# An inactivity gap longer than this ends a session; a gap of exactly this length does not.
SESSION_GAP_MINUTES = 30

PLAY_ORDER = ("local_time", ORDER_COLUMN)


def build_timelines(plays: DataFrame, *columns: Column | str) -> KeyedRows:
    """Key plays by viewer with chronological ordering, including the additional `columns`."""
    return KeyedRows.of(
        plays.select("user_id", *PLAY_ORDER, *columns), ["user_id"], order=PLAY_ORDER
    )


def continues_session(
    previous_time: Column, current_time: Column, gap_minutes: int = SESSION_GAP_MINUTES
) -> Column:
    """Return whether `current_time` is at most `gap_minutes` after `previous_time`; false if either is null."""
    return F.coalesce(
        current_time <= previous_time + minutes_interval(gap_minutes), F.lit(False)
    )


def sessionize(
    plays: DataFrame, *columns: Column | str, gap_minutes: int = SESSION_GAP_MINUTES
) -> KeyedRows:
    """Build viewer timelines with each play's `session_start`. Plays are point-in-time events, regardless of usage."""
    play_time = F.col("local_time")
    return (
        build_timelines(plays, *columns)
        .with_previous("previous_time", play_time)
        .with_latest(
            "session_start",
            F.when(
                ~continues_session(F.col("previous_time"), play_time, gap_minutes),
                play_time,
            ),
        )
    )


def aggregate_sessions(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return each session's start, end, play count, distinct titles, usage and highest-usage play's language."""

    def summarize(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "session_start").agg(
            F.max("local_time").alias("session_end"),
            F.count("*").alias("plays"),
            F.count_distinct("content_id").alias("titles"),
            total_usage().alias("mou"),
            highest_usage_play()[LANGUAGE_COLUMN].alias(LANGUAGE_COLUMN),
        )

    return (
        sessionize(plays, "content_id", "mou", LANGUAGE_COLUMN, gap_minutes=gap_minutes)
        .transform(summarize)
        .rows()
    )


def extract_title_transitions(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return one row per title change between a viewer's consecutive plays within the session gap, skipping null titles."""
    previous = F.col("previous")
    is_transition = (previous.content_id != F.col("content_id")) & continues_session(
        previous.local_time, F.col("local_time"), gap_minutes
    )
    return (
        build_timelines(plays.filter(F.col("content_id").isNotNull()), "content_id")
        .with_previous("previous", F.struct("content_id", "local_time"))
        .rows()
        .filter(is_transition)
        .select(
            "user_id",
            previous.content_id.alias("from_content_id"),
            F.col("content_id").alias("to_content_id"),
        )
    )


def aggregate_title_transitions(plays: DataFrame) -> DataFrame:
    """Return the transition count (`moves`), distinct `viewers` and transition `probability` per ordered title pair."""
    transition_counts = (
        extract_title_transitions(plays)
        .groupBy("from_content_id", "to_content_id")
        .agg(F.count("*").alias("moves"), F.count_distinct("user_id").alias("viewers"))
    )
    with_totals = (
        KeyedRows.of(materialize(transition_counts), ["from_content_id"])
        .with_aggregates(moves_out=F.sum("moves"))
        .rows()
    )
    return with_totals.withColumn(
        "probability", F.col("moves") / F.col("moves_out")
    ).drop("moves_out")
