"""Viewer reports: per-viewer summaries, heavy accounts, linked accounts, active viewers and retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.functions.aggregates import (
    has_language,
    modal_hour,
    most_frequent_value,
    total_usage,
)
from watchstats.functions.times import minutes_interval, week_start
from watchstats.graph.components import connected_components
from watchstats.operators.profile import dominant_language_agg, aggregate_by_pair
from watchstats.operators.skew import HotKeys, lookup_join
from watchstats.operators.windows import KeyedRows
from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN
from watchstats.scratch import materialize

ACTIVITY_WINDOW_DAYS = (1, 7, 28)


def viewer_summary(plays: DataFrame) -> DataFrame:
    """Return one row per viewer with play count, usage, distinct titles, top language, modal hour and active period."""
    activity = plays.groupBy("user_id").agg(
        F.count("*").alias("plays"),
        total_usage().alias("mou"),
        modal_hour().alias("hour_segment"),
        F.min("folder_date").alias("first_day"),
        F.max("folder_date").alias("last_day"),
        # The set is bounded by the number of calendar days and avoids the extra shuffle of a distinct count.
        F.size(F.collect_set("folder_date")).alias("active_days"),
    )
    title_stats = (
        aggregate_by_pair(plays, dominant_language_agg())
        .groupBy(
            "user_id", F.when(has_language(), F.col(LANGUAGE_COLUMN)).alias("language")
        )
        .agg(F.count("content_id").alias("count"))
        .groupBy("user_id")
        .agg(
            F.sum("count").alias("titles"),
            most_frequent_value(F.col("language"), F.col("count")).alias(
                "top_language"
            ),
        )
    )
    return activity.join(title_stats, "user_id").select(
        "user_id",
        "plays",
        "mou",
        "titles",
        "top_language",
        "hour_segment",
        "first_day",
        "last_day",
        "active_days",
    )


def heavy_accounts(plays: DataFrame, median_multiplier: float = 5) -> DataFrame:
    """Return accounts above `median_multiplier` times the median play count, with sharing and automation indicators."""
    play_counts = materialize(plays.groupBy("user_id").agg(F.count("*").alias("plays")))
    # `median` keeps one counter per distinct value, and N plays yield fewer than sqrt(2N) distinct play counts.
    median, total_plays = play_counts.agg(F.median("plays"), F.sum("plays")).first()
    heavy_accounts = play_counts.filter(
        F.col("plays") > median_multiplier * (median or 0)
    )
    heavy_account_plays = materialize(
        lookup_join(
            plays.select(
                "user_id", ORDER_COLUMN, "content_id", "trackingid", "local_time"
            ),
            heavy_accounts.select("user_id"),
            ["user_id"],
            spread_by=[ORDER_COLUMN],
        )
    )
    distinct_counts = heavy_account_plays.groupBy("user_id").agg(
        F.count_distinct("content_id").alias("titles"),
        F.count_distinct("trackingid").alias("installations"),
    )
    return (
        heavy_accounts.withColumn("play_share", F.col("plays") / total_plays)
        .join(distinct_counts, "user_id")
        .join(_peak_rolling_hour_plays(heavy_account_plays), "user_id")
    )


def _peak_rolling_hour_plays(plays: DataFrame) -> DataFrame:
    """Return each viewer's maximum play count in any rolling 60-minute window.

    Uses a sweep line: each play emits +1 at its timestamp and -1 an hour later, and the peak is the highest running sum.
    """
    time = F.col("local_time")
    deltas = [
        F.struct(ts.alias("at"), F.lit(delta).alias("step"))
        for ts, delta in ((time, 1), (time + minutes_interval(60), -1))
    ]
    delta_events = plays.select("user_id", F.inline(F.array(*deltas)))
    net_deltas = delta_events.groupBy("user_id", "at").agg(F.sum("step").alias("net"))
    return (
        KeyedRows.of(
            net_deltas, ["user_id"], order=["at"], hot=HotKeys.find(plays, ["user_id"])
        )
        .with_running_total("reading", F.col("net"))
        .transform(
            lambda df: df.groupBy("user_id").agg(
                F.max("reading").alias("busiest_hour_plays")
            )
        )
        .rows()
    )


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group accounts that are transitively connected by shared app installations. Expects raw events."""
    account_installations = materialize(
        events.filter(F.col("userid").isNotNull())
        .select(F.col("userid").alias("node"), "trackingid")
        .distinct()
    )
    # Linking each account to the lowest account ID on its installation connects them all with one edge per account.
    edges = (
        KeyedRows.of(
            account_installations.filter(F.col("trackingid").isNotNull()),
            ["trackingid"],
        )
        .with_aggregates(dst=F.min("node"))
        .rows()
        .select(F.col("node").alias("src"), "dst")
    )
    components = connected_components(
        account_installations.select("node").distinct(), edges
    )
    return components.toDF("user_id", "group_id", "group_accounts")


def active_viewers(
    plays: DataFrame, window_days: tuple[int, ...] = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Return exact rolling distinct viewer counts and new viewer counts for each folder date with plays.

    Each viewer is counted once per window, through their latest active day. An active day therefore represents the
    viewer until their next one, so the counts only need the number of viewers per date and gap to the next active day.
    """
    max_window_days = max(window_days)
    user_window = Window.partitionBy("user_id").orderBy("folder_date")
    gap_days = F.least(
        F.datediff(F.lead("folder_date").over(user_window), "folder_date"),
        F.lit(max_window_days),
    )
    gap_counts = (
        plays.select("user_id", "folder_date")
        .distinct()
        .select(
            "folder_date",
            gap_days.alias("pause"),
            (F.row_number().over(user_window) == 1).alias("is_first"),
        )
        .groupBy("folder_date", "pause")
        .agg(
            F.count("*").alias("viewers"), F.count_if("is_first").alias("first_timers")
        )
    )
    age = F.col("age")
    return (
        gap_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1))
        )
        .groupBy(F.date_add("folder_date", age).alias("folder_date"))
        .agg(
            *[
                F.sum(F.when(age < days, F.col("viewers"))).alias(f"viewers_{days}d")
                for days in window_days
            ],
            F.sum(F.when(age == 0, F.col("first_timers"))).alias("new_viewers"),
        )
        .filter(F.col("new_viewers").isNotNull())
    )


def retention_cohorts(plays: DataFrame) -> DataFrame:
    """Return weekly retention, with viewers assigned to cohorts by the week of their first play."""
    cohort_activity = materialize(
        plays.select("user_id", week_start(F.col("folder_date")).alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy("cohort_week", "week")
        .count()
    )
    last_week = F.lit(cohort_activity.agg(F.max("week")).first()[0]).cast("date")
    week_spine = cohort_activity.filter(F.col("week") == F.col("cohort_week")).select(
        "cohort_week",
        F.explode(
            F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int"))
        ).alias("weeks_later"),
        F.col("count").alias("cohort_viewers"),
    )
    return (
        week_spine.withColumn(
            "week", F.date_add("cohort_week", 7 * F.col("weeks_later"))
        )
        .join(cohort_activity, ["cohort_week", "week"], "left")
        .select(
            "cohort_week",
            "weeks_later",
            "cohort_viewers",
            F.zeroifnull("count").alias("active_viewers"),
        )
        .withColumn("retention", F.col("active_viewers") / F.col("cohort_viewers"))
    )
