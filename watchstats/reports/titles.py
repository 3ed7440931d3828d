"""Title-level summaries and top-N rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.functions.aggregates import peak_hour, has_language, sum_hour_counts
from watchstats.functions.times import week_start
from watchstats.operators.profile import build_mergeable_profile
from watchstats.operators.windows import exact_median, top_per_group
from watchstats.reports.languages import most_common_language
from watchstats.schema import LANGUAGE_COLUMN
from watchstats.scratch import materialize, materialize_with_aggregates

CHART_SIZE = 10


def title_summary(plays: DataFrame) -> DataFrame:
    """Summarize each title's audience, repeat viewers, median usage per viewer, most common language and peak hour."""
    title_plays = plays.filter(F.col("content_id").isNotNull())
    pairs = materialize(
        build_mergeable_profile(title_plays).select(
            "content_id", LANGUAGE_COLUMN, "mou", "streams", "hours"
        )
    )
    totals = pairs.groupBy("content_id").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("streams") > 1).alias("repeat_viewers"),
        F.sum("streams").cast("long").alias("plays"),
        F.sum("mou").alias("mou"),
        sum_hour_counts("hours").alias("hours"),
    )
    return (
        totals.join(
            exact_median(pairs, ["content_id"], "mou", "median_viewer_mou"),
            "content_id",
        )
        .join(
            most_common_language(pairs, "content_id", "top_language"),
            "content_id",
            "left",
        )
        .withColumn("hour_segment", peak_hour(F.col("hours")))
        .drop("hours")
    )


def language_charts(profiles_by_type: DataFrame, top_n: int = CHART_SIZE) -> DataFrame:
    """Return the `top_n` titles by viewer count for each content type and known dominant language."""
    group_keys = ["content_type", LANGUAGE_COLUMN]
    title_stats = (
        profiles_by_type.filter(has_language())
        .groupBy(*group_keys, "content_id")
        .agg(
            F.count("*").alias("viewers"),
            F.sum("streams").cast("long").alias("plays"),
            F.sum("mou").alias("mou"),
        )
    )
    ranked = top_per_group(
        title_stats,
        group_keys,
        [F.desc("viewers"), F.desc("plays"), "content_id"],
        top_n,
    )
    return ranked.select(*group_keys, "place", "content_id", "viewers", "plays", "mou")


def trending_titles(plays: DataFrame, top_n: int = CHART_SIZE) -> DataFrame:
    """Return the `top_n` titles by week-over-week viewer gain for each calendar week except the first."""
    weekly_viewers, global_stats = materialize_with_aggregates(
        plays.filter(F.col("content_id").isNotNull())
        .groupBy(week_start(F.col("folder_date")).alias("week_start"), "content_id")
        .agg(F.count_distinct("user_id").alias("viewers")),
        first_week=F.min(F.unix_date("week_start")),
    )
    week = F.unix_date("week_start")
    previous_week_window = (
        Window.partitionBy("content_id").orderBy(week).rangeBetween(-7, -7)
    )
    growing_titles = (
        weekly_viewers.withColumn(
            "previous_viewers",
            F.zeroifnull(F.sum("viewers").over(previous_week_window)),
        )
        .withColumn("gain", F.col("viewers") - F.col("previous_viewers"))
        .filter((F.col("gain") > 0) & (week > F.lit(global_stats.first_week)))
    )
    ranked = top_per_group(
        growing_titles, ["week_start"], [F.desc("gain"), "content_id"], top_n
    )
    return ranked.select(
        "week_start", "place", "content_id", "viewers", "previous_viewers", "gain"
    )
