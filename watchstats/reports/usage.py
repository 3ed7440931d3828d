"""Usage reports by time, device and entry point."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.functions.aggregates import (
    audience_metrics,
    highest_usage_play,
    total_usage,
)
from watchstats.functions.numbers import parse_position
from watchstats.functions.times import minutes_interval
from watchstats.operators.language import top_play_language
from watchstats.operators.profile import aggregate_by_pair
from watchstats.operators.sessions import build_timelines
from watchstats.operators.windows import share_of_group_total
from watchstats.schema import LANGUAGE_COLUMN, PAIR_KEYS

ORIGIN_COLUMNS = ("originmedium", "originsource", "originname")


def audience_by_weekday_hour(plays: DataFrame) -> DataFrame:
    """Aggregate audience metrics by content type, local weekday (1 = Monday) and local hour."""
    return (
        plays.groupBy(
            "content_type",
            (F.weekday("local_time") + 1).alias("local_weekday"),
            "hour_segment",
        )
        .agg(*audience_metrics())
        .withColumn("type_share", share_of_group_total(["content_type"], "plays"))
    )


def usage_cube(plays: DataFrame) -> DataFrame:
    """Build a cube of plays, exact distinct viewers and usage over content type, dominant language and device.

    `rolled_up` is the grouping ID, which distinguishes a rolled-up dimension from a null value. Its bit values are 4 for
    content type, 2 for language and 1 for device.
    """
    dimensions = ["content_type", LANGUAGE_COLUMN, "device"]
    measures = [F.sum("plays").alias("plays"), F.sum("mou").alias("mou")]
    pair_stats = aggregate_by_pair(
        plays,
        F.count("*").alias("plays"),
        total_usage().alias("mou"),
        highest_usage_play().alias("top_play"),
        within=["content_type", "device"],
    )
    # Pre-aggregation limits the window input to one row per pair, content type and device, and the cube input to one
    # row per viewer and combination of dimension values.
    return (
        pair_stats.withColumn(
            LANGUAGE_COLUMN,
            top_play_language(F.min("top_play").over(Window.partitionBy(*PAIR_KEYS))),
        )
        .groupBy("user_id", *dimensions)
        .agg(*measures)
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.count_distinct("user_id").alias("viewers"),
            *measures
        )
        .select("rolled_up", *dimensions, "plays", "viewers", "mou")
    )


def carousel_usage(plays: DataFrame) -> DataFrame:
    """Aggregate audience metrics by the tab, carousel and slot where each play started."""
    return (
        plays.filter(F.col("carouselid").isNotNull())
        .groupBy(
            "tabname",
            "carouselid",
            parse_position(F.col("contentposition")).alias("slot"),
        )
        .agg(
            *audience_metrics(),
            F.avg(parse_position(F.col("carouselposition"))).alias("mean_row")
        )
        .withColumn(
            "carousel_share", share_of_group_total(["tabname", "carouselid"], "plays")
        )
    )


def deeplink_attribution(plays: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Attribute each play to the viewer's most recent deep link within `lookback_hours` (last-touch attribution).

    Unattributed plays are grouped into a single row whose origin columns are all null.
    """
    opened_by = F.col("opened_by")
    last_link = F.col("link")
    direct_link = F.when(
        F.col("originmedium").isNotNull(), F.struct("local_time", *ORIGIN_COLUMNS)
    ).alias("opened_by")
    is_attributed = F.col("local_time") <= last_link.local_time + minutes_interval(
        60 * lookback_hours
    )
    return (
        build_timelines(plays, "mou", direct_link)
        .with_latest("link", opened_by)
        .rows()
        .groupBy(
            *[
                F.when(is_attributed, last_link[name]).alias(name)
                for name in ORIGIN_COLUMNS
            ]
        )
        .agg(F.count(opened_by).alias("link_plays"), *audience_metrics())
    )
