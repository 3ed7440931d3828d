"""Data quality reports on event completeness, timeliness and consistency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import (
    has_language,
    most_frequent_value,
    total_usage,
)
from watchstats.functions.properties import with_property_keys
from watchstats.functions.times import LOCAL_OFFSET_MINUTES, arrival_lag_days
from watchstats.operators.cleaning import clean_events
from watchstats.operators.duplicates import deduplicate_events
from watchstats.operators.periods import (
    join_requested_days,
    request_validation_error,
    filter_valid_requests,
)
from watchstats.operators.windows import share_of_group_total
from watchstats.schema import PROPERTIES_COLUMN, EVENT_FIELDS, PAIR_KEYS
from watchstats.scratch import materialize


def check_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Validate each run request, returning its `status` and the number of days and raw events it would read."""
    daily_counts = materialize(events.groupBy("folder_date").count())
    request_counts = (
        join_requested_days(filter_valid_requests(requests), daily_counts)
        .groupBy("request_id")
        .agg(
            F.count("*").cast("int").alias("days_found"),
            F.sum("count").alias("raw_rows"),
        )
    )
    validation_error = request_validation_error()
    metrics = {
        "days_asked": F.greatest(F.datediff("end_date", "start_date") + 1, F.lit(0)),
        "days_found": F.zeroifnull("days_found"),
        "raw_rows": F.zeroifnull("raw_rows"),
    }
    return requests.join(request_counts, "request_id", "left").select(
        "request_id",
        validation_error.when(F.col("raw_rows").isNull(), "empty")
        .otherwise("ok")
        .alias("status"),
        *[
            F.when(validation_error.isNull(), metric).alias(name)
            for name, metric in metrics.items()
        ],
    )


def daily_reconciliation(events: DataFrame) -> DataFrame:
    """Reconcile daily raw event counts against plays, dropped rows and duplicates, and count plays with missing fields."""
    raw_counts = events.groupBy("folder_date").agg(F.count("*").alias("raw_rows"))
    deduplicated_counts = (
        deduplicate_events(events)
        .groupBy("folder_date")
        .agg(F.count("*").alias("originals"))
    )
    play_metrics = {
        "without_usage": F.count_if(F.col("mou").isNull()),
        "without_title": F.count_if(F.col("content_id").isNull()),
        "without_language": F.count_if(~has_language()),
        "mou": total_usage(),
    }
    play_stats = (
        clean_events(events)
        .groupBy("folder_date")
        .agg(
            F.count("*").alias("plays"),
            *[metric.alias(name) for name, metric in play_metrics.items()],
        )
    )
    daily_stats = raw_counts.join(deduplicated_counts, "folder_date", "left").join(
        play_stats, "folder_date", "left"
    )
    return daily_stats.select(
        "folder_date",
        "raw_rows",
        F.zeroifnull("plays").alias("plays"),
        (F.col("raw_rows") - F.zeroifnull("plays")).alias("dropped_rows"),
        (F.col("raw_rows") - F.zeroifnull("originals")).alias("resent_rows"),
        *[F.zeroifnull(name).alias(name) for name in play_metrics],
    )


def arrival_lags(
    plays: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> DataFrame:
    """Return the distribution of arrival lag in days per folder date, for sizing the lookback window for late data."""
    lag = arrival_lag_days(F.col("folder_date"), F.col("local_time"), offset_minutes)
    return (
        plays.groupBy("folder_date", lag.alias("lag_days"))
        .agg(F.count("*").alias("plays"), F.count_distinct("user_id").alias("viewers"))
        .withColumn("day_share", share_of_group_total(["folder_date"], "plays"))
    )


def field_statistics(events: DataFrame) -> DataFrame:
    """Return the null count, distinct count, maximum length and most frequent value for each of the 17 raw fields."""
    field_names = F.lit(list(EVENT_FIELDS))
    value, row_count = F.col("text"), F.col("count")
    field_values = events.select(
        F.posexplode(F.array(*EVENT_FIELDS)).alias("field", "text")
    )
    value_counts = field_values.groupBy("field", "text").count()
    # Add a placeholder row per field so that every field is reported even when the input is empty.
    placeholders = events.sparkSession.range(len(EVENT_FIELDS)).select(
        F.col("id").cast("int").alias("field")
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("field")
        .agg(
            field_names[F.col("field")].alias("field_name"),
            F.zeroifnull(F.sum(F.when(value.isNull(), row_count))).alias("null_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent_value(value, row_count).alias("top_value"),
            F.zeroifnull(F.max(F.when(value.isNotNull(), row_count))).alias("top_rows"),
        )
        .drop("field")
    )


def property_key_census(events: DataFrame) -> DataFrame:
    """Return occurrence, blank and viewer counts and the date range for each top-level key in well-formed property bags."""
    return (
        with_property_keys(
            events.select("userid", "folder_date", PROPERTIES_COLUMN), "keys"
        )
        .select("userid", "folder_date", F.inline_outer("keys"))
        .filter(F.col("key").isNotNull())
        .groupBy(F.col("key").alias("property_key"))
        .agg(
            F.count("*").alias("bags"),
            F.count_if("blank").alias("blank_bags"),
            F.count_distinct("userid").alias("viewers"),
            F.min("folder_date").alias("first_day"),
            F.max("folder_date").alias("last_day"),
        )
    )


def content_type_conflicts(plays: DataFrame) -> DataFrame:
    """Find titles logged under more than one content type, which therefore appear in multiple per-type profiles."""
    title_plays = plays.filter(F.col("content_id").isNotNull())
    content_type = F.col("content_type")
    count = F.col("count")
    conflicts = (
        title_plays.groupBy("content_id", "content_type")
        .count()
        .groupBy("content_id")
        .agg(
            F.sort_array(F.collect_list(content_type)).alias("content_types"),
            most_frequent_value(content_type, count).alias("main_type"),
            F.sum(count).alias("plays"),
            (F.sum(count) - F.max(count)).alias("stray_plays"),
        )
        .filter(F.col("stray_plays") > 0)
    )
    mixed_viewer_counts = (
        title_plays.select(*PAIR_KEYS, "content_type")
        .distinct()
        .groupBy(*PAIR_KEYS)
        .count()
        .groupBy("content_id")
        .agg(F.count_if(count > 1).alias("mixed_viewers"))
    )
    return conflicts.join(mixed_viewer_counts, "content_id")
