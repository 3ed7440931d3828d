"""Build the viewing profile: total usage, play count, dominant language and modal hour per viewer-title pair.

A profile is a single aggregation. The dominant language is computed in the same pass as the totals instead of being
joined back to the plays first, so plays are partially aggregated map-side and shuffled only once.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import (
    peak_hour,
    hour_counts,
    modal_hour,
    sum_hour_counts,
    highest_usage_play,
    total_usage,
)
from watchstats.operators.cleaning import matches_content_type
from watchstats.operators.language import top_play_language, with_dominant_language
from watchstats.operators.skew import null_safe_join
from watchstats.schema import (
    ANY_TYPE,
    DETAIL_COLUMNS,
    LANGUAGE_COLUMN,
    ORDER_COLUMN,
    PAIR_KEYS,
    PROFILE_COLUMNS,
    PROFILE_TYPES,
    PROFILE_VALUE_COLUMNS,
)


def aggregate_by_pair(
    plays: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by viewer, title and any additional grouping columns in `within`."""
    # These aggregates force a sort by key. A leading hash lets Spark compare one number instead of two strings.
    keys = [*within, *PAIR_KEYS]
    return (
        plays.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(*aggregates)
        .drop("_hash")
    )


def dominant_language_agg() -> Column:
    """Return the aggregate expression for a profile row's dominant language."""
    return top_play_language(highest_usage_play()).alias(LANGUAGE_COLUMN)


def usage_aggregates(play_filter: Column) -> list[Column]:
    """Return the `mou`, `streams` and `hour_segment` aggregates over the plays matching `play_filter`."""
    return [
        total_usage(F.when(play_filter, F.col("mou"))).alias("mou"),
        F.count_if(play_filter).cast("double").alias("streams"),
        modal_hour(F.when(play_filter, F.col("hour_segment"))).alias("hour_segment"),
    ]


def viewing_profile(plays: DataFrame, content_type: str = ANY_TYPE) -> DataFrame:
    """Return one row per viewer-title pair with a play of `content_type`. Null titles form one row per viewer.

    Only plays of that type are counted, but the dominant language is computed over all types: a trailer can set the
    language of a movie row. Pre-filtering the plays therefore gives a different result.
    """
    return build_filtered_profile(plays, matches_content_type(content_type))


def build_filtered_profile(
    plays: DataFrame, play_filter: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Build a profile that counts only plays matching `play_filter`, additionally grouped by the `within` columns."""
    return aggregate_by_pair(
        plays, dominant_language_agg(), *usage_aggregates(play_filter), within=within
    ).filter(F.col("streams") > 0)


def build_profiles_by_type(plays: DataFrame) -> DataFrame:
    """Build a profile for each of `PROFILE_TYPES` in a single shuffle, labelled by `content_type`."""
    type_aggregates = [
        F.struct(
            F.lit(name).alias("content_type"),
            *usage_aggregates(matches_content_type(name)),
        )
        for name in PROFILE_TYPES
    ]
    return (
        aggregate_by_pair(
            plays, dominant_language_agg(), F.array(*type_aggregates).alias("per_type")
        )
        .select(*PAIR_KEYS, LANGUAGE_COLUMN, F.inline("per_type"))
        .filter(F.col("streams") > 0)
        .select("content_type", *PROFILE_COLUMNS)
    )


def event_detail(plays: DataFrame) -> DataFrame:
    """Return every play, labelled with the dominant language of its viewer-title pair."""
    return with_dominant_language(plays.select(ORDER_COLUMN, *DETAIL_COLUMNS))


def aggregate_viewing_hours(plays: DataFrame) -> DataFrame:
    """Return the sorted list of play hours and the modal hour for each viewer-title pair.

    Only 24 counters per pair are shuffled. They are expanded into the list in the final step.
    """
    histogram = F.col("hours")
    sorted_hours = F.flatten(
        F.transform(
            histogram, lambda count, hour: F.array_repeat(hour, count.cast("int"))
        )
    )
    return aggregate_by_pair(plays, hour_counts().alias("hours")).select(
        *PAIR_KEYS,
        sorted_hours.alias("viewing_hours"),
        peak_hour(histogram).alias("hour_segment"),
    )


def build_mergeable_profile(plays: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build a profile that includes the intermediate aggregation state `merge_profiles` needs for an exact merge."""
    return _with_language_and_hour(
        aggregate_by_pair(
            plays,
            highest_usage_play().alias("top_play"),
            total_usage().alias("mou"),
            F.count("*").cast("double").alias("streams"),
            hour_counts().alias("hours"),
            F.min("folder_date").alias("first_day"),
            F.max("folder_date").alias("last_day"),
            within=within,
        )
    )


def merge_profiles(*profiles: DataFrame) -> DataFrame:
    """Merge `build_mergeable_profile` outputs, in any order, into the mergeable profile of their combined plays."""
    return _with_language_and_hour(
        aggregate_by_pair(
            reduce(DataFrame.unionByName, profiles),
            F.min("top_play").alias("top_play"),
            F.sum("mou").alias("mou"),
            F.sum("streams").alias("streams"),
            sum_hour_counts("hours").alias("hours"),
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
        )
    )


def _with_language_and_hour(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            LANGUAGE_COLUMN: top_play_language(F.col("top_play")),
            "hour_segment": peak_hour(F.col("hours")),
        }
    )


def upsert_profile(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `existing` by viewer-title pair. Matched rows are overwritten, not summed.

    `outcome` is `inserted`, `updated` or `kept`, and `previous_language` is the old language of an updated row.
    """
    before, after = F.col("before"), F.col("after")
    joined = null_safe_join(
        existing.select(*PAIR_KEYS, F.struct(*PROFILE_VALUE_COLUMNS).alias("before")),
        updates.select(*PAIR_KEYS, F.struct(*PROFILE_VALUE_COLUMNS).alias("after")),
        PAIR_KEYS,
        "full",
    )
    return joined.select(
        *PAIR_KEYS,
        *[
            F.coalesce(after, before)[name].alias(name)
            for name in PROFILE_VALUE_COLUMNS
        ],
        F.when(before.isNull(), "inserted")
        .when(after.isNull(), "kept")
        .otherwise("updated")
        .alias("outcome"),
        F.when(after.isNotNull(), before[LANGUAGE_COLUMN]).alias("previous_language"),
    )
