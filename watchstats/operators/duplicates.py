"""Deduplicate events that a player sent more than once: rows that match on all 17 fields, with null-safe equality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.operators.cleaning import clean_events
from watchstats.operators.profile import (
    dominant_language_agg,
    aggregate_by_pair,
    usage_aggregates,
)
from watchstats.schema import EVENT_FIELDS, ORDER_COLUMN


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first occurrence of each event, with the number of dropped duplicates in `resent`.

    Uses an aggregation rather than a ranking window, so any number of duplicates is combined before the shuffle.
    """
    return events.groupBy(*EVENT_FIELDS).agg(
        F.min(ORDER_COLUMN).alias(ORDER_COLUMN),
        F.min_by("folder_date", ORDER_COLUMN).alias("folder_date"),
        (F.count("*") - 1).alias("resent"),
    )


def build_deduplicated_profile(events: DataFrame) -> DataFrame:
    """Build the viewing profile from deduplicated events, with the number of dropped duplicates in `resent_plays`."""
    plays = clean_events(deduplicate_events(events))
    return aggregate_by_pair(
        plays,
        dominant_language_agg(),
        *usage_aggregates(F.lit(True)),
        F.sum("resent").alias("resent_plays")
    )
