"""Queries for the full cleaning pipeline, its individual steps, and invalid events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.functions import times
from watchstats.functions.numbers import parse_usage
from watchstats.functions.properties import with_property
from watchstats.jobs.quarantine import quarantine_events
from watchstats.operators import cleaning
from watchstats.plans.defaults import load_plays
from watchstats.schema import (
    DETAIL_COLUMNS,
    LANGUAGE_COLUMN,
    ORDER_COLUMN,
    PLAY_COLUMNS,
)
from watchstats.scratch import scratch_path
from watchstats.sources.datasets import playback_events


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw events into typed plays, dropping incomplete events."""
    return load_plays(spark, data_dir).select(*PLAY_COLUMNS)


def rename_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw viewer and usage columns to match the profile schema."""
    return cleaning.rename_fields(playback_events(spark, data_dir))


def add_stream_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the `streams` column, which counts each event as one play."""
    return cleaning.parse_events(playback_events(spark, data_dir)).select(
        ORDER_COLUMN, "user_id", "content_id", "streams"
    )


def cast_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw usage and its parsed numeric value."""
    return playback_events(spark, data_dir).select(
        ORDER_COLUMN, "value", parse_usage(F.col("value")).alias("mou")
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's raw timestamp and its parsed UTC value."""
    return playback_events(spark, data_dir).select(
        ORDER_COLUMN, "ts", times.parse_event_time(F.col("ts")).alias("utc_time")
    )


def shift_to_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each event's timestamp to the audience's local time."""
    return cleaning.parse_events(playback_events(spark, data_dir)).select(
        ORDER_COLUMN, "local_time"
    )


def hour_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's local hour."""
    return cleaning.parse_events(playback_events(spark, data_dir)).select(
        ORDER_COLUMN, "hour_segment"
    )


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the viewer, content type and local hour of events that have all three."""
    return load_plays(spark, data_dir).select(
        ORDER_COLUMN, "user_id", "content_type", "hour_segment"
    )


def filter_content_type(
    spark: SparkSession, data_dir: str, *, content_type: str = "movie"
) -> DataFrame:
    """Filter plays by content type."""
    return clean_events(spark, data_dir).filter(
        cleaning.matches_content_type(content_type)
    )


def project_event_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project plays to the six event detail columns, keeping each play's original language."""
    return load_plays(spark, data_dir).select(*DETAIL_COLUMNS)


def extract_audio_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's audio language, parsing its property bag as a Python literal."""
    return with_property(playback_events(spark, data_dir), LANGUAGE_COLUMN).select(
        ORDER_COLUMN, LANGUAGE_COLUMN
    )


def extract_audio_language_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each event's audio language, parsing its property bag as JSON."""
    return with_property(
        playback_events(spark, data_dir), LANGUAGE_COLUMN, dialect="json"
    ).select(ORDER_COLUMN, LANGUAGE_COLUMN)


def quarantine_incomplete_events(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write plays and rejected events to separate tables, and return the rejected events with their reasons."""
    _, quarantine = quarantine_events(
        playback_events(spark, data_dir), output or scratch_path(spark, "cleaning")
    )
    return quarantine.read().select(
        ORDER_COLUMN, "folder_date", "userid", "content_type", "ts", "reasons"
    )


def strict_validation_errors(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Return all unparseable numbers, timestamps and property bags. With `strict`, raise on the first one instead."""
    events = playback_events(spark, data_dir)
    if strict:
        cleaning.validate_parseable(events)
    return cleaning.find_unparseable_fields(events).select(
        ORDER_COLUMN, "field_name", "folder_date", "raw_text"
    )
