"""Query plans that build, publish and refresh viewing profiles and labelled plays."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.jobs import incremental, publishing
from watchstats.operators import profile
from watchstats.operators.cleaning import clean_events
from watchstats.operators.duplicates import build_deduplicated_profile
from watchstats.plans.defaults import NEW_PERIOD_START, load_plays
from watchstats.schema import PAIR_KEYS
from watchstats.scratch import scratch_path
from watchstats.sources.datasets import playback_events, run_requests
from watchstats.sources.tables import Table


def viewing_profile(
    spark: SparkSession, data_dir: str, *, content_type: str = "all"
) -> DataFrame:
    """Return total usage, play count, dominant language and most frequent local hour per viewer and title."""
    return profile.viewing_profile(load_plays(spark, data_dir), content_type)


def event_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each play with the viewer's dominant language for that title."""
    return profile.event_detail(load_plays(spark, data_dir))


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total usage and play count per viewer, title and dominant language."""
    return viewing_profile(spark, data_dir).drop("hour_segment")


def modal_viewing_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent local viewing hour per viewer and title."""
    return viewing_profile(spark, data_dir).select(*PAIR_KEYS, "hour_segment")


def collect_viewing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the local hours of all plays per viewer and title, along with the most frequent hour."""
    return profile.aggregate_viewing_hours(load_plays(spark, data_dir))


def viewing_profile_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the viewing profile from deduplicated events, with the number of duplicates dropped per row."""
    return build_deduplicated_profile(playback_events(spark, data_dir))


def viewing_profile_by_type(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish the movie, tvepisode and vod profiles in one run."""
    output = output or scratch_path(spark, "profiles")
    return publishing.publish_profiles_by_type(load_plays(spark, data_dir), output)


def profile_backfill(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill the profile for every valid run request."""
    output = output or scratch_path(spark, "backfill")
    return publishing.backfill_profiles(
        load_plays(spark, data_dir), run_requests(spark, data_dir), output
    ).read()


def profile_rolling_window(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Publish a profile snapshot for each Sunday over a rolling window of 28 folder dates, so old plays age out."""
    events = playback_events(spark, data_dir)
    output = output or scratch_path(spark, "snapshots")
    return publishing.publish_snapshots(
        clean_events(events), output, publishing.get_weekly_snapshot_dates(events)
    ).read()


def profile_incremental_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge events into a stored profile in weekly batches, skipping batches that were already merged."""
    events = playback_events(spark, data_dir)
    incremental_profile = incremental.IncrementalProfile(
        spark, output or scratch_path(spark, "running-profile")
    )
    incremental_profile.create_if_missing(clean_events(events))
    for batch_name, batch in incremental.split_into_weekly_batches(events):
        incremental_profile.merge(batch_name, clean_events(batch))
    return incremental_profile.read()


def profile_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = NEW_PERIOD_START,
    output: str | None = None
) -> DataFrame:
    """Publish the profile for dates before `new_from`, upsert the remaining dates, and report each row's outcome."""
    plays = load_plays(spark, data_dir)
    is_new = F.col("folder_date") >= new_from
    output = output or scratch_path(spark, "published-profile")
    Table(spark, output).replace(profile.viewing_profile(plays.filter(~is_new)))
    return incremental.upsert_published_profile(
        profile.viewing_profile(plays.filter(is_new)), output
    ).read()
