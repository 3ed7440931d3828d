"""Publish profiles and lookup tables for downstream systems. A rerun overwrites the previous output."""

import uuid
from collections.abc import Sequence
from datetime import date, timedelta
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from watchstats.operators.language import top_language_per_pair
from watchstats.operators.periods import (
    Period,
    collect_folder_dates,
    build_period_profiles,
    filter_valid_requests,
)
from watchstats.operators.profile import build_profiles_by_type
from watchstats.reports.estimates import build_daily_reach_summaries
from watchstats.schema import PROFILE_DDL, PROFILE_TYPES
from watchstats.sources import filesystem
from watchstats.sources.tables import Table

# Number of periods computed in one scan of the plays. Each batch is written before the next one starts.
PERIODS_PER_BATCH = 32

SNAPSHOT_WINDOW_DAYS = 28

_PUBLISHED_MARKER = "_PUBLISHED"


def publish_profiles_by_type(plays: DataFrame, path: str) -> DataFrame:
    """Write the movie, tvepisode and vod profiles as plain Parquet to `<path>/content_type=<type>` and return them.

    Any tool can read a single partition, or `path` for all three. A type without plays gets an empty profile. New
    partitions are written to a staging directory and then renamed into place. Replaced partitions are archived under
    `<path>/_superseded`. A partition that this job did not publish raises `FileExistsError` instead of being moved.
    """
    spark = plays.sparkSession
    run_id = uuid.uuid4().hex
    partitions = [f"content_type={content_type}" for content_type in PROFILE_TYPES]
    existing_partitions = [
        partition
        for partition in partitions
        if filesystem.exists(spark, f"{path}/{partition}")
    ]
    for partition in existing_partitions:
        if not filesystem.exists(spark, f"{path}/{partition}/{_PUBLISHED_MARKER}"):
            raise FileExistsError(f"{path}/{partition} is not a published profile.")

    profiles = build_profiles_by_type(plays)
    staging_dir = f"{path}/_drafts/{run_id}"
    profiles.write.parquet(staging_dir, partitionBy="content_type")
    for partition in partitions:
        if not filesystem.exists(spark, f"{staging_dir}/{partition}"):
            profiles.drop("content_type").limit(0).write.parquet(
                f"{staging_dir}/{partition}"
            )
        filesystem.create_text(
            spark, f"{staging_dir}/{partition}/{_PUBLISHED_MARKER}", run_id
        )
    for partition in partitions:
        if partition in existing_partitions:
            filesystem.move(
                spark, f"{path}/{partition}", f"{path}/_superseded/{run_id}/{partition}"
            )
        filesystem.move(spark, f"{staging_dir}/{partition}", f"{path}/{partition}")
    published_paths = [
        filesystem.escape_glob(f"{path}/{partition}") for partition in partitions
    ]
    return (
        spark.read.schema(profiles.schema)
        .option("basePath", path)
        .parquet(*published_paths)
        .select(*profiles.columns)
    )


def publish_language_mapping(plays: DataFrame, path: str) -> Table:
    """Write the viewer-title to dominant language lookup table that `label_from_mapping` applies to later plays."""
    table = Table(plays.sparkSession, path)
    table.replace(top_language_per_pair(plays.filter(F.col("content_id").isNotNull())))
    return table


def publish_reach_summaries(plays: DataFrame, path: str) -> Table:
    """Write the daily sketches that `estimate_range_reach` uses to estimate reach over any date range."""
    table = Table(plays.sparkSession, path)
    table.replace(build_daily_reach_summaries(plays))
    return table


def publish_snapshots(
    plays: DataFrame,
    path: str,
    as_of: Sequence[date],
    window_days: int = SNAPSHOT_WINDOW_DAYS,
) -> Table:
    """Write a profile of the trailing `window_days` folder dates for each `as_of` date, preserving other snapshots."""
    table = Table(plays.sparkSession, path, partition_by="as_of")
    for batch in batched(sorted(set(as_of)), PERIODS_PER_BATCH):
        periods = [
            (F.lit(day), Period(day - timedelta(window_days - 1), day)) for day in batch
        ]
        table.replace_partitions(build_period_profiles(plays, periods, "as_of"), batch)
    table.create_if_missing(StructType.fromDDL(f"as_of date, {PROFILE_DDL}"))
    return table


def get_weekly_snapshot_dates(
    events: DataFrame, window_days: int = SNAPSHOT_WINDOW_DAYS
) -> list[date]:
    """Return the Sundays, up to the last folder date in `events`, whose snapshot window contains any events."""
    folder_dates = collect_folder_dates(events)
    return sorted(
        {
            day + timedelta(offset_days)
            for day in folder_dates
            for offset_days in range(
                6 - day.weekday(),
                min(window_days, (folder_dates[-1] - day).days + 1),
                7,
            )
        }
    )


def backfill_profiles(
    plays: DataFrame, requests: DataFrame, path: str, wave_size: int = PERIODS_PER_BATCH
) -> Table:
    """Write the profile for each valid run request to its own partition, skipping invalid requests.

    After an interrupted run, the next run resumes and builds only the missing profiles. After a complete run, the next
    run rebuilds every request, since its source data may have been re-exported.
    """
    table = Table(plays.sparkSession, path, partition_by="request_id")
    completed = table.marks.get("unfinished run", {})
    # Sort so that neighbouring date ranges fall into the same batch and share a scan.
    sorted_rows = (
        filter_valid_requests(requests)
        .orderBy("start_date", "end_date", "content_type")
        .toLocalIterator()
    )
    requested = (
        (row.request_id, Period(row.start_date, row.end_date, row.content_type))
        for row in sorted_rows
    )
    pending = (
        (request_id, period)
        for request_id, period in requested
        if completed.get(str(request_id)) != str(period)
    )
    for batch in batched(pending, wave_size):
        periods = [
            (F.lit(request_id).cast("long"), period) for request_id, period in batch
        ]
        completed |= {str(request_id): str(period) for request_id, period in batch}
        profiles = build_period_profiles(plays, periods, "request_id")
        table.replace_partitions(
            profiles,
            [request_id for request_id, _ in batch],
            marks={"unfinished run": completed},
        )
    table.create_if_missing(StructType.fromDDL(f"request_id long, {PROFILE_DDL}"))
    table.set_marks({"unfinished run": {}})
    return table
