"""Data quality checks for the landing directory, run requests and events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchstats.jobs.quarantine import quarantine_lines
from watchstats.plans.defaults import FIRST_LOG_DAY, LAST_LOG_DAY, load_plays
from watchstats.reports import landing, quality
from watchstats.scratch import scratch_path
from watchstats.sources.datasets import log_lines, playback_events, run_requests


def select_log_files(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_LOG_DAY,
    end: date = LAST_LOG_DAY
) -> DataFrame:
    """List the log files selected for a date range, and the reason each remaining file is skipped."""
    return landing.file_selection(log_lines(spark, data_dir), start, end)


def check_log_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log file's header for schema drift from the standard 17 columns."""
    return landing.header_drift(log_lines(spark, data_dir))


def quarantine_ragged_lines(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Quarantine the log lines that the reader would silently pad or truncate."""
    return quarantine_lines(
        log_lines(spark, data_dir), output or scratch_path(spark, "ragged-lines")
    ).read()


def log_day_coverage(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = FIRST_LOG_DAY,
    end: date = LAST_LOG_DAY
) -> DataFrame:
    """Report missing dates in a range, and the lines lost when a later file replaces one with the same name."""
    return landing.day_coverage(log_lines(spark, data_dir), start, end)


def check_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run request and report how much data it would read."""
    return quality.check_requests(
        run_requests(spark, data_dir), playback_events(spark, data_dir)
    )


def daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's raw events by processing outcome."""
    return quality.daily_reconciliation(playback_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag in days between event time and arrival for the plays of each folder date."""
    return quality.arrival_lags(load_plays(spark, data_dir))


def raw_field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, cardinality, length and skew statistics for each raw field."""
    return quality.field_statistics(playback_events(spark, data_dir))


def property_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that players log in property bags, to detect misspellings and new properties."""
    return quality.property_key_census(playback_events(spark, data_dir))


def content_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that are logged under multiple content types."""
    return quality.content_type_conflicts(load_plays(spark, data_dir))
