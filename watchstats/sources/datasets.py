"""Readers for the input tables in a data folder, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession


def playback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw events: the 17 log fields as strings, a unique `event_order` and the arrival date `folder_date`."""
    return spark.read.parquet(f"{data_dir}/playback_events.parquet")


def household_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw family plan events, where several people may share an account. Same schema as `playback_events`."""
    return spark.read.parquet(f"{data_dir}/household_events.parquet")


def title_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the editorial catalogue, including drafts: `entry_id`, `content_id`, `genres`, `series_id` and `episode_no`."""
    return spark.read.parquet(f"{data_dir}/title_catalogue.parquet")


def typed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays already cast to typed columns: event order, viewer, title, usage and audio language."""
    plays = spark.read.parquet(f"{data_dir}/typed_plays.parquet")
    return plays.withColumnRenamed("selectedaudiolanguage", "selectedAudioLanguage")


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of the landing folder: `folder`, `file_name`, `line_no` and `line`."""
    return spark.read.parquet(f"{data_dir}/log_lines.parquet")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated profile requests: `request_id`, `start_date`, `end_date` and `content_type`."""
    return spark.read.parquet(f"{data_dir}/run_requests.parquet")
