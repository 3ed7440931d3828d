"""Default settings for the predefined queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchstats.operators.cleaning import clean_events
from watchstats.sources import datasets

# Inclusive range of log folder dates covered by a run.
FIRST_LOG_DAY = date(2025, 3, 30)
LAST_LOG_DAY = date(2025, 4, 10)

# First folder date of the period that is upserted into the published profile.
NEW_PERIOD_START = date(2025, 3, 3)

# Exclusive upper bound on the folder dates used to build lookup tables and train models.
HISTORY_END = date(2025, 3, 17)

FORECAST_WEEK_START = date(2025, 3, 24)


def load_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the events in `data_dir` and clean them with the default settings."""
    return clean_events(datasets.playback_events(spark, data_dir))
