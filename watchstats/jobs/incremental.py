"""Update a stored profile incrementally, without reprocessing historical events."""

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.operators.periods import collect_folder_dates
from watchstats.operators.profile import (
    merge_profiles,
    build_mergeable_profile,
    upsert_profile,
)
from watchstats.schema import PROFILE_COLUMNS
from watchstats.sources.tables import Table


class IncrementalProfile:
    """An exact profile of all batches merged so far, independent of their arrival order.

    Each batch appends one row per affected viewer-title pair without reading existing rows. The rows of a pair are
    merged on read, and merged permanently when the table compacts its small writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    @property
    def deliveries(self) -> list[str]:
        """The names of the batches already merged."""
        return self.table.marks.get("deliveries", [])

    def create_if_missing(self, plays: DataFrame) -> None:
        """Create an empty profile table if none exists, deriving its schema from `plays`."""
        self.table.create_if_missing(build_mergeable_profile(plays).schema)

    def merge(self, batch_name: str, plays: DataFrame) -> bool:
        """Merge a batch of plays and return True, or return False if a batch with this name was already merged."""
        merged_batches = self.deliveries
        if batch_name in merged_batches:
            return False
        marks = {"deliveries": [*merged_batches, batch_name]}
        self.table.append(
            build_mergeable_profile(plays),
            marks,
            combine=lambda partials, _: merge_profiles(partials),
        )
        return True

    def read(self) -> DataFrame:
        """Return the profile, including the `first_day` and `last_day` on which each pair was delivered."""
        return merge_profiles(self.table.read()).select(
            *PROFILE_COLUMNS, "first_day", "last_day"
        )


def split_into_weekly_batches(events: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Split events into Monday-to-Sunday batches by `folder_date`, each named after its Monday."""
    for monday in sorted(
        {day - timedelta(day.weekday()) for day in collect_folder_dates(events)}
    ):
        yield f"week of {monday}", events.filter(
            F.col("folder_date").between(monday, monday + timedelta(6))
        )


def upsert_published_profile(profile: DataFrame, path: str) -> Table:
    """Upsert `profile` into the table at `path`, overwriting existing pairs and inserting new ones.

    The table records the action applied to each row. Readers see the previous version until the upsert completes.
    """
    table = Table(profile.sparkSession, path)
    table.create_if_missing(profile.schema)
    table.replace(upsert_profile(table.read(), profile))
    return table
