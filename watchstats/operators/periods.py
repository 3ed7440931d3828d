"""Build profiles for multiple folder date ranges in a single pass over the plays."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.operators.cleaning import matches_content_type
from watchstats.operators.profile import build_filtered_profile
from watchstats.schema import ANY_TYPE, PROFILE_COLUMNS, REQUEST_TYPES


class Period(NamedTuple):
    """Parameters for one profile: an inclusive folder date range and a content type."""

    start: date
    end: date
    content_type: str = ANY_TYPE

    def __str__(self) -> str:
        return f"{self.content_type} from {self.start} to {self.end}"

    def covers_play(self) -> Column:
        return F.col("folder_date").between(self.start, self.end)


def build_period_profiles(
    plays: DataFrame, periods: Sequence[tuple[Column, Period]], label_column: str
) -> DataFrame:
    """Build a profile for each `(label, period)` pair, with the label literal in `label_column`.

    Plays are read and cleaned once even if periods overlap, and duplicate periods are computed only once.
    """
    labels_by_period: dict[Period, list[Column]] = {}
    for label, period in periods:
        labels_by_period.setdefault(period, []).append(label)

    memberships = [
        F.when(
            period.covers_play(),
            F.struct(
                F.lit(i).alias("period"),
                matches_content_type(period.content_type).alias("counts"),
            ),
        )
        for i, period in enumerate(labels_by_period)
    ]
    period_plays = (
        plays.filter(reduce(or_, [period.covers_play() for period in labels_by_period]))
        .select("*", F.inline(F.array(*memberships)))
        .filter(F.col("period").isNotNull())
    )
    period_labels = F.array(
        *[F.array(*labels) for labels in labels_by_period.values()]
    )[F.col("period")]
    profiles = build_filtered_profile(period_plays, F.col("counts"), within=["period"])
    return profiles.select(
        F.explode(period_labels).alias(label_column), *PROFILE_COLUMNS
    )


def request_validation_error() -> Column:
    """Return a run request's validation error (`invalid_type` or `missing_date`), or null if it is valid."""
    return F.when(
        F.col("content_type").isNull() | ~F.col("content_type").isin(*REQUEST_TYPES),
        "invalid_type",
    ).when(F.col("start_date").isNull() | F.col("end_date").isNull(), "missing_date")


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid run requests. A reversed date range is valid but matches no dates."""
    return requests.filter(request_validation_error().isNull())


def join_requested_days(requests: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Join each request to the rows of `daily_df` whose `folder_date` falls in its date range.

    Each range is clamped to the available dates and exploded to one row per day, which turns the range join into an
    equi-join. `daily_df` is scanned twice, so it should be materialized.
    """
    min_date, max_date = daily_df.agg(
        F.min("folder_date"), F.max("folder_date")
    ).first()
    start = F.greatest("start_date", F.lit(min_date or date.max))
    end = F.least("end_date", F.lit(max_date).cast("date"))
    request_days = requests.withColumn(
        "folder_date", F.explode(F.when(start <= end, F.sequence(start, end)))
    )
    return request_days.join(daily_df, "folder_date")


def collect_folder_dates(events: DataFrame) -> list[date]:
    """Return the sorted distinct folder dates of `events`. Safe to collect, as there is at most one row per day."""
    return sorted(day for (day,) in events.select("folder_date").distinct().collect())
