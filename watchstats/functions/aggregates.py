"""Aggregate expressions shared by profiles and reports.

Each uses fixed-size state per group and supports partial aggregation before the shuffle, so it scales to any group size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN

HOURS = range(24)


def total_usage(usage: Column | str = "mou") -> Column:
    """Sum the usage, returning 0.0 if there are no non-null values."""
    return F.coalesce(F.sum(usage), F.lit(0.0))


def round_for_ranking(total: Column) -> Column:
    """Round a sum to nine decimal places so that floating-point summation order does not break ties."""
    return F.rint(total * 1e9) / 1e9


def audience_metrics() -> list[Column]:
    """Return aggregates for the play count (`plays`), exact distinct users (`viewers`) and total usage (`mou`)."""
    return [
        F.count("*").alias("plays"),
        F.count_distinct("user_id").alias("viewers"),
        total_usage().alias("mou"),
    ]


def has_valid_usage() -> Column:
    """Check whether a play's usage is neither null nor NaN."""
    return F.col("mou").isNotNull() & ~F.isnan("mou")


def has_language(column_name: str = LANGUAGE_COLUMN) -> Column:
    """Check whether a language column is neither null nor empty."""
    return F.coalesce(F.col(column_name) != "", F.lit(False))


def highest_usage_play() -> Column:
    """The measured play with the highest usage, the earliest on ties; null if no play is measured.

    The result is `(negated_mou, event_order, selectedAudioLanguage)`. Better plays sort first, so the top plays of
    several groups merge with `min`.
    """
    return F.min(
        F.when(
            has_valid_usage(),
            F.struct(
                (-F.col("mou")).alias("negated_mou"), ORDER_COLUMN, LANGUAGE_COLUMN
            ),
        )
    )


def modal_hour(hour: Column | str = "hour_segment") -> Column:
    """Return the hour with the most plays. Ties go to the earliest hour."""
    return F.mode(hour, deterministic=True)


def most_frequent_value(value: Column, count: Column) -> Column:
    """Return the non-null mode from pre-aggregated value counts. Ties go to the smallest value."""
    return F.min_by(value, F.when(value.isNotNull(), F.struct(-count, value)))


def hour_counts() -> Column:
    """Build a 24-element histogram of plays per hour, which can be stored and merged later."""
    return F.array(*[F.expr(f"count_if(hour_segment = {hour})") for hour in HOURS])


def sum_hour_counts(counts_column: str) -> Column:
    """Sum the `hour_counts` histograms of a group element-wise."""
    return F.array(*[F.expr(f"sum({counts_column}[{hour}])") for hour in HOURS])


def peak_hour(counts: Column) -> Column:
    """Return the hour with the most plays in an `hour_counts` histogram. Ties go to the earliest hour."""
    return (F.array_position(counts, F.array_max(counts)) - 1).cast("int")
