"""Forecast one week of plays per local hour.

The model is multiplicative: a level (mean plays per hour) times day-of-week and hour-of-day seasonal factors. Each is
estimated from the full history with weights that decay exponentially by week, which is much less noisy than a seasonal
naive forecast that repeats last week.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from watchstats.functions.times import minutes_interval
from watchstats.scratch import materialize_with_aggregates

# Weighted percentiles require integer weights.
_WEIGHT_SCALE = 10**6


def forecast_hourly_plays(
    plays: DataFrame,
    as_of: date,
    level_half_life: float = 1,
    seasonal_half_life: float = 8,
) -> DataFrame:
    """Return `last_week_plays` and `forecast_plays` for the 168 hours starting at `as_of`.

    Only plays with a `folder_date` before `as_of` are used. The half-lives, in weeks, set the weight decay for the
    level and for the seasonal factors.
    """
    hour = F.col("hour")
    day = F.col("day")
    observed_plays = F.col("on_record")
    level_weight = _decay_weight(level_half_life)
    seasonal_weight = _decay_weight(seasonal_half_life)
    # Use the median so that a single outage or premiere does not distort its day-of-week factor.
    median_daily_plays = F.percentile(
        "day_plays", 0.5, F.ceil(seasonal_weight * _WEIGHT_SCALE)
    )
    hourly_df, means = materialize_with_aggregates(
        _count_hourly_plays(plays.filter(F.col("folder_date") < as_of), as_of)
        .withColumn("day_plays", F.sum(observed_plays).over(Window.partitionBy(day)))
        .withColumn(
            "typical_day", median_daily_plays.over(Window.partitionBy(F.pmod(day, 7)))
        )
        .withColumn(
            "typical_hour",
            _weighted_mean(
                observed_plays, seasonal_weight, Window.partitionBy(F.pmod(hour, 24))
            ),
        ),
        level=_weighted_mean(observed_plays, level_weight),
        typical_day=F.avg(F.when(day >= -7, F.col("typical_day"))),
        typical_hour=F.avg("typical_hour"),
    )
    weekday_factor = F.coalesce(
        F.try_divide("typical_day", F.lit(means.typical_day or 0.0)), F.lit(1.0)
    )
    hour_factor = F.zeroifnull(
        F.try_divide("typical_hour", F.lit(means.typical_hour or 0.0))
    )
    return hourly_df.filter(day >= -7).select(
        (
            F.lit(as_of).cast("timestamp_ntz") + minutes_interval((hour + 7 * 24) * 60)
        ).alias("hour_start"),
        F.col("plays").alias("last_week_plays"),
        ((means.level or 0.0) * weekday_factor * hour_factor).alias("forecast_plays"),
    )


def _count_hourly_plays(history: DataFrame, as_of: date) -> DataFrame:
    """Count plays for every local hour since the first `folder_date`, always covering at least the last week.

    `hour` and `day` are negative offsets from `as_of`. `on_record` equals `plays`, but is null before the first
    `folder_date`.
    """
    hour = F.datediff(F.col("local_time").cast("date"), F.lit(as_of)) * 24 + F.col(
        "hour_segment"
    )
    min_folder_date = F.min("folder_date")
    hourly_df = history.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("plays"), min_folder_date.alias("folder_date")
    )
    counts_df, stats = materialize_with_aggregates(
        hourly_df, first_folder=min_folder_date
    )
    history_days = (as_of - (stats.first_folder or as_of)).days
    hour_spine = history.sparkSession.range(-24 * max(history_days, 7), 0).selectExpr(
        "int(id) AS hour"
    )
    day = F.floor(F.col("hour") / 24)
    plays = F.zeroifnull("plays")
    return hour_spine.join(counts_df, "hour", "left").select(
        "hour",
        day.alias("day"),
        plays.alias("plays"),
        F.when(day >= -history_days, plays).alias("on_record"),
    )


def _decay_weight(half_life: float) -> Column:
    """Return each day's exponential decay weight. It decays in whole-week steps to avoid day-of-week bias."""
    return F.pow(0.5, F.floor((-F.col("day") - 1) / 7) / half_life)


def _weighted_mean(
    value: Column, weight: Column, window: WindowSpec | None = None
) -> Column:
    sums = F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight))
    return F.try_divide(*(total.over(window) if window else total for total in sums))
