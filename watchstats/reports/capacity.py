"""Session concurrency metrics for delivery capacity planning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.times import hour_start, minutes_interval
from watchstats.operators.sessions import SESSION_GAP_MINUTES, aggregate_sessions
from watchstats.operators.windows import KeyedRows
from watchstats.scratch import materialize


def peak_concurrency(
    plays: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Return the session count, peak concurrency, earliest peak time and mean concurrency per local hour.

    A session is open from its first play until it times out, `gap_minutes` after its last play. Sessions are split at
    hour boundaries, so the sweep-line calculation runs independently for each hour.
    """
    hour, delta = F.col("hour_start"), F.col("change")
    timeout = F.col("session_end") + minutes_interval(gap_minutes)
    start = F.greatest("session_start", hour)
    end = F.least(timeout, hour + minutes_interval(60))

    def make_boundary(time: Column, increment: int, duration: Column) -> Column:
        seconds = duration.cast("decimal(10, 6)")
        return F.struct(
            time.alias("time"),
            F.lit(increment).alias("change"),
            seconds.alias("seconds"),
        )

    boundaries = materialize(
        aggregate_sessions(plays, gap_minutes)
        .withColumn(
            "hour_start",
            F.explode(
                F.sequence(
                    hour_start(F.col("session_start")), timeout, minutes_interval(60)
                )
            ),
        )
        .filter(hour < timeout)
        .select(
            hour,
            F.inline(
                F.array(
                    make_boundary(start, 1, end - start),
                    make_boundary(end, -1, F.lit(0)),
                )
            ),
        )
        .groupBy(hour, "time")
        .agg(
            F.sum(delta).alias("change"),
            F.count_if(delta > 0).alias("opened"),
            F.sum("seconds").alias("seconds"),
        )
    )

    def aggregate_by_hour(concurrency: DataFrame) -> DataFrame:
        return concurrency.groupBy(hour).agg(
            F.sum("opened").alias("sessions"),
            F.max("open").alias("peak_sessions"),
            F.min_by("time", F.struct(-F.col("open"), "time")).alias("peak_time"),
            (F.sum("seconds").cast("double") / 3600).alias("mean_sessions"),
        )

    boundaries_by_hour = KeyedRows.of(boundaries, ["hour_start"], order=["time"])
    return (
        boundaries_by_hour.with_running_total("open", delta)
        .transform(aggregate_by_hour)
        .rows()
    )
