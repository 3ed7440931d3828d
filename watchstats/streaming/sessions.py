"""Streaming sessionization, where a late-arriving play can extend a session or merge two sessions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchstats.functions.aggregates import total_usage
from watchstats.functions.times import minutes_interval, week_start
from watchstats.operators.cleaning import clean_events
from watchstats.operators.sessions import SESSION_GAP_MINUTES, continues_session
from watchstats.operators.skew import fits_broadcast
from watchstats.sources.tables import DELETED_COLUMN, KeyedTable
from watchstats.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    reused,
    start_query,
    upsert_idempotent,
)

_KEY_COLUMNS = ("period", "user_id", "session_start")
_LONG_SESSION_MINUTES = 24 * 60
_LONG_SESSION_PERIOD = "long"


class LiveSessions:
    """One row per session, including open sessions. There is no watermark, so late plays are never dropped.

    Sessions are partitioned by `period`: their start week, or `long` for the few that last more than a day. A
    micro-batch therefore reads only the partitions its plays can affect, regardless of how much history is stored.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_minutes: int = SESSION_GAP_MINUTES
    ):
        self.path = path
        self.gap_minutes = gap_minutes
        self.table = KeyedTable(
            spark, f"{path}/sessions", _KEY_COLUMNS, partition_by="period"
        )

    def start(
        self, events: DataFrame, *, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        plays = clean_events(events).select("user_id", "local_time", "mou")
        self.table.create_if_missing(
            self._stretches(plays)
            .withColumn("period", F.lit(_LONG_SESSION_PERIOD))
            .schema
        )
        return start_query(plays, self.path, self._store, trigger)

    def read(self) -> DataFrame:
        return self.table.read().drop("period")

    def _store(self, plays: DataFrame, batch_id: int) -> None:
        with reused(self._stretches(plays)) as partial_sessions:
            user_ids = partial_sessions.select("user_id")
            stored_sessions = self.table.read(
                matching=F.broadcast(user_ids) if fits_broadcast(user_ids) else user_ids
            )
            changes = self._changes(
                stored_sessions.filter(
                    F.col("period").isin(self._periods_near(partial_sessions))
                ),
                partial_sessions,
            )
            upsert_idempotent(self.table, changes.hint("rebalance", "period"), batch_id)

    def _periods_near(self, partial_sessions: DataFrame) -> list[str]:
        """Return the partitions that may hold sessions to merge with. Their count is bounded by the date range."""
        earliest = F.col("session_start") - minutes_interval(
            self.gap_minutes + _LONG_SESSION_MINUTES
        )
        latest = F.col("session_end") + minutes_interval(self.gap_minutes)
        days = partial_sessions.select(
            F.explode(F.sequence(earliest.cast("date"), latest.cast("date"))).alias(
                "day"
            )
        )
        return [
            _LONG_SESSION_PERIOD,
            *(
                week
                for (week,) in days.select(_week_partition(F.col("day")))
                .distinct()
                .collect()
            ),
        ]

    def _stretches(self, plays: DataFrame) -> DataFrame:
        """Pre-aggregate plays into partial sessions, one per user and time bucket.

        Buckets are as wide as the session gap, so all plays in a bucket belong to the same session. Downstream, the
        row count per user is bounded by the time range rather than by the number of plays.
        """
        local_time = F.col("local_time")
        time_bucket = F.floor(
            (F.hour(local_time) * 60 + F.minute(local_time)) / self.gap_minutes
        )
        return (
            plays.groupBy(
                "user_id",
                local_time.cast("date").alias("day"),
                time_bucket.alias("slot"),
            )
            .agg(
                F.min(local_time).alias("session_start"),
                F.max(local_time).alias("session_end"),
                F.count("*").alias("plays"),
                total_usage().alias("mou"),
            )
            .drop("day", "slot")
        )

    def _changes(
        self, stored_sessions: DataFrame, partial_sessions: DataFrame
    ) -> DataFrame:
        """Return upserts for new or updated sessions, and tombstones for the stored sessions they supersede."""
        start = F.col("session_start")
        is_new = F.col("period").isNull()
        user_window = Window.partitionBy("user_id").orderBy(start, is_new)
        max_previous_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        new_session_start = F.when(
            ~continues_session(max_previous_end, start, self.gap_minutes), start
        )
        session_window = Window.partitionBy("user_id", "merged_start")
        merged_start = F.col("merged_start")
        is_long = F.max("session_end").over(
            session_window
        ) > merged_start + minutes_interval(_LONG_SESSION_MINUTES)

        # Every row contributes to its merged session. A stored row whose key changes also emits a tombstone for the old key.
        original_key = F.struct("period", "session_start")
        merged_key = F.struct(
            F.col("merged_period").alias("period"), merged_start.alias("session_start")
        )
        return (
            stored_sessions.unionByName(partial_sessions, allowMissingColumns=True)
            .withColumn("opening", new_session_start)
            .withColumn(
                "merged_start",
                F.max("opening").over(
                    user_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumn(
                "merged_period",
                F.when(is_long, _LONG_SESSION_PERIOD).otherwise(
                    _week_partition(merged_start)
                ),
            )
            .withColumn(
                DELETED_COLUMN,
                F.explode(
                    F.array_distinct(
                        F.array(F.lit(False), ~is_new & (original_key != merged_key))
                    )
                ),
            )
            .withColumn(
                "key", F.when(F.col(DELETED_COLUMN), original_key).otherwise(merged_key)
            )
            .groupBy("user_id", "key", DELETED_COLUMN)
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("plays").alias("plays"),
                F.sum("mou").alias("mou"),
                F.bool_or(is_new).alias("is_new"),
            )
            .filter(F.col("is_new") | F.col(DELETED_COLUMN))
            .select("user_id", "key.*", "session_end", "plays", "mou", DELETED_COLUMN)
        )


def _week_partition(time: Column) -> Column:
    return week_start(time.cast("date")).cast("string")
