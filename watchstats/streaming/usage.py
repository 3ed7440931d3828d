"""Incrementally aggregate play counts and usage per local hour from a stream of raw events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchstats.functions.aggregates import total_usage
from watchstats.functions.properties import with_property
from watchstats.functions.times import arrival_lag_days, hour_start
from watchstats.operators.cleaning import drop_incomplete, parse_events
from watchstats.schema import PROPERTIES_COLUMN, LANGUAGE_COLUMN, PLAY_COLUMNS
from watchstats.sources.tables import KeyedTable, Table
from watchstats.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    append_idempotent,
    reused,
    start_query,
    upsert_idempotent,
)

_KEY_COLUMNS = ("hour_start", "content_type")


class LiveHourlyUsage:
    """Totals of on-time plays per local hour and content type. Other plays are quarantined in the `set_aside` table.

    A play is on time if it landed between 0 and `max_lag_days` days after the UTC date of its event time. Each play
    is checked independently, so the result does not depend on arrival order or on other plays' timestamps.
    """

    def __init__(self, spark: SparkSession, path: str, max_lag_days: int = 2):
        self.path = path
        self.max_lag_days = max_lag_days
        self.totals = KeyedTable(spark, f"{path}/totals", _KEY_COLUMNS)
        self.set_aside = Table(spark, f"{path}/set_aside")

    def start(
        self, events: DataFrame, *, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        # The totals do not need the language, so parse the properties column only for quarantined plays.
        parsed = drop_incomplete(parse_events(events)).withColumn(
            PROPERTIES_COLUMN, F.when(~self._is_timely(), F.col(PROPERTIES_COLUMN))
        )
        plays = with_property(parsed, LANGUAGE_COLUMN).select(*PLAY_COLUMNS)
        self.totals.create_if_missing(_aggregate_hourly_usage(plays).schema)
        self.set_aside.create_if_missing(plays.schema)
        return start_query(plays, self.path, self._store, trigger)

    def read(self) -> DataFrame:
        return self.totals.read()

    def _is_timely(self) -> Column:
        return arrival_lag_days(F.col("folder_date"), F.col("local_time")).between(
            0, self.max_lag_days
        )

    def _store(self, plays: DataFrame, batch_id: int) -> None:
        with reused(plays):
            batch_totals = _aggregate_hourly_usage(plays.filter(self._is_timely()))
            stored_totals = self.totals.read(
                matching=batch_totals.select(*_KEY_COLUMNS)
            )
            grouped = stored_totals.unionByName(batch_totals).groupBy(*_KEY_COLUMNS)
            upsert_idempotent(
                self.totals,
                grouped.agg(F.sum("plays").alias("plays"), F.sum("mou").alias("mou")),
                batch_id,
            )
            append_idempotent(
                self.set_aside, plays.filter(~self._is_timely()), batch_id
            )


def _aggregate_hourly_usage(plays: DataFrame) -> DataFrame:
    grouped = plays.groupBy(
        hour_start(F.col("local_time")).alias("hour_start"), "content_type"
    )
    return grouped.agg(F.count("*").alias("plays"), total_usage().alias("mou"))
