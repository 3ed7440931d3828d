"""Incrementally maintain the viewing profile and labelled plays from a stream of raw events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from watchstats.operators.cleaning import clean_events
from watchstats.operators.language import top_language_per_pair
from watchstats.operators.profile import viewing_profile
from watchstats.operators.skew import lookup_join, salted_join
from watchstats.schema import (
    ANY_TYPE,
    DETAIL_COLUMNS,
    LANGUAGE_COLUMN,
    ORDER_COLUMN,
    PAIR_KEYS,
)
from watchstats.sources.tables import KeyedTable, Table
from watchstats.streaming.sink import (
    AVAILABLE_NOW_TRIGGER,
    append_idempotent,
    reused,
    start_query,
    upsert_idempotent,
)


class LiveProfile:
    """Running viewing profile over all events. Each micro-batch upserts only the affected user-content pairs."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = KeyedTable(spark, f"{path}/profile", PAIR_KEYS)

    def start(
        self,
        events: DataFrame,
        *,
        content_type: str = ANY_TYPE,
        trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Run the batch profile aggregation on the stream, keeping one small state record per pair."""
        updates = viewing_profile(clean_events(events), content_type)
        self.table.create_if_missing(updates.schema)
        return start_query(
            updates,
            self.path,
            lambda batch_df, batch_id: upsert_idempotent(
                self.table, batch_df, batch_id
            ),
            trigger,
            "update",
        )

    def read(self) -> DataFrame:
        return self.table.read()


class LiveEventDetail:
    """All plays, each labelled with the current dominant language of its user-content pair.

    A micro-batch normally writes only its plays and its top play per pair, without reading stored data. Once the new
    plays reach both `settle_from` rows and `settle_share` of the settled row count, the table is rewritten with the
    labels materialized. Reads look up labels only for pairs played since that rewrite, so one new row still relabels
    all earlier plays of its pair, even if there are billions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settle_share: float = 0.25,
        settle_from: int = 1_000_000,
    ):
        self.path = path
        self.settle_share = settle_share
        self.settle_from = settle_from
        self.plays = Table(spark, f"{path}/plays", partition_by="state")
        self.labels = KeyedTable(
            spark,
            f"{path}/labels",
            PAIR_KEYS,
            keep_lowest=F.struct(-F.col("mou"), ORDER_COLUMN),
        )

    def start(
        self, events: DataFrame, *, trigger: Mapping = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        plays = clean_events(events).select(
            ORDER_COLUMN, *DETAIL_COLUMNS, F.lit("new").alias("state")
        )
        self.labels.create_if_missing(top_language_per_pair(plays).schema)
        self.plays.create_if_missing(plays.schema)
        return start_query(plays, self.path, self._store, trigger)

    def read(self) -> DataFrame:
        # Labels are written before plays and read after them, so they are never stale relative to the plays.
        plays = self.plays.read()
        new_plays = plays.filter(F.col("state") == "new")
        if new_plays.isEmpty():
            return plays.select(ORDER_COLUMN, *DETAIL_COLUMNS)
        recent_labels = self.labels.read(
            matching=new_plays.select(*PAIR_KEYS).distinct()
        )
        lookup = recent_labels.select(
            *PAIR_KEYS, F.struct(LANGUAGE_COLUMN).alias("label")
        )
        labelled = lookup_join(
            plays, lookup, PAIR_KEYS, "left", spread_by=[ORDER_COLUMN]
        )
        language = F.coalesce("label", F.struct(LANGUAGE_COLUMN))[LANGUAGE_COLUMN]
        return labelled.withColumn(LANGUAGE_COLUMN, language).select(
            ORDER_COLUMN, *DETAIL_COLUMNS
        )

    def _store(self, plays: DataFrame, batch_id: int) -> None:
        stored_marks = {"batch": -1, "new": 0, "settled": 0} | self.plays.marks
        with reused(plays):
            upsert_idempotent(
                self.labels,
                top_language_per_pair(plays.filter(F.col("content_id").isNotNull())),
                batch_id,
            )
            new_count = stored_marks["new"] + plays.count()
            is_replay = batch_id <= stored_marks["batch"]
            if is_replay or new_count < max(
                self.settle_share * stored_marks["settled"], self.settle_from
            ):
                unlabelled = plays.withColumn(
                    LANGUAGE_COLUMN, F.lit(None).cast("string")
                )
                append_idempotent(
                    self.plays, unlabelled, batch_id, marks={"new": new_count}
                )
            else:
                # The whole table is rewritten, so appending the batch first would only mean reading it back.
                marks = {
                    "batch": batch_id,
                    "new": 0,
                    "settled": stored_marks["settled"] + new_count,
                }
                self.plays.replace(self._settled(plays), marks)

    def _settled(self, batch_df: DataFrame) -> DataFrame:
        """Relabel all stored plays and `batch_df`. With this many new plays, filtering by pair is not worth the cost."""
        plays = self.plays.read().unionByName(batch_df).drop(LANGUAGE_COLUMN)
        labelled = salted_join(
            plays,
            self.labels.read().select(*PAIR_KEYS, LANGUAGE_COLUMN),
            PAIR_KEYS,
            "left",
            spread_by=[ORDER_COLUMN],
        )
        return labelled.select(
            ORDER_COLUMN, *DETAIL_COLUMNS, F.lit("settled").alias("state")
        )
