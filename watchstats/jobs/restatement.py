"""The nightly job: ingest newly landed logs and restate the stored profile for re-exported days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.jobs.event_store import EventStore
from watchstats.operators.cleaning import clean_events
from watchstats.operators.profile import (
    merge_profiles,
    build_mergeable_profile,
    aggregate_by_pair,
)
from watchstats.operators.skew import fits_broadcast, null_safe_join
from watchstats.schema import PAIR_KEYS, PROFILE_COLUMNS
from watchstats.scratch import materialize
from watchstats.sources.tables import DELETED_COLUMN, ChangeSet, KeyedTable, Table


class RestatedProfile:
    """An event store together with the exact viewing profile of its events.

    Language and hour aggregates cannot be subtracted from a profile, so daily summaries per viewer-title pair are also
    stored. A load cleans only the delivered days and recomputes only the affected pairs from their summaries.

    Each table checkpoints the upstream table version it has processed, so the next run resumes an interrupted one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = EventStore(spark, path)
        self.days = Table(spark, f"{path}/days", partition_by="folder_date")
        self.profile = KeyedTable(spark, f"{path}/profile", PAIR_KEYS)

    def start_from(self, events: DataFrame) -> None:
        """Bootstrap a new store and its profile from historical events. Do nothing if a profile already exists."""
        if not self.profile.marks:
            self.store.start_from(events)
            self._catch_up()

    def load_logs(self, project_dir: str) -> DataFrame:
        """Load new and changed days, restate the profile, and report on every pair in the old or new profile.

        The report contains the new profile row, `removed_plays`, `added_plays`, and an `outcome` of `inserted`,
        `deleted`, `restated` or `kept`. Deleted pairs have null profile values and are removed from the stored profile.
        """
        self.store.load_logs(project_dir)
        change_counts = self._catch_up()
        removed = F.col("removed_plays")
        added = F.col("added_plays")
        streams = F.col("streams")
        outcome = (
            F.when(streams.isNull(), "deleted")
            .when(removed + added == 0, "kept")
            .when((removed == 0) & (streams == added), "inserted")
            .otherwise("restated")
        )
        report = null_safe_join(self.read(), change_counts, PAIR_KEYS, "full").fillna(
            0, ["removed_plays", "added_plays"]
        )
        return report.withColumn("outcome", outcome)

    def read(self) -> DataFrame:
        return self.profile.read()

    def _catch_up(self) -> DataFrame:
        """Refresh the daily summaries and the profile, and return removed and added play counts per affected pair."""
        events = self.store.events
        if events.version != (processed_version := self.days.marks.get("events", 0)):
            changes = events.changes_since(processed_version)
            summaries = build_mergeable_profile(
                clean_events(changes.added), within=["folder_date"]
            )
            rebalanced = summaries.hint("rebalance", "folder_date")
            self.days.replace_partitions(
                rebalanced, changes.partitions, marks={"events": events.version}
            )

        processed_version = self.profile.marks.get("days", 0)
        change_counts = materialize(
            _count_changed_plays(self.days.changes_since(processed_version))
        )
        if self.days.version != processed_version:
            affected_pairs = change_counts.select(*PAIR_KEYS)
            lookup = (
                F.broadcast(affected_pairs)
                if fits_broadcast(affected_pairs)
                else affected_pairs
            )
            merged = merge_profiles(
                null_safe_join(self.days.read(), lookup, PAIR_KEYS, "left_semi")
            )
            updates = null_safe_join(
                affected_pairs, merged.select(*PROFILE_COLUMNS), PAIR_KEYS, "left"
            )
            self.profile.upsert(
                updates.withColumn(DELETED_COLUMN, F.col("streams").isNull()),
                marks={"days": self.days.version},
            )
        return change_counts


def _count_changed_plays(changes: ChangeSet) -> DataFrame:
    removed = changes.removed.select(
        *PAIR_KEYS, F.col("streams").alias("removed_plays")
    )
    added = changes.added.select(*PAIR_KEYS, F.col("streams").alias("added_plays"))
    totals = [
        F.zeroifnull(F.sum(name)).cast("long").alias(name)
        for name in ("removed_plays", "added_plays")
    ]
    return aggregate_by_pair(
        removed.unionByName(added, allowMissingColumns=True), *totals
    )
