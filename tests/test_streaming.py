"""Each streaming table matches its batch equivalent after every delivery, even when a failed micro-batch is replayed."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    event,
    make_event_table,
    make_events_df,
    make_plays_df,
    write_file,
    write_log,
)
from tests.comparison import assert_same_rows
from tests.failures import stop_at_commit
from tests.odd_data import make_edge_case_events
from watchstats import scratch
from watchstats.operators.cleaning import clean_events
from watchstats.operators.profile import event_detail, viewing_profile
from watchstats.operators.sessions import aggregate_sessions
from watchstats.schema import EVENT_FIELDS, LANGUAGE_COLUMN, LOG_HEADER
from watchstats.sources.tables import Table
from watchstats.streaming.ingest import DistinctEvents, IngestedPlays
from watchstats.streaming.profiles import LiveEventDetail, LiveProfile
from watchstats.streaming.sessions import LiveSessions
from watchstats.streaming.sink import append_idempotent
from watchstats.streaming.usage import LiveHourlyUsage


class Feed:
    """Test harness that streams events into a live table. Each run starts a new query to simulate a restart."""

    def __init__(self, spark, folder, table_class: type):
        self.spark, self.inbox = spark, folder / "inbox"
        self.inbox.mkdir()
        self.open_table = lambda: table_class(spark, str(folder / "table"))

    def deliver(self, events: list[dict]) -> "Feed":
        pq.write_table(
            make_event_table(events),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        return self

    def run(self):
        table = self.open_table()
        stream = self.spark.readStream.schema(
            make_events_df(self.spark, []).schema
        ).parquet(str(self.inbox))
        table.start(stream).awaitTermination()
        return table


def hourly_usage(events):
    usages_by_key = {}
    for play in (
        clean_events(events)
        .withColumn("utc", F.expr("local_time - INTERVAL 330 MINUTES"))
        .collect()
    ):
        if 0 <= (play.folder_date - play.utc.date()).days <= 2:
            key = (
                play.local_time.replace(minute=0, second=0, microsecond=0),
                play.content_type,
            )
            usages_by_key.setdefault(key, []).append(play.mou or 0.0)
    return [(*key, len(usages), sum(usages)) for key, usages in usages_by_key.items()]


BATCH_EQUIVALENTS = {
    LiveProfile: lambda events: viewing_profile(clean_events(events)),
    LiveEventDetail: lambda events: event_detail(clean_events(events)),
    LiveSessions: lambda events: aggregate_sessions(clean_events(events)).drop(
        "titles", LANGUAGE_COLUMN
    ),
    LiveHourlyUsage: hourly_usage,
    DistinctEvents: lambda events: events.select(*EVENT_FIELDS).distinct(),
}


@pytest.mark.parametrize("live_table", BATCH_EQUIVALENTS)
def test_failures_before_and_after_commit_do_not_lose_or_duplicate_rows(
    spark, tmp_path, live_table
):
    feed = Feed(spark, tmp_path, live_table)
    events = make_edge_case_events(400)

    def assert_matches_batch_up_to(end: int) -> None:
        assert_same_rows(
            feed.run().read(),
            BATCH_EQUIVALENTS[live_table](make_events_df(spark, events[:end])),
        )

    feed.deliver(events[:100])
    assert_matches_batch_up_to(100)
    feed.deliver(events[100:300])
    for after in (False, True):
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
            1, after=after
        ):
            feed.run()
    feed.deliver(events[300:])
    assert_matches_batch_up_to(400)


@pytest.mark.parametrize("live_table", BATCH_EQUIVALENTS)
def test_table_is_readable_before_first_event(spark, tmp_path, live_table):
    assert Feed(spark, tmp_path, live_table).run().read().isEmpty()


def test_lost_checkpoint_raises_instead_of_skipping_batches(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    append_idempotent(table, spark.range(1), batch_id=5)
    with pytest.raises(RuntimeError, match="checkpoint"):
        append_idempotent(table, spark.range(1), batch_id=0)


def test_micro_batch_writes_only_affected_pairs(spark, tmp_path):
    feed = Feed(spark, tmp_path, LiveProfile)
    feed.deliver([event("ann"), event("bob")]).run()
    profile = feed.deliver([event("bob", event_order=2)]).run()
    last_write = spark.read.parquet(profile.table.changes.folders()[-1])
    assert_same_rows(last_write.select("user_id", "streams"), [("bob", 2.0)])


def test_higher_usage_or_earlier_tied_play_relabels_existing_rows(spark, tmp_path):
    feed = Feed(spark, tmp_path, LiveEventDetail)
    arrivals = [(5, "1", "English"), (6, "2", "Hindi"), (0, "2", "Tamil")]
    for count, (order, value, language) in enumerate(arrivals, start=1):
        detail = (
            feed.deliver([event(event_order=order, value=value, language=language)])
            .run()
            .read()
        )
        assert [row[LANGUAGE_COLUMN] for row in detail.collect()] == [language] * count


def test_compacted_plays_are_still_relabelled(spark, tmp_path):
    feed = Feed(
        spark, tmp_path, partial(LiveEventDetail, settle_share=0.5, settle_from=1)
    )
    events, offset = make_edge_case_events(300), 0
    for end, expected_states in (
        (150, {"settled"}),
        (200, {"settled", "new"}),
        (300, {"settled"}),
    ):
        detail, offset = feed.deliver(events[offset:end]).run(), end
        assert {row.state for row in detail.plays.read().collect()} == expected_states
        assert_same_rows(
            detail.read(), event_detail(make_plays_df(spark, events[:end]))
        )


def test_compacting_and_reading_compacted_plays_do_not_materialize_labels(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, partial(LiveEventDetail, settle_from=1))
    events = make_edge_case_events(200)
    with patch.object(
        scratch, "scratch_path", wraps=scratch.scratch_path
    ) as scratch_path_spy:
        feed.deliver(events[:100]).run()
        rows = feed.deliver(events[100:]).run().read().collect()
    assert_same_rows(rows, event_detail(make_plays_df(spark, events)))
    assert scratch_path_spy.call_count == 0


def test_batch_that_triggers_compaction_is_written_only_in_labelled_form(
    spark, tmp_path, either_route
):
    feed = Feed(spark, tmp_path, partial(LiveEventDetail, settle_from=150))
    events = make_edge_case_events(200)
    events += [
        event(title=None, event_order=900),
        event("bob", value=None, event_order=901),
    ] * 2
    uncompacted_folders = feed.deliver(events[:100]).run().plays.folders()
    detail = feed.deliver(events[100:]).run()
    assert_same_rows(detail.read(), event_detail(make_plays_df(spark, events)))
    assert [
        f"{folder}/state=new" for folder in detail.plays.unused_folders()
    ] == uncompacted_folders


@pytest.mark.parametrize("after", [False, True])
def test_failure_during_compaction_does_not_lose_or_duplicate_batch(
    spark, tmp_path, after
):
    feed = Feed(spark, tmp_path, partial(LiveEventDetail, settle_from=1))
    events = make_edge_case_events(200)
    feed.deliver(events[:100]).run()
    with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
        2, after=after
    ):
        feed.deliver(events[100:]).run()
    detail = feed.deliver([]).run()
    plays = make_plays_df(spark, events)
    assert_same_rows(detail.read(), event_detail(plays))
    assert detail.plays.marks == {"batch": 2, "new": 0, "settled": plays.count()}


def test_sessions_span_weeks_without_reading_unrelated_partitions(spark, tmp_path):
    def make_half_hourly_events(start: datetime, count: int) -> list[dict]:
        return [
            event(ts=(start + timedelta(minutes=30 * n)).isoformat())
            for n in range(count)
        ]

    feed = Feed(spark, tmp_path, LiveSessions)
    sunday_night = datetime(2023, 1, 1, 18, 20)
    table = (
        feed.deliver(
            make_half_hourly_events(sunday_night, 1)
            + make_half_hourly_events(datetime(2022, 6, 1), 1)
        )
        .run()
        .table
    )
    (old_partition,) = (
        folder for folder in table.changes.folders() if "period=2022-05-30" in folder
    )
    # Deliberately corrupt this week's partition so that any batch that reads it fails.
    original_contents = {
        file: file.read_bytes() for file in Path(old_partition).glob("*.parquet")
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    feed.deliver(
        make_half_hourly_events(sunday_night + timedelta(minutes=30), 20 * 48)
    ).run()
    sessions = feed.deliver(
        make_half_hourly_events(sunday_night + timedelta(20, minutes=30), 1)
    ).run()
    for file, content in original_contents.items():
        file.write_bytes(content)
    expected = [
        (datetime(2022, 6, 1, 5, 30), 1),
        (datetime(2023, 1, 1, 23, 50), 20 * 48 + 2),
    ]
    assert_same_rows(sessions.read().select("session_start", "plays"), expected)


def test_late_arriving_play_merges_two_sessions(spark, tmp_path):
    feed = Feed(spark, tmp_path, LiveSessions)
    assert (
        feed.deliver([event(ts="2023-01-01T10:00"), event(ts="2023-01-01T11:00")])
        .run()
        .read()
        .count()
        == 2
    )
    merged = feed.deliver([event(ts="2023-01-01T10:30")]).run().read()
    assert_same_rows(
        merged,
        [("ann", datetime(2023, 1, 1, 15, 30), datetime(2023, 1, 1, 16, 30), 3, 3.0)],
    )


def test_out_of_range_timestamps_are_quarantined_without_affecting_other_plays(
    spark, tmp_path
):
    feed = Feed(spark, tmp_path, LiveHourlyUsage)
    out_of_range_events = [event(ts="2035-01-01T00:00"), event(ts="2022-12-29T23:59")]
    feed.deliver(out_of_range_events).run()
    usage = feed.deliver([event(ts="2022-12-30T00:00")]).run()
    assert_same_rows(usage.read(), [(datetime(2022, 12, 30, 5), "movie", 1, 1.0)])
    assert_same_rows(
        usage.set_aside.read().select("local_time"),
        make_plays_df(spark, out_of_range_events).select("local_time"),
    )


def test_drops_only_exact_duplicates(spark, tmp_path):
    distinct = [
        event(),
        event(device=""),
        event(device="null"),
        event(device="tv"),
        event(tabname="tv"),
        event("Ann"),
    ]
    feed = Feed(spark, tmp_path, DistinctEvents)
    assert feed.deliver(distinct * 3).run().read().count() == len(distinct)
    late_duplicates = [{**row, "folder_date": date(2030, 1, 1)} for row in distinct]
    assert feed.deliver(late_duplicates).run().read().count() == len(distinct)


def test_log_files_are_ingested_exactly_once_across_restarts(spark, tmp_path):
    def run_ingest():
        plays = IngestedPlays(spark, str(tmp_path / "table"))
        plays.start(str(tmp_path), files_per_batch=3).awaitTermination()
        return sorted(
            (row.folder_date.day, row.file_name, row.user_id)
            for row in plays.read().collect()
        )

    write_log(tmp_path, "20230102", "events_a b.csv", [event("ann"), event(None)])
    write_log(tmp_path, "20230102", "events_a.csv.tmp", [event("unfinished")])
    write_log(tmp_path, "20230231", "events_a.csv", [event("no such day")])
    write_file(tmp_path, "temp_20230102_00001", "events_empty.csv", "")
    assert run_ingest() == [(2, "events_a b.csv", "ann")]

    write_log(
        tmp_path,
        "20230101",
        "events_a b.csv",
        [event("bob")] * 2,
        header=LOG_HEADER[::-1],
    )
    for after in (False, True):
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_commit(
            1, after=after
        ):
            run_ingest()
    assert run_ingest() == [
        (1, "events_a b.csv", "bob"),
        (1, "events_a b.csv", "bob"),
        (2, "events_a b.csv", "ann"),
    ]


def test_file_names_with_glob_characters_are_ingested_once(spark, tmp_path):
    for name in ("[a]", "{b}", "c"):
        write_log(tmp_path, "20230101", f"events_{name}.csv", [event(name)])
    plays = IngestedPlays(spark, str(tmp_path / "table"))
    plays.start(str(tmp_path)).awaitTermination()
    assert_same_rows(plays.read().select("user_id"), [("[a]",), ("{b}",), ("c",)])


def test_running_ingest_discovers_new_date_folder(spark, tmp_path):
    write_log(tmp_path, "20230101", "events_a.csv", [event("ann")])
    plays = IngestedPlays(spark, str(tmp_path / "table"))
    query = plays.start(str(tmp_path), trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        staged_file = write_log(tmp_path, "20230102", "draft", [event("bob")])
        staged_file.rename(staged_file.with_name("events_a.csv"))
        # Wait twice, because a poll that started before the file arrived can end the first wait.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(plays.read().select("user_id"), [("ann",), ("bob",)])
