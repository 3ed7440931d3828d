"""Tests for reruns and failure recovery of the jobs that write profile tables."""

from datetime import date

import pytest

from tests.builders import REQUEST_DDL, event, make_df, make_plays_df
from tests.comparison import assert_same_rows
from tests.failures import Stopped, stop_at_commit
from watchstats.jobs.incremental import IncrementalProfile, upsert_published_profile
from watchstats.jobs.publishing import (
    backfill_profiles,
    publish_profiles_by_type,
    publish_snapshots,
)
from watchstats.jobs.quarantine import quarantine_events
from watchstats.operators.profile import viewing_profile
from watchstats.schema import EVENT_FIELDS, LANGUAGE_COLUMN, PROFILE_COLUMNS
from watchstats.sources.datasets import playback_events
from watchstats.sources.tables import Table

FIRST = date(2023, 1, 1)
SECOND = date(2023, 1, 2)
LATE = date(2023, 1, 29)


def test_rerun_overwrites_each_content_type_partition_at_fixed_path(spark, tmp_path):
    events = [event(content_type=name) for name in ("movie", "vod", "live")]
    publish_profiles_by_type(make_plays_df(spark, events), str(tmp_path))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/content_type=movie").select("streams"), [(1.0,)]
    )
    published = publish_profiles_by_type(
        make_plays_df(spark, events[1:] * 2), str(tmp_path)
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/content_type=vod").select("streams"), [(2.0,)]
    )
    assert spark.read.parquet(f"{tmp_path}/content_type=movie").isEmpty()
    for all_profiles in (published, spark.read.parquet(str(tmp_path))):
        assert_same_rows(all_profiles.select("content_type", "streams"), [("vod", 2.0)])


def test_publish_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "content_type=vod").mkdir()
    with pytest.raises(FileExistsError, match="content_type=vod"):
        publish_profiles_by_type(make_plays_df(spark, [event()]), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["content_type=vod"]


def test_new_backfill_picks_up_reexported_day(spark, tmp_path):
    requests = make_df(spark, [(1, FIRST, FIRST, "all")], REQUEST_DDL)
    for play_count in (1, 3):
        table = backfill_profiles(
            make_plays_df(spark, [event(folder_date=FIRST)] * play_count),
            requests,
            str(tmp_path),
        )
        assert_same_rows(table.read().select("streams"), [(float(play_count),)])


def test_restarted_backfill_builds_only_missing_or_changed_requests(spark, tmp_path):
    plays = make_plays_df(spark, [event(folder_date=FIRST), event(folder_date=SECOND)])
    requests = [(1, FIRST, FIRST, "all"), (2, FIRST, SECOND, "movie")]
    requests += [(3, FIRST, SECOND, "series"), (4, None, SECOND, "all")]
    with pytest.raises(Stopped), stop_at_commit(2):
        backfill_profiles(
            plays, make_df(spark, requests, REQUEST_DDL), str(tmp_path), wave_size=1
        )
    (committed_folder,) = Table(spark, str(tmp_path)).folders()

    table = backfill_profiles(
        plays, make_df(spark, requests, REQUEST_DDL), str(tmp_path)
    )
    assert_same_rows(table.read().select("request_id", "streams"), [(1, 1.0), (2, 2.0)])
    assert committed_folder in table.folders()

    backfill_profiles(
        plays,
        make_df(spark, [(2, SECOND, SECOND, "movie")], REQUEST_DDL),
        str(tmp_path),
    )
    assert_same_rows(table.read().select("request_id", "streams"), [(1, 1.0), (2, 1.0)])


def test_old_plays_expire_and_rerun_overwrites_only_requested_snapshot(spark, tmp_path):
    events = [
        event(value="9", language="Hindi", folder_date=FIRST),
        event(folder_date=SECOND),
    ]
    table = publish_snapshots(
        make_plays_df(spark, events), str(tmp_path), [SECOND, LATE]
    )
    snapshots = table.read().select("as_of", LANGUAGE_COLUMN, "streams")
    assert_same_rows(snapshots, [(SECOND, "Hindi", 2.0), (LATE, "English", 1.0)])
    publish_snapshots(make_plays_df(spark, events * 3), str(tmp_path), [LATE])
    assert_same_rows(
        table.read().select("as_of", "streams"), [(SECOND, 2.0), (LATE, 3.0)]
    )


def test_out_of_order_deliveries_merge_exactly_once_across_failure(spark, tmp_path):
    early = make_plays_df(
        spark, [event(value="5", language="Hindi", event_order=1, folder_date=FIRST)]
    )
    late = make_plays_df(
        spark,
        [event(value="5", event_order=2, folder_date=LATE, ts="2023-01-29T12:00:00")],
    )
    profile = IncrementalProfile(spark, str(tmp_path))
    assert profile.merge("late", late)
    with pytest.raises(Stopped), stop_at_commit(1):
        profile.merge("early", early)
    assert_same_rows(
        profile.read(), [("t1", "ann", "English", 5.0, 1.0, 17, LATE, LATE)]
    )

    restarted = IncrementalProfile(spark, str(tmp_path))
    assert restarted.merge("early", early) and not restarted.merge("late", late)
    assert restarted.deliveries == ["late", "early"]
    assert_same_rows(
        restarted.read(), [("t1", "ann", "Hindi", 10.0, 2.0, 15, FIRST, LATE)]
    )


def test_incremental_merge_writes_only_affected_pairs(spark, tmp_path):
    profile = IncrementalProfile(spark, str(tmp_path))
    profile.merge(
        "history", make_plays_df(spark, [event(f"viewer {n}") for n in range(50)])
    )
    initial_folders = profile.table.folders()
    profile.merge("one pair", make_plays_df(spark, [event("viewer 7", event_order=50)]))
    assert profile.table.folders()[:-1] == initial_folders
    assert spark.read.parquet(profile.table.folders()[-1]).count() == 1

    profile.table.max_writes = 2
    profile.merge(
        "compacting", make_plays_df(spark, [event("viewer 7", event_order=51)])
    )
    assert_same_rows(profile.read().groupBy("streams").count(), [(1.0, 49), (3.0, 1)])


def test_upsert_is_atomic_and_idempotent(spark, tmp_path):
    existing = viewing_profile(
        make_plays_df(
            spark, [event(title="kept"), event(title="both"), event(title=None)]
        )
    )
    new_events = [
        event(title=title, value="7", language=None) for title in ("both", None, "new")
    ]
    updates = viewing_profile(make_plays_df(spark, new_events))
    table = Table(spark, str(tmp_path))
    table.replace(existing)
    with pytest.raises(Stopped), stop_at_commit(1):
        upsert_published_profile(updates, str(tmp_path))
    assert_same_rows(table.read(), existing)

    first_result = upsert_published_profile(updates, str(tmp_path)).read()
    assert_same_rows(
        first_result.select(
            "content_id", LANGUAGE_COLUMN, "mou", "outcome", "previous_language"
        ),
        [
            ("kept", "English", 1.0, "kept", None),
            ("both", None, 7.0, "updated", "English"),
            (None, None, 7.0, "updated", None),
            ("new", None, 7.0, "inserted", None),
        ],
    )
    second_result = upsert_published_profile(updates, str(tmp_path)).read()
    assert_same_rows(
        second_result.select(*PROFILE_COLUMNS), first_result.select(*PROFILE_COLUMNS)
    )


def test_every_event_is_either_accepted_or_quarantined(spark, odd_dir, tmp_path):
    events = playback_events(spark, odd_dir)
    plays, quarantine = (
        table.read() for table in quarantine_events(events, str(tmp_path))
    )
    assert_same_rows(
        plays.select("event_order").union(quarantine.select("event_order")),
        events.select("event_order"),
    )
    assert set(EVENT_FIELDS) < set(quarantine.columns)
