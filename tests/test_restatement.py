"""Tests for the nightly restatement of the stored profile."""

from datetime import date

import pytest

from tests.builders import event, make_events_df, write_log
from tests.comparison import assert_same_rows
from tests.failures import Stopped, stop_at_commit
from watchstats.cli import main
from watchstats.jobs.restatement import RestatedProfile

REPLACED_DAY = date(2023, 1, 2)
LATER_DAY = date(2023, 1, 9)
EVENING_TIMESTAMP = "2023-01-02T15:00:00"
RESTATED_ROWS = [
    ("t1", "ann", "Tamil", 4.0, 2.0, 15, 2, 1, "restated"),
    ("t1", "bob", None, None, None, None, 1, 0, "deleted"),
    ("t1", "cy", "English", 1.0, 1.0, 15, 0, 0, "kept"),
    (None, "cy", None, 1.0, 1.0, 15, 1, 1, "restated"),
    ("t1", "dee", "English", 1.0, 1.0, 15, 0, 1, "inserted"),
]
EXPECTED_STORED_ROWS = [row[:6] for row in RESTATED_ROWS if row[-1] != "deleted"]


@pytest.fixture
def profile(spark, tmp_path) -> RestatedProfile:
    initial_events = [
        *[
            event(
                "ann",
                value="9",
                language="Hindi",
                ts=EVENING_TIMESTAMP,
                folder_date=REPLACED_DAY,
            )
        ]
        * 2,
        event("ann", value="2", language="Tamil", folder_date=LATER_DAY),
        event("bob", folder_date=REPLACED_DAY),
        event("cy"),
        event("cy", None, folder_date=REPLACED_DAY),
    ]
    reexported_events = [
        event("ann", value="2", ts=EVENING_TIMESTAMP),
        event("cy", None),
        event("dee"),
    ]
    write_log(tmp_path, "20230102", "events_a.csv", reexported_events)
    profile = RestatedProfile(spark, str(tmp_path / "store"))
    profile.start_from(make_events_df(spark, initial_events))
    return profile


def test_each_reexport_retracts_replaced_plays(spark, tmp_path, profile, capsys):
    assert_same_rows(profile.load_logs(str(tmp_path)), RESTATED_ROWS)
    assert_same_rows(
        profile.load_logs(str(tmp_path)),
        [(*row, 0, 0, "kept") for row in EXPECTED_STORED_ROWS],
    )

    write_log(tmp_path, "20230102", "events_a.csv", [event("bob")])
    main(["restate", str(tmp_path), str(tmp_path / "store")])
    assert "2 deleted, 1 inserted, 1 kept, 1 restated" in capsys.readouterr().out
    assert_same_rows(
        profile.read().select("user_id", "streams"),
        [("ann", 1.0), ("bob", 1.0), ("cy", 1.0)],
    )


def test_recovers_from_failure_after_each_write(tmp_path, profile):
    # The first run gets as far as writing the events; each retry commits one more change before failing.
    for commit_number in (3, 3, 2):
        with pytest.raises(Stopped), stop_at_commit(commit_number):
            profile.load_logs(str(tmp_path))
    assert_same_rows(profile.load_logs(str(tmp_path)), RESTATED_ROWS)
    assert_same_rows(profile.read(), EXPECTED_STORED_ROWS)
