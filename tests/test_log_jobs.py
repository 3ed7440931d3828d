"""Tests for the jobs that read log folders, through both the Python API and the CLI."""

from datetime import date

import pytest

from tests.builders import event, make_events_df, write_file, write_log
from tests.comparison import assert_same_rows
from tests.failures import Stopped, stop_at_commit
from watchstats import (
    Table,
    clean_events,
    event_detail_from_logs,
    viewing_profile,
    viewing_profile_from_logs,
)
from watchstats.cli import main
from watchstats.jobs.event_store import EventStore
from watchstats.operators.cleaning import InvalidEventError
from watchstats.schema import (
    DETAIL_COLUMNS,
    LANGUAGE_COLUMN,
    LOG_HEADER,
    PROFILE_COLUMNS,
)
from watchstats.streaming.ingest import IngestedPlays

SINGLE_DAY_RANGE = {"start": date(2023, 1, 1), "end": date(2023, 1, 1)}
JOBS = [viewing_profile_from_logs, event_detail_from_logs]
EXPECTED_PROFILES = {
    "movie": ("c1", "u1", "Hindi", 30.0, 2.0, 15),
    "tvepisode": ("c2", "u2", "Telugu", 5.0, 1.0, 17),
    "vod": ("c3", "u3", "Tamil", 15.0, 1.0, 18),
}


@pytest.fixture
def project(tmp_path):
    events = [
        event("u1", "c1", "10.0", "English", ts="2023-01-01T10:00:00"),
        event("u1", "c1", "20.0", "Hindi", ts="2023-01-01T11:30:00"),
        event(
            "u2",
            "c2",
            "5.0",
            "Telugu",
            ts="2023-01-01T12:00:00",
            content_type="tvepisode",
        ),
        event(
            "u3", "c3", "15.0", "Tamil", ts="2023-01-01T13:00:00", content_type="vod"
        ),
        event(
            "u4", "c4", "25.0", "Kannada", ts="2023-01-01T14:00:00", content_type=None
        ),
    ]
    write_log(tmp_path / "project", "20230101", "events_a.csv", events)
    return tmp_path / "project"


def test_each_run_overwrites_profile_without_modifying_logs(spark, project, tmp_path):
    mtimes_before = {path: path.stat().st_mtime_ns for path in project.rglob("*")}
    for content_type, expected in [
        ("all", EXPECTED_PROFILES.values()),
        *((name, [row]) for name, row in EXPECTED_PROFILES.items()),
    ]:
        viewing_profile_from_logs(
            spark,
            str(project),
            content_type=content_type,
            output=str(tmp_path / "out"),
            **SINGLE_DAY_RANGE,
        )
        assert_same_rows(Table(spark, str(tmp_path / "out")).read(), expected)
    assert {
        path: path.stat().st_mtime_ns for path in project.rglob("*")
    } == mtimes_before


@pytest.mark.parametrize("content_type", ["all", "vod"])
def test_event_detail_includes_all_plays_regardless_of_content_type(
    spark, project, content_type
):
    assert_same_rows(
        event_detail_from_logs(
            spark, str(project), content_type=content_type, **SINGLE_DAY_RANGE
        ),
        [
            ("u1", "c1", 10.0, 1.0, 15, "Hindi"),
            ("u1", "c1", 20.0, 1.0, 17, "Hindi"),
            ("u2", "c2", 5.0, 1.0, 17, "Telugu"),
            ("u3", "c3", 15.0, 1.0, 18, "Tamil"),
        ],
    )


@pytest.mark.parametrize("job", JOBS)
def test_ties_break_by_folder_then_file_name_then_line(
    spark, tmp_path, job, either_route
):
    write_log(tmp_path, "20230102", "events_A.csv", [event(language="later day")] * 50)
    write_log(
        tmp_path, "20230101", "events_a!.csv", [event(language="later name")] * 20
    )
    write_log(
        tmp_path,
        "20230101",
        "events_a b.csv",
        [event(language="winner"), event(language="later line")],
    )
    result = job(spark, str(tmp_path), start=date(2023, 1, 1), end=date(2023, 1, 2))
    assert {row[LANGUAGE_COLUMN] for row in result.collect()} == {"winner"}


@pytest.mark.parametrize("job", JOBS)
def test_invalid_arguments_fail_before_reading(spark, tmp_path, job):
    with pytest.raises(ValueError, match=r"^Invalid content type\.$"):
        job(spark, str(tmp_path), content_type="bad_type", **SINGLE_DAY_RANGE)
    with pytest.raises(FileNotFoundError, match="^overall_events folder not present$"):
        job(spark, str(tmp_path), **SINGLE_DAY_RANGE)
    (tmp_path / "events" / "overall_events").mkdir(parents=True)
    with pytest.raises(FileNotFoundError, match="^overall_events folder is empty$"):
        job(spark, str(tmp_path), **SINGLE_DAY_RANGE)


@pytest.mark.parametrize(
    "job, columns", [*zip(JOBS, [PROFILE_COLUMNS, DETAIL_COLUMNS])]
)
def test_date_range_without_files_writes_empty_table(
    spark, project, tmp_path, job, columns
):
    result = job(
        spark,
        str(project),
        start=date(2024, 1, 1),
        end=date(2024, 1, 2),
        output=str(tmp_path / "out"),
    )
    assert result.isEmpty() and tuple(result.columns) == columns


def test_strict_mode_error_includes_file_name(spark, project):
    write_log(project, "20230101", "events_broken.csv", [event(value="abc")])
    with pytest.raises(InvalidEventError, match="events_broken.csv.*value: 'abc'"):
        viewing_profile_from_logs(spark, str(project), strict=True, **SINGLE_DAY_RANGE)


def read_stored_viewers(store: EventStore) -> list[tuple]:
    return sorted(
        (row.folder_date.day, row.userid) for row in store.events.read().collect()
    )


def test_load_overwrites_only_partitions_with_new_files(spark, tmp_path):
    store = EventStore(spark, str(tmp_path / "store"))
    store.start_from(
        make_events_df(
            spark, [event("old", folder_date=date(2023, 1, day)) for day in (1, 2, 3)]
        )
    )
    unchanged_partition = store.events.folders()[0]
    write_log(tmp_path, "20230102", "events_a.csv", [event("new")] * 2)
    write_file(tmp_path, "temp_20230103_00001", "events_a.csv", "")
    assert store.load_logs(str(tmp_path)) == [date(2023, 1, 2), date(2023, 1, 3)]
    assert read_stored_viewers(store) == [(1, "old"), (2, "new"), (2, "new")]
    assert unchanged_partition in store.events.folders()

    assert store.load_logs(str(tmp_path)) == []
    write_log(tmp_path, "20230102", "events_b.csv", [event("late")])
    assert store.load_logs(str(tmp_path)) == [date(2023, 1, 2)]
    assert read_stored_viewers(store) == [
        (1, "old"),
        (2, "late"),
        (2, "new"),
        (2, "new"),
    ]
    assert store.loaded_files.read().count() == 3


def test_reloads_day_with_fewer_files_but_retains_day_with_no_files(spark, tmp_path):
    day_by_name = {"a": "20230101", "b": "20230101", "c": "20230102"}
    files = [
        write_log(tmp_path, day, f"events_{name}.csv", [event(name)])
        for name, day in day_by_name.items()
    ]
    store = EventStore(spark, str(tmp_path / "store"))
    store.load_logs(str(tmp_path))
    for file in files[1:]:
        file.unlink()
    assert store.load_logs(str(tmp_path)) == [date(2023, 1, 1)]
    assert read_stored_viewers(store) == [(1, "a"), (2, "c")]


def test_event_store_tie_breaking_matches_source_logs(spark, configure, tmp_path):
    configure({"spark.sql.files.maxPartitionBytes": 3000})
    for name, num_viewers, header in (
        ("a", 5, LOG_HEADER[::-1]),
        ("b", 20, LOG_HEADER),
        ("c", 200, LOG_HEADER[:13]),
    ):
        events = [
            event(f"u{n}", language=f"{name}{repeat}")
            for repeat in range(3)
            for n in range(num_viewers)
        ]
        write_log(tmp_path, "20230101", f"events_{name}.csv", events, header)
    store = EventStore(spark, str(tmp_path / "store"))
    store.load_logs(str(tmp_path))
    profile_df = viewing_profile(clean_events(store.read()))
    assert_same_rows(
        profile_df, viewing_profile_from_logs(spark, str(tmp_path), **SINGLE_DAY_RANGE)
    )
    assert_same_rows(
        profile_df.groupBy(LANGUAGE_COLUMN).count(),
        [("a0", 5), ("b0", 15), ("c0", 180)],
    )


@pytest.mark.parametrize("commit", [2, 3])
def test_interrupted_load_can_be_retried(spark, tmp_path, commit):
    write_log(tmp_path, "20230102", "events_a.csv", [event("new")])
    with pytest.raises(Stopped), stop_at_commit(commit):
        EventStore(spark, str(tmp_path / "store")).load_logs(str(tmp_path))
    store = EventStore(spark, str(tmp_path / "store"))
    store.load_logs(str(tmp_path))
    assert read_stored_viewers(store) == [(2, "new")]


def test_cli_writes_profile(spark, project, tmp_path, capsys):
    date_args = ["--start", "2023-01-01", "--end", "2023-01-01"]
    main(
        [
            "profile",
            str(project),
            *date_args,
            "--content-type",
            "movie",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_same_rows(
        spark.read.parquet(capsys.readouterr().out.split()[-1]),
        [EXPECTED_PROFILES["movie"]],
    )


def test_cli_reports_invalid_content_type(spark, project, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "detail",
                str(project),
                "--start",
                "2023-01-01",
                "--end",
                "2023-01-01",
                "--content-type",
                "series",
            ]
        )
    assert "Invalid content type." in capsys.readouterr().err


def test_cli_ingests_each_file_once(spark, project, tmp_path):
    for _ in range(2):
        main(["ingest", str(project), str(tmp_path / "plays")])
    assert IngestedPlays(spark, str(tmp_path / "plays")).read().count() == 4


def test_cli_runs_audit_load_and_query_commands(
    spark, project, tmp_path, odd_dir, capsys
):
    main(["audit", "headers", str(project)])
    main(
        ["audit", "files", str(project), "--start", "2024-01-01", "--end", "2024-01-01"]
    )
    main(["load", str(project), str(tmp_path / "store")])
    main(["query", "active_viewers", odd_dir])
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("standard", "out_of_range", "Loaded: 2023-01-01", "viewers_28d")
    )
