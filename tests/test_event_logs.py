"""Tests for reading the landing folder. All files, including the malformed ones, are synthetic."""

import random
from datetime import date
from unittest.mock import patch

import pyarrow as pa
import pytest
from py4j.protocol import CALL_COMMAND_NAME

from tests.builders import HEADER_LINE, event, log_line, write_file, write_log
from tests.comparison import assert_same_rows
from tests.odd_data import make_edge_case_log_files
from watchstats.reports.landing import day_coverage, header_drift
from watchstats.schema import EVENT_FIELDS, LOG_HEADER
from watchstats.scratch import materialize
from watchstats.sources import event_logs
from watchstats.sources.datasets import log_lines
from watchstats.sources.event_logs import HeaderMismatchError, read_event_logs
from watchstats.sources.log_files import resolve_landing_folder, list_files
from watchstats.sources.log_lines import read_log_lines

JANUARY_RANGE = {"start": date(2023, 1, 1), "end": date(2023, 1, 3)}


def viewers(spark, project_dir, **options) -> list[str]:
    events = read_event_logs(spark, str(project_dir), **{**JANUARY_RANGE, **options})
    return [row.userid for row in events.orderBy("event_order").collect()]


def test_date_range_is_inclusive_and_skips_missing_days(spark, tmp_path):
    for day in ("20221231", "20230101", "20230103", "20230104"):
        write_log(
            tmp_path, day, f"events_{day}.csv", [event(user=day, ts="1999-01-01")]
        )
    for folder in ("temp_20230101_00002", "temp_20230102_00001_old", "temp_00001"):
        write_file(tmp_path, folder, "events_stray.csv", f"{HEADER_LINE}\nstray\n")
    assert viewers(spark, tmp_path) == ["20230101", "20230103"]


def test_only_event_files_are_read(spark, tmp_path):
    for name in (
        "events_a.csv",
        "old_events_a.csv",
        "events_a.csv.bak",
        "Events_a.CSV",
        "events_dir.csv/events_b.csv",
    ):
        write_log(tmp_path, "20230101", name, [event(user=name)])
    assert viewers(spark, tmp_path) == ["events_a.csv"]


def test_special_characters_in_paths_are_treated_literally(spark, tmp_path):
    project_dir = tmp_path / "my [project] 100%"
    names = sorted(
        f"events_{suffix}.csv"
        for suffix in ("a b", "a+b", "a%20b", "[ab]", "{a,b}", "*", "é", "🍿", "#?")
    )
    for name in names:
        write_log(project_dir, "20230101", name, [event(user=name)])
    events = read_event_logs(spark, str(project_dir)).orderBy("event_order")
    assert [(row.file_name, row.userid) for row in events.collect()] == [
        (name, name) for name in names
    ]


def test_duplicate_file_names_keep_latest_file_even_if_empty(spark, tmp_path):
    for day, name in (("01", "a"), ("02", "a"), ("04", "a"), ("01", "b")):
        write_log(
            tmp_path, f"202301{day}", f"events_{name}.csv", [event(user=name + day)]
        )
    write_file(tmp_path, "temp_20230103_00001", "events_b.csv", "")
    assert viewers(spark, tmp_path) == ["a02"]
    assert viewers(spark, tmp_path, same_name="keep_all") == ["a01", "b01", "a02"]
    with pytest.raises(ValueError, match="same_name"):
        viewers(spark, tmp_path, same_name="first")


def test_columns_align_by_header_name_unless_disabled(spark, tmp_path):
    write_log(
        tmp_path,
        "20230101",
        "events_a.csv",
        [event(user="a", device="tv", updated_type="Clip")],
    )
    assert viewers(spark, tmp_path, align_by_name=False) == ["a"]
    write_log(
        tmp_path,
        "20230101",
        "events_b.csv",
        [event(user="b", device="tv")],
        header=LOG_HEADER[::-1],
    )
    bad_header_text = "Device\tuserid\tuserid\tupdated_type\ntv\tc\tsecond\tClip\n"
    write_file(tmp_path, "temp_20230101_00001", "events_c.csv", bad_header_text)
    assert_same_rows(
        read_event_logs(spark, str(tmp_path)).select(
            "userid", "device", "updated_type"
        ),
        [("a", "tv", "Clip"), ("b", "tv", None), ("c", None, None)],
    )
    with pytest.raises(HeaderMismatchError, match="events_b.csv"):
        viewers(spark, tmp_path, align_by_name=False)


def test_parses_quotes_blank_lines_and_ragged_rows(spark, tmp_path):
    expected_by_line = {
        'NA\t"a\tb ""c"""': ("NA", 'a\tb "c"'),
        ' x \t{"k": "", "q": "\\""}': (" x ", '{"k": "", "q": "\\""}'),
        '""\tnull': (None, "null"),
        "#short": ("#short", None),
        "long\ttv\tsurplus": ("long", "tv"),
        "userid\tdevice": ("userid", "device"),
    }
    text = "\r\n".join(["\ufeff", "userid\tdevice", "", " \t ", *expected_by_line])
    write_file(tmp_path, "temp_20230101_00001", "events_a.csv", text)
    assert_same_rows(
        read_event_logs(spark, str(tmp_path)).select("userid", "device"),
        expected_by_line.values(),
    )


def test_random_fields_round_trip_with_and_without_column_pruning(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        [
            "".join(rng.choices("aé🍿 \"'\\#,\t\x00", k=rng.randrange(4)))
            for _ in range(3)
        ]
        for _ in range(3000)
    ]

    def serialize_field(field: str) -> str:
        needs_quotes = "\t" in field or field.startswith('"')
        return (
            '"' + field.replace('"', '""') + '"'
            if needs_quotes or rng.random() < 0.3
            else field
        )

    extra_fields = [["x"]] * (len(rows) - 1) + [["x"] * 30_000]
    lines = [
        "\t".join([*map(serialize_field, row), *extra])
        for row, extra in zip(rows, extra_fields)
    ]
    write_file(
        tmp_path,
        "temp_20230101_00001",
        "events_a.csv",
        "\n".join(["userid\tdevice\tts", *lines]),
    )
    events = read_event_logs(spark, str(tmp_path))
    assert_same_rows(
        events.select("userid", "device", "ts"),
        [[field or None for field in row] for row in rows],
    )
    assert_same_rows(events.select("ts"), [[row[2] or None] for row in rows])


def test_malformed_lines_yield_one_row_each_and_match_audit_count(spark, tmp_path):
    lines = ["\x00\x00", "\x1a", "\x01\t\x02", "wide" + "\tx" * 70_000, "last"]
    write_file(
        tmp_path,
        "temp_20230101_00001",
        "events_a.csv",
        "\n".join([HEADER_LINE, *lines]),
    )
    assert viewers(spark, tmp_path) == [line.split("\t")[0] for line in lines]
    coverage = day_coverage(read_log_lines(spark, str(tmp_path)), **JANUARY_RANGE)
    assert sum(day.lines_read for day in coverage.collect()) == len(lines)


def test_drops_only_first_header_occurrence_per_file_in_a_partition(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": 2,
            "spark.sql.files.minPartitionNum": 1,
        }
    )
    for count in range(1, 6):
        write_file(
            tmp_path,
            "temp_20230101_00001",
            f"events_{count}.csv",
            "\n\n" + "userid\n" * count,
        )
    assert viewers(spark, tmp_path) == ["userid"] * (1 + 2 + 3 + 4)


def test_filter_excluding_header_does_not_drop_first_event(spark, tmp_path):
    write_log(tmp_path, "20230101", "events_a.csv", [event("ann"), event("ann")])
    filtered_df = (
        read_event_logs(spark, str(tmp_path)).filter("userid = 'ann'").select("userid")
    )
    assert filtered_df.count() == materialize(filtered_df).count() == 2


def test_file_listing_avoids_per_file_jvm_calls(spark, tmp_path):
    for i in range(1000):
        write_file(tmp_path, "temp_20230101_00001", f"events_{i}.csv", "")
    client = spark.sparkContext._gateway._gateway_client
    with patch.object(
        client, "send_command", wraps=client.send_command
    ) as send_command_spy:
        files = list_files(spark, resolve_landing_folder(spark, str(tmp_path)))
    jvm_calls = [
        call
        for call in send_command_spy.call_args_list
        if call.args[0].startswith(CALL_COMMAND_NAME)
    ]
    assert files.count() == 1000 and 0 < len(jvm_calls) < 200


def test_order_and_line_numbers_are_preserved_across_file_splits(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    events = [event(user=f"viewer {n}") for n in range(300)]
    write_log(tmp_path, "20230101", "events_a.csv", events)
    assert viewers(spark, tmp_path) == [row["userid"] for row in events]
    expected_lines = enumerate([HEADER_LINE, *map(log_line, events)], start=1)
    assert_same_rows(
        read_log_lines(spark, str(tmp_path)).select("line_no", "line"), expected_lines
    )


@pytest.mark.parametrize(
    "start, end",
    [(date(2024, 1, 1), date(2024, 1, 9)), (date(2023, 1, 2), date(2022, 12, 30))],
)
def test_date_range_without_files_returns_empty_dataframe(spark, tmp_path, start, end):
    write_log(tmp_path, "20230101", "events_a.csv", [event()])
    events = read_event_logs(spark, str(tmp_path), start=start, end=end)
    assert events.isEmpty() and events.columns == [
        "event_order",
        "folder_date",
        "file_name",
        *EVENT_FIELDS,
    ]


@pytest.fixture(scope="module")
def odd_project(tmp_path_factory) -> str:
    project_dir = tmp_path_factory.mktemp("project")
    for (folder, name), lines in make_edge_case_log_files().items():
        write_file(
            project_dir,
            folder,
            name,
            "".join(f"{line}\n" for line in lines if line is not None),
        )
    return str(project_dir)


def test_header_detection_falls_back_when_arrow_cannot_open_files(
    spark, odd_project, monkeypatch
):
    expected = read_event_logs(spark, odd_project).drop("event_order").collect()
    monkeypatch.setattr(
        event_logs, "first_lines", lambda paths: pa.nulls(len(paths), pa.string())
    )
    assert_same_rows(read_event_logs(spark, odd_project).drop("event_order"), expected)


def test_landing_folder_audits_match_archive_audits(spark, odd_project, odd_dir):
    landing_df = read_log_lines(spark, odd_project)
    archived_df = log_lines(spark, odd_dir)
    date_range = (date(2025, 3, 30), date(2025, 4, 10))
    assert_same_rows(header_drift(landing_df), header_drift(archived_df))
    assert_same_rows(
        day_coverage(landing_df, *date_range), day_coverage(archived_df, *date_range)
    )
