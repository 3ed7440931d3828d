"""Generate a small test dataset with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately malformed timestamps, numbers, property bags and log lines.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import CATALOGUE_DDL, HEADER_LINE, make_event_table, table
from watchstats.schema import LANGUAGE_COLUMN, LOG_HEADER

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
NAMES = ["", "NA", "null", "Ann", "ann ", "é", "e\u0301", "\uff5e", "🍿"]
LANGUAGES = ["English", "english", "Hindi", "Лумари", "\uff5e", "🍿", "", None]
VALUES = [
    "1",
    "1.0",
    "2",
    "2",
    " 3 ",
    "0",
    "-0.0",
    "-2",
    "0.25",
    "2e0",
    "NaN",
    "nan",
    "12,5",
    "1e999",
    "inf",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "2025-02-30T10:00:00",
    "2025-03-01T24:00:00",
    "10:00:00",
    "2025-03-01Z",
    "1739049344011",
    "",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    "1970-01-01",
    "1969-12-31T18:29:59.5",
    "2035-01-01 00:00Z",
    " 2025-03-09T02:30:00.123456789-04:00 ",
]
EDGE_CASE_BAGS = [
    None,
    "",
    "{}",
    "[1, 2]",
    "{'quality': '', 'quality': 'hd', 'subtitle': None}",
    "{'selectedAudioLanguage': 'Hindi', 'cut': 'of",
    '{"selectedAudioLanguage": "Hindi", "hd": true}',
    "{u'selectedAudioLanguage': u'Falor\\u00e9', 0: (1, 2),}",
    "{'previous': {'selectedAudioLanguage': 'Hindi'}, 'selectedaudiolanguage': 'English'}",
]
HEADERS = [
    LOG_HEADER,
    LOG_HEADER[::-1],
    LOG_HEADER[:13],
    ("build", *LOG_HEADER, "", "userid", "build"),
]


def make_edge_case_events(count: int, seed: int = 0) -> list[dict]:
    """Generate raw events skewed towards one user (over a third of the rows), with many gaps of exactly 30 minutes."""
    rng = random.Random(seed)
    events = []
    for _ in range(count):
        folder_date = date(2025, 2, 1) + timedelta(
            rng.choice([0, 1, 7, 27, 28, 29, 30, 35, 36, 43, 44, 50, 57, 58])
        )
        event_time = datetime(
            folder_date.year, folder_date.month, folder_date.day, 17
        ) + timedelta(minutes=30 * rng.randrange(9))
        event_time += timedelta(
            days=rng.choice([0, 0, 0, 0, -2, -3, 1]), microseconds=rng.choice([0, 0, 1])
        )
        fields = {
            "userid": (
                "guest" if rng.random() < 0.4 else rng.choice([*NAMES, *"uvwxyz", None])
            ),
            "content_id": (
                "hit"
                if rng.random() < 0.35
                else rng.choice([*NAMES, *"abcdefghijkl", None])
            ),
            "content_type": rng.choice(
                [
                    "movie",
                    "movie",
                    "movie",
                    "tvepisode",
                    "vod",
                    "live",
                    "Movie ",
                    "",
                    None,
                ]
            ),
            "value": rng.choice(VALUES),
            "ts": (
                event_time.isoformat()
                if rng.random() < 0.88
                else rng.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
            ),
            "additionalproperties": rng.choice(
                [repr({LANGUAGE_COLUMN: language}) for language in LANGUAGES] * 3
                + EDGE_CASE_BAGS
            ),
            "originmedium": rng.choice(["push", "", *[None] * 8]),
            "originsource": rng.choice(["mail.example", None]),
            "originname": rng.choice(["premiere", None]),
            "trackingid": rng.choice([f"k{rng.randrange(60)}", *[None] * 25]),
            "device": rng.choice(["tv", "phone", "", None]),
            "tabname": rng.choice(["home", None]),
            "carouselid": rng.choice(["rail", "", None]),
            "carouselposition": rng.choice(["1", "02", "-1", "x", None]),
            "contentposition": rng.choice(
                ["1", "01", " 1", "1\n", "٣", "9999999999", None]
            ),
        }
        is_duplicate = events and rng.random() < 0.1
        events.append(
            {
                **(rng.choice(events) if is_duplicate else fields),
                "folder_date": folder_date,
            }
        )
    event_orders = rng.sample(range(-(2**40), 2**40), count)
    return [{**row, "event_order": order} for row, order in zip(events, event_orders)]


def make_edge_case_log_files(seed: int = 0) -> dict[tuple[str, str], list[str | None]]:
    """Generate the lines of each log file in a landing directory, keyed by (folder, file name)."""
    rng = random.Random(seed)
    events = [
        {**row, "contentposition": "1"} for row in make_edge_case_events(40, seed)
    ]

    def make_line(header: tuple[str, ...], quoted: bool) -> str:
        row = {**rng.choice(events), "tabname": 'a\t"b"' if quoted else 'a "b"\\'}
        fields = [row.get(name.lower()) or "" for name in header]
        if quoted:
            fields = ['"' + field.replace('"', '""') + '"' for field in fields]
        return "\t".join(
            rng.choice([fields] * 8 + [fields[:-2], [*fields, "", "surplus"]])
        )

    def make_file_lines() -> list[str | None]:
        header = rng.choice(HEADERS)
        quoted = rng.random() < 0.3
        line_ending = rng.choice(["", "\r"])
        header_line = "\t".join(f'"{name}"' if quoted else name for name in header)
        leading_lines = rng.choice(
            [[header_line], [f"\ufeff{header_line}"], ["\ufeff", " \t", header_line]]
        )
        body = [make_line(header, quoted) for _ in range(rng.randrange(25))]
        body += rng.sample(
            [header_line, "", "\t\t", "same in many files", "same in many files"], 3
        )
        return [
            None,
            *(
                text + line_ending
                for text in leading_lines + rng.sample(body, len(body))
            ),
        ]

    folders = [
        f"temp_2025{month_day}_00001"
        for month_day in ("0329", "0330", "0401", "0405", "0410", "0411", "0431")
    ]
    folders += ["temp_20250402_00002", "temp_20250402_00001_old"]
    file_names = [
        f"events_{suffix}.csv" for suffix in ("a", "B", "a b+c%20", "[é]")
    ] + ["Events_a.csv", "events_a.csv.tmp"]
    files = {
        (folder, name): make_file_lines()
        for folder in folders
        for name in rng.sample(file_names, 4)
    }
    files["temp_20250406_00001", "events_B.csv"] = [None]
    files["temp_20250331_00001", "events_header_only.csv"] = [HEADER_LINE]
    return files


def make_edge_case_catalogue(seed: int = 0) -> pa.Table:
    """Generate a catalogue with drafts, duplicate titles, duplicate episode numbers and unnormalized genre lists."""
    rng = random.Random(seed)
    titles = [*NAMES, *"abcdefghij", "hit", "unplayed", None] * 2
    genres = [
        None,
        [],
        [None],
        ["drama"],
        ["drama", "Drama", "drama"],
        ["", None, "comedy"],
        ["comedy", "drama", "🍿"],
    ]
    entries = [
        (
            entry_id,
            title,
            rng.choice(genres),
            rng.choice([1, 1, 2, 2**40, None]),
            rng.choice([0, 1, 2, 3, 7, 9, None]),
        )
        for entry_id, title in zip(rng.sample(range(2**40), len(titles)), titles)
    ]
    return table(entries, CATALOGUE_DDL)


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    """Write the input tables to `output_dir` as Parquet. If `empty` is true, write the schemas with no rows."""
    rng = random.Random(1)
    events = make_edge_case_events(900)
    typed_plays = {
        "event_order": [row["event_order"] for row in events],
        "user_id": [row["userid"] for row in events],
        "content_id": [row["content_id"] for row in events],
        "mou": [rng.choice([0.0, -0.0, -1.5, 2.0, None, float("nan")]) for _ in events],
        "selectedaudiolanguage": [rng.choice(LANGUAGES) for _ in events],
    }
    log_lines = [
        {"folder": folder_name, "file_name": name, "line_no": 2 * n + 1, "line": text}
        for (folder_name, name), file_lines in make_edge_case_log_files().items()
        for n, text in enumerate(file_lines)
    ]
    dates = [
        None,
        date(1900, 1, 1),
        date(2025, 2, 2),
        date(2025, 2, 20),
        date(2025, 3, 8),
        date(2025, 3, 8),
        date.max,
    ]
    content_types = ["movie", "vod", "all", "all", "all", "Movie", None]
    requests = [
        dict(
            request_id=n - 2,
            start_date=rng.choice(dates),
            end_date=rng.choice(dates),
            content_type=rng.choice(content_types),
        )
        for n in range(40)
    ]
    tables = {
        "playback_events": make_event_table(events),
        "household_events": make_event_table(make_edge_case_events(300, seed=2)),
        "title_catalogue": make_edge_case_catalogue(),
        "typed_plays": pa.table(typed_plays),
        "log_lines": pa.Table.from_pylist(rng.sample(log_lines, len(log_lines))),
        "run_requests": pa.Table.from_pylist(requests),
    }
    for name, arrow_table in tables.items():
        pq.write_table(
            arrow_table.slice(0, 0) if empty else arrow_table,
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
