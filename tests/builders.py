"""Builders for small test inputs. All viewers, titles and log lines are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from watchstats.operators.cleaning import clean_events
from watchstats.schema import EVENT_FIELDS, LANGUAGE_COLUMN, LOG_HEADER

EVENT_SCHEMA = pa.schema(
    {
        "event_order": pa.int64(),
        "folder_date": pa.date32(),
        **dict.fromkeys(EVENT_FIELDS, pa.string()),
    }
)
HEADER_LINE = "\t".join(LOG_HEADER)
CATALOGUE_DDL = "entry_id long, content_id string, genres array<string>, series_id long, episode_no int"
REQUEST_DDL = "request_id long, start_date date, end_date date, content_type string"


def table(rows: Iterable[Sequence], ddl: str) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return spark.createDataFrame(table(rows, ddl))


def event(user="ann", title="t1", value="1", language="English", **fields) -> dict:
    """Build a valid raw event. Any field can be overridden by keyword."""
    return {
        "folder_date": date(2023, 1, 1),
        "userid": user,
        "content_id": title,
        "content_type": "movie",
        "value": value,
        "ts": "2023-01-01T10:00:00",
        "additionalproperties": repr({LANGUAGE_COLUMN: language}),
        **fields,
    }


def make_event_table(events: Iterable[dict]) -> pa.Table:
    """Build an Arrow table of events, with `event_order` defaulting to each event's position in the input."""
    return pa.Table.from_pylist(
        [{"event_order": i, **row} for i, row in enumerate(events)], EVENT_SCHEMA
    )


def make_events_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_event_table(events))


def make_plays_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return clean_events(make_events_df(spark, events))


def log_line(row: dict, header: Sequence[str] = LOG_HEADER) -> str:
    return "\t".join(row.get(name.lower()) or "" for name in header)


def write_log(
    project_dir: Path,
    day: str,
    filename: str,
    events: Iterable[dict],
    header: Sequence[str] = LOG_HEADER,
) -> Path:
    """Write a log file to the daily folder for `day`, given as YYYYMMDD."""
    lines = ["\t".join(header), *(log_line(row, header) for row in events)]
    return write_file(
        project_dir,
        f"temp_{day}_00001",
        filename,
        "".join(f"{line}\n" for line in lines),
    )


def write_file(project_dir: Path, folder: str, filename: str, text: str) -> Path:
    path = project_dir / "events" / "overall_events" / folder / filename
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return path
