"""Quarantine invalid input so that it can be repaired and reloaded. A rerun overwrites the tables."""

from pyspark.sql import DataFrame

from watchstats.operators.cleaning import clean_events, find_incomplete_events
from watchstats.reports.landing import ragged_lines
from watchstats.schema import PLAY_COLUMNS
from watchstats.sources.tables import Table


def quarantine_events(events: DataFrame, path: str) -> tuple[Table, Table]:
    """Write each event to exactly one table: `plays`, or `quarantine` with all its fields and the rejection reasons."""
    plays = Table(events.sparkSession, f"{path}/plays")
    quarantine = Table(events.sparkSession, f"{path}/quarantine")
    quarantine.replace(find_incomplete_events(events))
    plays.replace(clean_events(events).select(*PLAY_COLUMNS))
    return plays, quarantine


def quarantine_lines(lines: DataFrame, path: str) -> Table:
    """Quarantine the log lines whose field count does not match their header."""
    table = Table(lines.sparkSession, path)
    table.replace(ragged_lines(lines))
    return table
