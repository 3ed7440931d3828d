"""The two main jobs: build the viewing profile or the labelled plays from a date range of daily log folders.

Extra keyword arguments control how files are read (`same_name`, `align_by_name`; see `read_event_logs`) and how events
are cleaned (`offset_minutes`, `dialect`, `strict`; see `clean_events`).
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from watchstats.operators.cleaning import clean_events
from watchstats.operators.profile import event_detail, viewing_profile
from watchstats.schema import (
    ANY_TYPE,
    DETAIL_COLUMNS,
    ORDER_COLUMN,
    validate_content_type,
)
from watchstats.scratch import materialize
from watchstats.sources.event_logs import read_event_logs
from watchstats.sources.tables import Table


def viewing_profile_from_logs(
    spark: SparkSession,
    project_dir: str,
    *,
    start: date,
    end: date,
    content_type: str = ANY_TYPE,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Build the viewing profile for one content type. If `output` is set, overwrite the table at that path."""
    validate_content_type(content_type)
    plays = _read_plays(spark, project_dir, start, end, **options)
    return _write_output(viewing_profile(plays, content_type), output)


def event_detail_from_logs(
    spark: SparkSession,
    project_dir: str,
    *,
    start: date,
    end: date,
    content_type: str = ANY_TYPE,
    output: str | None = None,
    **options,
) -> DataFrame:
    """Label each play with the dominant language of its viewer-title pair, for deep-link analysis.

    If `output` is set, overwrite the table at that path. `content_type` is validated so that both jobs accept the same
    requests, but it is not used as a filter.
    """
    validate_content_type(content_type)
    plays = _read_plays(spark, project_dir, start, end, **options)
    # Labelling scans the plays more than once, and a narrow Parquet copy is far cheaper to scan than the text logs.
    return _write_output(
        event_detail(materialize(plays.select(ORDER_COLUMN, *DETAIL_COLUMNS))).drop(
            ORDER_COLUMN
        ),
        output,
    )


def _read_plays(
    spark: SparkSession,
    project_dir: str,
    start: date,
    end: date,
    same_name: str = "latest",
    align_by_name: bool = True,
    **cleaning_options,
) -> DataFrame:
    events = read_event_logs(
        spark,
        project_dir,
        start=start,
        end=end,
        same_name=same_name,
        align_by_name=align_by_name,
    )
    return clean_events(events, **cleaning_options)


def _write_output(df: DataFrame, output: str | None) -> DataFrame:
    if output is None:
        return df
    table = Table(df.sparkSession, output)
    table.replace(df)
    return table.read()
