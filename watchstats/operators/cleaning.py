"""Parse raw, all-string events into typed plays, and report incomplete events and unparseable fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import has_language
from watchstats.functions.numbers import parse_usage
from watchstats.functions.properties import is_dict_literal, with_property
from watchstats.functions.times import (
    LOCAL_OFFSET_MINUTES,
    parse_event_time,
    to_local_time,
)
from watchstats.schema import (
    ANY_TYPE,
    PROPERTIES_COLUMN,
    LANGUAGE_COLUMN,
    ORDER_COLUMN,
    validate_content_type,
)


class InvalidEventError(ValueError):
    """Raised in strict mode when a number, timestamp or property bag cannot be parsed."""


def clean_events(
    events: DataFrame,
    *,
    offset_minutes: int = LOCAL_OFFSET_MINUTES,
    dialect: str = "python",
    strict: bool = False,
) -> DataFrame:
    """Convert raw events into plays and extract the audio language of each.

    A play is an event with a viewer, a content type and a valid timestamp. Duplicate events are kept, as are events
    with no title or usage. Unused columns pass through unchanged. With `strict`, all events are validated first and an
    unparseable field raises `InvalidEventError`.
    """
    if strict:
        validate_parseable(events)
    return with_property(
        drop_incomplete(parse_events(events, offset_minutes)),
        LANGUAGE_COLUMN,
        dialect=dialect,
    )


def rename_fields(events: DataFrame) -> DataFrame:
    """Rename the viewer and usage columns to match the profile schema."""
    return events.withColumnsRenamed({"userid": "user_id", "value": "mou"})


def parse_events(
    events: DataFrame, offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> DataFrame:
    """Derive `user_id`, numeric `mou`, the play counter `streams`, `local_time` and `hour_segment` for every event."""
    return (
        rename_fields(events)
        .withColumn(
            "local_time",
            _pushdown_barrier(
                to_local_time(parse_event_time(F.col("ts")), offset_minutes)
            ),
        )
        .withColumns(
            {
                "mou": parse_usage(F.col("mou")),
                "streams": F.lit(1.0),
                "hour_segment": F.hour("local_time"),
            }
        )
    )


def drop_incomplete(parsed_events: DataFrame) -> DataFrame:
    """Drop parsed events with a null viewer, content type or timestamp."""
    return parsed_events.filter(
        "user_id IS NOT NULL AND content_type IS NOT NULL AND local_time IS NOT NULL"
    )


def matches_content_type(content_type: str) -> Column:
    """Return a predicate for plays of the given type. `all` matches every play, including types with no profile."""
    validate_content_type(content_type)
    return (
        F.lit(True)
        if content_type == ANY_TYPE
        else F.col("content_type") == content_type
    )


def filter_known_language(plays: DataFrame) -> DataFrame:
    """Keep the plays whose own language is neither null nor empty."""
    return plays.withColumn(
        LANGUAGE_COLUMN, _pushdown_barrier(F.col(LANGUAGE_COLUMN))
    ).filter(has_language())


def find_incomplete_events(events: DataFrame) -> DataFrame:
    """Return the raw events that cleaning drops, unchanged, with every applicable rejection reason in `reasons`."""
    ts = F.col("ts")
    rejection_rules = {
        "no_user": F.col("userid").isNull(),
        "no_content_type": F.col("content_type").isNull(),
        "no_time": ts.isNull(),
        "bad_time": ts.isNotNull() & parse_event_time(ts).isNull(),
    }
    reasons = [
        F.when(condition, reason) for reason, condition in rejection_rules.items()
    ]
    return events.filter(F.coalesce(*reasons).isNotNull()).withColumn(
        "reasons", F.array_compact(F.array(*reasons))
    )


def find_unparseable_fields(events: DataFrame) -> DataFrame:
    """Return one row per number, timestamp or property bag that cleaning silently parses to null.

    Each row holds the event, `field_name` and `raw_text`. Null fields, empty fields and a usage of NaN count as missing
    rather than unparseable.
    """
    failure_conditions = {
        "value": parse_usage(F.col("value")).isNull()
        & (F.lower(F.trim("value")) != "nan"),
        "ts": parse_event_time(F.col("ts")).isNull(),
        PROPERTIES_COLUMN: ~is_dict_literal(F.col(PROPERTIES_COLUMN)),
    }
    error_structs = [
        F.struct(
            F.lit(field_name).alias("field_name"),
            F.when(condition, F.col(field_name)).alias("raw_text"),
        )
        for field_name, condition in failure_conditions.items()
    ]
    return events.select("*", F.inline(F.array(*error_structs))).filter(
        F.col("raw_text") != ""
    )


def validate_parseable(events: DataFrame) -> None:
    """Raise `InvalidEventError` if any field is unparseable, reporting one example."""
    error = (
        find_unparseable_fields(events)
        .select(ORDER_COLUMN, "field_name", "raw_text")
        .first()
    )
    if error:
        raise InvalidEventError(
            f"Event {error[ORDER_COLUMN]} has an unreadable {error.field_name}: {error.raw_text!r}"
        )


def _pushdown_barrier(column: Column) -> Column:
    """Wrap `column` in a single-row generator, so Catalyst cannot inline the expression into a downstream filter."""
    return F.explode(F.array(column))
