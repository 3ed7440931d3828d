"""Tests for cleaning raw events into plays. The malformed fields are synthetic test data."""

import pytest

from tests.builders import event, make_events_df, make_plays_df
from tests.comparison import assert_same_rows
from watchstats.operators.cleaning import (
    InvalidEventError,
    clean_events,
    find_incomplete_events,
    find_unparseable_fields,
)
from watchstats.schema import LANGUAGE_COLUMN


def test_only_user_content_type_and_timestamp_are_required(spark):
    valid_events = [
        event(title=None),
        event(value="abc"),
        event(additionalproperties=None),
        event(user="NA"),
        event(user=""),
    ]
    multi_error_event = event(user=None, content_type=None, ts="junk")
    invalid_events = [
        event(user=None),
        event(content_type=None),
        event(ts=None),
        multi_error_event,
    ]
    events_df = make_events_df(spark, valid_events + invalid_events)
    assert_same_rows(
        clean_events(events_df).select("event_order"), [(n,) for n in range(5)]
    )
    assert_same_rows(
        find_incomplete_events(events_df).select("event_order", "reasons"),
        [
            (5, ["no_user"]),
            (6, ["no_content_type"]),
            (7, ["no_time"]),
            (8, ["no_user", "no_content_type", "bad_time"]),
        ],
    )


def test_casts_types_and_preserves_other_columns(spark):
    play = make_plays_df(
        spark, [event(value="12.5", language="Hindi", device="tv")]
    ).first()
    assert (play.user_id, play.mou, play.streams, play.hour_segment) == (
        "ann",
        12.5,
        1.0,
        15,
    )
    assert (play[LANGUAGE_COLUMN], play.device) == ("Hindi", "tv")


def test_utc_offset_and_dialect_are_configurable(spark):
    events_df = make_events_df(
        spark,
        [event(additionalproperties='{"selectedAudioLanguage": "Hindi", "hd": true}')],
    )
    assert clean_events(events_df).select("hour_segment", LANGUAGE_COLUMN).first() == (
        15,
        "",
    )
    plays_df = clean_events(events_df, offset_minutes=-300, dialect="json")
    assert plays_df.select("hour_segment", LANGUAGE_COLUMN).first() == (5, "Hindi")


@pytest.mark.parametrize("field", ["value", "ts", "additionalproperties"])
def test_strict_mode_error_names_unparseable_field(spark, field):
    with pytest.raises(
        InvalidEventError, match=f"Event 1 has an unreadable {field}: 'junk'"
    ):
        clean_events(
            make_events_df(spark, [event(), event(user=None, **{field: "junk"})]),
            strict=True,
        )


def test_missing_fields_are_not_errors(spark):
    incomplete_events = [
        event(value="nAn"),
        event(value="", additionalproperties="{}"),
        event(value=None, ts=""),
    ]
    events_df = make_events_df(spark, incomplete_events)
    assert find_unparseable_fields(events_df).isEmpty()
    assert clean_events(events_df, strict=True).count() == 2
