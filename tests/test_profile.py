import pytest
from pyspark.sql import functions as F

from tests.builders import event, make_plays_df
from tests.comparison import assert_same_rows
from watchstats.operators.profile import (
    event_detail,
    merge_profiles,
    build_mergeable_profile,
    build_profiles_by_type,
    aggregate_viewing_hours,
    viewing_profile,
)
from watchstats.plans.defaults import load_plays
from watchstats.schema import LANGUAGE_COLUMN, PAIR_KEYS, PROFILE_COLUMNS, PROFILE_TYPES


def test_output_schema(spark):
    assert viewing_profile(make_plays_df(spark, [])).dtypes == [
        ("content_id", "string"),
        ("user_id", "string"),
        (LANGUAGE_COLUMN, "string"),
        ("mou", "double"),
        ("streams", "double"),
        ("hour_segment", "int"),
    ]


@pytest.mark.parametrize("content_type", ["bad_type", "Movie", "all ", "live", None])
def test_rejects_invalid_content_type(spark, content_type):
    with pytest.raises(ValueError, match=r"^Invalid content type\.$"):
        viewing_profile(make_plays_df(spark, []), content_type)


def test_filtered_out_content_type_determines_language_but_is_not_counted(spark):
    plays = make_plays_df(
        spark,
        [event(value="5"), event(value="9", language="Hindi", content_type="trailer")],
    )
    assert_same_rows(
        viewing_profile(plays, "movie"), [("t1", "ann", "Hindi", 5.0, 1.0, 15)]
    )
    assert_same_rows(
        viewing_profile(plays, "all"), [("t1", "ann", "Hindi", 14.0, 2.0, 15)]
    )
    assert viewing_profile(plays, "vod").isEmpty()


def test_handles_missing_usage_title_or_properties(spark):
    events = [
        *[event(title="unmeasured", value=value) for value in (None, "abc")],
        *[event(title=None, value="2")] * 2,
        event(title="half measured", value="NaN"),
        event(title="half measured", value="1", language="Hindi"),
        event(title="no bag", value="1"),
        event(title="no bag", value="2", additionalproperties=None),
    ]
    assert_same_rows(
        viewing_profile(make_plays_df(spark, events)).select(
            "content_id", LANGUAGE_COLUMN, "mou", "streams"
        ),
        [
            ("unmeasured", None, 0.0, 2.0),
            (None, None, 4.0, 2.0),
            ("half measured", "Hindi", 1.0, 2.0),
            ("no bag", "", 3.0, 2.0),
        ],
    )


def test_hour_segment_is_most_frequent_hour_with_ties_broken_by_earliest(spark):
    late = {"ts": "2023-01-01T12:00:00"}
    early = {"ts": "2023-01-01T10:00:00", "value": "99"}
    events = [event(title="tie", **overrides) for overrides in (late, early)]
    events += [event(title="most", **overrides) for overrides in (late, early, late)]
    plays = make_plays_df(spark, events)
    assert_same_rows(
        viewing_profile(plays).select("content_id", "hour_segment"),
        [("tie", 15), ("most", 17)],
    )
    assert_same_rows(
        aggregate_viewing_hours(plays),
        [("tie", "ann", [15, 17], 15), ("most", "ann", [15, 17, 17], 17)],
    )


def test_aggregated_event_detail_matches_profile(spark, odd_dir):
    plays = load_plays(spark, odd_dir)
    detail_totals = (
        event_detail(plays).groupBy(*PAIR_KEYS, LANGUAGE_COLUMN).agg(F.sum("streams"))
    )
    assert_same_rows(
        detail_totals,
        viewing_profile(plays).select(*PAIR_KEYS, LANGUAGE_COLUMN, "streams"),
    )


def test_profile_is_independent_of_partitioning(spark, odd_dir):
    plays = load_plays(spark, odd_dir)
    assert_same_rows(viewing_profile(plays.repartition(13)), viewing_profile(plays))


def test_profiles_by_type_match_individually_built_profiles(spark, odd_dir):
    plays = load_plays(spark, odd_dir)
    expected = [
        (name, *row)
        for name in PROFILE_TYPES
        for row in viewing_profile(plays, name).collect()
    ]
    assert_same_rows(build_profiles_by_type(plays), expected)


def test_merged_partial_profiles_match_full_profile(spark, odd_dir):
    plays = load_plays(spark, odd_dir)
    in_first_split = F.xxhash64("event_order") > 0
    merged = merge_profiles(
        *[
            build_mergeable_profile(plays.filter(predicate))
            for predicate in (in_first_split, ~in_first_split)
        ]
    )
    assert_same_rows(merged.select(*PROFILE_COLUMNS), viewing_profile(plays))
