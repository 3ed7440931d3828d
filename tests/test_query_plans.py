"""Tests for the physical plan properties that determine how the queries scale."""

import re

import pytest

from watchstats.operators.skew import HOT_KEY_ROWS_SETTING
from watchstats.plans import audience, cleaning, languages, profiles


@pytest.fixture
def plan_of(spark, odd_dir, capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})

    def explain(query, transform=lambda df: df) -> str:
        transform(query(spark, odd_dir)).explain()
        return capsys.readouterr().out

    return explain


def scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]))


@pytest.mark.parametrize(
    "query",
    [
        profiles.viewing_profile,
        profiles.event_detail,
        languages.peak_usage_events,
        audience.viewing_sessions,
    ],
)
def test_plan_has_one_scan_and_one_shuffle(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        1,
        0,
    )


@pytest.mark.parametrize(
    "query, summaries",
    [
        (profiles.event_detail, 1),
        (languages.peak_usage_events, 2),
        (audience.viewing_sessions, 2),
    ],
)
def test_hot_key_rows_and_summaries_are_each_scanned_once(
    plan_of, configure, odd_dir, query, summaries
):
    configure({HOT_KEY_ROWS_SETTING: 12})
    plan = plan_of(query)
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert sum(odd_dir in scan for scan in scans) == 1 and len(scans) == 2 + summaries
    assert (
        plan.count("ArrowEvalPython") <= 1 and len(re.findall(r"\bExchange", plan)) <= 4
    )


def test_profile_prunes_columns_and_partially_aggregates_before_shuffle(plan_of):
    plan = plan_of(profiles.viewing_profile)
    expected_columns = {
        "event_order",
        "userid",
        "content_id",
        "content_type",
        "value",
        "ts",
        "additionalproperties",
    }
    assert scanned_columns(plan) == expected_columns
    assert "partial_mode" in plan and "IsNotNull(userid)" in plan


@pytest.mark.parametrize(
    "query", [cleaning.extract_audio_language_json, profiles.collect_viewing_hours]
)
def test_no_python_udf_when_no_literal_is_parsed(plan_of, query):
    assert "Python" not in plan_of(query)


@pytest.mark.parametrize(
    "query", [languages.language_switches, cleaning.strict_validation_errors]
)
def test_timestamps_and_properties_are_parsed_once(plan_of, query):
    plan = plan_of(query)
    assert (plan.count("ArrowEvalPython"), plan.count("regexp_extract(ts")) == (1, 1)


def test_folder_date_filter_is_pushed_down_through_cleaning(plan_of):
    plan = plan_of(
        cleaning.clean_events,
        lambda plays: plays.filter("folder_date < DATE '2025-03-01'"),
    )
    assert "LessThan(folder_date,2025-03-01)" in plan


def test_top_titles_apply_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(audience.top_titles_per_language)
    )
