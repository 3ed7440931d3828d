"""Tests that compare the approximate reports with exact counts."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.brute_force import group_values
from watchstats.plans import audience
from watchstats.plans.defaults import load_plays
from watchstats.reports.estimates import (
    build_daily_reach_summaries,
    find_heavy_hitters,
    estimate_title_reach,
)
from watchstats.schema import LANGUAGE_COLUMN, REQUEST_TYPES
from watchstats.sources.datasets import run_requests


@pytest.fixture(scope="module")
def crowd(spark):
    """Return 400,000 plays with viewer cardinality far above sketch capacity. Three viewers account for 25%, 0.2% and 0.09%."""
    row_id = F.col("id")
    frequent_user_id = (
        F.when(row_id % 4 == 0, "guest")
        .when(row_id % 500 == 1, "at the bar")
        .when(row_id % 1100 == 2, "below")
    )
    user_id = frequent_user_id.otherwise(row_id.cast("string"))
    constants = {
        "content_id": "hit",
        "content_type": "movie",
        LANGUAGE_COLUMN: "English",
        "folder_date": "2023-01-01",
    }
    return spark.range(0, 400_000, 1, 7).withColumns(
        {"user_id": user_id, **{k: F.lit(v) for k, v in constants.items()}}
    )


def test_title_reach(spark, sample):
    plays_with_title = [play for play in sample.plays if play.content_id is not None]
    viewers = group_values(
        plays_with_title,
        lambda play: (play.content_id, play[LANGUAGE_COLUMN]),
        lambda play: play.user_id,
    )
    rows = audience.approx_title_reach(spark, sample.data_dir).collect()
    assert len(rows) == len(viewers)
    for title, language, play_count, estimate in rows:
        assert play_count == len(viewers[title, language])
        assert estimate == pytest.approx(len(set(viewers[title, language])), rel=0.05)


def test_sketches_stay_accurate_and_small_at_high_cardinality(crowd):
    viewer_count = crowd.select("user_id").distinct().count()
    assert estimate_title_reach(crowd).first().approx_viewers == pytest.approx(
        viewer_count, rel=0.03
    )
    summary = build_daily_reach_summaries(crowd).first()
    assert max(len(summary.viewers), len(summary.pairs)) < 17_000


def test_range_reach(spark, sample):
    expected = {}
    for request_id, start, end, requested_type in run_requests(
        spark, sample.data_dir
    ).collect():
        if start and end and requested_type in REQUEST_TYPES:
            matching_plays = [
                p
                for p in sample.plays
                if start <= p.folder_date <= end
                and requested_type in ("all", p.content_type)
            ]
            viewers, pairs = {p.user_id for p in matching_plays}, {
                (p.user_id, p.content_id) for p in matching_plays
            }
            expected[request_id] = [
                len(matching_plays),
                *(pytest.approx(len(exact), rel=0.05) for exact in (viewers, pairs)),
            ]
    assert {
        request_id: metrics
        for request_id, *metrics in audience.approx_range_reach(
            spark, sample.data_dir
        ).collect()
    } == expected


def test_usage_quantiles(spark, sample):
    plays_with_usage = (
        load_plays(spark, sample.data_dir)
        .select("content_type", "device", "mou")
        .dropna(subset="mou")
        .collect()
    )
    usage_by_group = group_values(
        plays_with_usage,
        lambda play: (play.content_type, play.device),
        lambda play: play.mou,
    )
    rows = audience.approx_usage_quantiles(spark, sample.data_dir).collect()
    assert len(rows) == len(usage_by_group)
    for content_type, device, count, *estimates in rows:
        values = usage_by_group[content_type, device]
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (
                sum(value < estimate for value in values) <= (quantile + 0.005) * count
            )
            assert (
                sum(value <= estimate for value in values) >= (quantile - 0.005) * count
            )


def test_heavy_hitters(spark, sample):
    exact_counts = Counter(("viewer", play.user_id, None) for play in sample.plays)
    for play in sample.plays:
        if play.content_id is not None:
            exact_counts.update(
                [
                    ("title", None, play.content_id),
                    ("pair", play.user_id, play.content_id),
                ]
            )
    approx_counts = {
        tuple(key): count
        for *key, count in audience.approx_heavy_hitters(
            spark, sample.data_dir
        ).collect()
    }
    error_bound = 0.001 * len(sample.plays)
    assert all(
        key in approx_counts
        for key, count in exact_counts.items()
        if count >= 2 * error_bound
    )
    assert all(
        exact_counts[key] >= error_bound
        and abs(count - exact_counts[key]) <= error_bound
        for key, count in approx_counts.items()
    )


def test_heavy_hitters_with_long_tail_distribution(crowd):
    plays_by_viewer = {
        row.user_id: row.approx_plays
        for row in find_heavy_hitters(crowd).filter("key_kind = 'viewer'").collect()
    }
    assert plays_by_viewer == pytest.approx(
        {"guest": 100_000, "at the bar": 800}, abs=200
    )
