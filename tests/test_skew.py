"""Skew-aware operators match their standard Spark equivalents and spread hot-key rows across partitions."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import assert_same_rows
from watchstats.operators import skew
from watchstats.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    HotKeys,
    lookup_join,
    salted_join,
)
from watchstats.operators.windows import KeyedRows, exact_median


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame where half the rows share one key, and most of those also share one time value."""
    configure({HOT_KEY_ROWS_SETTING: 25})
    rng = random.Random(0)
    keys = ["hot"] * 600 + [None] * 100 + [f"k{rng.randrange(90)}" for _ in range(500)]
    records = [
        (key, rng.choice([0, 0, 0, n]), n, rng.choice([None] * 8 + [n % 7, -n]))
        for n, key in enumerate(keys)
    ]
    return make_df(
        spark,
        rng.sample(records, len(records)),
        "key string, time int, id int, value int",
    )


def test_detects_hot_keys_and_their_slice_counts(rows):
    hot_keys = HotKeys.find(rows, ["key"])
    assert sorted(hot_keys.slices.values()) == [4, 24]
    assert_same_rows(
        rows.filter(hot_keys.include(["key"])).select("key").distinct(),
        [("hot",), (None,)],
    )


def test_detects_hot_keys_from_sample(spark):
    df = spark.range(600_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000).alias("key")
    )
    assert df.filter(HotKeys.find(df, ["key"]).include(["key"])).count() == 200_000


@pytest.mark.parametrize("max_hot_keys", [1, 100])
def test_skew_aware_windows_match_standard_windows(rows, monkeypatch, max_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    value = F.col("value")
    keyed_rows = (
        KeyedRows.of(rows, ["key"], order=["time", "id"])
        .with_aggregates(total=F.sum(value))
        .with_previous("previous", value)
        .with_latest("latest", value)
        .with_running_total("running", value)
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    expected_columns = {
        "total": F.sum(value).over(Window.partitionBy("key")),
        "previous": F.last(value, True).over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        "latest": F.last(value, True).over(ordered_window),
        "running": F.zeroifnull(F.sum(value).over(ordered_window)),
    }
    assert_same_rows(keyed_rows.rows(), rows.withColumns(expected_columns))


def test_slice_size_is_bounded_when_times_tie(rows):
    slice_sizes = (
        KeyedRows.of(rows, ["key"], order=["time", "id"]).hot.groupBy("_slice").count()
    )
    assert max(row["count"] for row in slice_sizes.collect()) <= 50


def test_exact_median_matches_reference(rows):
    values_by_key = {}
    for row in rows.dropna(subset="value").collect():
        values_by_key.setdefault(row.key, []).append(row.value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(exact_median(rows, ["key"], "value", "median"), expected)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_aware_joins_match_standard_joins(spark, rows, how):
    lookup = make_df(
        spark,
        [("hot", 1), ("hot", 2), ("k1", 3), (None, 4), ("absent", 5)],
        "key string, found int",
    )
    expected = rows.join(lookup, "key", how).collect()
    assert_same_rows(
        salted_join(rows, lookup, ["key"], how, spread_by=["id"]), expected
    )
    assert_same_rows(
        lookup_join(rows, lookup, ["key"], how, spread_by=["id"]), expected
    )
    assert_same_rows(
        lookup_join(rows, lookup, ["key"], how, spread_by=["id"], max_bytes=0), expected
    )


def test_salted_join_matches_int_and_long_join_keys(spark, rows):
    lookup = make_df(spark, [(0, "zero")], "time long, found string")
    assert (
        salted_join(rows, lookup, ["time"], spread_by=["id"]).count()
        == rows.filter("time = 0").count()
    )


def test_salted_join_balances_partitions(rows, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        }
    )
    joined = salted_join(
        rows, rows.select("key").distinct(), ["key"], "left", spread_by=["id"]
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1200 and max(partition_sizes) < 300
