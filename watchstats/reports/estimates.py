"""Approximate reports based on sketches, which are bounded in size and partially aggregated before the shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.operators.periods import join_requested_days, filter_valid_requests
from watchstats.schema import ANY_TYPE, LANGUAGE_COLUMN, PAIR_KEYS

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%; small sets are counted almost exactly.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_MERGE_BUCKETS = 512


def _distinct_sketch(*columns: str) -> Column:
    # Hash first because the sketch accepts a single column and skips nulls and empty strings.
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K)


def estimate_title_reach(plays: DataFrame) -> DataFrame:
    """Return exact play counts and approximate distinct viewers per title and play-level language."""
    return (
        plays.filter(F.col("content_id").isNotNull())
        .groupBy("content_id", LANGUAGE_COLUMN)
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_estimate(_distinct_sketch("user_id")).alias("approx_viewers"),
        )
    )


def build_daily_reach_summaries(plays: DataFrame) -> DataFrame:
    """Aggregate play counts and HLL sketches of viewers and viewer-title pairs by folder date and content type.

    Each sketch is at most 16 KB.
    """
    return plays.groupBy("folder_date", "content_type").agg(
        F.count("*").alias("plays"),
        _distinct_sketch("user_id").alias("viewers"),
        _distinct_sketch(*PAIR_KEYS).alias("pairs"),
    )


def estimate_range_reach(summaries: DataFrame, requests: DataFrame) -> DataFrame:
    """Roll up daily summaries into exact play counts and approximate viewer and profile row counts per valid request."""
    valid_requests = filter_valid_requests(requests).withColumnRenamed(
        "content_type", "asked_type"
    )
    metrics = {
        "plays": F.sum("plays"),
        "approx_viewers": F.hll_sketch_estimate(F.hll_union_agg("viewers")),
        "approx_pairs": F.hll_sketch_estimate(F.hll_union_agg("pairs")),
    }
    request_metrics = (
        join_requested_days(valid_requests, summaries)
        .filter(
            (F.col("asked_type") == ANY_TYPE)
            | (F.col("asked_type") == F.col("content_type"))
        )
        .groupBy("request_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
    )
    return valid_requests.join(request_metrics, "request_id", "left").select(
        "request_id", *[F.zeroifnull(name).alias(name) for name in metrics]
    )


def estimate_usage_quantiles(plays: DataFrame, rank_error: float = 0.0001) -> DataFrame:
    """Estimate p50, p90 and p99 usage per play by content type and device. Values are observed, not interpolated."""
    estimates = F.percentile_approx(
        "mou", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        plays.groupBy("content_type", "device")
        .agg(
            F.count("mou").alias("measured_plays"),
            *[estimates[i].alias(name) for i, name in enumerate(QUANTILES)],
        )
        .filter(F.col("measured_plays") > 0)
    )


def find_heavy_hitters(plays: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find viewers, titles and viewer-title pairs with at least `min_share` of all plays, using frequent-item sketches.

    There are no false negatives. Counts may be overestimated by up to `min_share / 4` of all plays, so keys within that
    margin of the threshold may be false positives. Only sketches are shuffled, never the long tail of rare keys.
    """
    # A sketch that tracks M items has an error below 3.5 / M of the total play count.
    max_tracked = math.ceil(14 / min_share)
    top_k = math.ceil(2 / min_share)
    item = F.col("item")
    pair_json = F.when(
        F.col("content_id").isNotNull(), F.to_json(F.array("user_id", "content_id"))
    )
    parsed_pair = F.from_json(item, "array<string>")
    keys = {"viewer": F.col("user_id"), "title": F.col("content_id"), "pair": pair_json}

    # Aggregate in two stages so that no single task has to merge the sketches from every partition.
    partial_sketches = (
        plays.select(*[key.alias(kind) for kind, key in keys.items()])
        .groupBy((F.spark_partition_id() % _MERGE_BUCKETS).alias("branch"))
        .agg(
            F.count("*").alias("plays"),
            *[
                F.expr(f"approx_top_k_accumulate({k}, {max_tracked}) AS {k}")
                for k in keys
            ],
        )
    )
    top_items = [
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({k}, {max_tracked}), {top_k}) AS {k}"
        )
        for k in keys
    ]
    kind = F.col("key_kind")
    # Group by a constant so that empty input produces no rows instead of an empty sketch.
    return (
        partial_sketches.groupBy(F.lit(True))
        .agg(F.sum("plays").alias("plays"), *top_items)
        .unpivot("plays", list(keys), "key_kind", "leaders")
        .select("key_kind", "plays", F.inline("leaders"))
        .filter(item.isNotNull() & (F.col("count") / F.col("plays") >= min_share))
        .select(
            kind,
            F.when(kind == "viewer", item)
            .when(kind == "pair", parsed_pair[0])
            .alias("user_id"),
            F.when(kind == "title", item)
            .when(kind == "pair", parsed_pair[1])
            .alias("content_id"),
            F.col("count").alias("approx_plays"),
        )
    )
