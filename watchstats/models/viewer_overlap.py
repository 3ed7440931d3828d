"""Find accounts that watch nearly the same titles, using MinHash LSH followed by exact verification.

Identical title sets are deduplicated before the search. Distinct sets are compared only if their MinHash signatures
match on an entire band, which almost never happens for unrelated accounts.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.operators.skew import HotKeys, salted_join, repartition_for_fanout
from watchstats.operators.windows import KeyedRows
from watchstats.scratch import materialize

_HASHES_PER_BAND = 5
_BUCKET_SLICE_SIZE = 1000


def find_similar_viewers(
    plays: DataFrame,
    min_jaccard: float = 0.6,
    min_titles: int = 5,
    miss_rate: float = 0.005,
    tile_titles: int = 2048,
) -> DataFrame:
    """Return the pairs of accounts whose title sets have a Jaccard similarity of at least `min_jaccard`.

    Reported values are exact. A pair right at the threshold is missed with probability `miss_rate`, and more similar
    pairs far less often. Sets are split into tiles of about `tile_titles` titles, so an account may have any number.
    """
    tiles = materialize(_build_title_set_tiles(plays, min_titles, tile_titles))
    accounts = materialize(tiles.select("title_set", "user_id").distinct())
    title_sets = materialize(
        tiles.drop("user_id").dropDuplicates(["title_set", "tile"])
    )

    band_miss_probability = 1 - min_jaccard**_HASHES_PER_BAND
    num_bands = (
        math.ceil(math.log(miss_rate, band_miss_probability))
        if band_miss_probability
        else 1
    )
    similar_pairs = _compute_jaccard(
        materialize(_find_candidate_pairs(title_sets, num_bands, min_jaccard)),
        title_sets,
    ).filter(F.col("jaccard") >= min_jaccard)
    identical_pairs = title_sets.select(
        F.col("title_set").alias("set_a"),
        F.col("title_set").alias("set_b"),
        F.col("size").alias("shared_titles"),
        F.lit(1.0).alias("jaccard"),
    )

    pairs = similar_pairs.unionByName(identical_pairs.distinct())
    hot_keys = HotKeys.find(accounts, ["title_set"], rows_per_slice=_BUCKET_SLICE_SIZE)
    for side in "ab":
        members = accounts.toDF(f"set_{side}", side)
        pairs = salted_join(
            members, pairs, [f"set_{side}"], spread_by=[side], hot=hot_keys
        )
    return pairs.filter("set_a != set_b OR a < b").select(
        F.least("a", "b").alias("user_a"),
        F.greatest("a", "b").alias("user_b"),
        "shared_titles",
        "jaccard",
    )


def _build_title_set_tiles(
    plays: DataFrame, min_titles: int, tile_titles: int
) -> DataFrame:
    """Split each account's `titles` into tiles, with the full set's `size` and 128-bit fingerprint, `title_set`."""
    watched = materialize(
        plays.filter(F.col("content_id").isNotNull())
        .select("user_id", "content_id")
        .distinct()
    )
    fingerprint_aggs = {
        half: F.bit_xor(F.xxhash64(F.lit(half), "content_id"))
        for half in ("first_half", "second_half")
    }

    def collect_tiles(df: DataFrame) -> DataFrame:
        tile_id = F.pmod(F.xxhash64("content_id"), F.ceil(F.col("size") / tile_titles))
        fingerprint = F.concat_ws("-", *map(F.hex, fingerprint_aggs))
        eligible = df.filter(F.col("size") >= min_titles)
        by_tile = eligible.groupBy(
            "user_id", fingerprint.alias("title_set"), "size", tile_id.alias("tile")
        )
        return by_tile.agg(F.collect_list("content_id").alias("titles"))

    return (
        KeyedRows.of(watched, ["user_id"])
        .with_aggregates(size=F.count("*"), **fingerprint_aggs)
        .transform(collect_tiles)
        .rows()
    )


def _find_candidate_pairs(
    title_sets: DataFrame, num_bands: int, min_jaccard: float
) -> DataFrame:
    """Return the pairs of sets that share an LSH bucket and are close enough in size to reach `min_jaccard`."""
    min_hashes = [
        F.min(F.xxhash64("title_hash", "band", F.lit(hash_index)))
        for hash_index in range(_HASHES_PER_BAND)
    ]
    buckets = materialize(
        repartition_for_fanout(title_sets, "title_set", "tile")
        .withColumn(
            "title_hash",
            F.explode(F.transform("titles", lambda title: F.xxhash64(title))),
        )
        .withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
        .groupBy("title_set", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    hot_keys = HotKeys.find(buckets, ["bucket"], rows_per_slice=_BUCKET_SLICE_SIZE)
    left = buckets.toDF("set_a", "size_a", "bucket")
    right = buckets.toDF("set_b", "size_b", "bucket")
    return (
        salted_join(left, right, ["bucket"], spread_by=["set_a"], hot=hot_keys)
        .filter(F.col("set_a") < F.col("set_b"))
        .filter(
            F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= min_jaccard
        )
        .select("set_a", "set_b", (F.col("size_a") + F.col("size_b")).alias("sizes"))
        .distinct()
    )


def _compute_jaccard(candidates: DataFrame, title_sets: DataFrame) -> DataFrame:
    tile_pairs = candidates
    for side, other_side in ("ab", "ba"):
        join_key = f"set_{side}"
        tiles = title_sets.select(
            F.col("title_set").alias(join_key), F.col("titles").alias(f"titles_{side}")
        )
        tile_pairs = salted_join(
            tile_pairs,
            tiles,
            [join_key],
            spread_by=[f"set_{other_side}"],
            hot=HotKeys.find(candidates, [join_key]),
        )
    intersection_size = F.sum(F.size(F.array_intersect("titles_a", "titles_b")))
    return tile_pairs.groupBy("set_a", "set_b").agg(
        intersection_size.alias("shared_titles"),
        (intersection_size / (F.max("sizes") - intersection_size)).alias("jaccard"),
    )
