"""Exact nearest-neighbor search for titles by audience overlap.

An account with d titles contributes d * d pairs, so a crawler or a guest account that has played the whole catalogue
would produce a full cross join of titles. The accounts with the most titles ("broad" accounts) are therefore never
expanded into pairs. Each gets one bit in a per-title bitmask, and their contribution to an overlap is the number of
bits set in both masks.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.graph.edges import symmetrize_edges, join_node_attributes
from watchstats.operators.skew import HotKeys, salted_join, repartition_for_fanout
from watchstats.operators.windows import KeyedRows, top_per_group
from watchstats.scratch import materialize, materialize_with_aggregates
from watchstats.shipping import ship_package

MIN_SHARED_VIEWERS = 2
BLOCK_TITLES = 1024

_MASK_BITS = 63


def find_similar_titles(
    plays: DataFrame,
    places: int = 10,
    broad_account_titles: int = 256,
    block_titles: int = BLOCK_TITLES,
) -> DataFrame:
    """For each title, return the `places` titles whose viewer sets have the highest cosine similarity to its own.

    Titles must share at least two viewers, and ties are broken by id. Every account is counted: `broad_account_titles`
    only sets the title count above which an account may be handled through the bitmasks, and `block_titles` sets the
    block size for comparing them.
    """
    watched = materialize(
        plays.filter(F.col("content_id").isNotNull())
        .select("user_id", "content_id")
        .distinct()
    )
    broad_accounts = (
        watched.groupBy("user_id").count().filter(F.col("count") > broad_account_titles)
    )
    mask_user_ids = [
        row.user_id
        for row in broad_accounts.orderBy(F.desc("count"), "user_id").take(_MASK_BITS)
    ]

    bit_index = (
        F.array_position(
            F.lit(mask_user_ids).cast("array<string>"), F.col("user_id")
        ).cast("int")
        - 1
    )
    watched = watched.withColumn("bit", bit_index)
    mask = F.bit_or(
        F.when(F.col("bit") >= 0, F.expr("shiftleft(1L, bit)")).otherwise(0)
    )
    titles = watched.groupBy("content_id").agg(
        F.count("*").alias("audience"), mask.alias("mask")
    )

    mask_neighbors = None
    if len(mask_user_ids) >= MIN_SHARED_VIEWERS:
        mask_neighbors = _top_neighbors_by_mask(
            materialize(titles), places, block_titles
        )
    overlaps = _count_shared_viewers(
        watched.filter(F.col("bit") < 0), broad_account_titles, also=mask_neighbors
    )

    shared_viewers = F.col("shared_viewers")
    candidates = join_node_attributes(overlaps, titles).withColumn(
        "shared_viewers", F.col("counted") + _count_shared_bits()
    )
    ranked = top_per_group(
        candidates.filter(shared_viewers >= MIN_SHARED_VIEWERS),
        ["src"],
        _similarity_sort_order(shared_viewers),
        places,
    )
    return ranked.select(
        F.col("src").alias("content_id"),
        "place",
        F.col("dst").alias("similar_content_id"),
        shared_viewers,
        (
            shared_viewers
            / F.sqrt(F.col("src_audience").cast("double") * F.col("dst_audience"))
        ).alias("score"),
    )


def _count_shared_viewers(
    watched: DataFrame, titles_per_slice: int, also: DataFrame | None
) -> DataFrame:
    """Count the accounts in `watched` that each pair of titles shares. Pairs in `also` are kept even with a count of 0.

    Counts are partially aggregated map-side, and each pair is shuffled in one direction only.
    """
    hot_keys = HotKeys.find(watched, ["user_id"], rows_per_slice=titles_per_slice)
    by_account = repartition_for_fanout(
        watched.select("user_id", "content_id"), "user_id"
    )
    left = by_account.toDF("user_id", "src")
    right = by_account.toDF("user_id", "dst")
    pairs = salted_join(
        left, right, ["user_id"], spread_by=["src"], hot=hot_keys
    ).filter(F.col("src") < F.col("dst"))
    if also is not None:
        # These rows get a null user_id, so they do not affect the counts.
        extra_pairs = also.select(
            F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
        )
        pairs = pairs.unionByName(extra_pairs, allowMissingColumns=True)
    return symmetrize_edges(
        pairs.groupBy("src", "dst").agg(F.count("user_id").alias("counted"))
    )


def _top_neighbors_by_mask(
    titles: DataFrame, places: int, block_titles: int
) -> DataFrame:
    """Return each title's nearest neighbors, counting only the overlap from accounts in the bitmask.

    Any other title that shares no further viewers ranks below all of these, so it cannot make the top `places`. Titles
    with equal masks are interchangeable here, so masks are compared rather than titles. Each mask is first compared
    within its own block to set a score threshold, and then only against the blocks that could reach that threshold.
    """
    ship_package(titles.sparkSession)
    places_with_self = places + 1
    blocks, totals = materialize_with_aggregates(
        _build_mask_blocks(titles, places_with_self, block_titles), blocks=F.count("*")
    )

    def score_block_pairs(block_pairs: DataFrame) -> DataFrame:
        schema = "src_block long, src_mask long, dst string, closeness double"
        return materialize(
            repartition_for_fanout(block_pairs, "src", "dst").mapInArrow(
                partial(_compare_blocks, places_with_self), schema
            )
        )

    self_pair_exprs = [
        "block AS src",
        "block AS dst",
        "titles AS src_titles",
        "titles AS dst_titles",
    ]
    intra_block_matches = score_block_pairs(
        blocks.selectExpr(*self_pair_exprs, "0D AS bar")
    )
    cross_block_pairs = join_node_attributes(
        _promising_blocks(blocks, totals.blocks, intra_block_matches, places_with_self),
        blocks.select("block", "titles"),
    )
    top_matches = top_per_group(
        intra_block_matches.union(score_block_pairs(cross_block_pairs)),
        ["src_mask"],
        [F.desc("closeness"), "dst"],
        places_with_self,
    )
    src_titles = titles.toDF("src", "src_audience", "src_mask")
    neighbors = salted_join(
        src_titles,
        top_matches.select("src_mask", "dst"),
        ["src_mask"],
        spread_by=["src"],
    )
    return neighbors.filter("src != dst").select("src", "dst")


def _build_mask_blocks(
    titles: DataFrame, titles_per_mask: int, block_titles: int
) -> DataFrame:
    """Group each mask's top titles into blocks of similar audience size and mask. `leads` flags each mask's first."""
    top_titles = top_per_group(
        titles.filter(F.bit_count("mask") >= MIN_SHARED_VIEWERS),
        ["mask"],
        ["audience", "content_id"],
        titles_per_mask,
    )
    top_titles = materialize(
        top_titles.withColumns(
            {"catalogue": F.lit(0), "band": F.floor(F.log2("audience"))}
        )
    )
    numbered = KeyedRows.of(
        top_titles, ["catalogue"], order=["band", "mask", "place"]
    ).with_running_total("nth", F.lit(1))
    title_struct = F.struct(
        "content_id", "audience", "mask", (F.col("place") == 1).alias("leads")
    )
    return (
        numbered.rows()
        .groupBy(F.ceil(F.col("nth") / block_titles).alias("block"))
        .agg(
            F.sort_array(F.collect_list(title_struct)).alias("titles"),
            F.count_if(F.col("place") == 1).alias("masks"),
            F.bit_or("mask").alias("mask"),
            F.max(F.bit_count("mask")).alias("most_bits"),
            F.min("audience").alias("least_audience"),
        )
    )


def _promising_blocks(
    blocks: DataFrame, block_count: int, own: DataFrame, places: int
) -> DataFrame:
    """Return the block pairs where `dst` may reach `bar`, the threshold set by `src`'s intra-block matches in `own`."""
    match_stats = (
        own.groupBy("src_block")
        .agg(F.count("*"), F.min("closeness"))
        .toDF("block", "found", "bar")
    )
    threshold = F.when(
        F.col("found") == F.col("masks") * places, F.col("bar")
    ).otherwise(0.0)
    sources = (
        blocks.filter("masks > 0")
        .join(match_stats, "block")
        .select(F.col("block").alias("src"), threshold.alias("bar"))
    )
    pairs = sources.withColumn(
        "dst", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(block_count)))
    )
    pairs = join_node_attributes(
        pairs.filter("src != dst"),
        blocks.select("block", "mask", "most_bits", "least_audience"),
    )
    max_overlap = F.least(_count_shared_bits(), "src_most_bits", "dst_most_bits")
    may_reach_threshold = max_overlap * max_overlap / F.greatest(
        "dst_least_audience", max_overlap
    ) >= F.col("bar")
    return pairs.filter(
        (max_overlap >= MIN_SHARED_VIEWERS) & may_reach_threshold
    ).select("src", "dst", "bar")


def _compare_blocks(
    places: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each source mask's top target titles that score at least `bar`. A block's titles must be sorted by id."""
    for block_pair in (row for batch in batches for row in batch.to_struct_array()):
        sources = block_pair["src_titles"].values
        targets = block_pair["dst_titles"].values
        masks = sources.field("mask").filter(sources.field("leads")).to_numpy()
        overlap = np.bitwise_count(
            masks[:, None] & targets.field("mask").to_numpy()
        ).astype(float)
        similarity = np.where(
            overlap >= MIN_SHARED_VIEWERS,
            overlap * overlap / targets.field("audience").to_numpy(),
            -1,
        )
        cutoff_index = max(len(targets) - places, 0)
        thresholds = np.maximum(
            np.partition(similarity, cutoff_index)[:, [cutoff_index]],
            block_pair["bar"].as_py(),
        )
        is_above = similarity > thresholds
        is_tied = similarity == thresholds
        src_indices, dst_indices = np.nonzero(
            is_above
            | is_tied
            & (is_tied.cumsum(axis=1) + is_above.sum(axis=1, keepdims=True) <= places)
        )
        block_ids = np.full(len(src_indices), block_pair["src"].as_py())
        output_columns = (
            block_ids,
            masks[src_indices],
            targets.field("content_id").take(dst_indices),
            similarity[src_indices, dst_indices],
        )
        yield pa.record_batch(
            list(output_columns), ["src_block", "src_mask", "dst", "closeness"]
        )


def _count_shared_bits() -> Column:
    return F.bit_count(F.col("src_mask").bitwiseAND(F.col("dst_mask")))


def _similarity_sort_order(shared_viewers: Column) -> list[Column]:
    """Return the sort order for a title's neighbors. One division of integers preserves ties; a square root may not."""
    return [
        (shared_viewers.cast("long") * shared_viewers / F.col("dst_audience")).desc(),
        F.col("dst"),
    ]
