"""Deduplicate exact substrings by merging per-shard Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus would not fit in one task, so suffixes are first partitioned such that all occurrences of a
repeated window land in the same group:

1. Split texts into segments (see `segments`), giving equal windows the same anchor. Only hashes and locations are
   shuffled.
2. Deduplicate identical segments before and after that shuffle, so any number of copies costs one segment. A segment
   whose anchor is then unique cannot share a window with another segment, and is dropped.
3. Group the remaining segments by anchor. Split each group into shards and sort each shard's suffixes into one BWT.
4. Merge each group's BWTs by interleave refinement. In every interval of suffixes with a long enough common prefix,
   every suffix except the earliest starts a repeat.

Segments are treated as identical if both of their 64-bit hashes match. The merge compares the actual bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstats.llm import bwt
from watchstats.llm.arrays import HashSet, is_duplicated, merge_ranges, run_start_mask
from watchstats.llm.documents import (
    remove_spans,
    document_key,
    compute_num_groups,
    map_batches,
    map_groups,
    get_shuffle_partitions,
    with_struct_fields,
    join_lookup,
)
from watchstats.llm.segments import MIN_WINDOW_BYTES, split_into_segments
from watchstats.llm.texts import Texts
from watchstats.scratch import materialize, materialize_with_aggregates

MIN_REPEAT_BYTES = 100
# Merging a group needs roughly 100 times this much memory.
GROUP_BYTES = 2**19
HOT_ANCHOR_THRESHOLD = 1000

_NUM_SHARDS = 4
_BUCKET_BYTES = 2**23
_SEGMENTS_PER_BATCH = 2**18
_MAX_HOT_ANCHORS = 2**20
_SAMPLES_PER_HOT_ANCHOR = 20

_KEY_SCHEMA = "key struct<id:long, text_hash:long>"
_LOCATION_FIELDS = [
    ("id", "<i8"),
    ("text_hash", "<i8"),
    ("start", "<i4"),
    ("end", "<i4"),
]
_SPAN_DTYPE = np.dtype(_LOCATION_FIELDS)
_SEGMENT_DTYPE = np.dtype([("anchor", "<u8"), ("digest", "<u8"), *_LOCATION_FIELDS])


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    *,
    group_bytes: int = GROUP_BYTES,
    hot_anchor_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Add `spans`, the byte ranges of each text that duplicate earlier text, and `kept`, the remaining bytes.

    A byte is a duplicate if it lies in a substring of length `min_bytes` that also starts earlier, either in a document
    with a smaller ID or in the same document. Substrings may overlap but never cross documents. Spans are maximal and
    sorted, and may split a multi-byte character, so `kept` is binary. Null, empty and short texts have no spans, and
    duplicate rows do not count as earlier occurrences of each other. `group_bytes` and `hot_anchor_threshold` only
    affect task size, not the result.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts = docs.select(document_key().alias("key"), "text")
    prefiltered, stats = materialize_with_aggregates(
        _prefilter_segments(texts, min_bytes, hot_anchor_threshold),
        open_bytes=F.sum(
            F.when(F.col("anchor").isNotNull(), F.col("end") - F.col("start"))
        ),
    )
    shards = _build_shards(
        texts,
        prefiltered.filter("anchor IS NOT NULL"),
        compute_num_groups(stats.open_bytes, group_bytes),
    )
    merged = map_groups(
        shards,
        ["group"],
        partial(_merge_shards, min_bytes),
        f"{_KEY_SCHEMA}, start int, end int",
    )
    spans = merged.unionByName(prefiltered.filter("anchor IS NULL").drop("anchor"))
    spans = spans.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("value")
    )
    docs, spans_col = join_lookup(docs, spans, sparse=False)
    return with_struct_fields(docs, remove_spans(F.col("text"), F.col(spans_col))).drop(
        spans_col
    )


def _prefilter_segments(
    texts: DataFrame, window: int, hot_anchor_threshold: int
) -> DataFrame:
    """Return candidate segments for the merge with their `anchor`, and spans of exact duplicates with a null anchor."""
    (total_bytes,) = texts.agg(F.sum(F.octet_length("text"))).first()
    num_buckets = max(
        compute_num_groups(total_bytes, _BUCKET_BYTES), get_shuffle_partitions(texts)
    )
    hot_anchors = texts.sparkSession.sparkContext.broadcast(
        _detect_hot_anchors(texts, window, hot_anchor_threshold)
    )
    partition_fn = partial(_partition_segments, window, hot_anchors, num_buckets)
    # Pack each batch's segments into one row per bucket, to avoid a JVM row for every few dozen bytes of text.
    packed_segments = map_batches(
        texts, partition_fn, "bucket long, segments binary, copies binary"
    )
    return map_groups(
        packed_segments,
        ["bucket"],
        _prefilter_bucket,
        f"{_KEY_SCHEMA}, start int, end int, anchor long",
    )


def _detect_hot_anchors(
    texts: DataFrame, window: int, hot_anchor_threshold: int
) -> HashSet:
    """Sample the texts to find anchors with many distinct segments. These affect partitioning only, not the result."""

    def extract_segment_hashes(batch: pa.RecordBatch) -> Iterator[dict]:
        for segments in _iter_segment_batches(
            batch, window, HashSet(np.empty(0, np.uint64))
        ):
            yield {
                name: segments[name].astype(np.int64) for name in ("anchor", "digest")
            }

    min_count = min(_SAMPLES_PER_HOT_ANCHOR, hot_anchor_threshold)
    sampled = map_batches(
        texts.sample(min_count / hot_anchor_threshold, seed=0),
        extract_segment_hashes,
        "anchor long, digest long",
    ).distinct()
    hot_anchors = (
        sampled.groupBy("anchor")
        .count()
        .filter(F.col("count") >= min_count)
        .orderBy(F.desc("count"))
    )
    return HashSet(
        np.sort(
            hot_anchors.limit(_MAX_HOT_ANCHORS)
            .toArrow()["anchor"]
            .to_numpy()
            .astype(np.uint64)
        )
    )


def _iter_segment_batches(
    batch: pa.RecordBatch, window: int, hot_anchors: HashSet
) -> Iterator[np.ndarray]:
    def concat_with_keys(chunks: list[np.ndarray]) -> np.ndarray:
        segments = np.concatenate(chunks)
        ids, text_hashes = (
            batch["key"].field(name).to_numpy()[segments["text"]]
            for name in ("id", "text_hash")
        )
        return _to_structured_array(
            _SEGMENT_DTYPE,
            segments["anchor"],
            segments["digest"],
            ids,
            text_hashes,
            segments["start"],
            segments["end"],
        )

    pending, count = [], 0
    for chunk in split_into_segments(Texts.of(batch["text"]), window, hot_anchors):
        pending.append(chunk)
        count += len(chunk)
        if count >= _SEGMENTS_PER_BATCH:
            yield concat_with_keys(pending)
            pending, count = [], 0
    if count:
        yield concat_with_keys(pending)


def _partition_segments(
    window: int, hot_anchors: Broadcast, num_buckets: int, batch: pa.RecordBatch
) -> Iterator[dict]:
    for segments in _iter_segment_batches(batch, window, hot_anchors.value):
        unique_segments, duplicate_spans = _deduplicate_segments(segments)
        bucket_ids = unique_segments["anchor"] % num_buckets
        order = np.argsort(bucket_ids, kind="stable")
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids[order]))
        payloads = [
            chunk.tobytes()
            for chunk in np.split(unique_segments.take(order), bucket_starts[1:])
        ]
        yield {
            "bucket": [
                *bucket_ids[order][bucket_starts].tolist(),
                int(segments["id"].sum()) % num_buckets,
            ],
            "segments": [*payloads, None],
            "copies": [None] * len(payloads) + [duplicate_spans.tobytes()],
        }


def _prefilter_bucket(bucket: pa.Table) -> dict:
    segments, duplicate_spans = (
        np.frombuffer(Texts.of(bucket[name].combine_chunks()).data, dtype)
        for name, dtype in (("segments", _SEGMENT_DTYPE), ("copies", _SPAN_DTYPE))
    )
    unique_segments, new_duplicate_spans = _deduplicate_segments(
        segments.compress(is_duplicated(segments["anchor"]))
    )
    candidates = unique_segments.compress(is_duplicated(unique_segments["anchor"]))
    spans = np.concatenate(
        [
            candidates[list(_SPAN_DTYPE.names)].astype(_SPAN_DTYPE),
            duplicate_spans,
            new_duplicate_spans,
        ]
    )
    anchors = [
        pa.array(candidates["anchor"].astype(np.int64)),
        pa.nulls(len(spans) - len(candidates), pa.int64()),
    ]
    return _spans_to_columns(spans) | {"anchor": pa.concat_arrays(anchors)}


def _deduplicate_segments(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first occurrence of each distinct segment, and the merged spans of its later duplicates."""
    dup_indices = np.flatnonzero(is_duplicated(segments["digest"]))
    digests, anchors, *locations = (
        segments[name][dup_indices]
        for name in ("digest", "anchor", "id", "text_hash", "start")
    )
    order = np.lexsort([*reversed(locations), digests])
    is_first = run_start_mask(digests[order], anchors[order])
    is_repeat = ~is_first & run_start_mask(*[column[order] for column in locations])
    return np.delete(segments, dup_indices[order][~is_first]), _merge_spans(
        segments.take(dup_indices[order][is_repeat])
    )


def _build_shards(texts: DataFrame, segments: DataFrame, num_groups: int) -> DataFrame:
    """Return one row per shard with its `group`, its BWT (`transform`) and its segment locations (`places`)."""
    location = F.struct(
        F.pmod(F.xxhash64("anchor"), F.lit(num_groups)).alias("group"), "start", "end"
    )
    locations_by_doc = materialize(
        segments.groupBy("key").agg(F.collect_list(location).alias("places"))
    )
    texts = texts.join(locations_by_doc, "key")
    segment_bytes = map_batches(
        texts,
        _extract_segment_bytes,
        f"{_KEY_SCHEMA}, group long, start int, bytes binary",
    ).distinct()
    segment_bytes = segment_bytes.withColumn(
        "shard", F.pmod(F.xxhash64("key", "start"), F.lit(_NUM_SHARDS))
    )
    return map_groups(
        segment_bytes,
        ["group", "shard"],
        _compute_shard_bwt,
        "group long, transform binary, places binary",
    )


def _extract_segment_bytes(batch: pa.RecordBatch) -> Iterator[dict]:
    texts = Texts.of(batch["text"])
    locations = batch["places"].flatten()
    rows = batch["places"].value_parent_indices().to_numpy()
    starts, ends = (
        (texts.offsets[rows] + locations.field(name).to_numpy()).tolist()
        for name in ("start", "end")
    )
    segment_bytes = [texts.data[start:end] for start, end in zip(starts, ends)]
    keys = batch["key"].take(rows)
    yield {
        "key": keys,
        "group": locations.field("group"),
        "start": locations.field("start"),
        "bytes": segment_bytes,
    }


def _compute_shard_bwt(pieces: pa.Table) -> dict:
    strings = Texts.of(pieces["bytes"].combine_chunks())
    keys = pieces["key"].combine_chunks()
    starts = pieces["start"].to_numpy()
    locations = _to_structured_array(
        _SPAN_DTYPE,
        keys.field("id"),
        keys.field("text_hash"),
        starts,
        starts + np.diff(strings.offsets),
    )
    return {
        "group": pieces["group"][:1],
        "transform": [bwt.transform(strings).tobytes()],
        "places": [locations.tobytes()],
    }


def _merge_shards(window: int, shards: pa.Table) -> dict:
    transforms = [
        np.frombuffer(shard, bwt.SYMBOL_DTYPE)
        for shard in shards["transform"].to_pylist()
    ]
    is_interval_start, string_indices, offsets = bwt.MergedBWT(
        transforms, window
    ).repeated_intervals()
    locations = np.frombuffer(b"".join(shards["places"].to_pylist()), _SPAN_DTYPE)
    documents, positions = _to_corpus_positions(locations)
    positions = positions[string_indices] + offsets
    first_positions = np.minimum.reduceat(positions, np.flatnonzero(is_interval_start))[
        np.cumsum(is_interval_start) - 1
    ]
    repeat_starts = positions[positions > first_positions]
    return _spans_to_columns(
        _spans_from_positions(documents, repeat_starts, repeat_starts + window)
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    documents, starts = _to_corpus_positions(spans)
    return _spans_from_positions(
        documents, starts, starts + spans["end"] - spans["start"]
    )


def _to_corpus_positions(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one span per document in key order, and each span's start packed as `document rank << 32 | offset`."""
    order = np.lexsort([spans["text_hash"], spans["id"]])
    is_doc_start = run_start_mask(spans["id"][order], spans["text_hash"][order])
    ranks = np.empty(len(spans), np.int64)
    ranks[order] = np.cumsum(is_doc_start) - 1
    return spans.take(order[is_doc_start]), ranks << 32 | spans["start"]


def _spans_from_positions(
    documents: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    starts, ends = merge_ranges(starts, ends)
    span_docs = documents.take(starts >> 32)
    return _to_structured_array(
        _SPAN_DTYPE,
        span_docs["id"],
        span_docs["text_hash"],
        starts & 0xFFFFFFFF,
        ends & 0xFFFFFFFF,
    )


def _to_structured_array(
    dtype: np.dtype, *columns: np.ndarray | pa.Array
) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(columns, dtype=dtype)).view(dtype)


def _spans_to_columns(spans: np.ndarray) -> dict:
    keys = pa.StructArray.from_arrays(
        [spans["id"].copy(), spans["text_hash"].copy()], ["id", "text_hash"]
    )
    return {"key": keys, "start": spans["start"].copy(), "end": spans["end"].copy()}
