"""Split texts into overlapping segments so that identical byte windows always get the same key.

A window's *anchor* is its minimizer: the substring of about a third of its length with the smallest hash. It therefore
depends only on the window's content. Consecutive windows usually share an anchor, and a *segment* is the text covered
by such a run of windows. Every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np

from watchstats.llm.arrays import HashSet, concat_ranges, run_start_mask
from watchstats.llm.texts import Texts, sliding_uint64_view, hash_ngrams, hash_spans

MIN_WINDOW_BYTES = 8
SEGMENT_DTYPE = np.dtype(
    [
        ("anchor", "<u8"),
        ("digest", "<u8"),
        ("text", "<i8"),
        ("start", "<i4"),
        ("end", "<i4"),
    ]
)

_WINDOWS_PER_BATCH = 2**15


def split_into_segments(
    texts: Texts, window: int, hot_anchors: HashSet
) -> Iterator[np.ndarray]:
    """Yield batches of segments, each segment with its anchor hash (`anchor`) and content hash (`digest`).

    Segments whose anchor is in `hot_anchors` are split further into window pairs and re-anchored on all the bytes each
    pair shares. Segments with the same new anchor can differ only in their first and last byte, which bounds the number
    of distinct segments per anchor.
    """
    anchor_bytes = max(window // 24, 1) * 8
    for chunk_start, data, text_slice in _stretches(texts, window):
        anchors = _find_anchor_positions(data, window, anchor_bytes)
        is_segment_start = run_start_mask(anchors)
        text_boundaries = texts.offsets[text_slice][1:] - chunk_start
        is_segment_start[text_boundaries[text_boundaries < len(is_segment_start)]] = (
            True
        )
        first_windows = np.flatnonzero(is_segment_start)
        text_indices = (
            np.searchsorted(texts.offsets, first_windows + chunk_start, "right") - 1
        )
        last_windows = np.minimum(
            np.append(first_windows[1:], len(is_segment_start)) - 1,
            texts.offsets[text_indices + 1] - chunk_start - window,
        )
        first_windows, last_windows, text_indices = (
            column[first_windows <= last_windows]
            for column in (first_windows, last_windows, text_indices)
        )
        anchors = anchors[first_windows]
        keys = hash_spans(data, anchors, anchors + anchor_bytes)

        hot_indices, _ = hot_anchors.find(keys)
        if len(hot_indices):
            segment_indices, *pair_columns = _split_into_window_pairs(
                data,
                window,
                anchors[hot_indices],
                first_windows[hot_indices],
                last_windows[hot_indices],
            )
            first_windows, last_windows, keys, text_indices = (
                np.concatenate([np.delete(column, hot_indices), pair_column])
                for column, pair_column in zip(
                    (first_windows, last_windows, keys, text_indices),
                    (*pair_columns, text_indices[hot_indices][segment_indices]),
                )
            )
        shift = chunk_start - texts.offsets[text_indices]
        columns = (
            keys,
            hash_spans(data, first_windows, last_windows + window),
            text_indices,
            first_windows + shift,
            last_windows + window + shift,
        )
        yield np.rec.fromarrays(columns, dtype=SEGMENT_DTYPE)


def _stretches(texts: Texts, window: int) -> Iterator[tuple[int, bytes, slice]]:
    """Yield (start offset, bytes, text slice) chunks that cover every window once. Only very long texts are split."""
    start = 0
    while start + window <= len(texts.data):
        start_index, end_index = np.searchsorted(
            texts.offsets, [start, start + _WINDOWS_PER_BATCH], "right"
        )
        end = (
            int(texts.offsets[end_index - 1])
            if end_index > start_index
            else start + _WINDOWS_PER_BATCH
        )
        yield start, texts.data[start : end + window - 1], slice(
            start_index - 1, end_index
        )
        start = end


def _find_anchor_positions(data: bytes, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the start offset of each window's anchor, choosing the leftmost on ties."""
    blocks = sliding_uint64_view(data)[: len(data) - 7].copy()
    ranks = hash_ngrams(blocks, anchor_bytes // 8, stride=8) << 32 | np.arange(
        len(data) - anchor_bytes + 1, dtype="u8"
    )
    num_covered = 1
    num_candidates = window - anchor_bytes + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        ranks = np.minimum(ranks[:-step], ranks[step:])
        num_covered = num_covered + step
    return (ranks & 0xFFFFFFFF).view(np.int64)


def _split_into_window_pairs(
    data: bytes,
    window: int,
    anchors: np.ndarray,
    first_windows: np.ndarray,
    last_windows: np.ndarray,
) -> tuple:
    """Pair windows backwards from the anchor. Return each pair's segment index, first and last window, and new anchor."""
    min_pair = (anchors - last_windows) // 2
    max_pair = (anchors - first_windows) // 2
    segment_indices = np.repeat(np.arange(len(anchors)), max_pair - min_pair + 1)
    second_windows = anchors[segment_indices] - 2 * concat_ranges(
        min_pair, max_pair - min_pair + 1
    )
    overlap_hashes = hash_spans(data, second_windows, second_windows + window - 1)
    return (
        segment_indices,
        np.maximum(second_windows - 1, first_windows[segment_indices]),
        np.minimum(second_windows, last_windows[segment_indices]),
        overlap_hashes,
    )
