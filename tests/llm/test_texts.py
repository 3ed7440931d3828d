import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from watchstats.llm.arrays import HashSet, merge_ranges
from watchstats.llm.documents import chunk_by_size
from watchstats.llm.texts import (
    PUNCTUATION_SPLIT_TABLE,
    WHITESPACE_SPLIT_TABLE,
    Texts,
    Words,
    code_point_offsets,
    hash_spans,
)

WORD_PATTERNS = {
    WHITESPACE_SPLIT_TABLE: rb"[^\x20\x09-\x0D]+",
    PUNCTUATION_SPLIT_TABLE: rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@given(st.lists(st.none() | st.text(max_size=12)), st.sampled_from(list(WORD_PATTERNS)))
def test_words_do_not_cross_text_boundaries(texts, split_table):
    words = Words.of(
        Texts.of(pa.array(["sliced off", *texts], pa.string())[1:]), split_table
    )
    word_bytes = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    words_per_text = [
        word_bytes[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_per_text == [
        re.findall(WORD_PATTERNS[split_table], (text or "").encode().lower())
        for text in texts
    ]


def test_span_hashes_match_only_for_equal_spans():
    spans = [
        fill * length + suffix
        for fill in (b"\0", b"a")
        for length in range(260)
        for suffix in (b"", b"b")
    ]
    texts = Texts.joined(spans + spans[::-1])
    hashes = hash_spans(texts.data, texts.offsets[:-1], texts.offsets[1:])
    assert len(set(zip(texts, hashes))) == len(set(hashes)) == len(set(spans))


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 5))))
def test_merged_ranges_are_maximal(ranges):
    starts, lengths = np.array(ranges, int).reshape(-1, 2).T
    coverage_mask = "".join(
        "x" if any(0 <= i - start < size for start, size in ranges) else " "
        for i in range(50)
    )
    assert list(zip(*merge_ranges(starts, starts + lengths))) == [
        run.span() for run in re.finditer("x+", coverage_mask)
    ]


@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_set_finds_exactly_its_members(members, extra_keys):
    hash_set = HashSet(np.array(sorted(members), np.uint64))
    lookup_keys = np.array([*extra_keys, *members], np.uint64)
    matched_indices, member_indices = hash_set.find(lookup_keys)
    assert matched_indices.tolist() == [
        i for i, value in enumerate(lookup_keys.tolist()) if value in members
    ]
    assert (hash_set.hashes[member_indices] == lookup_keys[matched_indices]).all()


def test_oversized_row_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 5, 1]), 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_converts_byte_offsets_to_code_point_offsets():
    assert code_point_offsets("aé😀b".encode(), [0, 1, 3, 7, 8]) == [0, 1, 2, 3, 4]
