from os.path import commonprefix

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
)
from watchstats.llm.fingerprints import (
    PrefixHashes,
    common_prefix_length,
    spans_equal,
    with_fingerprints,
)


@given(st.text("ab\x00😀", max_size=24))
def test_longest_common_extension_matches_brute_force(text):
    left, right = np.indices([len(text) + 1] * 2).reshape(2, -1)
    hashes = PrefixHashes([text])
    forward = hashes.extension(left, right, len(text) - np.maximum(left, right))
    backward = hashes.extension(left, right, np.minimum(left, right), backward=True)
    assert forward.tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(left, right)
    ]
    assert backward.tolist() == [
        len(commonprefix([text[:a][::-1], text[:b][::-1]])) for a, b in zip(left, right)
    ]


def test_longest_common_extension_is_exact_for_long_texts():
    shared_prefix = random_text(1, 20_000)
    hashes = PrefixHashes(["x" * 12_345, shared_prefix + "a", shared_prefix + "b"])
    assert hashes.extension(
        hashes.offsets[1:2], hashes.offsets[2:3], np.array([len(shared_prefix) + 1])
    ) == len(shared_prefix)


def test_fingerprints_match_iff_texts_match(spark):
    docs = [
        *edge_case_docs(),
        (1, "\x00"),
        (2, "\x00\x00"),
        (3, "ab"),
        (4, "ba"),
        (5, "ab"),
    ]
    fingerprinted_df = with_fingerprints(make_docs_df(spark, docs))
    pairs = {(row.text or "", row.fingerprint) for row in fingerprinted_df.collect()}
    assert (
        len(pairs)
        == len({fingerprint for _, fingerprint in pairs})
        == len({text or "" for _, text in docs})
    )
    assert_extra_columns_preserved(fingerprinted_df)


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    cases = {
        ("abcdefgh", "abcdefXY"): (6, 0, 0.75),
        ("😀bcd", "😀bXYcd"): (2, 2, 4 / 6),
        ("aaa", "aaaaaa"): (3, 0, 0.5),
        ("same", "same"): (4, 0, 1.0),
        ("text", None): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
    }
    rows = with_fingerprints(
        spark.createDataFrame(list(cases), "text string, copy string"), {"copy": "copy"}
    ).collect()
    assert {
        (row.text, row.copy): (row.copy_prefix, row.copy_suffix, row.near_copy)
        for row in rows
    } == cases
    assert all(
        (row.fingerprint == row.copy_fingerprint) == (row.near_copy == 1)
        for row in rows
    )


def test_span_comparison_column_expressions(spark):
    spans = [(1, 0, 3), (1, 0, 4), (3, 2, 0), (5, 0, 2), (-1, 0, 1), (None, 0, 1)]
    schema = "a string, b string, at int, spans array<struct<left_start:int, right_start:int, length:int>>"
    df = spark.createDataFrame(
        [("bánana", "ánax", 1, spans), ("x", None, 9, []), (None, "x", None, None)],
        schema,
    )
    a, b = F.col("a"), F.col("b")
    actual = df.select(
        common_prefix_length(a, F.col("at"), b, F.lit(0)),
        spans_equal(a, b, F.col("spans")),
    ).collect()
    assert actual == [(3, [True, False, True, False, False, False]), (0, []), (0, None)]


def test_handles_empty_input(spark):
    assert with_fingerprints(make_docs_df(spark, []), {"own": "text"}).collect() == []
