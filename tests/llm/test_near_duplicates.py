import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_docs_df,
    edge_case_docs,
    random_text,
    read_docs,
)
from watchstats.llm import near_duplicates, queries
from watchstats.llm.arrays import splitmix64
from watchstats.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from watchstats.llm.shingles import GlobalOrderings, parity_sketch


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


BOILERPLATE = random_text(1, 80)
DOCS = [
    # Docs 1 and 2 (10 and 8 shingles) have a Jaccard similarity of exactly 0.8. Doc 3 (7 shingles) matches only doc 2.
    (1, numbered_words(0, 14)),
    (2, numbered_words(0, 12).upper().replace(" ", "\t\n")),
    (3, numbered_words(0, 11)),
    # These share 79 of 99 shingles, just below the threshold.
    (4, numbered_words(100, 203)),
    (5, numbered_words(100, 183)),
    (6, "Two words"),
    (7, "two  WORDS"),
    (8, "words two"),
    *(
        (100 + step, numbered_words(1000 + 5 * step, 1060 + 5 * step))
        for step in range(40)
    ),
    *(
        (200 + seed, apply_random_edits(random_text(2, 150), seed, 1 + seed % 4))
        for seed in range(150)
    ),
    *(
        (400 + seed, f"{BOILERPLATE} {random_text(400 + seed, 6 + seed % 9)}")
        for seed in range(60)
    ),
    *((500 + seed, random_text(3, 30)) for seed in range(150)),
    *edge_case_docs(),
]


def reference_near_duplicates(docs, shingle_words=5, threshold=Fraction(4, 5)):
    def build_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + shingle_words])
            for i in range(max(len(words) - shingle_words + 1, bool(words)))
        }

    shingle_sets = [build_shingles(text) for _, text in docs]
    groups = [{i} for i in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if groups[a] is not groups[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if overlap >= threshold * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                merged = groups[a] | groups[b]
                for member in merged:
                    groups[member] = merged
    group_ids = [
        min({docs[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingles), group_id)
        for (doc_id, _), shingles, group_id in zip(docs, shingle_sets, group_ids)
    ]


@given(
    st.sets(st.integers(0, 60), min_size=1),
    st.sets(st.integers(0, 60), max_size=6),
    st.sets(st.integers(0, 60)),
)
def test_sketch_and_prefix_filters_have_no_false_negatives(
    shingles, symmetric_diff, frequent_shingles
):
    def hash_values(values):
        return splitmix64(np.array(sorted(values), np.uint64))

    other_shingles = shingles ^ symmetric_diff
    hamming_distance = np.bitwise_count(
        (
            parity_sketch(hash_values(shingles))
            ^ parity_sketch(hash_values(other_shingles))
        ).view(np.uint64)
    ).sum()
    assert hamming_distance <= len(symmetric_diff)
    if 5 * len(shingles & other_shingles) >= 4 * len(shingles | other_shingles):
        orderings = GlobalOrderings(
            hash_values(frequent_shingles),
            np.arange(len(frequent_shingles)) + 2,
            Fraction(4, 5),
        )
        prefixes = zip(
            orderings.prefixes(hash_values(shingles), range(3)),
            orderings.prefixes(hash_values(other_shingles), range(3)),
        )
        assert all(set(left) & set(right) for left, right in prefixes)


def test_groups_match_reference(spark):
    expected = reference_near_duplicates(DOCS)
    assert [group_id for _, _, group_id in expected[:8]] == [1, 1, 1, 4, 5, 6, 6, 8]
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, DOCS), tile_nodes=16), expected
    )


def test_groups_match_reference_without_leader_pairs(spark, monkeypatch):
    def return_no_pairs(self, postings_df):
        return postings_df.selectExpr("key AS src", "key AS dst").limit(0)

    monkeypatch.setattr(
        near_duplicates._SimilaritySelfJoin, "_pairs_with_leaders", return_no_pairs
    )
    assert_same_rows(
        find_near_duplicates(make_docs_df(spark, DOCS), tile_nodes=16),
        reference_near_duplicates(DOCS),
    )


def test_custom_parameters_with_hot_keys(spark, configure):
    configure({"spark.watchstats.hotKeyRows": 100})
    groups_df = find_near_duplicates(
        make_docs_df(spark, DOCS), shingle_words=2, threshold=0.9, orders=1
    )
    assert_same_rows(groups_df, reference_near_duplicates(DOCS, 2, Fraction(9, 10)))


def test_deduplication_keeps_one_row_per_group(spark):
    docs = [*DOCS[:8], (None, "two words"), *edge_case_docs()]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        {doc for doc in DOCS[:8] + edge_case_docs() if doc[0] not in (2, 3, 7)},
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_near_duplicate_groups_query_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.001"
    assert_same_rows(
        queries.near_duplicate_groups(spark, str(data_dir)),
        reference_near_duplicates(read_docs(data_dir)),
    )


def test_empty_input(spark):
    assert find_near_duplicates(make_docs_df(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicates(make_docs_df(spark, []), threshold=0)
