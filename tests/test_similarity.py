"""Test title and viewer similarity against brute-force all-pairs reference implementations."""

import math
import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest

from tests.brute_force import group_values, titles_by_viewer
from tests.builders import make_df
from tests.comparison import assert_same_rows
from watchstats.models import title_overlap
from watchstats.models.title_overlap import find_similar_titles
from watchstats.models.viewer_overlap import find_similar_viewers
from watchstats.plans.learning import approx_similar_viewers


def make_watched_df(spark, watched: dict[str, set[str]]):
    rows = [
        (user, title)
        for user, titles in watched.items()
        for title in [*titles, *titles, None]
    ]
    return make_df(spark, rows, "user_id string, content_id string")


def reference_similar_titles(watched: dict[str, set[str]], places: int) -> list[tuple]:
    pairs = [(title, user) for user, titles in watched.items() for title in titles]
    audiences = {
        title: set(users)
        for title, users in group_values(pairs, lambda p: p[0], lambda p: p[1]).items()
    }
    rows = []
    for title, viewers in audiences.items():
        candidates = [
            (other, len(viewers & other_viewers), len(other_viewers))
            for other, other_viewers in audiences.items()
            if other != title
        ]
        ranked = sorted(
            (-Fraction(overlap**2, size), other, overlap, size)
            for other, overlap, size in candidates
            if overlap > 1
        )
        for rank, (_, other, overlap, size) in enumerate(ranked[:places], start=1):
            rows.append(
                (title, rank, other, overlap, overlap / math.sqrt(len(viewers) * size))
            )
    return rows


def reference_similar_viewers(watched: dict[str, set[str]]) -> set[tuple]:
    eligible_viewers = sorted(
        (user, titles) for user, titles in watched.items() if len(titles) >= 5
    )
    scored_pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible_viewers, 2)
    )
    return {row for row in scored_pairs if row[3] >= 0.6}


@pytest.mark.parametrize("broad_account_titles", [1, 10, 70, 1000])
def test_similar_titles_are_exact_for_any_broad_account_threshold(
    spark, broad_account_titles
):
    rng = random.Random(0)
    catalogue = ["", "～", "🍿", *(f"t{n}" for n in range(77))]
    title_counts = [80, 60, 55, 30, 20, 12, *(rng.randint(1, 4) for _ in range(120))]
    watched = {
        f"u{n}": set(rng.sample(catalogue, title_count))
        for n, title_count in enumerate(title_counts)
    }
    actual = find_similar_titles(
        make_watched_df(spark, watched), 3, broad_account_titles, block_titles=8
    )
    assert_same_rows(actual, reference_similar_titles(watched, places=3))


def test_full_catalogue_crawlers_do_not_cause_title_cross_join(spark):
    catalogue = [f"t{n:05}" for n in range(40_000)]
    actual = find_similar_titles(
        make_watched_df(spark, {f"crawler {n}": set(catalogue) for n in range(3)}),
        places=2,
    )
    match_counts = actual.groupBy("similar_content_id").count()
    assert_same_rows(
        match_counts, [("t00000", 39_999), ("t00001", 39_999), ("t00002", 2)]
    )


def test_block_pairs_are_pruned_for_crawlers_with_different_titles(spark, monkeypatch):
    rng = random.Random(0)
    catalogue = [f"t{n}" for n in range(600)]
    watched = {f"crawler {n}": set(rng.sample(catalogue, 300)) for n in range(40)}
    watched |= {
        f"fan {n} of {title}": {title} for title in catalogue[:300] for n in range(400)
    }
    block_pair_dfs = []
    original_promising_blocks = title_overlap._promising_blocks

    def spy_promising_blocks(*args):
        block_pair_dfs.append(original_promising_blocks(*args))
        return block_pair_dfs[0]

    monkeypatch.setattr(title_overlap, "_promising_blocks", spy_promising_blocks)
    assert_same_rows(
        find_similar_titles(make_watched_df(spark, watched), 3, block_titles=50),
        reference_similar_titles(watched, places=3),
    )
    # Of the 12 blocks, the 6 with niche titles need not be compared against the 6 with large audiences.
    assert block_pair_dfs[0].count() <= 12 * 11 - 6 * 6


def test_title_pairs_are_shuffled_once_even_with_broad_accounts(spark, capsys):
    watched = {
        "crawler": set("abcdef"),
        "guest": set("abcde"),
        "ann": set("abf"),
        "bob": set("ef"),
        "cy": set("ef"),
    }
    with patch.object(
        title_overlap, "top_per_group", wraps=title_overlap.top_per_group
    ) as top_per_group_spy:
        actual = find_similar_titles(
            make_watched_df(spark, watched), places=2, broad_account_titles=3
        )
    assert_same_rows(actual, reference_similar_titles(watched, places=2))
    candidates = top_per_group_spy.call_args.args[0]
    candidates.explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(src#\w+, dst#", capsys.readouterr().out
            )
        )
        == 1
    )


@pytest.mark.parametrize("broad_account_titles", [1, 10])
def test_null_viewer_counts_once_in_audience_size_but_not_in_overlap(
    spark, broad_account_titles
):
    plays = make_watched_df(
        spark, {"ann": {"", "a"}, "bob": {"", "a"}, None: {"", "a", "b"}}
    )
    actual = find_similar_titles(plays, broad_account_titles=broad_account_titles)
    assert_same_rows(actual, [("", 1, "a", 2, 2 / 3), ("a", 1, "", 2, 2 / 3)])


def test_null_titles_produce_no_similar_titles(spark):
    assert find_similar_titles(
        make_watched_df(spark, {"ann": set(), "bob": set()})
    ).isEmpty()


def test_similar_viewers_on_sample_data(spark, sample):
    expected = reference_similar_viewers(titles_by_viewer(sample.plays))
    actual = [
        tuple(row) for row in approx_similar_viewers(spark, sample.data_dir).collect()
    ]
    assert expected and len(set(actual)) == len(actual) and set(actual) <= expected
    assert len(expected) - len(actual) <= math.ceil(0.1 * len(expected))


def test_similar_viewers_with_duplicate_sets_threshold_pairs_and_tiled_sets(
    spark, either_route
):
    watched = {
        **{name: set("abcdef") for name in ("copy", "Copy", "", "🍿", "～")},
        **{name: set("abcdefghij") for name in ("exactly 0.6", "also 0.6")},
        **{name: set("abcd") for name in ("too few", "also too few")},
        "broad": {str(n) for n in range(300)},
        "broader": {str(n) for n in range(20, 380)},
    }
    assert_same_rows(
        find_similar_viewers(make_watched_df(spark, watched), tile_titles=64),
        reference_similar_viewers(watched),
    )
