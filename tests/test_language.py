from pyspark.sql import functions as F

from tests.builders import make_df
from tests.comparison import assert_same_rows
from watchstats.operators.language import (
    label_from_mapping,
    filter_max_usage_plays,
    top_language_per_pair,
    with_dominant_language,
)
from watchstats.schema import LANGUAGE_COLUMN
from watchstats.sources.datasets import typed_plays

NAN = float("nan")

# Maps each title to its ordered (usage, language) plays and the dominant language expected on all of them.
CASES = {
    "highest usage": ([(10.0, "Eng"), (20.0, "Hin"), (5.0, "Eng")], "Hin"),
    "first of a tie": ([(20.0, "Eng"), (10.0, "Hin"), (20.0, "Tam")], "Eng"),
    "single play, not total": ([(6.0, "Eng"), (6.0, "Eng"), (10.0, "Hin")], "Hin"),
    "unmeasured never wins": ([(None, "Eng"), (NAN, "Tam"), (-1.0, "Hin")], "Hin"),
    "nothing measured": ([(None, "Eng"), (NAN, "Hin"), (None, "Tam")], None),
    "zeros tie": ([(-0.0, "Eng"), (0.0, "Hin"), (-0.0, "Tam")], "Eng"),
    "empty text wins": ([(1.0, "Eng"), (2.0, ""), (1.0, "Eng")], ""),
    "null wins": ([(1.0, "Eng"), (2.0, None), (2.0, "Eng")], None),
}


def make_language_plays_df(spark, rows):
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    return make_df(
        spark,
        indexed_rows,
        f"event_order long, user_id string, content_id string, mou double, {LANGUAGE_COLUMN} string",
    )


def test_dominant_language_selection_rules(spark, either_route):
    rows = [
        ("ann", title, *play) for title, (plays, _) in CASES.items() for play in plays
    ]
    expected = [(n, *row[:3], CASES[row[1]][1]) for n, row in enumerate(rows)]
    assert_same_rows(
        with_dominant_language(make_language_plays_df(spark, rows).repartition(5)),
        expected,
    )


def test_dominant_language_is_per_viewer_and_null_for_null_keys(spark, either_route):
    rows = [("ann", "t1", 9.0, "Hin"), ("bob", "t1", 5.0, "Eng")]
    rows += [("ann", None, 1.0, "Eng"), (None, "t1", 1.0, "Eng")] * 3
    labelled_df = with_dominant_language(make_language_plays_df(spark, rows)).orderBy(
        "event_order"
    )
    assert [row[LANGUAGE_COLUMN] for row in labelled_df.collect()] == [
        "Hin",
        "Eng",
        *[None] * 6,
    ]


def test_preserves_extra_columns_and_column_order(spark, either_route):
    plays = make_language_plays_df(spark, [("ann", "t1", 1.0, "Eng")] * 3).withColumn(
        "tags", F.create_map(F.lit("a"), F.lit(1))
    )
    assert with_dominant_language(plays).columns == plays.columns
    assert_same_rows(with_dominant_language(plays), plays)


def test_ties_resolve_to_first_row_without_order_column(spark, either_route):
    plays = make_language_plays_df(
        spark, [("ann", "t1", 20.0, language) for language in ("Hin", "Eng", "Tam")]
    ).drop("event_order")
    assert_same_rows(with_dominant_language(plays), [("ann", "t1", 20.0, "Hin")] * 3)


def test_empty_input_preserves_schema(spark):
    plays = make_language_plays_df(spark, [])
    labelled_df = with_dominant_language(plays)
    assert labelled_df.isEmpty() and labelled_df.dtypes == plays.dtypes


def test_labelling_is_idempotent_and_matches_lookup_join(spark, odd_dir):
    plays = typed_plays(spark, odd_dir)
    labelled_df = with_dominant_language(plays)
    assert_same_rows(with_dominant_language(labelled_df), labelled_df)
    assert_same_rows(
        label_from_mapping(plays, top_language_per_pair(plays)).select(
            *labelled_df.columns
        ),
        labelled_df,
    )


def test_unmatched_play_gets_null_language(spark):
    mapping_df = top_language_per_pair(
        make_language_plays_df(spark, [("ann", "t1", 1.0, None)])
    )
    labelled_df = label_from_mapping(
        make_language_plays_df(
            spark, [("ann", "t1", 9.0, "Eng"), ("ann", "t2", 9.0, "Eng")]
        ),
        mapping_df,
    )
    assert_same_rows(
        labelled_df.select("content_id", "own_language", "matched", LANGUAGE_COLUMN),
        [("t1", "Eng", True, None), ("t2", "Eng", False, None)],
    )


def test_max_usage_filter_keeps_all_ties(spark, either_route):
    rows = [
        (None, "t1", 2.0, "Eng"),
        (None, "t1", NAN, "Eng"),
        (None, "t1", 2.0, "Hin"),
        (None, "t1", 1.0, "Tam"),
    ]
    max_usage_df = filter_max_usage_plays(
        make_language_plays_df(spark, [*rows, ("ann", "t1", None, "Eng")])
    )
    assert_same_rows(
        max_usage_df.select("event_order", LANGUAGE_COLUMN, "tied_rows"),
        [(0, "Eng", 2), (2, "Hin", 2)],
    )
