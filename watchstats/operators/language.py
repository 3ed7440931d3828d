"""The dominant audio language of a viewer and title: the language of their single play with the highest usage.

The operators take any table with `event_order`, `user_id`, `content_id`, numeric `mou` and `selectedAudioLanguage`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.functions.aggregates import has_valid_usage, highest_usage_play
from watchstats.operators.skew import salted_join
from watchstats.operators.windows import KeyedRows
from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN, PAIR_KEYS
from watchstats.scratch import materialize


def top_play_language(top_play: Column) -> Column:
    """Return the language of a pair's `highest_usage_play`, or null if the viewer or title is null."""
    return F.when(
        F.col("user_id").isNotNull() & F.col("content_id").isNotNull(),
        top_play[LANGUAGE_COLUMN],
    )


def with_dominant_language(plays: DataFrame) -> DataFrame:
    """Overwrite each play's language with its pair's dominant language, or null if the pair has no valid usage.

    Other columns pass through unchanged. If `event_order` is missing, the order in which Spark reads the rows is used.
    """
    if ORDER_COLUMN not in plays.columns:
        return with_dominant_language(
            materialize(plays.withColumn(ORDER_COLUMN, F.monotonically_increasing_id()))
        ).drop(ORDER_COLUMN)
    with_top_play = (
        KeyedRows.of(plays, PAIR_KEYS)
        .with_aggregates(_top_play=highest_usage_play())
        .rows()
    )
    return with_top_play.withColumn(
        LANGUAGE_COLUMN, top_play_language(F.col("_top_play"))
    ).drop("_top_play")


def top_language_per_pair(plays: DataFrame) -> DataFrame:
    """Build a lookup table from pair to language, with the `mou` and `event_order` of the highest-usage play."""
    top_play = F.col("top")
    top_plays = (
        plays.groupBy("user_id", "content_id")
        .agg(highest_usage_play().alias("top"))
        .filter(top_play.isNotNull())
    )
    return top_plays.select(
        "user_id",
        "content_id",
        top_play[LANGUAGE_COLUMN].alias(LANGUAGE_COLUMN),
        (-top_play.negated_mou).alias("mou"),
        top_play[ORDER_COLUMN].alias(ORDER_COLUMN),
    )


def label_from_mapping(plays: DataFrame, mapping: DataFrame) -> DataFrame:
    """Look up each play's language in `mapping` by pair. Unmatched plays get null.

    `matched` indicates whether the pair was found, and `own_language` preserves the play's original language.
    """
    return salted_join(
        plays.withColumnRenamed(LANGUAGE_COLUMN, "own_language"),
        mapping.select(*PAIR_KEYS, LANGUAGE_COLUMN, F.lit(True).alias("matched")),
        PAIR_KEYS,
        "left",
        spread_by=[ORDER_COLUMN],
    ).fillna({"matched": False})


def with_pair_max_usage(plays: DataFrame) -> DataFrame:
    """Add `max_mou`, the maximum valid usage of the play's pair."""
    return (
        KeyedRows.of(plays, PAIR_KEYS)
        .with_aggregates(max_mou=F.max(F.when(has_valid_usage(), F.col("mou"))))
        .rows()
    )


def filter_max_usage_plays(plays: DataFrame) -> DataFrame:
    """The plays that reach the highest usage of their pair, with the number of such plays in `tied_rows`."""
    return (
        KeyedRows.of(plays.filter(has_valid_usage()), PAIR_KEYS)
        .with_aggregates(_max_mou=F.max("mou"))
        .transform(
            lambda df: df.filter(F.col("mou") == F.col("_max_mou")).drop("_max_mou")
        )
        .with_aggregates(tied_rows=F.count("*"))
        .rows()
    )
