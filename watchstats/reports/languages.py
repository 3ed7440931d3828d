"""Reports on audio language preferences, their changes over time, and the reliability of the dominant language."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from watchstats.functions.aggregates import (
    has_language,
    most_frequent_value,
    highest_usage_play,
)
from watchstats.operators.cleaning import filter_known_language
from watchstats.operators.profile import dominant_language_agg, aggregate_by_pair
from watchstats.operators.sessions import PLAY_ORDER
from watchstats.operators.skew import HotKeys, salted_join
from watchstats.operators.windows import KeyedRows, share_of_group_total
from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN, PAIR_KEYS
from watchstats.scratch import materialize


def most_common_language(profile: DataFrame, key: str, output_col: str) -> DataFrame:
    """Return the known language with the most profile rows per `key`, breaking ties by the smallest value."""
    counts = profile.filter(has_language()).groupBy(key, LANGUAGE_COLUMN).count()
    return counts.groupBy(key).agg(
        most_frequent_value(F.col(LANGUAGE_COLUMN), F.col("count")).alias(output_col)
    )


def viewer_language_shares(profile: DataFrame) -> DataFrame:
    """Rank each viewer's known languages by their share of that viewer's plays."""
    preference_rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("plays"), LANGUAGE_COLUMN)
    )
    return (
        profile.filter(has_language())
        .groupBy("user_id", LANGUAGE_COLUMN)
        .agg(
            F.count("*").alias("titles"),
            F.sum("streams").cast("long").alias("plays"),
            F.sum("mou").alias("mou"),
        )
        .withColumns(
            {
                "play_share": share_of_group_total(["user_id"], "plays"),
                "preference": preference_rank,
            }
        )
    )


def impute_missing_languages(plays: DataFrame) -> DataFrame:
    """Impute a language for profile rows that have a title but no language, recording the source in `filled_from`.

    Sources in order of precedence: the highest-usage play with a known language for the `pair`, the most common language
    for the `viewer`, then the most common language for the `title`. Imputed values are never used to impute other rows.
    """
    sort_key = F.struct(F.col("mou").isNull(), -F.col("mou"), ORDER_COLUMN)
    pair_language = F.min_by(LANGUAGE_COLUMN, F.when(has_language(), sort_key)).alias(
        "pair"
    )
    pairs = materialize(
        aggregate_by_pair(
            plays.filter(F.col("content_id").isNotNull()),
            dominant_language_agg(),
            pair_language,
        )
    )
    missing = candidates = pairs.filter(~has_language())
    for key, source in (("user_id", "viewer"), ("content_id", "title")):
        fallback = most_common_language(pairs, key, source)
        candidates = salted_join(
            candidates,
            fallback,
            [key],
            "left",
            spread_by=PAIR_KEYS,
            hot=HotKeys.find(missing, [key]),
        )
    sources = ("pair", "viewer", "title")
    filled_from = F.coalesce(
        *[F.when(F.col(source).isNotNull(), source) for source in sources],
        F.lit("none")
    )
    return candidates.select(
        *PAIR_KEYS,
        F.coalesce(*sources).alias("filled_language"),
        filled_from.alias("filled_from")
    )


def find_language_rule_conflicts(plays: DataFrame) -> DataFrame:
    """Find viewer-title pairs where the highest-usage play's language is not the language with the most total usage."""
    language = F.col(LANGUAGE_COLUMN)
    total = F.col("total")
    language_totals = aggregate_by_pair(
        plays.filter(F.col("content_id").isNotNull() & F.col("mou").isNotNull()),
        # Round to six decimals so that floating-point summation order cannot turn a tie into a conflict.
        F.round(F.sum("mou"), 6).alias("total"),
        highest_usage_play().alias("top_play"),
        within=[LANGUAGE_COLUMN],
    )
    candidate = F.struct(language.alias("language"), total)
    pairs = aggregate_by_pair(
        language_totals,
        F.min_by(candidate, "top_play").alias("by_peak"),
        F.min_by(candidate, F.struct(-total, language.isNull(), language)).alias(
            "by_total"
        ),
    )
    by_peak = F.col("by_peak")
    by_total = F.col("by_total")
    return pairs.filter(by_total.total > by_peak.total).select(
        "user_id",
        "content_id",
        by_peak.language.alias("peak_language"),
        by_peak.total.alias("peak_language_mou"),
        by_total.language.alias("total_language"),
        by_total.total.alias("total_language_mou"),
    )


def language_history(plays: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each viewer-title pair's dominant language, with `valid_from` and `valid_to` dates."""
    daily = aggregate_by_pair(
        plays.filter(F.col("content_id").isNotNull()),
        highest_usage_play().alias("top_play"),
        within=["folder_date"],
    )
    # Each window partition has at most one row per day, regardless of the pair's play count.
    pair_window = Window.partitionBy(*PAIR_KEYS).orderBy("folder_date")
    language = F.col(LANGUAGE_COLUMN)
    is_new_version = (F.row_number().over(pair_window) == 1) | ~language.eqNullSafe(
        F.lag(language).over(pair_window)
    )
    return (
        daily.withColumn(
            LANGUAGE_COLUMN, F.min("top_play").over(pair_window)[LANGUAGE_COLUMN]
        )
        .withColumn("starts_run", is_new_version)
        .filter("starts_run")
        .select(
            "user_id",
            "content_id",
            F.col("folder_date").alias("valid_from"),
            F.lead("folder_date").over(pair_window).alias("valid_to"),
            LANGUAGE_COLUMN,
        )
    )


def language_switches(plays: DataFrame) -> DataFrame:
    """Count switches between known languages across a viewer's successive plays of the same title."""
    title_plays = plays.filter(F.col("content_id").isNotNull())
    language_plays = filter_known_language(title_plays).select(
        *PAIR_KEYS, *PLAY_ORDER, F.col(LANGUAGE_COLUMN).alias("to_language")
    )
    return (
        KeyedRows.of(
            language_plays,
            PAIR_KEYS,
            order=PLAY_ORDER,
            hot=HotKeys.find(title_plays, PAIR_KEYS),
        )
        .with_previous("from_language", F.col("to_language"))
        .rows()
        .filter(F.col("from_language") != F.col("to_language"))
        .groupBy("from_language", "to_language")
        .agg(
            F.count("*").alias("switches"),
            F.count_distinct("user_id").alias("viewers"),
            F.count_distinct("content_id").alias("titles"),
        )
    )
