"""Queries for the dominant audio language, its intermediate steps, and language preference reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.jobs.publishing import publish_language_mapping
from watchstats.operators import language
from watchstats.operators.profile import viewing_profile
from watchstats.plans.defaults import HISTORY_END, load_plays
from watchstats.reports import languages as reports
from watchstats.schema import LANGUAGE_COLUMN, ORDER_COLUMN
from watchstats.scratch import scratch_path
from watchstats.sources.datasets import typed_plays


def dominant_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each typed play with the language of the highest-usage play for its viewer-title pair."""
    return language.with_dominant_language(typed_plays(spark, data_dir))


def pair_max_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed plays, each with the highest usage of its viewer and title."""
    return language.with_pair_max_usage(typed_plays(spark, data_dir))


def peak_usage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed plays that reach the highest usage of their viewer and title, ties included."""
    return language.filter_max_usage_plays(typed_plays(spark, data_dir))


def pair_top_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lookup from viewer-title pair to dominant language, including the typed play that determined it."""
    return language.top_language_per_pair(typed_plays(spark, data_dir))


def join_pair_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join typed plays to the language lookup built from them, returning the original and dominant languages."""
    plays = typed_plays(spark, data_dir)
    return _select_label_columns(
        language.label_from_mapping(plays, language.top_language_per_pair(plays))
    )


def label_plays_from_mapping(
    spark: SparkSession,
    data_dir: str,
    *,
    new_from: date = HISTORY_END,
    output: str | None = None
) -> DataFrame:
    """Write a language lookup built from the dates before `new_from`, and use it to label the remaining plays."""
    plays = load_plays(spark, data_dir)
    is_new = F.col("folder_date") >= new_from
    mapping = publish_language_mapping(
        plays.filter(~is_new), output or scratch_path(spark, "language-mapping")
    )
    return _select_label_columns(
        language.label_from_mapping(plays.filter(is_new), mapping.read())
    )


def pair_language_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dominant language history of each viewer-title pair, for point-in-time lookups."""
    return reports.language_history(load_plays(spark, data_dir))


def viewer_language_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each viewer's languages by share of plays, for choosing default audio tracks."""
    return reports.viewer_language_shares(viewing_profile(load_plays(spark, data_dir)))


def fill_missing_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a language for profile rows whose highest-usage play has none."""
    return reports.impute_missing_languages(load_plays(spark, data_dir))


def language_rule_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewer-title pairs whose highest-usage play is not in the language with the highest total usage."""
    return reports.find_language_rule_conflicts(load_plays(spark, data_dir))


def language_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often viewers switch from one language to another within a title."""
    return reports.language_switches(load_plays(spark, data_dir))


def _select_label_columns(labelled_plays: DataFrame) -> DataFrame:
    return labelled_plays.select(
        ORDER_COLUMN,
        "user_id",
        "content_id",
        "own_language",
        "matched",
        LANGUAGE_COLUMN,
    )
