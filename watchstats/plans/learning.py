"""Query plans for similarity, ranking, recommendation and prediction models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from watchstats.models import (
    embeddings,
    forecast,
    recommendations,
    title_graph,
    title_overlap,
)
from watchstats.models.language_choice import predict_languages
from watchstats.models.lapse import predict_churn
from watchstats.models.personas import build_persona_profiles, materialize_persona_plays
from watchstats.models.segments import cluster_viewers_by_hour
from watchstats.models.viewer_overlap import find_similar_viewers
from watchstats.operators.cleaning import clean_events
from watchstats.plans.defaults import FORECAST_WEEK_START, HISTORY_END, load_plays
from watchstats.reports.catalogue import get_latest_entries
from watchstats.sources.datasets import household_events, title_catalogue


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten similar titles for each title, ranked by audience overlap."""
    return title_overlap.find_similar_titles(load_plays(spark, data_dir))


def approx_similar_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that watch nearly the same set of titles."""
    return find_similar_viewers(load_plays(spark, data_dir))


def title_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank on the graph of viewer transitions between titles."""
    return title_graph.compute_title_pagerank(load_plays(spark, data_dir))


def title_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the title transition graph, as candidates for themed carousels."""
    return title_graph.detect_title_communities(load_plays(spark, data_dir))


def title_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an embedding for each title from the play sequences within sessions."""
    return embeddings.train_title_embeddings(load_plays(spark, data_dir))


def recommend_titles(
    spark: SparkSession, data_dir: str, *, as_of: date = HISTORY_END
) -> DataFrame:
    """Recommend ten unwatched titles per viewer, using plays with a folder date before `as_of`."""
    return recommendations.recommend_titles(
        load_plays(spark, data_dir).filter(F.col("folder_date") < as_of)
    )


def viewer_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into five segments by their local viewing hours."""
    return cluster_viewers_by_hour(load_plays(spark, data_dir))


def predict_audio_language(
    spark: SparkSession, data_dir: str, *, as_of: date = HISTORY_END
) -> DataFrame:
    """Predict the audio language of each play on or after `as_of`, training on earlier plays."""
    plays = load_plays(spark, data_dir)
    is_history = F.col("folder_date") < as_of
    return predict_languages(plays.filter(is_history), plays.filter(~is_history))


def predict_viewer_lapse(
    spark: SparkSession, data_dir: str, *, as_of: date = HISTORY_END
) -> DataFrame:
    """Predict each viewer's churn probability, where churn means no plays in the two weeks starting at `as_of`."""
    return predict_churn(load_plays(spark, data_dir), as_of)


def forecast_hourly_plays(
    spark: SparkSession, data_dir: str, *, as_of: date = FORECAST_WEEK_START
) -> DataFrame:
    """Forecast the play count for each local hour of the week starting at `as_of`."""
    return forecast.forecast_hourly_plays(load_plays(spark, data_dir), as_of)


def split_shared_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a viewing profile per account persona, using learned title themes to represent preferences."""
    plays = materialize_persona_plays(load_plays(spark, data_dir))
    return build_persona_profiles(plays, title_graph.assign_title_themes(plays))


def split_household_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a viewing profile per person on a family-plan account, using title genres to represent preferences."""
    themes = get_latest_entries(title_catalogue(spark, data_dir)).withColumn(
        "theme", F.col("genres")
    )
    return build_persona_profiles(
        materialize_persona_plays(clean_events(household_events(spark, data_dir))),
        themes,
    )
