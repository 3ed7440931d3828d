"""Exact and approximate reports on viewers, titles and viewing behaviour."""

from pyspark.sql import DataFrame, SparkSession

from watchstats.jobs.publishing import publish_reach_summaries
from watchstats.operators import sessions
from watchstats.operators.profile import build_profiles_by_type
from watchstats.plans.defaults import load_plays
from watchstats.reports import capacity, catalogue, estimates, titles, usage, viewers
from watchstats.scratch import scratch_path
from watchstats.sources.datasets import playback_events, run_requests, title_catalogue


def viewer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each viewer's volume, breadth of viewing, preferred language, modal hour and active period."""
    return viewers.viewer_summary(load_plays(spark, data_dir))


def heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually active accounts, with signals that separate shared and automated accounts from heavy viewers."""
    return viewers.heavy_accounts(load_plays(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households: connected components of accounts linked by shared app installations."""
    return viewers.linked_accounts(playback_events(spark, data_dir))


def active_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and four-week active viewers, and first-time viewers, for each folder date."""
    return viewers.active_viewers(load_plays(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention in subsequent weeks for each weekly cohort of new viewers."""
    return viewers.retention_cohorts(load_plays(spark, data_dir))


def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each title's audience, repeat viewing, typical usage, top language and peak hour."""
    return titles.title_summary(load_plays(spark, data_dir))


def top_titles_per_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by viewer count for each content type and dominant language."""
    return titles.language_charts(build_profiles_by_type(load_plays(spark, data_dir)))


def trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten titles by week-over-week gain in viewers."""
    return titles.trending_titles(load_plays(spark, data_dir))


def audience_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing by content type, local weekday and hour."""
    return usage.audience_by_weekday_hour(load_plays(spark, data_dir))


def usage_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate usage and exact viewer counts by content type, dominant language and device, with all subtotals."""
    return usage.usage_cube(load_plays(spark, data_dir))


def carousel_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate viewing by the tab, carousel and slot it was started from."""
    return usage.carousel_usage(load_plays(spark, data_dir))


def deeplink_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-touch attribution of viewing to deep links, by medium, source and campaign."""
    return usage.deeplink_attribution(load_plays(spark, data_dir))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's sessions, with start and end times, usage, title count and dominant language."""
    return sessions.aggregate_sessions(load_plays(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent viewing sessions per local hour, for capacity planning."""
    return capacity.peak_concurrency(load_plays(spark, data_dir))


def series_drop_off(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute viewer drop-off for each series in episode order."""
    return catalogue.series_drop_off(
        load_plays(spark, data_dir), title_catalogue(spark, data_dir)
    )


def viewer_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each viewer's genre affinity relative to the overall audience."""
    return catalogue.genre_affinity(
        load_plays(spark, data_dir), title_catalogue(spark, data_dir)
    )


def next_title_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title-to-title transition probabilities for up-next recommendations."""
    return sessions.aggregate_title_transitions(load_plays(spark, data_dir))


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers per title and audio language."""
    return estimates.estimate_title_reach(load_plays(spark, data_dir))


def approx_range_reach(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write compact daily summaries and use them to estimate the reach and profile size of each run request."""
    summaries = publish_reach_summaries(
        load_plays(spark, data_dir), output or scratch_path(spark, "reach")
    )
    return estimates.estimate_range_reach(
        summaries.read(), run_requests(spark, data_dir)
    )


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of usage per play, by content type and device."""
    return estimates.estimate_usage_quantiles(load_plays(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the viewers, titles and viewer-title pairs with a large share of all plays, with approximate counts."""
    return estimates.find_heavy_hitters(load_plays(spark, data_dir))
