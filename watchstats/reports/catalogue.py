"""Reports that join plays to editorial metadata from the title catalogue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstats.operators.profile import viewing_profile
from watchstats.operators.sessions import PLAY_ORDER
from watchstats.operators.skew import lookup_join
from watchstats.operators.windows import KeyedRows
from watchstats.schema import ORDER_COLUMN
from watchstats.scratch import materialize, materialize_with_aggregates

_EPISODE_KEYS = ["series_id", "episode_no"]


def get_latest_entries(catalogue: DataFrame) -> DataFrame:
    """Return the latest entry per title by `entry_id`, with `genres` deduplicated, sorted and stripped of nulls."""
    entry = F.struct(
        F.array_sort(F.array_distinct(F.array_compact("genres"))).alias("genres"),
        *_EPISODE_KEYS
    )
    valid_rows = catalogue.filter(F.col("content_id").isNotNull())
    return (
        valid_rows.groupBy("content_id")
        .agg(F.max_by(entry, "entry_id").alias("entry"))
        .select("content_id", "entry.*")
    )


def genre_affinity(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return `titles`, `plays`, `mou`, `play_share` and `lift` over the overall audience share per viewer and genre.

    A title's plays and usage are split evenly across its genres. Titles with no genres are grouped under a null genre.
    """
    genres = get_latest_entries(catalogue).select("content_id", "genres")
    profile = lookup_join(
        viewing_profile(plays), genres, ["content_id"], "left", spread_by=["user_id"]
    )
    genre_count = F.greatest(F.array_size("genres"), F.lit(1))
    viewer_genres, totals = materialize_with_aggregates(
        profile.withColumn("genre", F.explode_outer("genres"))
        .groupBy("user_id", "genre")
        .agg(
            F.count("content_id").alias("titles"),
            F.sum(F.col("streams") / genre_count).alias("plays"),
            F.sum(F.col("mou") / genre_count).alias("mou"),
        ),
        plays=F.sum("plays"),
    )
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("genre")
    baseline = viewer_genres.groupBy(join_key.alias("key")).agg(
        (F.sum("plays") / F.lit(totals.plays)).alias("usual_share")
    )
    with_viewer_totals = (
        KeyedRows.of(viewer_genres, ["user_id"])
        .with_aggregates(viewer_plays=F.sum("plays"))
        .rows()
    )
    share = F.col("plays") / F.col("viewer_plays")
    return lookup_join(
        with_viewer_totals.withColumn("key", join_key),
        baseline,
        ["key"],
        spread_by=["user_id"],
    ).select(
        *viewer_genres.columns,
        share.alias("play_share"),
        (share / F.col("usual_share")).alias("lift")
    )


def series_drop_off(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build an episode funnel with `viewers`, `reached` and the `continuation` rate from the previous episode.

    A viewer reaches an episode by playing it at any time after reaching the previous one. Titles with the same series
    and episode number count as one episode, and gaps in the numbering are ignored.
    """
    titles = materialize(
        get_latest_entries(catalogue).select("content_id", *_EPISODE_KEYS).dropna()
    )
    ordered_episodes = KeyedRows.of(
        titles.select(*_EPISODE_KEYS).distinct(), ["series_id"], order=["episode_no"]
    )
    episodes = materialize(ordered_episodes.with_running_total("step", F.lit(1)).rows())
    steps = titles.join(episodes, _EPISODE_KEYS).select(
        "content_id", "series_id", "step"
    )
    episode_plays = lookup_join(
        plays.select("user_id", "content_id", *PLAY_ORDER),
        steps,
        ["content_id"],
        spread_by=[ORDER_COLUMN],
    )
    episode_plays = materialize(episode_plays.drop("content_id"))

    step_keys = ["series_id", "step"]
    viewers = episode_plays.groupBy(*step_keys).agg(
        F.count_distinct("user_id").alias("viewers")
    )
    reached = (
        _compute_funnel_steps(episode_plays)
        .groupBy(*step_keys)
        .agg(F.count("*").alias("reached"))
    )
    funnel = materialize(
        episodes.join(viewers, step_keys, "left")
        .join(reached, step_keys, "left")
        .fillna(0)
    )
    funnel = (
        KeyedRows.of(funnel, ["series_id"], order=["step"])
        .with_previous("before", F.col("reached"))
        .rows()
    )
    return funnel.select(
        *_EPISODE_KEYS,
        "viewers",
        "reached",
        F.try_divide("reached", "before").alias("continuation")
    )


def _compute_funnel_steps(episode_plays: DataFrame) -> DataFrame:
    """Return a `series_id` and `step` row for each funnel step that each viewer reaches.

    A viewer's state is the next expected step. Plays from a shared account are split into time slices. Each slice
    yields a transition map from every possible start state to its end state, and the maps are applied in order.
    """

    def compute_transition(start_step: Column) -> Column:
        end_step = F.aggregate(
            "steps",
            start_step,
            lambda next_step, step: next_step + (step == next_step).cast("long"),
        )
        return F.struct(start_step.alias("before"), end_step.alias("after"))

    def apply_transition(next_step: Column, time_slice: Column) -> Column:
        return F.coalesce(
            F.try_element_at(F.map_from_entries(time_slice["progress"]), next_step),
            next_step,
        )

    funnel_keys = ["user_id", "series_id"]
    first_step = F.lit(1).cast("long")
    start_steps = F.when(F.col("slice").isNull(), F.array(first_step)).otherwise(
        F.array_distinct("steps")
    )
    return (
        KeyedRows.of(episode_plays, funnel_keys, order=PLAY_ORDER)
        .in_slices("slice")
        .groupBy(*funnel_keys, "slice")
        .agg(
            F.sort_array(F.collect_list(F.struct(*PLAY_ORDER, "step")))["step"].alias(
                "steps"
            )
        )
        .withColumn("progress", F.transform(start_steps, compute_transition))
        .groupBy(*funnel_keys)
        .agg(F.sort_array(F.collect_list(F.struct("slice", "progress"))).alias("parts"))
        .withColumn("awaited", F.aggregate("parts", first_step, apply_transition))
        .filter(F.col("awaited") > first_step)
        .select(
            "series_id",
            F.explode(F.sequence(first_step, F.col("awaited") - 1)).alias("step"),
        )
    )
