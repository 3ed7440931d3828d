"""Tests for the ML models: held-out accuracy on realistic data, and invariants that must hold on any data."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.brute_force import (
    reference_components,
    group_values,
    reference_modularity,
    reference_pagerank,
    titles_by_viewer,
)
from tests.builders import (
    event,
    make_event_table,
    make_events_df,
    make_df,
    make_plays_df,
)
from tests.comparison import assert_same_rows
from watchstats.models.embeddings import train_title_embeddings
from watchstats.models.forecast import forecast_hourly_plays
from watchstats.models.language_choice import predict_languages
from watchstats.models.lapse import predict_churn
from watchstats.models.personas import build_persona_profiles
from watchstats.models.recommendations import recommend_titles, compute_related_titles
from watchstats.models.segments import cluster_viewers_by_hour
from watchstats.models.title_graph import assign_title_themes
from watchstats.operators.sessions import extract_title_transitions
from watchstats.operators.skew import HOT_KEY_ROWS_SETTING
from watchstats.plans import audience, learning, profiles
from watchstats.plans.defaults import FORECAST_WEEK_START, HISTORY_END, load_plays
from watchstats.schema import LANGUAGE_COLUMN, PAIR_KEYS


def split(plays, cutoff=HISTORY_END):
    return [play for play in plays if play.folder_date < cutoff], [
        play for play in plays if play.folder_date >= cutoff
    ]


@pytest.mark.parametrize(
    "query, cutoff",
    [
        (learning.recommend_titles, HISTORY_END),
        (learning.predict_viewer_lapse, HISTORY_END),
        (learning.forecast_hourly_plays, FORECAST_WEEK_START),
    ],
)
def test_plays_after_cutoff_do_not_leak_into_model(
    spark, odd_dir, tmp_path, query, cutoff
):
    history = pq.read_table(
        f"{odd_dir}/playback_events.parquet", filters=pc.field("folder_date") < cutoff
    )
    pq.write_table(history, tmp_path / "playback_events.parquet")
    assert_same_rows(query(spark, odd_dir), query(spark, str(tmp_path)))


def test_title_pagerank_matches_reference_within_tolerance(spark, sample):
    titles = sorted({play.content_id for play in sample.plays} - {None})
    edges = (
        audience.next_title_transitions(spark, sample.data_dir)
        .drop("moves", "viewers")
        .collect()
    )
    scores = dict(learning.title_flow_rank(spark, sample.data_dir).collect())
    assert scores == pytest.approx(reference_pagerank(titles, edges), rel=1e-3)


def test_communities_are_connected_with_high_modularity(spark, realistic):
    edges = (
        audience.next_title_transitions(spark, realistic.data_dir)
        .drop("viewers", "probability")
        .collect()
    )
    rows = learning.title_communities(spark, realistic.data_dir).collect()
    community_by_title = {row.content_id: row.community_id for row in rows}
    internal_edges = [
        edge
        for edge in edges
        if community_by_title[edge[0]] == community_by_title[edge[1]]
    ]
    assert community_by_title == reference_components(
        {title for edge in edges for title in edge[:2]}, internal_edges
    )
    assert {row.community_id: row.community_titles for row in rows} == Counter(
        community_by_title.values()
    )
    assert reference_modularity(community_by_title, edges) > 0.45


@pytest.mark.parametrize("groups, titles", [(5, 120), (2, 60)])
def test_title_cliques_are_detected_as_communities(spark, tmp_path, groups, titles):
    cliques = [
        [f"{group}-{title:03}" for title in range(titles)] for group in range(groups)
    ]
    transitions = [pair for clique in cliques for pair in combinations(clique, 2)]
    events = [
        event(f"viewer {i}", title)
        for i, pair in enumerate(transitions)
        for title in pair
    ]
    pq.write_table(make_event_table(events), tmp_path / "playback_events.parquet")
    expected = [(title, clique[0], titles) for clique in cliques for title in clique]
    assert_same_rows(learning.title_communities(spark, str(tmp_path)), expected)


def test_recommendations_match_brute_force_scoring(spark, either_route):
    rng = random.Random(0)
    neighbours = [f"t{n}" for n in (*range(60), *range(40))]
    events = [
        event(f"viewer {n}", title)
        for n, neighbour in enumerate(neighbours)
        for title in ("hub", neighbour)
    ]
    events += [event("fan", title) for title in ("hub", *(f"t{n}" for n in range(40)))]
    events += [event(f"browser {n % 9}", f"t{rng.randrange(40)}") for n in range(60)]
    plays = make_plays_df(spark, events)
    related_by_title = group_values(
        compute_related_titles(plays).collect(),
        lambda row: row.content_id,
        lambda row: row,
    )
    play_counts = Counter((row["userid"], row["content_id"]) for row in events)
    scores = {}
    for (user, title), count in play_counts.items():
        for related in related_by_title[title]:
            if (user, related.candidate) not in play_counts:
                user_scores = scores.setdefault(user, Counter())
                user_scores[related.candidate] = max(
                    user_scores[related.candidate], math.log1p(count) * related.affinity
                )
    assert len(scores["fan"]) == 20
    expected = [
        (user, score)
        for user, user_scores in scores.items()
        for _, score in user_scores.most_common(10)
    ]
    assert_same_rows(
        recommend_titles(plays).filter("score > 0").select("user_id", "score"), expected
    )


def test_recommendations_are_complete_unwatched_and_ordered(spark, sample):
    watched = titles_by_viewer(split(sample.plays)[0])
    catalogue = set().union(*watched.values())
    recommendations = sorted(
        learning.recommend_titles(spark, sample.data_dir).collect()
    )
    recs_by_user = group_values(
        recommendations, lambda row: row.user_id, lambda row: row
    )
    assert set(recs_by_user) <= set(watched)
    for user, titles in watched.items():
        rows, expected_count = recs_by_user.get(user, []), min(
            10, len(catalogue - titles)
        )
        assert [row.place for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.content_id for row in rows} & (catalogue - titles))
            == expected_count
        )
        scores = [row.score for row in rows]
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )


def test_recommendation_hit_rate_is_at_least_twice_popularity_baseline(
    spark, realistic
):
    watched, holdout = map(titles_by_viewer, split(realistic.plays))
    viewer_counts = Counter(title for titles in watched.values() for title in titles)
    ranked_titles = sorted(
        viewer_counts, key=lambda title: (-viewer_counts[title], title)
    )
    baseline_recs = {
        user: [title for title in ranked_titles if title not in titles][:10]
        for user, titles in watched.items()
    }
    rows = learning.recommend_titles(spark, realistic.data_dir).collect()

    def count_hits(recs_by_user: dict) -> int:
        return sum(
            not holdout.get(user, set()).isdisjoint(titles)
            for user, titles in recs_by_user.items()
        )

    assert (
        count_hits(
            group_values(rows, lambda row: row.user_id, lambda row: row.content_id)
        )
        >= 2 * count_hits(baseline_recs)
        > 0
    )


def test_recommendations_fall_back_to_popular_titles(spark, either_route):
    watched = {
        "loner": "z",
        "a1": "a",
        "a2": "a",
        "a3": "a",
        "b1": "b",
        "b2": "b",
        "c1": "c",
    }
    recommendations_df = recommend_titles(
        make_plays_df(spark, [event(*pair) for pair in watched.items()]), places=2
    )
    assert_same_rows(
        recommendations_df.filter("user_id IN ('loner', 'a1')").drop("score"),
        [("loner", 1, "a"), ("loner", 2, "b"), ("a1", 1, "b"), ("a1", 2, "c")],
    )


def test_segments_are_compact_with_correct_centroid_distances(spark, sample):
    hours_by_user = group_values(
        sample.plays, lambda play: play.user_id, lambda play: play.hour_segment
    )
    rows = learning.viewer_hour_segments(spark, sample.data_dir).collect()
    assert {row.user_id: row.plays for row in rows} == {
        user: len(hours) for user, hours in hours_by_user.items()
    }
    vectors = np.array(
        [
            np.bincount(hours_by_user[row.user_id], minlength=24) / row.plays
            for row in rows
        ]
    )
    segments = np.array([row.segment for row in rows])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [vectors[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.squared_distance for row in rows] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum() <= 0.8 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("habits", [1, 3, 5])
def test_segment_count_matches_distinct_hour_distributions(spark, habits):
    rows = [(f"crowd {n}", 0) for n in range(50)] + [
        (f"loner {hour}", hour) for hour in range(1, habits)
    ]
    segments = cluster_viewers_by_hour(
        make_df(spark, rows, "user_id string, hour_segment int")
    ).collect()
    assert len({row.segment for row in segments}) == habits
    assert all(row.squared_distance == 0 for row in segments)


def test_language_prediction_beats_majority_class_baseline(spark, realistic):
    history, holdout = split(realistic.plays)
    label_counts = Counter(
        play[LANGUAGE_COLUMN] for play in history if play[LANGUAGE_COLUMN]
    )
    rows = learning.predict_audio_language(spark, realistic.data_dir).collect()
    predicted = {row.event_order: row.predicted_language for row in rows}
    labelled_plays = [play for play in holdout if play[LANGUAGE_COLUMN]]
    accuracy = np.mean(
        [
            predicted[play.event_order] == play[LANGUAGE_COLUMN]
            for play in labelled_plays
        ]
    )
    assert (
        accuracy
        >= np.mean(
            [
                play[LANGUAGE_COLUMN] == label_counts.most_common(1)[0][0]
                for play in labelled_plays
            ]
        )
        + 0.2
    )


def test_every_holdout_play_gets_a_language_seen_in_training(spark, sample):
    history, holdout = split(sample.plays)
    rows = learning.predict_audio_language(spark, sample.data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(play.event_order, play.user_id, play.content_id) for play in holdout],
    )
    assert {row.predicted_language for row in rows} <= {
        play[LANGUAGE_COLUMN] for play in history
    } - {None, ""}


def test_language_prediction_falls_back_from_viewer_to_title_to_global(
    spark, either_route
):
    history = [
        event("ann", "t1", language="Hindi"),
        event("bob", "t2", language="Tamil"),
        *[event("cy", None)] * 3,
    ]
    expected = [
        ("ann", None, "Hindi"),
        ("ann", "t2", "Hindi"),
        ("new", "t2", "Tamil"),
        ("new", "t9", "English"),
    ] * 3
    upcoming_df = make_plays_df(
        spark, [event(user, title) for user, title, _ in expected]
    ).select("event_order", *PAIR_KEYS)
    assert_same_rows(
        predict_languages(make_plays_df(spark, history), upcoming_df).drop(
            "event_order"
        ),
        expected,
    )
    unlabelled_df = predict_languages(
        make_plays_df(spark, [event(language="")]), upcoming_df
    )
    assert [row.predicted_language for row in unlabelled_df.collect()] == [None] * len(
        expected
    )


def test_churn_probabilities_have_high_auc_and_are_calibrated(spark, realistic):
    history, holdout = split(realistic.plays)
    dates_by_user = group_values(
        history, lambda play: play.user_id, lambda play: play.folder_date
    )
    retained_users = {
        play.user_id
        for play in holdout
        if play.folder_date < HISTORY_END + timedelta(14)
    }
    rows = learning.predict_viewer_lapse(spark, realistic.data_dir).collect()
    idle_days = {
        user: (HISTORY_END - max(active_dates)).days
        for user, active_dates in dates_by_user.items()
    }
    assert {row.user_id: row.idle_days for row in rows} == idle_days
    scores = np.array([row.lapse_probability for row in rows])
    churned = np.array([row.user_id not in retained_users for row in rows])
    assert (np.sign(scores[churned][:, None] - scores[~churned]).mean() + 1) / 2 >= 0.8
    assert scores.mean() == pytest.approx(churned.mean(), abs=0.1)


def test_churn_ranks_viewers_with_insufficient_training_history(spark):
    events = [event("daily", folder_date=date(2023, 1, day)) for day in range(1, 6)] + [
        event("once")
    ]
    probabilities = dict(
        predict_churn(make_plays_df(spark, events), date(2023, 1, 6))
        .drop("idle_days")
        .collect()
    )
    assert 0 <= probabilities["daily"] < probabilities["once"] <= 1


def count_plays_per_hour(plays) -> Counter:
    return Counter(
        play.local_time.replace(minute=0, second=0, microsecond=0) for play in plays
    )


def test_forecast_covers_every_hour(spark, sample):
    history_counts = count_plays_per_hour(split(sample.plays, FORECAST_WEEK_START)[0])
    hours = [datetime(2025, 3, 24) + timedelta(hours=n) for n in range(168)]
    rows = learning.forecast_hourly_plays(spark, sample.data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(hour, history_counts[hour - timedelta(7)]) for hour in hours],
    )
    assert all(0 <= row.forecast_plays < math.inf for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, realistic):
    actual = count_plays_per_hour(realistic.plays)
    rows = learning.forecast_hourly_plays(spark, realistic.data_dir).collect()
    naive_error = sum(abs(row.last_week_plays - actual[row.hour_start]) for row in rows)
    assert (
        sum(abs(row.forecast_plays - actual[row.hour_start]) for row in rows)
        <= 0.95 * naive_error
    )


def test_forecast_repeats_single_day_of_history_across_the_week(spark):
    forecast = forecast_hourly_plays(
        make_plays_df(spark, [event()] * 3), date(2023, 1, 2)
    ).filter("forecast_plays > 0")
    assert_same_rows(
        forecast.drop("last_week_plays"),
        [(datetime(2023, 1, day, 15), 3.0) for day in range(2, 9)],
    )


def test_forecast_includes_old_history_with_decayed_weight(spark):
    old_event = event(folder_date=date(2022, 6, 5), ts="2022-06-05T03:00:00")
    forecast = forecast_hourly_plays(
        make_plays_df(spark, [old_event, event()]), date(2023, 1, 2)
    )
    plays_by_hour = dict(
        forecast.groupBy(F.hour("hour_start")).sum("forecast_plays").collect()
    )
    assert 0 == plays_by_hour[9] < plays_by_hour[8] < plays_by_hour[15] / 8


def test_titles_cooccurring_in_sessions_have_similar_embeddings(spark):
    rng = random.Random(0)
    events = [event("loner", "lonely"), event("loner", None)]
    for session in range(300):
        for minute, title_index in enumerate(rng.sample(range(8), 4)):
            timestamp = datetime(2023, 1, 1) + timedelta(hours=session, minutes=minute)
            events.append(
                event(
                    f"u{session % 7}",
                    f"{'abc'[session % 3]}{title_index}",
                    ts=timestamp.isoformat(),
                )
            )
    rows = train_title_embeddings(make_plays_df(spark, events), size=8).collect()
    vectors = {row.content_id: np.array(row.embedding) for row in rows}
    assert not vectors.pop("lonely").any() and len(vectors) == 24
    for title, vector in vectors.items():
        assert np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)
        nearest = sorted(vectors, key=lambda other: -vector @ vectors[other])[:8]
        assert {other[0] for other in nearest} == {title[0]}


def test_embeddings_predict_holdout_transitions_better_than_popularity(
    spark, realistic
):
    plays = load_plays(spark, realistic.data_dir)
    is_history = F.col("folder_date") < HISTORY_END
    titles, counts, vectors = map(
        np.array, zip(*train_title_embeddings(plays.filter(is_history)).collect())
    )
    nearest = dict(zip(titles, titles[np.argsort(-vectors @ vectors.T)[:, 1:11]]))
    popular = titles[np.argsort(-counts)[:10]]
    transitions = [
        row[1:]
        for row in extract_title_transitions(plays.filter(~is_history)).collect()
        if row.from_content_id in nearest
    ]
    assert (
        sum(dst in nearest[src] for src, dst in transitions)
        >= 2 * sum(dst in popular for _, dst in transitions)
        > 0
    )


def make_daily_events(
    user: str, num_days: int, utc_hour: int, device: str, language: str, theme: str
) -> list[dict]:
    """Generate one play event per day for a single persona."""
    rng = random.Random(theme)
    return [
        event(
            user,
            f"{theme} {rng.randrange(3)}",
            language=rng.choice([language, language, ""]),
            device=rng.choice([device] * 9 + [None]),
            ts=(
                datetime(2023, 1, 1, utc_hour) + timedelta(day, hours=rng.randrange(3))
            ).isoformat(),
        )
        for day in range(num_days)
    ]


def count_plays_by_persona(spark, events: list[dict]):
    theme = F.substring_index("content_id", " ", 1).alias("theme")
    plays = make_plays_df(spark, events)
    personas = build_persona_profiles(
        plays, plays.select("content_id", theme).distinct()
    )
    return personas.groupBy("user_id", "persona", theme).sum("streams")


@pytest.mark.parametrize(
    "hot_key_rows", [50_000, 10], ids=["in one task", "by aggregations"]
)
def test_splits_shared_accounts_but_not_single_viewer_accounts(
    spark, configure, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    parent = (14, "tv", "Hindi", "drama")
    child = (2, "tablet", "English", "cartoon")
    events = (
        make_daily_events("family", 60, *parent)
        + make_daily_events("family", 30, *child)
        + make_daily_events("single", 90, *parent)
    )
    events += make_daily_events("newcomers", 5, *parent) + make_daily_events(
        "newcomers", 4, *child
    )
    assert_same_rows(
        count_plays_by_persona(spark, events),
        [
            ("family", 1, "drama", 60.0),
            ("family", 2, "cartoon", 30.0),
            ("single", 1, "drama", 90.0),
            ("newcomers", 1, "drama", 5.0),
            ("newcomers", 2, "cartoon", 4.0),
        ],
    )


def test_detects_five_personas_on_one_account(spark):
    persona_specs = [
        (60 - 5 * n, 4 * n, f"device {n}", f"language {n % 3}", f"theme{n}")
        for n in range(5)
    ]
    events = [
        play for spec in persona_specs for play in make_daily_events("house", *spec)
    ]
    assert_same_rows(
        count_plays_by_persona(spark, events),
        [("house", n + 1, f"theme{n}", 60.0 - 5 * n) for n in range(5)],
    )


def test_separates_personas_for_every_theme_pair(spark):
    def make_session_events(
        user: str, days: range, language: str, theme: int
    ) -> list[dict]:
        return [
            event(
                user, f"theme{theme} 0", language=language, ts=f"2023-01-{day + 1:02}"
            )
            for day in days
        ]

    themes_by_user = {f"{a} and {b}": (a, b) for a, b in combinations(range(34), 2)}
    events = [
        play
        for user, (a, b) in themes_by_user.items()
        for play in make_session_events(user, range(10), "Hindi", a)
        + make_session_events(user, range(10, 18), "Tamil", b)
    ]
    expected = [(user, 1, f"theme{a}", 10.0) for user, (a, _) in themes_by_user.items()]
    expected += [(user, 2, f"theme{b}", 8.0) for user, (_, b) in themes_by_user.items()]
    assert_same_rows(count_plays_by_persona(spark, events), expected)


def test_personas_recover_viewers_merged_into_one_account(spark, realistic):
    top_users = [
        user
        for user, _ in Counter(play.user_id for play in realistic.plays).most_common(81)
        if user != "guest"
    ]
    target_by_source = dict(zip(top_users[0::4], top_users[1::4]))
    plays = load_plays(spark, realistic.data_dir)
    # Store the ground-truth label in the usage column: its sum per persona counts the source viewer's plays.
    is_source_user = F.col("user_id").isin(list(target_by_source))
    merged_df = plays.withColumn("mou", is_source_user.cast("double")).replace(
        target_by_source, subset="user_id"
    )
    rows = (
        build_persona_profiles(merged_df, assign_title_themes(plays))
        .groupBy("user_id", "persona")
        .sum("mou", "streams")
        .collect()
    )

    persona_counts = Counter(row.user_id for row in rows)
    assert (
        np.mean([persona_counts[user] > 1 for user in target_by_source.values()]) >= 0.8
    )
    assert (
        np.mean(
            [persona_counts[user] > 1 for user in top_users[2::4] + top_users[3::4]]
        )
        <= 0.1
    )
    play_counts = [
        (source, total)
        for user, _, source, total in rows
        if user in target_by_source.values() and persona_counts[user] > 1
    ]
    assert sum(
        max(source, total - source) for source, total in play_counts
    ) >= 0.9 * sum(total for _, total in play_counts)


def test_persona_totals_match_account_profile(spark, odd_dir):
    totals_df = (
        learning.split_shared_accounts(spark, odd_dir)
        .groupBy(*PAIR_KEYS)
        .sum("mou", "streams")
    )
    assert_same_rows(
        totals_df,
        profiles.viewing_profile(spark, odd_dir).select(*PAIR_KEYS, "mou", "streams"),
    )


@pytest.mark.parametrize(
    "hot_key_rows", [50_000, 2], ids=["in one task", "by aggregations"]
)
def test_persona_features_include_every_genre_of_a_title(
    spark, configure, monkeypatch, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    viewing_patterns = [
        ("a", "Hindi", range(1, 17)),
        ("b", "Tamil", range(17, 30)),
        ("c", "Hindi", [30]),
        ("d", "Hindi", [31]),
    ]
    events = [
        event("house", title, language=language, ts=f"2023-01-{day:02}")
        for title, language, days in viewing_patterns
        for day in days
    ]
    genres = {
        "a": ["action", "crime", "drama"],
        "b": ["action", "kids", "music"],
        "c": [],
    }
    catalogue_df = spark.createDataFrame(
        [
            (entry_id, *entry, None, None)
            for entry_id, entry in enumerate(genres.items())
        ],
        "entry_id long, content_id string, genres array<string>, series_id long, episode_no int",
    )
    monkeypatch.setattr(
        learning, "household_events", lambda *_: make_events_df(spark, events)
    )
    monkeypatch.setattr(learning, "title_catalogue", lambda *_: catalogue_df)
    personas_df = learning.split_household_accounts(spark, "").select(
        "content_id", "persona", "streams"
    )
    assert_same_rows(
        personas_df, [("a", 1, 16.0), ("b", 2, 13.0), ("c", 1, 1.0), ("d", 1, 1.0)]
    )


def test_most_family_plans_have_multiple_personas(spark, data_root):
    personas_df = learning.split_household_accounts(spark, str(data_root / "sf0.01"))
    accounts_df = personas_df.groupBy("user_id").agg(
        F.max("persona").alias("personas"), F.sum("streams").alias("plays")
    )
    assert (
        0.5
        < np.mean(
            [
                account.personas > 1
                for account in accounts_df.filter("plays >= 50").collect()
            ]
        )
        < 0.95
    )
