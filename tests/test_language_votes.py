"""Test that language votes for a play are summed within a single row."""

from tests.builders import event, make_plays_df
from tests.comparison import assert_same_rows
from watchstats.models.language_choice import predict_languages


def test_viewer_title_pairs_do_not_fan_out_by_title_language(spark, grouped_rows):
    history = [
        event(f"viewer {n}", "hit", language=f"language {n:02}") for n in range(40)
    ]
    upcoming = [event(f"viewer {n}", "hit") for n in range(200)]
    predictions_df = predict_languages(
        make_plays_df(spark, history), make_plays_df(spark, upcoming)
    )
    expected = [
        (f"viewer {n}", f"language {n if n < 40 else 0:02}") for n in range(200)
    ]
    assert_same_rows(predictions_df.select("user_id", "predicted_language"), expected)
    assert max(grouped_rows) <= len(history) + len(upcoming)


def test_predicts_highest_total_vote_even_if_not_top_in_any_source(spark, either_route):
    play_counts = [
        ("ann", "t1", "Hindi", 5),
        ("ann", "t1", "Tamil", 4),
        ("bob", "t2", "Urdu", 5),
        ("bob", "t2", "Tamil", 4),
    ]
    history = [
        event(user, title, language=language)
        for user, title, language, count in play_counts
        for _ in range(count)
    ]
    predictions_df = predict_languages(
        make_plays_df(spark, history), make_plays_df(spark, [event("ann", "t2")])
    )
    assert_same_rows(predictions_df, [(0, "ann", "t2", "Tamil")])
