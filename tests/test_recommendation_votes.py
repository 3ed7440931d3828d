"""Recommendations match exhaustive scoring of all related-title links while aggregating far fewer votes."""

import math
import random
from collections import Counter

from tests.brute_force import group_values
from tests.builders import event, make_plays_df
from tests.comparison import assert_same_rows
from watchstats.models.recommendations import recommend_titles, compute_related_titles


def test_vote_count_is_not_quadratic_in_titles_per_viewer(spark, grouped_rows):
    rng = random.Random(0)
    events = [
        event(f"viewer {n % 80}", f"t{rng.randrange(400)}") for n in range(80 * 60)
    ]
    plays = make_plays_df(spark, events)
    play_counts = Counter((row["userid"], row["content_id"]) for row in events)
    recommended = recommend_titles(plays).select("user_id", "score").collect()
    assert max(grouped_rows) <= 4 * len(play_counts)

    links = group_values(
        compute_related_titles(plays).collect(),
        lambda link: link.content_id,
        lambda link: link,
    )
    scores = {}
    for (user, title), count in play_counts.items():
        user_scores = scores.setdefault(user, Counter())
        for link in links[title]:
            if (user, link.candidate) not in play_counts:
                user_scores[link.candidate] = max(
                    user_scores[link.candidate], math.log1p(count) * link.affinity
                )
    assert_same_rows(
        recommended,
        [
            (user, score)
            for user, user_scores in scores.items()
            for _, score in user_scores.most_common(10)
        ],
    )
