"""Persona fitting needs neither one call per account nor a full scan of all accounts per iteration."""

import random

import pyarrow as pa

from tests.builders import event, make_df, make_plays_df, table
from tests.comparison import assert_same_rows
from watchstats.models.personas import _fit_local, build_persona_profiles
from watchstats.operators.skew import HOT_KEY_ROWS_SETTING

VIEWING_CONTEXT_DDL = "user_id string, daypart string, device string, language string, theme array<string>, weight double"


def make_household_contexts(household_id: int) -> pa.Table:
    """Generate viewing contexts for a household of one to four people, with occasional noisy or null features."""
    rng, rows = random.Random(household_id), []
    for person in range(1 + household_id % 4):
        for _ in range(rng.randrange(1, 25)):
            *features, theme = (
                rng.choice([str(person)] * 6 + [str(rng.randrange(9)), None])
                for _ in range(4)
            )
            rows.append(
                (
                    f"house {household_id}",
                    *features,
                    [theme, "news"][: rng.choice([1, 2])],
                    rng.uniform(1, 4),
                    0,
                )
            )
    return table(rows, f"{VIEWING_CONTEXT_DDL}, batch int")


def test_batched_fit_matches_per_account_fit(spark):
    households = [make_household_contexts(household_id) for household_id in range(60)]
    batched_fit = _fit_local(pa.concat_tables(households))
    assert batched_fit.to_pylist() == [
        row for account in households for row in _fit_local(account).to_pylist()
    ]
    assert {1, 2, 3, 4} <= set(batched_fit["persona"].to_pylist())


def test_hot_account_iterations_do_not_scan_other_accounts(
    spark, configure, monkeypatch
):
    configure({HOT_KEY_ROWS_SETTING: 3})
    viewing_patterns = [("Hindi", "tv", (10, 14), 20), ("Tamil", "tablet", (2, 6), 10)]
    events = [event(f"viewer {n}") for n in range(100)] + [
        event(
            "guest",
            language,
            language=language,
            device=device,
            ts=f"2023-01-{day + 1:02}T{hour:02}:00",
        )
        for language, device, hours, days in viewing_patterns
        for hour in hours
        for day in range(days)
    ]
    plays = make_plays_df(spark, events)
    rows_read = {}
    original_map_in_arrow = type(plays).mapInArrow

    def spy_map_in_arrow(df, *args):
        if (files := tuple(df.inputFiles())) not in rows_read:
            rows_read[files] = spark.read.parquet(*files).count()
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(type(plays), "mapInArrow", spy_map_in_arrow)
    actual = build_persona_profiles(
        plays, make_df(spark, [], "content_id string, theme string")
    ).filter("user_id = 'guest'")
    assert_same_rows(
        actual.select("persona", "content_id", "streams"),
        [(1, "Hindi", 40.0), (2, "Tamil", 20.0)],
    )
    assert max(rows_read.values()) == 4
