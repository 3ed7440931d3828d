"""Report test cases: synthetic rows covering each rule's edge cases, with hand-computed expected results."""

from datetime import date, datetime
from typing import NamedTuple

from tests.builders import HEADER_LINE, event
from watchstats.schema import EVENT_FIELDS, LOG_HEADER

# LOW sorts before HIGH by code point, but after it by UTF-16 code unit.
LOW, HIGH = "～", "🍿"


class Example(NamedTuple):
    expected: list[tuple]
    events: list[dict] = []
    requests: list[tuple] = []
    catalogue: list[tuple] = []
    files: dict[tuple[str, str], list[str | None]] = {}


def jan_date(day: int) -> date:
    """Return a date in January 2023. Mondays fall on the 2nd, 9th, 16th, 23rd and 30th."""
    return date(2023, 1, day)


def event_on_day(day: int, *args, **fields) -> dict:
    return event(*args, folder_date=jan_date(day), **fields)


def event_at_local_time(local_time: str, *args, day: int = 1, **fields) -> dict:
    return event(*args, ts=f"{jan_date(day)}T{local_time}+05:30", **fields)


QUALITY_EXAMPLES = {
    "check_run_requests": Example(
        events=[
            event_on_day(1),
            event_on_day(3),
            event_on_day(3, None),
            event_on_day(5),
        ],
        requests=[
            (1, jan_date(1), jan_date(3), "vod"),
            (2, jan_date(2), jan_date(2), "all"),
            (3, jan_date(3), jan_date(1), "all"),
            (4, None, jan_date(3), "movie"),
            (5, None, None, "Movie"),
            (6, jan_date(1), jan_date(1), None),
        ],
        expected=[
            (1, "ok", 3, 2, 3),
            (2, "empty", 1, 0, 0),
            (3, "empty", 0, 0, 0),
            (4, "missing_date", None, None, None),
            (5, "invalid_type", None, None, None),
            (6, "invalid_type", None, None, None),
        ],
    ),
    "daily_reconciliation": Example(
        events=[
            event_on_day(2),
            event_on_day(1),
            event_on_day(1, device=""),
            event_on_day(1, title=None, value="x", language=""),
            event_on_day(1, value="2", language=None),
            *[event_on_day(3, None)] * 2,
        ],
        expected=[
            (jan_date(1), 4, 4, 0, 1, 1, 1, 2, 4.0),
            (jan_date(2), 1, 1, 0, 0, 0, 0, 0, 1.0),
            (jan_date(3), 2, 0, 2, 1, 0, 0, 0, 0.0),
        ],
    ),
    "late_arrival_report": Example(
        events=[
            *[event_on_day(3, ts="2023-01-02T23:59:59")] * 2,
            event_on_day(3, ts="2023-01-03T00:00"),
            event_on_day(3, "bob", ts="2023-01-05"),
        ],
        expected=[
            (jan_date(3), 1, 2, 1, 0.5),
            (jan_date(3), 0, 1, 1, 0.25),
            (jan_date(3), -2, 1, 1, 0.25),
        ],
    ),
    "raw_field_statistics": Example(
        events=[
            {"folder_date": jan_date(1), "userid": HIGH, "device": ""},
            {"folder_date": jan_date(1), "userid": LOW},
        ],
        expected=[
            ("userid", 0, 2, 1, LOW, 1),
            ("device", 1, 1, 0, "", 1),
            *[
                (name, 2, 0, None, None, 0)
                for name in EVENT_FIELDS
                if name not in ("userid", "device")
            ],
        ],
    ),
    "property_key_census": Example(
        events=[
            event_on_day(
                1, additionalproperties="{'q': '', 'q': 'hd', 'Q': None, 7: 1}"
            ),
            event_on_day(
                4,
                None,
                additionalproperties="{'q': 'hd', 'q': '', 'box': {'inner': 1}}",
            ),
            event_on_day(9, "bob", additionalproperties='{"q": true}'),
        ],
        expected=[
            ("q", 2, 1, 1, jan_date(1), jan_date(4)),
            ("Q", 1, 1, 1, jan_date(1), jan_date(1)),
            ("box", 1, 0, 0, jan_date(4), jan_date(4)),
        ],
    ),
    "content_type_conflicts": Example(
        events=[
            *[
                event(user, content_type=content_type)
                for user, content_type in zip("aabcc", (HIGH, LOW, HIGH, LOW, "vod"))
            ],
            event("a", "t2"),
            event("b", "t2", content_type="movie "),
            event("a", "plain"),
            *[
                event("a", None, content_type=content_type)
                for content_type in ("vod", "movie")
            ],
        ],
        expected=[
            ("t1", ["vod", LOW, HIGH], LOW, 5, 3, 2),
            ("t2", ["movie", "movie "], "movie", 2, 1, 0),
        ],
    ),
    "viewing_profile_deduplicated": Example(
        events=[
            event_at_local_time("20:00", language="Hindi"),
            event_at_local_time("08:00"),
            event_at_local_time("08:00", device=""),
            *[event_at_local_time("20:00", language="Hindi", folder_date=jan_date(9))]
            * 2,
            event_at_local_time("08:00", title=None),
        ],
        expected=[
            ("t1", "ann", "Hindi", 3.0, 3.0, 8, 2),
            (None, "ann", None, 1.0, 1.0, 8, 0),
        ],
    ),
}

VIEWER_EXAMPLES = {
    "viewer_summary": Example(
        events=[
            *[
                event_at_local_time(
                    "20:00", title="a", language=HIGH, folder_date=jan_date(9)
                )
            ]
            * 3,
            event_at_local_time("08:00", title="b", language=LOW),
            *[event_at_local_time("08:00", title=title, language="") for title in "cd"],
            event_at_local_time("09:00", title=None, language=HIGH),
            event_at_local_time("09:00", "bob", value="x"),
        ],
        expected=[
            ("ann", 7, 7.0, 4, LOW, 8, jan_date(1), jan_date(9), 2),
            ("bob", 1, 0.0, 1, None, 9, jan_date(1), jan_date(1), 1),
        ],
    ),
    # Accounts have 1, 1, 1, 3, 10 and 11 plays. The median is 2, so 10 does not exceed the threshold of 5x the median.
    "heavy_accounts": Example(
        events=[
            *map(event, ["a", "b", "c", *["d"] * 3, *["edge"] * 10]),
            *[event_at_local_time("10:30", "heavy", "t1", trackingid="k1")] * 3,
            *[event_at_local_time("11:29:59", "heavy", "t2", trackingid="k2")] * 4,
            *[event_at_local_time("11:30", "heavy", None)] * 2,
            *[event_at_local_time("20:00", "heavy")] * 2,
        ],
        expected=[("heavy", 11, 11 / 27, 2, 2, 7)],
    ),
    "linked_accounts": Example(
        events=[
            event(HIGH, trackingid="k1"),
            event(HIGH + "x", trackingid="k1"),
            event(HIGH + "x", trackingid="", ts=None),
            event(LOW, trackingid=""),
            event("a", trackingid="k3"),
            *[event(user) for user in "ab"],
            *[event(None, trackingid=tracking_id) for tracking_id in ("k1", "k3")],
        ],
        expected=[
            (HIGH, LOW, 3),
            (HIGH + "x", LOW, 3),
            (LOW, LOW, 3),
            ("a", "a", 1),
            ("b", "b", 1),
        ],
    ),
    "active_viewers": Example(
        events=[
            event_on_day(1, "a"),
            event_on_day(7, "b"),
            event_on_day(8, "b"),
            event_on_day(28, "c"),
            event_on_day(29, "c"),
            event_on_day(30, None),
        ],
        expected=[
            (jan_date(1), 1, 1, 1, 1),
            (jan_date(7), 1, 2, 2, 1),
            (jan_date(8), 1, 1, 2, 0),
            (jan_date(28), 1, 1, 3, 1),
            (jan_date(29), 1, 1, 2, 0),
        ],
    ),
    "retention_cohorts": Example(
        events=[
            event_on_day(2, "a"),
            event_on_day(8, "b"),
            event_on_day(22, "a"),
            event_on_day(16, "a"),
            event_on_day(9, "c"),
        ],
        expected=[
            (jan_date(2), 0, 2, 2, 1.0),
            (jan_date(2), 1, 2, 0, 0.0),
            (jan_date(2), 2, 2, 1, 0.5),
            (jan_date(9), 0, 1, 1, 1.0),
            (jan_date(9), 1, 1, 0, 0.0),
        ],
    ),
}

LANGUAGE_EXAMPLES = {
    "pair_language_history": Example(
        events=[
            event_on_day(6, value="2", language="Tamil"),
            event_on_day(1, value="x"),
            event_on_day(2, language=None),
            event_on_day(3, value="2", language=""),
            event_on_day(4, value="2", language="Hindi"),
            event_on_day(5, title=None),
        ],
        expected=[
            ("ann", "t1", jan_date(1), jan_date(3), None),
            ("ann", "t1", jan_date(3), jan_date(6), ""),
            ("ann", "t1", jan_date(6), None, "Tamil"),
        ],
    ),
    "viewer_language_shares": Example(
        events=[
            event(title="a", value="5", language=HIGH),
            event(title="a", language="outvoted"),
            *[event(title=title, language=LOW) for title in "bc"],
            event(title="d", language=""),
            event("bob", language=None),
        ],
        expected=[("ann", LOW, 2, 2, 2.0, 0.5, 1), ("ann", HIGH, 1, 2, 6.0, 0.5, 2)],
    ),
    "fill_missing_language": Example(
        events=[
            *[
                event("a", "t1", value, language)
                for value, language in (("9", ""), ("x", "Tamil"), ("-1", "Hindi"))
            ],
            event("a", "t9", language=None),
            *[
                event("b", title, language=language)
                for title, language in (("t2", HIGH), ("t3", LOW), ("t4", ""))
            ],
            event("c", "t4", language="Telugu"),
            *[event("d", title, language="") for title in ("t1", "t4", None)],
        ],
        expected=[
            ("t1", "a", "Hindi", "pair"),
            ("t9", "a", None, "none"),
            ("t4", "b", LOW, "viewer"),
            ("t1", "d", None, "none"),
            ("t4", "d", "Telugu", "title"),
        ],
    ),
    "language_rule_disagreement": Example(
        events=[
            event(value="3", language=""),
            *[
                event(value="2", language=language)
                for language in (None, HIGH, LOW) * 2
            ],
            *[
                event("even", "t1", value, language)
                for value, language in (("0.3", "x"), ("0.1", "y"), ("0.2", "y"))
            ],
            *[
                event("none", "t1", value, language)
                for value, language in (("2", ""), ("2", None), ("1", None))
            ],
        ],
        expected=[("ann", "t1", "", 3.0, LOW, 4.0), ("none", "t1", "", 2.0, None, 3.0)],
    ),
    "language_switches": Example(
        events=[
            event_at_local_time("12:00", language="English", day=20),
            *[
                event_at_local_time("09:00", language=language)
                for language in ("Hindi", "", None, "English", "Hindi")
            ],
            event_at_local_time("10:00", title="t2", language="Tamil"),
            *[
                event_at_local_time("09:00", "bob", title, language=language)
                for title in ("t1", None)
                for language in ("Hindi", "English")
            ],
        ],
        expected=[("Hindi", "English", 3, 2, 1), ("English", "Hindi", 1, 1, 1)],
    ),
}

USAGE_EXAMPLES = {
    "audience_by_weekday_hour": Example(
        events=[
            *[event(ts="2023-01-01T18:29:59")] * 3,
            event(value="x", ts="2023-01-01T18:30"),
            event(content_type="live"),
        ],
        expected=[
            ("movie", 7, 23, 3, 1, 3.0, 0.75),
            ("movie", 1, 0, 1, 1, 0.0, 0.25),
            ("live", 7, 15, 1, 1, 1.0, 1.0),
        ],
    ),
    "usage_cube": Example(
        events=[
            event(value="2", language="", device="tv"),
            event(language="Hindi"),
            event("bob", value="x"),
        ],
        expected=[
            (
                grouping_id + content_type_bit,
                None if content_type_bit else "movie",
                *rest,
            )
            for content_type_bit in (0, 4)
            for grouping_id, *rest in [
                (0, "", "tv", 1, 1, 2.0),
                (0, "", None, 1, 1, 1.0),
                (0, None, None, 1, 1, 0.0),
                (1, "", None, 2, 1, 3.0),
                (1, None, None, 1, 1, 0.0),
                (2, None, "tv", 1, 1, 2.0),
                (2, None, None, 2, 2, 1.0),
                (3, None, None, 3, 2, 3.0),
            ]
        ],
    ),
    "carousel_usage": Example(
        events=[
            event(),
            event("ann", carouselid="r", contentposition="01", carouselposition="1"),
            event("bob", carouselid="r", contentposition="1", carouselposition="02"),
            event("bob", carouselid="r", contentposition="1", carouselposition="-1"),
            *[
                event(value="x", carouselid="r", contentposition=position)
                for position in (" 1", "1234567890")
            ],
            event(tabname="home", carouselid="r", contentposition="123456789"),
        ],
        expected=[
            (None, "r", 1, 3, 2, 3.0, 1.5, 0.6),
            (None, "r", None, 2, 1, 0.0, None, 0.4),
            ("home", "r", 123456789, 1, 1, 1.0, None, 1.0),
        ],
    ),
    "deeplink_attribution": Example(
        events=[
            event_at_local_time("09:00", value="1"),
            event_at_local_time("09:00", value="2", originmedium="", originname="ad"),
            event_at_local_time("10:00", value="4", originmedium="push"),
            event_at_local_time("10:00", value="8", day=2, originname="no link"),
            event_at_local_time("10:00:00.000001", value="16", day=2),
            event_at_local_time("11:00", "bob", value="32"),
        ],
        expected=[
            ("", None, "ad", 1, 1, 1, 2.0),
            ("push", None, None, 1, 2, 1, 12.0),
            (None, None, None, 0, 3, 2, 49.0),
        ],
    ),
    # Active sessions: a from 10:00 to 10:30, b from 10:30 to 11:30, c from 10:45 to 11:15 and d from 11:30 to 12:00.
    "peak_concurrency": Example(
        events=[
            event_at_local_time("10:00", "a"),
            event_at_local_time("10:30", "b"),
            event_at_local_time("11:00", "b"),
            *[event_at_local_time("10:45", "c")] * 2,
            event_at_local_time("11:30", "d"),
            event_at_local_time("23:45", "e"),
        ],
        expected=[
            (datetime(2023, 1, 1, 10), 3, 2, datetime(2023, 1, 1, 10, 45), 1.25),
            (datetime(2023, 1, 1, 11), 3, 2, datetime(2023, 1, 1, 11), 1.25),
            (datetime(2023, 1, 1, 23), 1, 1, datetime(2023, 1, 1, 23, 45), 0.25),
            (datetime(2023, 1, 2, 0), 1, 1, datetime(2023, 1, 2, 0), 0.25),
        ],
    ),
}

TITLE_EXAMPLES = {
    "title_summary": Example(
        events=[
            *[event_at_local_time("20:00", "a", value="5", language=HIGH)] * 3,
            event_at_local_time("08:00", "b", value="4", language=LOW),
            event_at_local_time("08:00", "c", language=""),
            event_at_local_time("08:00", "d", value="x"),
            event(title=None),
        ],
        expected=[("t1", 4, 1, 6, 20.0, 2.5, LOW, 8)],
    ),
    "top_titles_per_language": Example(
        events=[
            *[
                event(title=title)
                for title in (HIGH, LOW, *"abcdefg", "seen", *["repeated"] * 3)
            ],
            event("bob", "seen"),
            event("cy", language=""),
            event("dee", content_type="live"),
        ],
        expected=[
            ("movie", "English", 1, "seen", 2, 2, 2.0),
            ("movie", "English", 2, "repeated", 1, 3, 3.0),
            *[
                ("movie", "English", rank, title, 1, 1, 1.0)
                for rank, title in enumerate([*"abcdefg", LOW], 3)
            ],
        ],
    ),
    "trending_titles": Example(
        events=[
            event_on_day(1, title=None),
            *[event_on_day(8, title=title) for title in ("t1", "flat")],
            *[event_on_day(9, user) for user in "aabc"],
            *[event_on_day(15, title=title) for title in ("flat", HIGH, LOW)],
            event_on_day(23),
        ],
        expected=[
            (jan_date(9), 1, "t1", 3, 1, 2),
            (jan_date(9), 2, LOW, 1, 0, 1),
            (jan_date(9), 3, HIGH, 1, 0, 1),
            (jan_date(23), 1, "t1", 1, 0, 1),
        ],
    ),
    "series_drop_off": Example(
        catalogue=[
            (1, "e1", None, 8, 1),
            (2, "e1", None, 7, 1),
            (3, "e3", None, 7, 3),
            (4, "e3 dubbed", None, 7, 3),
            (5, "e4", None, 7, 4),
            (6, "e5", None, 7, 5),
            (7, "e6", None, 7, 6),
            (8, None, None, 7, 2),
            (9, "unnumbered", None, 7, None),
        ],
        events=[
            *[
                event("in order", title)
                for title in ("e3", "e1", "e4", "e3 dubbed", "e4")
            ],
            *[event("skips", title) for title in ("e1", "e4", "e3")],
            event_at_local_time("12:00", "backwards", "e1"),
            event_at_local_time("11:00", "backwards", "e3"),
            event("joins late", "e3"),
        ],
        expected=[
            (7, 1, 3, 3, None),
            (7, 3, 4, 2, 2 / 3),
            (7, 4, 2, 1, 0.5),
            (7, 5, 0, 0, 0.0),
            (7, 6, 0, 0, None),
        ],
    ),
    "viewer_genre_affinity": Example(
        catalogue=[
            (1, "t1", ["old"]),
            (2, "t1", ["drama", None, "Drama", "drama"]),
            (3, "t2", []),
            (4, None, ["draft"]),
        ],
        events=[
            event(value="4"),
            event(value="2"),
            event(title="t2"),
            event(title=None),
            event("bob", value="x"),
        ],
        expected=[
            *[
                ("ann", genre, 1, 1.0, 3.0, 0.25, 0.25 / 0.3)
                for genre in ("drama", "Drama")
            ],
            ("ann", None, 1, 2.0, 2.0, 0.5, 0.5 / 0.4),
            *[
                ("bob", genre, 1, 0.5, 0.0, 0.5, 0.5 / 0.3)
                for genre in ("drama", "Drama")
            ],
        ],
    ),
}

APRIL_1, APRIL_2, APRIL_3 = (f"temp_2025040{day}_00001" for day in (1, 2, 3))
LANDING_EXAMPLES = {
    "check_log_headers": Example(
        files={
            ("f", "empty"): [None, " \t"],
            ("f", "standard"): [f"\ufeff{HEADER_LINE}\r", "", "a", HEADER_LINE],
            ("f", "reordered"): ["\t".join(LOG_HEADER[::-1])],
            ("f", "doubled"): [f"{HEADER_LINE}\tuserid"],
            ("f", "renamed"): [
                "\t".join(["x", *LOG_HEADER[1:-1], "updated_type", "", "x"])
            ],
        },
        expected=[
            ("f", "empty", "empty", [], [], 0),
            ("f", "standard", "standard", [], [], 2),
            ("f", "reordered", "reordered", [], [], 0),
            ("f", "doubled", "different", [], [], 0),
            (
                "f",
                "renamed",
                "different",
                ["userid", "Updated_Type"],
                ["x", "updated_type", "x"],
                0,
            ),
        ],
    ),
    "quarantine_ragged_lines": Example(
        files={
            ("f", "n"): ["", "a\tb", "1", "1", '"1\t2"\t3', "1\t", "\t", "1\t2\t\r"]
        },
        expected=[
            ("f", "n", 3, "short", 2, 1, "1"),
            ("f", "n", 4, "short", 2, 1, "1"),
            ("f", "n", 8, "long", 2, 3, "1\t2\t\r"),
        ],
    ),
    "log_day_coverage": Example(
        files={
            (APRIL_1, "events_a.csv"): [
                "h",
                "kept",
                "kept",
                "kept\r",
                "h",
                "elsewhere",
            ],
            (APRIL_2, "events_a.csv"): ["h", "kept", ""],
            (APRIL_2, "events_b.csv"): ["h", "elsewhere"],
            (APRIL_2, "events_c.csv"): [None],
            (APRIL_3, "notes.txt"): ["h", "x"],
            ("temp_20250411_00001", "events_a.csv"): ["h", "too late"],
        },
        expected=[
            *[(date(2025, 3, day), False, 0, 0, 0, 0, 0) for day in (30, 31)],
            (date(2025, 4, 1), True, 0, 1, 0, 5, 3),
            (date(2025, 4, 2), True, 3, 0, 2, 0, 0),
            *[(date(2025, 4, day), day == 3, 0, 0, 0, 0, 0) for day in range(3, 11)],
        ],
    ),
}

EXAMPLES = (
    QUALITY_EXAMPLES
    | VIEWER_EXAMPLES
    | LANGUAGE_EXAMPLES
    | USAGE_EXAMPLES
    | TITLE_EXAMPLES
    | LANDING_EXAMPLES
)
