"""Viewing profiles and audience analytics over video-playback logs, on Spark."""

from watchstats.jobs.from_logs import event_detail_from_logs, viewing_profile_from_logs
from watchstats.operators.cleaning import clean_events
from watchstats.operators.language import with_dominant_language
from watchstats.operators.profile import event_detail, viewing_profile
from watchstats.session import build_session
from watchstats.sources.event_logs import read_event_logs
from watchstats.sources.tables import Table

__all__ = [
    "Table",
    "build_session",
    "clean_events",
    "event_detail",
    "event_detail_from_logs",
    "read_event_logs",
    "viewing_profile",
    "viewing_profile_from_logs",
    "with_dominant_language",
]
