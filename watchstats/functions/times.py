"""Event timestamp parsing and date arithmetic.

All timestamps are `timestamp_ntz` and are never converted to a time-zone-aware type, so results do not depend on the
session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The audience's local time is UTC+05:30, with no daylight saving time.
LOCAL_OFFSET_MINUTES = 330

_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_PATTERN = rf"[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5]\d(?:\.\d++)?+)?+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
# Captures the date and time. A UTC offset may only follow a time, never a bare date.
_ISO_TIMESTAMP_PATTERN = rf"\A *+({_DATE_PATTERN}(?:{_TIME_PATTERN}|(?= *+\z)))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?+ *+\z"


def minutes_interval(minutes: Column | int) -> Column:
    """Build a day-time interval of the given number of minutes."""
    return F.make_dt_interval(mins=F.lit(minutes))


def parse_event_time(text: Column) -> Column:
    """Parse an ISO date or timestamp to UTC, truncated to microseconds. No offset means UTC; invalid text yields null."""
    naive_timestamp = F.regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1).try_cast(
        "timestamp_ntz"
    )
    return naive_timestamp - minutes_interval(_parse_utc_offset_minutes(F.rtrim(text)))


def _parse_utc_offset_minutes(text: Column) -> Column:
    """Return the trailing UTC offset of an ISO timestamp in minutes, or 0 if it has none."""
    sign = F.substring(text, -6, 1)
    abs_minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    has_offset = sign.isin("+", "-") & (F.substring(text, -3, 1) == ":")
    return F.when(
        has_offset, F.when(sign == "-", -1).otherwise(1) * abs_minutes
    ).otherwise(0)


def to_local_time(
    utc_time: Column, offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> Column:
    """Convert a UTC timestamp to the audience's local time."""
    return utc_time + minutes_interval(offset_minutes)


def arrival_lag_days(
    folder_date: Column, local_time: Column, offset_minutes: int = LOCAL_OFFSET_MINUTES
) -> Column:
    """Return the days from a play's UTC date to its landing folder date. Clock skew can make this negative."""
    return F.datediff(
        folder_date, (local_time - minutes_interval(offset_minutes)).cast("date")
    )


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which would first convert it to the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + minutes_interval(
        F.hour(timestamp) * 60
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))
