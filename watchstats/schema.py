"""Column names and allowed values for the playback logs and the tables derived from them."""

# The header of a playback log file, in file order.
LOG_HEADER = (
    "userid",
    "projectid",
    "content_id",
    "content_type",
    "originmedium",
    "originname",
    "originsource",
    "trackingid",
    "carouselid",
    "device",
    "value",
    "ts",
    "additionalproperties",
    "tabname",
    "carouselposition",
    "contentposition",
    "Updated_Type",
)

# The corresponding string columns of an event table.
EVENT_FIELDS = tuple(name.lower() for name in LOG_HEADER)

# Content types that have their own profile, and the wildcard value that selects all types.
PROFILE_TYPES = ("movie", "tvepisode", "vod")
ANY_TYPE = "all"
REQUEST_TYPES = (*PROFILE_TYPES, ANY_TYPE)

# The audio language key in the event properties, also used as the name of the extracted column.
LANGUAGE_COLUMN = "selectedAudioLanguage"
PROPERTIES_COLUMN = "additionalproperties"

# Position of an event in read order. May be any sortable type, and is used as the tiebreaker throughout.
ORDER_COLUMN = "event_order"

# The grain of the viewing profile: one row per title and viewer.
PAIR_KEYS = ("content_id", "user_id")

PLAY_COLUMNS = (
    ORDER_COLUMN,
    "folder_date",
    "user_id",
    "content_id",
    "content_type",
    "mou",
    "streams",
    "local_time",
    "hour_segment",
    LANGUAGE_COLUMN,
)
PROFILE_VALUE_COLUMNS = (LANGUAGE_COLUMN, "mou", "streams", "hour_segment")
PROFILE_COLUMNS = (*PAIR_KEYS, *PROFILE_VALUE_COLUMNS)
PROFILE_DDL = f"content_id string, user_id string, {LANGUAGE_COLUMN} string, mou double, streams double, hour_segment int"
DETAIL_COLUMNS = (
    "user_id",
    "content_id",
    "mou",
    "streams",
    "hour_segment",
    LANGUAGE_COLUMN,
)


def validate_content_type(content_type: str) -> None:
    """Raise `ValueError` if `content_type` is not valid for a profile request."""
    if content_type not in REQUEST_TYPES:
        raise ValueError("Invalid content type.")
