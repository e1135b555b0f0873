"""Declared schemas for raw inputs, lake datasets, silver tables and gold.

Every field is nullable: raw files are dirty and the loads label bad rows
instead of dropping them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


# One catalogue file: a single JSON object describing one song, fields in
# delivery order.
SONG_RECORD = _struct(
    ("num_songs", LongType()),
    ("artist_id", StringType()),
    ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()),
    ("artist_location", StringType()),
    ("artist_name", StringType()),
    ("song_id", StringType()),
    ("title", StringType()),
    ("duration", DoubleType()),
    ("year", LongType()),
)

# A delivered catalogue file.
SONG_FILE = _struct(("path", StringType()), ("body", StringType()), ("delivered_at", TimestampType()))

# The 18 fields of one app event, in raw spelling and order.
EVENT = _struct(
    ("artist", StringType()),
    ("auth", StringType()),
    ("firstName", StringType()),
    ("gender", StringType()),
    ("itemInSession", LongType()),
    ("lastName", StringType()),
    ("length", DoubleType()),
    ("level", StringType()),
    ("location", StringType()),
    ("method", StringType()),
    ("page", StringType()),
    ("registration", DoubleType()),
    ("sessionId", LongType()),
    ("song", StringType()),
    ("status", LongType()),
    ("ts", LongType()),
    ("userAgent", StringType()),
    ("userId", StringType()),
)
EVENT_FIELDS = EVENT.fieldNames()

# An event with the day of the daily file it was read from.
LOGGED_EVENT = StructType([StructField("log_date", DateType(), True), *EVENT.fields])

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USER_COLUMNS = ["userId", "firstName", "lastName", "gender", "level"]
LOG_COLUMNS = [*EVENT_FIELDS, "start_time"]
TIME_COLUMNS = ["ts", "start_time", "year", "month", "week", "weekday", "day", "hour"]

# Columns every versioned silver table ends with.
HISTORY_COLUMNS = ["is_quarantined", "inserted_date", "modified_date", "is_current"]

DIM_TIME = _struct(
    ("ts", LongType()),
    ("start_time", StringType()),
    ("week", LongType()),
    ("weekday", LongType()),
    ("day", LongType()),
    ("hour", LongType()),
    ("inserted_date", TimestampType()),
    ("is_quarantined", BooleanType()),
)

_HISTORY_FIELDS = (
    ("is_quarantined", BooleanType()),
    ("inserted_date", TimestampType()),
    ("modified_date", TimestampType()),
    ("is_current", BooleanType()),
)


def _typed(columns: list[str], source: StructType) -> list[tuple[str, object]]:
    return [(name, source[name].dataType) for name in columns]


DIM_SONGS = _struct(*_typed(SONG_COLUMNS, SONG_RECORD), *_HISTORY_FIELDS)
DIM_ARTISTS = _struct(*_typed(ARTIST_COLUMNS, SONG_RECORD), *_HISTORY_FIELDS)
DIM_USER = _struct(*_typed(USER_COLUMNS, EVENT), *_HISTORY_FIELDS)
DIM_LOG_DATA = _struct(
    ("event_key", StringType()),
    *_typed(EVENT_FIELDS, EVENT),
    ("start_time", StringType()),
    *_HISTORY_FIELDS,
)

TIME_TABLE = _struct(
    ("ts", LongType()),
    ("start_time", StringType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("week", IntegerType()),
    ("weekday", IntegerType()),
    ("day", IntegerType()),
    ("hour", IntegerType()),
)

FACT_SONGPLAYS = _struct(
    ("ts", LongType()),
    ("user_id", StringType()),
    ("level", StringType()),
    ("song_id", StringType()),
    ("artist_id", StringType()),
    ("session_id", LongType()),
    ("user_agent", StringType()),
)
FACT_SONGPLAYS_COLUMNS = FACT_SONGPLAYS.fieldNames()
