"""The app's event log: raw daily files, load windows and song plays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import EVENT, EVENT_FIELDS

PLAY_PAGE = "NextSong"

# Rows of the log take many times more room in memory than in its files.
PARTS_PER_SPLIT = 16


def scan_event_files(spark: SparkSession, root: str) -> DataFrame:
    """Read daily JSON Lines files ``<root>/YYYY-MM-DD-events.json``.

    The declared schema keeps every field nullable and ``registration`` a
    double; ``log_date`` comes from the file name.
    """
    raw = spark.read.schema(EVENT).json(f"{root.rstrip('/')}/*.json")
    day = F.regexp_extract(F.col("_metadata.file_name"), r"(\d{4}-\d{2}-\d{2})", 1)
    return raw.select(F.to_date(F.nullif(day, F.lit(""))).alias("log_date"), *EVENT_FIELDS)


def in_window(events: DataFrame, log_from: dt.date | None = None, log_to: dt.date | None = None) -> DataFrame:
    """Events whose daily file falls in [log_from, log_to]; open ends are unbounded."""
    if log_from is not None:
        events = events.where(F.col("log_date") >= F.lit(log_from))
    if log_to is not None:
        events = events.where(F.col("log_date") <= F.lit(log_to))
    return events


def filter_plays(events: DataFrame) -> DataFrame:
    """Song plays: page exactly 'NextSong' (case and spaces matter)."""
    return events.where(F.col("page") == PLAY_PAGE)


def window_plays(events: DataFrame, log_from: dt.date | None = None, log_to: dt.date | None = None) -> DataFrame:
    """The 18 event fields of the plays read in a load window; repeats stay."""
    return filter_plays(in_window(events, log_from, log_to)).select(*EVENT_FIELDS)


def by_session(events: DataFrame) -> DataFrame:
    """Events with those of a session together, equal ones among them.

    What is then grouped by all fields needs no other shuffle. The parts are counted by
    the parts read, whose size has a limit: so the rows that a task holds have one too.
    """
    return events.repartition(PARTS_PER_SPLIT * events.rdd.getNumPartitions(), "userId", "sessionId")


def distinct_plays(events: DataFrame) -> DataFrame:
    """Plays with rows equal in all 18 event fields counted once (file ignored)."""
    return by_session(filter_plays(events).select(*EVENT_FIELDS)).distinct()
