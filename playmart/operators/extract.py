"""Lake datasets derived from raw records and plays, and the staged silver batches.

Distinct rows treat NULLs as equal and never deduplicate by key alone: an
artist with two locations or a user seen as free and paid gives two rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.keys import event_key
from playmart.functions.quality import null_key_rule, suspect_play
from playmart.functions.timeparts import calendar_parts, start_time
from playmart.schemas import ARTIST_COLUMNS, EVENT_FIELDS, SONG_COLUMNS, TIME_COLUMNS, USER_COLUMNS


def songs_table(records: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) over song records."""
    return records.select(*SONG_COLUMNS).distinct()


def artists_table(records: DataFrame) -> DataFrame:
    """Distinct artist attribute rows over song records."""
    return records.select(*ARTIST_COLUMNS).distinct()


def users_table(plays: DataFrame) -> DataFrame:
    """Distinct user attribute rows seen on plays."""
    return plays.select(*USER_COLUMNS).distinct()


def log_table(plays: DataFrame) -> DataFrame:
    """Every play with its 18 fields and text start_time; repeats stay."""
    return plays.select(*EVENT_FIELDS, start_time("ts").alias("start_time"))


def time_table(plays: DataFrame) -> DataFrame:
    """Each distinct play ts with its text time and calendar parts.

    ``ts`` is deduplicated first so the parts are computed once per value.
    """
    times = plays.select("ts").distinct()
    return times.withColumns(calendar_parts("ts")).select(*TIME_COLUMNS)


def stage_batch(rows: DataFrame, columns: list[str], quarantine: Column, by: list[str] | None = None) -> DataFrame:
    """Distinct rows over ``columns`` (per ``by`` group) with the quarantine flag of the load."""
    by = by or []
    return rows.select(*by, *columns).distinct().withColumn("is_quarantined", quarantine)


def songs_batch(records: DataFrame, by: list[str] | None = None) -> DataFrame:
    return stage_batch(records, SONG_COLUMNS, null_key_rule("song_id"), by)


def artists_batch(records: DataFrame, by: list[str] | None = None) -> DataFrame:
    return stage_batch(records, ARTIST_COLUMNS, null_key_rule("artist_id"), by)


def users_batch(plays: DataFrame, by: list[str] | None = None) -> DataFrame:
    return stage_batch(plays, USER_COLUMNS, null_key_rule("userId"), by)


def log_batch(plays: DataFrame, by: list[str] | None = None, repeats: bool = False) -> DataFrame:
    """Distinct plays with start_time, the composite event key and the suspect flag; with ``repeats``, all plays."""
    by = by or []
    staged = plays.select(*by, *EVENT_FIELDS)
    if not repeats:
        # Plays of one session resemble each other: shuffled and stored together they take less room.
        staged = staged.repartition("userId", "sessionId").distinct()
    return staged.select(
        *by,
        event_key().alias("event_key"),
        *EVENT_FIELDS,
        start_time("ts").alias("start_time"),
        suspect_play().alias("is_quarantined"),
    )


def time_batch(plays: DataFrame, run_ts: dt.datetime | Column, by: list[str] | None = None) -> DataFrame:
    """The time dimension's rows for one load: distinct ts, NULL flagged.

    With ``by``, ``run_ts`` is a column of ``plays`` and rows are per group.
    """
    by = by or []
    stamp = run_ts if isinstance(run_ts, Column) else F.lit(run_ts)
    times = plays.select(*by, "ts", stamp.cast("timestamp").alias("inserted_date")).distinct()
    return times.select(
        *by,
        "ts",
        start_time("ts").alias("start_time"),
        *[part.cast("bigint").alias(name) for name, part in calendar_parts("ts").items()
          if name in ("week", "weekday", "day", "hour")],
        "inserted_date",
        F.col("ts").isNull().alias("is_quarantined"),
    )
