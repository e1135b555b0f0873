"""Matching plays to catalogue songs: the song-play fact and its variants.

Songs match plays on exact title and exact duration (no trimming, case
folding or rounding; NULLs never match); the artist is not compared unless
asked for. One play can match several songs and then yields several rows.

Both sides are reduced to the distinct values the output needs before the
join, so repeated plays and repeated song versions are collapsed by partial
aggregation instead of being multiplied by the join. Join strategy is left to
Spark: a side is broadcast only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise a sort-merge join runs,
with adaptive skew splitting for hot titles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.schemas import FACT_SONGPLAYS_COLUMNS

_PLAY_OUTPUT = ["ts", "userId", "level", "sessionId", "userAgent"]


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "ts",
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("userAgent").alias("user_agent"),
    )


def match_time(log: DataFrame, times: DataFrame) -> DataFrame:
    """Plays whose ts occurs in the time table; adds no column."""
    return log.join(times.select("ts").where(F.col("ts").isNotNull()), "ts", "left_semi")


def match_songs(plays: DataFrame, songs: DataFrame, extra_song_columns: list[str] | None = None) -> DataFrame:
    """Pair plays with songs on song = title and length = duration exactly."""
    extra = extra_song_columns or []
    catalogue = (
        songs.where(F.col("title").isNotNull() & F.col("duration").isNotNull())
        .select(F.col("title").alias("song"), F.col("duration").alias("length"), "song_id", "artist_id", *extra)
        .distinct()
    )
    return plays.join(catalogue, ["song", "length"], "inner")


def match_songs_strict(plays: DataFrame, records: DataFrame, extra_song_columns: list[str] | None = None) -> DataFrame:
    """Like ``match_songs`` with artist_name = artist required as well."""
    extra = extra_song_columns or []
    catalogue = (
        records.where(F.col("title").isNotNull() & F.col("duration").isNotNull() & F.col("artist_name").isNotNull())
        .select(
            F.col("artist_name").alias("artist"),
            F.col("title").alias("song"),
            F.col("duration").alias("length"),
            "song_id",
            "artist_id",
            *extra,
        )
        .distinct()
    )
    return plays.join(catalogue, ["artist", "song", "length"], "inner")


def fact_songplays(songs: DataFrame, log: DataFrame, times: DataFrame) -> DataFrame:
    """Distinct matched plays whose ts is in ``times``, in the fact's seven columns.

    ``songs`` and ``log`` are taken as given (closed and flagged rows match
    too); callers filter them for other variants.
    """
    plays = log.where(F.col("song").isNotNull() & F.col("length").isNotNull())
    in_time = match_time(plays.select(*_PLAY_OUTPUT, "song", "length"), times).distinct()
    return _fact_columns(match_songs(in_time, songs)).distinct().select(*FACT_SONGPLAYS_COLUMNS)


def songplays_wide(records: DataFrame, plays: DataFrame, times: DataFrame) -> DataFrame:
    """Plays matched on artist, title and duration, with calendar year and month
    and the artist's location."""
    reduced = (
        plays.where(F.col("song").isNotNull() & F.col("length").isNotNull() & F.col("artist").isNotNull())
        .select(*_PLAY_OUTPUT, "artist", "song", "length")
        .distinct()
    )
    matched = match_songs_strict(reduced, records, ["artist_location"])
    calendar = times.where(F.col("ts").isNotNull()).select("ts", "year", "month")
    return (
        matched.join(calendar, "ts", "inner")
        .select(
            "ts",
            "year",
            "month",
            F.col("userId").alias("user_id"),
            "level",
            "song_id",
            "artist_id",
            F.col("sessionId").alias("session_id"),
            "artist_location",
            F.col("userAgent").alias("user_agent"),
        )
        .distinct()
    )
