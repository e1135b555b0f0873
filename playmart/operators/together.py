"""Tracks played together in listening sessions, and recommendations drawn from them.

A track is an (artist, song) pair as the player reported it. Only plays that name a
track and a user count; repeated rows and repeated plays in a session change nothing.

Pairs of tracks far outnumber plays, so tracks are numbered first, in the order of their
names: pairs are counted and ranked by numbers, and only the results get names again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.reports import listener
from playmart.session import new_folder
from playmart.sources.events import filter_plays
from playmart.sources.lake import materialize

TRACK = ["artist", "song"]


def _known_plays(events: DataFrame) -> DataFrame:
    """userId, sessionId and track of every play that names a track and a user."""
    named = F.col("artist").isNotNull() & F.col("song").isNotNull() & listener().isNotNull()
    return filter_plays(events).where(named).select("userId", "sessionId", *TRACK)


def _numbered(plays: DataFrame) -> DataFrame:
    """Each track with a number; numbers ascend as (artist, song) does."""
    tracks = plays.select(*TRACK).distinct().orderBy(*TRACK).withColumn("track", F.monotonically_increasing_id())
    # Stored, so that every reader sees the same numbers.
    return materialize(tracks, new_folder(plays.sparkSession, "tracks"))


def _best(rows: DataFrame, by: str, order: list[Column | str], n: int) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("rank", rank).where(F.col("rank") <= n)


def _neighbours(plays: DataFrame, n: int) -> DataFrame:
    """track, rank, other and sessions: the ``n`` tracks that share the most sessions with each track.

    Every track of a session is sent the list of the session's tracks; a track's pairs
    then arise, are counted and are ranked in one place.
    """
    sessions = plays.groupBy("userId", "sessionId").agg(F.collect_set("track").alias("others")).where(F.size("others") > 1)
    # A list grows into many pairs after it has been sent, so the parts are made smaller than usual.
    parts = 4 * int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lists = sessions.select(F.explode("others").alias("track"), "others").repartition(parts, "track")
    pairs = lists.select("track", F.explode("others").alias("other")).where("track != other")
    counted = pairs.groupBy("track", "other").agg(F.count(F.lit(1)).alias("sessions"))
    return _best(counted, "track", [F.col("sessions").desc(), "other"], n)


def songs_played_together(events: DataFrame, n: int = 10) -> DataFrame:
    """For every track, the ``n`` tracks that share the most sessions with it.

    A track always played alone gives no row.
    """
    plays = _known_plays(events)
    tracks = _numbered(plays)
    best = _neighbours(plays.join(tracks, TRACK).drop(*TRACK), n)
    others = tracks.select(F.col("artist").alias("other_artist"), F.col("song").alias("other_song"), F.col("track").alias("other"))
    return best.join(others, "other").join(tracks, "track").select(*TRACK, "rank", "other_artist", "other_song", "sessions")


def recommend_tracks(events: DataFrame, n: int = 10) -> DataFrame:
    """For every listener, the ``n`` best tracks they have never played.

    Candidates are the ten tracks most often played together with each one that the listener
    knows; a candidate scores the shared sessions of all known tracks that lead to it.
    """
    plays = _known_plays(events)
    tracks = _numbered(plays)
    plays = plays.join(tracks, TRACK).drop(*TRACK)
    near = _neighbours(plays, 10).groupBy("track").agg(F.collect_list(F.struct(F.col("other").alias("track"), "sessions")).alias("near"))
    known = plays.select("userId", "track").distinct()
    # A known track is listed without sessions, which tells it from the candidates.
    own = F.array(F.struct("track", F.lit(None).cast("long").alias("sessions")))
    offers = known.join(near, "track", "left").select(
        "userId", F.explode(F.concat(own, F.coalesce("near", F.array().cast("array<struct<track:bigint,sessions:bigint>>")))).alias("offer")
    ).select("userId", "offer.*")
    scored = offers.groupBy("userId", "track").agg(
        F.sum("sessions").alias("score"), F.max(F.col("sessions").isNull()).alias("known")
    ).where("not known")
    best = _best(scored, "userId", [F.col("score").desc(), "track"], n)
    return best.join(tracks, "track").select("userId", "rank", *TRACK, "score")
