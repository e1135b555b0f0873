"""Reports over plays and the catalogue: listening patterns, rankings, data checks.

"Distinct plays" are play rows with rows equal in all 18 event fields counted
once, whichever daily file holds them. Aggregations run before joins wherever
the result allows, so joins see one row per group rather than one per play.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.keys import event_key
from playmart.functions.quality import bad_status, null_artist, null_user
from playmart.functions.timeparts import time_hour, time_month, time_weekday, time_year, utc_date
from playmart.schemas import EVENT_FIELDS, SONG_RECORD
from playmart.sources.catalogue import distinct_deliveries, parse_song_files
from playmart.sources.events import by_session, distinct_plays, filter_plays

# Precision of the HyperLogLog sketches used for distinct listeners:
# 2^14 buckets, about 0.8% relative standard error once a group is large.
HLL_LG_K = 14


def listener(user: Column | None = None) -> Column:
    """The userId when it names a user (neither NULL nor empty), else NULL."""
    user = F.col("userId") if user is None else user
    return F.when(user.isNotNull() & (user != ""), user)


def _top_n(df: DataFrame, n: int, order: list[Column]) -> DataFrame:
    """The first ``n`` rows by ``order`` with their rank 1..n.

    The limit runs as a distributed top-n (each task keeps n rows), so only
    n rows reach the final ranking step.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# ------------------------------------------------------------------ event keys


def event_keys(events: DataFrame) -> DataFrame:
    """Every play row (repeats kept) with its composite event key."""
    return filter_plays(events).select("sessionId", "itemInSession", "ts", event_key().alias("event_key"))


def quarantined_plays(plays: DataFrame) -> DataFrame:
    """Distinct staged plays that break a quarantine rule, with the rule(s) broken."""
    staged = plays.select(*EVENT_FIELDS).distinct()
    flagged = staged.select(
        event_key().alias("event_key"),
        "sessionId", "itemInSession", "ts", "userId", "artist", "status",
        null_user().alias("null_user"),
        null_artist().alias("null_artist"),
        bad_status().alias("bad_status"),
    )
    return flagged.where(F.col("null_user") | F.col("null_artist") | F.col("bad_status"))


# ------------------------------------------------------------- arrival checks


def late_events(events: DataFrame) -> DataFrame:
    """Events found in a daily file later than their own UTC day."""
    dated = events.withColumn("event_date", utc_date("ts"))
    return dated.where(F.col("log_date") > F.col("event_date")).select(
        "log_date",
        "event_date",
        F.datediff("log_date", "event_date").cast("int").alias("days_late"),
        "sessionId", "itemInSession", "ts", "page", "userId",
    )


def duplicate_events(events: DataFrame) -> DataFrame:
    """Groups of events equal in all 18 fields that were logged more than once."""
    groups = by_session(events).groupBy(*EVENT_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("log_date").alias("files"),
        F.min("log_date").alias("first_log_date"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "sessionId", "itemInSession", "ts", "page", "userId", "copies", "files", "first_log_date"
    )


def unloaded_files(events: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Daily files that no load run's window covers, with their events and plays.

    Each run's window is expanded to its days so the check is an equi anti-join.
    """
    per_day = events.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("page") == "NextSong", 1)).alias("plays"),
    )
    covered = load_runs.select(F.explode(F.sequence("log_from", "log_to")).alias("log_date")).distinct()
    return per_day.join(covered, "log_date", "left_anti").select("log_date", "events", "plays")


# ---------------------------------------------------------- listening patterns


def plays_by_hour_weekday(events: DataFrame) -> DataFrame:
    """Distinct plays per UTC weekday (Sunday 1) and hour."""
    plays = distinct_plays(events)
    return plays.groupBy(time_weekday("ts").alias("weekday"), time_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("plays")
    )


def plays_by_level(events: DataFrame) -> DataFrame:
    """Distinct plays and listeners per UTC day and level."""
    plays = distinct_plays(events)
    return plays.groupBy(utc_date("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener()).alias("users"),
    )


def top_artists(events: DataFrame, n: int = 20) -> DataFrame:
    """Artists as the player reported them, by distinct plays, with listeners."""
    plays = distinct_plays(events).where(F.col("artist").isNotNull())
    totals = plays.groupBy("artist").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(listener()).alias("listeners"),
    )
    ranked = _top_n(totals, n, [F.col("plays").desc(), F.col("artist").asc()])
    return ranked.select("rank", "artist", "plays", "listeners")


def top_songs_per_month(events: DataFrame, records: DataFrame, n: int = 10) -> DataFrame:
    """Most played catalogue songs per UTC calendar month.

    Plays are counted per (month, title, length) first, then joined to the
    distinct (title, duration, song_id) of the catalogue.
    """
    plays = distinct_plays(events)
    monthly = plays.where(F.col("song").isNotNull() & F.col("length").isNotNull()).groupBy(
        time_year("ts").alias("year"), time_month("ts").alias("month"), "song", "length"
    ).agg(F.count(F.lit(1)).alias("plays"))
    songs = records.where(F.col("song_id").isNotNull()).select(
        F.col("title").alias("song"), F.col("duration").alias("length"), "song_id"
    ).distinct()
    per_song = monthly.join(songs, ["song", "length"]).groupBy("year", "month", "song_id").agg(
        F.sum("plays").alias("plays")
    )
    order = Window.partitionBy("year", "month").orderBy(F.col("plays").desc(), F.col("song_id").asc())
    ranked = per_song.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("year", "month", F.col("rank").cast("int"), "song_id", F.col("plays").cast("bigint"))


def session_summary(events: DataFrame) -> DataFrame:
    """One row per listening session (userId, sessionId) with at least one play.

    Distinct plays are counted; the first and last play times bound the
    session's listening span, and the level is that of the last play. A track
    without an artist or title counts as a track. Groups are (user, session) pairs, so a heavy
    user's many sessions spread over tasks, and partial aggregation runs
    before the shuffle.
    """
    plays = distinct_plays(events)
    return plays.groupBy("userId", "sessionId").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct(F.struct("artist", "song")).alias("tracks"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        ((F.max("ts") - F.min("ts")) / 1000).cast("bigint").alias("span_seconds"),
        F.max(F.struct("ts", "itemInSession", "level"))["level"].alias("level"),
    )


# ------------------------------------------------------------- approximations


def daily_listeners_approx(events: DataFrame) -> DataFrame:
    """Distinct listeners per UTC day, estimated with a HyperLogLog sketch."""
    plays = filter_plays(events)
    return plays.groupBy(utc_date("ts").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(listener(), HLL_LG_K)).cast("double").alias("listeners")
    )


def song_listeners_approx(events: DataFrame) -> DataFrame:
    """Per reported (artist, song): exact play rows and estimated distinct listeners."""
    plays = filter_plays(events)
    return plays.groupBy("artist", "song").agg(
        F.count(F.lit(1)).alias("plays"),
        F.hll_sketch_estimate(F.hll_sketch_agg(listener(), HLL_LG_K)).cast("double").alias("listeners"),
    )


def top_tracks(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most played reported tracks (artist, song), repeats counted.

    One grouped count, which spills to disk where tracks outgrow memory; only each
    task's best ``n`` meet at the end.
    """
    tracks = filter_plays(events).groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    best = tracks.orderBy(F.desc("plays"), "artist", "song").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("plays"), "artist", "song"))
    return best.select(rank.cast("int").alias("rank"), "artist", "song", F.col("plays").cast("double"))


# ------------------------------------------------------------ catalogue checks


def ambiguous_song_matches(events: DataFrame, records: DataFrame) -> DataFrame:
    """Play (song, length) pairs that match two or more catalogue song ids."""
    pairs = filter_plays(events).where(F.col("song").isNotNull() & F.col("length").isNotNull()).groupBy(
        "song", "length"
    ).agg(F.count(F.lit(1)).alias("plays"))
    candidates = records.where(F.col("title").isNotNull() & F.col("duration").isNotNull()).groupBy(
        F.col("title").alias("song"), F.col("duration").alias("length")
    ).agg(
        (F.countDistinct("song_id") + F.max(F.col("song_id").isNull().cast("int"))).cast("bigint").alias("candidates")
    )
    many = candidates.where(F.col("candidates") >= 2)
    return pairs.join(many, ["song", "length"]).select("song", "length", "candidates", "plays")


def unmatched_plays(events: DataFrame, all_records: DataFrame) -> DataFrame:
    """Reported tracks whose plays match no catalogue record of any delivery.

    Plays are first reduced to one row per (artist, song, length, userId).
    """
    per_user = filter_plays(events).groupBy("artist", "song", "length", "userId").agg(
        F.count(F.lit(1)).alias("plays")
    )
    known = all_records.where(F.col("title").isNotNull() & F.col("duration").isNotNull()).select(
        F.col("title").alias("song"), F.col("duration").alias("length")
    ).distinct()
    unmatched = per_user.join(known, ["song", "length"], "left_anti")
    return unmatched.groupBy("artist", "song", "length").agg(
        F.sum("plays").cast("bigint").alias("plays"),
        F.count(listener()).cast("bigint").alias("users"),
    )


def likeable(text: Column | str) -> Column:
    """A text as it is compared loosely: mis-encoded text repaired, outer spaces gone, lower case.

    Text is repaired if all its characters are below U+0100 and, read as bytes, they are valid UTF-8.
    """
    text = F.col(text) if isinstance(text, str) else text
    as_bytes = F.encode(F.when(text.rlike(r"\A[\x00-\xFF]*\z"), text), "ISO-8859-1")
    return F.lower(F.trim(F.coalesce(F.try_validate_utf8(as_bytes.cast("string")), text)))


def recovered_plays(unmatched: DataFrame, all_records: DataFrame) -> DataFrame:
    """Catalogue songs that unmatched tracks may mean: texts alike, lengths at most 0.01 seconds apart.

    Lengths are compared as decimal numbers. Two that close lie in the same or in
    neighbouring hundredths, so tracks and records meet on equal title and hundredth.
    An artist that either side lacks counts as alike.
    """
    exact = lambda c: F.col(c).try_cast("decimal(38,12)")
    hundredth = lambda c: F.floor(exact(c) * 100)
    tracks = unmatched.select(
        "artist", "song", "length", "plays", likeable("song").alias("title_key"), likeable("artist").alias("artist_key"),
        exact("length").alias("seconds"), hundredth("length").alias("hundredth"),
    )
    records = all_records.select(
        "song_id", likeable("title").alias("title_key"), likeable("artist_name").alias("name_key"),
        exact("duration").alias("duration_seconds"), hundredth("duration").alias("own"),
    ).distinct()
    near = F.explode(F.array(F.col("own") - 1, F.col("own"), F.col("own") + 1))
    pairs = tracks.join(records.withColumn("hundredth", near), ["title_key", "hundredth"])
    same_artist = F.coalesce(F.col("artist_key") == F.col("name_key"), F.lit(True))
    close = F.abs(F.col("seconds") - F.col("duration_seconds")) <= F.lit("0.01").cast("decimal(3,2)")
    return pairs.where(same_artist & close).select("artist", "song", "length", "song_id", "plays").distinct()


def listening_report(facts: DataFrame, artists: DataFrame, users: DataFrame) -> DataFrame:
    """Plays and listeners per month, artist, gender and level, from the fact table and its dimensions.

    A dimension may hold several current rows of one key; each key is first reduced to
    one row, with the least of its values, so no play counts twice. Facts are counted per
    user before they meet the users.
    """
    def one_each(rows: DataFrame, key: str, name: str, value: str) -> DataFrame:
        known = rows.where(F.col("is_current") & F.col(key).isNotNull())
        return known.groupBy(F.col(key).alias(name)).agg(F.min(value).alias(value))

    per_user = facts.groupBy(time_year("ts").alias("year"), time_month("ts").alias("month"), "artist_id", "user_id", "level").agg(
        F.count(F.lit(1)).alias("plays")
    )
    with_gender = per_user.join(one_each(users, "userId", "user_id", "gender"), "user_id", "left")
    counted = with_gender.groupBy("year", "month", "artist_id", "gender", "level").agg(
        F.sum("plays").alias("plays"), F.countDistinct(listener(F.col("user_id"))).alias("listeners")
    )
    named = counted.join(one_each(artists, "artist_id", "artist_id", "artist_name"), "artist_id", "left")
    return named.select("year", "month", "artist_id", "artist_name", "gender", "level", "plays", "listeners")


def subscription_periods(events: DataFrame) -> DataFrame:
    """Unbroken stretches of each user's events with one level, in event time.

    Events are reduced to one row per user and ts before they are ordered. If a ts has
    several levels, 'paid' counts before 'free' (the greatest in code point order).
    """
    known = events.where(listener().isNotNull())
    plays = distinct_plays(known).groupBy("userId", "ts").agg(F.count(F.lit(1)).alias("plays"))
    moments = known.groupBy("userId", "ts").agg(F.max("level").alias("level")).join(plays, ["userId", "ts"], "left")
    in_time = Window.partitionBy("userId").orderBy("ts")
    begins = F.coalesce(~F.col("level").eqNullSafe(F.lag("level").over(in_time)), F.lit(True)) | (F.row_number().over(in_time) == 1)
    numbered = moments.withColumn("begins", begins).withColumn("period", F.sum(F.col("begins").cast("int")).over(in_time))
    periods = numbered.groupBy("userId", "period").agg(
        F.first("level").alias("level"), F.min("ts").alias("from_ts"), F.coalesce(F.sum("plays"), F.lit(0)).alias("plays")
    )
    next_from = F.lead("from_ts").over(Window.partitionBy("userId").orderBy("from_ts"))
    return periods.select("userId", "level", "from_ts", next_from.alias("to_ts"), "plays")


def catalogue_changes(song_files: DataFrame) -> DataFrame:
    """For each file delivered after the first delivery: new, rejected, was
    rejected, unchanged or changed (with the changed fields, alphabetically)."""
    parsed = parse_song_files(distinct_deliveries(song_files))
    fields = sorted(SONG_RECORD.fieldNames())
    by_path = Window.partitionBy("path").orderBy("delivered_at")
    previous = parsed.select(
        "path",
        "delivered_at",
        "accepted",
        *fields,
        F.lag("delivered_at").over(by_path).alias("_prev_at"),
        F.lag("accepted").over(by_path).alias("_prev_accepted"),
        *[F.lag(f).over(by_path).alias(f"_prev_{f}") for f in fields],
    )
    first = song_files.select(F.min("delivered_at")).scalar()
    later = previous.where(F.col("delivered_at") > first)
    differing = F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f)) for f in fields])
    changed_fields = F.filter(differing, lambda x: x.isNotNull())
    status = (
        F.when(F.col("_prev_at").isNull(), "new")
        .when(~F.col("accepted"), "rejected")
        .when(~F.col("_prev_accepted"), "was_rejected")
        .when(F.size(changed_fields) == 0, "unchanged")
        .otherwise("changed")
    )
    return later.select(
        "path",
        "delivered_at",
        "song_id",
        status.alias("status"),
        F.when(status == "changed", changed_fields).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def repeated_keys(datasets: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Non-NULL business keys found on more than one row of a dataset.

    ``datasets`` maps a dataset name to (rows, key column).
    """
    result = None
    for name, (rows, key) in datasets.items():
        counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
        part = counts.where(F.col("rows") > 1).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"), "rows"
        )
        result = part if result is None else result.unionByName(part)
    return result
