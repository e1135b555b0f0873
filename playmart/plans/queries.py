"""Ready-to-run jobs over a folder of input tables.

Each job takes a session and a folder holding ``song_files.parquet``,
``listen_events.parquet`` and ``load_runs.parquet``, and returns a DataFrame.
Jobs that write (lake datasets, silver state, gold) write under the session's
``spark.checkpoint.dir``; silver state is shared by the jobs of one
application, so a later job resumes from the runs an earlier one loaded.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from playmart.operators import extract, history, reports, together
from playmart.operators.history import DIM_ARTISTS, DIM_LOG_DATA, DIM_SONGS, DIM_USER
from playmart.operators.matching import songplays_wide
from playmart.plans.warehouse import (
    Warehouse,
    load_report,
    load_schedule,
    read_sources,
    warehouse_of,
)
from playmart.schemas import LOG_COLUMNS, SONG_COLUMNS, TIME_TABLE
from playmart.session import new_folder, prepare
from playmart.sources import catalog, catalogue, lake
from playmart.sources.events import window_plays


def _sources(spark: SparkSession, data_dir: str):
    prepare(spark)
    return read_sources(spark, data_dir)


def _loads(spark: SparkSession, data_dir: str, rule: str = "reference"):
    return warehouse_of(spark, _sources(spark, data_dir), data_dir, rule)


# ------------------------------------------------------------------ catalogue


def song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed song records of the latest catalogue, one per accepted file."""
    return catalogue.song_records(_sources(spark, data_dir).song_files)


def song_file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue files of the latest catalogue that are not valid song records,
    written to a quarantine dataset and returned from it."""
    rejects = catalogue.song_file_rejects(_sources(spark, data_dir).song_files)
    folder = lake.write_parquet(rejects, new_folder(spark, "rejected_song_files"))
    return spark.read.parquet(folder)


def song_subset_scan(spark: SparkSession, data_dir: str, folder: str = "A/A/A") -> DataFrame:
    """Song records of the files under one three-level catalogue folder."""
    return catalogue.song_subset(_sources(spark, data_dir).song_files, folder)


def artists_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist attribute rows of the latest catalogue."""
    records = catalogue.song_records(_sources(spark, data_dir).song_files)
    folder = lake.write_parquet(extract.artists_table(records), new_folder(spark, "artists_table"))
    return spark.read.parquet(folder)


def songs_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the songs dataset partitioned by year and artist_id; one row per folder."""
    records = catalogue.song_records(_sources(spark, data_dir).song_files)
    dataset = new_folder(spark, "songs_by_year_artist")
    lake.write_partitioned(extract.songs_table(records), dataset, ["year", "artist_id"], many_folders=True)
    schema = StructType([
        StructField("song_id", StringType()), StructField("title", StringType()),
        StructField("duration", records.schema["duration"].dataType),
        StructField("year", LongType()), StructField("artist_id", StringType()),
    ])
    stored = spark.read.schema(schema).parquet(lake.current_version(spark, dataset))
    return stored.groupBy("year", "artist_id").agg(F.count(F.lit(1)).alias("rows"))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each redelivered or added catalogue file changed its song record."""
    return reports.catalogue_changes(_sources(spark, data_dir).song_files)


# ------------------------------------------------------------------ event log


def users_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user attribute rows seen on plays."""
    plays = window_plays(_sources(spark, data_dir).listen_events)
    folder = lake.write_parquet(extract.users_table(plays), new_folder(spark, "user_table"))
    return spark.read.parquet(folder)


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every play with its composite event key."""
    return reports.event_keys(_sources(spark, data_dir).listen_events)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events that arrived in a daily file after their own day."""
    return reports.late_events(_sources(spark, data_dir).listen_events)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events logged more than once."""
    return reports.duplicate_events(_sources(spark, data_dir).listen_events)


def unloaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily files that no load run covers."""
    sources = _sources(spark, data_dir)
    return reports.unloaded_files(sources.listen_events, sources.load_runs)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business keys found on several rows of the songs, artists, user and log datasets."""
    sources = _sources(spark, data_dir)
    records = catalogue.song_records(sources.song_files)
    plays = window_plays(sources.listen_events)
    staged_log = extract.log_batch(plays)
    return reports.repeated_keys({
        "songs": (extract.songs_table(records), "song_id"),
        "artists": (extract.artists_table(records), "artist_id"),
        "user": (extract.users_table(plays), "userId"),
        "log_data": (staged_log, "event_key"),
    })


# --------------------------------------------------------- listening reports


def plays_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_hour_weekday(_sources(spark, data_dir).listen_events)


def plays_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.plays_by_level(_sources(spark, data_dir).listen_events)


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_artists(_sources(spark, data_dir).listen_events)


def top_songs_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = _sources(spark, data_dir)
    return reports.top_songs_per_month(sources.listen_events, catalogue.song_records(sources.song_files))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays, tracks and listening span of every listening session."""
    return reports.session_summary(_sources(spark, data_dir).listen_events)


def songs_played_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every track, the ten tracks most often played in the same session."""
    return together.songs_played_together(_sources(spark, data_dir).listen_events)


def recommend_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every listener, ten unheard tracks that are played together with those they know."""
    return together.recommend_tracks(_sources(spark, data_dir).listen_events)


def daily_listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_listeners_approx(_sources(spark, data_dir).listen_events)


def song_listeners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.song_listeners_approx(_sources(spark, data_dir).listen_events)


def top_tracks_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tracks(_sources(spark, data_dir).listen_events)


def ambiguous_song_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = _sources(spark, data_dir)
    return reports.ambiguous_song_matches(sources.listen_events, catalogue.song_records(sources.song_files))


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = _sources(spark, data_dir)
    return reports.unmatched_plays(sources.listen_events, catalogue.all_delivered_records(sources.song_files))


def recover_unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue songs that plays without an exact match probably mean."""
    sources = _sources(spark, data_dir)
    records = catalogue.all_delivered_records(sources.song_files)
    return reports.recovered_plays(reports.unmatched_plays(sources.listen_events, records), records)


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user was on the free and the paid level."""
    return reports.subscription_periods(_sources(spark, data_dir).listen_events)


# --------------------------------------------------------------- bronze


# --------------------------------------------------------------- silver


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time dimension reloaded by the last run."""
    return _loads(spark, data_dir).named("dim_time")


def load_dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir).named("dim_songs")


def load_dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir).named("dim_artists")


def load_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir).named("dim_user")


def load_dim_log_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir).named("dim_log_data")


def dim_songs_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir, "replay_safe").named("dim_songs")


def dim_artists_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir, "replay_safe").named("dim_artists")


def dim_user_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir, "replay_safe").named("dim_user")


def dim_log_data_replay_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _loads(spark, data_dir, "replay_safe").named("dim_log_data")


def quarantined_plays(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Staged plays of a run (default: the last) that the load flags, with the rules broken."""
    sources = _sources(spark, data_dir)
    runs = load_schedule(sources.load_runs, run_id)
    plays = window_plays(sources.listen_events, runs[-1].log_from, runs[-1].log_to) if runs else window_plays(sources.listen_events).where("false")
    return reports.quarantined_plays(plays)


def merge_preview_user(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Rows the next user merge would close and insert, without writing."""
    loads = _loads(spark, data_dir)
    runs = loads.schedule(run_id)
    state = loads.through("dim_user", runs[-2].run_id) if len(runs) > 1 else DIM_USER.empty(spark)
    batch = loads.batch("dim_user", runs[-1]) if runs else DIM_USER.empty(spark)
    return history.preview_merge(state, batch, DIM_USER, "reference")


def history_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the four versioned dimensions with no or several current rows."""
    loads = _loads(spark, data_dir)
    dims = (DIM_SONGS, DIM_ARTISTS, DIM_USER, DIM_LOG_DATA)
    states = loads.through_all([d.name for d in dims])
    result = None
    for dim in dims:
        part = history.broken_histories(states[dim.name], dim)
        result = part if result is None else result.unionByName(part)
    return result


def _as_of(loads: Warehouse, table: str, at: dt.datetime | None) -> DataFrame:
    runs, rows = loads.schedule(), loads.through(table)
    return history.as_of(rows, at or runs[-1].run_ts) if runs else rows


def dim_user_as_of(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """User versions current at ``at`` (default: the last run's load time)."""
    return _as_of(_loads(spark, data_dir), "dim_user", at)


def dim_songs_as_of(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Song versions current at ``at`` (default: the last run's load time)."""
    return _as_of(_loads(spark, data_dir), "dim_songs", at)


def run_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows staged, flagged, inserted and closed per run and silver table."""
    return load_report(_loads(spark, data_dir))


def load_dim_songs_at_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song dimension as it stood after every load run, with the run's id."""
    loads = _loads(spark, data_dir)
    result = DIM_SONGS.empty(spark).withColumn("run_id", F.lit(0).cast("long")).select("run_id", *DIM_SONGS.columns)
    for run in loads.schedule():
        state = loads.through("dim_songs", run.run_id)
        result = result.unionByName(state.withColumn("run_id", F.lit(run.run_id).cast("long")))
    return result


def _table_counts(table: str, rows: DataFrame, *names: str) -> DataFrame:
    """One row for ``table``: row_count, and per flag in ``names`` the rows where it is true (null without that column)."""
    counts = []
    for name, flag in (("current_rows", "is_current"), ("quarantined_rows", "is_quarantined")):
        if name in names:
            held = F.coalesce(F.sum(F.col(flag).cast("long")), F.lit(0)) if flag in rows.columns else F.lit(None).cast("long")
            counts.append(held.alias(name))
    counted = rows.agg(F.count(F.lit(1)).alias("row_count"), *counts)
    return counted.select(F.lit(table).alias("table_name"), F.lit(",".join(rows.columns)).alias("column_names"), "row_count", *names)


def resume_warehouse(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Bring the stored warehouse up to ``run_id`` by the runs it lacks, and describe its named tables.

    The warehouse lies in the working folder, so a later session with the same
    ``spark.checkpoint.dir`` goes on where an earlier one ended.
    """
    tables = _loads(spark, data_dir).resume(run_id)
    return reduce(DataFrame.unionByName, [_table_counts(t, rows, "current_rows", "quarantined_rows") for t, rows in tables.items()])


def backfill_run(spark: SparkSession, data_dir: str, skipped: int = 4, run_id: int | None = None) -> DataFrame:
    """Apply a load run that was skipped at first, with those after it, and count what changes per table."""
    sources, root = _sources(spark, data_dir), new_folder(spark, "warehouse")
    without = replace(sources, load_runs=sources.load_runs.where(F.col("run_id") != skipped))
    before = Warehouse(spark, without, root).resume_versions(run_id)
    after = Warehouse(spark, sources, root).resume_versions(run_id)
    count = lambda rows, name: rows.agg(F.count(F.lit(1)).alias(name))
    parts = []
    for table, old in before.items():
        new = after[table]
        row = count(old, "rows_before").crossJoin(count(new, "rows_after"))
        row = row.crossJoin(count(old.exceptAll(new), "rows_removed")).crossJoin(count(new.exceptAll(old), "rows_added"))
        parts.append(row.select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, parts)


def restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four dimensions after a stopped run and after its restart,
    under both merge rules.

    The restart is the first run with attempt above 1; the stop is the run
    before it. Without a restart there are no rows. Each variant resumes from its committed state after the stop.
    """
    sources = _sources(spark, data_dir)
    runs = load_schedule(sources.load_runs)
    result = spark.createDataFrame(
        [], "variant string, table_name string, rows_after_stop long, current_after_stop long, rows_after_restart long, current_after_restart long"
    )
    restart = next((i for i, r in enumerate(runs) if r.attempt > 1 and i), None)
    if restart is None:
        return result
    stopped, restarted = runs[restart - 1].run_id, runs[restart].run_id
    dims = (DIM_SONGS, DIM_ARTISTS, DIM_USER, DIM_LOG_DATA)
    for variant in ("reference", "replay_safe"):
        loads = warehouse_of(spark, sources, data_dir, variant)
        loads.through_all([d.name for d in dims], restarted)
        for dim in dims:
            counts = []
            for label, run_id in (("stop", stopped), ("restart", restarted)):
                state = loads.through(dim.name, run_id)
                counts.append(state.agg(
                    F.count(F.lit(1)).alias(f"rows_after_{label}"),
                    F.coalesce(F.sum(F.col("is_current").cast("long")), F.lit(0)).alias(f"current_after_{label}"),
                ).withColumn("_k", F.lit(1)))
            row = counts[0].join(counts[1], "_k").select(
                F.lit(variant).alias("variant"),
                F.lit(dim.name).alias("table_name"),
                "rows_after_stop", "current_after_stop", "rows_after_restart", "current_after_restart",
            )
            result = result.unionByName(row)
    return result


# ----------------------------------------------------------------- gold


def build_fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song-play fact after the last run (latest run's play times only), stored anew."""
    return _loads(spark, data_dir).named("fact_songplays")


def fact_songplays_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact built from current, unflagged song and play rows only."""
    return _loads(spark, data_dir).fact(current_only=True)


def fact_songplays_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact over every play loaded so far."""
    return _loads(spark, data_dir).fact(cumulative=True)


def listening_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who listens to which artists, by month, gender and level, over every play loaded so far."""
    dimensions = _loads(spark, data_dir, "replay_safe").through_all(["dim_artists", "dim_user"])
    return reports.listening_report(fact_songplays_cumulative(spark, data_dir), dimensions["dim_artists"], dimensions["dim_user"])


def build_songplays_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays matched on artist, title and duration with year, month and artist
    location, stored partitioned by year and month."""
    sources = _sources(spark, data_dir)
    records = catalogue.song_records(sources.song_files)
    plays = window_plays(sources.listen_events)
    wide = songplays_wide(records, plays, extract.time_table(plays))
    dataset = new_folder(spark, "songplays_wide")
    lake.write_partitioned(wide, dataset, ["year", "month"])
    schema = StructType([
        StructField("ts", LongType()), StructField("user_id", StringType()), StructField("level", StringType()),
        StructField("song_id", StringType()), StructField("artist_id", StringType()),
        StructField("session_id", LongType()), StructField("artist_location", StringType()),
        StructField("user_agent", StringType()),
        StructField("year", IntegerType()), StructField("month", IntegerType()),
    ])
    stored = spark.read.schema(schema).parquet(lake.current_version(spark, dataset))
    return stored.select("ts", "year", "month", "user_id", "level", "song_id", "artist_id",
                         "session_id", "artist_location", "user_agent")

