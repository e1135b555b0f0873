"""Structured Streaming jobs over the event log as daily files land.

The log arrives as daily JSON Lines files under ``<landing>/log_date=<day>/``.
Each job reads it with the declared event schema, all files that have landed
since its last run as one micro-batch, and keeps its progress in a checkpoint
folder: a stopped job restarts where it left off, neither losing nor
repeating a row. Jobs that keep each row once compare a micro-batch with the
rows already stored for the same event dates, so a row counts however late it
arrives, and memory does not grow with the history.

Every ``run_*`` function processes what has landed and returns once caught up
(``availableNow``); the same query runs continuously with another trigger.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from playmart.functions.timeparts import calendar_parts, start_time
from playmart.operators import extract
from playmart.operators.history import DIM_USER, merge_replay_safe
from playmart.schemas import EVENT_FIELDS, LOGGED_EVENT, TIME_COLUMNS
from playmart.sources import files
from playmart.sources.events import PLAY_PAGE
from playmart.sources.lake import materialize

# Rows of one session share their user's details.
SESSION = ["event_date", "userId", "sessionId"]


def event_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The event log as a stream of daily files; without a number, all that have landed form one batch."""
    reader = spark.readStream.schema(LOGGED_EVENT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(landing)


def play_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    return event_stream(spark, landing, files_per_trigger).where(F.col("page") == PLAY_PAGE)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _append_parquet(df: DataFrame, output: str, checkpoint: str) -> None:
    """Append the stream to a Parquet folder; the file sink's log makes it exactly once."""
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    _run(writer.trigger(availableNow=True).start(output))


def _committed_batches(spark: SparkSession, output: str) -> list[str]:
    """Names of the batch folders under ``output`` whose write has finished, in batch order."""
    names = [n for n in files.child_folders(spark, output) if n.startswith("batch=")]
    return [n for n in names if files.committed(spark, f"{output}/{n}")]


def _stored(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """All rows that ``_append_unseen`` has stored, with their event_date."""
    folders = [f"{output}/{n}" for n in _committed_batches(spark, output)]
    schema = StructType([*schema.fields, StructField("event_date", DateType())])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", output).parquet(*folders).select(*schema.names)


def _append_unseen(stream: DataFrame, output: str, checkpoint: str, keys: list[str] | None = None,
                   first: str | None = None, near: list[str] | None = None) -> DataFrame:
    """Append the stream's rows that are new in ``keys`` (default: all columns); return all stored rows.

    ``stream`` has an event time ``ts`` in milliseconds. Rows are stored by event
    date, and a micro-batch is compared with the stored rows of its own dates only.
    Of equal rows in one micro-batch the one with the least ``first`` stays. A batch
    that is already stored is skipped, so a replay changes nothing. ``near`` names key
    columns whose rows resemble each other: shuffled and stored together they take less room.
    """
    output, schema = output.rstrip("/"), stream.schema
    keys = keys or stream.columns

    def write(batch: DataFrame, batch_id: int) -> None:
        session, prefix = batch.sparkSession, f"batch=b{batch_id:012d}-"
        if any(n.startswith(prefix) for n in _committed_batches(session, output)):
            return
        # Rows without a time share one date of their own.
        day = F.coalesce(F.to_date(F.timestamp_millis("ts")), F.lit(dt.date(1970, 1, 1)))
        rows = batch.withColumn("event_date", day)
        if near:
            # Equal rows have equal values here too, so they meet in this one shuffle.
            rows = rows.repartition(*near)
        kept = [F.min(first).alias(first)] if first else []
        rows = rows.groupBy("event_date", *keys).agg(*kept) if kept else rows.distinct()
        rows = rows.select(*batch.columns, "event_date")
        if _committed_batches(session, output):
            dates = [r.event_date for r in batch.select(day.alias("event_date")).distinct().collect()]
            known = _stored(session, output, schema).where(F.col("event_date").isin(dates))
            same = [rows[k].eqNullSafe(known[k]) for k in ("event_date", *keys)]
            rows = rows.join(known, same, "left_anti")
        rows.write.mode("errorifexists").partitionBy("event_date").parquet(f"{output}/{prefix}{uuid.uuid4().hex[:8]}")

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    _run(writer.trigger(availableNow=True).start())
    return _stored(stream.sparkSession, output, schema)


def run_ingest_logs(spark: SparkSession, landing: str, output: str, checkpoint: str,
                    files_per_trigger: int | None = None) -> DataFrame:
    """Append every play, with start_time, to the log dataset; repeats stay."""
    plays = play_stream(spark, landing, files_per_trigger)
    _append_parquet(plays.select(*EVENT_FIELDS, start_time("ts").alias("start_time")), output, checkpoint)
    return spark.read.parquet(output)


def run_dedup_events(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataFrame:
    """Keep each event (equal in all 18 fields) once, at its first arrival."""
    events = event_stream(spark, landing).select("log_date", *EVENT_FIELDS)
    return _append_unseen(events, output, checkpoint, EVENT_FIELDS, "log_date", SESSION).drop("event_date")


def run_time_table(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataFrame:
    """Add a time row the first time a play ts is seen."""
    plays = play_stream(spark, landing)
    rows = plays.select("ts").withColumns(calendar_parts("ts")).select(*TIME_COLUMNS)
    return _append_unseen(rows, output, checkpoint).drop("event_date")


def run_fact_songplays(spark: SparkSession, landing: str, records: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Match streamed plays to a fixed catalogue and append each new fact row once.

    The catalogue is stored beside the stream's progress when the job first starts,
    and restarts read it back.
    """
    kept = f"{checkpoint.rstrip('/')}-catalogue"
    if not files.committed(spark, kept):
        songs = records.where(F.col("title").isNotNull() & F.col("duration").isNotNull())
        songs = songs.select(F.col("title").alias("song"), F.col("duration").alias("length"), "song_id", "artist_id")
        songs.distinct().write.mode("overwrite").parquet(kept)
    catalogue = spark.read.parquet(kept)
    matched = play_stream(spark, landing).join(catalogue, ["song", "length"], "inner").select(
        "ts",
        F.col("userId").alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        F.col("userAgent").alias("user_agent"),
    )
    return _append_unseen(matched, output, checkpoint).drop("event_date")


def run_hourly_plays(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataFrame:
    """Distinct plays per UTC hour of event time, however late they arrive.

    The stream stores each play once; the hours are counted from the stored plays.
    """
    plays = play_stream(spark, landing).select(*EVENT_FIELDS)
    hour = F.window(F.timestamp_millis("ts"), "1 hour").start
    stored = _append_unseen(plays, output, checkpoint, near=SESSION)
    return stored.groupBy(hour.alias("window_start")).agg(F.count(F.lit(1)).alias("plays"))


def run_dim_user_upsert(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataFrame:
    """Merge each day's users into the user dimension with the replay-safe rule.

    Each micro-batch holds what has landed since the last run. Its days are merged
    in order, all files of a day together, into the newest committed state. The
    state after the last day is named by the batch id; a batch whose state is
    already saved is skipped, so a replay changes nothing. Rows are stamped with
    the time the day was merged.
    """
    base = output.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        prefix = f"b{batch_id:012d}-"
        done = [n for n in files.child_folders(session, f"{base}/state") if n.startswith(prefix)]
        if any(files.committed(session, f"{base}/state/{n}") for n in done):
            return
        target = f"{base}/state/{prefix}{uuid.uuid4().hex[:8]}"
        previous = _latest_state(session, base)
        state = session.read.parquet(previous) if previous else DIM_USER.empty(session)
        # The users of all days are staged at once, so the files are parsed once and not for each day.
        users = extract.users_batch(batch, by=["log_date"])
        users = materialize(users, f"{base}/staged/{prefix}{uuid.uuid4().hex[:8]}", ["log_date"])
        days = [r.log_date for r in users.select("log_date").distinct().orderBy("log_date").collect()]
        for day in days:
            staged = users.where(F.col("log_date").eqNullSafe(F.lit(day))).drop("log_date")
            folder = target if day == days[-1] else f"{base}/steps/{prefix}{uuid.uuid4().hex[:8]}"
            state = materialize(merge_replay_safe(state, staged, DIM_USER, dt.datetime.now(dt.timezone.utc)), folder)

    plays = play_stream(spark, landing).select("log_date", *EVENT_FIELDS)
    query = (
        plays.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    latest = _latest_state(spark, base)
    return spark.read.parquet(latest) if latest else DIM_USER.empty(spark)


def _latest_state(spark: SparkSession, base: str) -> str | None:
    for name in reversed(files.child_folders(spark, f"{base}/state")):
        folder = f"{base}/state/{name}"
        if files.committed(spark, folder):
            return folder
    return None


def new_run_folders(root: str) -> dict[str, str]:
    """Output and checkpoint folders for one streaming job under ``root``."""
    tag = uuid.uuid4().hex[:10]
    return {"output": f"{root}/out-{tag}", "checkpoint": f"{root}/checkpoint-{tag}"}
