"""The stored warehouse: silver and gold tables that load runs bring up to date.

Every table keeps one version per load run (see ``playmart.sources.versions``), named by
the runs applied so far. A load asks for the newest version whose runs are the beginning
of the schedule and applies the runs that follow. So a new session applies only what is
missing, a run added in the middle is applied in its place with those after it, and a
stopped run leaves the version before it.

A run reads and writes the parts of a dimension that its batch touches: dates for the
log, which grows with time, and the current rows of the others. All other rows are
carried over by name.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import threading
from concurrent.futures import ThreadPoolExecutor
from collections import Counter
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart.operators import extract
from playmart.operators.history import CHANGE_RULES, DIM_LOG_DATA, DIMENSIONS, date_part
from playmart.operators.matching import fact_songplays
from playmart.schemas import DIM_TIME, FACT_SONGPLAYS, LOGGED_EVENT
from playmart.session import work_root
from playmart.sources import catalog, catalogue, files
from playmart.sources.events import window_plays
from playmart.sources.versions import Piece, TableVersions, Version

SILVER_TABLES = ["dim_time", "dim_songs", "dim_artists", "dim_user", "dim_log_data"]
FACT = "fact_songplays"
USER_COLUMNS = {"dim_user": "userId", "dim_log_data": "userId", FACT: "user_id"}

# Pieces of one part that pile up beyond this number are written together.
PIECES_PER_PART = 20


@dataclass(frozen=True)
class LoadRun:
    run_id: int
    run_ts: dt.datetime
    log_from: dt.date
    log_to: dt.date
    attempt: int


@dataclass
class Sources:
    """The raw inputs of a load: catalogue files, event log and load schedule, and where they lie."""

    song_files: DataFrame
    listen_events: DataFrame
    load_runs: DataFrame
    paths: list[str] = field(default_factory=list)


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Open ``song_files``, ``listen_events`` and ``load_runs`` Parquet tables in a folder."""
    base = data_dir.rstrip("/")
    return Sources(
        song_files=spark.read.parquet(f"{base}/song_files.parquet"),
        listen_events=spark.read.schema(LOGGED_EVENT).parquet(f"{base}/listen_events.parquet"),
        load_runs=spark.read.parquet(f"{base}/load_runs.parquet"),
        paths=[f"{base}/{name}.parquet" for name in ("song_files", "listen_events")],
    )


def load_schedule(load_runs: DataFrame, through: int | None = None) -> list[LoadRun]:
    """The load runs in run order, up to ``through`` (all when None).

    The schedule is a small control table (one row per run), so it is read
    to the driver to sequence the runs.
    """
    runs = load_runs.select("run_id", "run_ts", "log_from", "log_to", "attempt")
    if through is not None:
        runs = runs.where(F.col("run_id") <= through)
    return [LoadRun(*row) for row in runs.orderBy("run_id").collect()]


def stable_folder(spark: SparkSession, label: str, *parts: str) -> str:
    """A folder under the working root named by its inputs: a later application finds the same state."""
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/playmart/warehouse/{label}-{digest}"


def table_schema(table: str) -> StructType:
    return {"dim_time": DIM_TIME, FACT: FACT_SONGPLAYS}.get(table) or DIMENSIONS[table].schema


def _count_if(condition: Column) -> Column:
    return F.coalesce(F.sum(condition.cast("long")), F.lit(0))


def _batch_facts(batch: DataFrame, among: Column | None = None) -> dict[str, Column]:
    """What is noted about a batch: its rows, its flagged rows and a checksum; ``among`` tells its rows from others."""
    mine = F.lit(True) if among is None else among
    return {
        "staged": _count_if(mine),
        "flagged": _count_if(mine & F.col("is_quarantined")),
        "checksum": F.coalesce(F.bit_xor(F.when(mine, F.xxhash64(*batch.columns))), F.lit(0)),
    }


class Warehouse:
    """Silver and gold tables under one folder, advanced run by run from the raw sources.

    ``rule`` picks the merge rule of the four versioned dimensions: ``'reference'`` or
    ``'replay_safe'``. With ``as_applied`` runs stay as they were applied, whatever has
    become of their input since. Without it, runs whose input has been replaced are
    applied again; input that is gone (old log files) or new counts as unchanged.
    """

    def __init__(self, spark: SparkSession, sources: Sources, root: str, rule: str = "reference", as_applied: bool = True):
        if rule not in CHANGE_RULES:
            raise ValueError(f"unknown merge rule {rule!r}")
        self.spark = spark
        self.sources = sources
        self.rule = rule
        self.as_applied = as_applied or not sources.paths
        self.store = TableVersions(spark, root)
        self.database = "playmart_" + hashlib.sha1(self.store.root.encode()).hexdigest()[:12]
        self._checked: set[str] = set()
        self._parsed: DataFrame | None = None
        self._inputs: str | None = None
        self._lock = threading.Lock()

    # ------------------------------------------------------------ batches

    def inputs(self) -> str:
        """A text that changes with the input files; empty when they are not known."""
        with self._lock:
            if self._inputs is None:
                self._inputs = files.version(self.spark, self.sources.paths) if self.sources.paths else ""
            return self._inputs

    def parsed_catalogue(self) -> DataFrame:
        """Every distinct delivered file, parsed; files parsed by an earlier load are not parsed again."""
        inputs = self.inputs()
        with self._lock:
            if self._parsed is None:
                self._parsed = self._parse_catalogue(inputs)
            return self._parsed

    def _parse_catalogue(self, inputs: str) -> DataFrame:
        table, kept = "parsed_catalogue", ()
        key = ["path", "delivered_at", "body_hash"]
        song_files = catalogue.distinct_deliveries(self.sources.song_files).withColumn("body_hash", F.xxhash64("body"))
        fresh = song_files
        schema = catalogue.parse_song_files(fresh).schema
        names = self.store.names(table)
        if names:
            last = self.store.version(table, names[-1])
            known = self.store.read(last.pieces, schema)
            if inputs and last.facts["inputs"] == inputs:
                return known
            kept, fresh = last.pieces, song_files.join(known.select(*key), key, "left_anti")
        folder = self.store.new_folder(table, "files")
        catalogue.parse_song_files(fresh).write.parquet(folder)
        version = Version(f"v{len(names):09d}", (*kept, Piece("all", False, folder)), {"inputs": inputs})
        parsed = self.store.read(self.store.commit(table, version).pieces, schema)
        # Files that were replaced or withdrawn since they were parsed no longer count.
        return parsed.join(song_files.select(*key), key, "left_semi") if kept else parsed

    def _new_batch(self, table: str, run: LoadRun, repeats: bool = False) -> DataFrame:
        """The rows ``table`` loads in ``run``, from the inputs as they are now; with ``repeats``, plays may repeat."""
        if table in ("dim_songs", "dim_artists"):
            # Per path, the newest file delivered no later than the run.
            seen = self.parsed_catalogue().where(F.col("delivered_at") <= F.lit(run.run_ts).cast("timestamp"))
            records = catalogue.latest_per_path(seen).where("accepted")
            return extract.songs_batch(records) if table == "dim_songs" else extract.artists_batch(records)
        plays = window_plays(self.sources.listen_events, run.log_from, run.log_to)
        if table == "dim_time":
            return extract.time_batch(plays, run.run_ts).select(*DIM_TIME.fieldNames())
        batch = extract.users_batch(plays) if table == "dim_user" else extract.log_batch(plays, repeats=repeats)
        return self._without_erased(batch, "userId")

    def batch(self, table: str, run: LoadRun) -> DataFrame:
        """The rows ``table`` loads in ``run``; nothing is written."""
        return self._new_batch(table, run)

    # ------------------------------------------------------------ advancing

    def schedule(self, run_id: int | None = None) -> list[LoadRun]:
        return load_schedule(self.sources.load_runs, run_id)

    @staticmethod
    def version_name(table: str, runs: list[LoadRun]) -> str:
        """The name of ``table`` after ``runs``; the time table holds the last of them only."""
        counted = runs[-1:] if table == "dim_time" else runs
        text = "\n".join(f"{r.run_id} {r.run_ts.isoformat()} {r.log_from} {r.log_to}" for r in counted)
        return f"r{runs[-1].run_id:09d}-{hashlib.sha1(text.encode()).hexdigest()[:12]}"

    def _still_fits(self, table: str, run: LoadRun, version: Version) -> bool:
        """The input that ``run`` loaded is as it was, or gone."""
        if self.as_applied or table in self._checked or version.facts["inputs"] == self.inputs():
            return True
        batch = self._new_batch(table, run)
        now = batch.agg(*[c.alias(k) for k, c in _batch_facts(batch).items()]).first().asDict()
        fits = now["staged"] == 0 or all(now[k] == version.facts[k] for k in now)
        if fits:
            self._checked.add(table)
        return fits

    def version(self, table: str, run_id: int | None = None) -> Version | None:
        """``table`` after every run up to ``run_id`` (default: the last), applying those it lacks; None without runs."""
        return self._advanced(table, self.schedule(run_id))

    def _advanced(self, table: str, runs: list[LoadRun]) -> Version | None:
        state, done = None, 0
        for n in range(len(runs), 0, -1):
            state = self.store.version(table, self.version_name(table, runs[:n]))
            if state and state.expired:
                raise LookupError(f"{table} after run {runs[n - 1].run_id} has been removed from storage")
            if state and self._still_fits(table, runs[n - 1], state):
                done = n
                break
            state = None
            if table == "dim_time":
                done = len(runs) - 1
                break
        for n in range(done, len(runs)):
            state = self.apply(table, state, runs[: n + 1])
        return state

    def through(self, table: str, run_id: int | None = None) -> DataFrame:
        """The rows of ``version(table, run_id)``."""
        version = self.version(table, run_id)
        return self.store.read(version.pieces if version else (), table_schema(table))

    def through_all(self, tables: list[str], run_id: int | None = None) -> dict[str, DataFrame]:
        """Advance several tables at once; their chains are independent Spark jobs."""
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            futures = {t: pool.submit(self.through, t, run_id) for t in tables}
            return {t: f.result() for t, f in futures.items()}

    def apply(self, table: str, state: Version | None, runs: list[LoadRun]) -> Version:
        """Apply the last of ``runs`` to the version before it and save the result."""
        run, pieces = runs[-1], state.pieces if state else ()
        facts = {"run_id": run.run_id, "inputs": self.inputs()}
        if table in DIMENSIONS and DIMENSIONS[table].by_date:
            # Too large to be stored twice: its rows go from the log to the merge and into place.
            pieces, changes = self._merge(table, pieces, self._new_batch(table, run, repeats=True), run)
            return self._commit(table, state, runs, pieces, facts | changes)
        batch, seen = self._new_batch(table, run), Observation()
        folder = self.store.new_folder(table, f"r{run.run_id:09d}" if table == "dim_time" else f"r{run.run_id:09d}-batch")
        batch.observe(seen, *[c.alias(k) for k, c in _batch_facts(batch).items()]).write.parquet(folder)
        if table == "dim_time":
            facts |= seen.get | {"inserted": seen.get["staged"], "closed": 0}
            return self._commit(table, state, runs, (Piece("all", False, folder),), facts)
        pieces, changes = self._merge(table, pieces, self.spark.read.schema(batch.schema).parquet(folder), run)
        version = self._commit(table, state, runs, pieces, facts | changes)
        files.remove_made(self.spark, folder)
        return version

    def _commit(self, table: str, state: Version | None, runs: list[LoadRun], pieces: tuple[Piece, ...], facts: dict) -> Version:
        before = state.facts["history"] if state else ""
        history = hashlib.sha1(f"{before} {facts['staged']} {facts['checksum']}".encode()).hexdigest()
        return self.store.commit(table, Version(self.version_name(table, runs), pieces, facts | {"history": history}))

    def _merge(self, table: str, pieces: tuple[Piece, ...], batch: DataFrame, run: LoadRun) -> tuple[tuple[Piece, ...], dict]:
        """The table's pieces after merging ``batch``, and what is noted about the batch and its merge."""
        dim = DIMENSIONS[table]
        touched = {r.part for r in batch.select(dim.part().alias("part")).distinct().collect()}
        if not dim.by_date:
            touched.add("all")
        if self.rule == "reference":
            # Rows without a key never match: new ones are put beside the old.
            touched.discard("none")
        current = [p for p in pieces if p.part in touched and not p.closed]
        piles = Counter((p.part, p.closed) for p in pieces if p not in current)
        piled = [p for p in pieces if p not in current and piles[p.part, p.closed] > PIECES_PER_PART]

        staged, seen, stamp = Observation(), Observation(), F.lit(run.run_ts).cast("timestamp")
        noted = [c.alias(k) for k, c in _batch_facts(batch, F.col("_new")).items()]
        changed = CHANGE_RULES[self.rule](
            self.store.read(current, dim.schema), batch, dim, run.run_ts, lambda rows: rows.observe(staged, *noted)
        )
        rows = changed.observe(
            seen, _count_if(F.col("inserted_date") == stamp).alias("inserted"),
            _count_if(~F.col("is_current") & (F.col("modified_date") == stamp)).alias("closed"),
        )
        if piled:
            rows = rows.unionByName(self.store.read(piled, dim.schema))
        rows = rows.withColumns({"part": dim.part(), "closed": ~F.col("is_current")})
        written = self.store.write(table, f"r{run.run_id:09d}", rows)
        gone = {*current, *piled}
        return (*[p for p in pieces if p not in gone], *written), staged.get | seen.get

    # ------------------------------------------------------------ gold

    def fact(self, run_id: int | None = None, current_only: bool = False, cumulative: bool = False) -> DataFrame:
        """The song-play fact after ``run_id``.

        ``current_only`` keeps only current, unflagged song and play rows;
        ``cumulative`` matches plays whose ts is in the time table of any run
        so far instead of only the last one.
        """
        runs = self.schedule(run_id)
        loaded = self.through_all(["dim_log_data", "dim_songs", "dim_time"], run_id)
        songs, log, times = loaded["dim_songs"], loaded["dim_log_data"], loaded["dim_time"]
        if cumulative:
            versions = [self._advanced("dim_time", runs[: n + 1]) for n in range(len(runs))]
            times = self.store.read([p for v in versions for p in v.pieces], DIM_TIME)
        elif runs:
            log = self._log_of_days(self._advanced("dim_log_data", runs), times)
        if current_only:
            keep = F.col("is_current") & ~F.col("is_quarantined")
            songs, log = songs.where(keep), log.where(keep)
        return fact_songplays(songs, log, times)

    def _log_of_days(self, log: Version, times: DataFrame) -> DataFrame:
        """The plays of ``log`` stored under the dates of ``times``, and those without a key: no others have such a ts."""
        days = {r.day for r in times.select(date_part(F.col("ts").cast("string")).alias("day")).distinct().collect()}
        return self.store.read([p for p in log.pieces if p.part in days or p.part == "none"], DIM_LOG_DATA.schema)

    def stored_fact(self, run_id: int | None = None) -> Version | None:
        """The song-play fact after ``run_id``, stored anew unless it is already."""
        runs = self.schedule(run_id)
        if not runs:
            return None
        name = self.version_name(FACT, runs)
        # All batches behind the tables it is built from say whether it still holds.
        built_from = [self._advanced(t, runs).facts["history"] for t in ("dim_log_data", "dim_songs", "dim_time")]
        stored = self.store.version(FACT, name)
        if stored and not stored.expired and stored.facts["built_from"] == built_from:
            return stored
        folder = self.store.new_folder(FACT, f"r{runs[-1].run_id:09d}")
        self.fact(run_id).write.parquet(folder)
        return self.store.commit(FACT, Version(name, (Piece("all", False, folder),), {"run_id": runs[-1].run_id, "built_from": built_from}))

    # ------------------------------------------------------------ named tables

    def named(self, table: str, run_id: int | None = None) -> DataFrame:
        """``table`` brought up to date and read by its name in the warehouse's database.

        The name is given anew by each session, as Spark's own catalog may not outlive it.
        """
        version = self.stored_fact(run_id) if table == FACT else self.version(table, run_id)
        return self.publish(table, version)

    def publish(self, table: str, version: Version | None, forget: bool = False) -> DataFrame:
        """Point the table's name at a version; with ``forget``, tables of other versions are dropped from the catalog."""
        catalog.ensure_database(self.spark, self.database, f"{self.store.root}/catalog")
        name, schema = f"{self.database}.{table}", table_schema(table)
        pieces = version.pieces if version else ()
        if table == "dim_time":
            catalog.create_table_if_absent(self.spark, name, schema, f"{self.store.root}/{table}/empty")
            if pieces:
                catalog.move_table(self.spark, name, pieces[0].path)
        else:
            catalog.view_over_pieces(self.spark, name, version.name if version else "r0", schema, pieces, forget)
        return self.spark.table(catalog.quote(name))

    def resume_versions(self, run_id: int | None = None) -> dict[str, DataFrame]:
        """Apply the runs up to ``run_id`` that the warehouse lacks; returns the rows of all silver and gold tables."""
        tables = self.through_all(SILVER_TABLES, run_id)
        stored = self.stored_fact(run_id)
        return {**tables, FACT: self.store.read(stored.pieces if stored else (), FACT_SONGPLAYS)}

    def resume(self, run_id: int | None = None) -> dict[str, DataFrame]:
        """As ``resume_versions``, with the tables named in the warehouse's database and read by those names."""
        self.resume_versions(run_id)
        return {t: self.named(t, run_id) for t in [*SILVER_TABLES, FACT]}

    # ------------------------------------------------------------ removal

    def _erased(self) -> DataFrame | None:
        """Hashes of the users to keep out of every load."""
        names = self.store.names("erased_users")
        return self.store.read(self.store.version("erased_users", names[-1]).pieces, ERASED) if names else None

    def _without_erased(self, rows: DataFrame, column: str) -> DataFrame:
        erased = self._erased()
        if erased is None:
            return rows
        return rows.join(erased, F.sha2(F.col(column).cast("binary"), 256) == erased["user_hash"], "left_anti")

    def erase_user(self, user_id: str) -> tuple[DataFrame, list[str]]:
        """Remove every row of a user from all stored versions of the user, log and fact tables, for good.

        The user's hash is kept first, so that later loads leave the user out. Returns
        table_name, rows_removed and rows_left of the newest versions, and the folders of
        earlier applications that still have to be deleted by their owner.
        """
        counts = []
        for table, column in USER_COLUMNS.items():
            names = self.store.names(table)
            rows = self.store.read(self.store.version(table, names[-1]).pieces if names else (), table_schema(table))
            theirs = _count_if(F.col(column).eqNullSafe(F.lit(user_id)))
            removed, total = rows.agg(theirs, F.count(F.lit(1))).first()
            counts.append((table, removed, total - removed))
        digest = hashlib.sha256(user_id.encode()).hexdigest()
        names = self.store.names("erased_users")
        known = self.store.version("erased_users", names[-1]).pieces if names else ()
        if not self.store.read(known, ERASED).where(F.col("user_hash") == digest).limit(1).count():
            folder = self.store.new_folder("erased_users", "user")
            self.spark.createDataFrame([(digest,)], ERASED).write.parquet(folder)
            self.store.commit("erased_users", Version(f"v{len(names):09d}", (*known, Piece("all", False, folder))))
        left = []
        for table, column in USER_COLUMNS.items():
            left += self.store.rewrite(table, table_schema(table), F.col(column) == user_id)
            names = self.store.names(table)
            self.publish(table, self.store.version(table, names[-1]) if names else None, forget=True)
        return self.spark.createDataFrame(counts, "table_name string, rows_removed long, rows_left long"), left

    def expire(self, keep: int, run_id: int | None = None) -> tuple[dict[tuple[str, int], DataFrame], list[str]]:
        """Keep every table readable after each of the last ``keep`` runs up to ``run_id``; remove all other versions.

        Returns the rows of each version still readable, by table and run, and the
        folders left to delete (see ``erase_user``).
        """
        runs = self.schedule(run_id)
        readable, left = {}, []
        for table in [*SILVER_TABLES, FACT]:
            kept = {runs[n - 1].run_id: self.version_name(table, runs[:n]) for n in range(max(1, len(runs) - keep + 1), len(runs) + 1)}
            left += self.store.expire(table, list(kept.values()))
            for number, name in kept.items():
                version = self.store.version(table, name)
                if version:
                    readable[table, number] = self.store.read(version.pieces, table_schema(table))
        return readable, left


ERASED = "user_hash string"


def warehouse_of(spark: SparkSession, sources: Sources, data_dir: str, rule: str = "reference") -> Warehouse:
    """The warehouse of the tables in ``data_dir``, kept between applications that share the working folder."""
    return Warehouse(spark, sources, stable_folder(spark, f"{rule}", data_dir), rule, as_applied=False)


def load_report(warehouse: Warehouse, run_id: int | None = None) -> DataFrame:
    """Per run and silver table: rows staged, flagged, inserted and closed.

    The numbers were noted when the run was applied, so no table is read.
    """
    runs = warehouse.schedule(run_id)
    warehouse.through_all(SILVER_TABLES, run_id)
    rows = []
    for table in SILVER_TABLES:
        for n in range(len(runs)):
            facts = warehouse._advanced(table, runs[: n + 1]).facts
            rows.append((runs[n].run_id, table, *[facts[k] for k in ("staged", "flagged", "inserted", "closed")]))
    return warehouse.spark.createDataFrame(
        rows, "run_id long, table_name string, staged_rows long, quarantined_rows long, inserted_rows long, closed_rows long"
    )
