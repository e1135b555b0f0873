"""The stored warehouse: going on in a later session, merging by date, removing users and old versions."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playmart.operators.matching import fact_songplays
from playmart.plans import queries as q
from playmart.plans.warehouse import FACT, SILVER_TABLES, Warehouse, read_sources, warehouse_of

TABLES = [*SILVER_TABLES, FACT]


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def up_to(sources, run_id: int):
    """The inputs as they were when run ``run_id`` started: no later files, no later runs."""
    runs = sources.load_runs.where(F.col("run_id") <= run_id)
    now, last_day = runs.agg(F.max("run_ts"), F.max("log_to")).first()
    return replace(
        sources, load_runs=runs, song_files=sources.song_files.where(F.col("delivered_at") <= F.lit(now)),
        listen_events=sources.listen_events.where(F.col("log_date") <= F.lit(last_day)),
    )


@pytest.fixture
def applied(monkeypatch):
    """Tables and runs that were applied, in order."""
    done, apply = [], Warehouse.apply
    monkeypatch.setattr(Warehouse, "apply", lambda self, table, state, runs: (done.append((table, runs[-1].run_id)), apply(self, table, state, runs))[1])
    return done


def test_a_later_session_applies_missing_runs_only(spark, sf001, tmp_path, applied):
    sources, root = read_sources(spark, sf001), str(tmp_path / "kept")
    Warehouse(spark, up_to(sources, 4), root).resume()
    applied.clear()
    # Old log files are gone by now; what they brought stays.
    later = up_to(sources, 6)
    later = replace(later, listen_events=later.listen_events.where("log_date >= '2024-01-01'"))
    tables = Warehouse(spark, later, root).resume()
    assert set(applied) == {(t, r) for t in SILVER_TABLES for r in (5, 6) if (t, r) != ("dim_time", 5)}
    applied.clear()
    again = Warehouse(spark, later, root).resume()
    assert not applied
    fresh = Warehouse(spark, up_to(sources, 6), str(tmp_path / "fresh")).resume()
    for table in TABLES:
        assert rows(tables[table]) == rows(fresh[table]) == rows(again[table]), table
        assert rows(spark.table(f"{Warehouse(spark, later, root).database}.{table}")) == rows(fresh[table])


def test_fact_reads_the_dates_of_its_time_table_only(spark, sf001, tmp_path):
    sources = up_to(read_sources(spark, sf001), 3)
    # Made up for the test: each play a second time, as long before 1970 as it was after.
    early = sources.listen_events.withColumn("ts", -F.col("ts"))
    store = Warehouse(spark, replace(sources, listen_events=sources.listen_events.unionByName(early)), str(tmp_path / "kept"))
    tables = store.through_all(["dim_songs", "dim_log_data", "dim_time"])
    fact, log = store.fact(), tables["dim_log_data"]
    expected = rows(fact_songplays(tables["dim_songs"], log, tables["dim_time"]))
    assert rows(fact) == expected and min(expected)[0] < 0 < max(expected)[0]
    days = lambda df: {f.split("/part=")[1].split("/")[0] for f in df.inputFiles() if "/dim_log_data/" in f} - {"none"}
    loaded = {str(dt.date(1970, 1, 1) + dt.timedelta(days=abs(r.ts) // 86_400_000)) for r in tables["dim_time"].where("ts is not null").collect()}
    assert days(fact) == loaded & days(log) < days(log)


def test_replaced_inputs_are_loaded_again(spark, sf001, tmp_path):
    landing = str(tmp_path / "landing")
    sources = up_to(read_sources(spark, sf001), 2)
    for name in ("song_files", "listen_events", "load_runs"):
        getattr(sources, name).write.parquet(f"{landing}/{name}.parquet")
    before = warehouse_of(spark, read_sources(spark, landing), landing).through("dim_user")
    assert before.count() > 0
    changed = sources.listen_events.withColumn("lastName", F.lit("Anders"))
    changed.write.mode("overwrite").parquet(f"{landing}/listen_events.parquet")
    spark.catalog.refreshByPath(f"{landing}/listen_events.parquet")
    after = warehouse_of(spark, read_sources(spark, landing), landing).through("dim_user")
    assert {r.lastName for r in after.select("lastName").distinct().collect()} == {"Anders"}


@pytest.mark.parametrize("rule", ["reference", "replay_safe"])
def test_a_run_leaves_the_files_of_other_dates(spark, sf001, tmp_path, rule):
    house = Warehouse(spark, read_sources(spark, sf001), str(tmp_path), rule)
    before, after = house.version("dim_log_data", 3), house.version("dim_log_data", 4)
    batch = house.batch("dim_log_data", house.schedule(4)[-1])
    touched = {str(r.day) for r in batch.where("event_key is not null").select(F.to_date(F.timestamp_millis("ts")).alias("day")).distinct().collect()}
    kept = {p for p in before.pieces if p.part not in touched | {"none"}}
    assert kept and kept <= set(after.pieces)
    assert {p.part for p in set(after.pieces) - set(before.pieces)} <= touched | {"none"}
    # Closed rows are never written again, wherever they are.
    assert {p for p in before.pieces if p.closed} <= set(after.pieces)


def test_pieces_that_pile_up_are_joined(spark, sf001, tmp_path, monkeypatch):
    import playmart.plans.warehouse as module
    sources = read_sources(spark, sf001)
    plain = Warehouse(spark, sources, str(tmp_path / "plain"))
    expected, pieces = rows(plain.through("dim_user", 5)), plain.version("dim_user", 5).pieces
    monkeypatch.setattr(module, "PIECES_PER_PART", 1)
    joined = Warehouse(spark, sources, str(tmp_path / "joined"))
    assert rows(joined.through("dim_user", 5)) == expected
    assert len(joined.version("dim_user", 5).pieces) < len(pieces)


def holding(root: str, user: str) -> list[str]:
    """Stored files in which some text column holds ``user``."""
    found = []
    for path in glob.glob(f"{root}/**/*.parquet", recursive=True):
        table = pq.ParquetFile(path).read()
        if any(user in table.column(c).to_pylist() for c in ("userId", "user_id") if c in table.column_names):
            found.append(path)
    return found


def test_old_versions_are_removed_and_kept_ones_stay(spark, sf001, tmp_path):
    house = Warehouse(spark, up_to(read_sources(spark, sf001), 4), str(tmp_path))
    for run in (1, 2, 3, 4):
        house.resume_versions(run)
    before = {(t, r): rows(house.through(t, r)) for t in SILVER_TABLES for r in (3, 4)}
    readable, left = house.expire(2)
    assert not left and set(readable) == {(t, r) for t in TABLES for r in (3, 4)}
    assert all(rows(readable[k]) == v for k, v in before.items())
    used = {p.path for t in TABLES for n in house.store.names(t) for p in house.store.version(t, n).pieces}
    for table in TABLES:
        for path in glob.glob(f"{tmp_path}/{table}/r*/**/*.parquet", recursive=True):
            assert os.path.dirname(path) in used
    with pytest.raises(LookupError):
        house.through("dim_user", 1)


def test_a_skipped_run_is_applied_in_its_place(spark, sf001):
    report = {r.table_name: r for r in q.backfill_run(spark, sf001, 2, 3).collect()}
    assert set(report) == set(TABLES)
    for r in report.values():
        assert r.rows_after == r.rows_before - r.rows_removed + r.rows_added
    fresh = Warehouse(spark, read_sources(spark, sf001), q.new_folder(spark, "fresh")).through("dim_log_data", 3)
    assert report["dim_log_data"].rows_after == fresh.count() > report["dim_log_data"].rows_before


def test_user_versions_at_a_moment(spark, sf001):
    house = warehouse_of(spark, read_sources(spark, sf001), sf001)
    runs = house.schedule()
    moment = runs[3].run_ts + dt.timedelta(hours=1)
    then = house.through("dim_user", runs[3].run_id).where("is_current").drop("modified_date", "is_current")
    assert rows(q.dim_user_as_of(spark, sf001, moment).drop("modified_date", "is_current")) == rows(then)
    assert q.dim_songs_as_of(spark, sf001, runs[0].run_ts - dt.timedelta(days=1)).count() == 0
