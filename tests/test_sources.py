"""Raw file scans, lake datasets and catalog tables, on files the tests write."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from playmart.functions.quality import audit_stamp
from playmart.session import new_folder
from playmart.sources import catalog, catalogue, events, lake


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as handle:
        handle.write(text)


def test_scan_song_files_reads_whole_bodies_and_one_folder(spark, tmp_path):
    root = tmp_path / "song-data"
    # made-up catalogue files; one is spread over lines, one is cut short
    _write(f"{root}/A/A/A/TRAAA1.json", json.dumps({"song_id": "S1", "title": "One", "duration": 1.5}))
    _write(f"{root}/A/A/A/TRAAA2.json", '{\n "song_id": "S2",\n "year": 2001\n}\n')
    _write(f"{root}/A/B/C/TRABC3.json", '{"song_id": "S3", "ti')
    files = catalogue.scan_song_files(spark, str(root))
    assert sorted(r.path for r in files.collect()) == ["A/A/A/TRAAA1.json", "A/A/A/TRAAA2.json", "A/B/C/TRABC3.json"]
    records = {r.path: r for r in catalogue.song_records(files).collect()}
    assert set(records) == {"A/A/A/TRAAA1.json", "A/A/A/TRAAA2.json"}
    assert records["A/A/A/TRAAA2.json"].year == 2001
    rejects = catalogue.song_file_rejects(files).collect()
    assert [r.path for r in rejects] == ["A/B/C/TRABC3.json"]
    subset = catalogue.scan_song_files(spark, str(root), folder="A/A/A")
    assert subset.count() == 2


def test_scan_event_files_keeps_types_and_file_day(spark, tmp_path):
    root = tmp_path / "log-data"
    # made-up events: a play and a logged-out page view with an empty userId
    play = {"artist": "The Placeholders", "auth": "Logged In", "firstName": "Ida", "gender": "F", "itemInSession": 7,
            "lastName": "Muster", "length": 181.25, "level": "paid", "location": "Nowhere", "method": "PUT",
            "page": "NextSong", "registration": 1700000000000.0, "sessionId": 812, "song": "Sample Song",
            "status": 200, "ts": 1714564805123, "userAgent": "\"agent\"", "userId": "9001"}
    home = {**play, "page": "Home", "userId": "", "registration": None, "artist": None, "length": None}
    _write(f"{root}/2024-05-01-events.json", json.dumps(play) + "\n" + json.dumps(home) + "\n")
    df = events.scan_event_files(spark, str(root))
    rows = df.collect()
    assert [str(r.log_date) for r in rows] == ["2024-05-01", "2024-05-01"]
    plays = events.window_plays(df).collect()
    assert len(plays) == 1 and plays[0].registration == 1700000000000.0 and plays[0].userAgent == '"agent"'
    assert sorted(r.userId for r in rows) == ["", "9001"]


def test_tables_over_folders(spark, tmp_path):
    db = "playmart_test_tables"
    catalog.ensure_database(spark, db, str(tmp_path / "catalog"))
    time_rows = spark.createDataFrame([(1, "x", 2023, 12), (2, "y", 2024, 1)],
                                      "ts bigint, start_time string, year int, month int")
    folder = lake.write_partitioned(time_rows, str(tmp_path / "time"), ["year", "month"])
    catalog.external_table_flat(spark, f"{db}.time", folder, ["year", "month"])
    table = spark.table(f"`{db}`.`time`")
    assert table.columns == ["ts", "start_time"] and table.count() == 2

    dim = spark.createDataFrame([("a", 1)], "k string, v bigint")
    catalog.create_table_if_absent(spark, f"{db}.dim", dim.schema, str(tmp_path / "dim" / "empty"))
    assert spark.table(f"`{db}`.`dim`").count() == 0
    snapshot = lake.write_parquet(dim, str(tmp_path / "dim"))
    catalog.move_table(spark, f"{db}.dim", snapshot)
    catalog.create_table_if_absent(spark, f"{db}.dim", dim.schema, str(tmp_path / "dim" / "other"))
    assert spark.table(f"`{db}`.`dim`").count() == 1

    refill = spark.createDataFrame([("b", "7"), ("c", "8")], "x string, y string")
    catalog.reload_table(refill, f"{db}.dim", str(tmp_path / "dim-reload"))
    reloaded = spark.table(f"`{db}`.`dim`")
    assert reloaded.columns == ["k", "v"] and sorted(r.v for r in reloaded.collect()) == [7, 8]

    catalog.replace_table(dim.withColumn("w", audit_stamp(__import__("datetime").datetime(2024, 1, 1))),
                          f"{db}.gold", str(tmp_path / "gold1"))
    catalog.replace_table(dim, f"{db}.gold", str(tmp_path / "gold2"))
    assert spark.table(f"`{db}`.`gold`").columns == ["k", "v"]

    got = catalog.sql_over_views(spark, "SELECT count(*) AS n FROM a JOIN b USING (k)", a=dim, b=dim).first()
    assert got.n == 1


def test_partial_snapshot_of_a_stopped_run_is_ignored(spark, tmp_path, sf001):
    from playmart.plans.warehouse import Warehouse, load_schedule, read_sources
    loads = Warehouse(spark, read_sources(spark, sf001), str(tmp_path / "silver"))
    runs = load_schedule(loads.sources.load_runs)
    loads.through("dim_user", runs[1].run_id)
    # what a run stopped mid-write leaves: a snapshot folder without _SUCCESS
    stray = tmp_path / "silver" / "dim_user" / f"r{runs[2].run_id:09d}-stopped"
    stray.mkdir(parents=True)
    (stray / "part-00000.parquet").write_bytes(b"not a finished file")
    resumed = loads.through("dim_user", runs[2].run_id)
    fresh = Warehouse(spark, read_sources(spark, sf001), str(tmp_path / "fresh")).through("dim_user", runs[2].run_id)
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, fresh.collect()))


def test_files_that_land_between_runs_are_loaded(spark, tmp_path, sf001):
    from playmart.plans.warehouse import Warehouse, load_schedule, read_sources, warehouse_of
    whole = read_sources(spark, sf001)
    runs = load_schedule(whole.load_runs)[:2]
    early = F.col("log_date") <= F.lit(runs[0].log_to)
    landing = str(tmp_path / "landing")
    for name in ("load_runs", "song_files"):
        getattr(whole, name).write.parquet(f"{landing}/{name}.parquet")
    whole.listen_events.where(early).write.parquet(f"{landing}/listen_events.parquet")
    kept = warehouse_of(spark, read_sources(spark, landing), landing)
    kept.through("dim_user", runs[0].run_id)
    Warehouse(spark, read_sources(spark, landing), str(tmp_path / "silver")).through("dim_user", runs[0].run_id)
    whole.listen_events.where(~early).write.mode("append").parquet(f"{landing}/listen_events.parquet")
    later = Warehouse(spark, read_sources(spark, landing), str(tmp_path / "silver")).through("dim_user", runs[1].run_id)
    fresh = Warehouse(spark, whole, str(tmp_path / "fresh")).through("dim_user", runs[1].run_id)
    assert sorted(map(str, later.collect())) == sorted(map(str, fresh.collect()))
    # The kept warehouse goes on from the run it has instead of starting again.
    grown = warehouse_of(spark, read_sources(spark, landing), landing)
    assert grown.store.root == kept.store.root
    assert sorted(map(str, grown.through("dim_user", runs[1].run_id).collect())) == sorted(map(str, fresh.collect()))
    assert len(grown.store.names("dim_user")) == 2


def test_each_catalogue_body_is_parsed_once(spark):
    files = spark.createDataFrame([("A/A/A/a.json", '{"song_id": "S"}', dt.datetime(2024, 1, 1))], "path string, body string, delivered_at timestamp")
    plan = catalogue.parse_song_files(files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1


def test_many_small_folders_are_written_by_several_tasks(spark):
    rows = spark.range(40).select((F.col("id") % 20).alias("folder"), "id")
    written = lake.write_partitioned(rows, new_folder(spark, "folders"), ["folder"], many_folders=True)
    stored = spark.read.parquet(written).select("folder", "id", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).alias("task"))
    assert sorted(r.id for r in stored.collect()) == list(range(40))
    assert stored.select("task").distinct().count() > 1
    assert stored.select("folder", "task").distinct().count() == 20
