"""Hand-written cases: parsing, time parts, event keys, quarantine and both merge rules."""

from __future__ import annotations

import datetime as dt

import pytest

from playmart.functions.keys import event_key
from playmart.functions.quality import suspect_play
from playmart.functions.timeparts import calendar_parts
from playmart.operators import extract, history
from playmart.operators.history import Dimension, merge_reference, merge_replay_safe
from playmart.operators.matching import fact_songplays
from playmart.schemas import DIM_LOG_DATA, EVENT
from playmart.sources.events import distinct_plays
from playmart.sources.catalogue import parse_song_files
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType


def test_catalogue_bodies_are_accepted_or_rejected(spark):
    # made-up catalogue bodies, including deliberately broken ones
    bodies = {
        "ok": '{"num_songs": 1, "song_id": "S1", "title": "T\\u00e9", "duration": 212, "year": 0}',
        "multiline": '{\n "song_id": "S2",\n "duration": 1.5\n}\n',
        "missing_fields": '{"song_id": "S3"}',
        "empty": "",
        "cut_short": '{"song_id": "S4", "ti',
        "not_object": "[1, 2]",
        "year_as_text": '{"song_id": "S5", "year": "1999"}',
        "duration_as_text": '{"song_id": "S6", "duration": "12.5"}',
        "number_as_title": '{"song_id": "S7", "title": 12}',
        "fractional_year": '{"song_id": "S8", "year": 1999.5}',
        "boolean_year": '{"song_id": "S9", "year": true}',
        "trailing_text": '{"song_id": "S10"} and more',
        "two_objects": '{"song_id": "S12"}{"song_id": "S13"}',
        "text_ending_like_an_object": '{"song_id": "S14"} junk }',
        "object_then_comma": '{"song_id": "S15"}, {"song_id": "S16"}',
        "extra_field": '{"song_id": "S11", "mood": "calm"}',
    }
    rows = spark.createDataFrame(list(bodies.items()), "path string, body string")
    got = {r.path: r for r in parse_song_files(rows).collect()}
    accepted = {p for p, r in got.items() if r.accepted}
    assert accepted == {"ok", "multiline", "missing_fields", "extra_field"}
    assert got["ok"].title == "Té" and got["ok"].duration == 212.0 and got["ok"].year == 0
    assert got["missing_fields"].title is None
    assert all(got[p].song_id is None for p in bodies if p not in accepted)


@pytest.mark.parametrize("ts,expected", [
    (1714564805123, ("2024-05-01 12:00:05", 2024, 5, 18, 4, 122, 12)),
    (1700370000042, ("2023-11-19 05:00:00", 2023, 11, 46, 1, 323, 5)),
    (1546214400000, ("2018-12-31 00:00:00", 2018, 12, 1, 2, 365, 0)),
    (1609459200999, ("2021-01-01 00:00:00", 2021, 1, 53, 6, 1, 0)),
    (None, (None,) * 7),
])
def test_calendar_parts_in_utc(spark, ts, expected):
    df = spark.createDataFrame([(ts,)], "ts bigint")
    parts = calendar_parts("ts")
    row = df.select(*[parts[k].alias(k) for k in ("start_time", "year", "month", "week", "weekday", "day", "hour")]).first()
    assert tuple(row) == expected


def test_calendar_parts_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.createDataFrame([(1546214400000,)], "ts bigint").select(calendar_parts("ts")["start_time"]).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row[0] == "2018-12-31 00:00:00"


def _event(**values):
    base = dict.fromkeys(EVENT.fieldNames())
    base.update(values)
    return tuple(base[k] for k in EVENT.fieldNames())


def test_event_key_text_and_nulls(spark):
    rows = [
        _event(userId="42", artist="A-B", registration=1631172289350.0, sessionId=7, firstName="Ann",
               lastName="Lee", auth="Logged In", ts=1700000000000),
        _event(userId="", artist="X", registration=1.0, sessionId=1, firstName="F", lastName="L",
               auth="Guest", ts=5),
        _event(userId="1", artist="X", registration=None, sessionId=1, firstName="F", lastName="L",
               auth="Logged In", ts=5),
    ]
    keys = [r[0] for r in spark.createDataFrame(rows, EVENT).select(event_key()).collect()]
    assert keys == ["42-A-B-1631172289350-7-Ann-Lee-Logged In-1700000000000", "-X-1-1-F-L-Guest-5", None]


def test_quarantine_rule(spark):
    rows = [
        _event(userId="1", artist="a", status=200),
        _event(userId="", artist="a", status=None),
        _event(userId=None, artist="a", status=200),
        _event(userId="1", artist=None, status=200),
        _event(userId="1", artist="a", status=307),
    ]
    flags = [r[0] for r in spark.createDataFrame(rows, EVENT).select(suspect_play()).collect()]
    assert flags == [False, False, True, True, True]


KV = Dimension("kv", StructType([
    StructField("k", StringType()), StructField("v", StringType()),
    StructField("is_quarantined", BooleanType()), StructField("inserted_date", TimestampType()),
    StructField("modified_date", TimestampType()), StructField("is_current", BooleanType()),
]), "k")
RUNS = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]


def _batch(spark, rows):
    return spark.createDataFrame([(k, v, k is None) for k, v in rows], "k string, v string, is_quarantined boolean")


def _apply(spark, merge, batches):
    state = KV.empty(spark)
    for run_ts, rows in zip(RUNS, batches):
        state = merge(state, _batch(spark, rows), KV, run_ts)
        state = spark.createDataFrame(state.collect(), KV.schema)
    return state.collect()


BATCH_A = [("same", "a"), ("chg", "a"), ("fill", None), (None, "a"), ("gone", "a")]
BATCH_B = [("same", "a"), ("chg", "b"), ("fill", "b"), (None, "a"), ("new", "a")]


def _cells(rows):
    out = {}
    for r in rows:
        out.setdefault(r.k, []).append((r.v, r.is_current))
    return {k: sorted(v, key=lambda x: (x[0] is None, x[0] or "", x[1])) for k, v in out.items()}


def test_reference_merge_three_runs(spark):
    after2 = _cells(_apply(spark, merge_reference, [BATCH_A, BATCH_B]))
    assert after2["chg"] == [("a", False)]
    assert after2["fill"] == [(None, True)]
    assert after2[None] == [("a", True), ("a", True)]
    assert after2["gone"] == [("a", True)] and after2["new"] == [("a", True)]
    rows3 = _apply(spark, merge_reference, [BATCH_A, BATCH_B, BATCH_B])
    after3 = _cells(rows3)
    assert after3["chg"] == [("a", False), ("b", True)]
    assert after3[None] == [("a", True)] * 3
    assert len(rows3) == 9 and sum(r.is_current for r in rows3) == 8
    closed = [r for r in rows3 if r.k == "chg" and not r.is_current][0]
    assert closed.inserted_date == RUNS[0] and closed.modified_date == RUNS[1]


def test_replay_safe_merge_three_runs(spark):
    rows2 = _apply(spark, merge_replay_safe, [BATCH_A, BATCH_B])
    rows3 = _apply(spark, merge_replay_safe, [BATCH_A, BATCH_B, BATCH_B])
    after = _cells(rows3)
    assert after["chg"] == [("a", False), ("b", True)]
    assert after["fill"] == [("b", True), (None, False)]
    assert after[None] == [("a", True)]
    assert len(rows3) == 8 and sum(r.is_current for r in rows3) == 6
    assert sorted(map(tuple, rows2), key=str) == sorted(map(tuple, rows3), key=str)


def test_repeated_keys_close_once(spark):
    both = [("u", "free"), ("u", "paid")]
    ref = [_cells(_apply(spark, merge_reference, [both] * n))["u"] for n in (1, 2, 3)]
    assert ref[0] == [("free", True), ("paid", True)]
    assert ref[1] == [("free", False), ("paid", False)]
    assert ref[2] == [("free", False), ("free", True), ("paid", False), ("paid", True)]
    safe = _cells(_apply(spark, merge_replay_safe, [both] * 3))["u"]
    assert safe == [("free", True), ("paid", True)]


def test_fact_matches_exactly_and_keeps_flagged_rows(spark):
    songs = spark.createDataFrame(
        [("S1", "Song", "A1", 0, 200.5, False, None, None, False),
         ("S2", "Song", "A2", 0, 200.5, True, None, None, True),
         ("S3", "Other", "A3", 0, 100.0, False, None, None, True)],
        "song_id string, title string, artist_id string, year bigint, duration double, "
        "is_quarantined boolean, inserted_date timestamp, modified_date timestamp, is_current boolean")
    play = dict.fromkeys(DIM_LOG_DATA.fieldNames())
    log_rows = []
    for song, length, ts in [("Song", 200.5, 1), ("song", 200.5, 2), ("Other", 100.00001, 3), ("Other", 100.0, 4)]:
        log_rows.append({**play, "song": song, "length": length, "ts": ts, "userId": "u", "level": "free",
                         "sessionId": 1, "userAgent": "ua", "status": 307})
    log = spark.createDataFrame([tuple(r[c] for c in DIM_LOG_DATA.fieldNames()) for r in log_rows], DIM_LOG_DATA)
    times = spark.createDataFrame([(1,), (2,), (3,)], "ts bigint")
    got = sorted((r.ts, r.song_id) for r in fact_songplays(songs, log, times).collect())
    assert got == [(1, "S1"), (1, "S2")]


def test_plans_push_filters_and_avoid_python_and_products(spark, sf001):
    from playmart.plans import queries as q
    for job in (q.top_artists, q.plays_by_level, q.unmatched_plays, q.song_records, q.event_keys):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    plan = q.top_artists(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def _exact_top(rows, n):
    from collections import Counter
    counts = Counter(rows)
    order = sorted(counts.items(), key=lambda kv: (-kv[1], (kv[0][0] is not None, kv[0][0] or ""),
                                                   (kv[0][1] is not None, kv[0][1] or "")))
    return [(a, s, c, i + 1) for i, ((a, s), c) in enumerate(order[:n])]


def _exchanges(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]


def test_pairs_of_tracks_are_counted_by_number(spark, sf001):
    from playmart.plans import queries as q
    for job in (q.songs_played_together, q.recommend_tracks):
        assert not [line for line in _exchanges(job(spark, sf001)) if "other_artist" in line]


def test_a_load_meets_the_current_rows_in_one_shuffle(spark):
    for dim in (history.DIM_USER, history.DIM_LOG_DATA):
        for change in history.CHANGE_RULES.values():
            rows = spark.range(3).selectExpr(*[f"cast(null as {f.dataType.simpleString()}) as {f.name}" for f in dim.schema])
            merged = change(rows, rows.select(*dim.business, "is_quarantined"), dim, dt.datetime(2024, 1, 1))
            plan = merged._jdf.queryExecution().sparkPlan().toString()
            assert "Join" not in plan and len(_exchanges(merged)) <= 1


def test_a_load_of_the_log_takes_one_shuffle_and_counts_repeated_plays_once(spark):
    event = _event(userId="1", artist="a", registration=1.0, sessionId=1, firstName="f", lastName="l", auth="x", ts=5, status=200)
    unkeyed = _event(artist="a", ts=5, status=200)
    plays = spark.createDataFrame([event, event, unkeyed, unkeyed], EVENT)
    for change in history.CHANGE_RULES.values():
        merged = change(history.DIM_LOG_DATA.empty(spark), extract.log_batch(plays, repeats=True), history.DIM_LOG_DATA, RUNS[0])
        assert len(_exchanges(merged)) <= 1
        assert sorted(r.event_key or "" for r in merged.collect()) == ["", "1-a-1-1-f-l-x-5"]


def test_distinct_plays_are_gathered_in_parts_that_grow_in_number(spark, sf001):
    events = spark.read.parquet(f"{sf001}/listen_events.parquet")
    more = events.repartition(3)
    more = spark.createDataFrame(more.rdd, events.schema)
    for log in (events, more):
        lines = _exchanges(distinct_plays(log))
        assert len(lines) == 1 and f", {16 * log.rdd.getNumPartitions()})" in lines[0]


def test_repeated_events_are_found_in_one_shuffle(spark, sf001):
    from playmart.plans import queries as q
    assert len(_exchanges(q.duplicate_events(spark, sf001))) == 1
