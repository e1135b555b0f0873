"""Estimated and derived reports checked against exact or plain-Python answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from playmart.plans import queries as q
from playmart.plans.warehouse import read_sources

import model


def _exact_listeners(events, keys):
    plays = events.where(F.col("page") == "NextSong")
    user = F.when(F.col("userId").isNotNull() & (F.col("userId") != ""), F.col("userId"))
    return {tuple(r[:-1]): r[-1] for r in plays.groupBy(*keys).agg(F.countDistinct(user)).collect()}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_daily_listeners_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = read_sources(spark, data_dir).listen_events.withColumn(
        "day", F.to_date(F.timestamp_millis("ts")))
    exact = _exact_listeners(events, ["day"])
    got = {(r.day,): r.listeners for r in q.daily_listeners_approx(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for day, count in exact.items():
        assert abs(got[day] - count) <= 0.05 * count


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_song_listeners_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = read_sources(spark, data_dir).listen_events
    exact = _exact_listeners(events, ["artist", "song"])
    rows = q.song_listeners_approx(spark, data_dir).collect()
    got = {(r.artist, r.song): r.listeners for r in rows}
    assert set(got) == set(exact)
    for key, count in exact.items():
        assert abs(got[key] - count) <= 0.05 * count
    plays = events.where("page = 'NextSong'").groupBy("artist", "song").count().collect()
    assert {(r.artist, r.song): r["count"] for r in plays} == {(r.artist, r.song): r.plays for r in rows}


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_catalogue_changes_match_model(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = model.read(data_dir, "song_files")
    first = min(f["delivered_at"] for f in files)
    by_path: dict = {}
    for f in files:
        by_path.setdefault(f["path"], {})[f["delivered_at"]] = f["body"]
    expected = {}
    for path, versions in by_path.items():
        times = sorted(versions)
        for i, at in enumerate(times):
            if at <= first:
                continue
            record = model.parse(versions[at])
            previous = model.parse(versions[times[i - 1]]) if i else None
            if i == 0:
                status, changed = "new", []
            elif record is None:
                status, changed = "rejected", []
            elif previous is None:
                status, changed = "was_rejected", []
            else:
                changed = sorted(k for k in model.RECORD_TYPES if record[k] != previous[k])
                status = "changed" if changed else "unchanged"
            expected[(path, at)] = (record["song_id"] if record else None, status, changed)
    got = {(r.path, model.utc(r.delivered_at)): (r.song_id, r.status, list(r.changed_fields))
           for r in q.catalogue_changes(spark, data_dir).collect()}
    assert got == expected
