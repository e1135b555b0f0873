"""Recovered plays and the listening report against plain Python over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from playmart.operators import reports
from playmart.plans import queries as q
from playmart.plans.warehouse import read_sources
from playmart.sources import catalogue


def alike(text):
    if text is None:
        return None
    try:
        text = text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    return text.strip(" ").lower()


def expected(tracks, records):
    by_title = defaultdict(set)
    for r in records:
        if r.title is not None and r.duration is not None:
            by_title[alike(r.title)].add((alike(r.artist_name), Decimal(str(r.duration)), r.song_id))
    found = Counter()
    for t in tracks:
        if t.song is None or t.length is None:
            continue
        artist, length = alike(t.artist), Decimal(str(t.length))
        songs = {s for name, duration, s in by_title[alike(t.song)] if (artist is None or name is None or artist == name) and abs(duration - length) <= Decimal("0.01")}
        found.update((t.artist, t.song, t.length, s, t.plays) for s in songs)
    return found


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_recovered_plays_match_plain_python(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    records = catalogue.all_delivered_records(read_sources(spark, data_dir).song_files).collect()
    want = expected(q.unmatched_plays(spark, data_dir).collect(), records)
    assert Counter(map(tuple, q.recover_unmatched_plays(spark, data_dir).collect())) == want and want


def test_lengths_exactly_a_hundredth_apart_fit(spark):
    # made-up tracks: mis-encoded, spaced, in other case, and at the limits of length
    records = spark.createDataFrame(
        [("S1", "Café", "Ann", 200.01), ("S2", "Song", None, 100.0), (None, "Song", "Bo", 100.005), ("S3", " SONG ", "Cy", 99.99)],
        "song_id string, title string, artist_name string, duration double",
    )
    tracks = spark.createDataFrame(
        [("ann ", "CAFÃ©", 200.02, 3), ("Ann", "Café", 200.021, 1), (None, "song", 100.01, 2), ("Bo", "song", 99.98, 5), ("Bo", None, 100.0, 7)],
        "artist string, song string, length double, plays long",
    )
    got = Counter(map(tuple, reports.recovered_plays(tracks, records).collect()))
    assert got == expected(tracks.collect(), records.collect())
    assert {(r[1], r[2], r[3]) for r in got} == {("CAFÃ©", 200.02, "S1"), ("song", 100.01, "S2"), ("song", 100.01, None)}


def test_listening_report_counts_every_fact_once(spark):
    # made-up facts and dimensions with several current rows of one key
    facts = spark.createDataFrame(
        [(1704067200000, "1", "free", "A"), (1704067201000, "1", "free", "A"), (1704067202000, "2", "free", "A"), (1704067203000, "", "paid", None), (1706745600000, "9", "free", "B")],
        "ts long, user_id string, level string, artist_id string",
    )
    artists = spark.createDataFrame([("A", "Zed", True), ("A", "Ann", True), ("A", "Aaa", False), (None, "None", True)], "artist_id string, artist_name string, is_current boolean")
    users = spark.createDataFrame([("1", "F", True), ("1", None, True), ("2", "F", True), ("", "M", True)], "userId string, gender string, is_current boolean")
    got = Counter(map(tuple, reports.listening_report(facts, artists, users).collect()))
    assert got == Counter([
        (2024, 1, "A", "Ann", "F", "free", 3, 2), (2024, 1, None, None, "M", "paid", 1, 0), (2024, 2, "B", None, None, "free", 1, 1),
    ])


def test_listening_report_adds_up_to_the_facts(spark, sf001):
    assert q.listening_report(spark, sf001).agg({"plays": "sum"}).first()[0] == q.fact_songplays_cumulative(spark, sf001).count()
