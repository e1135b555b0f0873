"""A plain-Python statement of the load rules, for small inputs only.

It re-derives every silver table run by run with dictionaries and loops, to be
compared with the Spark jobs. It shares no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pyarrow.parquet as pq

EVENT_FIELDS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
    "method", "page", "registration", "sessionId", "song", "status", "ts", "userAgent", "userId",
]
RECORD_TYPES = {
    "num_songs": "int", "artist_id": "str", "artist_latitude": "num", "artist_longitude": "num",
    "artist_location": "str", "artist_name": "str", "song_id": "str", "title": "str",
    "duration": "num", "year": "int",
}
SONG = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST = ["artist_id", "artist_name", "artist_location", "artist_latitude", "artist_longitude"]
USER = ["userId", "firstName", "lastName", "gender", "level"]
LOG = ["event_key", *EVENT_FIELDS, "start_time"]
KEYS = {"dim_songs": ("song_id", SONG), "dim_artists": ("artist_id", ARTIST),
        "dim_user": ("userId", USER), "dim_log_data": ("event_key", LOG)}


def utc(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def read(data_dir: str, table: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    return [{k: utc(v) for k, v in row.items()} for row in rows]


def parse(body: str):
    """The record of a catalogue body, or None when it is rejected."""
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict):
        return None
    record = {}
    for name, kind in RECORD_TYPES.items():
        value = doc.get(name)
        if value is None:
            record[name] = None
            continue
        if isinstance(value, bool):
            return None
        if kind == "str" and not isinstance(value, str):
            return None
        if kind == "int" and not isinstance(value, int):
            return None
        if kind == "num" and not isinstance(value, (int, float)):
            return None
        record[name] = float(value) if kind == "num" else value
    return record


def records_as_of(files: list[dict], as_of) -> list[dict]:
    latest = {}
    for f in files:
        if as_of is not None and f["delivered_at"] > as_of:
            continue
        if f["path"] not in latest or f["delivered_at"] > latest[f["path"]]["delivered_at"]:
            latest[f["path"]] = f
    out = []
    for f in latest.values():
        rec = parse(f["body"])
        if rec is not None:
            out.append({"path": f["path"], "delivered_at": f["delivered_at"], **rec})
    return out


def start_time(ts):
    if ts is None:
        return None
    moment = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
    return moment.strftime("%Y-%m-%d %H:%M:%S")


def event_key(e: dict):
    parts = [e["userId"], e["artist"], e["registration"], e["sessionId"], e["firstName"],
             e["lastName"], e["auth"], e["ts"]]
    if any(p is None for p in parts):
        return None
    text = []
    for p in parts:
        if isinstance(p, float):
            p = int(p)
        text.append(str(p))
    return "-".join(text)


def distinct(rows: list[dict], columns: list[str]) -> list[dict]:
    seen = {}
    for r in rows:
        seen.setdefault(tuple(r[c] for c in columns), {c: r[c] for c in columns})
    return list(seen.values())


def plays_in(events: list[dict], run: dict) -> list[dict]:
    return [e for e in events if e["page"] == "NextSong" and run["log_from"] <= e["log_date"] <= run["log_to"]]


def batch(table: str, files, events, run) -> list[dict]:
    if table in ("dim_songs", "dim_artists"):
        recs = records_as_of(files, run["run_ts"])
        key, cols = KEYS[table]
        return [{**r, "is_quarantined": r[key] is None} for r in distinct(recs, cols)]
    plays = plays_in(events, run)
    if table == "dim_user":
        return [{**r, "is_quarantined": r["userId"] is None} for r in distinct(plays, USER)]
    if table == "dim_log_data":
        out = []
        for p in distinct(plays, EVENT_FIELDS):
            suspect = p["userId"] is None or p["artist"] is None or (p["status"] is not None and p["status"] != 200)
            out.append({**p, "event_key": event_key(p), "start_time": start_time(p["ts"]), "is_quarantined": suspect})
        return out
    if table == "dim_time":
        out = []
        for ts in {p["ts"] for p in plays}:
            if ts is None:
                parts = dict.fromkeys(["week", "weekday", "day", "hour"])
            else:
                moment = dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts)
                parts = {"week": moment.isocalendar()[1], "weekday": moment.isoweekday() % 7 + 1,
                         "day": moment.timetuple().tm_yday, "hour": moment.hour}
            out.append({"ts": ts, "start_time": start_time(ts), **parts,
                        "inserted_date": run["run_ts"], "is_quarantined": ts is None})
        return out
    raise ValueError(table)


def merge_reference(state, rows, key, cols, run_ts):
    compared = [c for c in cols if c != key] + ["is_quarantined"]
    by_key = defaultdict(list)
    for b in rows:
        if b[key] is not None:
            by_key[b[key]].append(b)
    current_keys = {r[key] for r in state if r["is_current"] and r[key] is not None}
    out = []
    for r in state:
        if r["is_current"] and r[key] is not None:
            if any(any(r[c] is not None and b[c] is not None and r[c] != b[c] for c in compared)
                   for b in by_key.get(r[key], [])):
                r = {**r, "is_current": False, "modified_date": run_ts}
        out.append(r)
    for b in rows:
        if b[key] is None or b[key] not in current_keys:
            out.append({**b, "inserted_date": run_ts, "modified_date": run_ts, "is_current": True})
    return out


def merge_replay_safe(state, rows, key, cols, run_ts):
    ident_cols = cols + ["is_quarantined"]

    def ident(r):
        return tuple(r[c] for c in ident_cols)

    batch_ids = {ident(b) for b in rows}
    batch_keys = {b[key] for b in rows}
    current_ids = {ident(r) for r in state if r["is_current"]}
    out = []
    for r in state:
        if r["is_current"] and r[key] in batch_keys and ident(r) not in batch_ids:
            r = {**r, "is_current": False, "modified_date": run_ts}
        out.append(r)
    for b in rows:
        if ident(b) not in current_ids:
            out.append({**b, "inserted_date": run_ts, "modified_date": run_ts, "is_current": True})
    return out


class Model:
    def __init__(self, data_dir: str):
        self.files = read(data_dir, "song_files")
        self.events = read(data_dir, "listen_events")
        self.runs = sorted(read(data_dir, "load_runs"), key=lambda r: r["run_id"])

    def through(self, table: str, rule: str = "reference", run_id: int | None = None):
        runs = [r for r in self.runs if run_id is None or r["run_id"] <= run_id]
        state = []
        merge = merge_reference if rule == "reference" else merge_replay_safe
        for run in runs:
            rows = batch(table, self.files, self.events, run)
            if table == "dim_time":
                state = rows
            else:
                key, cols = KEYS[table]
                state = merge(state, rows, key, cols, run["run_ts"])
        return state

    def fact(self, current_only=False, cumulative=False):
        songs = self.through("dim_songs")
        log = self.through("dim_log_data")
        if cumulative:
            times = set()
            for run in self.runs:
                times |= {r["ts"] for r in self.through("dim_time", run_id=run["run_id"])}
        else:
            times = {r["ts"] for r in self.through("dim_time")}
        if current_only:
            songs = [s for s in songs if s["is_current"] and not s["is_quarantined"]]
            log = [x for x in log if x["is_current"] and not x["is_quarantined"]]
        by_match = defaultdict(list)
        for s in songs:
            if s["title"] is not None and s["duration"] is not None:
                by_match[(s["title"], s["duration"])].append(s)
        out = set()
        for x in log:
            if x["ts"] is None or x["ts"] not in times:
                continue
            for s in by_match.get((x["song"], x["length"]), []):
                out.add((x["ts"], x["userId"], x["level"], s["song_id"], s["artist_id"], x["sessionId"], x["userAgent"]))
        return out
