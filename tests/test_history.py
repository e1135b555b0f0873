"""Silver loads and gold compared with a plain-Python statement of the rules."""

from __future__ import annotations

from collections import Counter

import pytest

from playmart.plans import queries as q
from playmart.plans.warehouse import read_sources, warehouse_of

import model

JOBS = {
    ("dim_time", "reference"): q.load_dim_time,
    ("dim_songs", "reference"): q.load_dim_songs,
    ("dim_artists", "reference"): q.load_dim_artists,
    ("dim_user", "reference"): q.load_dim_user,
    ("dim_log_data", "reference"): q.load_dim_log_data,
    ("dim_songs", "replay_safe"): q.dim_songs_replay_safe,
    ("dim_artists", "replay_safe"): q.dim_artists_replay_safe,
    ("dim_user", "replay_safe"): q.dim_user_replay_safe,
    ("dim_log_data", "replay_safe"): q.dim_log_data_replay_safe,
}

_models: dict[str, model.Model] = {}


def model_for(data_dir: str) -> model.Model:
    if data_dir not in _models:
        _models[data_dir] = model.Model(data_dir)
    return _models[data_dir]


def as_rows(rows, columns):
    return Counter(tuple(model.utc(r[c]) for c in columns) for r in rows)


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("table,rule", list(JOBS), ids=[f"{t}-{r}" for t, r in JOBS])
def test_silver_table_matches_model(spark, request, tables, table, rule):
    data_dir = request.getfixturevalue(tables)
    df = JOBS[(table, rule)](spark, data_dir)
    columns = df.columns
    mine = as_rows([r.asDict() for r in df.collect()], columns)
    expected = as_rows(model_for(data_dir).through(table, rule), columns)
    assert mine == expected, (
        f"only Spark: {list((mine - expected).items())[:3]}; only model: {list((expected - mine).items())[:3]}"
    )


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("variant", ["plain", "current_only", "cumulative"])
def test_fact_matches_model(spark, request, tables, variant):
    data_dir = request.getfixturevalue(tables)
    job = {"plain": q.build_fact_songplays, "current_only": q.fact_songplays_current,
           "cumulative": q.fact_songplays_cumulative}[variant]
    mine = {tuple(r) for r in job(spark, data_dir).collect()}
    rows = job(spark, data_dir).count()
    assert rows == len(mine), "fact rows are not distinct"
    expected = model_for(data_dir).fact(current_only=variant == "current_only", cumulative=variant == "cumulative")
    assert mine == expected


def test_restart_leaves_replay_safe_state_unchanged(spark, odd):
    report = {(r.variant, r.table_name): r for r in q.restart_after_stop(spark, odd).collect()}
    assert len(report) == 8
    for table in ("dim_songs", "dim_artists", "dim_user", "dim_log_data"):
        safe = report[("replay_safe", table)]
        assert safe.rows_after_stop == safe.rows_after_restart
        assert safe.current_after_stop == safe.current_after_restart
    ref = report[("reference", "dim_log_data")]
    assert ref.rows_after_restart > ref.rows_after_stop
    loads = warehouse_of(spark, read_sources(spark, odd), odd, "replay_safe")
    for table in ("dim_songs", "dim_user"):
        before = Counter(tuple(r) for r in loads.through(table, 6).collect())
        after = Counter(tuple(r) for r in loads.through(table, 7).collect())
        assert before == after


def test_load_report_counts(spark, sf001):
    m = model_for(sf001)
    report = {(r.run_id, r.table_name): r for r in q.run_load_report(spark, sf001).collect()}
    assert len(report) == 5 * len(m.runs)
    final = m.through("dim_user")
    for run in m.runs:
        row = report[(run["run_id"], "dim_user")]
        staged = model.batch("dim_user", m.files, m.events, run)
        assert row.staged_rows == len(staged)
        assert row.quarantined_rows == sum(b["is_quarantined"] for b in staged)
        assert row.inserted_rows == sum(r["inserted_date"] == run["run_ts"] for r in final)
        assert row.closed_rows == sum((not r["is_current"]) and r["modified_date"] == run["run_ts"] for r in final)


def test_history_integrity_and_as_of(spark, odd):
    m = model_for(odd)
    broken = {(r.table_name, r.key_value): (r.current_rows, r.total_rows)
              for r in q.history_integrity(spark, odd).collect()}
    for table, (key, _) in model.KEYS.items():
        counts: dict = {}
        for r in m.through(table):
            cur, tot = counts.get(r[key], (0, 0))
            counts[r[key]] = (cur + int(r["is_current"]), tot + 1)
        expected = {(table, k): v for k, v in counts.items() if v[0] != 1}
        assert {k: v for k, v in broken.items() if k[0] == table} == expected
    current = Counter(tuple(r) for r in q.load_dim_user(spark, odd).where("is_current").collect())
    assert Counter(tuple(r) for r in q.dim_user_as_of(spark, odd).collect()) == current


def test_merge_preview_is_what_the_merge_changes(spark, odd):
    m = model_for(odd)
    last, previous = m.runs[-1], m.runs[-2]
    before = m.through("dim_user", run_id=previous["run_id"])
    after = m.through("dim_user")
    cols = model.USER + ["is_quarantined"]
    closed = Counter(tuple(r[c] for c in cols) for r in after
                     if not r["is_current"] and r["modified_date"] == last["run_ts"])
    inserted = Counter(tuple(r[c] for c in cols) for r in after if r["inserted_date"] == last["run_ts"])
    preview = q.merge_preview_user(spark, odd).collect()
    assert Counter(tuple(r)[1:] for r in preview if r.action == "close") == closed
    assert Counter(tuple(r)[1:] for r in preview if r.action == "insert") == inserted
    assert len(before) + len(inserted) == len(after)
