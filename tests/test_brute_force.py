"""Spark results against plain-Python row-by-row versions on whole test tables."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest

from runledger.operators.runs import coerce_snapshots
from runledger.plans.ingest import ingest_events
from runledger.sources import tables
from tests import brute
from tests.conftest import data_dir

COLUMNS = [f[1] for f in brute.FIELDS]
BATCH = dt.datetime(2024, 4, 1, 12)


def rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def utc_naive(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_coercion_matches_python(spark, scale):
    folder = data_dir(scale)
    expected = {}
    for r in rows(folder, "run_snapshots"):
        doc = brute.parse_object(r["payload"])
        if doc is None:
            continue
        values, codes = brute.coerce(doc)
        expected.setdefault(r["snapshot_id"], set()).add((tuple(values[c] for c in COLUMNS), tuple(codes)))
    got = {}
    for r in coerce_snapshots(tables.run_snapshots(spark, folder)).collect():
        got.setdefault(r["snapshot_id"], set()).add((tuple(r[c] for c in COLUMNS), tuple(r["violations"])))
    assert got.keys() == expected.keys()
    diffs = [k for k in expected if expected[k] != got[k]]
    assert not diffs, (diffs[:3], [(expected[k], got[k]) for k in diffs[:2]])


def python_ingest(folder):
    current = {}
    for r in rows(folder, "run_snapshots"):
        doc = brute.parse_object(r["payload"])
        if doc is None or not isinstance(doc.get("Id"), str):
            continue
        key = (r["seq"], r["snapshot_id"])
        if doc["Id"] not in current or key > current[doc["Id"]][0]:
            current[doc["Id"]] = (key, doc)
    updates = {}
    for r in rows(folder, "bus_events"):
        env = brute.parse_object(r["body"])
        if env is None or env.get("source") != "aws.glue" or env.get("detail-type") != "Glue Job State Change":
            continue
        detail = env.get("detail")
        detail = detail if isinstance(detail, dict) else {}
        name, run = detail.get("jobName"), detail.get("jobRunId")
        if not isinstance(name, str) or not isinstance(run, str) or not name or not run:
            continue
        if run not in current or current[run][1].get("JobName") != name:
            continue
        (seq, _), doc = current[run]
        values, codes = brute.coerce(doc)
        if not codes:
            updates[run] = dict(values, seq=seq)
    stored = {r["job_run_id"]: r for r in rows(folder, "job_runs")}
    table = {run: dict(r) for run, r in stored.items()}
    next_id = max((r["id"] for r in stored.values()), default=0)
    for run in sorted(u for u in updates if u not in stored):
        next_id += 1
        table[run] = dict(updates[run], id=next_id, recorded_at=BATCH)
    for run, u in updates.items():
        if run in stored and u["seq"] >= stored[run]["seq"]:
            table[run] = dict(u, id=stored[run]["id"], recorded_at=BATCH)
    return table


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_ingest_matches_python(spark, scale):
    folder = data_dir(scale)
    want = python_ingest(folder)
    result = ingest_events(
        tables.bus_events(spark, folder), tables.run_snapshots(spark, folder), tables.job_runs(spark, folder), BATCH
    )
    got = {r["job_run_id"]: r.asDict() for r in result.table.collect()}
    assert got.keys() == want.keys()
    cols = ["id", "seq", "recorded_at", *COLUMNS]
    diffs = [k for k in want if any(utc_naive(want[k][c]) != got[k][c] for c in cols)]
    assert not diffs, [(want[k], got[k]) for k in diffs[:2]]


def python_reasons(folder):
    """Reason per delivery row (repeats kept) and the current snapshot per run."""
    current = {}
    for r in rows(folder, "run_snapshots"):
        doc = brute.parse_object(r["payload"])
        if doc is None or not isinstance(doc.get("Id"), str):
            continue
        key = (r["seq"], r["snapshot_id"])
        if doc["Id"] not in current or key > current[doc["Id"]][0]:
            current[doc["Id"]] = (key, doc)
    out = []
    for r in rows(folder, "bus_events"):
        env = brute.parse_object(r["body"])
        state = None
        if env is None:
            reason = "malformed"
        elif env.get("source") != "aws.glue" or env.get("detail-type") != "Glue Job State Change":
            reason = "dropped"
        else:
            detail = env.get("detail") if isinstance(env.get("detail"), dict) else {}
            name, run = detail.get("jobName"), detail.get("jobRunId")
            state = detail.get("state") if isinstance(detail.get("state"), str) else None
            if not isinstance(name, str) or not isinstance(run, str) or not name or not run:
                reason = "missing_key"
            elif run not in current or current[run][1].get("JobName") != name:
                reason = "unknown_run"
            elif brute.coerce(current[run][1])[1]:
                reason = "constraint"
            else:
                reason = "accepted"
        out.append((r, reason, state, env))
    return out, current


@pytest.mark.parametrize("scale", ["odd"])
def test_rejects_by_reason_match_python(spark, scale):
    from runledger.operators.events import ingest_rejects_by_reason

    folder = data_dir(scale)
    classified, _ = python_reasons(folder)
    want = {}
    for r, reason, _, _ in classified:
        day = utc_naive(r["received_at"]).date()
        want[(day, reason)] = want.get((day, reason), 0) + 1
    got = {
        (x["day"], x["reason"]): x["events"]
        for x in ingest_rejects_by_reason(tables.bus_events(spark, folder), tables.run_snapshots(spark, folder)).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["odd"])
def test_stale_states_match_python(spark, scale):
    from runledger.operators.events import stale_state_events

    folder = data_dir(scale)
    classified, current = python_reasons(folder)
    want = {}
    for r, reason, state, env in sorted(classified, key=lambda c: (c[0]["delivery_id"], utc_naive(c[0]["received_at"]))):
        if reason not in ("accepted", "constraint") or state is None:
            continue
        run = env["detail"]["jobRunId"]
        cur = current[run][1].get("JobRunState")
        cur = cur if cur is None or isinstance(cur, str) else brute.coerce_text(cur)[0]
        if state != cur:
            want.setdefault(r["delivery_id"], (run, state, cur))
    got = {
        x["delivery_id"]: (x["job_run_id"], x["event_state"], x["current_state"])
        for x in stale_state_events(tables.bus_events(spark, folder), tables.run_snapshots(spark, folder)).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["odd"])
def test_rebuild_matches_python(spark, scale):
    from runledger.plans.rebuild import rebuild_run_table

    folder = data_dir(scale)
    best = {}
    for r in rows(folder, "run_snapshots"):
        doc = brute.parse_object(r["payload"])
        if doc is None or not isinstance(doc.get("Id"), str):
            continue
        key = (r["seq"], utc_naive(r["captured_at"]), r["snapshot_id"])
        if doc["Id"] not in best or key > best[doc["Id"]][0]:
            best[doc["Id"]] = (key, doc)
    want = {}
    for run, (key, doc) in best.items():
        values, codes = brute.coerce(doc)
        if not codes:
            want[run] = (tuple(values[c] for c in COLUMNS), key[0], key[1])
    result = rebuild_run_table(tables.run_snapshots(spark, folder))
    got = {x["job_run_id"]: (tuple(x[c] for c in COLUMNS), x["seq"], x["recorded_at"]) for x in result.runs.collect()}
    assert got == want
    ids = [x["id"] for x in result.runs.collect()]
    assert len(ids) == len(set(ids))
