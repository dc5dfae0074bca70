"""Decoding, filtering, validating and looking up state-change events."""

from __future__ import annotations

import datetime as dt
import json

from runledger.plans.ingest import ingest_events
from runledger.schema import RUN_TABLE_SCHEMA
from runledger.sources.events import read_events

T0 = dt.datetime(2024, 3, 1, 12)


def envelope(detail, source="aws.glue", detail_type="Glue Job State Change", **extra):
    body = {"version": "0", "source": source, "detail-type": detail_type, "time": "2024-03-01T11:59:58Z", **extra}
    if detail is not ...:
        body["detail"] = detail
    return json.dumps(body)


def snapshot(name, run, state, seq=2, sid=1):
    payload = {"JobName": name, "Id": run, "JobRunState": state, "StartedOn": "2024-03-01T10:00:00+00:00"}
    return (sid, T0, seq, json.dumps(payload))


def outcome(spark, bodies, snaps):
    bus = spark.createDataFrame(
        [(i, T0, b) for i, b in enumerate(bodies)], "delivery_id long, received_at timestamp, body string"
    )
    snapshots = spark.createDataFrame(snaps, "snapshot_id long, captured_at timestamp, seq long, payload string")
    stored = spark.createDataFrame([], RUN_TABLE_SCHEMA)
    result = ingest_events(bus, snapshots, stored, T0)
    reasons = {r["delivery_id"]: r["reason"] for r in result.rejects.collect()}
    table = {r["job_run_id"]: r for r in result.table.collect()}
    return reasons, table


def test_read_events_typing(spark):
    bodies = [
        envelope({"jobName": "j", "jobRunId": "r", "state": "RUNNING"}),
        envelope({"jobName": 5, "jobRunId": None}),
        envelope(None),
        '{"source": "aws.glue", "detail": {"jobName": "j"',
        "[1, 2]",
        envelope({"jobName": " j ", "jobRunId": "r"}, source="AWS.GLUE"),
    ]
    df = spark.createDataFrame([(i, T0, b) for i, b in enumerate(bodies)], "delivery_id long, received_at timestamp, body string")
    rows = {r["delivery_id"]: r for r in read_events(df).collect()}
    assert rows[0]["job_name"] == "j" and rows[0]["state"] == "RUNNING" and not rows[0]["malformed"]
    assert rows[0]["event_time"] == dt.datetime(2024, 3, 1, 11, 59, 58)
    assert rows[1]["job_name"] is None and rows[1]["job_run_id"] is None
    assert rows[2]["job_name"] is None and not rows[2]["malformed"]
    assert rows[3]["malformed"] and rows[3]["source"] is None
    assert rows[4]["malformed"]
    assert rows[5]["source"] == "AWS.GLUE" and rows[5]["job_name"] == " j "


def test_event_validation(spark):
    snaps = [snapshot("load_stock_levels", "jr_stock1", "SUCCEEDED", sid=1), snapshot("other", "jr_f", "FAILED", sid=2)]
    bodies = {
        0: envelope({"jobName": "load_stock_levels", "jobRunId": "jr_stock1", "state": "SUCCEEDED"}),
        1: envelope({"jobName": "other", "jobRunId": "jr_f", "state": "RUNNING"}),
        2: envelope({"jobName": "other", "jobRunId": "jr_f"}),
        3: envelope({"jobName": "load_stock_levels", "jobRunId": "jr_stock1"}, source="other.source"),
        4: envelope({"jobName": "load_stock_levels", "jobRunId": "jr_stock1"}, detail_type="glue job state change"),
        5: envelope(...),
        6: envelope(None),
        7: envelope({}),
        8: envelope({"jobName": "", "jobRunId": "jr_stock1"}),
        9: envelope({"jobName": "load_stock_levels", "jobRunId": ""}),
        10: envelope({"jobName": " ", "jobRunId": "jr_stock1"}),
        11: envelope({"jobName": "load_stock_levels", "jobRunId": "jr_f"}),
        12: '{"source": "aws.glue", "detail-type": "Glue Job State Change", "detail": {"jobName": "x"',
        13: envelope({"jobName": "load_stock_levels", "jobRunId": "jr_unknown"}),
    }
    reasons, table = outcome(spark, [bodies[i] for i in range(len(bodies))], snaps)
    assert reasons == {
        5: "missing_key",
        6: "missing_key",
        7: "missing_key",
        8: "missing_key",
        9: "missing_key",
        10: "unknown_run",
        11: "unknown_run",
        12: "malformed",
        13: "unknown_run",
    }
    # Stored state comes from the snapshot, not from the event.
    assert table["jr_f"]["job_state"] == "FAILED"
    assert table["jr_stock1"]["job_state"] == "SUCCEEDED"


def test_constraint_rejects(spark):
    bad = (1, T0, 1, json.dumps({"JobName": "j", "Id": "r", "JobRunState": "RUNNING", "StartedOn": "junk"}))
    reasons, table = outcome(spark, [envelope({"jobName": "j", "jobRunId": "r"})], [bad])
    assert reasons == {0: "constraint"} and table == {}


def test_lookup_uses_highest_seq(spark):
    snaps = [snapshot("j", "r", "RUNNING", seq=1, sid=5), snapshot("j", "r", "SUCCEEDED", seq=2, sid=3)]
    reasons, table = outcome(spark, [envelope({"jobName": "j", "jobRunId": "r", "state": "RUNNING"})] * 3, snaps)
    assert reasons == {}
    assert (table["r"]["job_state"], table["r"]["seq"]) == ("SUCCEEDED", 2)


def test_ingest_with_a_smaller_field_list(spark):
    from runledger.fields import RUN_FIELDS

    fields = tuple(f for f in RUN_FIELDS if f.key != "DPUSeconds")
    payload = {"JobName": "j", "Id": "r", "JobRunState": "SUCCEEDED", "DPUSeconds": 5.5}
    bus = spark.createDataFrame(
        [(1, T0, envelope({"jobName": "j", "jobRunId": "r"}))], "delivery_id long, received_at timestamp, body string"
    )
    snaps = spark.createDataFrame([(1, T0, 1, json.dumps(payload))], "snapshot_id long, captured_at timestamp, seq long, payload string")
    result = ingest_events(bus, snaps, spark.createDataFrame([], RUN_TABLE_SCHEMA), T0, fields=fields)
    row = result.table.collect()[0]
    assert (row["job_state"], row["dpu_seconds"]) == ("SUCCEEDED", None)
