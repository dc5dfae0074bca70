"""Events tried again until their run's snapshot arrives, on made-up input."""

from __future__ import annotations

import datetime as dt
import json

from runledger.plans import replay, report, retries
from runledger.sources import tables
from tests.conftest import data_dir


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute)


def test_events_before_their_snapshot(spark, scratch_dir):
    event = lambda n, when, run: (n, when, json.dumps(
        {"source": "aws.glue", "detail-type": "Glue Job State Change", "detail": {"jobName": "j", "jobRunId": run}}))
    bus = spark.createDataFrame(
        [event(1, at(0, 30), "late"), event(2, at(0, 30), "known"), event(3, at(0, 30), "never"), event(4, at(1), "edge"), event(5, at(0, 5), "bad"), event(1, at(5), "late")],
        "delivery_id long, received_at timestamp, body string",
    )
    snap = lambda n, when, run, state="FAILED": (n, when, 1, json.dumps({"JobName": "j", "Id": run, "JobRunState": state}))
    snaps = spark.createDataFrame(
        [snap(1, at(2, 10), "late"), snap(2, at(0, 59), "known"), snap(3, at(2), "edge"), snap(4, at(1, 1), "bad", "x" * 51)],
        "snapshot_id long, captured_at timestamp, seq long, payload string",
    )
    stored = tables.job_runs(spark, data_dir("sf0.001"))
    got = {tuple(r)[2:] for r in retries.apply_retried_events(bus, snaps, stored, scratch_dir).collect()}
    assert got == {
        ("late", at(1), at(3), "accepted"),
        ("never", at(1), None, "pending"),
        ("edge", at(2), at(3), "accepted"),
        ("bad", at(1), at(2), "constraint"),
    }
    table = spark.read.parquet(f"{scratch_dir}/job_runs/version=1")
    assert {r[0] for r in table.where("job_name = 'j'").select("job_run_id").collect()} == {"late", "edge"}


def test_backfills_of_other_dates_stay(spark, scratch_dir):
    folder = data_dir("sf0.001")
    inputs = tables.job_runs(spark, folder), tables.bus_events(spark, folder), tables.run_snapshots(spark, folder)
    first = replay.publish_backfill(*inputs, scratch_dir, "2024-03-11", "2024-03-12")
    rows = sorted(map(repr, first.collect()))
    second = replay.publish_backfill(*inputs, scratch_dir, "2024-03-14", "2024-03-14")
    assert {str(r[0]) for r in second.select("report_date").collect()} == {"2024-03-14"}
    assert report.published_dates(spark, scratch_dir) == ["2024-03-11", "2024-03-12", "2024-03-14"]
    kept = spark.read.parquet(f"{scratch_dir}/metrics").where("report_date < '2024-03-14'").select(first.columns)
    assert sorted(map(repr, kept.collect())) == rows
