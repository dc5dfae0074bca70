"""The timeline replay equals re-running the ingest from scratch each day."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from runledger.functions.time import ts_lit
from runledger.operators import metrics as m
from runledger.plans import ingest, rebuild, replay, report
from runledger.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def inputs(spark):
    folder = data_dir("odd")
    return tables.job_runs(spark, folder), tables.bus_events(spark, folder), tables.run_snapshots(spark, folder)


def known_at(inputs, at):
    runs, bus, snaps = inputs
    recent_bus = bus.where(F.col("received_at") < ts_lit(at))
    recent_snaps = snaps.where(F.col("captured_at") < ts_lit(at))
    return ingest.ingest_events(recent_bus, recent_snaps, runs, at).table


@pytest.mark.parametrize("day", ["2024-03-11", "2024-03-19", "2024-03-31"])
def test_report_as_recorded(spark, inputs, day):
    reports = replay.daily_report_as_recorded(*inputs, "2024-03-11", "2024-03-31")
    got = {tuple(r)[1:] for r in reports.where(F.col("report_date") == day).collect()}
    at = f"{day} 07:00:00"
    want = {tuple(r) for r in m.job_metrics(known_at(inputs, at), at).collect()}
    assert got == want


def test_backfill_keeps_tables_and_reports(spark, inputs, scratch_dir):
    runs = inputs[0]
    replay.publish_backfill(*inputs, f"{scratch_dir}/all", "2024-03-18", "2024-03-20")
    at = "2024-03-19 07:00:00"
    table = known_at(inputs, at)
    kept = replay.read_daily_table(runs, f"{scratch_dir}/all", "2024-03-19")
    assert kept.columns == runs.columns and len(kept.columns) == 13
    assert sorted(map(repr, kept.collect())) == sorted(map(repr, table.collect()))
    report.publish_report(table, f"{scratch_dir}/one", at)
    folders = [f"{scratch_dir}/{name}/report_date=2024-03-19" for name in ("all", "one")]
    csv = [Path(f, "metrics_csv", report.CSV_FILE).read_text() for f in folders]
    assert csv[0] == csv[1] and csv[0].count("\n") > 10
    for part in ("summary", "top_jobs"):
        found, expected = [sorted(map(tuple, spark.read.parquet(f"{f}/{part}").collect())) for f in folders]
        assert found == expected


@pytest.mark.parametrize("day", ["2024-03-10", "2024-03-24"])
def test_state_counts_by_day(spark, inputs, day):
    counts = replay.replay_run_table_daily(*inputs, "2024-03-10", "2024-03-31")
    got = {(r["job_state"], r["runs"]) for r in counts.where(F.col("day") == day).collect()}
    end = dt.date.fromisoformat(day) + dt.timedelta(days=1)
    table = known_at(inputs, f"{end.isoformat()} 00:00:00")
    want = {(r["job_state"], r["count"]) for r in table.groupBy("job_state").count().collect()}
    assert got == want


def test_rebuild_keeps_highest_seq_only(spark):
    # Made-up snapshots: run r1 has a broken newest version and must be left out.
    rows = [
        (1, dt.datetime(2024, 3, 1, 1), 1, '{"JobName": "j", "Id": "r1", "JobRunState": "RUNNING"}'),
        (2, dt.datetime(2024, 3, 1, 2), 2, '{"JobName": "j", "Id": "r1", "JobRunState": "FAILED", "StartedOn": "junk"}'),
        (3, dt.datetime(2024, 3, 1, 3), 1, '{"JobName": "j", "Id": "r2", "JobRunState": "RUNNING"}'),
        (4, dt.datetime(2024, 3, 1, 4), 1, '{"JobName": "j", "Id": "r2", "JobRunState": "RUNNING"}'),
        (5, dt.datetime(2024, 3, 1, 5), 3, '{"JobName": "j", "Id": 7, "JobRunState": "RUNNING"}'),
    ]
    snaps = spark.createDataFrame(rows, "snapshot_id long, captured_at timestamp, seq long, payload string")
    result = rebuild.rebuild_run_table(snaps)
    table = {r["job_run_id"]: r for r in result.runs.collect()}
    assert set(table) == {"r2"}
    assert table["r2"]["recorded_at"] == dt.datetime(2024, 3, 1, 4)
    assert [(r["job_run_id"], r["violations"]) for r in result.left_out.collect()] == [("r1", ["started_on_invalid"])]
