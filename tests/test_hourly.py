"""Hourly changes of the report, applied in turn, against whole reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from runledger.functions.time import instant
from runledger.operators import metrics as m
from runledger.plans import hourly
from runledger.plans.replay import applied_versions, table_as_of
from runledger.sources import tables
from tests.conftest import data_dir


def test_changes_lead_from_one_report_to_the_next(spark, scratch_dir):
    folder = data_dir("sf0.001")
    stored, bus, snaps = (f(spark, folder) for f in (tables.job_runs, tables.bus_events, tables.run_snapshots))
    start, end = instant("2024-03-11 00:00:00"), instant("2024-03-19 05:00:00")
    changes = hourly.incremental_job_metrics(stored, bus, snaps, scratch_dir, start, end)
    by_hour: dict = {}
    for r in changes.withColumn("changed_at", F.unix_seconds("changed_at")).collect():
        by_hour.setdefault(r["changed_at"], []).append(r.asDict())
    applied = applied_versions(stored, bus, snaps).persist()
    whole = lambda at: {r["job_name"]: r.asDict() for r in m.job_metrics(table_as_of(stored, applied, at), at).collect()}
    report, at = whole(start - timedelta(hours=1)), start
    checked = {start, start + timedelta(hours=1), start + timedelta(hours=40), start + timedelta(hours=41), start + timedelta(days=7), end}
    while at <= end:
        for row in by_hour.get(int(at.timestamp()), []):
            row.pop("changed_at")
            assert report.get(row["job_name"]) != row
            report[row["job_name"]] = row
            if not row["total_runs"]:
                assert set(row.values()) == {row["job_name"], 0, None}
                del report[row["job_name"]]
        if at in checked:
            assert report == whole(at)
        at += timedelta(hours=1)
    assert {r["job_name"]: r.asDict() for r in spark.read.parquet(f"{scratch_dir}/report").collect()} == report
