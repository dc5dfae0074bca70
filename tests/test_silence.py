"""Alerts for silent runs against a plain loop over the deliveries."""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import functions as F

from runledger.operators import events as ev
from runledger.sources import tables
from runledger.sources.events import read_events
from runledger.streaming import silence
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def expected(spark, bus, hours):
    known = {(r["job_name"], r["job_run_id"]) for r in ev.enrich_events(bus, tables.run_snapshots(spark, FOLDER)).where("matched").collect()}
    announced, ended = {}, {}
    for r in sorted(read_events(bus).collect(), key=lambda r: r["received_at"]):
        key, state = (r["job_name"], r["job_run_id"]), (r["state"] or "").upper()
        if key in known and r["source"] == "aws.glue" and r["detail_type"] == "Glue Job State Change":
            if state in ("STARTING", "RUNNING", "STOPPING", "WAITING"):
                announced.setdefault(key, r["received_at"])
            elif state in ("SUCCEEDED", "FAILED", "TIMEOUT", "STOPPED", "ERROR"):
                ended.setdefault(key, r["received_at"])
    now = bus.agg(F.max("received_at")).first()[0]
    due = {k: (at, at + timedelta(hours=hours)) for k, at in announced.items()}
    return sorted((k[1], k[0], at, alert) for k, (at, alert) in due.items() if alert <= now and not (k in ended and ended[k] <= alert))


def test_alerts_once_across_restarts(spark, scratch_dir):
    bus = tables.bus_events(spark, FOLDER)
    middle = bus.agg(F.percentile_approx(F.unix_micros("received_at"), 0.5)).first()[0]
    landing, root = os.path.join(scratch_dir, "events"), os.path.join(scratch_dir, "ledger")
    snapshots = tables.table_path(FOLDER, "run_snapshots")
    for part in (F.unix_micros("received_at") <= middle, F.unix_micros("received_at") > middle):
        bus.where(part).coalesce(1).write.mode("append").parquet(landing)
        found = silence.stream_silent_runs(spark, landing, snapshots, root, hours=2)
        alerts = sorted(map(tuple, found.collect()))
        assert alerts and alerts == expected(spark, spark.read.parquet(landing), 2)
    assert sorted(map(tuple, silence.stream_silent_runs(spark, landing, snapshots, root, hours=2).collect())) == alerts
