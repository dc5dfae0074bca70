"""Streaming jobs end where the batch jobs do, across batches and restarts."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from runledger.operators import events as ev
from runledger.plans import ingest
from runledger.schema import RUN_TABLE_SCHEMA
from runledger.sources import tables
from runledger.sources.snapshots import read_run_snapshots
from runledger.streaming import ingest as sti
from runledger.streaming import views as stv
from runledger.streaming.files import run_to_end, stream_parquet
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")


def split_deliveries(spark, target: str, parts: int) -> None:
    """Land the deliveries as several files, in received order."""
    bus = tables.bus_events(spark, FOLDER)
    bus.repartitionByRange(parts, "received_at").write.parquet(target)


def rows_without(df, *cols):
    return sorted(tuple(r) for r in df.drop(*cols).collect())


def test_stream_ingest_equals_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    split_deliveries(spark, landing, 4)
    snaps_path = tables.table_path(FOLDER, "run_snapshots")
    base_path = tables.table_path(FOLDER, "job_runs")
    root = os.path.join(scratch_dir, "ledger")
    stream = lambda path: stream_parquet(spark, path, spark.read.parquet(path).schema, max_files_per_trigger=1)

    # The first run stops early; the restart resumes from the checkpoint.
    query = sti.start_stream_ingest(
        stream(landing), stream(snaps_path), base_path, root, available_now=False, processing_time="1 second"
    )
    query.awaitTermination(8)
    query.stop()
    run_to_end(sti.start_stream_ingest(stream(landing), stream(snaps_path), base_path, root))

    streamed = sti.current_run_table(spark, base_path, root)
    batch = ingest.ingest_events(
        tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER), tables.job_runs(spark, FOLDER)
    ).table
    assert rows_without(streamed, "id", "recorded_at") == rows_without(batch, "id", "recorded_at")
    stored_max = tables.job_runs(spark, FOLDER).agg(F.max("id")).first()[0]
    new_ids = streamed.join(tables.job_runs(spark, FOLDER).select("job_run_id"), "job_run_id", "left_anti")
    ids = [r["id"] for r in new_ids.collect()]
    assert len(ids) == len(set(ids)) and all(i > stored_max for i in ids)

    alerts = sti.failure_alerts(spark, base_path, root)
    assert alerts.count() == alerts.select("job_run_id").distinct().count()
    assert alerts.count() > 0


def test_snapshot_view_equals_batch(spark, scratch_dir):
    view = stv.stream_snapshot_latest(spark, tables.table_path(FOLDER, "run_snapshots"), os.path.join(scratch_dir, "v"))
    batch = read_run_snapshots(tables.run_snapshots(spark, FOLDER))
    assert rows_without(view) == rows_without(batch)


def test_event_counts_equal_batch(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    split_deliveries(spark, landing, 3)
    counts = stv.stream_event_counts(spark, landing, tables.table_path(FOLDER, "run_snapshots"), os.path.join(scratch_dir, "c"))
    looked = ev.looked_up_events(tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER))
    batch = looked.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "reason").agg(
        F.count("*").alias("events")
    )
    assert rows_without(counts) == rows_without(batch)


def test_latest_state_matches_accepted_runs(spark, scratch_dir):
    view = stv.stream_latest_state(
        spark, tables.table_path(FOLDER, "bus_events"), tables.table_path(FOLDER, "run_snapshots"), os.path.join(scratch_dir, "s")
    )
    updates = ingest.accepted_updates(
        ev.looked_up_events(tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER))
    ).drop("snapshot_id").distinct()
    assert rows_without(view) == rows_without(updates.select(*view.columns))


def apply_all(spark, root, *batches):
    base_path = tables.table_path(FOLDER, "job_runs")
    for batch_id, deliveries, snapshots in batches:
        sti.apply_batch(deliveries, snapshots, batch_id, base_path, root)
    return sti.current_run_table(spark, base_path, root)


def batch_table(spark):
    return ingest.ingest_events(
        tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER), tables.job_runs(spark, FOLDER)
    ).table


def test_retried_batch_changes_nothing(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ledger")
    snaps = tables.run_snapshots(spark, FOLDER)
    base_path = tables.table_path(FOLDER, "job_runs")
    first, second = tables.bus_events(spark, FOLDER).randomSplit([0.5, 0.5], seed=7)
    before = rows_without(apply_all(spark, root, (0, first, snaps), (1, second, snaps.limit(0))), "recorded_at")
    alerts_before = sti.failure_alerts(spark, base_path, root).count()
    assert rows_without(apply_all(spark, root, (1, second, snaps.limit(0))), "recorded_at") == before
    assert sti.failure_alerts(spark, base_path, root).count() == alerts_before


def test_events_before_their_snapshots(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ledger")
    bus, snaps = tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER)
    base_path = tables.table_path(FOLDER, "job_runs")
    early = apply_all(spark, root, (0, bus, snaps.limit(0)))
    assert rows_without(early) == rows_without(tables.job_runs(spark, FOLDER))
    waiting = sti.waiting_runs(spark, base_path, root)
    assert {r["reason"] for r in waiting.collect()} == {"unknown_run"}
    late = apply_all(spark, root, (1, bus.limit(0), snaps))
    assert rows_without(late, "id", "recorded_at") == rows_without(batch_table(spark), "id", "recorded_at")


def test_compaction_keeps_the_table(spark, scratch_dir):
    root = os.path.join(scratch_dir, "ledger")
    base_path = tables.table_path(FOLDER, "job_runs")
    snaps = tables.run_snapshots(spark, FOLDER)
    parts = tables.bus_events(spark, FOLDER).randomSplit([0.5, 0.5], seed=11)
    before = rows_without(apply_all(spark, root, (0, parts[0], snaps)), "recorded_at")
    assert sti.compact(spark, base_path, root) is not None
    assert rows_without(sti.current_run_table(spark, base_path, root), "recorded_at") == before
    final = apply_all(spark, root, (1, parts[1], snaps.limit(0)))
    assert rows_without(final, "id", "recorded_at") == rows_without(batch_table(spark), "id", "recorded_at")
    ids = [r["id"] for r in final.collect()]
    assert len(ids) == len(set(ids))


def test_stream_compacts_after_enough_batches(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    split_deliveries(spark, landing, 3)
    root = os.path.join(scratch_dir, "ledger")
    base_path = tables.table_path(FOLDER, "job_runs")
    table = sti.stream_ingest(
        spark, landing, tables.table_path(FOLDER, "run_snapshots"), base_path, root, max_files_per_trigger=1, compact_after=2
    )
    assert sti.Ledger(spark, base_path, root).folded() >= 1
    batch = ingest.ingest_events(
        tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER), tables.job_runs(spark, FOLDER)
    ).table
    assert rows_without(table, "id", "recorded_at") == rows_without(batch, "id", "recorded_at")


def test_stream_equals_batch_when_later_versions_are_refused(spark, scratch_dir):
    """Made-up runs whose next version is invalid, renamed, or valid again."""
    event = lambda run, job="j": json.dumps({"source": "aws.glue", "detail-type": "Glue Job State Change", "detail": {"jobName": job, "jobRunId": run, "state": "X"}})
    payload = lambda run, state, job="j", **more: json.dumps({"Id": run, "JobName": job, "JobRunState": state, "StartedOn": "2024-03-01 00:00:00", **more})
    at = datetime(2024, 3, 2, 5)
    steps = [
        ([event(r) for r in ("new", "stored", "renamed", "back", "early", "other")], [("new", 1, "FAILED"), ("stored", 5, "FAILED"), ("renamed", 1, "FAILED"), ("back", 1, "RUNNING")]),
        (["{", event(""), event("new")], [("new", 2, None), ("stored", 6, None), ("renamed", 2, "FAILED", "k"), ("back", 2, None), ("early", 1, "FAILED")]),
        ([event("late")], [("back", 3, "FAILED"), ("late", 1, "RUNNING"), ("other", 1, "SUCCEEDED", "k")]),
    ]
    base_path, root = os.path.join(scratch_dir, "base"), os.path.join(scratch_dir, "ledger")
    row = dict.fromkeys(RUN_TABLE_SCHEMA.fieldNames()) | {"id": 7, "job_run_id": "stored", "job_name": "j", "job_state": "RUNNING", "seq": 3}
    spark.createDataFrame([row, row | {"id": 9, "job_run_id": "untouched"}], RUN_TABLE_SCHEMA).write.parquet(base_path)
    bus_schema, snapshot_schema = (tables.read_table(spark, FOLDER, t).schema for t in ("bus_events", "run_snapshots"))
    deliveries, snapshots = [], []
    for batch_id, (bodies, versions) in enumerate(steps):
        events = [(len(deliveries) + i, at + timedelta(hours=batch_id), body) for i, body in enumerate(bodies)]
        exported = [(100 * batch_id + i, at, v[1], payload(v[0], v[2], *v[3:])) for i, v in enumerate(versions)]
        deliveries, snapshots = deliveries + events, snapshots + exported
        sti.apply_batch(spark.createDataFrame(events, bus_schema), spark.createDataFrame(exported, snapshot_schema), batch_id, base_path, root, compact_after=2)
        bus, snaps = spark.createDataFrame(deliveries, bus_schema), spark.createDataFrame(snapshots, snapshot_schema)
        batch = ingest.ingest_events(bus, snaps, spark.read.parquet(base_path))
        streamed = sti.current_run_table(spark, base_path, root)
        by_run = lambda df: {r["job_run_id"]: r.asDict() for r in df.drop("id", "recorded_at").collect()}
        assert by_run(streamed) == by_run(batch.table)
        alerts = {r["job_run_id"] for r in sti.failure_alerts(spark, base_path, root).collect()}
        assert alerts == {r["job_run_id"] for r in batch.updates.where("job_state = 'FAILED'").collect()}
        ids = [r["id"] for r in streamed.collect()]
        assert len(ids) == len(set(ids))
        ledger = sti.Ledger(spark, base_path, root)
        assert by_run(stv.latest_state(ledger)) == by_run(batch.updates.drop("snapshot_id").distinct())
        looked = ev.looked_up_events(bus, snaps).groupBy(F.date_trunc("hour", "received_at"), "reason").count()
        assert rows_without(stv.event_counts(ledger)) == rows_without(looked)
    raised = ledger.rows("alerts", sti.ALERT_SCHEMA)
    assert raised.count() == raised.select("job_run_id").distinct().count()


def test_views_follow_snapshots_that_land_after_a_restart(spark, scratch_dir):
    landing, exports, root = (os.path.join(scratch_dir, n) for n in ("events", "exports", "ledger"))
    snaps = tables.run_snapshots(spark, FOLDER)
    split_deliveries(spark, landing, 3)
    snaps.where("seq = 1").write.parquet(exports)
    stv.stream_latest_state(spark, landing, exports, root, max_files_per_trigger=1)
    snaps.where("seq > 1").write.mode("append").parquet(exports)
    view = stv.stream_latest_state(spark, landing, exports, root)
    looked = ev.looked_up_events(tables.bus_events(spark, FOLDER), snaps)
    updates = ingest.accepted_updates(looked).drop("snapshot_id").distinct()
    assert rows_without(view) == rows_without(updates.select(*view.columns))


def test_a_batch_looks_stored_runs_up_once(spark, scratch_dir, monkeypatch):
    read, base = spark.sparkContext.accumulator(0), sti.Ledger.base

    def counted(ledger):
        def run(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch

        stored = base(ledger)
        return stored.mapInArrow(run, stored.schema)

    monkeypatch.setattr(sti.Ledger, "base", counted)
    base_path = tables.table_path(FOLDER, "job_runs")
    deliveries, snaps = tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER)
    sti.apply_batch(deliveries, snaps, 0, base_path, os.path.join(scratch_dir, "ledger"))
    assert read.value == tables.job_runs(spark, FOLDER).count()
