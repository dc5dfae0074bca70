"""Run versions over time, on made-up snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runledger.operators import versions
from runledger.operators.runs import coerce_snapshots
from runledger.schema import RUN_TABLE_SCHEMA
from runledger.sources.runs import write_version


def at(hour):
    return dt.datetime(2024, 3, 1, hour)


def snapshots(spark, rows):
    """rows: (snapshot id, hour of capture, seq, run id, state)."""
    full = [
        (n, at(hour), seq, f'{{"JobName": "j", "Id": "{run}", "JobRunState": "{state}"}}') for n, hour, seq, run, state in rows
    ]
    return spark.createDataFrame(full, "snapshot_id long, captured_at timestamp, seq long, payload string")


def test_history_has_only_versions_that_were_current(spark):
    rows = [
        (1, 1, 1, "a", "STARTING"),
        (2, 3, 3, "a", "FAILED"),
        (3, 4, 2, "a", "RUNNING"),  # captured after a higher one
        (4, 5, 3, "a", "FAILED"),  # a repeat
        (5, 6, 4, "a", "SUCCEEDED"),
        (6, 6, 5, "a", "STOPPED"),  # at the same moment as a lower one
        (7, 2, 1, "b", "RUNNING"),
        (8, 7, 9, "b", "x" * 51),  # refused by the run table
    ]
    history = versions.run_state_history(coerce_snapshots(snapshots(spark, rows)))
    got = sorted((r["job_run_id"], r["seq"], r["valid_from"], r["valid_to"], r["job_state"]) for r in history.collect())
    assert [r[:3] + r[4:] for r in got] == [
        ("a", 1, at(1), "STARTING"), ("a", 3, at(3), "FAILED"), ("a", 5, at(6), "STOPPED"), ("b", 1, at(2), "RUNNING"),
    ]
    assert [r[3] for r in got] == [at(3), at(6), None, None]


def test_reconcile_tells_what_differs(spark):
    known = snapshots(spark, [(n, 1, 2, run, "FAILED") for n, run in enumerate(["same", "old", "new", "other", "gone"])] + [(9, 5, 3, "same", "STOPPED")])
    row = lambda n, run, state, seq: (n, "j", run, state, None, None, None, None, None, None, None, at(0), seq)
    stored = spark.createDataFrame(
        [row(1, "same", "FAILED", 2), row(2, "old", "RUNNING", 1), row(3, "new", "FAILED", 3), row(4, "other", "failed", 2), row(5, "unknown", "FAILED", 1)],
        RUN_TABLE_SCHEMA,
    )
    got = {tuple(r)[:2] + (tuple(r[2]),) for r in versions.reconcile_run_table(stored, known, at(5)).collect()}
    assert got == {
        ("old", "outdated", ("job_state",)), ("new", "ahead", ()), ("other", "different", ("job_state",)), ("gone", "missing", ()),
    }


def test_files_of_a_version_follow_the_data(spark, scratch_dir):
    day = lambda n: F.timestamp_seconds(F.lit(1_709_251_200) + 86_400 * n)
    busy = F.when(F.col("id") < 30_000, day(F.lit(3))).otherwise(day(F.col("id") % 10))
    text = F.sha2(F.col("id").cast("string"), 256)
    columns = {f.name: F.lit(None).cast(f.dataType) for f in RUN_TABLE_SCHEMA.fields}
    runs = spark.range(0, 40_000, 1, 40).select(*[c.alias(n) for n, c in (columns | {"job_run_id": text, "started_on": busy}).items()])
    files = lambda path: len(spark.read.parquet(path).inputFiles())
    assert files(write_version(runs, scratch_dir, 1)) == 10
    small = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(small, "200k")
    try:
        path = write_version(runs, scratch_dir, 2)
    finally:
        spark.conf.unset(small)
    assert 14 < files(path) < 60  # the busy day alone has ten times that size
    assert spark.read.parquet(path).count() == 40_000


def test_history_decodes_each_snapshot_once(spark, tmp_path):
    decoded = spark.sparkContext.accumulator(0)

    def seen(payload):
        decoded.add(1)
        return payload

    # Payloads made up for the test; the second lacks a state, so it is refused.
    payloads = ['{"Id": "a", "JobName": "j", "JobRunState": "FAILED"}', '{"Id": "b", "JobName": "j"}']
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, at, 1, p) for i, p in enumerate(payloads)]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, captured_at timestamp, seq long, payload string")
    watched = snapshots.withColumn("payload", F.udf(seen, "string")("payload"))
    history = versions.write_run_history(watched, f"{tmp_path}/history", f"{tmp_path}/refused")
    assert [r.job_run_id for r in history.collect()] == ["a"]
    assert [r.job_run_id for r in spark.read.parquet(f"{tmp_path}/refused").collect()] == ["b"]
    assert decoded.value == 2
