"""The version-guarded upsert, applied one batch at a time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from runledger.operators.merge import assign_run_ids, upsert_runs, upsert_with_outcome
from runledger.schema import RUN_TABLE_SCHEMA

UPDATE_DDL = (
    "job_name string, job_run_id string, job_state string, started_on timestamp, completed_on timestamp, "
    "execution_time_seconds decimal(12,2), error_message string, max_capacity decimal(8,2), "
    "allocated_capacity int, dpu_seconds decimal(14,4), seq long"
)


def updates(spark, *rows):
    full = [(name, run, state, None, None, None, err, None, None, None, seq) for name, run, seq, state, err in rows]
    return spark.createDataFrame(full, UPDATE_DDL)


def without_recorded_at(df):
    return sorted(tuple(r) for r in df.drop("recorded_at").collect())


def by_run(df):
    return {r["job_run_id"]: r for r in df.collect()}


def test_upsert_sequence(spark):
    table = spark.createDataFrame([], RUN_TABLE_SCHEMA)
    t = [dt.datetime(2024, 1, 1, h) for h in range(8)]

    table = upsert_runs(table, updates(spark, ("job", "r1", 1, "RUNNING", None)), t[1]).cache()
    r1 = by_run(table)["r1"]
    assert (r1["id"], r1["job_state"], r1["recorded_at"]) == (1, "RUNNING", t[1])

    table = upsert_runs(table, updates(spark, ("job", "r1", 2, "FAILED", "boom")), t[2]).cache()
    r1 = by_run(table)["r1"]
    assert (r1["id"], r1["job_state"], r1["error_message"], r1["recorded_at"]) == (1, "FAILED", "boom", t[2])

    table = upsert_runs(table, updates(spark, ("job", "r1", 2, "FAILED", "boom")), t[3]).cache()
    r1 = by_run(table)["r1"]
    assert (r1["job_state"], r1["error_message"], r1["recorded_at"]) == ("FAILED", "boom", t[3])

    table = upsert_runs(table, updates(spark, ("job", "r1", 3, "SUCCEEDED", None)), t[4]).cache()
    r1 = by_run(table)["r1"]
    assert (r1["job_state"], r1["error_message"]) == ("SUCCEEDED", None)

    table = upsert_runs(table, updates(spark, ("job", "r1", 1, "RUNNING", None)), t[5]).cache()
    r1 = by_run(table)["r1"]
    assert (r1["job_state"], r1["seq"], r1["recorded_at"]) == ("SUCCEEDED", 3, t[4])

    table = upsert_runs(
        table, updates(spark, ("job", "r2", 2, "STOPPED", None), ("job", "r2", 1, "RUNNING", None)), t[6]
    ).cache()
    runs = by_run(table)
    assert table.where(F.col("job_run_id") == "r2").count() == 1
    assert (runs["r2"]["job_state"], runs["r2"]["id"]) == ("STOPPED", 2)

    table = upsert_runs(table, updates(spark, ("other_job", "r1", 4, "SUCCEEDED", None)), t[7]).cache()
    runs = by_run(table)
    assert table.count() == 2
    assert (runs["r1"]["job_name"], runs["r1"]["id"]) == ("other_job", 1)


def test_replay_changes_only_recorded_at(spark):
    start = spark.createDataFrame([], RUN_TABLE_SCHEMA)
    batch = updates(spark, ("a", "x2", 1, "RUNNING", None), ("a", "x1", 2, "FAILED", "e"), ("b", "x3", 5, "SUCCEEDED", None))
    once = upsert_runs(start, batch, dt.datetime(2024, 1, 1)).cache()
    twice = upsert_runs(once, batch, dt.datetime(2024, 1, 2))
    assert without_recorded_at(once) == without_recorded_at(twice)
    # New runs are numbered in run id order.
    assert [(r["job_run_id"], r["id"]) for r in once.orderBy("id").collect()] == [("x1", 1), ("x2", 2), ("x3", 3)]


def test_outcomes_and_forced_shuffle_path(spark):
    stored = upsert_runs(
        spark.createDataFrame([], RUN_TABLE_SCHEMA),
        updates(spark, ("a", "k", 2, "RUNNING", None), ("a", "r", 2, "RUNNING", None), ("a", "u", 1, "RUNNING", None), ("a", "o", 3, "FAILED", None)),
        dt.datetime(2024, 1, 1),
    ).cache()
    batch = updates(
        spark, ("a", "k", 1, "RUNNING", None), ("a", "r", 2, "RUNNING", None), ("a", "o", 4, "SUCCEEDED", None), ("a", "n", 1, "RUNNING", None)
    )
    for limit in (None, 0):  # 0 bytes forces the shuffled join instead of the broadcast
        result = upsert_with_outcome(stored, batch, dt.datetime(2024, 1, 2), broadcast_bytes=limit)
        outcome = {r["job_run_id"]: r["outcome"] for r in result.collect()}
        assert outcome == {"k": "kept", "r": "replayed", "o": "replaced", "u": "untouched", "n": "inserted"}
        assert by_run(result)["n"]["id"] == 5


def test_assign_run_ids(spark):
    stored = upsert_runs(spark.createDataFrame([], RUN_TABLE_SCHEMA), updates(spark, ("a", "m", 1, "RUNNING", None)), None)
    stored = stored.withColumn("id", F.lit(7).cast("bigint"))
    fresh = spark.createDataFrame([("z",), ("b",), ("m",), ("b",)], "job_run_id string")
    ids = {r["job_run_id"]: (r["id"], r["is_new"]) for r in assign_run_ids(stored, fresh).collect()}
    assert ids == {"m": (7, False), "b": (8, True), "z": (9, True)}
