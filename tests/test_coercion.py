"""Coercion of loosely typed payload values and the table checks."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.functions import coerce as C
from runledger.operators.runs import coerce_snapshots

BASE = {"JobName": "job_a", "Id": "jr_1", "JobRunState": "SUCCEEDED"}


def coerce_one(spark, extra: dict | None = None, drop: tuple = (), raw: str | None = None):
    payload = dict(BASE)
    for key in drop:
        payload.pop(key)
    payload.update(extra or {})
    text = raw if raw is not None else json.dumps(payload)
    df = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1), 1, text)], "snapshot_id long, captured_at timestamp, seq long, payload string"
    )
    rows = coerce_snapshots(df).collect()
    return rows[0] if rows else None


@pytest.mark.parametrize(
    "value, expected",
    [
        (12, Decimal("12.00")),
        ("12", Decimal("12.00")),
        ("1e3", Decimal("1000.00")),
        (1.005, Decimal("1.01")),
        (2.675, Decimal("2.68")),
        (" 7.5 ", Decimal("7.50")),
        ("abc", None),
        ("", None),
        ([1], None),
        ("1_000", None),
        (None, None),
    ],
)
def test_execution_time(spark, value, expected):
    row = coerce_one(spark, {"ExecutionTime": value})
    assert row["execution_time_seconds"] == expected
    assert row["violations"] == []


@pytest.mark.parametrize("value", [1e10, "inf", "-Infinity", "1e10"])
def test_execution_time_out_of_range(spark, value):
    row = coerce_one(spark, {"ExecutionTime": value})
    assert row["execution_time_seconds"] is None
    assert row["violations"] == ["execution_time_out_of_range"]


@pytest.mark.parametrize(
    "value, expected, violations",
    [
        (3.7, 3, []),
        (-3.7, -3, []),
        (" 7 ", 7, []),
        ("3.7", None, []),
        (3000000000, None, ["allocated_capacity_out_of_range"]),
        ("3000000000", None, ["allocated_capacity_out_of_range"]),
    ],
)
def test_allocated_capacity(spark, value, expected, violations):
    row = coerce_one(spark, {"AllocatedCapacity": value})
    assert row["allocated_capacity"] == expected
    assert row["violations"] == violations


@pytest.mark.parametrize(
    "value, expected",
    [
        ("2024-01-05 10:00:00", dt.datetime(2024, 1, 5, 10, 0, 0)),
        ("2024-01-05T10:00:00+02:00", dt.datetime(2024, 1, 5, 8, 0, 0)),
        ("2024-01-05T10:00:00.250000-01:30", dt.datetime(2024, 1, 5, 11, 30, 0, 250000)),
        ("2024-01-05T10:00:00Z", dt.datetime(2024, 1, 5, 10, 0, 0)),
    ],
)
def test_started_on(spark, value, expected):
    row = coerce_one(spark, {"StartedOn": value})
    assert row["started_on"] == expected
    assert row["violations"] == []


@pytest.mark.parametrize("value", ["junk", "", "N/A", 1700000000, "2024-02-30 10:00:00", "2024"])
def test_started_on_invalid(spark, value):
    row = coerce_one(spark, {"StartedOn": value})
    assert row["started_on"] is None
    assert row["violations"] == ["started_on_invalid"]


def test_started_on_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = coerce_one(spark, {"StartedOn": "2024-01-05 10:00:00"})
        epoch = row["started_on"].timestamp()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert epoch == dt.datetime(2024, 1, 5, 10, tzinfo=dt.timezone.utc).timestamp()


@pytest.mark.parametrize("value", ["", " pad ", "line\nbreak"])
def test_error_message_unchanged(spark, value):
    assert coerce_one(spark, {"ErrorMessage": value})["error_message"] == value


def test_non_text_name_becomes_json_text(spark):
    row = coerce_one(spark, {"JobName": 42})
    assert row["job_name"] == "42"


@pytest.mark.parametrize("key, code", [("JobName", "job_name_null"), ("Id", "job_run_id_null"), ("JobRunState", "job_state_null")])
def test_required_keys(spark, key, code):
    assert coerce_one(spark, drop=(key,))["violations"] == [code]


def test_name_length_limit(spark):
    assert coerce_one(spark, {"JobName": "a" * 255})["violations"] == []
    assert coerce_one(spark, {"JobName": "a" * 256})["violations"] == ["job_name_too_long"]
    # Trailing blanks beyond the limit are cut, not refused.
    assert coerce_one(spark, {"JobName": "a" * 250 + " " * 10})["violations"] == []
    # Length counts characters, not bytes.
    assert coerce_one(spark, {"JobName": "ä" * 255})["violations"] == []


def test_unmapped_and_null_keys(spark):
    row = coerce_one(spark, {"Arguments": {"--x": "1"}, "DPUSeconds": None, "Timeout": 5})
    assert row["dpu_seconds"] is None
    assert "Arguments" not in row.asDict()


def test_not_an_object_is_skipped(spark):
    assert coerce_one(spark, raw='["a"]') is None
    assert coerce_one(spark, raw='{"JobName": "x"') is None


def test_violations_sorted(spark):
    row = coerce_one(spark, {"StartedOn": "junk", "ExecutionTime": "inf"}, drop=("JobRunState",))
    assert row["violations"] == ["execution_time_out_of_range", "job_state_null", "started_on_invalid"]


def test_python_coercion_field(spark):
    from runledger.fields import RUN_FIELDS, python_field

    fields = RUN_FIELDS + (
        python_field("Timeout", "timeout_minutes", T.LongType(), int),
        python_field("WorkerType", "worker", T.StringType(), str.lower),
    )
    rows = [
        (1, dt.datetime(2024, 1, 1), 1, json.dumps(dict(BASE, Timeout="45", WorkerType="G.1X"))),
        (2, dt.datetime(2024, 1, 1), 1, json.dumps(dict(BASE, Timeout="soon", WorkerType=7))),
        (3, dt.datetime(2024, 1, 1), 1, json.dumps(dict(BASE, Timeout=None))),
    ]
    df = spark.createDataFrame(rows, "snapshot_id long, captured_at timestamp, seq long, payload string")
    got = {r["snapshot_id"]: (r["timeout_minutes"], r["worker"]) for r in coerce_snapshots(df, fields).collect()}
    # int("soon") raises ValueError and str.lower(7) raises TypeError: both give NULL.
    assert got == {1: (45, "g.1x"), 2: (None, None), 3: (None, None)}


def test_times_with_any_offset_and_a_final_line_end(spark):
    texts = ["2024-03-01 10:00:00", "2024-03-01T10:00:00Z", "2024-03-01T12:00:00.5+0200\n", "2024-03-01 09:30:00-00:30", "2024-03-01T11:00:00+01", "2024-03-01", "2024-13-01 10:00"]
    at = F.unix_micros(C.parse_utc_timestamp(F.col("t"))) - 1709287200_000_000
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(at.alias("late")).collect()
    assert [r.late for r in found] == [0, 0, 500_000, 0, 0, None, None]
