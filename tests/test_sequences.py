"""Ordered per-job scans on made-up runs that cross hour slices."""

from __future__ import annotations

import datetime as dt

from runledger.operators import concurrency, sequences
from runledger.schema import RUN_TABLE_SCHEMA

T0 = dt.datetime(2024, 3, 1, 10, 0)


def table(spark, rows):
    """rows: (job, run id, state, minutes after T0 or None, minutes of duration or None)."""
    full = []
    for i, (job, run, state, start, minutes) in enumerate(rows):
        started = None if start is None else T0 + dt.timedelta(minutes=start)
        completed = None if started is None or minutes is None else started + dt.timedelta(minutes=minutes)
        full.append((i + 1, job, run, state, started, completed, None, None, None, None, None, T0, 1))
    return spark.createDataFrame(full, RUN_TABLE_SCHEMA)


def test_streaks_across_hours(spark):
    rows = [
        ("j", "a", "FAILED", 0, 1),
        ("j", "b", "FAILED", 50, 1),
        ("j", "c", "FAILED", 130, 1),  # streak of 3 crossing two hour slices
        ("j", "d", "RUNNING", 140, None),  # any other state ends it
        ("j", "e", "FAILED", 200, 1),
        ("j", "f", "FAILED", 200, 1),  # same start: ordered by run id
        ("j", "z", "FAILED", None, 1),  # no start: left out
        ("k", "x", "SUCCEEDED", 0, 1),
    ]
    got = {r["job_name"]: tuple(r)[1:] for r in sequences.failure_streaks(table(spark, rows)).collect()}
    assert got == {"j": (2, 3, T0)}


def test_recovery_and_flips_across_hours(spark):
    rows = [
        ("j", "a", "FAILED", 0, 1),
        ("j", "b", "RUNNING", 30, None),
        ("j", "c", "SUCCEEDED", 125, 1),
        ("j", "d", "FAILED", 300, 1),
        ("j", "e", "SUCCEEDED", 300, 1),  # same start, larger run id: later
        ("j", "f", "FAILED", 400, 1),  # never recovers
    ]
    runs = table(spark, rows)
    recover = {r["job_name"]: tuple(r)[1:] for r in sequences.time_to_recover(runs).collect()}
    assert recover == {"j": (3, 2, (125 * 60 + 0.0) / 2, 125 * 60.0)}
    flips = {r["job_name"]: tuple(r)[1:] for r in sequences.flapping_jobs(runs).collect()}
    # Decided runs in order: F, S, F, S, F -> four flips.
    assert flips == {"j": (5, 4)}


def test_peak_concurrency_half_open_across_hours(spark):
    rows = [
        ("j", "a", "SUCCEEDED", 0, 120),  # 10:00-12:00
        ("j", "b", "SUCCEEDED", 60, 30),  # 11:00-11:30, overlaps a
        ("j", "c", "SUCCEEDED", 90, 60),  # 11:30-12:30: starts as b ends
        ("j", "d", "SUCCEEDED", 100, 0),  # empty interval
        ("k", "x", "RUNNING", 0, None),  # runs until the horizon
    ]
    got = {
        r["job_name"]: tuple(r)[1:]
        for r in concurrency.peak_concurrency_per_job(table(spark, rows), "2024-03-02 00:00:00").collect()
    }
    assert got == {"j": (2, T0 + dt.timedelta(minutes=60)), "k": (1, T0)}
