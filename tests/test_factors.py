"""Failure factors against plain counts, and missed starts of made-up jobs."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from runledger.operators import factors, schedule
from runledger.operators.runs import current_coerced_runs
from runledger.sources import tables
from tests.conftest import data_dir

UTC = dt.timezone.utc


def test_rates_equal_direct_counts(spark):
    snapshots = tables.run_snapshots(spark, data_dir("odd"))
    runs = current_coerced_runs(snapshots, (*factors.RUN_FIELDS, *factors.SETTINGS)).where(F.size("violations") == 0)
    rows = runs.where(F.col("job_state").isin("SUCCEEDED", "FAILED", "STOPPED", "TIMEOUT", "ERROR")).withColumn("us", F.unix_micros("started_on")).collect()
    total, failed = Counter(), Counter()
    for r in rows:
        values = {f: r[f] for f in factors.FACTORS[:3]} | {"start_hour": None if r["us"] is None else r["us"] // 3_600_000_000 % 24}
        for n in range(1, 5):
            for chosen in combinations(factors.FACTORS, n):
                key = (",".join(chosen), *[values[f] if f in chosen else None for f in factors.FACTORS])
                total[key] += 1
                failed[key] += r["job_state"] == "FAILED"
    overall = sum(r["job_state"] == "FAILED" for r in rows) / len(rows)
    expected = {k: (n, failed[k], failed[k] / n, failed[k] / n / overall) for k, n in total.items() if n >= 20}
    found = {tuple(r)[:5]: tuple(r)[5:] for r in factors.failure_factors(snapshots, 20).collect()}
    assert len(expected) > 10 and found == expected


def test_removed_runs_are_missed(spark):
    first = dt.datetime(2024, 2, 5, tzinfo=UTC)  # a Monday
    at = lambda days, hours=0, minutes=20: first + dt.timedelta(days=days, hours=hours, minutes=minutes)
    hourly = [("hourly", at(d, h)) for d in range(28) for h in range(24)]
    daily = [("daily", at(d, 5, m)) for d in range(28) for m in (0, 30)]
    weekdays = [("weekdays", at(d, 6)) for d in range(28) if d % 7 < 5]
    removed = [("hourly", at(25, 3)), ("hourly", at(25, 4)), ("weekdays", at(24, 6))]
    late = [("daily", at(26, 5, m)) for m in (0, 30)]
    runs = spark.createDataFrame([r for r in [*hourly, *daily, *weekdays] if r not in removed + late] + [("once", None)], "job_name string, started_on timestamp")
    found = schedule.missed_starts(runs, at(28, 0, 0)).select("job_name", *[F.unix_seconds(c) for c in ("missed_hour", "previous_start", "next_start")])
    seconds = lambda *times: tuple(int(t.timestamp()) for t in times)
    assert sorted(map(tuple, found.collect())) == [
        ("daily", *seconds(at(26, 5, 0), at(25, 5, 30), at(27, 5, 0))),
        ("hourly", *seconds(at(25, 3, 0), at(25, 2), at(25, 5))),
        ("hourly", *seconds(at(25, 4, 0), at(25, 2), at(25, 5))),
        ("weekdays", *seconds(at(24, 6, 0), at(23, 6), at(25, 6))),
    ]
