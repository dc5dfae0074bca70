"""Forecasts of runs: jobs with weekly habits, and the error on days that were held out."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from runledger.operators import forecast
from runledger.sources import tables
from tests.conftest import data_dir

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 3, 3, tzinfo=UTC)


def test_weekly_habits_go_on(spark):
    weeks = {"even": [3] * 7, "mondays": [0, 1, 0, 0, 0, 0, 0], "office": [0, 20, 20, 20, 20, 20, 1], "nearly": [1, 2, 2, 2, 2, 2, 2]}
    rows = [
        (job, AS_OF - dt.timedelta(days=back, minutes=-n))
        for job, week in weeks.items()
        for back in range(1, 30)
        for n in range(week[-back % 7])
    ]
    rows += [("new", AS_OF - dt.timedelta(days=2)), ("new", AS_OF + dt.timedelta(days=1)), ("later", AS_OF), ("never", None)]
    found = defaultdict(dict)
    for r in forecast.forecast_job_load(spark.createDataFrame(rows, "job_name string, started_on timestamp"), AS_OF, 9).collect():
        found[r.job_name][(r.day - AS_OF.date()).days] = r.expected_runs
    assert set(found) == {*weeks, "new"} and all(sorted(f) == list(range(9)) for f in found.values())
    assert set(found["new"].values()) == {0.5}
    for job, week in weeks.items():
        for ahead, expected in found[job].items():
            assert expected == pytest.approx(week[ahead % 7], abs=max(0.1, 0.1 * week[ahead % 7]))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_on_held_out_days(spark, scale):
    runs = tables.job_runs(spark, data_dir(scale))
    started = Counter((r.job_name, r.started_on.astimezone(UTC).date()) for r in runs.where("started_on IS NOT NULL").collect())
    before, first = Counter(), {}
    for (job, day), n in started.items():
        if day < AS_OF.date():
            before[job] += n
            first[job] = min(day, first.get(job, day))
    plain = {job: n / (AS_OF.date() - first[job]).days for job, n in before.items()}
    found = forecast.forecast_job_load(runs, AS_OF).collect()
    assert len(found) == 7 * len(plain)
    error = sum((r.expected_runs - started[r.job_name, r.day]) ** 2 for r in found)
    by_mean = sum((plain[r.job_name] - started[r.job_name, r.day]) ** 2 for r in found)
    assert error <= 1.02 * by_mean
