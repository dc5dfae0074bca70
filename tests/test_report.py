"""The per-job report, its summary, top five and CSV document on edge cases."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from runledger.operators import metrics as m
from runledger.plans import report as rp
from runledger.schema import RUN_TABLE_SCHEMA

AS_OF = "2024-01-30 07:00:00"

# (job_name, job_run_id, job_state, started_on, seconds, error_message)
EDGE_RUNS = [
    ("alpha", "a1", "FAILED", dt.datetime(2024, 1, 24, 10), "10.00", "OOM"),
    ("alpha", "a2", "FAILED", dt.datetime(2024, 1, 25, 10), "20.00", "disk full"),
    ("alpha", "a3", "SUCCEEDED", dt.datetime(2024, 1, 26, 10, 0, 0, 120000), "30.01", None),
    ("beta", "b1", "SUCCEEDED", dt.datetime(2024, 1, 23, 7), "1.00", None),
    ("beta", "b2", "FAILED", dt.datetime(2024, 1, 23, 6, 59, 59, 999999), "99.00", "too old"),
    ("beta", "b3", "FAILED", dt.datetime(2024, 1, 29, 12), "1.01", 'bad "col", row 3'),
    ("gamma", "g1", "RUNNING", dt.datetime(2024, 1, 31), None, None),
    ("delta", "d1", "FAILED", None, "3.00", "never started"),
    ("eps", "e1", "STOPPED", dt.datetime(2024, 1, 28, 8), "5.00", None),
    ("eps", "e2", "TIMEOUT", dt.datetime(2024, 1, 28, 8), "7.00", "timed out"),
    ("zeta", "z1", "failed", dt.datetime(2024, 1, 27, 9), "4.00", None),
    ("a<b", "h1", "SUCCEEDED", dt.datetime(2024, 1, 27, 9), "2.00", None),
]

EXPECTED_CSV = (
    "job_name,total_runs,success_count,failure_count,last_run_state,last_run_time,avg_execution_time_seconds,last_error_message\n"
    "alpha,3,1,2,SUCCEEDED,2024-01-26 10:00:00.120000+00:00,20.00,\n"
    'beta,2,1,1,FAILED,2024-01-29 12:00:00+00:00,1.01,"bad ""col"", row 3"\n'
    "eps,2,0,0,TIMEOUT,2024-01-28 08:00:00+00:00,6.00,timed out\n"
    "a<b,1,1,0,SUCCEEDED,2024-01-27 09:00:00+00:00,2.00,\n"
    "gamma,1,0,0,RUNNING,2024-01-31 00:00:00+00:00,,\n"
    "zeta,1,0,0,failed,2024-01-27 09:00:00+00:00,4.00,\n"
)


def runs_table(spark, rows):
    full = [
        (i + 1, name, run, state, start, None, Decimal(secs) if secs else None, err, None, None, None, dt.datetime(2024, 2, 1), 1)
        for i, (name, run, state, start, secs, err) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RUN_TABLE_SCHEMA)


def test_metrics_rows(spark):
    metrics = m.job_metrics(runs_table(spark, EDGE_RUNS), AS_OF).collect()
    assert [r["job_name"] for r in metrics] == ["alpha", "beta", "eps", "a<b", "gamma", "zeta"]
    alpha = metrics[0]
    assert (alpha["total_runs"], alpha["success_count"], alpha["failure_count"]) == (3, 1, 2)
    assert alpha["last_error_message"] is None  # a later success blanks it
    assert metrics[1]["avg_execution_time_seconds"] == Decimal("1.01")  # mean 1.005 rounds up
    assert metrics[2]["last_run_state"] == "TIMEOUT"  # start tie broken by run id
    assert metrics[4]["avg_execution_time_seconds"] is None


def test_documented_last_error(spark):
    rows = m.job_metrics(runs_table(spark, EDGE_RUNS), AS_OF, last_error="failed").collect()
    errors = {r["job_name"]: r["last_error_message"] for r in rows}
    assert errors == {"alpha": "disk full", "beta": 'bad "col", row 3', "eps": None, "a<b": None, "gamma": None, "zeta": None}


def test_summary_and_top(spark):
    metrics = m.job_metrics(runs_table(spark, EDGE_RUNS), AS_OF)
    summary = m.fleet_summary(metrics, AS_OF).collect()[0]
    assert (summary["total_runs"], summary["successful_runs"], summary["failed_runs"], summary["distinct_jobs"]) == (10, 3, 3, 6)
    assert summary["success_rate_text"] == "30.0%" and summary["report_date"] == dt.date(2024, 1, 30)
    top = [r["job_name"] for r in m.top_failed_jobs(metrics).collect()]
    assert top == ["alpha", "beta", "eps", "a<b", "gamma"]


def test_csv_document(spark, scratch_dir):
    metrics = m.job_metrics(runs_table(spark, EDGE_RUNS), AS_OF)
    records = rp.export_metrics_csv(metrics, scratch_dir).orderBy("record_no").collect()
    with open(os.path.join(scratch_dir, rp.CSV_FILE), "rb") as fh:
        assert fh.read().decode("utf-8") == EXPECTED_CSV
    assert [r["record_no"] for r in records] == list(range(1, 8))
    assert "\n".join(r["record"] for r in records) + "\n" == EXPECTED_CSV


def test_empty_window(spark, scratch_dir):
    runs = runs_table(spark, EDGE_RUNS)
    assert m.job_metrics(runs, "2024-03-01").count() == 0
    summary = m.fleet_summary(m.job_metrics(runs, "2024-03-01"), "2024-03-01").collect()[0]
    assert (summary["total_runs"], summary["success_rate"], summary["success_rate_text"]) == (0, 0.0, "0.0%")
    assert rp.publish_report(runs, scratch_dir, "2024-03-01").count() == 0
    assert rp.published_dates(spark, scratch_dir) == []


def test_publish_replaces_same_date(spark, scratch_dir):
    runs = runs_table(spark, EDGE_RUNS)
    first = {r["output"]: r["rows"] for r in rp.publish_report(runs, scratch_dir, AS_OF).collect()}
    second = {r["output"]: r["rows"] for r in rp.publish_report(runs, scratch_dir, AS_OF).collect()}
    assert first == second == {"metrics_csv": 6, "summary": 1, "top_jobs": 5}
    assert rp.published_dates(spark, scratch_dir) == ["2024-01-30"]


def test_rounding_is_exact(spark):
    rows = [("j", f"r{i}", "SUCCEEDED", dt.datetime(2024, 1, 29), "0.01" if i < 5000 else "0.00", None) for i in range(10001)]
    metrics = m.job_metrics(runs_table(spark, rows), AS_OF).collect()
    assert metrics[0]["avg_execution_time_seconds"] == Decimal("0.00")


def test_rate_text_rounds_from_binary(spark):
    rows = [("j", f"r{i}", "SUCCEEDED" if i == 0 else "RUNNING", dt.datetime(2024, 1, 29), None, None) for i in range(16)]
    summary = m.fleet_summary(m.job_metrics(runs_table(spark, rows), AS_OF), AS_OF).collect()[0]
    assert summary["success_rate_text"] == "6.2%"


def test_rolling_report_bounds_each_window(spark):
    rows = [("j", "r1", "FAILED", dt.datetime(2024, 1, 23, 7), "1.00", None), ("j", "r2", "SUCCEEDED", dt.datetime(2024, 1, 30, 6, 59), "3.00", None)]
    report = rp.rolling_daily_report(runs_table(spark, rows), "2024-01-29", "2024-01-31").orderBy("report_date").collect()
    assert [(r["report_date"].isoformat(), r["total_runs"]) for r in report] == [("2024-01-29", 1), ("2024-01-30", 2), ("2024-01-31", 1)]
