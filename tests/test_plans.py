"""Physical plans keep the properties the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import os
import re

from runledger.operators import metrics as m
from runledger.operators.events import looked_up_events
from runledger.sources import runs as stored
from runledger.sources import tables
from tests.conftest import data_dir


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_report_is_one_scan_with_pushed_filter(spark):
    text = plan(m.job_metrics(tables.job_runs(spark, data_dir("sf0.01"))))
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M)) == 1
    assert "GreaterThanOrEqual(started_on" in text
    assert "Join" not in text
    assert "EvalPython" not in text
    # Only the columns the report reads reach the scan.
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "recorded_at" not in read_schema and "dpu_seconds" not in read_schema


def test_lookup_shuffles_each_side_once(spark):
    folder = data_dir("sf0.01")
    text = plan(looked_up_events(tables.bus_events(spark, folder), tables.run_snapshots(spark, folder)))
    hash_exchanges = [line for line in text.splitlines() if line.startswith("Arguments: hashpartitioning")]
    # At most events by run id and snapshots by run id for the top-1 window:
    # the join reuses the window's partitioning (or broadcasts a small side).
    assert 1 <= len(hash_exchanges) <= 2
    assert "WindowGroupLimit" in text
    assert "EvalPython" not in text


def test_versioned_table_prunes_old_start_dates(spark, scratch_dir):
    runs = tables.job_runs(spark, data_dir("sf0.01"))
    path = stored.write_version(runs, os.path.join(scratch_dir, "table"), 1)
    text = plan(m.job_metrics(stored.scan_runs(spark, path, started_from="2024-03-01 07:00:00")))
    assert "PartitionFilters: [isnotnull(start_day" in text and "2024-03-01" in text
