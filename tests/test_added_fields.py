"""Fields added to the mapping are stored in the run table."""

from __future__ import annotations

from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS
from runledger.plans import catalog
from runledger.plans.ingest import ingest_to_table
from runledger.schema import RUN_TABLE_COLUMNS
from runledger.sources import tables
from runledger.sources.runs import scan_runs
from tests.conftest import data_dir

FOLDER = data_dir("sf0.001")
FIELDS = RUN_FIELDS + catalog.WORKER_FIELDS


def rows(df):
    return sorted((tuple(r) for r in df.drop("recorded_at").collect()), key=repr)


def test_a_second_ingest_widens_the_table(spark, scratch_dir):
    ingest = lambda **more: ingest_to_table(
        tables.bus_events(spark, FOLDER), tables.run_snapshots(spark, FOLDER), f"{scratch_dir}/runs", f"{scratch_dir}/rejects", **more
    )
    narrow = ingest(seed=tables.job_runs(spark, FOLDER))
    assert scan_runs(spark, narrow, fields=FIELDS).where("worker_type IS NOT NULL OR timeout IS NOT NULL").isEmpty()
    wide = scan_runs(spark, ingest(fields=FIELDS), fields=FIELDS)
    assert wide.columns == [*RUN_TABLE_COLUMNS, "worker_type", "number_of_workers", "timeout"]
    assert rows(wide.select(RUN_TABLE_COLUMNS)) == rows(scan_runs(spark, narrow))
    assert not wide.where(F.col("worker_type").isNotNull()).isEmpty() and not wide.where(F.col("timeout").isNotNull()).isEmpty()
    assert rows(scan_runs(spark, ingest(fields=FIELDS), fields=FIELDS)) == rows(wide)
