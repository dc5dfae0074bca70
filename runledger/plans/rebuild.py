"""Rebuild the run table from the snapshot export alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.fields import field_columns, RUN_FIELDS
from runledger.operators.ordinal import with_ordinal
from runledger.operators.runs import coerce_snapshots
from runledger.sources.runs import conform


@dataclass
class RebuildResult:
    runs: DataFrame
    """One row per storable run: its highest-seq snapshot, coerced."""
    left_out: DataFrame
    """Runs whose highest-seq snapshot breaks a constraint, with the codes."""


def rebuild_run_table(snapshots: DataFrame) -> RebuildResult:
    """Every run id with a text Id in a JSON-object payload, from its
    highest-seq snapshot (no fallback to older versions). ``recorded_at`` is
    that snapshot's capture time, the latest when tied; ids are numbered in
    run id order."""
    coerced = coerce_snapshots(snapshots).where(F.col("run_key").isNotNull())
    values = [c for c in field_columns(RUN_FIELDS) if c != "job_run_id"]
    best = F.max_by(
        F.struct(*values, "job_run_id", "seq", "captured_at", "violations"),
        F.struct("seq", "captured_at", "snapshot_id"),
    )
    chosen = coerced.groupBy("run_key").agg(best.alias("b")).select("run_key", "b.*")
    storable = chosen.where(F.size("violations") == 0)
    numbered = with_ordinal(storable, [F.col("run_key").asc()], "id")
    runs = conform(numbered.withColumn("recorded_at", F.col("captured_at")))
    left_out = chosen.where(F.size("violations") > 0).select(
        F.col("run_key").alias("job_run_id"), "seq", "violations"
    )
    return RebuildResult(runs=runs, left_out=left_out)


def rebuild_to(snapshots: DataFrame, table_path: str, left_out_path: str) -> DataFrame:
    """Write the rebuilt table and the left-out runs to new locations; returns
    the rebuilt table as written."""
    result = rebuild_run_table(snapshots)
    result.runs.write.mode("errorifexists").parquet(table_path)
    result.left_out.write.mode("errorifexists").parquet(left_out_path)
    return snapshots.sparkSession.read.parquet(table_path)
