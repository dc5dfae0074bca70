"""Apply a batch of state-change events to the run table.

decode -> pattern filter -> key check -> run lookup (current snapshot, both
keys) -> coercion -> constraint check -> upsert by run id -> new version.

Refused events are kept with one reason each; with ``strict=True`` any
refusal fails the whole batch instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS, Field, field_columns
from runledger.operators.events import looked_up_events
from runledger.operators.merge import upsert_with_outcome
from runledger.schema import REASON_ACCEPTED, REASON_DROPPED, RUN_TABLE_SCHEMA
from runledger.sources.runs import (
    added_fields,
    conform,
    ensure_run_table,
    latest_version_path,
    next_version,
    scan_runs,
    write_version,
)

REJECT_COLUMNS = ["delivery_id", "received_at", "job_name", "job_run_id", "reason", "violations"]


class RejectedEventsError(RuntimeError):
    """Raised in strict mode when a batch holds events that cannot be applied."""


@dataclass
class IngestResult:
    runs: DataFrame
    """The next run table version, with ``outcome`` per run."""
    rejects: DataFrame
    """Refused events (malformed, missing_key, unknown_run, constraint)."""
    updates: DataFrame
    """Accepted run versions, one per run id."""
    looked: DataFrame | None = None
    fields: Sequence[Field] = RUN_FIELDS

    @property
    def table(self) -> DataFrame:
        return conform(self.runs, self.fields)

    def release(self) -> None:
        """Drop the cached lookup once the outputs are written."""
        if self.looked is not None:
            self.looked.unpersist()


def accepted_updates(looked: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Coerced current snapshots of the runs named by accepted events, in the
    run table's columns and those of added fields; a column without a field is
    NULL."""
    accepted = looked.where(F.col("reason") == REASON_ACCEPTED)
    mapped = set(field_columns(fields))
    types = {f.name: f.dataType for f in RUN_TABLE_SCHEMA.fields} | {f.column: f.dtype for f in added_fields(fields)}
    return accepted.select(
        *[
            (F.col(f"cur_{name}") if name in mapped else F.lit(None)).cast(dtype).alias(name)
            for name, dtype in types.items()
            if name not in ("id", "recorded_at", "seq", "job_run_id")
        ],
        F.col("job_run_id"),
        F.col("cur_seq").alias("seq"),
        F.col("cur_snapshot_id").alias("snapshot_id"),
    )


def rejected_events(looked: DataFrame) -> DataFrame:
    """Events refused by the ingest, with their reason (events outside the bus
    pattern are dropped, not refused)."""
    return looked.where(~F.col("reason").isin(REASON_ACCEPTED, REASON_DROPPED)).select(
        "delivery_id",
        "received_at",
        "job_name",
        "job_run_id",
        "reason",
        F.when(F.col("reason") == "constraint", F.col("cur_violations")).alias("violations"),
    )


def ingest_events(
    deliveries: DataFrame,
    snapshots: DataFrame,
    stored: DataFrame,
    batch_time: str | datetime | Column | None = None,
    strict: bool = False,
    fields: Sequence[Field] = RUN_FIELDS,
    cache_lookup: bool = False,
) -> IngestResult:
    """Apply every valid event of ``deliveries`` to ``stored``.

    With ``cache_lookup`` the decoded and looked-up events are kept in memory
    (spilling to disk) until :meth:`IngestResult.release`, so writing both
    the rejects and the table decodes the events once.
    """
    looked = looked_up_events(deliveries, snapshots, fields)
    if cache_lookup:
        looked = looked.persist()
    rejects = rejected_events(looked)
    if strict and not rejects.isEmpty():
        raise RejectedEventsError("the batch holds events that cannot be applied")
    updates = accepted_updates(looked, fields)
    runs = upsert_with_outcome(conform(stored, fields), updates, batch_time)
    return IngestResult(runs, rejects, updates, looked if cache_lookup else None, fields)


def ingest_to_table(
    deliveries: DataFrame,
    snapshots: DataFrame,
    table_dir: str,
    rejects_dir: str,
    batch_time: str | datetime | None = None,
    strict: bool = False,
    seed: DataFrame | None = None,
    fields: Sequence[Field] = RUN_FIELDS,
) -> str:
    """Run one ingest batch against the versioned table in ``table_dir`` and
    write the result as a new version; refused events go to ``rejects_dir``.

    When the table has no version yet, ``seed`` (an exported table) is the
    base, or else an empty table is created. Added ``fields`` widen the table;
    they are NULL in rows stored before. Returns the path of the new version.
    """
    spark = deliveries.sparkSession
    current_path = latest_version_path(spark, table_dir)
    if current_path is not None:
        stored = scan_runs(spark, current_path, fields=fields)
    elif seed is not None:
        # The exported table is the base; the first version written is the result.
        stored = conform(seed)
    else:
        current_path = f"{table_dir}/version=0"
        stored = ensure_run_table(spark, current_path)
    result = ingest_events(deliveries, snapshots, stored, batch_time, strict, fields, cache_lookup=True)
    try:
        version = next_version(spark, table_dir)
        result.rejects.write.mode("overwrite").parquet(f"{rejects_dir}/version={version}")
        return write_version(result.runs, table_dir, version, fields)
    finally:
        result.release()
