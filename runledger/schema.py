"""Schemas of the run table and the report outputs."""

from __future__ import annotations

from pyspark.sql import types as T

RUN_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("job_run_id", T.StringType()),
        T.StructField("job_state", T.StringType()),
        T.StructField("started_on", T.TimestampType()),
        T.StructField("completed_on", T.TimestampType()),
        T.StructField("execution_time_seconds", T.DecimalType(12, 2)),
        T.StructField("error_message", T.StringType()),
        T.StructField("max_capacity", T.DecimalType(8, 2)),
        T.StructField("allocated_capacity", T.IntegerType()),
        T.StructField("dpu_seconds", T.DecimalType(14, 4)),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
RUN_TABLE_COLUMNS = [f.name for f in RUN_TABLE_SCHEMA.fields]

# Columns of the per-job report, in display and CSV order.
METRICS_COLUMNS = [
    "job_name",
    "total_runs",
    "success_count",
    "failure_count",
    "last_run_state",
    "last_run_time",
    "avg_execution_time_seconds",
    "last_error_message",
]

# Envelope values that mark a job state-change event on the bus.
EVENT_SOURCES = ["aws.glue"]
EVENT_DETAIL_TYPES = ["Glue Job State Change"]

# Run states.
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
FINAL_STATES = ["SUCCEEDED", "FAILED", "STOPPED", "TIMEOUT", "ERROR"]
ACTIVE_STATES = ["STARTING", "RUNNING", "STOPPING", "WAITING"]

# Reasons an event does not reach the run table.
REASON_MALFORMED = "malformed"
REASON_DROPPED = "dropped"
REASON_MISSING_KEY = "missing_key"
REASON_UNKNOWN_RUN = "unknown_run"
REASON_CONSTRAINT = "constraint"
REASON_ACCEPTED = "accepted"
