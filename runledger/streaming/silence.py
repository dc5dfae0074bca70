"""Alerts for runs that were announced as running but never ended.

Deliveries and snapshots land as in the continuous ingest. Every micro-batch also
notes when each run was first announced and first ended (``sightings``) and the
latest time of receipt (``clock``), which is the stream's notion of now. A run is
silent when its deadline has passed on that clock without an end before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.operators.events import keys_present, matches_pattern
from runledger.schema import ACTIVE_STATES, FINAL_STATES, REASON_UNKNOWN_RUN
from runledger.sources.events import read_events
from runledger.streaming.files import read_batches, run_to_end, stream_parquet, write_batch
from runledger.streaming.ingest import VERSION_SCHEMA, Ledger, land, looked_up, start_landing

KEYS = ["job_run_id", "job_name"]
SIGHTING_SCHEMA = T.StructType(
    [*[T.StructField(c, T.StringType()) for c in KEYS], *[T.StructField(c, T.TimestampType()) for c in ("announced_at", "ended_at")]]
)
CLOCK_SCHEMA = T.StructType([T.StructField("now", T.TimestampType())])
SILENT_SCHEMA = T.StructType([*SIGHTING_SCHEMA.fields[:3], T.StructField("alert_at", T.TimestampType())])


def _upper(text: Column) -> Column:
    """a-z in upper case; other letters stay."""
    return F.translate(text, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def apply_batch(deliveries: DataFrame, snapshots: DataFrame, batch_id: int, root: str, hours: int = 24) -> None:
    """Note what a micro-batch brings and alert for the runs whose deadline has passed."""
    spark = deliveries.sparkSession
    ledger = Ledger(spark, "", root)
    land(ledger, deliveries, snapshots, batch_id)
    write_batch(deliveries.agg(F.max("received_at").alias("now")), f"{root}/clock", batch_id)
    first = lambda states: F.min(F.when(_upper(F.col("state")).isin(states), F.col("received_at")))
    seen = read_events(deliveries).where(matches_pattern() & keys_present()).groupBy(*KEYS).agg(
        first(ACTIVE_STATES).alias("announced_at"), first(FINAL_STATES).alias("ended_at")
    )
    write_batch(seen.where("announced_at IS NOT NULL OR ended_at IS NOT NULL"), f"{root}/sightings", batch_id)

    now = read_batches(spark, f"{root}/clock", CLOCK_SCHEMA, before=batch_id + 1).agg(F.max("now")).first()[0]
    runs = read_batches(spark, f"{root}/sightings", SIGHTING_SCHEMA, before=batch_id + 1).groupBy(*KEYS)
    alert_at = F.col("announced_at") + F.make_dt_interval(hours=F.lit(hours))
    silent = (
        runs.agg(F.min("announced_at").alias("announced_at"), F.min("ended_at").alias("ended_at"))
        .withColumn("alert_at", alert_at)
        .where((F.col("alert_at") <= F.lit(now)) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("alert_at"))))
    )
    alerted = read_batches(spark, f"{root}/silent", SILENT_SCHEMA, before=batch_id).select("job_run_id")
    due = silent.join(alerted, "job_run_id", "left_anti")
    versions = ledger.rows("versions", VERSION_SCHEMA, before=batch_id + 1)
    known = looked_up(due, versions.join(due.select("job_run_id"), F.col("run_key") == due["job_run_id"], "left_semi"))
    known = known.where(F.col("reason") != REASON_UNKNOWN_RUN)
    alerts = known.select(F.col("named_run").alias("job_run_id"), F.col("named_job").alias("job_name"), "announced_at", "alert_at")
    write_batch(alerts, f"{root}/silent", batch_id)


def silent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Alerts raised so far, one per run."""
    return read_batches(spark, f"{root}/silent", SILENT_SCHEMA).drop("batch_id")


def stream_silent_runs(
    spark: SparkSession, deliveries_path: str, snapshots_path: str, root: str, hours: int = 24, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Go through everything that has landed since the last call and return all
    alerts. Deliveries must land in the order in which they were received."""
    streams = [
        stream_parquet(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)
        for path in (deliveries_path, snapshots_path)
    ]
    run_to_end(start_landing(*streams, root, lambda events, snaps, batch_id: apply_batch(events, snaps, batch_id, root, hours)))
    return silent_runs(spark, root)
