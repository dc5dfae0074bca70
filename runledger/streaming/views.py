"""Live views of what streams in.

The current snapshot of each run is a stateful aggregation without a watermark
(late data always counts), whose changed rows every micro-batch writes to its own
folder. The other views land events and snapshots as the continuous ingest does
and look runs up when they are read, so that they also follow snapshots that
arrive after the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.fields import RUN_FIELDS, field_columns
from runledger.functions import json as J
from runledger.schema import REASON_ACCEPTED
from runledger.streaming.files import read_batches, run_to_end, stream_parquet, write_batch
from runledger.streaming.ingest import ANNOUNCED_SCHEMA, OUTCOME_SCHEMA, VERSION_SCHEMA, Ledger, land, looked_up, start_landing


def _start(aggregated: DataFrame, root: str, available_now: bool = True):
    out = f"{root}/batches"
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", f"{root}/checkpoint")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# --- current snapshot per run ------------------------------------------------------

SNAPSHOT_VIEW_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)


def snapshot_latest_aggregate(snapshots_stream: DataFrame) -> DataFrame:
    """Streaming aggregate: per text payload Id, the snapshot with the highest
    (seq, snapshot_id)."""
    keyed = snapshots_stream.select(
        J.text_only(J.member(J.parse_object(F.col("payload")), "$.Id")).alias("job_run_id"),
        "seq",
        "snapshot_id",
        "captured_at",
        "payload",
    ).where(F.col("job_run_id").isNotNull())
    best = F.max_by(F.struct("seq", "snapshot_id", "captured_at", "payload"), F.struct("seq", "snapshot_id"))
    return keyed.groupBy("job_run_id").agg(best.alias("s")).select("job_run_id", "s.*")


def stream_snapshot_latest(spark: SparkSession, snapshots_path: str, root: str) -> DataFrame:
    """Keep the current snapshot of every run as snapshots stream in; returns
    the view (a table the ingest can read) after what has landed."""
    schema = spark.read.parquet(snapshots_path).schema
    stream = stream_parquet(spark, snapshots_path, schema)
    run_to_end(_start(snapshot_latest_aggregate(stream), root))
    return current_snapshots_view(spark, root)


def current_snapshots_view(spark: SparkSession, root: str) -> DataFrame:
    rows = read_batches(spark, f"{root}/batches", SNAPSHOT_VIEW_SCHEMA)
    return (
        rows.groupBy("job_run_id")
        .agg(F.max_by(F.struct("seq", "snapshot_id", "captured_at", "payload"), F.struct("seq", "snapshot_id")).alias("s"))
        .select("job_run_id", "s.*")
    )


# --- current state of announced runs, and what became of events ----------------------


def _landed(spark: SparkSession, deliveries_path: str, snapshots_path: str, root: str, max_files_per_trigger: int | None) -> Ledger:
    """Land everything that has arrived under ``root``; a later call goes on from there."""
    ledger = Ledger(spark, "", root)
    streams = [
        stream_parquet(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)
        for path in (deliveries_path, snapshots_path)
    ]
    run_to_end(start_landing(*streams, root, lambda events, snapshots, batch_id: land(ledger, events, snapshots, batch_id)))
    return ledger


def latest_state(ledger: Ledger) -> DataFrame:
    """One row per run that events announce: the fields of its current version.
    A run whose current version can't be stored is absent."""
    named = ledger.rows("announced", ANNOUNCED_SCHEMA).select("job_run_id", "job_name").distinct()
    found = looked_up(named, ledger.rows("versions", VERSION_SCHEMA))
    return found.where(F.col("reason") == REASON_ACCEPTED).select(*field_columns(RUN_FIELDS), "seq")


def event_counts(ledger: Ledger) -> DataFrame:
    """Deliveries per hour of receipt and ingest outcome, as it stands now."""
    found = looked_up(ledger.rows("announced", ANNOUNCED_SCHEMA).drop("batch_id"), ledger.rows("versions", VERSION_SCHEMA))
    counts = found.select(*OUTCOME_SCHEMA.fieldNames()).unionByName(ledger.rows("outcomes", OUTCOME_SCHEMA).drop("batch_id"))
    return counts.groupBy("window_start", "reason").agg(F.sum("events").alias("events"))


def stream_latest_state(
    spark: SparkSession, deliveries_path: str, snapshots_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return latest_state(_landed(spark, deliveries_path, snapshots_path, root, max_files_per_trigger))


def stream_event_counts(
    spark: SparkSession, deliveries_path: str, snapshots_path: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    return event_counts(_landed(spark, deliveries_path, snapshots_path, root, max_files_per_trigger))
