"""Continuous ingest: events applied to the run table per micro-batch.

Deliveries and exported snapshots arrive as one stream, in any order. Every
micro-batch writes under ``root``, each to its own ``batch_id=N`` folder:

* ``versions``: the new snapshots, coerced, so that each is parsed once;
* ``announced``: the runs that its valid events name, with how many did in each hour;
* ``outcomes``: how many other events came in each hour, by what is wrong with them;
* ``rejects``: events that can never be applied, with their reason;
* ``changes``: the run rows it applied, each with its final id, and withdrawals;
* ``alerts``: runs it stored as FAILED that never alerted before.

A run is looked up whenever an event names it or a snapshot of it lands, so an
event that comes before its snapshot is applied once that has arrived. When the
new version of an applied run must be refused, or has another job name than the
events, its row is withdrawn: the run has its stored row again, or none. So the
table is always the one that a single ingest of all input so far would give.

The current table is the stored base with each run's latest change. After
every ``compact_after`` batches the folders are folded into a new base.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.fields import RUN_FIELDS, field_columns
from runledger.operators.events import keys_present, matches_pattern
from runledger.operators.ordinal import with_ordinal
from runledger.operators.runs import coerce_snapshots
from runledger.schema import (
    FAILED,
    REASON_ACCEPTED,
    REASON_CONSTRAINT,
    REASON_DROPPED,
    REASON_MALFORMED,
    REASON_MISSING_KEY,
    REASON_UNKNOWN_RUN,
    RUN_TABLE_COLUMNS,
    RUN_TABLE_SCHEMA,
)
from runledger.sources.events import read_events
from runledger.sources.runs import conform, list_dirs, path_exists, scan_runs
from runledger.sources.snapshots import latest_per_run
from runledger.streaming.files import batch_path, read_batches, run_to_end, stream_parquet, write_batch

ANNOUNCED_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("events", T.LongType()),
    ]
)
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("events", T.LongType()),
    ]
)
CHANGE_SCHEMA = T.StructType([*RUN_TABLE_SCHEMA.fields, T.StructField("withdrawn", T.BooleanType())])
VERSION_SCHEMA = T.StructType(
    [
        T.StructField("run_key", T.StringType()),
        T.StructField("name_key", T.StringType()),
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        *[T.StructField(f.column, f.dtype) for f in RUN_FIELDS],
        T.StructField("violations", T.ArrayType(T.StringType())),
    ]
)
ALERT_SCHEMA = T.StructType(
    [
        T.StructField("job_run_id", T.StringType()),
        T.StructField("job_name", T.StringType()),
        T.StructField("error_message", T.StringType()),
        T.StructField("started_on", T.TimestampType()),
    ]
)
DELIVERIES = ["delivery_id", "received_at", "body"]
SNAPSHOTS = ["snapshot_id", "captured_at", "seq", "payload"]


@dataclass(frozen=True)
class Ledger:
    """The folders of one continuous ingest."""

    spark: SparkSession
    base_path: str
    root: str

    def folded(self) -> int:
        """The last batch that a complete compaction covers; -1 when there is none."""
        folder = f"{self.root}/compacted"
        done = [d for d in list_dirs(self.spark, folder) if path_exists(self.spark, f"{folder}/{d}/table/_SUCCESS")]
        return max((int(d.split("=", 1)[1]) for d in done), default=-1)

    def rows(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame:
        """What was written under ``name``, with ``batch_id``."""
        upto = self.folded()
        later = read_batches(self.spark, f"{self.root}/{name}", schema, before).where(F.col("batch_id") > upto)
        if upto < 0 or name == "changes":
            return later
        earlier = self.spark.read.schema(schema).parquet(f"{self.root}/compacted/upto={upto}/{name}")
        return later.unionByName(earlier.withColumn("batch_id", F.lit(upto).cast("bigint")))

    def stored(self) -> DataFrame:
        """The run table before this ingest."""
        return scan_runs(self.spark, self.base_path)

    def base(self) -> DataFrame:
        """The table after the last compaction; ``applied`` tells which rows came from this ingest."""
        upto = self.folded()
        if upto < 0:
            return self.stored().withColumn("applied", F.lit(False))
        table = self.spark.read.parquet(f"{self.root}/compacted/upto={upto}/table")
        return table.select(*RUN_TABLE_COLUMNS, "applied")

    def table(self) -> DataFrame:
        """The run table now, with ``applied``."""
        row = F.struct(*[c for c in CHANGE_SCHEMA.fieldNames() if c != "job_run_id"])
        changes = self.rows("changes", CHANGE_SCHEMA).groupBy("job_run_id").agg(F.max_by(row, "batch_id").alias("w"))
        latest = changes.select("job_run_id", "w.*")
        untouched = self.base().join(latest.select("job_run_id"), "job_run_id", "left_anti")
        restored = self.stored().join(latest.where("withdrawn").select("job_run_id"), "job_run_id", "left_semi")
        return (
            untouched.unionByName(latest.where("NOT withdrawn").drop("withdrawn").withColumn("applied", F.lit(True)))
            .unionByName(restored.withColumn("applied", F.lit(False)))
            .select(*RUN_TABLE_COLUMNS, "applied")
        )

    def last_id(self, batch_id: int) -> int:
        """The greatest run id given before a batch."""
        counted = batch_path(f"{self.root}/counters", batch_id - 1)
        if path_exists(self.spark, counted):
            return self.spark.read.parquet(counted).first()["last_id"]
        return self.stored().agg(F.max("id")).first()[0] or 0


def current_run_table(spark: SparkSession, base_path: str, root: str) -> DataFrame:
    """The run table now."""
    return conform(Ledger(spark, base_path, root).table())


def compact(spark: SparkSession, base_path: str, root: str) -> str | None:
    """Fold all batches so far into a new base, so that later batches and
    readers skip their folders. Only the ingest itself may call it while it
    runs. Returns the new table's path, or None when there is nothing to fold."""
    ledger = Ledger(spark, base_path, root)
    batches = [int(d.split("=", 1)[1]) for d in list_dirs(spark, f"{root}/alerts") if d.startswith("batch_id=")]
    last = max(batches, default=-1)
    if last <= ledger.folded():
        return None
    folder = f"{root}/compacted/upto={last}"
    versions = latest_per_run(ledger.rows("versions", VERSION_SCHEMA), "run_key")
    versions.drop("batch_id").write.mode("overwrite").parquet(f"{folder}/versions")
    for name, schema in (("announced", ANNOUNCED_SCHEMA), ("outcomes", OUTCOME_SCHEMA)):
        counts = ledger.rows(name, schema).groupBy(*schema.fieldNames()[:-1]).agg(F.sum("events").alias("events"))
        counts.write.mode("overwrite").parquet(f"{folder}/{name}")
    ledger.rows("alerts", ALERT_SCHEMA).drop("batch_id").write.mode("overwrite").parquet(f"{folder}/alerts")
    # Written last: its presence marks a complete compaction.
    ledger.table().write.mode("overwrite").parquet(f"{folder}/table")
    return f"{folder}/table"


def land(ledger: Ledger, deliveries: DataFrame, snapshots: DataFrame, batch_id: int) -> None:
    """Write what a micro-batch brings, before anything is looked up."""
    coerced = coerce_snapshots(snapshots).where(F.col("run_key").isNotNull())
    newest = latest_per_run(coerced, "run_key").select(*VERSION_SCHEMA.fieldNames())
    write_batch(newest, f"{ledger.root}/versions", batch_id)
    hour = F.date_trunc("hour", "received_at")
    events = read_events(deliveries).withColumn("window_start", hour).persist()
    try:
        named = events.where(matches_pattern() & keys_present()).groupBy("job_run_id", "job_name", "window_start")
        write_batch(named.agg(F.count("*").alias("events")), f"{ledger.root}/announced", batch_id)
        reason = F.when(F.col("malformed"), REASON_MALFORMED).when(~matches_pattern(), REASON_DROPPED).when(~keys_present(), REASON_MISSING_KEY)
        others = events.withColumn("reason", reason).where(F.col("reason").isNotNull())
        counts = others.groupBy("window_start", "reason").agg(F.count("*").alias("events"))
        write_batch(counts, f"{ledger.root}/outcomes", batch_id)
        refused = others.where(F.col("reason") != REASON_DROPPED)
        write_batch(
            refused.select("delivery_id", "received_at", "job_name", "job_run_id", "reason"), f"{ledger.root}/rejects", batch_id
        )
    finally:
        events.unpersist()


def looked_up(announced: DataFrame, versions: DataFrame) -> DataFrame:
    """Announced runs with their current version, when it has the announced job
    name, and the ``reason`` for which they are applied or not."""
    current = latest_per_run(versions, "run_key").drop("batch_id")
    named = announced.withColumnsRenamed({"job_run_id": "named_run", "job_name": "named_job"})
    same = (F.col("named_run") == F.col("run_key")) & (F.col("named_job") == F.col("name_key"))
    reason = (
        F.when(F.col("run_key").isNull(), REASON_UNKNOWN_RUN).when(F.size("violations") > 0, REASON_CONSTRAINT).otherwise(REASON_ACCEPTED)
    )
    return named.join(current, same, "left").withColumn("reason", reason)


def apply_batch(
    deliveries: DataFrame, snapshots: DataFrame, batch_id: int, base_path: str, root: str, compact_after: int = 100
) -> None:
    """Apply one micro-batch of deliveries and snapshots (see module docs)."""
    spark = deliveries.sparkSession
    ledger = Ledger(spark, base_path, root)
    if batch_id - 1 - ledger.folded() >= compact_after:
        compact(spark, base_path, root)
    land(ledger, deliveries, snapshots, batch_id)
    announced = ledger.rows("announced", ANNOUNCED_SCHEMA, before=batch_id + 1)
    versions = ledger.rows("versions", VERSION_SCHEMA, before=batch_id + 1)
    new = F.col("batch_id") == batch_id
    if batch_id > 0:  # the first batch brings all runs that there are
        touched = announced.where(new).select("job_run_id").union(versions.where(new).select("run_key")).distinct()
        announced = announced.join(touched, "job_run_id", "left_semi")
        versions = versions.join(touched, F.col("run_key") == touched["job_run_id"], "left_semi")
    found = looked_up(announced.select("job_run_id", "job_name").distinct(), versions)
    # A run may be announced under several names, of which its current version has one at most.
    best = F.max_by(F.struct(*[c for c in field_columns(RUN_FIELDS) if c != "job_run_id"], "seq"), F.col("reason") == REASON_ACCEPTED)
    accepted = F.max(F.col("reason") == REASON_ACCEPTED).alias("accepted")
    decided = found.groupBy(F.col("named_run").alias("job_run_id")).agg(accepted, best.alias("v")).select("job_run_id", "accepted", "v.*").persist()
    earlier = ledger.rows("changes", CHANGE_SCHEMA, before=batch_id)
    known = (
        ledger.base()
        .select("job_run_id", "id", "seq", "applied")
        .unionByName(earlier.select("job_run_id", "id", "seq", (~F.col("withdrawn")).alias("applied")))
        .join(decided.select("job_run_id"), "job_run_id", "left_semi")
        .groupBy("job_run_id")
        .agg(F.max("id").alias("id"), F.max(F.when(F.col("id").isNotNull(), F.col("seq"))).alias("prior_seq"), F.max("applied").alias("applied"))
    )
    judged = decided.join(known, "job_run_id", "left").persist()
    try:
        applied = judged.where("accepted AND (prior_seq IS NULL OR seq >= prior_seq)")
        last_id = ledger.last_id(batch_id)
        fresh = with_ordinal(applied.where(F.col("id").isNull()), [F.col("job_run_id").asc()], "_n")
        fresh = fresh.withColumn("id", F.lit(int(last_id)) + F.col("_n")).drop("_n")
        changes = conform(applied.where(F.col("id").isNotNull()).unionByName(fresh).withColumn("recorded_at", F.current_timestamp()))
        gone = judged.where("applied AND NOT accepted").select("job_run_id", "id", F.lit(True).alias("withdrawn"))
        write_batch(
            changes.withColumn("withdrawn", F.lit(False)).unionByName(gone, allowMissingColumns=True), f"{root}/changes", batch_id
        )
    finally:
        judged.unpersist()
        decided.unpersist()
    written = ledger.rows("changes", CHANGE_SCHEMA).where(new)
    given = written.agg(F.greatest(F.max("id"), F.lit(int(last_id))).alias("last_id"))
    write_batch(given, f"{root}/counters", batch_id)
    alerted = ledger.rows("alerts", ALERT_SCHEMA, before=batch_id).select("job_run_id")
    alerts = written.where(F.col("job_state") == FAILED).join(alerted, "job_run_id", "left_anti")
    write_batch(alerts.select(*ALERT_SCHEMA.fieldNames()), f"{root}/alerts", batch_id)


def waiting_runs(spark: SparkSession, base_path: str, root: str) -> DataFrame:
    """Announced runs that can't be applied yet: no snapshot has them under that
    name, or their current version breaks constraints of the run table."""
    ledger = Ledger(spark, base_path, root)
    named = ledger.rows("announced", ANNOUNCED_SCHEMA).select("job_run_id", "job_name").distinct()
    found = looked_up(named, ledger.rows("versions", VERSION_SCHEMA)).where(F.col("reason") != REASON_ACCEPTED)
    return found.select(F.col("named_run").alias("job_run_id"), F.col("named_job").alias("job_name"), "reason", "violations")


def start_landing(
    deliveries_stream: DataFrame,
    snapshots_stream: DataFrame,
    root: str,
    on_batch,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Call ``on_batch(deliveries, snapshots, batch_id)`` for each micro-batch of
    both streams together; returns the StreamingQuery."""
    arrivals = deliveries_stream.select(*DELIVERIES, F.lit(True).alias("is_event")).unionByName(
        snapshots_stream.select(*SNAPSHOTS, F.lit(False).alias("is_event")), allowMissingColumns=True
    )

    def split(batch: DataFrame, batch_id: int) -> None:
        on_batch(batch.where("is_event").select(*DELIVERIES), batch.where("NOT is_event").select(*SNAPSHOTS), batch_id)

    writer = arrivals.writeStream.foreachBatch(split).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_stream_ingest(
    deliveries_stream: DataFrame,
    snapshots_stream: DataFrame,
    base_path: str,
    root: str,
    available_now: bool = True,
    processing_time: str | None = None,
    compact_after: int = 100,
):
    """Start the continuous ingest; returns the StreamingQuery. With
    ``available_now`` it processes what has landed and stops (catch-up and
    tests); otherwise it triggers every ``processing_time``."""

    def apply(deliveries: DataFrame, snapshots: DataFrame, batch_id: int) -> None:
        apply_batch(deliveries, snapshots, batch_id, base_path, root, compact_after)

    return start_landing(deliveries_stream, snapshots_stream, root, apply, available_now, processing_time)


def failure_alerts(spark: SparkSession, base_path: str, root: str) -> DataFrame:
    """One alert per run that the ingest applied as failed, with what it has now.
    An alert whose run was withdrawn or corrected since is left out."""
    failed = Ledger(spark, base_path, root).table().where(F.col("applied") & (F.col("job_state") == FAILED))
    return failed.select(*ALERT_SCHEMA.fieldNames())


def stream_ingest(
    spark: SparkSession,
    deliveries_path: str,
    snapshots_path: str,
    base_path: str,
    root: str,
    max_files_per_trigger: int | None = None,
    compact_after: int = 100,
) -> DataFrame:
    """Run the continuous ingest over everything that has landed, then return
    the current run table."""
    streams = [
        stream_parquet(spark, path, spark.read.parquet(path).schema, max_files_per_trigger)
        for path in (deliveries_path, snapshots_path)
    ]
    run_to_end(start_stream_ingest(*streams, base_path, root, compact_after=compact_after))
    return current_run_table(spark, base_path, root)
