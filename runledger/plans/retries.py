"""Events that come before their run's snapshot, under an hourly ingest.

An ingest at a full hour sees what arrived before it. An event whose run it
can't find is tried again every hour until the run's snapshot is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.operators.events import keys_present, matches_pattern
from runledger.operators.merge import upsert_runs
from runledger.plans.replay import HOUR_US, VALUE_COLUMNS, snapshot_versions
from runledger.schema import REASON_ACCEPTED, REASON_CONSTRAINT
from runledger.sources.events import read_events
from runledger.sources.runs import write_version

EVENT = ["delivery_id", "job_name", "job_run_id"]
PENDING = "pending"


def next_ingest(arrived: Column) -> Column:
    """The first full hour after ``arrived``."""
    return F.timestamp_micros((F.floor(F.unix_micros(arrived) / F.lit(HOUR_US)) + 1) * F.lit(HOUR_US))


def retried_events(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events not found at their first try, with ``found_at`` (NULL while
    pending), ``outcome`` and ``version``, the run as it was found."""
    events = (
        read_events(deliveries).where(matches_pattern() & keys_present())
        .groupBy(*EVENT).agg(next_ingest(F.min("received_at")).alias("first_tried"))
    )
    seen = (
        snapshot_versions(snapshots)
        .select(
            "job_run_id",
            F.col("name_key").alias("job_name"),
            next_ingest(F.col("valid_from")).alias("seen_from"),
            next_ingest(F.col("valid_to")).alias("seen_to"),
            F.struct("seq", "snapshot_id", *VALUE_COLUMNS, "violations").alias("version"),
        )
        # A version replaced before the next ingest is never seen.
        .where(F.col("seen_to").isNull() | (F.col("seen_from") < F.col("seen_to")))
    )
    # A run announced many times within an hour is looked up once.
    tried = ["job_name", "job_run_id", "first_tried"]
    found_at = F.greatest("first_tried", "seen_from")
    found = F.col("seen_from").isNotNull() & (F.col("seen_to").isNull() | (found_at < F.col("seen_to")))
    looked = (
        events.select(*tried).distinct()
        .join(seen, ["job_name", "job_run_id"], "left")
        .withColumn("found_at", F.when(found, found_at))
        .groupBy(*tried)
        .agg(F.min("found_at").alias("found_at"), F.min_by("version", "found_at").alias("version"))
        .where(F.col("found_at").isNull() | (F.col("found_at") > F.col("first_tried")))
    )
    outcome = (
        F.when(F.col("found_at").isNull(), PENDING)
        .when(F.size("version.violations") > 0, REASON_CONSTRAINT)
        .otherwise(REASON_ACCEPTED)
    )
    return events.join(looked, tried).select(*EVENT, "first_tried", "found_at", outcome.alias("outcome"), "version")


def apply_retried_events(
    deliveries: DataFrame, snapshots: DataFrame, stored: DataFrame, out_root: str, batch_time=None
) -> DataFrame:
    """Write the retried events, by outcome, under ``out_root/events`` (those
    pending are the next ingest's to try, those refused carry what is wrong),
    and a version of the run table with the accepted ones applied."""
    path = f"{out_root}/events"
    retried_events(deliveries, snapshots).write.partitionBy("outcome").parquet(path)
    events = deliveries.sparkSession.read.parquet(path)
    accepted = events.where(F.col("outcome") == REASON_ACCEPTED)
    updates = accepted.select("job_run_id", "version.seq", "version.snapshot_id", *[f"version.{c}" for c in VALUE_COLUMNS])
    write_version(upsert_runs(stored, updates, batch_time), f"{out_root}/job_runs", 1)
    return events.select(*EVENT, "first_tried", "found_at", "outcome")
