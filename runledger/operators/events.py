"""The event path: pattern filter, key validation, run lookup and rejects.

An event only names a run; every stored value comes from the run's current
snapshot. Events that cannot be applied are classified with one reason, in
the order the checks apply: malformed, dropped (outside the bus pattern),
missing_key, unknown_run, constraint; the rest are accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS, Field, field_columns
from runledger.functions import json as J
from runledger.functions.format import utc_date
from runledger.operators.runs import current_coerced_runs
from runledger.schema import (
    EVENT_DETAIL_TYPES,
    EVENT_SOURCES,
    REASON_ACCEPTED,
    REASON_CONSTRAINT,
    REASON_DROPPED,
    REASON_MALFORMED,
    REASON_MISSING_KEY,
    REASON_UNKNOWN_RUN,
)
from runledger.sources.events import read_events
from runledger.sources.snapshots import read_run_snapshots


def matches_pattern(sources: Sequence[str] = EVENT_SOURCES, detail_types: Sequence[str] = EVENT_DETAIL_TYPES) -> Column:
    """True for decoded events whose source and detail type are allowed (exact text)."""
    return (
        ~F.col("malformed")
        & F.coalesce(F.col("source").isin(list(sources)), F.lit(False))
        & F.coalesce(F.col("detail_type").isin(list(detail_types)), F.lit(False))
    )


def keys_present() -> Column:
    """True when both job name and run id are non-empty text (blanks pass)."""
    return (
        F.col("job_name").isNotNull()
        & (F.col("job_name") != "")
        & F.col("job_run_id").isNotNull()
        & (F.col("job_run_id") != "")
    )


def filter_event_pattern(deliveries: DataFrame) -> DataFrame:
    """Keep decoded events from the expected source and detail type."""
    return read_events(deliveries).where(matches_pattern()).select(
        "delivery_id", "received_at", "job_name", "job_run_id", "state"
    )


def validate_run_keys(deliveries: DataFrame) -> DataFrame:
    """Pattern-matching events, flagged valid when they name a run."""
    valid = keys_present()
    return filter_event_pattern(deliveries).select(
        "delivery_id",
        "received_at",
        "job_name",
        "job_run_id",
        valid.alias("valid"),
        F.when(~valid, F.lit(REASON_MISSING_KEY)).alias("reason"),
    )


def looked_up_events(
    deliveries: DataFrame, snapshots: DataFrame, fields: Sequence[Field] = RUN_FIELDS
) -> DataFrame:
    """Every delivery with its decoded keys, the outcome of its run lookup and
    the ingest ``reason`` (``accepted`` when it can be applied).

    Valid events are joined once to the current coerced snapshots by run id;
    the snapshot side is already hash-partitioned by run id by its top-1
    window, so only the events shuffle. Snapshot columns are prefixed ``cur_``.
    """
    events = read_events(deliveries)
    pattern = matches_pattern()
    has_keys = keys_present()
    current = current_coerced_runs(snapshots, fields)
    cur_cols = ["run_key", "name_key", "snapshot_id", "seq", "captured_at", *field_columns(fields), "violations"]
    current = current.select(*[F.col(c).alias(f"cur_{c}") for c in cur_cols])
    # Events that name no run match nothing; keys of their own spread them over all tasks.
    own_key = F.concat(F.lit("no run "), F.xxhash64("delivery_id", "received_at").cast("string"))
    events = events.withColumn("_lookup", F.when(pattern & has_keys, F.col("job_run_id")).otherwise(own_key))
    joined = events.join(
        current, (F.col("_lookup") == F.col("cur_run_key")) & pattern & has_keys, "left"
    ).drop("_lookup")
    found = F.col("cur_run_key").isNotNull()
    name_ok = F.col("cur_name_key").eqNullSafe(F.col("job_name"))
    reason = (
        F.when(F.col("malformed"), F.lit(REASON_MALFORMED))
        .when(~pattern, F.lit(REASON_DROPPED))
        .when(~has_keys, F.lit(REASON_MISSING_KEY))
        .when(~found | ~name_ok, F.lit(REASON_UNKNOWN_RUN))
        .when(F.size("cur_violations") > 0, F.lit(REASON_CONSTRAINT))
        .otherwise(F.lit(REASON_ACCEPTED))
    )
    return joined.withColumn("reason", reason).withColumn("matched", found & name_ok)


def enrich_events(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per distinct (job name, run id) of valid events: matched, and the
    current snapshot's seq and snapshot id when it matched."""
    valid = (
        read_events(deliveries)
        .where(matches_pattern() & keys_present())
        .select("job_name", "job_run_id")
        .distinct()
    )
    current = read_run_snapshots(snapshots).select(
        F.col("job_run_id").alias("cur_id"),
        F.try_variant_get(F.try_parse_json("payload"), "$.JobName", "variant").alias("cur_name_v"),
        "seq",
        "snapshot_id",
    )
    current = current.withColumn("cur_name", J.text_only(F.col("cur_name_v"))).drop("cur_name_v")
    joined = valid.join(
        current,
        (F.col("job_run_id") == F.col("cur_id")) & (F.col("job_name") == F.col("cur_name")),
        "left",
    )
    matched = F.col("cur_id").isNotNull()
    return joined.select(
        "job_name",
        "job_run_id",
        matched.alias("matched"),
        F.when(matched, F.col("seq")).alias("seq"),
        F.when(matched, F.col("snapshot_id")).alias("snapshot_id"),
    )


def unmatched_events(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Valid events whose run cannot be looked up: unknown run id, or a run id
    known under another job name. One row per delivery id."""
    valid = read_events(deliveries).where(matches_pattern() & keys_present())
    current = read_run_snapshots(snapshots).select(
        F.col("job_run_id").alias("cur_id"),
        J.text_only(F.try_variant_get(F.try_parse_json("payload"), "$.JobName", "variant")).alias("cur_name"),
    )
    joined = valid.join(current, F.col("job_run_id") == F.col("cur_id"), "left")
    unmatched = joined.where(~F.col("cur_name").eqNullSafe(F.col("job_name")) | F.col("cur_id").isNull())
    reason = F.when(F.col("cur_id").isNull(), F.lit("unknown_run")).otherwise(F.lit("name_mismatch"))
    rows = unmatched.select(
        "delivery_id",
        "job_name",
        "job_run_id",
        reason.alias("reason"),
        F.when(F.col("cur_id").isNotNull(), F.col("cur_name")).alias("snapshot_job_name"),
        "received_at",
    )
    # A delivery id repeated with different bodies keeps its first receipt.
    return (
        rows.groupBy("delivery_id")
        .agg(F.min_by(F.struct("job_name", "job_run_id", "reason", "snapshot_job_name"), F.struct("received_at", "job_run_id")).alias("r"))
        .select("delivery_id", "r.*")
    )


def stale_state_events(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Accepted-by-lookup events whose announced state differs from the run's
    current state: the stored state, not the event's, is what counts."""
    rows = looked_up_events(deliveries, snapshots).where(
        F.col("matched") & F.col("state").isNotNull() & ~F.col("state").eqNullSafe(F.col("cur_job_state"))
    )
    return (
        rows.groupBy("delivery_id")
        .agg(
            F.min_by(
                F.struct("job_run_id", F.col("state").alias("event_state"), F.col("cur_job_state").alias("current_state")),
                F.struct("received_at", "job_run_id"),
            ).alias("r")
        )
        .select("delivery_id", "r.*")
    )


def ingest_rejects_by_reason(deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Events per UTC receipt day and ingest outcome (repeats counted)."""
    return (
        looked_up_events(deliveries, snapshots)
        .groupBy(utc_date(F.col("received_at")).alias("day"), "reason")
        .agg(F.count("*").alias("events"))
    )


def dedupe_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per delivery id: its first receipt, body unchanged."""
    return (
        deliveries.groupBy("delivery_id")
        .agg(F.min_by(F.struct("received_at", "body"), F.struct("received_at", "body")).alias("r"))
        .select("delivery_id", "r.received_at", "r.body")
    )


def duplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Delivery ids seen more than once, with counts and receipt span."""
    return (
        deliveries.groupBy("delivery_id")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("body").alias("distinct_bodies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .where(F.col("deliveries") > 1)
    )
