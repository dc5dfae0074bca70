"""Normalising exported run snapshots into typed run rows, and checks on them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.fields import MAPPED_KEYS, RUN_FIELDS, Field, coerce_members, field_columns, payload_members
from runledger.functions import json as J
from runledger.sources.tables import fence
from runledger.sources.snapshots import latest_per_run, read_run_snapshots, with_payload


def coerce_snapshots(snapshots: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Every snapshot whose payload is a JSON object, with typed field columns
    and ``violations`` (sorted codes; empty means storable). Repeats kept."""
    parsed = with_payload(snapshots).where(F.col("doc").isNotNull())
    first, second = payload_members(F.col("doc"), fields)
    members = parsed.select(
        "snapshot_id", "seq", "captured_at", J.member(F.col("doc"), "$.Id").alias("_id_v"),
        J.member(F.col("doc"), "$.JobName").alias("_name_v"), *first
    ).select("*", *J.describe("_id"), *J.describe("_name"), *second)
    values, violations = coerce_members(fields)
    coerced = members.select(
        "snapshot_id",
        "seq",
        "captured_at",
        J.text_only(J.JsonValue.columns("_id")).alias("run_key"),
        J.text_only(J.JsonValue.columns("_name")).alias("name_key"),
        *values,
        violations.alias("violations"),
    )
    # Filters on the coerced columns (violations, run key) stay above this
    # point instead of repeating the coercion inside the filter.
    return fence(coerced)


def normalize_runs(snapshots: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Map and coerce the payload keys of every snapshot into typed columns."""
    return coerce_snapshots(snapshots, fields).select("snapshot_id", "seq", *field_columns(fields))


def check_run_constraints(snapshots: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Per coerced snapshot row, the codes of the table constraints it breaks."""
    return coerce_snapshots(snapshots, fields).select("snapshot_id", "job_run_id", "violations")


def current_coerced_runs(snapshots: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """The current snapshot of each run (highest seq, then snapshot_id),
    coerced, with its violations. Keyed by ``run_key`` (the payload's text Id).

    Payloads are parsed once and only the typed columns cross the shuffle,
    not the raw JSON with its unmapped keys."""
    keyed = coerce_snapshots(snapshots, fields).where(F.col("run_key").isNotNull())
    return latest_per_run(keyed, "run_key")


def payload_key_inventory(snapshots: DataFrame) -> DataFrame:
    """Top-level payload keys: in how many payloads, how often null, mapped or not."""
    entries = with_payload(snapshots).select(
        F.explode(F.try_variant_get(F.col("doc"), "$", "map<string,variant>")).alias("key_name", "value")
    )
    return entries.groupBy("key_name").agg(
        F.count("*").alias("rows"),
        F.count_if(F.schema_of_variant("value") == F.lit("VOID")).alias("null_rows"),
    ).withColumn("mapped", F.col("key_name").isin(MAPPED_KEYS))


def snapshot_seq_conflicts(snapshots: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """(run, seq) pairs whose snapshots carry more than one coerced content."""
    coerced = normalize_runs(snapshots, fields).where(F.col("job_run_id").isNotNull())
    content = F.struct(*[F.col(c) for c in field_columns(fields)])
    return (
        coerced.groupBy("job_run_id", "seq")
        .agg(F.count_distinct(content).alias("versions"))
        .where(F.col("versions") > 1)
    )


def job_renames(stored: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Stored runs whose current snapshot names another job."""
    current = read_run_snapshots(snapshots).select(
        "job_run_id",
        J.text_or_json(J.member(J.parse_object(F.col("payload")), "$.JobName")).alias("current_name"),
    )
    return (
        stored.select("job_run_id", F.col("job_name").alias("stored_name"))
        .join(current, "job_run_id")
        .where(~F.col("stored_name").eqNullSafe(F.col("current_name")))
    )
