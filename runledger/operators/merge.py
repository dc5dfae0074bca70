"""Upsert of coerced run versions into the run table, and surrogate ids.

Plain Parquet has no MERGE, so the upsert is a pure function from (stored
table, updates) to the next table version:

* updates are reduced to one row per run (highest ``seq``);
* stored rows take their update when its ``seq`` is at least the stored one
  (the whole row is replaced, NULLs and job name included), else stay;
* runs only in the updates are inserted and numbered after the largest
  stored id, in run id order.

When the reduced updates are small (their size is measured, not assumed)
they are broadcast, so the stored table streams through map tasks without
being shuffled; otherwise both sides are hash-partitioned by run id.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runledger.functions.time import ts_lit
from runledger.operators.ordinal import with_ordinal
from runledger.session import reliable_checkpoint
from runledger.sources.runs import conform

BROADCAST_CONF = "spark.runledger.upsertBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
KEPT_COLUMNS = ("id", "recorded_at")

OUTCOME_INSERTED = "inserted"
OUTCOME_REPLACED = "replaced"
OUTCOME_REPLAYED = "replayed"
OUTCOME_KEPT = "kept"
OUTCOME_UNTOUCHED = "untouched"


def batch_time_column(batch_time: str | datetime | Column | None) -> Column:
    if batch_time is None:
        return F.current_timestamp()
    if isinstance(batch_time, Column):
        return batch_time.cast("timestamp")
    return ts_lit(batch_time)


def reduce_updates(updates: DataFrame, columns: list[str]) -> DataFrame:
    """One update per run id: the highest ``seq`` (ties have equal content;
    ``snapshot_id`` breaks them when present)."""
    order = [F.col("seq")]
    if "snapshot_id" in updates.columns:
        order.append(F.col("snapshot_id"))
    best = F.max_by(F.struct(*[c for c in columns if c != "job_run_id"]), F.struct(*order))
    return updates.groupBy("job_run_id").agg(best.alias("u")).select("job_run_id", "u.*")


def _estimated_bytes(df: DataFrame) -> int:
    sizes = [F.coalesce(F.length(c), F.lit(0)) for c in ("job_name", "job_run_id", "job_state", "error_message")]
    row = df.agg(F.count("*").alias("n"), F.sum(sum(sizes[1:], sizes[0])).alias("text")).first()
    return int(row["n"]) * 96 + int(row["text"] or 0)


def upsert_with_outcome(
    stored: DataFrame,
    updates: DataFrame,
    batch_time: str | datetime | Column | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """The next table version, with ``outcome`` per run: inserted, replaced
    (higher seq), replayed (same seq), kept (older update refused) or
    untouched (no update)."""
    spark = stored.sparkSession
    columns = [c for c in stored.columns if c not in KEPT_COLUMNS]
    recorded = batch_time_column(batch_time)
    reduced = reliable_checkpoint(reduce_updates(updates, columns))
    limit = broadcast_bytes
    if limit is None:
        limit = int(spark.conf.get(BROADCAST_CONF, str(DEFAULT_BROADCAST_BYTES)))
    small = _estimated_bytes(reduced) <= limit
    upd = reduced.select(*[F.col(c).alias(f"u_{c}") for c in columns])
    upd_side = F.broadcast(upd) if small else upd

    existing = stored.join(upd_side, F.col("job_run_id") == F.col("u_job_run_id"), "left")
    has_update = F.col("u_job_run_id").isNotNull()
    apply = has_update & (F.col("seq").isNull() | (F.col("u_seq") >= F.col("seq")))
    outcome = (
        F.when(~has_update, F.lit(OUTCOME_UNTOUCHED))
        .when(~apply, F.lit(OUTCOME_KEPT))
        .when(F.col("u_seq") == F.col("seq"), F.lit(OUTCOME_REPLAYED))
        .otherwise(F.lit(OUTCOME_REPLACED))
    )
    kept_or_replaced = existing.select(
        F.col("id"),
        *[F.when(apply, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c) for c in columns if c != "seq"],
        F.when(apply, recorded).otherwise(F.col("recorded_at")).alias("recorded_at"),
        F.when(apply, F.col("u_seq")).otherwise(F.col("seq")).alias("seq"),
        outcome.alias("outcome"),
    )

    stored_keys = stored.select("job_run_id")
    if small:
        stored_keys = stored_keys.join(
            F.broadcast(reduced.select("job_run_id")), "job_run_id", "left_semi"
        )
    new_rows = reduced.join(stored_keys, "job_run_id", "left_anti")
    max_id = stored.agg(F.max("id")).first()[0] or 0
    numbered = with_ordinal(new_rows, [F.col("job_run_id").asc()], "_ordinal")
    inserted = numbered.select(
        (F.lit(int(max_id)) + F.col("_ordinal")).cast("bigint").alias("id"),
        *[F.col(c) for c in columns if c != "seq"],
        recorded.alias("recorded_at"),
        F.col("seq"),
        F.lit(OUTCOME_INSERTED).alias("outcome"),
    )
    return kept_or_replaced.unionByName(inserted)


def upsert_runs(
    stored: DataFrame,
    updates: DataFrame,
    batch_time: str | datetime | Column | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Merge coerced run versions into the stored table by run id; see module
    docs. Replaying the same updates changes only ``recorded_at``."""
    return conform(upsert_with_outcome(stored, updates, batch_time, broadcast_bytes))


def outcome_counts(with_outcome: DataFrame) -> DataFrame:
    return with_outcome.groupBy("outcome").agg(F.count("*").alias("runs"))


def assign_run_ids(stored: DataFrame, new_ids: DataFrame) -> DataFrame:
    """Ids for stored runs (kept) and new run ids (numbered after the largest
    stored id, in binary run id order). ``new_ids`` has column job_run_id."""
    keep = stored.select("job_run_id", "id", F.lit(False).alias("is_new"))
    fresh = new_ids.select("job_run_id").distinct().join(stored.select("job_run_id"), "job_run_id", "left_anti")
    max_id = stored.agg(F.max("id")).first()[0] or 0
    numbered = with_ordinal(fresh, [F.col("job_run_id").asc()], "_ordinal")
    added = numbered.select(
        "job_run_id", (F.lit(int(max_id)) + F.col("_ordinal")).cast("bigint").alias("id"), F.lit(True).alias("is_new")
    )
    return keep.unionByName(added)
