"""Run versions over time, and the run table held against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS, field_columns
from runledger.functions.time import ts_lit
from runledger.operators.runs import coerce_snapshots, current_coerced_runs

COLUMNS = field_columns(RUN_FIELDS)
VALUES = [c for c in COLUMNS if c != "job_run_id"]


def run_state_history(coerced: DataFrame) -> DataFrame:
    """Every version of each run that was ever current, with its period.

    ``coerced`` are coerced snapshots. A version is current from its first
    capture until a higher one is captured; one captured no earlier than a
    higher one never was. Versions that the run table refuses do not count.
    """
    captured = (
        coerced.where(F.size("violations") == 0)
        .groupBy("job_run_id", "seq")
        .agg(F.min_by(F.struct("captured_at", *VALUES), F.struct("captured_at", -F.col("snapshot_id"))).alias("v"))
        .select("job_run_id", "seq", "v.*")
    )
    in_time = Window.partitionBy("job_run_id").orderBy("captured_at", F.desc("seq"))
    best = F.max("seq").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    current = captured.withColumn("best", best).where(F.col("best").isNull() | (F.col("seq") > F.col("best")))
    return current.select(
        "job_run_id",
        "seq",
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(in_time).alias("valid_to"),
        *VALUES,
    )


def write_run_history(snapshots: DataFrame, history_path: str, refused_path: str) -> DataFrame:
    """Write the history and, apart from it, the refused versions with what is
    wrong with them; returns the history as written."""
    coerced = coerce_snapshots(snapshots).persist()  # decoding is the costly part, and both tables need it
    try:
        refused = coerced.where(F.size("violations") > 0).select("snapshot_id", "job_run_id", "seq", "captured_at", "violations")
        refused.distinct().write.parquet(refused_path)
        run_state_history(coerced).write.parquet(history_path)
    finally:
        coerced.unpersist()
    return snapshots.sparkSession.read.parquet(history_path)


def reconcile_run_table(stored: DataFrame, snapshots: DataFrame, as_of) -> DataFrame:
    """Runs that the table lacks or holds otherwise than the job service did at
    ``as_of``, with the columns that differ."""
    known = current_coerced_runs(snapshots.where(F.col("captured_at") < ts_lit(as_of)))
    records = known.where(F.size("violations") == 0).select("job_run_id", *[F.col(c).alias(f"now_{c}") for c in [*VALUES, "seq"]])
    both = records.join(stored.select("job_run_id", "id", "seq", *VALUES), "job_run_id", "left")
    differing = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"now_{c}")), F.lit(c)) for c in sorted(VALUES)])
    )
    finding = (
        F.when(F.col("id").isNull(), "missing")
        .when(F.col("seq") < F.col("now_seq"), "outdated")
        .when(F.col("seq") > F.col("now_seq"), "ahead")
        .when(F.size("differing_columns") > 0, "different")
    )
    found = both.withColumn("differing_columns", differing).withColumn("finding", finding).where("finding IS NOT NULL")
    return found.select(
        "job_run_id",
        "finding",
        F.when(F.col("finding") == "missing", F.array().cast("array<string>")).otherwise(F.col("differing_columns")).alias("differing_columns"),
    )
