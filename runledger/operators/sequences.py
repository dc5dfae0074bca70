"""Per-job scans over runs in start order: failure streaks, recovery times
and outcome flips.

A job may own a large share of all runs, so no step puts a whole job in one
task. Runs are cut into (job, start hour) buckets: order-dependent values are
computed inside each bucket with a window, and the carry from earlier
buckets comes from a per-bucket summary (one row per job and hour) scanned
with a small window over the job's hours. Only those summaries are joined
back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators.metrics import is_failure, is_success
from runledger.schema import FAILED, SUCCEEDED



def _order() -> list[Column]:
    """Start order of a job's runs: started_on, then run id."""
    return [F.col("started_on"), F.col("job_run_id")]


def hour_bucket(ts: Column) -> Column:
    """Hours since the epoch: the (job, hour) slices ordered scans work in."""
    return F.floor(F.unix_micros(ts) / F.lit(3_600_000_000))


def _ordered_runs(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("started_on").isNotNull()).withColumn("_bucket", hour_bucket(F.col("started_on")))


def _bucket_window() -> Window:
    return Window.partitionBy("job_name", "_bucket").orderBy(*_order())


def _buckets_window() -> Window:
    return Window.partitionBy("job_name").orderBy("_bucket")


def running_count_before(rows: DataFrame, flag: Column, name: str) -> DataFrame:
    """Adds ``name``: how many earlier runs of the same job (in start order)
    have ``flag`` true. Computed per (job, hour) plus a carry over hours."""
    rows = rows.withColumn("_flag", F.when(flag, 1).otherwise(0))
    local = F.coalesce(
        F.sum("_flag").over(_bucket_window().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    rows = rows.withColumn("_local", local)
    per_bucket = rows.groupBy("job_name", "_bucket").agg(F.sum("_flag").alias("_n"))
    carry = per_bucket.select(
        "job_name",
        "_bucket",
        F.coalesce(
            F.sum("_n").over(_buckets_window().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_carry"),
    )
    return (
        rows.join(carry, ["job_name", "_bucket"])
        .withColumn(name, F.col("_carry") + F.col("_local"))
        .drop("_flag", "_local", "_carry")
    )


def failure_streaks(runs: DataFrame) -> DataFrame:
    """Current and longest streak of consecutive FAILED runs per job.

    A failed run's streak is identified by how many non-failed runs precede
    it; the streak that ends at the job's last run carries the job's total
    non-failed count.
    """
    ordered = _ordered_runs(runs).select("job_name", "job_run_id", "started_on", "job_state", "_bucket")
    keyed = running_count_before(ordered, ~is_failure(), "_streak")
    streaks = (
        keyed.where(is_failure())
        .groupBy("job_name", "_streak")
        .agg(F.count("*").alias("length"), F.min_by("started_on", F.struct(*_order())).alias("start"))
    )
    totals = ordered.groupBy("job_name").agg(F.count_if(~is_failure()).alias("_non_failed"))
    per_job = streaks.join(totals, "job_name").groupBy("job_name").agg(
        F.coalesce(F.max(F.when(F.col("_streak") == F.col("_non_failed"), F.col("length"))), F.lit(0))
        .cast("bigint")
        .alias("current_streak"),
        F.max("length").alias("longest_streak"),
        F.max_by("start", F.struct(F.col("length"), -F.col("_streak"))).alias("longest_streak_start"),
    )
    return per_job


def time_to_recover(runs: DataFrame) -> DataFrame:
    """Per job: failed runs, how many were followed by a success, and the mean
    and largest time from a failed run's start to the next success's start."""
    ordered = _ordered_runs(runs).select("job_name", "job_run_id", "started_on", "job_state", "_bucket")
    success_time = F.when(is_success(), F.col("started_on"))
    # Backwards in time, the success met last is the next one; such a frame grows row by row.
    backwards = Window.partitionBy("job_name", "_bucket").orderBy(*[c.desc() for c in _order()])
    later_in_bucket = F.last(success_time, ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, -1)
    )
    per_bucket = ordered.groupBy("job_name", "_bucket").agg(
        F.min(success_time).alias("_first_success")
    )
    later_bucket = per_bucket.select(
        "job_name",
        "_bucket",
        F.last("_first_success", ignorenulls=True)
        .over(Window.partitionBy("job_name").orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1))
        .alias("_next_bucket_success"),
    )
    failed = (
        ordered.withColumn("_next_in_bucket", later_in_bucket)
        .where(is_failure())
        .join(later_bucket, ["job_name", "_bucket"])
        .withColumn("_next", F.coalesce("_next_in_bucket", "_next_bucket_success"))
    )
    seconds = (F.unix_micros("_next") - F.unix_micros("started_on")) / F.lit(1_000_000.0)
    return failed.groupBy("job_name").agg(
        F.count("*").alias("failed_runs"),
        F.count("_next").alias("recovered_runs"),
        F.avg(seconds).alias("avg_recovery_seconds"),
        F.max(seconds).cast("double").alias("max_recovery_seconds"),
    )


def flapping_jobs(runs: DataFrame) -> DataFrame:
    """Jobs whose consecutive decided runs (SUCCEEDED or FAILED) change outcome."""
    decided = (
        _ordered_runs(runs)
        .where(F.col("job_state").isin(SUCCEEDED, FAILED))
        .select("job_name", "job_run_id", "started_on", "job_state", "_bucket")
    )
    prev = F.lag("job_state").over(_bucket_window())
    inner = decided.withColumn(
        "_flip", F.when(prev.isNotNull() & (prev != F.col("job_state")), 1).otherwise(0)
    )
    per_bucket = inner.groupBy("job_name", "_bucket").agg(
        F.count("*").alias("_runs"),
        F.sum("_flip").alias("_flips"),
        F.min_by("job_state", F.struct(*_order())).alias("_first"),
        F.max_by("job_state", F.struct(*_order())).alias("_last"),
    )
    prev_last = F.lag("_last").over(_buckets_window())
    boundary = F.when(prev_last.isNotNull() & (prev_last != F.col("_first")), 1).otherwise(0)
    per_job = (
        per_bucket.withColumn("_boundary", boundary)
        .groupBy("job_name")
        .agg(
            F.sum("_runs").cast("bigint").alias("decided_runs"),
            (F.sum("_flips") + F.sum("_boundary")).cast("bigint").alias("flips"),
        )
    )
    return per_job.where(F.col("flips") > 0)
