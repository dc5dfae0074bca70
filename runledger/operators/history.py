"""Trend and audit reports over the whole run table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.format import rounded_mean, utc_date, utc_hour, utc_weekday
from runledger.functions.time import instant, trailing_window, ts_lit
from runledger.operators.metrics import DEFAULT_AS_OF, DEFAULT_DAYS, is_failure, is_success
from runledger.schema import ACTIVE_STATES, FINAL_STATES


def week_over_week_failures(runs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Failures per job in [as_of - 7d, as_of) against [as_of - 14d, as_of - 7d)."""
    t = instant(as_of)
    this_start, last_start = t - timedelta(days=7), t - timedelta(days=14)
    started = F.col("started_on")
    in_range = runs.where((started >= ts_lit(last_start)) & (started < ts_lit(t)))
    this_week = started >= ts_lit(this_start)
    return (
        in_range.groupBy("job_name")
        .agg(
            F.count_if(is_failure() & this_week).alias("failures_this_week"),
            F.count_if(is_failure() & ~this_week).alias("failures_last_week"),
        )
        .withColumn("change", F.col("failures_this_week") - F.col("failures_last_week"))
    )


def new_jobs_in_window(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Jobs whose first ever (non-NULL) start lies in the report window."""
    first = runs.where(F.col("started_on").isNotNull()).groupBy("job_name").agg(
        F.min("started_on").alias("first_run_time")
    )
    return first.where(trailing_window(F.col("first_run_time"), as_of, days))


def silent_jobs(runs: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Jobs with a run in the previous seven days and none since."""
    t = instant(as_of)
    quiet_since, prev_start = t - timedelta(days=7), t - timedelta(days=14)
    started = F.col("started_on")
    prev_week = (started >= ts_lit(prev_start)) & (started < ts_lit(quiet_since))
    per_job = runs.where(started.isNotNull()).groupBy("job_name").agg(
        F.count_if(prev_week).alias("_prev"), F.max("started_on").alias("last_run_time")
    )
    return per_job.where((F.col("_prev") > 0) & (F.col("last_run_time") < ts_lit(quiet_since))).select(
        "job_name", "last_run_time"
    )


def job_daily_stats(runs: DataFrame) -> DataFrame:
    """Per job and UTC start date: runs, successes, failures, mean duration."""
    return (
        runs.where(F.col("started_on").isNotNull())
        .groupBy("job_name", utc_date(F.col("started_on")).alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.count_if(is_success()).alias("successes"),
            F.count_if(is_failure()).alias("failures"),
            rounded_mean(F.col("execution_time_seconds")).alias("avg_execution_time_seconds"),
        )
    )


def hourly_failure_profile(runs: DataFrame) -> DataFrame:
    """Runs and failures by ISO weekday and hour of the UTC start."""
    return (
        runs.where(F.col("started_on").isNotNull())
        .groupBy(
            utc_weekday(F.col("started_on")).cast("int").alias("weekday"),
            utc_hour(F.col("started_on")).cast("int").alias("hour"),
        )
        .agg(F.count("*").alias("runs"), F.count_if(is_failure()).alias("failures"))
        .withColumn("failure_rate", F.col("failures") / F.col("runs"))
    )


def capacity_usage_per_job(runs: DataFrame) -> DataFrame:
    """Per job and UTC start date: billed capacity-seconds and capacity x duration."""
    both = F.col("max_capacity").isNotNull() & F.col("execution_time_seconds").isNotNull()
    return (
        runs.where(F.col("started_on").isNotNull())
        .groupBy("job_name", utc_date(F.col("started_on")).alias("day"))
        .agg(
            F.count("*").alias("runs"),
            F.sum("dpu_seconds").cast("decimal(38,4)").alias("dpu_seconds"),
            F.sum(F.when(both, F.col("max_capacity") * F.col("execution_time_seconds")))
            .cast("decimal(38,4)")
            .alias("capacity_seconds"),
        )
    )


def run_table_anomalies(runs: DataFrame) -> DataFrame:
    """One row per stored run and contradiction found in it."""
    state = F.col("job_state")
    issues = F.array_compact(
        F.array(
            F.when(F.col("started_on").isNull(), F.lit("no_start")),
            F.when(F.col("completed_on") < F.col("started_on"), F.lit("ends_before_start")),
            F.when(state.isin(FINAL_STATES) & F.col("completed_on").isNull(), F.lit("final_without_end")),
            F.when(state.isin(ACTIVE_STATES) & F.col("completed_on").isNotNull(), F.lit("active_with_end")),
            F.when(state != F.upper(state), F.lit("state_not_upper")),
            F.when(F.col("execution_time_seconds") < 0, F.lit("negative_duration")),
        )
    )
    return runs.select("job_run_id", F.explode(issues).alias("issue"))


def stuck_runs(runs: DataFrame, as_of="2024-03-10 00:00:00", threshold_hours: float = 24) -> DataFrame:
    """Runs without an end, in an active state, started long enough ago."""
    t = instant(as_of)
    limit = t - timedelta(hours=threshold_hours)
    hours = (F.lit(int(t.timestamp() * 1_000_000)) - F.unix_micros("started_on")) / F.lit(3_600_000_000.0)
    return runs.where(
        F.col("completed_on").isNull()
        & F.col("job_state").isin(ACTIVE_STATES)
        & (F.col("started_on") <= ts_lit(limit))
    ).select("job_run_id", "job_name", "job_state", "started_on", hours.alias("running_hours"))
