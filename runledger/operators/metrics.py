"""The per-job reliability report and what derives from it.

``job_metrics`` is one aggregation over the trailing window: counts, the
exact rounded mean duration and the latest run's fields, all in a single
``groupBy(job_name)``. Partial aggregation runs before the shuffle, so a job
that owns a large share of the runs sends one partial row per map task, not
its runs. The latest run is picked with ``max_by`` over a (started_on,
job_run_id) struct so its state, time and error come from one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators.skew import join_one_per_key
from runledger.functions.format import format_rate, rounded_mean
from runledger.functions.time import instant, trailing_window
from runledger.schema import FAILED, METRICS_COLUMNS, SUCCEEDED

DEFAULT_AS_OF = "2024-03-08 07:00:00"
DEFAULT_DAYS = 7


def is_success() -> Column:
    return F.coalesce(F.col("job_state") == F.lit(SUCCEEDED), F.lit(False))


def is_failure() -> Column:
    return F.coalesce(F.col("job_state") == F.lit(FAILED), F.lit(False))


def latest_key() -> Column:
    """Order of 'latest': greatest started_on, ties to the greatest run id."""
    return F.struct("started_on", "job_run_id")


def filter_trailing_window(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Runs of the report window: started at or after ``as_of - days``; no
    upper bound (future-dated runs are kept)."""
    return runs.where(trailing_window(F.col("started_on"), as_of, days))


def metric_aggregates(last_error: str = "latest") -> list[Column]:
    """Aggregate columns of the report for one group of runs.

    ``last_error`` is ``"latest"`` (the error of the latest run, blanked by a
    later success) or ``"failed"`` (the error of the latest failed run).
    """
    latest = F.max_by(F.struct("job_state", "started_on", "error_message"), latest_key())
    aggs = [
        F.count("*").alias("total_runs"),
        F.count_if(is_success()).alias("success_count"),
        F.count_if(is_failure()).alias("failure_count"),
        latest.alias("_latest"),
        rounded_mean(F.col("execution_time_seconds")).alias("avg_execution_time_seconds"),
    ]
    if last_error == "failed":
        aggs.append(
            F.max_by(F.col("error_message"), F.when(is_failure(), latest_key())).alias("_failed_error")
        )
    elif last_error != "latest":
        raise ValueError("last_error must be 'latest' or 'failed'")
    return aggs


def metric_columns(last_error: str = "latest") -> list[Column]:
    error = F.col("_latest.error_message") if last_error == "latest" else F.col("_failed_error")
    return [
        F.col("job_name"),
        F.col("total_runs"),
        F.col("success_count"),
        F.col("failure_count"),
        F.col("_latest.job_state").alias("last_run_state"),
        F.col("_latest.started_on").alias("last_run_time"),
        F.col("avg_execution_time_seconds"),
        error.alias("last_error_message"),
    ]


def report_order() -> list[Column]:
    return [F.col("failure_count").desc(), F.col("total_runs").desc(), F.col("job_name").asc()]


def job_metrics(
    runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS, last_error: str = "latest"
) -> DataFrame:
    """Per-job reliability over the trailing window, most-failed first.

    Job names are exact text. Success and failure counts match states
    exactly (case-sensitive); other states count only in the total.
    """
    window_runs = filter_trailing_window(runs, as_of, days)
    return (
        window_runs.groupBy("job_name")
        .agg(*metric_aggregates(last_error))
        .select(*metric_columns(last_error))
        .orderBy(*report_order())
    )


def latest_run_per_job(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Each job's latest-started run of the window, all fields from that run."""
    latest = F.max_by(
        F.struct("job_run_id", "job_state", "started_on", "error_message"), latest_key()
    )
    return (
        filter_trailing_window(runs, as_of, days)
        .groupBy("job_name")
        .agg(latest.alias("l"))
        .select(
            "job_name",
            F.col("l.job_run_id").alias("job_run_id"),
            F.col("l.job_state").alias("last_run_state"),
            F.col("l.started_on").alias("last_run_time"),
            F.col("l.error_message").alias("last_error_message"),
        )
    )


def attach_latest_run(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Every window run with its job's latest run (many-to-one).

    The latest run per job is a partial-then-final aggregate; the join back to
    the runs deals those of a job over several tasks.
    """
    window_runs = filter_trailing_window(runs, as_of, days)
    latest = (
        window_runs.groupBy("job_name")
        .agg(F.max_by(F.struct("job_run_id", "job_state", "started_on"), latest_key()).alias("l"))
        .select(
            "job_name",
            F.col("l.job_run_id").alias("last_run_id"),
            F.col("l.job_state").alias("last_run_state"),
            F.col("l.started_on").alias("last_run_time"),
        )
    )
    rows = window_runs.select("job_run_id", "job_name", "job_state")
    return join_one_per_key(rows, latest, "job_name", F.col("job_run_id")).select(
        "job_run_id", "job_name", "job_state", "last_run_id", "last_run_state", "last_run_time"
    )


def last_failure_message(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per job of the window: error and start of its latest FAILED run."""
    failed = F.max_by(F.struct("error_message", "started_on"), F.when(is_failure(), latest_key()))
    return (
        filter_trailing_window(runs, as_of, days)
        .groupBy("job_name")
        .agg(failed.alias("f"))
        .select(
            "job_name",
            F.col("f.error_message").alias("last_failure_message"),
            F.col("f.started_on").alias("last_failure_time"),
        )
    )


def fleet_summary(metrics: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row: totals over the metric rows, success rate (a ratio of sums)
    and the number of jobs. Zeros when there are no rows."""
    totals = metrics.agg(
        F.coalesce(F.sum("total_runs"), F.lit(0)).cast("bigint").alias("total_runs"),
        F.coalesce(F.sum("success_count"), F.lit(0)).cast("bigint").alias("successful_runs"),
        F.coalesce(F.sum("failure_count"), F.lit(0)).cast("bigint").alias("failed_runs"),
        F.count("*").alias("distinct_jobs"),
    )
    return summary_columns(totals, F.lit(instant(as_of).date()))


def summary_columns(totals: DataFrame, report_date: Column) -> DataFrame:
    rate = F.coalesce(
        F.try_divide(F.col("successful_runs").cast("double"), F.col("total_runs").cast("double")) * 100.0,
        F.lit(0.0),
    )
    return totals.select(
        report_date.cast("date").alias("report_date"),
        "total_runs",
        "successful_runs",
        "failed_runs",
        rate.alias("success_rate"),
        format_rate(rate).alias("success_rate_text"),
        "distinct_jobs",
    )


def top_columns(rank: Column) -> list[Column | str]:
    return [rank.cast("int").alias("rank"), "job_name", "total_runs", "success_count", "failure_count", "last_run_state"]


def top_failed_jobs(metrics: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` jobs in report order, with their 1-based rank."""
    top = metrics.orderBy(*report_order()).limit(k)
    # ``top`` holds at most k rows, so numbering it in one partition is cheap.
    return top.select(*top_columns(F.row_number().over(Window.orderBy(*report_order()))))


def rank_jobs_by_failures(metrics: DataFrame) -> DataFrame:
    """Every job with its unique, gapless rank in report order."""
    from runledger.operators.ordinal import with_ordinal

    ranked = with_ordinal(
        metrics.select("job_name", "failure_count", "total_runs"),
        [F.col("failure_count").desc(), F.col("total_runs").desc(), F.col("job_name").asc()],
        "rank",
    )
    return ranked.select(F.col("rank").cast("int").alias("rank"), "job_name", "failure_count", "total_runs")


def recently_recorded_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most recently written runs (ties to the greatest run id)."""
    order = [F.col("recorded_at").desc(), F.col("job_run_id").desc()]
    top = runs.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "job_run_id",
        "job_name",
        "job_state",
        "recorded_at",
    )


def success_rate_by_job(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Per job of the window: runs, successes and successes / runs * 100."""
    return (
        filter_trailing_window(runs, as_of, days)
        .groupBy("job_name")
        .agg(F.count("*").alias("total_runs"), F.count_if(is_success()).alias("success_count"))
        .withColumn("success_rate", F.col("success_count") / F.col("total_runs") * 100.0)
    )
