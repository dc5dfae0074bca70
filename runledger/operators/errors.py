"""Error message reports: most frequent texts, templates and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.format import mask_digits
from runledger.operators.metrics import DEFAULT_AS_OF, DEFAULT_DAYS, filter_trailing_window, is_failure


def _with_error(runs: DataFrame) -> DataFrame:
    return runs.where(F.col("error_message").isNotNull() & (F.col("error_message") != ""))


def top_error_messages(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS, k: int = 20) -> DataFrame:
    """The ``k`` most frequent exact error texts of the window, with the jobs
    hitting each and when it was last seen."""
    per_message = (
        _with_error(filter_trailing_window(runs, as_of, days))
        .groupBy("error_message")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("job_name").alias("jobs"),
            F.max("started_on").alias("last_seen"),
        )
    )
    order = [F.col("occurrences").desc(), F.col("error_message").asc()]
    top = per_message.orderBy(*order).limit(k)
    # At most k rows remain, so the numbering window is bounded.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "error_message",
        "occurrences",
        "jobs",
        "last_seen",
    )


def error_templates(runs: DataFrame) -> DataFrame:
    """Runs with an error, with ``template`` = message with digit runs masked."""
    return _with_error(runs).withColumn("template", mask_digits(F.col("error_message")))


def error_message_templates(runs: DataFrame) -> DataFrame:
    """Per template: runs, distinct jobs and FAILED runs."""
    return error_templates(runs).groupBy("template").agg(
        F.count("*").alias("runs"),
        F.count_distinct("job_name").alias("jobs"),
        F.count_if(is_failure()).alias("failed_runs"),
    )


def approx_top_errors(runs: DataFrame, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Heavy-hitter error templates with bounded memory.

    A summary of ``tracked`` templates gives estimates that are off by at most
    3.5 / ``tracked`` of all N runs. Templates that may have fewer than
    N / (10 k) runs are left out.
    """
    summary = error_templates(runs).agg(F.count("*").alias("n"), F.expr(f"approx_top_k(template, {k}, {tracked})").alias("top"))
    estimates = summary.select("n", F.inline("top").alias("template", "runs"))
    return (
        estimates.where(F.col("runs") >= F.col("n") * (1 / (10 * k) + 3.5 / tracked))
        .select("template", F.col("runs").cast("double").alias("runs"))
        .orderBy(F.col("runs").desc(), F.col("template"))
    )
