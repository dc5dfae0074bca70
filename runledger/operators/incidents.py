"""Failures seen together: incidents across jobs, and chains of retries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.operators.components import connected_components
from runledger.operators.errors import error_templates
from runledger.operators.metrics import is_failure
from runledger.operators.sequences import hour_bucket
from runledger.schema import SUCCEEDED


def failure_incidents(runs: DataFrame, gap_minutes: int = 15) -> DataFrame:
    """Failures of one error template, each at most ``gap_minutes`` after the
    one before, with their span, number and distinct jobs.

    Failures in one slice of ``gap_minutes`` always belong together, so only a
    row per template and slice is ordered, however frequent the template is.
    """
    gap = gap_minutes * 60_000_000
    failed = (
        error_templates(runs.where(is_failure()))
        .withColumn("at", F.coalesce("completed_on", "started_on"))
        .where(F.col("at").isNotNull())
        .withColumn("slice", F.floor(F.unix_micros("at") / F.lit(gap)))
    )
    slices = failed.groupBy("template", "slice").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("failures")
    )
    in_time = Window.partitionBy("template").orderBy("slice")
    quiet = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_time))
    begins = slices.withColumn("begins", F.when(quiet.isNull() | (quiet > gap), F.col("first")))
    placed = begins.withColumn("first_failure", F.last("begins", ignorenulls=True).over(in_time))
    spans = placed.groupBy("template", "first_failure").agg(
        F.max("last").alias("last_failure"), F.sum("failures").alias("failures")
    )
    jobs = (
        failed.select("template", "slice", "job_name").distinct()
        .join(placed.select("template", "slice", "first_failure"), ["template", "slice"])
        .groupBy("template", "first_failure").agg(F.count_distinct("job_name").alias("jobs"))
    )
    return spans.join(jobs, ["template", "first_failure"]).select(
        "template", "first_failure", "last_failure", "failures", "jobs"
    )


def retries(runs: DataFrame, minutes: int = 30) -> DataFrame:
    """(failed_run, retry): the job's first later run that starts within
    ``minutes`` after a failed run completed. A run that would retry several
    failures retries the one completed last."""
    started = runs.where(F.col("started_on").isNotNull())
    start = F.struct(F.col("started_on").alias("at"), F.col("job_run_id").alias("run"))
    # A retry comes after the failed run in start order, and not before its completion.
    ended = F.struct(F.col("completed_on").alias("at"), F.lit(None).cast("string").alias("run"))
    marks = started.select("job_name", start.alias("point"), F.lit(0).alias("kind"), start.alias("start"))
    failures = started.where(is_failure() & F.col("completed_on").isNotNull()).select(
        "job_name", F.greatest(start, ended).alias("point"), F.lit(1).alias("kind"),
        "completed_on", F.col("job_run_id").alias("failed_run"),
    )
    points = marks.unionByName(failures, allowMissingColumns=True).withColumn("hour", hour_bucket(F.col("point.at")))
    # Backwards in time, the start met last is the next one.
    backwards = Window.partitionBy("job_name", "hour").orderBy(F.desc("point"), F.desc("kind"))
    in_hour = F.last("start", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    hours = points.groupBy("job_name", "hour").agg(F.min("start").alias("first"))
    later_hours = Window.partitionBy("job_name").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    following = hours.select("job_name", "hour", F.last("first", ignorenulls=True).over(later_hours).alias("later"))
    followed = (
        points.withColumn("next", in_hour).where("kind = 1")
        .join(following, ["job_name", "hour"])
        .withColumn("next", F.coalesce("next", "later"))
        .where(F.col("next.at") <= F.col("completed_on") + F.lit(timedelta(minutes=minutes)))
    )
    return followed.groupBy(F.col("next.run").alias("retry")).agg(
        F.max_by("failed_run", F.struct("completed_on", "failed_run")).alias("failed_run")
    )


def retry_chains(runs: DataFrame, minutes: int = 30) -> DataFrame:
    """Runs of which each retries the one before, from the first failure to the
    last retry; chains may have any length."""
    links = retries(runs, minutes).select(F.col("failed_run").alias("a"), F.col("retry").alias("b"))
    members = connected_components(links).join(
        runs.withColumnRenamed("job_run_id", "node").select("node", "job_name", "started_on", "job_state"), "node"
    )
    order = F.struct("started_on", "node")
    chains = members.groupBy("component").agg(
        F.min_by(F.struct("node", "job_name", "started_on"), order).alias("first"),
        (F.count("*") - 1).alias("retries"),
        F.max_by(F.struct("node", "job_state"), order).alias("last"),
    )
    return chains.select(
        F.col("first.node").alias("first_run_id"),
        "first.job_name",
        F.col("first.started_on").alias("first_started_on"),
        "retries",
        F.col("last.node").alias("last_run_id"),
        F.col("last.job_state").alias("last_state"),
        F.col("last.job_state").eqNullSafe(SUCCEEDED).alias("recovered"),
    )


def retry_outcomes(chains: DataFrame) -> DataFrame:
    """How often the first, second and each later retry was tried and succeeded."""
    by_length = chains.groupBy("retries").agg(F.count("*").alias("chains"), F.count_if("recovered").alias("recovered"))
    each = by_length.withColumn("retry", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("retries"))))
    return each.groupBy("retry").agg(
        F.sum("chains").alias("tried"),
        F.sum(F.when(F.col("retry") == F.col("retries"), F.col("recovered")).otherwise(0)).alias("succeeded"),
    )
