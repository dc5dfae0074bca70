"""Runs whose duration is unusual for their job.

The baseline per job is learned from its history: the median and the median
absolute deviation (MAD) of log durations, both from mergeable quantile
sketches (``percentile_approx``), so a job with a large share of the runs
is summarised by partial aggregation, not gathered in one task. A run is
flagged when its robust z-score |log d - median| / (1.4826 MAD) exceeds the
threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.skew import join_one_per_key

MAD_SCALE = 1.4826
MIN_MAD = 0.05  # in log units: about 5 % of the duration


def _durations(runs: DataFrame) -> DataFrame:
    known = F.col("execution_time_seconds") >= 0
    return runs.where(known).withColumn("x", F.log1p(F.col("execution_time_seconds").cast("double")))


def duration_baselines(runs: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per job with a duration: n, median and MAD of log(1 + seconds)."""
    durations = _durations(runs)
    medians = durations.groupBy("job_name").agg(
        F.count("*").alias("n"), F.percentile_approx("x", 0.5, accuracy).alias("median")
    )
    around = join_one_per_key(durations, medians, "job_name", F.col("job_run_id"))
    return around.groupBy("job_name", "n", "median").agg(
        F.percentile_approx(F.abs(F.col("x") - F.col("median")), 0.5, accuracy).alias("mad")
    )


def duration_anomalies(runs: DataFrame, threshold: float = 3.5, min_runs: int = 5, accuracy: int = 10_000) -> DataFrame:
    """Runs whose log duration lies more than ``threshold`` robust standard
    deviations from the median.

    ``baseline`` says whose: that of the run's ``job``, or of the whole
    ``fleet`` where the job has fewer than ``min_runs`` durations. The fleet's
    spread is that of all runs around the fleet's median.
    """
    durations = _durations(runs)
    fleet = durations.agg(F.percentile_approx("x", 0.5, accuracy)).first()[0]
    spread = None if fleet is None else durations.agg(F.percentile_approx(F.abs(F.col("x") - fleet), 0.5, accuracy)).first()[0]
    own = F.col("n") >= min_runs
    baselines = duration_baselines(runs, accuracy).select(
        "job_name",
        F.when(own, F.lit("job")).otherwise(F.lit("fleet")).alias("baseline"),
        F.when(own, F.col("median")).otherwise(F.lit(fleet)).alias("median"),
        F.when(own, F.col("mad")).otherwise(F.lit(spread)).alias("mad"),
    )
    scored = join_one_per_key(durations, baselines, "job_name", F.col("job_run_id"))
    z = (F.col("x") - F.col("median")) / (F.greatest(F.col("mad"), F.lit(MIN_MAD)) * MAD_SCALE)
    return scored.select(
        "job_run_id",
        "job_name",
        "started_on",
        "execution_time_seconds",
        "baseline",
        F.round(F.expm1(F.col("median")), 2).alias("baseline_seconds"),
        z.alias("robust_z"),
    ).where(F.abs(F.col("robust_z")) > threshold).withColumn(
        "direction", F.when(F.col("robust_z") > 0, F.lit("slow")).otherwise(F.lit("fast"))
    )
