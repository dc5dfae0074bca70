"""When a job's durations shifted most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.format import mean_of
from runledger.operators.metrics import is_success
from runledger.operators.sequences import hour_bucket


def duration_shifts(runs: DataFrame) -> DataFrame:
    """Per job, the run from which its successful runs took longer or shorter.

    The shift lies where the running sum of differences from the job's mean is
    farthest from zero. Sums are compared exactly, multiplied by the number of
    runs. Running sums are taken within hours and carried over a job's hours,
    so a busy job is not one task.
    """
    timed = runs.where(
        is_success() & F.col("started_on").isNotNull() & F.col("execution_time_seconds").isNotNull()
    ).select("job_name", "job_run_id", "started_on", F.col("execution_time_seconds").alias("took"), hour_bucket(F.col("started_on")).alias("hour"))
    earlier = Window.partitionBy("job_name", "hour").orderBy("started_on", "job_run_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier_hours = Window.partitionBy("job_name").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    whole_job = Window.partitionBy("job_name")
    hours = timed.groupBy("job_name", "hour").agg(
        F.count("*").alias("n"), F.sum("took").alias("sum"), F.min("took").alias("least"), F.max("took").alias("most")
    )
    carried = hours.select(
        "job_name",
        "hour",
        F.coalesce(F.sum("n").over(earlier_hours), F.lit(0)).alias("n_carried"),
        F.coalesce(F.sum("sum").over(earlier_hours), F.lit(0)).cast("decimal(22,2)").alias("sum_carried"),
        F.sum("n").over(whole_job).alias("runs"),
        F.sum("sum").over(whole_job).cast("decimal(22,2)").alias("total"),
        (F.min("least").over(whole_job) < F.max("most").over(whole_job)).alias("varies"),
    ).where("varies")
    placed = (
        timed.withColumn("n_hour", F.count("*").over(earlier))
        .withColumn("sum_hour", F.coalesce(F.sum("took").over(earlier), F.lit(0)))
        .join(carried, ["job_name", "hour"])
        .withColumn("before", F.col("n_carried") + F.col("n_hour"))
        .withColumn("sum_before", (F.col("sum_carried") + F.col("sum_hour")).cast("decimal(22,2)"))
        .where("before > 0")
    )
    count = lambda name: F.col(name).cast("decimal(15,0)")
    away = F.abs(F.col("sum_before") * count("runs") - F.col("total") * count("before"))
    farthest = placed.withColumn("away", away).groupBy("job_name").agg(
        F.max_by(F.struct("started_on", "before", "sum_before", "runs", "total", "away"), F.struct("away", -F.col("before"))).alias("s")
    ).select("job_name", "s.*")
    spread = timed.groupBy("job_name").agg(F.stddev_pop(F.col("took").cast("double")).alias("spread"))
    after = F.col("runs") - F.col("before")
    mean = lambda total, n: mean_of((total * 100).cast("decimal(30,0)"), n).cast("decimal(12,2)")
    return farthest.join(spread, "job_name").select(
        "job_name",
        F.col("started_on").alias("shifted_at"),
        F.col("before").alias("runs_before"),
        after.alias("runs_after"),
        mean(F.col("sum_before"), F.col("before")).alias("avg_before"),
        mean(F.col("total") - F.col("sum_before"), after).alias("avg_after"),
        (F.col("away").cast("double") / F.col("runs") / (F.col("spread") * F.sqrt("runs"))).alias("strength"),
    )
