"""Starts that jobs missed, judged by their own weekly habit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.time import ts_lit

_WEEK = 7 * 24


def missed_starts(runs: DataFrame, as_of, weeks: int = 3, needed: int = 2) -> DataFrame:
    """Hours up to ``as_of`` in which a job started no run, though it did in the
    same hour of at least ``needed`` of the ``weeks`` weeks before.

    Runs are reduced to one row per job and hour first. Each of these counts
    towards the same hour of the following weeks, so no calendar of expected
    hours is built. ``previous_start`` and ``next_start`` are the job's starts
    around the missed hour.
    """
    hour = F.floor(F.unix_seconds("started_on") / 3600)
    starts = (
        runs.where(F.col("started_on") < ts_lit(as_of))
        .groupBy("job_name", hour.alias("hour"))
        .agg(F.min("started_on").alias("first"), F.max("started_on").alias("last"))
    )
    expected = (
        starts.select("job_name", F.explode(F.array(*[F.col("hour") + _WEEK * n for n in range(1, weeks + 1)])).alias("hour"))
        .groupBy("job_name", "hour")
        .agg(F.count("*").alias("habit"))
        .where((F.col("habit") >= needed) & (F.col("hour") < F.floor(F.unix_seconds(ts_lit(as_of)) / 3600)))
    )
    by_hour = Window.partitionBy("job_name").orderBy("hour")
    around = starts.join(expected, ["job_name", "hour"], "full").select(
        "job_name",
        F.timestamp_seconds(F.col("hour") * 3600).alias("missed_hour"),
        F.col("first").isNull().alias("missed"),
        F.max("last").over(by_hour.rowsBetween(Window.unboundedPreceding, -1)).alias("previous_start"),
        F.min("first").over(by_hour.rowsBetween(1, Window.unboundedFollowing)).alias("next_start"),
    )
    return around.where("missed").drop("missed")
