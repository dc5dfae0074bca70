"""Overlap of run intervals: per-job peak concurrency and hourly fleet load.

A run occupies ``[started_on, end)``, end being ``completed_on`` or a
horizon for runs without one; empty or negative intervals occupy nothing.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runledger.operators.sequences import hour_bucket
from runledger.functions.time import instant, ts_lit

DEFAULT_HORIZON = "2024-03-10 00:00:00"


def occupied_intervals(runs: DataFrame, horizon=DEFAULT_HORIZON) -> DataFrame:
    end = F.coalesce(F.col("completed_on"), ts_lit(horizon))
    return runs.where(F.col("started_on").isNotNull()).select(
        "job_name", "max_capacity", F.col("started_on").alias("start"), end.alias("end")
    ).where(F.col("end") > F.col("start"))


def peak_concurrency_per_job(runs: DataFrame, horizon=DEFAULT_HORIZON) -> DataFrame:
    """Greatest number of a job's runs occupying one instant, and the earliest
    instant reaching it.

    Sweep line: +1 at each start, -1 at each end, ends first at equal times
    (intervals are half-open). The running sum is taken per (job, hour of the
    change) and shifted by the net change of the job's earlier hours, so a
    job with a large share of the runs is spread over many tasks.
    """
    spans = occupied_intervals(runs, horizon)
    changes = spans.select("job_name", F.col("start").alias("t"), F.lit(1).alias("delta")).unionByName(
        spans.select("job_name", F.col("end").alias("t"), F.lit(-1).alias("delta"))
    ).withColumn("_bucket", hour_bucket(F.col("t")))
    in_day = Window.partitionBy("job_name", "_bucket").orderBy("t", "delta").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = changes.withColumn("_local", F.sum("delta").over(in_day))
    per_hour = changes.groupBy("job_name", "_bucket").agg(F.sum("delta").alias("_net"))
    carry = per_hour.select(
        "job_name",
        "_bucket",
        F.coalesce(
            F.sum("_net").over(
                Window.partitionBy("job_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_carry"),
    )
    level = local.join(carry, ["job_name", "_bucket"]).withColumn("_level", F.col("_carry") + F.col("_local"))
    return level.groupBy("job_name").agg(
        F.max("_level").cast("bigint").alias("peak_runs"),
        F.max_by("t", F.struct(F.col("_level"), -F.unix_micros("t"))).alias("peak_at"),
    )


def fleet_running_by_hour(
    runs: DataFrame,
    start="2024-02-15 00:00:00",
    end="2024-03-10 00:00:00",
    horizon=DEFAULT_HORIZON,
) -> DataFrame:
    """Active runs and held capacity per hour of ``[start, end)``.

    Each run adds +1 (and its capacity) at the first hour it overlaps and -1
    after the last, clipped to the range; a running sum over the hour grid
    turns those changes into levels. Work is linear in runs, however long
    they ran, and only the hour grid (a parameter range) is scanned in order.
    """
    spark: SparkSession = runs.sparkSession
    lo, hi = instant(start), instant(end)
    hours = int((hi - lo) / timedelta(hours=1))
    lo_us = int(lo.timestamp() * 1_000_000)
    hour_us = 3_600_000_000
    spans = occupied_intervals(runs, horizon)
    start_us, end_us = F.unix_micros("start"), F.unix_micros("end")
    # Index of the first and last hour (relative to ``start``) that the run overlaps.
    first = F.floor((start_us - F.lit(lo_us)) / F.lit(hour_us))
    last = F.ceil((end_us - F.lit(lo_us)) / F.lit(hour_us)) - 1
    first_c = F.greatest(first, F.lit(0))
    last_c = F.least(last, F.lit(hours - 1))
    capacity = F.coalesce(F.col("max_capacity"), F.lit(0)).cast("decimal(18,2)")
    clipped = spans.select(first_c.alias("f"), last_c.alias("l"), capacity.alias("cap")).where(
        F.col("f") <= F.col("l")
    )
    deltas = clipped.select(F.col("f").alias("h"), F.lit(1).alias("dn"), F.col("cap").alias("dc")).unionByName(
        clipped.select((F.col("l") + 1).alias("h"), F.lit(-1).alias("dn"), (-F.col("cap")).alias("dc"))
    )
    per_hour = deltas.groupBy("h").agg(F.sum("dn").alias("dn"), F.sum("dc").alias("dc"))
    grid = spark.range(hours).select(F.col("id").alias("h"))
    levels = grid.join(per_hour, "h", "left").select(
        "h",
        F.coalesce("dn", F.lit(0)).alias("dn"),
        F.coalesce("dc", F.lit(0)).cast("decimal(18,2)").alias("dc"),
    )
    # The grid has one row per hour of the parameter range.
    upto = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return levels.select(
        F.timestamp_micros(F.lit(lo_us) + F.col("h") * F.lit(hour_us)).alias("hour_start"),
        F.sum("dn").over(upto).cast("bigint").alias("active_runs"),
        F.sum("dc").over(upto).cast("decimal(18,2)").alias("active_capacity"),
    )
