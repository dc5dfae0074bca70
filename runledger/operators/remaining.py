"""How much longer running runs will take, from the survival curves of their jobs.

A curve has one point for each distinct length of a job's runs. Points are kept
in ranges of (job, length), so a job with very many runs is spread over many
tasks: what runs over all points of a job is computed inside each range, plus a
carry from the job's other ranges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.time import ts_lit
from runledger.schema import ACTIVE_STATES
from runledger.session import reliable_checkpoint

#: Shares that differ by less are equal.
_SAME = 1e-9


def _in_ranges(points: DataFrame, *order: str) -> DataFrame:
    return reliable_checkpoint(points.repartitionByRange("job_name", *order).withColumn("range", F.spark_partition_id()))


def _running(
    points: DataFrame, fold: Callable[[str], Column], value: str, name: str, order: list[str], join: Callable[[Column, Column], Column], backwards: bool = False
) -> DataFrame:
    """Adds ``name``: ``fold`` of ``value`` over the job's points up to each one.
    ``join`` puts the results of two stretches together; the first may be NULL."""
    turn = F.desc if backwards else F.asc
    inside = Window.partitionBy("job_name", "range").orderBy(*map(turn, order)).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("job_name").orderBy(turn("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = points.groupBy("job_name", "range").agg(fold(value).alias("_all"))
    carry = ranges.select("job_name", "range", fold("_all").over(before).alias("_carry"))
    return points.join(carry, ["job_name", "range"]).withColumn(name, join(F.col("_carry"), fold(value).over(inside))).drop("_carry")


def survival_curves(lengths: DataFrame) -> DataFrame:
    """(job_name, length, ended, running, share): the Kaplan-Meier estimate of the
    share of a job's runs that take longer than each length that occurs.

    ``lengths`` has job_name, length and whether the run is still ``running``;
    such a run counts among those that last at least as long as it has so far.
    """
    points = lengths.groupBy("job_name", "length").agg(F.count_if(~F.col("running")).alias("ended"), F.count_if("running").alias("running"))
    ranged = _in_ranges(points.withColumn("runs", F.col("ended") + F.col("running")), "length")
    reached = _running(ranged, F.sum, "runs", "reached", ["length"], lambda a, b: F.coalesce(a, F.lit(0)) + b, backwards=True)
    passed = reached.withColumn("passed", 1 - F.col("ended") / F.col("reached"))
    curve = _running(passed, F.product, "passed", "share", ["length"], lambda a, b: F.coalesce(a, F.lit(1.0)) * b)
    return curve.select("job_name", "length", "ended", "running", "share")


def run_time_left(runs: DataFrame, as_of="2024-03-10 00:00:00") -> DataFrame:
    """Per run that is running at ``as_of``: its length so far, the share of its
    job's runs that take longer, and after how many more seconds half of those
    will have ended (NULL where no run lasted that long)."""
    at = ts_lit(as_of)
    ended = F.col("completed_on").between(F.col("started_on"), at)
    running = (F.col("completed_on") > at) | (F.col("completed_on").isNull() & F.col("job_state").isin(*ACTIVE_STATES))
    length = F.unix_micros(F.least("completed_on", at)) - F.unix_micros("started_on")
    lengths = runs.where((F.col("started_on") <= at) & (ended | running)).select(
        "job_run_id", "job_name", length.alias("length"), running.alias("running")
    )
    curve = reliable_checkpoint(survival_curves(lengths))
    # Ends and questions in one order of shares: the answer is the shortest length at or below a share.
    ends = curve.where("ended > 0").select("job_name", F.col("share").alias("level"), F.col("length").alias("end"), F.lit(None).cast("long").alias("length"), "share")
    asked = curve.where("running > 0").select("job_name", (F.col("share") / 2 + _SAME).alias("level"), F.lit(None).cast("long").alias("end"), "length", "share")
    order = ["level", "asked"]
    both = _in_ranges(ends.unionByName(asked).withColumn("asked", F.col("end").isNull()), *order)
    found = _running(both, F.min, "end", "until", order, F.least).where("asked").select("job_name", "length", "share", "until")
    second = F.lit(1_000_000.0)
    return lengths.where("running").join(found, ["job_name", "length"]).select(
        "job_run_id",
        "job_name",
        (F.col("length") / second).alias("elapsed_seconds"),
        F.col("share").alias("share_longer"),
        ((F.col("until") - F.col("length")) / second).alias("seconds_left"),
    )
