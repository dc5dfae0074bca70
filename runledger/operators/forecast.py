"""How many runs each job will start on each of the next days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.functions.format import utc_date
from runledger.functions.time import day, ts_lit

#: Days of chance-like variation that every job is taken to have shown.
_PRIOR_DAYS = 0.25
#: Chance alone seldom makes weekdays differ by more than this many times the variation within them.
_BY_CHANCE = 2.5


def forecast_job_load(runs: DataFrame, as_of="2024-03-03", days: int = 7) -> DataFrame:
    """(job_name, day, expected_runs) for the ``days`` dates from ``as_of`` on.

    A job's mean runs a day since its first start are moved towards the mean of
    the weekday. How far depends on the job: all the way if its weekdays differ
    and each is like itself from week to week, and not at all if weekdays differ
    no more than any days do, or if it began less than two weeks before.
    """
    since = lambda d: F.datediff(d, F.lit(day(as_of)))
    daily = runs.where(F.col("started_on") < ts_lit(as_of)).groupBy("job_name", since(utc_date(F.col("started_on"))).alias("at")).agg(
        F.count("*").cast("double").alias("n")
    )
    # Weekdays are numbered from that of ``as_of``.
    sums = [F.coalesce(F.sum(F.when(F.pmod("at", F.lit(7)) == k, F.col("n"))), F.lit(0.0)) for k in range(7)]
    jobs = daily.groupBy("job_name").agg(
        (-F.min("at")).alias("seen"), F.sum("n").alias("total"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.array(*sums).alias("sums")
    )
    counted = [F.floor((F.col("seen") + k) / 7) for k in range(7)]
    usual = jobs.withColumn("mean", F.col("total") / F.col("seen")).withColumn(
        "means", F.array(*[F.try_divide(F.col("sums")[k], counted[k]) for k in range(7)])
    )
    explained = sum((F.col("sums")[k] * F.col("means")[k] for k in range(1, 7)), F.col("sums")[0] * F.col("means")[0])
    between = (explained - F.col("total") * F.col("mean")) / 6
    within = (F.col("squares") - explained + _PRIOR_DAYS * F.col("mean")) / (F.col("seen") - 7 + _PRIOR_DAYS)
    chance = _BY_CHANCE * within
    habit = F.when((F.col("seen") >= 14) & (between > chance), 1 - chance / between).otherwise(0.0)
    ahead = usual.withColumn("habit", habit).select("*", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    weekday = F.coalesce(F.get("means", F.col("ahead") % 7), F.col("mean"))
    return ahead.select(
        "job_name",
        F.date_add(F.lit(day(as_of)), F.col("ahead")).alias("day"),
        F.greatest(F.col("mean") + F.col("habit") * (weekday - F.col("mean")), F.lit(0.0)).alias("expected_runs"),
    )
