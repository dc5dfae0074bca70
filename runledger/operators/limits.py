"""Runs that took longer than their job's duration limit.

A job's limit on a day is an exact percentile of its durations on all earlier
days. It is found digit by digit. Durations are counted per job, day and leading
digit, and the counts added up over the days; that tells in which range the
percentile of each day lies. The next digit is then counted within these ranges
only. So a task sees a few counts per day of a job, however many runs it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import json as J
from runledger.functions.format import utc_date
from runledger.operators.skew import join_one_per_key
from runledger.session import reliable_checkpoint
from runledger.sources.snapshots import with_payload

#: Bits of a duration that are found in one pass.
DIGIT = 5
_INT_MAX = 2_147_483_647


def _next_digit(counts: DataFrame, wanted: DataFrame, shift: int) -> DataFrame:
    """``wanted`` (job_name, day, prefix, rank) with one more digit in ``prefix``.

    ``rank`` is that of the value searched among those of earlier days which
    begin with ``prefix``; ``counts`` has job_name, day, value and n.
    """
    prefix = F.shiftright("value", shift + DIGIT)
    digit = F.shiftright("value", shift).bitwiseAND((1 << DIGIT) - 1)
    digits = range(1 << DIGIT)
    ranges = wanted.select("job_name", "prefix").distinct()
    counted = counts.select("job_name", "day", prefix.alias("prefix"), digit.alias("digit"), "n").join(
        ranges, ["job_name", "prefix"], "left_semi"
    )
    by_day = counted.groupBy("job_name", "prefix", "day").agg(*[F.sum(F.when(F.col("digit") == d, F.col("n"))).alias(f"n{d}") for d in digits])
    both = by_day.join(wanted, ["job_name", "prefix", "day"], "full")
    earlier = Window.partitionBy("job_name", "prefix").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = F.array(*[F.coalesce(F.sum(f"n{d}").over(earlier), F.lit(0)) for d in digits])
    summed = both.select("job_name", "day", "prefix", "rank", before.alias("before")).where("rank IS NOT NULL")
    # Walk the digits until their counts reach the rank.
    start = F.struct(F.lit(-1).alias("digit"), F.col("rank").alias("left"), F.lit(0).cast("long").alias("last"))
    step = lambda at, n: F.when(
        at["left"] > 0, F.struct((at["digit"] + 1).alias("digit"), (at["left"] - n).alias("left"), n.alias("last"))
    ).otherwise(at)
    found = summed.withColumn("at", F.aggregate("before", start, step))
    return found.select(
        "job_name",
        "day",
        (F.shiftleft("prefix", DIGIT) + F.col("at.digit")).alias("prefix"),
        (F.col("at.left") + F.col("at.last")).alias("rank"),
    )


def history_limits(runs: DataFrame, percent: int = 95) -> DataFrame:
    """(job_name, day, history_limit, history_runs) for each job's days with runs.

    ``history_limit`` is the smallest duration that at least ``percent`` of the
    ``history_runs`` durations of earlier days don't exceed; jobs' first days are
    left out. ``runs`` has job_name, day and execution_time_seconds.
    """
    cents = (F.col("execution_time_seconds") * 100).cast("long")
    counts = reliable_checkpoint(runs.groupBy("job_name", "day", cents.alias("value")).agg(F.count("*").alias("n")))
    least, most = counts.agg(F.min("value"), F.max("value")).first()
    least, bits = least or 0, ((most or 0) - (least or 0)).bit_length()
    counts = counts.withColumn("value", F.col("value") - least)
    earlier = Window.partitionBy("job_name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = counts.groupBy("job_name", "day").agg(F.sum("n").alias("n")).withColumn("history_runs", F.sum("n").over(earlier))
    history = reliable_checkpoint(days.where("history_runs > 0").select("job_name", "day", "history_runs"))
    rank = F.expr(f"(history_runs * {percent} + 99) div 100")
    found = history.select("job_name", "day", F.lit(0).cast("long").alias("prefix"), rank.alias("rank"))
    for shift in reversed(range(0, max(bits, 1), DIGIT)):
        found = reliable_checkpoint(_next_digit(counts, found, shift))
    limit = ((F.col("prefix") + least) / 100).cast("decimal(12,2)")
    return found.select("job_name", "day", limit.alias("history_limit")).join(history, ["job_name", "day"])


def job_timeouts(snapshots: DataFrame) -> DataFrame:
    """(job_name, timeout_seconds) as configured in each job's latest snapshot that has a timeout."""
    payload = with_payload(snapshots).select("captured_at", "snapshot_id", J.member(F.col("doc"), "$.JobName").alias("name"), J.member(F.col("doc"), "$.Timeout").alias("_t_v"))
    described = payload.select("*", *J.describe("_t"))
    timeout = J.JsonValue.columns("_t")
    minutes = F.when(J.is_number(timeout), timeout.raw.try_cast("decimal(38,10)"))
    whole = F.when((minutes == F.floor(minutes)) & minutes.between(1, _INT_MAX), minutes.cast("long"))
    known = described.select("captured_at", "snapshot_id", J.text_only(F.col("name")).alias("job_name"), whole.alias("minutes"))
    latest = F.max_by("minutes", F.struct("captured_at", "snapshot_id"))
    return known.where("job_name IS NOT NULL AND minutes IS NOT NULL").groupBy("job_name").agg((latest * 60).alias("timeout_seconds"))


def job_sla_breaches(runs: DataFrame, snapshots: DataFrame, percent: int = 95) -> DataFrame:
    """Runs that took longer than ``percent`` of their job's runs on earlier
    days, or at least as long as its configured timeout."""
    used = runs.where("started_on IS NOT NULL AND execution_time_seconds IS NOT NULL").select(
        utc_date(F.col("started_on")).alias("day"), "job_run_id", "job_name", "execution_time_seconds"
    )
    of_day = F.struct("job_name", "day")
    limits = history_limits(used, percent).select(of_day.alias("of_day"), "history_limit", "history_runs")
    judged = join_one_per_key(used.withColumn("of_day", of_day), limits, "of_day", F.col("job_run_id"), "left")
    judged = join_one_per_key(judged, job_timeouts(snapshots), "job_name", F.col("job_run_id"), "left")
    above = lambda c: F.coalesce(c, F.lit(False))
    return judged.select(
        "day",
        "job_run_id",
        "job_name",
        "execution_time_seconds",
        "history_limit",
        F.coalesce("history_runs", F.lit(0)).cast("long").alias("history_runs"),
        "timeout_seconds",
        above(F.col("execution_time_seconds") > F.col("history_limit")).alias("over_history"),
        above(F.col("execution_time_seconds") >= F.col("timeout_seconds")).alias("over_timeout"),
    ).where("over_history OR over_timeout")
