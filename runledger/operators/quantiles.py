"""Exact and approximate distribution statistics.

Exact quantiles count each distinct value per group (a partial aggregate
that collapses repeats before the shuffle) and rank the distinct values in
range-partitioned slices (see :func:`exact_quantiles`). The q-quantile of n values is the smallest value v
with at least q * n values at most v; q is handled as an integer percentage
so the comparison is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.format import utc_date
from runledger.operators.metrics import DEFAULT_AS_OF, DEFAULT_DAYS, filter_trailing_window
from runledger.session import reliable_checkpoint
from runledger.sources.events import read_events


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: str, percents: dict[str, int]
) -> DataFrame:
    """Per group of ``keys``: ``n`` and, for each ``name -> percent``, the
    exact quantile of ``value`` (non-NULL values only), plus ``max``.

    Repeats are counted first (a partial aggregate). The distinct values are
    then range-partitioned on (group, value), so a group holding a large share
    of the rows is cut into slices on several tasks; each slice ranks its
    values, and a slice's offset is the row count of the group's slices in
    earlier partitions (one row per partition and group). The cumulative
    count of every value is thus known without any task seeing a whole group.
    """
    spark = rows.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counted = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_c"))
    ranged = counted.repartitionByRange(parts, *keys, value).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    slice_keys = ["_part", *keys]
    upto = Window.partitionBy(*slice_keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_upto", F.sum("_c").over(upto))
    slices = ranged.groupBy(*slice_keys).agg(F.sum("_c").alias("_slice"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        *slice_keys,
        F.coalesce(F.sum("_slice").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_slice").over(Window.partitionBy(*keys)).alias("_n"),
    )
    cum = local.join(offsets, slice_keys).withColumn("_cum", F.col("_before") + F.col("_upto"))
    aggs: list[Column] = [F.first("_n").alias("n")]
    for name, pct in percents.items():
        reached = F.col("_cum") * F.lit(100) >= F.col("_n") * F.lit(pct)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    aggs.append(F.max(value).alias("max"))
    return cum.groupBy(*keys).agg(*aggs)


def duration_quantiles_exact(runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Exact median, 95th percentile and maximum duration per job of the window."""
    window_runs = filter_trailing_window(runs, as_of, days)
    q = exact_quantiles(window_runs, ["job_name"], "execution_time_seconds", {"p50": 50, "p95": 95})
    return q.select(
        "job_name",
        F.col("n").cast("bigint").alias("n"),
        F.col("p50").cast("decimal(12,2)").alias("p50"),
        F.col("p95").cast("decimal(12,2)").alias("p95"),
        F.col("max").cast("decimal(12,2)").alias("max_duration"),
    )


def approx_duration_quantiles(
    runs: DataFrame, as_of=DEFAULT_AS_OF, days: int = DEFAULT_DAYS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and 95th percentile per job, from a mergeable sketch
    (``percentile_approx``): rank error at most n / ``accuracy``."""
    window_runs = filter_trailing_window(runs, as_of, days).where(F.col("execution_time_seconds").isNotNull())
    x = F.col("execution_time_seconds").cast("double")
    return window_runs.groupBy("job_name").agg(
        F.count("*").alias("n"),
        F.percentile_approx(x, [0.5, 0.95], accuracy).alias("_q"),
    ).select("job_name", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def approx_distinct_jobs(runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct job names per UTC start date (HyperLogLog++)."""
    return (
        runs.where(F.col("started_on").isNotNull())
        .groupBy(utc_date(F.col("started_on")).alias("day"))
        .agg(F.approx_count_distinct("job_name", rsd).cast("double").alias("distinct_jobs"))
    )


def event_delivery_lag(deliveries: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of the envelope time: deliveries, exact lag quantiles,
    largest lag and deliveries later than ``late_seconds``."""
    events = read_events(deliveries).where(~F.col("malformed") & F.col("event_time").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    lags = events.select(utc_date(F.col("event_time")).alias("day"), lag.alias("lag_seconds"))
    q = exact_quantiles(lags, ["day"], "lag_seconds", {"p50_seconds": 50, "p95_seconds": 95})
    late = lags.groupBy("day").agg(F.count_if(F.col("lag_seconds") > late_seconds).alias("late_deliveries"))
    return q.join(late, "day").select(
        "day",
        F.col("n").cast("bigint").alias("deliveries"),
        "p50_seconds",
        "p95_seconds",
        F.col("max").alias("max_seconds"),
        "late_deliveries",
    )
