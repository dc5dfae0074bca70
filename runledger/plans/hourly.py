"""The per-job report kept current every hour, as the jobs whose numbers changed.

The history of the run table gives each state of a run the hours in which it is in
the report: known by then, not replaced yet, and started within the window. Such a
span of hours is cut into few blocks of 1, 2, 4, ... hours. Per job and block, the
runs are added up once. A job's numbers can only change in hours in which one of
its spans starts or ends; its report in such an hour is the sum of the blocks that
hold the hour. So work grows with the changes, not with runs times hours.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions.format import mean_of
from runledger.functions.time import instant
from runledger.operators import metrics as m
from runledger.plans.replay import DAY_US, HOUR_US, VALUE_COLUMNS, applied_versions

_EPOCH = instant("1970-01-01")


def _hour(ts: Column) -> Column:
    """Full UTC hours since 1970."""
    return F.floor(F.unix_micros(ts) / HOUR_US).cast("int")


def _hour_number(value) -> int:
    return int((instant(value) - _EPOCH) / timedelta(hours=1))


def report_spans(stored: DataFrame, applied: DataFrame, first: int, last: int, days: int) -> DataFrame:
    """Run rows with the hours (``since`` to ``until``, from ``first`` to
    ``last``) in which the report counts them.

    ``applied`` are the versions that replaced stored rows, with the time of it;
    while none is in place, a run's stored row counts.
    """
    applied = applied.withColumn("since", F.greatest(_hour(F.col("applied_from")) + 1, F.lit(first))).withColumn(
        "until", F.least(F.coalesce(_hour(F.col("valid_to")), F.lit(last)), F.lit(last))
    ).where("since <= until")
    replaced = applied.groupBy("job_run_id").agg(F.array_sort(F.collect_list(F.struct("since", "until"))).alias("spans"))
    starts = F.concat(F.array(F.lit(first)), F.transform("spans", lambda s: s["until"] + 1))
    ends = F.concat(F.transform("spans", lambda s: s["since"] - 1), F.array(F.lit(last)))
    gaps = F.arrays_zip(starts.alias("since"), ends.alias("until"))
    whole = F.array(F.struct(F.lit(first).alias("since"), F.lit(last).alias("until")))
    in_reach = F.unix_micros("started_on") >= first * HOUR_US - days * DAY_US
    kept = stored.where(in_reach).join(replaced, "job_run_id", "left").select(
        "job_run_id", *VALUE_COLUMNS, F.inline(F.when(F.col("spans").isNull(), whole).otherwise(gaps))
    )
    rows = applied.select("job_run_id", *VALUE_COLUMNS, "since", "until").unionByName(kept)
    in_window = F.floor((F.unix_micros("started_on") + days * DAY_US) / HOUR_US).cast("int")
    return rows.withColumn("until", F.least("until", in_window)).where("started_on IS NOT NULL AND since <= until")


def _blocks(since: Column, until: Column, levels: int) -> Column:
    """The fewest aligned blocks of 1, 2, 4, ... hours that make up a span."""
    found = []
    for level in range(levels):
        size = 1 << level
        left, right = F.floor((since + size - 1) / size).cast("int"), F.floor((until + 1) / size).cast("int") - 1
        block = lambda n: F.struct(F.lit(level).alias("level"), n.alias("block"))
        found += [F.when((left <= right) & (left % 2 == 1), block(left)), F.when((left <= right) & (right % 2 == 0), block(right))]
    return F.array_compact(F.array(*found))


def hourly_reports(spans: DataFrame, first: int, last: int) -> DataFrame:
    """(hour, job_name, report columns) of every job in the hour ``first`` and in
    those in which its numbers may have changed. A job that isn't in the report
    then has counts of 0 and NULL in the rest."""
    levels = (last - first + 1).bit_length()
    placed = spans.withColumns({"since": F.col("since") - first, "until": F.col("until") - first})
    # The last level has one block for all hours, of either number.
    blocks = placed.select("*", F.inline(_blocks(F.col("since"), F.col("until"), levels + 1)))
    cents = (F.col("execution_time_seconds") * 100).cast("long")
    sums = blocks.groupBy("job_name", "level", "block").agg(
        F.count("*").alias("total_runs"),
        F.count_if(m.is_success()).alias("success_count"),
        F.count_if(m.is_failure()).alias("failure_count"),
        F.sum(cents).alias("cents"),
        F.count("execution_time_seconds").alias("timed"),
        F.max(F.struct("started_on", "job_run_id", "job_state", "error_message")).alias("latest"),
    )
    changes = placed.select("job_name", F.explode(F.array(F.lit(0), "since", F.col("until") + 1)).alias("hour"))
    holding = F.array(*[F.struct(F.lit(n).alias("level"), F.shiftright("hour", n).alias("block")) for n in range(levels + 1)])
    wanted = changes.where(F.col("hour") <= last - first).distinct().select("job_name", "hour", F.inline(holding))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    counts = ["total_runs", "success_count", "failure_count", "timed"]
    reports = wanted.join(sums, ["job_name", "level", "block"], "left").groupBy("job_name", "hour").agg(
        *map(total, counts), total("cents"), F.max("latest").alias("latest")
    )
    return reports.select(
        (F.col("hour") + first).alias("hour"),
        "job_name",
        *counts[:3],
        F.col("latest.job_state").alias("last_run_state"),
        F.col("latest.started_on").alias("last_run_time"),
        mean_of(F.col("cents"), F.col("timed")).cast("decimal(12,2)").alias("avg_execution_time_seconds"),
        F.col("latest.error_message").alias("last_error_message"),
    )


def incremental_job_metrics(
    stored: DataFrame,
    deliveries: DataFrame,
    snapshots: DataFrame,
    out_root: str,
    start_time="2024-03-11 00:00:00",
    end_time="2024-03-31 00:00:00",
    days: int = m.DEFAULT_DAYS,
) -> DataFrame:
    """Report rows that differ from those an hour before, for each full hour from
    ``start_time`` to ``end_time``.

    Each hour's report is that of the table as it was known then. Writes under
    ``out_root`` the changes, which are returned, and the whole ``report`` as of
    ``end_time``: what the changes lead to from the report before ``start_time``.
    """
    spark = stored.sparkSession
    first, last = _hour_number(start_time) - 1, _hour_number(end_time)
    spans = report_spans(stored, applied_versions(stored, deliveries, snapshots), first, last, days)
    spans.write.mode("overwrite").parquet(f"{out_root}/spans")
    reports = hourly_reports(spark.read.parquet(f"{out_root}/spans"), first, last)
    reports.write.mode("overwrite").parquet(f"{out_root}/hours")
    reports = spark.read.parquet(f"{out_root}/hours")
    row = F.struct(*[c for c in m.METRICS_COLUMNS if c != "job_name"])
    latest = reports.groupBy("job_name").agg(F.max_by(row, "hour").alias("r")).select("job_name", "r.*").where("total_runs > 0")
    latest.write.mode("overwrite").parquet(f"{out_root}/report")
    before = F.lag(row).over(Window.partitionBy("job_name").orderBy("hour"))
    at = F.timestamp_seconds(F.col("hour").cast("long") * 3600)
    changed = reports.withColumn("same", row.eqNullSafe(before)).where((F.col("hour") > first) & ~F.col("same"))
    changed.select(at.alias("changed_at"), *m.METRICS_COLUMNS).write.mode("overwrite").parquet(f"{out_root}/changes")
    return spark.read.parquet(f"{out_root}/changes")
