"""Replaying the run table through time, for backfills.

The table known at an instant t is the stored base with every event received
before t applied against the snapshots captured before t. Rather than
re-running the ingest once per day, the replay builds a validity timeline:

* per run, the *current snapshot* changes only when a snapshot with a higher
  (seq, snapshot_id) is captured, so each version is current on
  ``(captured_at, next change]``;
* a version is *accepted* from the first receipt of a valid event naming
  that run under the version's job name, if it passes the table checks;
* an accepted version is *applied* when its seq is at least the stored seq.

Every day of a backfill then reads the versions whose interval covers its
instant. The timeline is linear in snapshots and events; each version is
expanded only over the days on which a report can see it, so the work does
not grow with (runs x days). The timeline itself is the kept history: any
day's table is a filter over it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS, field_columns
from runledger.functions.format import utc_date
from runledger.functions.time import day, instant, ts_lit
from runledger.operators import metrics as m
from runledger.operators.events import keys_present, matches_pattern
from runledger.operators.merge import upsert_runs
from runledger.operators.runs import coerce_snapshots
from runledger.plans.report import placed_by_day, write_placed_report
from runledger.sources.events import read_events
from runledger.sources.runs import conform

VALUE_COLUMNS = [c for c in field_columns(RUN_FIELDS) if c != "job_run_id"]
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def snapshot_versions(snapshots: DataFrame) -> DataFrame:
    """Per run, each snapshot that becomes current when captured, with the
    capture time of the next one (``valid_to``; NULL while still current)."""
    coerced = coerce_snapshots(snapshots).where(F.col("run_key").isNotNull())
    # Snapshots captured at the same instant become visible together.
    per_instant = coerced.groupBy("run_key", "captured_at").agg(
        F.max_by(
            F.struct("seq", "snapshot_id", "name_key", *VALUE_COLUMNS, "violations"), F.struct("seq", "snapshot_id")
        ).alias("v")
    )
    by_time = Window.partitionBy("run_key").orderBy("captured_at")
    best_before = F.max(F.struct(F.col("v.seq"), F.col("v.snapshot_id"))).over(
        by_time.rowsBetween(Window.unboundedPreceding, -1)
    )
    promoted = per_instant.withColumn("_best_before", best_before).where(
        F.col("_best_before").isNull()
        | (F.struct(F.col("v.seq"), F.col("v.snapshot_id")) > F.col("_best_before"))
    )
    return promoted.select(
        F.col("run_key").alias("job_run_id"),
        F.col("captured_at").alias("valid_from"),
        F.lead("captured_at").over(by_time).alias("valid_to"),
        "v.*",
    )


def first_valid_events(deliveries: DataFrame) -> DataFrame:
    """Per (job name, run id) named by a valid event: its first receipt."""
    return (
        read_events(deliveries)
        .where(matches_pattern() & keys_present())
        .groupBy("job_name", "job_run_id")
        .agg(F.min("received_at").alias("first_received"))
    )


def applied_versions(stored: DataFrame, deliveries: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Snapshot versions in the table over ``(applied_from, valid_to]``:
    named by a valid event received before, storable, and not older than the
    stored row of the run."""
    storable = (F.size("violations") == 0) & (F.col("name_key") == F.col("job_name"))
    versions = snapshot_versions(snapshots).where(storable)
    named = versions.join(first_valid_events(deliveries), ["job_run_id", "job_name"])
    guarded = named.join(
        stored.select("job_run_id", F.col("seq").alias("stored_seq")), "job_run_id", "left"
    ).where(F.col("stored_seq").isNull() | (F.col("seq") >= F.col("stored_seq")))
    start = F.greatest(F.col("valid_from"), F.col("first_received"))
    return guarded.select(
        "job_run_id", start.alias("applied_from"), "valid_to", "seq", *VALUE_COLUMNS
    ).where(F.col("valid_to").isNull() | (F.col("applied_from") < F.col("valid_to")))


def _shifted_date(ts: Column, shift_us: int) -> Column:
    """UTC date of ``ts`` minus ``shift_us`` microseconds."""
    return utc_date(F.timestamp_micros(F.unix_micros(ts) - F.lit(shift_us)))


def _day_span(first: Column, last: Column, start, end) -> Column:
    """Inclusive dates [first, last] clipped to [start, end]; empty when none."""
    lo = F.greatest(first, F.lit(day(start)))
    hi = F.least(last, F.lit(day(end)))
    return F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<date>"))


def covering_days(frm: Column, to: Column, start, end, at_us: int) -> Column:
    """Dates d of [start, end] whose instant (d + ``at_us``) lies in (frm, to]."""
    first = F.date_add(_shifted_date(frm, at_us), 1)
    last = F.coalesce(_shifted_date(to, at_us), F.lit(day(end)))
    return _day_span(first, last, start, end)


def tables_by_day(
    stored: DataFrame,
    applied: DataFrame,
    start,
    end,
    at_us: int,
    keep_until: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Rows of the table at each day's instant, as (report_date, run row).

    ``keep_until(started_on)`` optionally gives the last date a row is needed
    (a report window); rows are expanded only up to it, so a row costs at
    most the window length in copies, not the length of the date range.
    """
    def limit(last: Column) -> Column:
        if keep_until is None:
            return last
        return F.least(last, keep_until(F.col("started_on")))

    first_v = F.date_add(_shifted_date(F.col("applied_from"), at_us), 1)
    last_v = F.coalesce(_shifted_date(F.col("valid_to"), at_us), F.lit(day(end)))
    versions = applied.withColumn("report_date", F.explode(_day_span(first_v, limit(last_v), start, end)))
    # At most one version of a run is in the table on a day, so a run has no more spans than there are days.
    span = _day_span(first_v, last_v, start, end)
    replaced = (
        applied.select("job_run_id", F.get(span, F.lit(0)).alias("first"), F.try_element_at(span, F.lit(-1)).alias("last"))
        .where("first IS NOT NULL")
        .groupBy("job_run_id")
        .agg(F.collect_list(F.struct("first", "last")).alias("hidden"))
    )
    wanted = _day_span(F.lit(day(start)), limit(F.lit(day(end))), start, end)
    visible = F.filter(wanted, lambda d: ~F.coalesce(F.exists("hidden", lambda s: d.between(s["first"], s["last"])), F.lit(False)))
    kept = stored.join(replaced, "job_run_id", "left").withColumn("report_date", F.explode(visible))
    cols = ["report_date", "job_run_id", *VALUE_COLUMNS]
    return kept.select(*cols).unionByName(versions.select(*cols))


def daily_report_as_recorded(
    stored: DataFrame,
    deliveries: DataFrame,
    snapshots: DataFrame,
    start_date="2024-03-11",
    end_date="2024-03-31",
    days: int = m.DEFAULT_DAYS,
    report_hour: int = 7,
) -> DataFrame:
    """Each day's report as it read at report_hour UTC, from the events and
    snapshots known then."""
    applied = applied_versions(stored, deliveries, snapshots)
    return report_from_history(stored, applied, start_date, end_date, days, report_hour)


def report_from_history(
    stored: DataFrame,
    applied: DataFrame,
    start_date,
    end_date,
    days: int = m.DEFAULT_DAYS,
    report_hour: int = 7,
) -> DataFrame:
    """Daily reports over the table timeline (stored rows plus applied
    versions). A row is expanded only over the reports whose window can hold
    it (its start plus ``days``)."""
    at_us = report_hour * HOUR_US

    def keep_until(started: Column) -> Column:
        # Last report date whose window [as_of - days, ...) still holds the run.
        return _shifted_date(F.timestamp_micros(F.unix_micros(started) + F.lit(days * DAY_US)), at_us)

    # Only runs started after the first window opens can appear in a report.
    opens = instant(day(start_date)) + timedelta(microseconds=at_us) - timedelta(days=days)
    started_late = F.col("started_on") >= F.lit(opens).cast("timestamp")
    rows = tables_by_day(stored.where(started_late), applied, start_date, end_date, at_us, keep_until)
    as_of_us = F.unix_date(F.col("report_date")).cast("bigint") * F.lit(DAY_US) + F.lit(at_us)
    in_window = F.unix_micros("started_on") >= as_of_us - F.lit(days * DAY_US)
    return (
        rows.where(in_window)
        .groupBy("report_date", "job_name")
        .agg(*m.metric_aggregates())
        .select("report_date", *m.metric_columns())
    )


def replay_run_table_daily(
    stored: DataFrame, deliveries: DataFrame, snapshots: DataFrame, start_date="2024-03-10", end_date="2024-03-31"
) -> DataFrame:
    """Runs per stored state in the table at the end of each day.

    Counted with change points instead of per-day copies: every table row
    adds +1 to its state on the first day it is visible and -1 after the
    last; a running sum per state over the dates gives the daily counts.
    """
    at_us = DAY_US  # end of day d is d + 1 day, 00:00 UTC
    first_day, last_day = day(start_date), day(end_date)
    after_last = last_day + timedelta(days=1)
    applied = applied_versions(stored, deliveries, snapshots)
    spans = applied.select(
        "job_run_id", "job_state", covering_days(F.col("applied_from"), F.col("valid_to"), start_date, end_date, at_us).alias("d")
    ).where(F.size("d") > 0).select("job_run_id", "job_state", F.col("d")[0].alias("first"), F.element_at("d", -1).alias("last"))
    version_deltas = spans.select(
        "job_state", F.col("first").alias("day"), F.lit(1).alias("delta")
    ).unionByName(spans.select("job_state", F.date_add("last", 1).alias("day"), F.lit(-1).alias("delta")))
    stored_state = stored.select("job_run_id", F.col("job_state").alias("stored_state"))
    hidden = spans.join(stored_state, "job_run_id")
    base_deltas = (
        stored.select(F.col("job_state"), F.lit(first_day).alias("day"), F.lit(1).alias("delta"))
        .unionByName(hidden.select(F.col("stored_state").alias("job_state"), F.col("first").alias("day"), F.lit(-1).alias("delta")))
        .unionByName(hidden.select(F.col("stored_state").alias("job_state"), F.date_add("last", 1).alias("day"), F.lit(1).alias("delta")))
    )
    per_day = version_deltas.unionByName(base_deltas).groupBy("job_state", "day").agg(F.sum("delta").alias("delta"))
    by_day = Window.partitionBy("job_state").orderBy("day")
    levels = per_day.select(
        "job_state",
        "day",
        F.sum("delta").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("runs"),
        F.coalesce(F.lead("day").over(by_day), F.lit(after_last)).alias("_next"),
    ).where((F.col("runs") > 0) & (F.col("day") <= F.lit(last_day)))
    return levels.select(
        F.explode(F.sequence(F.col("day"), F.date_sub(F.least("_next", F.lit(after_last)), 1))).alias("day"),
        "job_state",
        F.col("runs").cast("bigint").alias("runs"),
    )


def table_as_of(stored: DataFrame, applied: DataFrame, at) -> DataFrame:
    """The run table as known at instant ``at`` (time travel over the kept
    timeline), with all its columns: what one ingest into ``stored`` of all that
    was received before ``at`` gives, recorded at that instant."""
    t = ts_lit(at)
    live = applied.where((F.col("applied_from") < t) & (F.col("valid_to").isNull() | (t <= F.col("valid_to"))))
    return upsert_runs(conform(stored), live.select("job_run_id", "seq", *VALUE_COLUMNS), at)


def read_daily_table(stored: DataFrame, out_root: str, date, report_hour: int = 7) -> DataFrame:
    """The table version that :func:`publish_backfill` kept for a day's report;
    ``stored`` is the table that the backfill started from."""
    history = stored.sparkSession.read.parquet(f"{out_root}/history")
    return table_as_of(stored, history, instant(day(date)) + timedelta(hours=report_hour))


def publish_backfill(
    stored: DataFrame,
    deliveries: DataFrame,
    snapshots: DataFrame,
    out_root: str,
    start_date="2024-03-11",
    end_date="2024-03-31",
    days: int = m.DEFAULT_DAYS,
    k: int = 5,
) -> DataFrame:
    """Backfill the as-recorded daily reports and keep each day's table version.

    Writes under ``out_root``: ``history`` (the applied snapshot versions with
    their validity, from which :func:`read_daily_table` gives any day's table),
    ``metrics`` partitioned by date, and each day's report where
    :func:`runledger.plans.report.publish_report` puts it. Reports of other dates
    stay. Returns the metrics rows as written.
    """
    spark = stored.sparkSession
    applied_versions(stored, deliveries, snapshots).write.mode("overwrite").parquet(f"{out_root}/history")
    applied = spark.read.parquet(f"{out_root}/history")
    report = report_from_history(stored, applied, start_date, end_date, days)
    # All days are ranked together; a day's report then only reads its rows.
    placed_by_day(report).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(
        f"{out_root}/metrics"
    )
    in_range = F.col("report_date").between(F.lit(day(start_date)), F.lit(day(end_date)))
    metrics = spark.read.parquet(f"{out_root}/metrics").where(in_range)
    sizes = metrics.groupBy("report_date").count().collect()

    def publish(date) -> None:
        write_placed_report(metrics.where(F.col("report_date") == F.lit(date)), out_root, date, k)

    # A day's report is three small files; several days are written side by side.
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish, [r["report_date"] for r in sizes]))
    return metrics.select("report_date", *m.METRICS_COLUMNS)
