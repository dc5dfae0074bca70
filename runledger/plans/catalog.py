"""Every job as a function of ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``bus_events``, ``run_snapshots`` and
``job_runs``. Each function reads what it needs, pins the session to UTC and
returns a DataFrame; jobs with side effects (table versions, reports, CSV)
write below the session's work folder (``spark.runledger.workDir``, else a
folder inside ``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger import fields as fld
from runledger.functions.time import instant
from runledger.operators import anomalies as an
from runledger.operators import clusters
from runledger.operators import concurrency as cc
from runledger.operators import errors as er
from runledger.operators import events as ev
from runledger.operators import factors, followers, forecast
from runledger.operators import history as hs
from runledger.operators import incidents, limits
from runledger.operators import merge
from runledger.operators import metrics as m
from runledger.operators import quantiles as qt
from runledger.operators import remaining, risk
from runledger.operators import runs as rn
from runledger.operators import sequences as sq
from runledger.operators import schedule, shifts, versions
from runledger.plans import hourly
from runledger.plans import ingest as ing
from runledger.plans import rebuild as rb
from runledger.plans import replay as rpl
from runledger.plans import report as rp
from runledger.plans import retries
from runledger.session import fresh_dir, use_utc
from runledger.sources import runs as stored
from runledger.sources import tables
from runledger.sources.events import read_events as decode_events
from runledger.sources.snapshots import read_run_snapshots as current_snapshots
from runledger.streaming import ingest as sti
from runledger.streaming import silence
from runledger.streaming import views as stv

# Report parameters used when a job is run without arguments.
AS_OF = "2024-03-08 07:00:00"
DAYS = 7
INGEST_REPORT_AS_OF = "2024-03-25 07:00:00"
BATCH_TIME = "2024-03-31 12:00:00"


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.job_runs(spark, data_dir)


def _bus(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.bus_events(spark, data_dir)


def _snaps(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.run_snapshots(spark, data_dir)


# --- report over the stored table -------------------------------------------------


def job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.job_metrics(_runs(spark, data_dir), AS_OF, DAYS)


def job_metrics_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.job_metrics(_runs(spark, data_dir), AS_OF, DAYS, last_error="failed")


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fleet_summary(job_metrics(spark, data_dir), AS_OF)


def top_failed_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.top_failed_jobs(job_metrics(spark, data_dir), 5)


def rank_jobs_by_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.rank_jobs_by_failures(job_metrics(spark, data_dir))


def filter_trailing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.filter_trailing_window(_runs(spark, data_dir), AS_OF, DAYS)


def latest_run_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.latest_run_per_job(_runs(spark, data_dir), AS_OF, DAYS)


def attach_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.attach_latest_run(_runs(spark, data_dir), AS_OF, DAYS)


def last_failure_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.last_failure_message(_runs(spark, data_dir), AS_OF, DAYS)


def success_rate_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.success_rate_by_job(_runs(spark, data_dir), AS_OF, DAYS)


def recently_recorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.recently_recorded_runs(_runs(spark, data_dir), 5)


def scan_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _runs(spark, data_dir)


def ensure_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stored.ensure_run_table(spark, tables.table_path(data_dir, "job_runs"))


# --- event path --------------------------------------------------------------------


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_events(_bus(spark, data_dir))


def filter_event_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.filter_event_pattern(_bus(spark, data_dir))


def validate_run_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.validate_run_keys(_bus(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.enrich_events(_bus(spark, data_dir), _snaps(spark, data_dir))


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.unmatched_events(_bus(spark, data_dir), _snaps(spark, data_dir))


def stale_state_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.stale_state_events(_bus(spark, data_dir), _snaps(spark, data_dir))


def ingest_rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.ingest_rejects_by_reason(_bus(spark, data_dir), _snaps(spark, data_dir))


def dedupe_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.dedupe_deliveries(_bus(spark, data_dir))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.duplicate_deliveries(_bus(spark, data_dir))


# --- snapshots ---------------------------------------------------------------------


def read_run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_snapshots(_snaps(spark, data_dir))


def normalize_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.normalize_runs(_snaps(spark, data_dir))


def check_run_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.check_run_constraints(_snaps(spark, data_dir))


def payload_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.payload_key_inventory(_snaps(spark, data_dir))


def snapshot_seq_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.snapshot_seq_conflicts(_snaps(spark, data_dir))


def job_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    return rn.job_renames(_runs(spark, data_dir), _snaps(spark, data_dir))


def run_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "run-history")
    return versions.write_run_history(_snaps(spark, data_dir), f"{base}/history", f"{base}/refused")


def reconcile_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.reconcile_run_table(_runs(spark, data_dir), _snaps(spark, data_dir), "2024-03-10 00:00:00")


# --- run table ---------------------------------------------------------------------


def storable_snapshot_updates(snapshots: DataFrame) -> DataFrame:
    """Every coerced snapshot without a violation, as upsert input."""
    coerced = rn.coerce_snapshots(snapshots)
    return coerced.where(F.size("violations") == 0).drop("violations", "captured_at", "run_key")


def upsert_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    updates = storable_snapshot_updates(_snaps(spark, data_dir))
    return merge.upsert_runs(_runs(spark, data_dir), updates, BATCH_TIME)


def assign_run_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    snaps = rn.coerce_snapshots(_snaps(spark, data_dir)).where(F.col("run_key").isNotNull())
    return merge.assign_run_ids(_runs(spark, data_dir), snaps.select(F.col("run_key").alias("job_run_id")))


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "ingest")
    path = ing.ingest_to_table(
        _bus(spark, data_dir),
        _snaps(spark, data_dir),
        f"{base}/job_runs",
        f"{base}/rejects",
        BATCH_TIME,
        seed=_runs(spark, data_dir),
    )
    return stored.scan_runs(spark, path)


def retry_refused_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return retries.apply_retried_events(
        _bus(spark, data_dir), _snaps(spark, data_dir), _runs(spark, data_dir), fresh_dir(spark, "retries"), BATCH_TIME
    )


# Worker settings of a run, stored beside the standard fields.
WORKER_FIELDS = (
    fld.text_field("WorkerType", "worker_type"),
    fld.lenient(fld.int_field("NumberOfWorkers", "number_of_workers")),
    fld.lenient(fld.int_field("Timeout", "timeout")),
)


def ingest_added_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest with a wider mapping: the run table gains the worker settings."""
    base, fields = fresh_dir(spark, "ingest-wide"), fld.RUN_FIELDS + WORKER_FIELDS
    path = ing.ingest_to_table(
        _bus(spark, data_dir),
        _snaps(spark, data_dir),
        f"{base}/job_runs",
        f"{base}/rejects",
        BATCH_TIME,
        seed=_runs(spark, data_dir),
        fields=fields,
    )
    return stored.scan_runs(spark, path, fields=fields)


def run_table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    result = ing.ingest_events(_bus(spark, data_dir), _snaps(spark, data_dir), _runs(spark, data_dir), BATCH_TIME)
    return merge.outcome_counts(result.runs)


# --- trends and audits -------------------------------------------------------------


def week_over_week_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.week_over_week_failures(_runs(spark, data_dir), AS_OF)


def new_jobs_in_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.new_jobs_in_window(_runs(spark, data_dir), AS_OF, DAYS)


def silent_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.silent_jobs(_runs(spark, data_dir), AS_OF)


def job_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.job_daily_stats(_runs(spark, data_dir))


def hourly_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.hourly_failure_profile(_runs(spark, data_dir))


def capacity_usage_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.capacity_usage_per_job(_runs(spark, data_dir))


def run_table_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.run_table_anomalies(_runs(spark, data_dir))


def stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return hs.stuck_runs(_runs(spark, data_dir), "2024-03-10 00:00:00", 24)


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.failure_streaks(_runs(spark, data_dir))


def time_to_recover(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.time_to_recover(_runs(spark, data_dir))


def flapping_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sq.flapping_jobs(_runs(spark, data_dir))


def failure_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.failure_incidents(_runs(spark, data_dir))


def retry_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chains, as written; beside them, how often each retry succeeded."""
    base = fresh_dir(spark, "retry-chains")
    incidents.retry_chains(_runs(spark, data_dir)).write.parquet(f"{base}/chains")
    chains = spark.read.parquet(f"{base}/chains")
    incidents.retry_outcomes(chains).write.parquet(f"{base}/outcomes")
    return chains


def duration_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return shifts.duration_shifts(_runs(spark, data_dir))


def job_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    return limits.job_sla_breaches(_runs(spark, data_dir), _snaps(spark, data_dir))


def missed_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    return schedule.missed_starts(_runs(spark, data_dir), "2024-03-10 00:00:00")


def failure_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return factors.failure_factors(_snaps(spark, data_dir))


def run_time_left(spark: SparkSession, data_dir: str) -> DataFrame:
    return remaining.run_time_left(_runs(spark, data_dir), "2024-03-10 00:00:00")


def job_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    return followers.job_followers(_runs(spark, data_dir), "2024-02-15", "2024-03-10")


def forecast_job_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_job_load(_runs(spark, data_dir), "2024-03-03", 7)


def failure_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    return followers.failure_cascades(_runs(spark, data_dir), "2024-02-15", "2024-03-10")


def peak_concurrency_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.peak_concurrency_per_job(_runs(spark, data_dir), "2024-03-10 00:00:00")


def fleet_running_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return cc.fleet_running_by_hour(
        _runs(spark, data_dir), "2024-02-15 00:00:00", "2024-03-10 00:00:00", "2024-03-10 00:00:00"
    )


def top_error_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return er.top_error_messages(_runs(spark, data_dir), AS_OF, DAYS, 20)


def error_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return er.error_message_templates(_runs(spark, data_dir))


def approx_top_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return er.approx_top_errors(_runs(spark, data_dir), 10)


def duration_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.duration_quantiles_exact(_runs(spark, data_dir), AS_OF, DAYS)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.approx_duration_quantiles(_runs(spark, data_dir), AS_OF, DAYS)


def approx_distinct_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.approx_distinct_jobs(_runs(spark, data_dir))


def event_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.event_delivery_lag(_bus(spark, data_dir))


# --- report outputs ----------------------------------------------------------------


def export_metrics_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.export_metrics_csv(job_metrics(spark, data_dir), fresh_dir(spark, "metrics-csv"))


def publish_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.publish_report(_runs(spark, data_dir), fresh_dir(spark, "reports"), AS_OF, DAYS)


def rolling_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rolling_daily_report(_runs(spark, data_dir), "2024-02-22", "2024-03-10", DAYS)


def rolling_fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rp.rolling_fleet_summary(_runs(spark, data_dir), "2024-02-22", "2024-03-10", DAYS)


def ingest_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "daily")
    path = ing.ingest_to_table(
        _bus(spark, data_dir),
        _snaps(spark, data_dir),
        f"{base}/job_runs",
        f"{base}/rejects",
        BATCH_TIME,
        seed=_runs(spark, data_dir),
    )
    cutoff = instant(INGEST_REPORT_AS_OF) - timedelta(days=DAYS)
    table = stored.scan_runs(spark, path, started_from=cutoff)
    rp.publish_report(table, f"{base}/reports", INGEST_REPORT_AS_OF, DAYS)
    return m.job_metrics(table, INGEST_REPORT_AS_OF, DAYS)


# --- streaming ---------------------------------------------------------------------


def _stream_ingest_root(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    root = fresh_dir(spark, "stream-ingest")
    use_utc(spark)
    sti.stream_ingest(
        spark,
        tables.table_path(data_dir, "bus_events"),
        tables.table_path(data_dir, "run_snapshots"),
        tables.table_path(data_dir, "job_runs"),
        root,
    )
    return root, tables.table_path(data_dir, "job_runs")


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root, base = _stream_ingest_root(spark, data_dir)
    return sti.current_run_table(spark, base, root)


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root, base = _stream_ingest_root(spark, data_dir)
    return sti.failure_alerts(spark, base, root)


def stream_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    root, base = _stream_ingest_root(spark, data_dir)
    return m.job_metrics(sti.current_run_table(spark, base, root), INGEST_REPORT_AS_OF, DAYS)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stv.stream_latest_state(
        spark,
        tables.table_path(data_dir, "bus_events"),
        tables.table_path(data_dir, "run_snapshots"),
        fresh_dir(spark, "latest-state"),
    )


def stream_silent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return silence.stream_silent_runs(
        spark,
        tables.table_path(data_dir, "bus_events"),
        tables.table_path(data_dir, "run_snapshots"),
        fresh_dir(spark, "silent-runs"),
    )


def stream_snapshot_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stv.stream_snapshot_latest(
        spark, tables.table_path(data_dir, "run_snapshots"), fresh_dir(spark, "snapshot-latest")
    )


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return stv.stream_event_counts(
        spark,
        tables.table_path(data_dir, "bus_events"),
        tables.table_path(data_dir, "run_snapshots"),
        fresh_dir(spark, "event-counts"),
    )


# --- rebuild and replay ------------------------------------------------------------


def rebuild_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "rebuild")
    return rb.rebuild_to(_snaps(spark, data_dir), f"{base}/job_runs", f"{base}/left_out")


def daily_report_as_recorded(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpl.publish_backfill(
        _runs(spark, data_dir),
        _bus(spark, data_dir),
        _snaps(spark, data_dir),
        fresh_dir(spark, "backfill"),
        "2024-03-11",
        "2024-03-31",
        DAYS,
    )


def incremental_job_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly.incremental_job_metrics(
        _runs(spark, data_dir), _bus(spark, data_dir), _snaps(spark, data_dir), fresh_dir(spark, "hourly-report")
    )


def replay_run_table_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return rpl.replay_run_table_daily(
        _runs(spark, data_dir), _bus(spark, data_dir), _snaps(spark, data_dir), "2024-03-10", "2024-03-31"
    )


# --- learned reports and field mapping -----------------------------------------------


def failure_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    base = fresh_dir(spark, "failure-risk")
    result = risk.failure_risk_model(_runs(spark, data_dir), risk.DEFAULT_SPLIT)
    return risk.save(result, f"{base}/model", f"{base}/scores")


def duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.duration_anomalies(_runs(spark, data_dir))


# An example mapping: the standard fields without DPUSeconds, plus the worker
# settings some exports carry and the number of job arguments (a Python
# coercion: len() of the arguments object).
CUSTOM_FIELDS = tuple(f for f in fld.RUN_FIELDS if f.key != "DPUSeconds") + (
    fld.text_field("WorkerType", "worker_type", max_length=32),
    fld.int_field("NumberOfWorkers", "number_of_workers"),
    fld.int_field("Timeout", "timeout_minutes"),
    fld.python_field("Arguments", "argument_count", T.IntegerType(), len),
)


def custom_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots normalised and checked under a user-supplied field list."""
    return rn.coerce_snapshots(_snaps(spark, data_dir), CUSTOM_FIELDS).drop("run_key")


def error_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return clusters.error_message_clusters(_runs(spark, data_dir))
