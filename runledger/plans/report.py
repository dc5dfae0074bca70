"""Report outputs: the CSV document, the dated daily report and backfills."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.functions.format import csv_field, format_run_time
from runledger.functions.time import day, instant, ts_lit
from runledger.operators import metrics as m
from runledger.operators.ordinal import with_ordinal
from runledger.schema import METRICS_COLUMNS
from runledger.session import reliable_checkpoint
from runledger.sources.runs import list_dirs, path_exists

CSV_HEADER = ",".join(METRICS_COLUMNS)
CSV_FILE = "metrics.csv"
PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("report_date", T.DateType()),
        T.StructField("rows", T.LongType()),
    ]
)


def csv_records(metrics: DataFrame) -> DataFrame:
    """The CSV document as rows ``(record_no, record)``: the header first, then
    one record per metrics row in report order. Fields are quoted only when
    they hold a comma, quote, CR or LF; NULL and empty text are empty."""
    return _placed_records(with_ordinal(metrics.select(*METRICS_COLUMNS), m.report_order(), "place"))


def _placed_records(placed: DataFrame) -> DataFrame:
    """:func:`csv_records` of metrics rows that have their ``place`` in the report."""
    record = F.concat_ws(
        ",",
        csv_field(F.col("job_name")),
        F.col("total_runs").cast("string"),
        F.col("success_count").cast("string"),
        F.col("failure_count").cast("string"),
        csv_field(F.col("last_run_state")),
        F.coalesce(format_run_time(F.col("last_run_time")), F.lit("")),
        F.coalesce(F.col("avg_execution_time_seconds").cast("string"), F.lit("")),
        csv_field(F.col("last_error_message")),
    )
    body = placed.select((F.col("place") + 1).cast("int").alias("record_no"), record.alias("record"))
    header = placed.sparkSession.range(0, 1, 1, 1).select(F.lit(1).alias("record_no"), F.lit(CSV_HEADER).alias("record"))
    return header.unionByName(body)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_single_text(records: DataFrame, folder: str, file_name: str) -> str:
    """Write ``record`` rows, in ``record_no`` order, as one UTF-8 file with
    '\\n' after every record, named ``file_name`` inside ``folder``."""
    spark = records.sparkSession
    staging = f"{folder}/_staging"
    records.repartition(1).sortWithinPartitions("record_no").select("record").write.mode("overwrite").option(
        "lineSep", "\n"
    ).text(staging)
    fs, staging_path = _hadoop_fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    target = f"{folder}/{file_name}"
    _, target_path = _hadoop_fs(spark, target)
    if fs.exists(target_path):
        fs.delete(target_path, False)
    if parts:
        fs.rename(parts[0], target_path)
    else:
        fs.create(target_path).close()
    fs.delete(staging_path, True)
    return target


def export_metrics_csv(metrics: DataFrame, folder: str) -> DataFrame:
    """Write the metrics as one CSV file under ``folder``; returns its records."""
    records = reliable_checkpoint(csv_records(metrics))
    write_single_text(records, folder, CSV_FILE)
    return records


def publish_report(
    runs: DataFrame, out_root: str, as_of=m.DEFAULT_AS_OF, days: int = m.DEFAULT_DAYS, k: int = 5
) -> DataFrame:
    """Write the dated report under ``out_root/report_date=YYYY-MM-DD/``:
    the metrics CSV, the fleet summary and the top ``k`` jobs. An empty
    window writes nothing. Returns one row per output written."""
    return write_report(reliable_checkpoint(m.job_metrics(runs, as_of, days)), out_root, as_of, k)


def write_report(metrics: DataFrame, out_root: str, as_of, k: int = 5) -> DataFrame:
    """Write one day's report from its per-job metrics; see :func:`publish_report`."""
    spark = metrics.sparkSession
    label = day(instant(as_of)).isoformat()
    if metrics.isEmpty():
        return spark.createDataFrame([], PUBLISHED_SCHEMA)
    folder = f"{out_root.rstrip('/')}/report_date={label}"
    export_metrics_csv(metrics, f"{folder}/metrics_csv")
    summary = m.fleet_summary(metrics, as_of)
    summary.write.mode("overwrite").parquet(f"{folder}/summary")
    top = m.top_failed_jobs(metrics, k)
    top.write.mode("overwrite").parquet(f"{folder}/top_jobs")
    report_day = day(instant(as_of))
    n_metrics = metrics.count()
    return spark.createDataFrame(
        [
            ("metrics_csv", report_day, n_metrics),
            ("summary", report_day, 1),
            ("top_jobs", report_day, min(k, n_metrics)),
        ],
        PUBLISHED_SCHEMA,
    )


def placed_by_day(metrics: DataFrame) -> DataFrame:
    """Metrics rows of many dates with their 1-based ``place`` in the report of
    their ``report_date``."""
    numbered = reliable_checkpoint(with_ordinal(metrics, [F.col("report_date"), *m.report_order()], "_n"))
    firsts = numbered.groupBy("report_date").agg(F.min("_n").alias("_first"))
    # One row per date.
    return numbered.join(F.broadcast(firsts), "report_date").withColumn("place", F.col("_n") - F.col("_first") + 1).drop("_n", "_first")


def write_placed_report(placed: DataFrame, out_root: str, as_of, k: int = 5) -> None:
    """Write one day's report as :func:`publish_report` does, from its rows of
    :func:`placed_by_day`, of which there must be some."""
    folder = f"{out_root.rstrip('/')}/report_date={day(instant(as_of)).isoformat()}"
    write_single_text(_placed_records(placed), f"{folder}/metrics_csv", CSV_FILE)
    m.fleet_summary(placed, as_of).write.mode("overwrite").parquet(f"{folder}/summary")
    top = placed.where(F.col("place") <= k).coalesce(1).sortWithinPartitions("place")
    top.select(*m.top_columns(F.col("place"))).write.mode("overwrite").parquet(f"{folder}/top_jobs")


def published_dates(spark: SparkSession, out_root: str) -> list[str]:
    if not path_exists(spark, out_root):
        return []
    return [d.split("=", 1)[1] for d in list_dirs(spark, out_root) if d.startswith("report_date=")]


def rolling_report_runs(
    runs: DataFrame, start_date, end_date, days: int = m.DEFAULT_DAYS, report_hour: int = 7
) -> DataFrame:
    """Each run once per daily report whose window [as_of - days, as_of)
    holds it, with ``report_date``; as_of is the report date at
    ``report_hour`` UTC. A run belongs to exactly ``days`` consecutive
    reports, so the expansion is bounded by the window length."""
    first, last = day(start_date), day(end_date)
    lo = instant(first) + timedelta(hours=report_hour) - timedelta(days=days)
    hi = instant(last) + timedelta(hours=report_hour)
    relevant = runs.where((F.col("started_on") >= ts_lit(lo)) & (F.col("started_on") < ts_lit(hi)))
    shifted = F.to_date(
        F.timestamp_micros(F.unix_micros("started_on") - F.lit(report_hour * 3_600_000_000))
    )
    expanded = relevant.withColumn("_offset", F.explode(F.sequence(F.lit(1), F.lit(days)))).withColumn(
        "report_date", F.date_add(shifted, F.col("_offset"))
    )
    return expanded.where(
        (F.col("report_date") >= F.lit(first)) & (F.col("report_date") <= F.lit(last))
    ).drop("_offset")


def rolling_daily_report(
    runs: DataFrame, start_date="2024-02-22", end_date="2024-03-10", days: int = m.DEFAULT_DAYS
) -> DataFrame:
    """The seven-day job metrics of every daily 07:00 report in a date range,
    windows bounded above by each report's time."""
    expanded = rolling_report_runs(runs, start_date, end_date, days)
    return (
        expanded.groupBy("report_date", "job_name")
        .agg(*m.metric_aggregates())
        .select("report_date", *m.metric_columns())
    )


def rolling_fleet_summary(
    runs: DataFrame, start_date="2024-02-22", end_date="2024-03-10", days: int = m.DEFAULT_DAYS
) -> DataFrame:
    """One fleet summary per report date with a non-empty window."""
    per_job = rolling_daily_report(runs, start_date, end_date, days)
    totals = per_job.groupBy("report_date").agg(
        F.sum("total_runs").cast("bigint").alias("total_runs"),
        F.sum("success_count").cast("bigint").alias("successful_runs"),
        F.sum("failure_count").cast("bigint").alias("failed_runs"),
        F.count("*").alias("distinct_jobs"),
    )
    return m.summary_columns(totals, F.col("report_date"))
