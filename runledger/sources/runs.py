"""The run table on storage: scanning, creating and writing versions.

The table is plain Parquet. It is never changed in place: each ingest writes
a new version folder and readers pick the newest complete one, so a failed
or retried write cannot damage the version it started from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS, Field
from runledger.schema import RUN_TABLE_COLUMNS, RUN_TABLE_SCHEMA


def added_fields(fields: Sequence[Field]) -> list[Field]:
    """Fields of a mapping that widen the run table, in their order."""
    return [f for f in fields if f.column not in RUN_TABLE_COLUMNS]


def conform(df: DataFrame, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Select the run-table columns in order, cast to their declared types, then
    those of added ``fields``; these are NULL where ``df`` lacks them."""
    added = [
        (F.col(f.column) if f.column in df.columns else F.lit(None)).cast(f.dtype).alias(f.column) for f in added_fields(fields)
    ]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RUN_TABLE_SCHEMA.fields], *added)


START_DAY = "start_day"


def scan_runs(spark: SparkSession, path: str, started_from=None, fields: Sequence[Field] = RUN_FIELDS) -> DataFrame:
    """Read a stored run table with its declared schema.

    Stored times are instants, so they read the same in any session time zone.
    With ``started_from`` (an instant) and a table written partitioned by UTC
    start date, only the date folders that can hold runs started from then
    are read; callers still filter on ``started_on`` itself.
    """
    df = spark.read.parquet(path)
    if started_from is not None and START_DAY in df.columns:
        from runledger.functions.time import day

        df = df.where(F.col(START_DAY) >= F.lit(day(started_from)))
    return conform(df, fields)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def path_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def ensure_run_table(spark: SparkSession, path: str) -> DataFrame:
    """Create an empty run table at ``path`` when nothing is there; leave an
    existing table untouched. Returns the table's rows."""
    if not _exists(spark, path):
        spark.createDataFrame([], RUN_TABLE_SCHEMA).write.mode("ignore").parquet(path)
    return scan_runs(spark, path)


VERSION_PREFIX = "version="


def latest_version_path(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest complete version of a versioned run table."""
    done = [
        d
        for d in list_dirs(spark, table_dir)
        if d.startswith(VERSION_PREFIX) and _exists(spark, f"{table_dir}/{d}/_SUCCESS")
    ]
    if not done:
        return None
    newest = max(done, key=lambda d: int(d[len(VERSION_PREFIX):]))
    return f"{table_dir}/{newest}"


def write_version(runs: DataFrame, table_dir: str, version: int, fields: Sequence[Field] = RUN_FIELDS) -> str:
    """Write ``runs`` as version ``version`` of the table (overwriting only a
    partial or earlier attempt at that same version), partitioned by UTC
    start date so window reports read only the recent date folders.

    Rows of a date are brought together first, and dates of much data split, so
    that the number of files follows the data rather than tasks times dates."""
    from runledger.functions.format import utc_date

    path = f"{table_dir}/{VERSION_PREFIX}{version}"
    dated = conform(runs, fields).withColumn(START_DAY, utc_date(F.col("started_on")))
    dated.hint("rebalance", START_DAY).write.mode("overwrite").partitionBy(START_DAY).parquet(path)
    return path


def next_version(spark: SparkSession, table_dir: str) -> int:
    versions = [
        int(d[len(VERSION_PREFIX):]) for d in list_dirs(spark, table_dir) if d.startswith(VERSION_PREFIX)
    ]
    return max(versions, default=0) + 1


def scan_runs_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    num_partitions: int = 64,
) -> DataFrame:
    """Read a run table kept in a relational database (the JDBC driver must be
    on the classpath), split into ``num_partitions`` parallel range reads on
    the ``id`` key. Columns missing there (``seq``) come back NULL."""
    props = dict(properties or {})
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds", properties=props)
        .first()
    )
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=props)
    else:
        df = spark.read.jdbc(
            url, table, column="id", lowerBound=int(lo), upperBound=int(hi) + 1,
            numPartitions=num_partitions, properties=props,
        )
    for name in RUN_TABLE_SCHEMA.fieldNames():
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None))
    return conform(df)
