"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def bus_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bus_events")


def run_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_snapshots")


def job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from runledger.sources.runs import scan_runs

    return scan_runs(spark, table_path(data_dir, "job_runs"))


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row-wise work (JSON parsing) at least one partition per
    core. Large inputs already scan as many splits and pass unchanged; only a
    scan with fewer splits than cores (a small file, a single row group) is
    spread round-robin first."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def fence(df: DataFrame) -> DataFrame:
    """Keep later filters above this point of the plan.

    The optimizer pushes a filter below a projection by substituting the
    projected expressions into it. For columns decoded from JSON that repeats
    the parse once per predicate and moves it under the exchange that spreads
    the work. Passing the rows through a one-element ``inline`` (a generator,
    whose outputs filters are not pushed past) keeps each row decoded once,
    after the spread.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
