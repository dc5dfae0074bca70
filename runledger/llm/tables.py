"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runledger.session import fresh_dir

BROADCAST_BYTES = 64 << 20


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Later steps neither repeat the work behind it nor lose it with an executor,
    and joins see a plain scan, whose skewed partitions Spark can split.
    """
    path = fresh_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """What runs inside hands Python workers at most so many rows at a time, as
    thousands of whole texts take much memory on both sides."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def broadcast_if_small(df: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` marked for a broadcast join if its counted rows, at ``row_bytes``
    in memory each, stay within ``limit``; otherwise as it is, to be shuffled."""
    return F.broadcast(df) if df.count() * row_bytes <= limit else df
