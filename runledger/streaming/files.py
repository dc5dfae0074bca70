"""Streaming file sources and per-batch output folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.sources.runs import list_dirs, path_exists

BATCH_PREFIX = "batch_id="


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def stream_parquet(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``path`` (a folder that
    files land in, or one file)."""
    if _is_file(spark, path):
        # The file source lists folders; a one-file glob makes it list just that file.
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_PREFIX}{batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output; a retried batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All batch folders under ``root`` (optionally only those before a batch),
    with the ``batch_id`` column; empty when nothing was written yet."""
    with_id = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, root) or not any(d.startswith(BATCH_PREFIX) for d in list_dirs(spark, root)):
        return spark.createDataFrame([], with_id)
    df = spark.read.schema(with_id).parquet(root)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df


def run_to_end(query) -> None:
    """Wait for a query started with an available-now trigger and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
