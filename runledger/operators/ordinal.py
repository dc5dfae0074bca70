"""Gapless 1-based numbering of a DataFrame in a total order, without
funnelling it through one task.

Rows are range-partitioned on the order, numbered within their partition,
and shifted by the row count of all earlier partitions. The partitioned rows
are checkpointed first so that the numbering and the counts see the same
partitions. Only one count per partition reaches the broadcast side, so its
size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.session import reliable_checkpoint


def with_ordinal(df: DataFrame, order: Sequence[Column], name: str = "ordinal", partitions: int | None = None) -> DataFrame:
    """``df`` plus column ``name`` = 1-based position in ``order`` (a total
    order: ties must be broken by the caller)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_part", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = ranged.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
