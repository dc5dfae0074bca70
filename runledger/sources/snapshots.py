"""Exported run snapshots: parsing and the current version of each run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.functions import json as J
from runledger.sources.tables import fence, spread

SNAPSHOT_COLUMNS = ["job_run_id", "seq", "snapshot_id", "captured_at", "payload"]


def with_payload(snapshots: DataFrame) -> DataFrame:
    """Adds ``doc``: the payload as a variant when it is a JSON object."""
    return fence(spread(snapshots).withColumn("doc", J.parse_object(F.col("payload"))))


def latest_per_run(rows: DataFrame, key: str = "job_run_id") -> DataFrame:
    """Keep, per ``key``, the row with the highest ``seq`` then ``snapshot_id``.

    Planned as a window top-1 per key, which Spark limits on both sides of the
    shuffle, so at most one row per key and map task crosses the network.
    """
    w = Window.partitionBy(key).orderBy(F.col("seq").desc(), F.col("snapshot_id").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def read_run_snapshots(snapshots: DataFrame) -> DataFrame:
    """Current metadata per run: the highest-version snapshot of each run id.

    Only rows whose payload is a JSON object with a text ``Id`` count. Exact
    repeats collapse to one row.
    """
    parsed = with_payload(snapshots)
    keyed = parsed.select(
        J.text_only(J.member(F.col("doc"), "$.Id")).alias("job_run_id"),
        "seq",
        "snapshot_id",
        "captured_at",
        "payload",
    ).where(F.col("job_run_id").isNotNull())
    return latest_per_run(keyed).select(*SNAPSHOT_COLUMNS)
