"""Session helpers: UTC pinning, checkpoint and work folders.

Every job pins ``spark.sql.session.timeZone`` to UTC, because run times are
UTC instants and day boundaries of reports are UTC days. Folders for
checkpoints and job outputs come from the session's settings
(``spark.checkpoint.dir`` and ``spark.runledger.workDir``), never from a
machine-local default.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.runledger.workDir"


def builder(app_name: str = "runledger", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.variant.allowDuplicateKeys", "true")
        .config("spark.ui.enabled", "false")
    )


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (report days are UTC days), and let the
    last of repeated JSON keys count."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster.

    Reads ``spark.checkpoint.dir`` from the session and registers it with the
    SparkContext when that has not happened yet. Only a session without the
    setting (a local test session) gets a private folder of its own; on a
    cluster the setting must name storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        conf_dir = tempfile.mkdtemp(prefix="runledger-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", conf_dir)
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def work_dir(spark: SparkSession) -> str:
    """Root folder for outputs of jobs that are not given an explicit path."""
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/runledger-work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions
    (for example numbering by partition offsets), and to survive executor loss
    without recomputing a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
