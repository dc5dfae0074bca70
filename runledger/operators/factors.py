"""Which settings of runs go with failures, alone and combined."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.fields import RUN_FIELDS, int_field, lenient, text_field
from runledger.functions.format import utc_hour
from runledger.operators.metrics import is_failure
from runledger.operators.runs import current_coerced_runs
from runledger.schema import FINAL_STATES
from runledger.session import reliable_checkpoint

SETTINGS = (text_field("WorkerType", "worker_type"), text_field("Version", "version"), lenient(int_field("Attempt", "attempt")))
FACTORS = ["worker_type", "version", "attempt", "start_hour"]


def failure_factors(snapshots: DataFrame, min_runs: int = 100) -> DataFrame:
    """Failure rates of ended runs for each combination of values of one or more
    factors that at least ``min_runs`` runs have.

    Runs are counted once per combination of all factors; the sets of fewer
    factors are added up from these counts. ``factors`` names the set, ``lift``
    compares with the failure rate of all runs. Other factors' columns are NULL.
    """
    current = current_coerced_runs(snapshots, (*RUN_FIELDS, *SETTINGS))
    ended = current.where((F.size("violations") == 0) & F.col("job_state").isin(FINAL_STATES))
    counted = reliable_checkpoint(
        ended.withColumn("start_hour", utc_hour(F.col("started_on")))
        .groupBy(*FACTORS)
        .agg(F.count("*").alias("n"), F.count_if(is_failure()).alias("failed"))
    )
    every = counted.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed")).first()
    overall = every["failed"] / every["n"] if every["n"] else 0.0
    used = F.array_compact(F.array(*[F.when(F.grouping(f) == 0, f) for f in FACTORS]))
    sets = counted.cube(*FACTORS).agg(F.array_join(used, ",").alias("factors"), F.sum("n").alias("runs"), F.sum("failed").alias("failures"))
    rate = F.col("failures") / F.col("runs")
    return sets.where((F.col("factors") != "") & (F.col("runs") >= min_runs)).select(
        "factors",
        *FACTORS,
        "runs",
        "failures",
        rate.alias("failure_rate"),
        (rate / F.lit(overall) if overall else F.lit(None).cast("double")).alias("lift"),
    )
