"""Incidents, retries and shifts at their edges, on made-up runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from runledger.functions.format import mean_of
from runledger.operators import incidents, shifts
from tests.test_sequences import T0, table


def test_incident_edges(spark):
    rows = [(job, run, "FAILED", start, 0) for job, run, start in [("j", "a", 0), ("k", "b", 15), ("j", "c", 30), ("j", "d", 46)]]
    runs = table(spark, rows).withColumn("error_message", F.concat(F.lit("lost node "), F.col("id")))
    got = sorted(tuple(r) for r in incidents.failure_incidents(runs).collect())
    minute = lambda n: T0 + dt.timedelta(minutes=n)
    assert got == [("lost node #", minute(0), minute(30), 3, 2), ("lost node #", minute(46), minute(46), 1, 1)]


def test_long_chain_of_retries(spark):
    rows = [("j", f"r{i:03}", "FAILED", 20 * i, 10) for i in range(70)]
    rows += [("j", "s", "SUCCEEDED", 1400, 5), ("j", "t", "FAILED", 1500, 10), ("j", "u", "FAILED", 1541, 1)]
    rows += [("k", "a", "FAILED", 0, 50), ("k", "b", "FAILED", 10, 45), ("k", "c", "SUCCEEDED", 60, 1)]  # c retries b alone
    chains = incidents.retry_chains(table(spark, rows))
    got = {(r["first_run_id"], r["retries"], r["last_run_id"], r["recovered"]) for r in chains.collect()}
    assert got == {("r000", 70, "s", True), ("b", 1, "c", True)}
    outcomes = {r["retry"]: (r["tried"], r["succeeded"]) for r in incidents.retry_outcomes(chains).collect()}
    assert outcomes[1] == (2, 1) and outcomes[2] == (1, 0) and outcomes[70] == (1, 1)


def test_shift_lies_where_durations_change(spark):
    took = [10, 10, 11, 30, 31, 31]
    runs = table(spark, [("j", f"r{i}", "SUCCEEDED", 40 * i, 1) for i in range(6)] + [("even", "e", "SUCCEEDED", 0, 1)])
    seconds = F.element_at(F.array(*[F.lit(t) for t in [*took, 5]]), F.col("id").cast("int"))
    (row,) = shifts.duration_shifts(runs.withColumn("execution_time_seconds", seconds.cast("decimal(12,2)"))).collect()
    assert (row["shifted_at"], row["runs_before"], row["runs_after"]) == (T0 + dt.timedelta(minutes=120), 3, 3)
    assert (row["avg_before"], row["avg_after"]) == (Decimal("10.33"), Decimal("30.67"))


def test_means_of_many_amounts_round_once(spark):
    # 3 million amounts that sum up to just less than 5.5 hundredths each.
    rows = [(16_499_999, 3_000_000), (16_500_000, 3_000_000), (-16_500_000, 3_000_000), (0, 0), (7, 1)]
    df = spark.createDataFrame(rows, "total long, n long")
    for total in (F.col("total"), F.col("total").cast("decimal(30,0)")):
        found = [r[0] for r in df.select(mean_of(total, F.col("n"))).collect()]
        assert found == [Decimal("0.05"), Decimal("0.06"), Decimal("-0.06"), None, Decimal("0.07")]
