"""Approximate and learned reports against exact computations."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.functions.format import utc_date
from runledger.functions.time import ts_lit
from runledger.operators import anomalies, clusters, errors, quantiles, risk
from runledger.operators.metrics import filter_trailing_window
from runledger.schema import RUN_TABLE_SCHEMA
from runledger.sources import tables
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def runs(spark):
    cached = tables.job_runs(spark, data_dir("sf0.01")).cache()
    yield cached
    cached.unpersist()


def test_approx_distinct_jobs_within_five_percent(runs):
    approx = {r["day"]: r["distinct_jobs"] for r in quantiles.approx_distinct_jobs(runs).collect()}
    exact = {
        r["day"]: r["n"]
        for r in runs.where(F.col("started_on").isNotNull())
        .groupBy(utc_date(F.col("started_on")).alias("day"))
        .agg(F.count_distinct("job_name").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_quantiles_rank_error(runs):
    window = filter_trailing_window(runs).where(F.col("execution_time_seconds").isNotNull())
    values = {}
    for r in window.select("job_name", F.col("execution_time_seconds").cast("double").alias("x")).collect():
        values.setdefault(r["job_name"], []).append(r["x"])
    for r in quantiles.approx_duration_quantiles(runs).collect():
        xs = sorted(values[r["job_name"]])
        n = len(xs)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert xs[0] <= est <= xs[-1]
            target = math.ceil(q * n)
            lo = sum(1 for x in xs if x < est) + 1
            hi = sum(1 for x in xs if x <= est)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_errors_bounds(runs):
    templates = errors.error_templates(runs)
    exact = {r["template"]: r["count"] for r in templates.groupBy("template").count().collect()}
    n = sum(exact.values())
    k = 10
    got = {r["template"]: r["runs"] for r in errors.approx_top_errors(runs, k).collect()}
    assert len(got) <= k
    for template, runs_exact in exact.items():
        if runs_exact > n / k:
            assert template in got
    for template, estimate in got.items():
        assert abs(estimate - exact[template]) <= 0.005 * n
        assert exact[template] >= n / (10 * k)


def test_approx_top_errors_needs_no_python_worker(runs, capsys):
    errors.approx_top_errors(runs).explain()
    plan = capsys.readouterr().out
    assert "approx_top_k" in plan and "InPandas" not in plan


def test_failure_risk_quality(spark):
    runs = tables.job_runs(spark, data_dir("sf0.1"))
    result = risk.failure_risk_model(runs)
    labels = runs.select("job_run_id", (F.col("job_state") == "FAILED").cast("int").alias("y"))
    scored = result.scores.join(labels, "job_run_id").toPandas()
    assert len(scored) >= 1000
    y = scored["y"].to_numpy()
    p = scored["failure_probability"].to_numpy()
    assert ((p >= 0) & (p <= 1)).all()
    ranks = scored["failure_probability"].rank().to_numpy()
    pos, neg = y.sum(), len(y) - y.sum()
    auc = (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    train = runs.where(F.col("started_on").isNotNull() & (F.col("started_on") < ts_lit(risk.DEFAULT_SPLIT)))
    rate = train.agg(F.avg((F.col("job_state") == "FAILED").cast("double"))).first()[0]
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    constant_loss = -np.mean(y * np.log(rate) + (1 - y) * np.log(1 - rate))
    assert auc >= 0.62
    assert model_loss <= constant_loss


def _runs(spark, rows):
    full = [
        (i + 1, name, f"r{i}", state, dt.datetime(2024, 3, 1) + dt.timedelta(hours=i), None,
         Decimal(str(secs)) if secs is not None else None, err, None, None, None, dt.datetime(2024, 3, 2), 1)
        for i, (name, state, secs, err) in enumerate(rows)
    ]
    return spark.createDataFrame(full, RUN_TABLE_SCHEMA)


def test_duration_anomalies_flags_outlier(spark):
    rows = [("steady", "SUCCEEDED", 100 + (i % 5), None) for i in range(30)] + [("steady", "SUCCEEDED", 5000, None)]
    rows += [("short", "SUCCEEDED", 10, None)] * 3  # too few runs for a baseline of their own
    flagged = anomalies.duration_anomalies(_runs(spark, rows)).collect()
    found = sorted((r["job_name"], r["execution_time_seconds"], r["direction"], r["baseline"]) for r in flagged)
    assert found == [("short", Decimal("10.00"), "fast", "fleet")] * 3 + [("steady", Decimal("5000.00"), "slow", "job")]


def test_error_clusters_group_near_copies(spark, scratch_dir):
    # Made-up error texts: two causes with varying details, one unrelated message.
    hosts = ["alpha", "bravo", "charlie", "delta", "echo", "foxtrot"]
    rows = [("a", "FAILED", 1, f"Connection refused: warehouse-{h}.internal:5432 after 3 retries") for h in hosts]
    rows += [("b", "FAILED", 1, f"Container killed on executor {h}: exceeded memory limit (900 MB of 512 MB used)") for h in hosts]
    rows += [("c", "FAILED", 1, "Stopped by user")]
    result = clusters.error_message_clusters(_runs(spark, rows))
    by_template = {r["template"]: r["cluster_id"] for r in result.collect()}
    conn = {c for t, c in by_template.items() if t.startswith("Connection")}
    mem = {c for t, c in by_template.items() if t.startswith("Container")}
    assert len([t for t in by_template if t.startswith("Connection")]) == 6
    assert len(conn) == 1 and len(mem) == 1 and conn != mem
    assert by_template["Stopped by user"] not in conn | mem


def _groups(pairs) -> set[frozenset]:
    groups: dict = {}
    for a, b in pairs:
        both = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(both, both))
    return {frozenset(g) for g in groups.values()}


def test_error_clusters_connect_what_all_pairs_do(spark):
    # Made-up error texts: causes of five words each, of which every text has some, and words of its own.
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7))
    causes = [[word() for _ in range(5)] for _ in range(12)]
    texts = [" ".join([*rng.choice(causes)[: rng.randrange(3, 6)], word()]) for _ in range(150)]
    grams = {t: {t[i : i + 3] for i in range(len(t) - 2)} for t in texts}
    similar = [(a, b) for a in grams for b in grams if len(grams[a] & grams[b]) >= 0.5 * len(grams[a] | grams[b])]
    expected = _groups(similar)
    assert 12 <= len(expected) < 100
    found = clusters.error_message_clusters(_runs(spark, [("a", "FAILED", 1, t) for t in texts])).collect()
    assert _groups((r["template"], r["cause"]) for r in found) == expected
    templates = spark.createDataFrame(list(enumerate(grams)), "tid long, template string")
    links = clusters.similar_links(clusters.with_grams(templates), 0.5, block=4).collect()
    names = list(grams)
    assert _groups([(t, t) for t in names] + [(names[r["a"]], names[r["b"]]) for r in links]) == expected
