"""Connected components, joins on heavy keys, and JSON text beside an object."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from runledger.functions import json as J
from runledger.operators.components import connected_components
from runledger.operators.sequences import time_to_recover
from runledger.operators.skew import join_one_per_key


def _components(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    return {r["node"]: r["component"] for r in found.collect()}


def test_long_chain_is_one_component(spark):
    ids = list(range(200))
    random.Random(1).shuffle(ids)
    assert _components(spark, list(zip(ids, ids[1:]))) == dict.fromkeys(range(200), 0)


def test_components_equal_a_search(spark):
    rng = random.Random(2)
    links = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= (root[a], root[b]) != (least, least)
            root[a] = root[b] = least
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    assert _components(spark, links) == {n: r for n, r in root.items() if n not in alone}


def test_no_links(spark):
    assert _components(spark, []) == {}


def test_heavy_key_is_spread(spark):
    rows = spark.range(10_000).select("id", F.lit("hot").alias("job"))
    per_key = spark.createDataFrame([("hot", 1), ("other", 2)], "job string, n int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_one_per_key(rows, per_key, "job", F.col("id"))
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(sizes) == 10_000 and len(sizes) >= 4 and max(sizes) < 6_000


def test_only_a_whole_object_is_parsed(spark):
    # Made-up bodies: damaged, doubled and odd JSON.
    bodies = {
        '{"a": 1}': "1", ' {"a": 1} \n': "1", '{"a": 1} trailing': None, '{"a": 1}{"a": 2}': None,
        '{"a": 1, "a": 2}': "2", "[1]": None, '{"a": 1': None, "": None, '{"a": 1},{"a": 2}': None, "{}]": None,
    }
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.createDataFrame([(b,) for b in [*bodies, None]], "body string").withColumn("doc", J.parse_object(F.col("body")))
    found = {r["body"]: r["a"] for r in df.select("body", F.try_variant_get("doc", "$.a", "string").alias("a")).collect()}
    assert found == {**bodies, None: None}


def test_recovery_of_many_failures_in_one_hour(spark):
    rows = spark.range(20_000).select(
        F.lit("j").alias("job_name"), F.format_string("r%06d", "id").alias("job_run_id"),
        F.timestamp_micros(F.col("id") * 1000).alias("started_on"),
        F.when(F.col("id") == 19_999, "SUCCEEDED").otherwise("FAILED").alias("job_state"),
    )
    row = time_to_recover(rows).first()
    assert (row["failed_runs"], row["recovered_runs"]) == (19_999, 19_999)
    assert abs(row["max_recovery_seconds"] - 19.999) < 1e-6
