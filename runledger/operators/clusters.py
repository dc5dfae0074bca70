"""Clustering error templates into failure causes by textual similarity.

1. Messages become templates (digit runs masked) and are counted, so each
   distinct template is handled once however many runs carry it.
2. Each template is a set of distinct character 3-grams. Two sets that share
   enough of them also share one of the rarest of each (prefix filtering), so
   templates are compared with all that have one of their rarest 3-grams.
3. Templates that meet are linked by a search that compares a found one only
   with those not found yet, so their links never number all pairs; those that
   meet under a frequent 3-gram are shared out by pairs of blocks.
4. Connected components of those links.

Character 3-grams keep the method language-agnostic (no word splitting is
needed for scripts without spaces); messages in different languages meet only
where they share text such as identifiers, paths or exception names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.operators.components import connected_components
from runledger.operators.errors import error_templates
from runledger.operators.metrics import is_failure
from runledger.session import reliable_checkpoint

SHINGLE = 3


def template_counts(runs: DataFrame) -> DataFrame:
    return error_templates(runs).groupBy("template").agg(
        F.count("*").alias("runs"),
        F.count_distinct("job_name").alias("jobs"),
        F.count_if(is_failure()).alias("failed_runs"),
    ).withColumn("tid", F.xxhash64("template"))


def with_grams(templates: DataFrame) -> DataFrame:
    """(tid, grams): the distinct character 3-grams of every template; a shorter one is its own."""
    # Stack traces share most of their lines; what failed is said by the last one.
    last_line = F.regexp_extract("template", r"(?s)^Traceback .*\n(\S[^\n]*)\s*$", 1)
    said = F.lower(F.when(last_line != "", last_line).otherwise(F.col("template")))
    # Every overlapping character 3-gram, found in one regex pass.
    grams = F.array_distinct(F.regexp_extract_all(said, F.lit(f"(?s)(?=(.{{{SHINGLE}}}))"), 1))
    return templates.select("tid", F.when(F.size(grams) > 0, grams).otherwise(F.array(F.lower("template"))).alias("grams"))


def rarest_grams(grams: DataFrame, similarity: float) -> DataFrame:
    """(tid, gram): so many of each template's rarest 3-grams that any two
    templates which share ``similarity`` of theirs have one of these in common."""
    each = grams.select("tid", F.explode("grams").alias("gram"))
    frequency = each.groupBy("gram").agg(F.count("*").alias("n"))
    ordered = each.join(frequency, "gram").groupBy("tid").agg(F.sort_array(F.collect_list(F.struct("n", "gram"))).alias("ordered"))
    size = F.size("ordered")
    enough = (size - F.floor(size * similarity) + 1).cast("int")
    return ordered.select("tid", F.explode(F.slice("ordered", 1, enough)).alias("rare")).select("tid", "rare.gram")


def _spanning_links(sets: list[list[str]], similarity: float) -> list[tuple[int, int]]:
    """Links (by position) that join all sets which chains of similar ones connect."""
    number: dict[str, int] = {}
    codes = np.array([number.setdefault(gram, len(number)) for grams in sets for gram in grams])
    sizes = np.array([len(grams) for grams in sets])
    owner, ends = np.repeat(np.arange(len(sets)), sizes), np.cumsum(sizes)
    links = []
    left = np.arange(len(sets))
    while len(left):
        found, left = [int(left[0])], left[1:]
        while found and len(left):
            one = found.pop()
            marked = np.zeros(len(number), bool)
            marked[codes[ends[one] - sizes[one] : ends[one]]] = True
            shared = np.bincount(owner[marked[codes]], minlength=len(sets))[left]
            near = shared / (sizes[left] + sizes[one] - shared) >= similarity
            new = left[near].tolist()
            links += [(one, other) for other in new]
            found += new
            left = left[~near]
    return links


def similar_links(grams: DataFrame, similarity: float, block: int = 500) -> DataFrame:
    """Links (a, b) that connect the same templates as all pairs do which share
    ``similarity`` of their 3-grams."""
    rarest = reliable_checkpoint(rarest_grams(grams, similarity))
    meeting = rarest.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / block)
    own = F.pmod("tid", blocks)
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), blocks - 1),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    groups = (
        rarest.join(meeting, "gram")
        .select("gram", "tid", F.explode(pairs).alias("blocks"))
        .join(grams, "tid")
        .groupBy("gram", "blocks")
        .agg(F.collect_list("tid").alias("tids"), F.collect_list("grams").alias("sets"))
        .select("tids", "sets")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = {
                (tids[a], tids[b])
                for tids, sets in zip(batch.column("tids").to_pylist(), batch.column("sets").to_pylist())
                for a, b in _spanning_links(sets, similarity)
            }
            a, b = zip(*links) if links else ([], [])
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long").distinct()


def error_message_clusters(runs: DataFrame, similarity: float = 0.5) -> DataFrame:
    """One row per error template with its cluster: the cluster id, the
    cluster's most frequent template (its cause), and template and cluster
    run counts."""
    templates = reliable_checkpoint(template_counts(runs))
    grams = with_grams(templates)
    labels = connected_components(similar_links(grams, similarity))
    member = templates.join(labels.withColumnRenamed("node", "tid"), "tid", "left").withColumn(
        "component", F.coalesce("component", "tid")
    )
    per_cluster = member.groupBy("component").agg(
        F.max_by("template", F.struct("runs", "template")).alias("cause"),
        F.count("*").alias("cluster_templates"),
        F.sum("runs").alias("cluster_runs"),
    )
    return member.join(per_cluster, "component").select(
        F.col("component").alias("cluster_id"),
        "cause",
        "template",
        "runs",
        "jobs",
        "failed_runs",
        "cluster_templates",
        F.col("cluster_runs").cast("bigint").alias("cluster_runs"),
    )
