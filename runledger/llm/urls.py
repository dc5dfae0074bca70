"""Allow and block rules for URLs.

A rule is a host and the start of a path. It fits its host and all subdomains
where the URL's path starts with the rule's; of several, the longest decides.
Rule lists can be long, and most URLs fit none. So each URL spells out the
rules that could fit it, a blocked Bloom filter of the listed rules discards
nearly all of those within the task, and only possible hits are shuffled to an
exact hash join with the list, which removes the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: A block is a row of eight 32-bit words, and a key sets one bit in each.
_WORDS = 8
_SALTS = [0x47B6137B, 0x44974D91, 0x8824AD5B, 0xA2B7289D, 0x705495C7, 0x2DF1424B, 0x9EFC4947, 0x5C6BFB31]
_BITS_PER_KEY = 16


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key_hash: Column, blocks: int) -> Column:
    return F.pmod(F.shiftrightunsigned(key_hash, 32), F.lit(blocks))


def bloom_filter(keys: DataFrame, key: str, max_bytes: int = 64 << 20) -> np.ndarray:
    """A blocked Bloom filter of the column ``key``: an array of blocks of eight words.

    It is built by an aggregation per block and never larger than
    ``max_bytes``; with more keys than fit well, more false positives pass.
    """
    n = keys.count()
    blocks = max(1, min(-(-n * _BITS_PER_KEY // (32 * _WORDS)), max_bytes // (4 * _WORDS)))
    h = F.xxhash64(key)
    low = h.bitwiseAND(F.lit(0xFFFFFFFF))
    masks = [F.call_function("shiftleft", F.lit(1).cast("long"), _bit(low, salt)) for salt in _SALTS]
    rows = (
        keys.groupBy(_block(h, blocks).alias("block"))
        .agg(*[F.bit_or(m).alias(f"w{i}") for i, m in enumerate(masks)])
        .collect()
    )
    words = np.zeros((blocks, _WORDS), np.uint32)
    for r in rows:
        words[r[0]] = r[1:]
    return words


def _bit(low: Column, salt: int) -> Column:
    """The bit of a word that a key sets: the top five bits of a 32-bit product,
    taken in halves so that it doesn't overflow."""
    high_half = F.shiftrightunsigned(low, 16)
    low_half = low.bitwiseAND(F.lit(0xFFFF))
    product = (F.shiftleft((high_half * salt).bitwiseAND(F.lit(0xFFFF)), 16) + low_half * salt).bitwiseAND(F.lit(0xFFFFFFFF))
    return F.shiftrightunsigned(product, 27).cast("int")


def may_contain(words: np.ndarray, key_hashes: np.ndarray) -> np.ndarray:
    """Whether the filter may hold the keys with these 64-bit hashes."""
    h = key_hashes.astype(np.int64).view(np.uint64)
    block = words[((h >> np.uint64(32)) % np.uint64(len(words))).astype(np.int64)]
    bit = (h.astype(np.uint32)[:, None] * np.array(_SALTS, np.uint32)) >> np.uint32(27)
    return ((block >> bit) & 1).all(axis=1)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``pages`` has page_id and url, ``rules`` has host (lower case), path and
    verdict; of a rule listed twice, the alphabetically last verdict holds. A
    URL that no rule fits gets ``default`` and a null rule, as do null URLs and
    text without ``://``. Repeated rows are judged and returned each.
    """
    spark = pages.sparkSession
    listed = rules.groupBy(F.concat("host", "path").alias("rule")).agg(F.max("verdict").alias("verdict"))
    words = spark.sparkContext.broadcast(bloom_filter(listed, "rule"))
    # Paths of rules have few distinct lengths, each at most that of a URL.
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect() if r[0] is not None)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = batch.column("candidates")
            hit = may_contain(words.value, batch.column("hashes").flatten().to_numpy(zero_copy_only=False))
            ends = candidates.offsets.to_numpy() - candidates.offsets[0].as_py()
            hits = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(hit)])[ends], pa.int32()), candidates.flatten().filter(pa.array(hit))
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], hits], names=[*batch.schema.names[:-2], "hits"])

    labels = F.split("host", r"\.")
    hosts = F.transform(
        F.sequence(F.lit(1), F.size("labels")),
        lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."),
    )
    paths = F.filter(
        F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]).cast("array<string>"),
        lambda p: p.isNotNull(),
    )
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    spelled = (
        parsed.withColumn("labels", labels)
        .withColumn("paths", paths)
        .select(*parsed.columns, F.flatten(F.transform(hosts, lambda h: F.transform("paths", lambda p: F.concat(h, p)))).alias("candidates"))
        .withColumn("hashes", F.transform("candidates", lambda c: F.xxhash64(c)))
    )
    with_hits = T.StructType([*parsed.schema.fields, T.StructField("hits", T.ArrayType(T.StringType()))])
    probed = spelled.mapInArrow(probe, with_hits)
    no_rule = [F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict")]
    unlisted = probed.where(F.size("hits") == 0).select(*parsed.columns, *no_rule)

    # Equal rows travel as one with their number; the page id keeps a popular host from being one group.
    hits = probed.where(F.size("hits") > 0).groupBy(*parsed.columns, "hits").agg(F.count("*").alias("copies"))
    host_chars = F.length(F.substring_index("rule", "/", 1))
    fitting = (
        hits.select(*parsed.columns, "copies", F.explode("hits").alias("rule"))
        .join(listed, "rule", "left")
        .withColumn(
            "found", F.when(F.col("verdict").isNotNull(), F.struct(F.length("rule").alias("n"), host_chars.alias("h"), "rule", "verdict"))
        )
    )
    judged = (
        fitting.groupBy(*parsed.columns, "copies")
        .agg(F.max("found").alias("found"))
        .select(
            *parsed.columns,
            F.col("found.rule").alias("rule"),
            F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
            F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"),
        )
        .drop("copy")
    )
    return judged.unionByName(unlisted)
