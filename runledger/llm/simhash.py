"""Near duplicates by SimHash fingerprints that differ in few bits.

A fingerprint has 64 bits. To find all pairs that differ in at most ``d`` of
them, it is cut into d // 2 + 1 segments: of those, one differs in at most one
bit. For each segment and each of its bits, the segment without that bit is a
key, so two such fingerprints share a key. Fingerprints that meet under a key
are compared in full.

Equal fingerprints count once. Those under one key are linked by a search that
compares a found one only with those not found yet, so neither all pairs nor
their links are ever written; a key with many fingerprints is shared out by
pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.tables import saved
from runledger.operators.components import connected_components

SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """A bit is 1 if more than half of the shingles' hashes have it set.

    Words lie between ASCII white space, with A-Z lower-cased. A text of fewer
    words than a shingle is one shingle; one without words, or null, gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), np.uint64)
    votes = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _CHUNK):
        part = hashes[i : i + _CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text), as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, fingerprint long")


def _segment_keys(fingerprint: Column, max_bits: int) -> Column:
    """For each segment and each of its bits: the segment without the bit, with both their numbers."""
    count = max_bits // 2 + 1
    bounds = [64 * i // count for i in range(count + 1)]
    keys = []
    for start, end in zip(bounds, bounds[1:]):
        for bit in range(start, end):
            mask = ((1 << end) - (1 << start)) & ~(1 << bit)
            mask -= (mask >> 63) << 64  # as a signed long
            keys.append(F.struct(F.lit(bit).cast("byte").alias("bit"), fingerprint.bitwiseAND(F.lit(mask)).alias("rest")))
    return F.array(*keys)


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links (by position) that join all prints which chains of near ones connect."""
    a, b = [], []
    left = np.arange(len(prints))
    while len(left):
        found, left = [left[0]], left[1:]
        while found and len(left):
            one = found.pop()
            near = np.bitwise_count(prints[left] ^ prints[one]) <= max_bits
            new = left[near]
            a += [one] * len(new)
            b += new.tolist()
            found += new.tolist()
            left = left[~near]
    return a, b


def near_links(prints: DataFrame, max_bits: int = 3, block: int = 1000) -> DataFrame:
    """Links (a, b) between the ids of ``prints`` (id, fingerprint; both
    distinct) that connect the same ids as all pairs within ``max_bits`` do."""
    keyed = prints.select("id", "fingerprint", F.explode(_segment_keys(F.col("fingerprint"), max_bits)).alias("key"))
    by_key = Window.partitionBy("key")
    shared = keyed.select(
        "*",
        F.count("*").over(by_key).alias("n"),
        F.row_number().over(by_key.orderBy("fingerprint")).alias("r"),
    ).where(F.col("n") > 1)
    own = F.floor((F.col("r") - 1) / block).cast("int")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.col("n") - 1) / block).cast("int")),
        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")),
    )
    groups = (
        shared.select("key", "id", "fingerprint", F.explode(blocks).alias("blocks"))
        .groupBy("key", "blocks")
        .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
        .select(F.col("members.id").alias("ids"), F.col("members.fingerprint").alias("prints"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = batch.column("ids").offsets.to_numpy() - batch.column("ids").offsets[0].as_py()
            ids = batch.column("ids").flatten().to_numpy()
            prints = batch.column("prints").flatten().to_numpy().view(np.uint64)
            first, sizes = offsets[:-1], np.diff(offsets)
            pairs = first[sizes == 2]
            pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
            a, b = [pairs], [pairs + 1]
            for start, size in zip(first[sizes > 2], sizes[sizes > 2]):
                i, j = _spanning_links(prints[start : start + size], max_bits)
                a.append(start + np.array(i, np.int64))
                b.append(start + np.array(j, np.int64))
            links = np.unique(np.stack([ids[np.concatenate(a)], ids[np.concatenate(b)]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], names=["a", "b"])

    return groups.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` are linked;
    ``component_id`` is the least doc_id that links reach. Null and empty texts
    have fingerprint 0 and are linked like any others.
    """
    printed = saved(fingerprints(docs, shingle))
    distinct = saved(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")).where(F.col("id").isNotNull()))
    components = connected_components(near_links(distinct, max_bits))
    grouped = saved(
        distinct.join(components.withColumnRenamed("node", "id"), "id", "left").select(
            "fingerprint", F.coalesce("component", "id").alias("component_id")
        )
    )
    return printed.join(grouped, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def as_text(fingerprint: Column) -> Column:
    """Sixteen lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")
