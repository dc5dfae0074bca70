"""License notices in texts, by voting on diagonals.

Every run of a few words in a text is looked up among those of the templates. A
hit at word ``i`` of the text and word ``j`` of a template votes for the diagonal
``i - j``: where the template would start. Words that were added or left out move
the rest of a notice to a diagonal close by, so close diagonals are merged. Of
what got enough votes, the words themselves are compared.

Words are runs of letters, digits and characters beyond ASCII, with A-Z in lower
case. A null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.tables import broadcast_if_small, saved

_WORD_BYTES = {*b"0123456789abcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)}
_CLEAN = bytes(b if b in _WORD_BYTES else 0x20 for b in (bytes([i]).lower()[0] for i in range(256)))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 1_000_000


@dataclass(frozen=True)
class Template:
    """A notice to look for.

    ``share`` of its words must stand in the text, at places that added or left
    out words move by at most ``slack`` from one to the next.
    """

    label: str
    text: str
    share: float = 1.0
    slack: int = 0


#: Names of licenses, which count word by word.
NAMES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)
#: More exact names, and the sentences that grant the common licenses.
NOTICES = (
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("lgpl", "gnu lesser general public license"),
    Template("agpl", "gnu affero general public license"),
    Template("apache-2.0", "apache license version 2 0"),
    Template("mpl-2.0", "mozilla public license version 2 0"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("bsd", "bsd license"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files (the Software), to deal in the Software without restriction, including without limitation"
        " the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        share=0.8,
        slack=8,
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance"
        " with the License. You may obtain a copy of the License at",
        share=0.8,
        slack=8,
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation",
        share=0.8,
        slack=8,
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
        share=0.8,
        slack=8,
    ),
)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_CLEAN).split()


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """A rolling hash of every ``size`` words in a row."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        out = out * _FACTOR + hashes[i : i + len(out)]
    return (out ^ np.uint64(size)).view(np.int64)


def _covered(words: list[bytes], template: list[bytes], first: int, last: int, size: int) -> float:
    """The share of a template's words that stand in the text, at least ``size``
    in a row, when it starts at one of the words ``first`` to ``last``."""
    stands = np.zeros(len(template), bool)
    for start in range(first, last + 1):
        same = [0 <= start + j < len(words) and words[start + j] == w for j, w in enumerate(template)]
        for j in range(len(template) - size + 1):
            if all(same[j : j + size]):
                stands[j : j + size] = True
    return float(stands.mean())


_FOUND = "array<struct<template:int,start:long,share:double>>"


def license_places(docs: DataFrame, templates: Sequence[Template], gram: int = 3) -> DataFrame:
    """(doc_id, n_words, found) for every row of ``docs`` (doc_id, text).

    ``found`` lists where a template stands: its number, the word of the text at
    which it starts (the first that is there, if its beginning was cut off) and
    the share of its words found. Runs of ``gram`` words are looked up, or whole
    templates if they are shorter.
    """
    spark = docs.sparkSession
    spelled = [words_of(t.text) for t in templates]
    sizes = [min(gram, len(words)) for words in spelled]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            texts = [words_of(t) for t in batch.column("text").to_pylist()]
            hashes = [np.fromiter(map(known.__getitem__, w), np.uint64, len(w)) for w in texts]
            for size in sorted(set(sizes)):
                grams = [_grams(h, size) for h in hashes]
                offsets = np.cumsum([0, *map(len, grams)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(grams)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), lists], names=["doc_id", "digest", "grams"])
            if len(known) > _CACHED_WORDS:
                known.clear()

    places = [
        (int(h), t, j, sizes[t], float(len(words) * templates[t].share), templates[t].slack)
        for t, words in enumerate(spelled)
        for j, h in enumerate(_grams(np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64), sizes[t]))
    ]
    table = spark.createDataFrame(places, "gram long, template int, place int, size int, needed double, slack int")
    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    rolling = texts.mapInArrow(cut, "doc_id long, digest long, grams array<long>")
    hits = rolling.select("doc_id", "digest", F.posexplode("grams").alias("at", "gram")).join(
        broadcast_if_small(table, row_bytes=128), "gram"
    )
    diagonals = hits.groupBy("doc_id", "digest", "template", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.first("size").alias("size"), F.first("needed").alias("needed"), F.first("slack").alias("slack")
    )
    in_order = Window.partitionBy("doc_id", "digest", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(in_order) > F.col("slack"), F.lit(True))
    merged = (
        diagonals.withColumn("apart", apart.cast("long"))
        .withColumn("group", F.sum("apart").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "digest", "template", "group")
        .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum(F.col("votes") * F.col("size")).alias("reach"), F.first("needed").alias("needed"))
        .where(F.col("reach") >= F.col("needed"))
    )
    candidates = saved(
        merged.groupBy(F.col("doc_id").alias("voted_doc"), F.col("digest").alias("voted_digest")).agg(
            F.array_sort(F.collect_list(F.struct("template", "first", "last"))).alias("candidates")
        )
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text, candidates in zip(batch.column("text").to_pylist(), batch.column("candidates").to_pylist()):
                words, here = words_of(text), []
                for c in candidates or []:
                    t = c["template"]
                    share = _covered(words, spelled[t], c["first"], c["last"], sizes[t])
                    if share >= templates[t].share:
                        here.append({"template": t, "start": max(0, c["first"]), "share": share})
                counts.append(len(words))
                found.append(here)
            kind = pa.list_(pa.struct([("template", pa.int32()), ("start", pa.int64()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "found"]
            )

    same = F.col("doc_id").eqNullSafe(F.col("voted_doc")) & (F.xxhash64("text") == F.col("voted_digest"))
    joined = docs.select("doc_id", "text").join(broadcast_if_small(candidates, row_bytes=256), same, "left")
    return joined.select("doc_id", "text", "candidates").mapInArrow(verify, f"doc_id long, n_words long, found {_FOUND}")
