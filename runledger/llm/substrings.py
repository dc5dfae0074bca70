"""Removal of byte strings that repeat, within a document or across documents.

A byte is removed if a string of ``minimum`` bytes that covers it also starts
earlier: in a document of smaller id, or before in the same one.

1. **Cutting.** Each window of ``minimum`` bytes has an anchor: the least hash
   among the short strings in it. Neighbouring windows with one anchor form a
   piece. Equal windows have equal anchors, so repeats meet under an anchor,
   and a text is cut into few pieces.
2. **Selection.** Pieces whose anchor occurs once are done. Of equal pieces the
   first two stand for all: what holds for the second holds for later ones.
3. **Suffix arrays.** The others are gathered by the place where their anchor
   first occurs, so that a passage copied from one place stays in one piece. In
   each gathering the common prefixes of neighbours in the suffix array are
   derived from its Burrows-Wheeler transform: intervals of a string are
   extended backwards, breadth first, which meets common prefixes by increasing
   length, up to ``minimum``. Neighbours not told apart by then share a window.
4. **Removal.** The repeated windows of a document are united and cut out.

An anchor with very many different pieces (the edge of a passage that a third
of all documents share) isn't gathered: its windows are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.tables import saved
from runledger.operators.ordinal import with_ordinal

_GRAM = 20
_POSITION = np.uint64((1 << 20) - 1)
_FACTOR = 0x9E3779B97F4A7C15
_BYTE_HASH = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_REGION = 1024
_GATHERED = 1 << 17  # arrays of this length stay in a processor's cache


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each run of ``width``."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = np.minimum(values[: len(values) - step], values[step:]), have + step
    return values


class _Cutter:
    """Cuts texts into pieces; keeps the powers that its hashes need."""

    def __init__(self, minimum: int):
        self.minimum, self.gram = minimum, min(_GRAM, minimum)
        self.powers = self.inverse = np.ones(1, np.uint64)

    def cut(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Anchor, content, start and length of each piece; the length is
        negative where windows of the piece itself may be equal."""
        if len(text) < self.minimum:
            return (np.empty(0, np.int64),) * 4
        if len(text) >= len(self.powers):
            self.powers = _powers(_FACTOR, 2 * len(text))
            self.inverse = _powers(pow(_FACTOR, -1, 1 << 64), 2 * len(text))
        letters = _BYTE_HASH[text]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * self.powers[: len(text)])])
        grams = (total[self.gram :] - total[: -self.gram]) * self.inverse[: len(total) - self.gram]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        grams = (grams & ~_POSITION) | (np.arange(len(grams), dtype=np.uint64) & _POSITION)
        least = _least(grams, self.minimum - self.gram + 1)
        moved = np.flatnonzero(least[1:] != least[:-1]) + 1  # another string is the least, or an equal one elsewhere
        anchors = least & ~_POSITION
        changed = anchors[moved] != anchors[moved - 1]
        start = np.concatenate([[0], moved[changed]])
        end = np.append(start[1:], len(least)) + self.minimum - 1
        content = (total[end] - total[start]) * self.inverse[start] + (end - start).astype(np.uint64)
        length = end - start
        again = np.searchsorted(start, moved[~changed], side="right") - 1
        length[again] = -length[again]
        return anchors[start].view(np.int64), content.view(np.int64), start, length


def _pieces(docs: DataFrame, minimum: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cutter = _Cutter(minimum)
        names = ["doc_id", "anchor", "content", "start", "length"]
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                cut = [cutter.cut(np.frombuffer(t.as_py(), np.uint8)) for t in part.column("bytes")]
                owner = np.repeat(np.arange(len(cut)), [len(c[0]) for c in cut])
                columns = [np.concatenate(c) for c in zip(*cut)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(owner)), *map(pa.array, columns)], names=names)

    return docs.mapInArrow(run, "doc_id long, anchor long, content long, start long, length long")


def _repeated_pieces(pieces: DataFrame, crowd: int) -> DataFrame:
    """The pieces that may hold repeated windows: (doc_id, start, length, later,
    crowded, home, region). ``later`` pieces equal two earlier ones."""
    order = Window.partitionBy("anchor").orderBy("content", "doc_id", "start")
    content = F.col("content")
    seen = pieces.select(
        "*", F.lag("content").over(order).alias("one"), F.lag("content", 2).over(order).alias("two"), F.lead("content").over(order).alias("next")
    ).where("one is not null or next is not null or length < 0")
    anchor = Window.partitionBy("anchor")
    first = F.min(F.struct("doc_id", "start")).over(anchor)
    return seen.select(
        "doc_id",
        "start",
        F.abs("length").alias("length"),
        ((content == F.col("two")) & F.col("two").isNotNull()).alias("later"),
        (F.count_if(F.col("one").isNull() | (content != F.col("one"))).over(anchor) > crowd).alias("crowded"),
        first.alias("first"),
    ).select("doc_id", "start", "length", F.coalesce("later", F.lit(False)).alias("later"), "crowded", F.col("first.doc_id").alias("home"), F.floor(F.col("first.start") / _REGION).alias("region"))


def suffix_classes(text: np.ndarray, minimum: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array of ``text`` and a class for each of its entries.

    ``text`` has symbols 1 to 256, and 0 after each string. Of suffixes with
    ``minimum`` symbols before the next 0, those that share them, and no
    others, are in one class.
    """
    n, packed = len(text), 7
    padded = np.concatenate([text, np.zeros(packed, text.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(packed):
        key = key << 9 | padded[i : i + n]
    order = np.argsort(key)
    grams = key[order]
    new = np.concatenate([[True], grams[1:] != grams[:-1]])
    known = np.append(new, True)  # whether the common prefix with the entry before is shorter than what was extended so far
    ranks, width = np.empty(n, np.int64), packed
    ranks[order] = np.flatnonzero(new)[np.cumsum(new) - 1]
    while width < minimum:
        # Suffixes that are still equal are sorted by what follows; a rank is the place of the first of its equals.
        edge = np.append(new, True)
        open_ = np.flatnonzero(~(edge[:-1] & edge[1:]))
        if not len(open_):
            break
        suffix = order[open_]
        follows = np.where(suffix + width < n, ranks[np.minimum(suffix + width, n - 1)] + 1, 0)
        pair = ranks[suffix] * (n + 1) + follows
        by = np.argsort(pair)
        order[open_], pair = suffix[by], pair[by]
        new[open_] = np.concatenate([[True], pair[1:] != pair[:-1]])
        ranks[order[open_]] = open_[np.flatnonzero(new[open_])[np.cumsum(new[open_]) - 1]]
        width *= 2

    before = text[order - 1].astype(np.uint16)
    extended = np.empty(n, np.int64)  # where the suffix that is one symbol longer stands
    extended[np.argsort(before, kind="stable")] = np.arange(n)
    # Intervals of strings of seven symbols, whose right neighbour differs in the last of them only.
    start = np.flatnonzero(known[:-1])
    end = np.append(start[1:], n)
    inner = np.ones(len(start), bool)
    for i in range(packed):
        inner &= grams[start] >> 9 * i & 511 != 0
    last = (end == n) | (grams[start] >> 9 == grams[np.minimum(end, n - 1)] >> 9)
    start, end = start[inner & last], end[inner & last]
    for _ in range(packed, minimum):
        if not len(start):
            break
        sizes = end - start
        owner = np.repeat(np.arange(len(start)), sizes)
        member = np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)
        real = before[member] > 0
        owner, to, symbol = owner[real], extended[member[real]], before[member[real]]
        by = np.argsort(to)
        owner, to, symbol = owner[by], to[by], symbol[by]
        edge = np.flatnonzero((owner[1:] != owner[:-1]) | (symbol[1:] != symbol[:-1])) + 1
        start, end = to[np.concatenate([[0], edge])[: len(to)]], to[np.append(edge, len(to))[: len(to)] - 1] + 1
        fresh = ~known[end]
        start, end = start[fresh], end[fresh]
        known[end] = True
    return order, np.cumsum(known[:-1])


def repeated_windows(strings: list[bytes], minimum: int) -> list[np.ndarray]:
    """For each string the starts of windows that occur earlier, in it or in a string before."""
    sizes = np.array([len(s) for s in strings])
    text = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8).astype(np.int16) + 1
    ends = np.cumsum(sizes + 1) - 1
    text[ends] = 0
    order, classes = suffix_classes(text, minimum)
    whole = np.repeat(ends, sizes + 1)[order] - order >= minimum
    at, classes = order[whole], classes[whole]
    if not len(at):
        return [at] * len(strings)
    bounds = np.concatenate([[0], np.flatnonzero(classes[1:] != classes[:-1]) + 1])
    earliest = np.repeat(np.minimum.reduceat(at, bounds), np.diff(np.append(bounds, len(at))))
    repeated = np.sort(at[at != earliest])
    starts = ends - sizes
    return [r - s for r, s in zip(np.split(repeated, np.searchsorted(repeated, ends[:-1])), starts)]


def _spans(windows: np.ndarray, minimum: int) -> list[tuple[int, int]]:
    """The stretches (start, end) that windows at these ascending starts cover."""
    if not len(windows):
        return []
    gap = np.flatnonzero(np.diff(windows) > minimum)
    return list(zip(windows[np.append(0, gap + 1)].tolist(), (windows[np.append(gap, len(windows) - 1)] + minimum).tolist()))


def _fragments(docs: DataFrame, repeated: DataFrame, minimum: int) -> DataFrame:
    """The text of repeated pieces: (home, region, doc_id, start, bytes). Pieces
    that follow each other under one home are one; a crowded piece comes as the
    digests of its windows, each with that for a home."""
    wanted = repeated.where("not later").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "length", "crowded", "home", "region"))).alias("pieces")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                doc_id, text = batch.column("doc_id")[row].as_py(), batch.column("bytes")[row].as_py()
                out: list[list] = []
                end = -1
                for p in batch.column("pieces")[row].as_py():
                    start, stop, place = p["start"], p["start"] + p["length"], (p["home"], p["region"])
                    if p["crowded"]:
                        for i in range(start, stop - minimum + 1):
                            digest = xxhash.xxh3_128_intdigest(text[i : i + minimum])
                            out.append([(digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63), i, None])
                        end = -1
                    elif start == end - minimum + 1 and out[-1][:2] == [*place]:
                        out[-1][3] = stop
                        end = stop
                    else:
                        out.append([*place, start, stop])
                        end = stop
                home, region, start, stop = zip(*out)
                strings = [None if e is None else text[s:e] for s, e in zip(start, stop)]
                columns = [pa.array(home, pa.int64()), pa.array(region, pa.int64()), pa.array([doc_id] * len(out), pa.int64()), pa.array(start, pa.int64()), pa.array(strings, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["home", "region", "doc_id", "start", "bytes"])

    return docs.join(wanted, "doc_id").mapInArrow(run, "home long, region long, doc_id long, start long, bytes binary")


def _repeats_among(fragments: DataFrame, minimum: int) -> DataFrame:
    """(doc_id, start, end) of what repeats among the fragments of each home.

    A digest of a single window can't be the home of other fragments: it would
    have to equal a document's id and place.
    """

    names = ["doc_id", "start", "end"]

    def found(rows: list[list]) -> pa.RecordBatch:
        spans = [
            (doc_id, start + a, start + b)
            for (doc_id, start, _), windows in zip(rows, repeated_windows([r[2] for r in rows], minimum))
            for a, b in _spans(windows, minimum)
        ]
        columns = zip(*spans) if spans else [[], [], []]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size, place = [], 0, None
        for batch in batches:
            equal = []  # single windows, of which the first came before
            for home, region, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[2] is None:
                    if (home, region) == place:
                        equal.append((row[0], row[1], row[1] + minimum))
                elif (home, region) != place and size >= _GATHERED:
                    yield found(rows)
                    rows, size = [], 0
                place = home, region
                if row[2] is not None:
                    rows.append(row)
                    size += len(row[2])
            if equal:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*equal)], names=names)
        if rows:
            yield found(rows)

    return (
        fragments.repartition("home", "region")
        .sortWithinPartitions("home", "region", "doc_id", "start")
        .mapInArrow(run, "doc_id long, start long, end long")
    )


def repeated_spans(docs: DataFrame, minimum: int = 100, crowd: int = 2000) -> DataFrame:
    """(doc_id, start, end), which may overlap, of all bytes of ``docs`` (doc_id, bytes) to remove."""
    repeated = saved(_repeated_pieces(_pieces(docs, minimum), crowd))
    fragments = _fragments(docs, repeated, minimum)
    later = repeated.where("later").select("doc_id", "start", (F.col("start") + F.col("length")).alias("end"))
    return _repeats_among(fragments, minimum).unionByName(later)


def remove_repeats(docs: DataFrame, minimum: int = 100, carry: Sequence[str] = ()) -> DataFrame:
    """(doc_id, ``carry``, n_bytes, n_removed, n_spans, kept, text) for every row of ``docs``.

    ``kept`` holds the remaining bytes, ``n_spans`` counts the stretches that
    went. ``text`` is the remaining text: characters that were removed only in
    part stay whole there. Texts are taken as UTF-8, null as empty. Rows with one
    id count as documents that follow each other, in the order of their bytes;
    documents without an id are returned as they are.
    """
    given = docs.select("doc_id", *carry, F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    schema = T.StructType(given.schema.fields[:-1])
    for name, kind in [("n_bytes", "long"), ("n_removed", "long"), ("n_spans", "long"), ("kept", "binary"), ("text", "string")]:
        schema.add(name, kind)
    names = schema.names
    if given.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty():
        raw = given.withColumn("_row", F.col("doc_id"))
    else:
        raw = with_ordinal(given, [F.col("doc_id"), F.col("bytes")], "_row").withColumn("_row", F.expr("if(doc_id is null, null, _row)"))
    found = repeated_spans(raw.select(F.col("_row").alias("doc_id"), "bytes"), minimum).withColumnRenamed("doc_id", "_row")
    spans = found.groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_without(t, s) for t, s in zip(batch.column("bytes").to_pylist(), batch.column("spans").to_pylist())]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)] if rows else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *columns], names=names)

    return raw.join(spans, "_row", "left").drop("_row").mapInArrow(run, schema)


def _without(text: bytes, spans: list[dict] | None) -> tuple[int, int, int, bytes, str]:
    united: list[list[int]] = []
    for s in spans or []:
        if united and s["start"] <= united[-1][1]:
            united[-1][1] = max(united[-1][1], s["end"])
        else:
            united.append([s["start"], s["end"]])
    kept, whole, at, char_at = [], [], 0, 0
    for start, end in united:
        kept.append(text[at:start])
        at = end
        # Back to character starts: bytes 10xxxxxx continue a character.
        first, last = start, end
        while first < len(text) and text[first] & 0xC0 == 0x80:
            first += 1
        while last < len(text) and text[last] & 0xC0 == 0x80:
            last -= 1
        if first < last:
            whole.append(text[char_at:first])
            char_at = last
    kept, whole = b"".join([*kept, text[at:]]), b"".join([*whole, text[char_at:]])
    return len(text), len(text) - len(kept), len(united), kept, whole.decode("utf-8", "replace")
