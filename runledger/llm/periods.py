"""Stretches of words that repeat over and over, as in generated or broken texts.

A run is a stretch of words with a smallest period ``q`` that is at least three
periods long and can't be extended. Periods are searched by octaves, from one to
about twice its value. For each octave, boundaries lie so densely that every run
has one with an octave's width of repeated words after it; only around boundaries
where the first of these words do repeat is a document exploded into tiles, which
are dealt over all tasks. At a boundary two Z-functions, of the words after it and
of those before it, tell for every period how far it holds to either side. What
the tiles of a document find for one period is then stitched together.

Words lie between ASCII white space. A null text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.tables import broadcast_if_small, saved

MIN_WORDS = 24
#: Runs are at least so many periods long; the width of octaves relies on it.
PERIODS = 3
#: Boundaries that share a tile, and the repeated words asked for before one is cut.
_SPAN, _CHECKED = 16, 12
_TILE = "doc_id long, digest long, low int, width int, start long, boundaries array<int>, words binary"
_FRAGMENT = "doc_id long, digest long, period long, begin long, end long"


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _octaves(n: int, min_words: int) -> Iterator[tuple[int, int]]:
    """(least period, number of periods) of the octaves whose runs fit into ``n`` words."""
    low, width = 1, max(1, min_words // PERIODS)
    while low * PERIODS <= n:
        yield low, width
        low += width
        width = low - 1


def _boundaries(words: np.ndarray, ends: np.ndarray, low: int, width: int) -> np.ndarray:
    """Multiples of ``width`` in ``words`` (numbers; documents end at ``ends``)
    after which the first words occur again at a distance of the octave."""
    count = max(0, len(words) - low) // width
    later = words[low : low + count * width].reshape(count, width)
    at, shift = np.nonzero(later == words[: count * width : width, None])
    at, shift = at * width, shift + low
    inside = at + shift + width <= ends[np.searchsorted(ends, at, "right")]
    at, shift = at[inside], shift[inside]
    for k in range(1, min(width, _CHECKED)):
        same = words[at + k] == words[at + shift + k]
        at, shift = at[same], shift[same]
    return np.unique(at)


def _tiles(texts: list[str | None], min_words: int) -> Iterator[tuple[int, int, int, int, list[int], bytes]]:
    """(text, least period, width, start, boundaries, words) of every tile to solve."""
    split = [_split(t) for t in texts]
    order = sorted((i for i, w in enumerate(split) if len(w) >= min_words), key=lambda i: -len(split[i]))
    numbered = []
    for i in order:
        number = {w: k for k, w in enumerate(dict.fromkeys(split[i]))}
        numbered.append(np.fromiter(map(number.__getitem__, split[i]), np.int32, len(split[i])))
    if not numbered:
        return
    lengths = np.array([len(w) for w in numbered])
    words, ends = np.concatenate(numbered), np.cumsum(lengths)
    for low, width in _octaves(lengths[0], min_words):
        some = np.count_nonzero(lengths >= low * PERIODS)  # the longest come first
        found = _boundaries(words[: ends[some - 1]], ends[:some], low, width)
        which = np.searchsorted(ends, found, "right")
        high = low + width - 1
        tile = np.stack([which, found // (width * _SPAN)])
        for group in np.split(np.arange(len(found)), 1 + np.flatnonzero((tile[:, 1:] != tile[:, :-1]).any(axis=0))):
            if len(group):
                doc = which[group[0]]
                first, last = ends[doc] - lengths[doc], ends[doc]
                start = max(first, found[group[0]] - high)
                stop = min(last, found[group[-1]] + 2 * width + high)
                yield order[doc], low, width, int(start - first), (found[group] - start).tolist(), words[start:stop].tobytes()


def _z(words: list[int], upto: int) -> list[int]:
    """For each place before ``upto``: how many words from there on equal the first ones."""
    n, upto = len(words), min(len(words), upto)
    out = [0] * upto
    left = right = 0
    for i in range(1, upto):
        k = 0
        if i < right:
            k = out[i - left]
            if k < right - i:
                out[i] = k
                continue
            k = right - i
        while i + k < n and words[k] == words[i + k]:
            k += 1
        out[i] = k
        left, right = i, i + k
    return out


def _solve(words: list[int], boundaries: list[int], low: int, width: int) -> list[tuple[int, int, int]]:
    """(period, begin, end) of the stretches in a tile that keep a period of the
    octave for ``width`` words after a boundary."""
    high, found, last = low + width - 1, [], {}
    for at in boundaries:
        after = _z(words[at : at + 2 * width + high], high + 1)
        periods = [q for q in range(low, len(after)) if after[q] >= width]
        if not periods:
            continue
        # Backwards: the words before the boundary against those before each place up to ``high`` after it.
        start, stop = max(0, at - high), min(len(words), at + high)
        before = _z([*words[start:at][::-1], -1, *words[start:stop][::-1]], 2 * (at - start) + 2 + high)
        for q in periods:
            place = at - start + 1 + stop - (at + q)
            begin, end = at - (before[place] if place < len(before) else 0), at + q + after[q]
            if q in last and begin <= found[last[q]][2] - q:
                found[last[q]] = (q, found[last[q]][1], max(end, found[last[q]][2]))
            else:
                last[q] = len(found)
                found.append((q, begin, end))
    return found


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, digest, start, length, period) of every run of at least
    ``min_words`` words in ``docs`` (doc_id, text).

    ``start`` counts words from 0. ``digest`` tells texts with the same doc_id
    apart; a row that occurs twice has its runs listed once.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tiles = list(_tiles(batch.column("text").to_pylist(), min_words))
            if tiles:
                row, low, width, start, boundaries, words = zip(*tiles)
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(c).take(pa.array(row, pa.int32())) for c in ("doc_id", "digest")],
                        pa.array(low, pa.int32()),
                        pa.array(width, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array(boundaries, pa.list_(pa.int32())),
                        pa.array(words, pa.binary()),
                    ],
                    names=["doc_id", "digest", "low", "width", "start", "boundaries", "words"],
                )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for i, tile in enumerate(batch.select(["words", "boundaries", "low", "width", "start"]).to_pylist()):
                words = np.frombuffer(tile["words"], np.int32).tolist()
                for q, begin, end in _solve(words, tile["boundaries"], tile["low"], tile["width"]):
                    rows.append(i)
                    found.append((q, tile["start"] + begin, tile["start"] + end))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            ids = [batch.column(c).take(pa.array(rows, pa.int32())) for c in ("doc_id", "digest")]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, columns)], names=["doc_id", "digest", "period", "begin", "end"])

    texts = docs.select("doc_id", F.xxhash64("text").alias("digest"), "text")
    # A fixed number of tasks, as Spark would merge those with few bytes, which still have much to compute.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = texts.mapInArrow(cut, _TILE).repartition(tasks, F.xxhash64("doc_id", "low", "start"))
    fragments = tiles.mapInArrow(solve, _FRAGMENT).distinct()
    by_period = Window.partitionBy("doc_id", "digest", "period").orderBy("begin", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    # Stretches of one period that share fewer words than it has are different runs.
    opens = F.coalesce(F.col("begin") > reached - F.col("period"), F.lit(True)).cast("long")
    stitched = (
        fragments.withColumn("opens", opens)
        .withColumn("run", F.sum("opens").over(by_period.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "digest", "period", "run")
        .agg(F.min("begin").alias("start"), (F.max("end") - F.min("begin")).alias("length"))
        .where(F.col("length") >= F.greatest(F.lit(min_words), PERIODS * F.col("period")))
    )
    # Multiples of a run's smallest period hold over the same words.
    return stitched.groupBy("doc_id", "digest", "start", "length").agg(F.min("period").alias("period"))


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, runs, kept) for every row of ``docs`` (doc_id, text).

    ``runs`` holds start, length and period of each run, by start, then period.
    ``kept`` is the text without the words that a run repeats: all it covers
    after its first period. Its words are joined by single spaces.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = _split(text)
                if runs:
                    stays = np.ones(len(words), bool)
                    for run in runs:
                        stays[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(stays)]
                texts.append(b" ".join(words))
            kept = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("runs"), kept], names=["doc_id", "runs", "kept"])

    ordered = F.array_sort(F.collect_list(F.struct("start", "period", "length")))
    grouped = saved(
        periodic_runs(docs, min_words)
        .groupBy("doc_id", "digest")
        .agg(F.transform(ordered, lambda r: F.struct(r["start"], r["length"], r["period"])).alias("runs"))
    )
    found = grouped.select(F.col("doc_id").alias("run_doc"), F.col("digest").alias("run_digest"), "runs")
    texts = docs.select("doc_id", "text")
    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.xxhash64("text") == F.col("run_digest"))
    joined = texts.join(broadcast_if_small(found, row_bytes=512), same, "left")
    none = F.array().cast("array<struct<start:long,length:long,period:long>>")
    return joined.select("doc_id", F.coalesce("runs", none).alias("runs"), "text").mapInArrow(
        keep, "doc_id long, runs array<struct<start:long,length:long,period:long>>, kept string"
    )
