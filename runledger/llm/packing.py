"""Packing documents into sequences of equal capacity with little space left.

Each sequence is filled by minimum bin slack: it takes the longest piece left
and then the combination of available lengths that fills it best, found by
subset-sum dynamic programming over the bits of an integer.

Only lengths matter for that, and there are no more of them than tokens in a
sequence. So the plan is made from a histogram of lengths, whatever the number
of documents: a filling and how many sequences get it. Every piece then finds
its place from its rank among the pieces of its length, which are counted in
shares, as many documents can have one length.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.bpe import BATCH, shared_encoder
from runledger.llm.tables import saved

END_OF_TEXT = 1


def token_pieces(docs: DataFrame, content: str, capacity: int = 4096) -> DataFrame:
    """(doc_id, piece, start, length, ids) of every row of ``docs`` (doc_id, text).

    A document's token ids and the id 1 after them are one piece; those of more
    than ``capacity`` are cut into pieces of that length and a rest. ``ids``
    holds unsigned 32-bit integers. A null text is an empty one. ``content`` is
    the tokenizer file's.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(content)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    arrow = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    end = np.uint32(END_OF_TEXT).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in batches:
            for first in range(0, len(batch), BATCH):
                part = batch.slice(first, BATCH)
                rows = [
                    (doc_id, k, k * capacity, len(ids) // 4, ids)
                    for doc_id, whole in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist()))
                    for k, ids in enumerate(_cut(whole + end, 4 * capacity))
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), arrow)], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _cut(ids: bytes, size: int) -> list[bytes]:
    return [ids[i : i + size] for i in range(0, len(ids), size)]


def fullest(available: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best; ``available`` has (length,
    number), and lengths that come first are preferred."""
    reached, steps = 1, []
    for length, number in available:
        number, share = min(number, room // length), 1
        while number:  # by shares of 1, 2, 4 ... pieces, so that any number can be taken
            share = min(share, number)
            steps.append((reached, length, share))
            reached |= reached << (length * share) & ((2 << room) - 1)
            number, share = number - share, 2 * share
        if reached >> room:
            break
    total, taken = reached.bit_length() - 1, {}
    for before, length, share in reversed(steps):
        if not before >> total & 1:
            taken[length] = taken.get(length, 0) + share
            total -= length * share
    return taken


def plan_fillings(histogram: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """Fillings that use up ``histogram`` (number by length): each with the number of sequences that get it."""
    left, plan = {n: histogram[n] for n in sorted(histogram, reverse=True) if histogram[n]}, []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        filling = fullest([(n, c) for n, c in left.items() if c and n <= capacity - longest], capacity - longest)
        left[longest] += 1
        filling[longest] = filling.get(longest, 0) + 1
        times = min(left[n] // k for n, k in filling.items())
        plan.append((times, filling))
        for n, k in filling.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, tuple[list[int], list[tuple[int, int, int]]]]:
    """By length: the first rank of each filling that uses it, and that filling's
    number per sequence, first sequence and offset."""
    places: dict[int, tuple[list[int], list[tuple[int, int, int]]]] = {}
    ranks: dict[int, int] = {}
    sequence = 0
    for times, filling in plan:
        offset = 0
        for length in sorted(filling, reverse=True):
            number = filling[length]
            first, place = places.setdefault(length, ([], []))
            first.append(ranks.get(length, 0))
            place.append((number, sequence, offset))
            ranks[length] = ranks.get(length, 0) + times * number
            offset += number * length
        sequence += times
    return places


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """All rows and columns of ``pieces`` (among them doc_id, piece and length)
    plus ``sequence_id`` and ``offset``, its place there.

    Lengths lie between 1 and ``capacity``. Sequences have no gaps. Which of
    several pieces of one length gets which place is open. The columns
    ``_share``, ``_rank`` and ``_before`` are used here and can't be passed on.
    """
    spark = pieces.sparkSession
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)).cast("int"))
    counts = saved(dealt.groupBy("length", "_share").agg(F.count("*").alias("n")))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = spark.sparkContext.broadcast(_places(plan_fillings(histogram, capacity)))

    earlier = Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_share", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_share").orderBy("doc_id", "piece")
    ranked = dealt.withColumn("_rank", F.row_number().over(within)).join(before, ["length", "_share"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for length, rank in zip(batch.column("length").to_pylist(), batch.column("_place").to_pylist()):
                first, fillings = places.value[length]
                i = bisect_right(first, rank) - 1
                number, sequence, offset = fillings[i]
                times, slot = divmod(rank - first[i], number)
                found.append((sequence + times, offset + slot * length))
            ids, offsets = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(ids, pa.int64()), pa.array(offsets, pa.int64())],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"],
            )

    rows = ranked.select(*pieces.columns, (F.col("_before") + F.col("_rank") - 1).alias("_place"))
    schema = T.StructType(pieces.schema.fields).add("sequence_id", "long").add("offset", "long")
    return rows.mapInArrow(place, schema)
