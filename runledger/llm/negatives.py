"""Hard negatives: vectors of another label that are nearly as close to an anchor
as its positives.

Scores are exact inner products of integer components. To get several with one
multiplication, the components of some candidates are shifted to be positive and
packed into separate fields of one wide integer. Each of an anchor's components is
multiplied with that integer once, and the fields of the sum are the scores. Such
integers are held as doubles while they fit into the 53 bits that are exact there,
which fast matrix products can use; otherwise they are Python's.

Anchors and candidates are dealt into groups of bounded size, and each pair of
groups is scored in a task of its own. From it come only the best few of an anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runledger.llm.tables import saved

#: Anchors and candidates that are scored in one task.
ANCHORS, CANDIDATES = 4_000, 40_000
_EXACT_BITS = 53
_BLOCK = (256, 4096)
_NONE = np.iinfo(np.int64).min


def packed_scores(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """The inner products of all rows of two integer matrices."""
    least = int(candidates.min(initial=0))
    biased = candidates - least
    # The sum of a field is below 2 ** (width - 1) in size, for its sign.
    bound = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(biased.max(initial=0))
    width = bound.bit_length() + 1
    fields = max(1, _EXACT_BITS // width)
    kind = np.float64 if width <= _EXACT_BITS else object
    padded = np.zeros((-(-len(candidates) // fields) * fields, candidates.shape[1]), np.int64)
    padded[: len(candidates)] = biased
    wide = sum(padded[i::fields].astype(kind) * (1 << width * i) for i in range(fields))
    sums = anchors.astype(kind) @ wide.T
    if kind is object:
        scores = sums
    else:
        sums = sums.astype(np.int64) + sum(1 << width * i + width - 1 for i in range(fields))
        scores = np.empty((len(anchors), len(padded)), np.int64)
        for i in range(fields):
            scores[:, i::fields] = (sums >> width * i & (1 << width) - 1) - (1 << width - 1)
    return (scores[:, : len(candidates)] + least * anchors.astype(kind).sum(axis=1, keepdims=True).astype(scores.dtype)).astype(np.int64)


class _Best:
    """The ``k`` best (score, then least id) of each group so far."""

    def __init__(self, groups: int, k: int):
        self.k, self.floor = k, np.full(groups, _NONE)
        self.group, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = (np.concatenate(p) for p in ((self.group, group), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1])) if len(group) else np.empty(0, np.int64)
        rank = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
        stays = rank < self.k
        self.floor[group[rank == self.k - 1]] = score[rank == self.k - 1]
        self.group, self.score, self.id = group[stays], score[stays], ids[stays]


def _matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Lists of numbers as the rows of matrices of one width, with zeros at the end of shorter ones."""
    lengths = [pc.list_value_length(c).to_numpy() for c in columns]
    width = max(int(n.max(initial=0)) for n in lengths)
    out = []
    for column, n in zip(columns, lengths):
        out.append(np.zeros((len(n), width), np.int64))
        out[-1][np.arange(width) < n[:, None]] = pc.list_flatten(column).to_numpy()
    return out


def integer_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector) with components floor(``scale`` * x) as integers.

    Rows with a null label or vector, or any null or non-finite component, are
    left out. An id that occurs twice counts once, with its least row.
    """
    whole = F.transform("vector", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()).where(finite)
    rows = used.select("vec_id", F.struct("label", whole.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _best_by_group(
    anchors: DataFrame,
    vectors: DataFrame,
    best: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    sizes: tuple[int, int],
) -> DataFrame:
    """``best`` of each group of anchors with each group of candidates."""
    rows, columns = (max(1, -(-df.count() // size)) for df, size in zip((anchors, vectors), sizes))
    group = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("row", group(rows)).withColumn("column", each(columns))
    right = vectors.withColumn("column", group(columns)).withColumn("row", each(rows))
    return left.groupBy("row", "column").cogroup(right.groupBy("row", "column")).applyInArrow(best, schema)


def _blocks(anchors: pa.Table, vectors: pa.Table) -> Iterator[tuple[slice, slice, np.ndarray]]:
    a, c = _matrices(anchors["vector"], vectors["vector"])
    for j in range(0, len(c), _BLOCK[1]):
        for i in range(0, len(a), _BLOCK[0]):
            rows, columns = slice(i, i + _BLOCK[0]), slice(j, j + _BLOCK[1])
            yield rows, columns, packed_scores(a[rows], c[columns])


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    percent: tuple[int, int] = (80, 100),
    sizes: tuple[int, int] = (ANCHORS, CANDIDATES),
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id (distinct), label and vector (integers), as from
    ``integer_vectors``; shorter vectors count as ending in zeros. An anchor's positives are the ``positives`` best
    other rows of its label; for each, the best ``negatives`` rows of other labels
    follow whose score is between the two ``percent`` of the positive's. Higher
    scores are better; of equal ones, the lesser vec_id comes first.
    """
    low, high = percent
    vectors = saved(vectors.select("vec_id", "label", "vector"))
    anchors = saved(vectors.where(is_anchor))

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        best = _Best(len(left), positives)
        own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
        labels, others = left["label"].to_numpy(), right["label"].to_numpy()
        for rows, columns, scores in _blocks(left, right):
            fits = (scores >= best.floor[rows, None]) & (labels[rows, None] == others[columns])
            i, j = np.nonzero(fits & (own[rows, None] != ids[columns]))
            best.add(i + rows.start, scores[i, j], ids[columns][j])
        return pa.table({"anchor_id": own[best.group], "positive_id": best.id, "positive_score": best.score})

    def other_label(left: pa.Table, right: pa.Table) -> pa.Table:
        pairs = [(i, turn, *p.values()) for i, found in enumerate(left["found"].to_pylist()) for turn, p in enumerate(found)]
        row, turns, own, top = np.array(pairs, np.int64).reshape(-1, 4).T
        least, most = -(-low * top // 100), high * top // 100
        best = _Best(len(row), negatives)
        ids, labels, others = right["vec_id"].to_numpy(), left["label"].to_numpy(), right["label"].to_numpy()
        for rows, columns, scores in _blocks(left, right):
            scores = np.where(labels[rows, None] == others[columns], _NONE, scores)
            for turn in range(positives):  # one positive of every anchor at a time
                some = np.flatnonzero((row >= rows.start) & (row < rows.stop) & (turns == turn))
                lines = scores[row[some] - rows.start]
                i, j = np.nonzero((lines <= most[some, None]) & (lines >= np.maximum(least, best.floor)[some, None]))
                best.add(some[i], lines[i, j], ids[columns][j])
        found = best.group
        return pa.table(
            {
                "anchor_id": left["vec_id"].to_numpy()[row[found]],
                "positive_id": own[found],
                "positive_score": top[found],
                "negative_id": best.id,
                "negative_score": best.score,
            }
        )

    def first(rows: DataFrame, keys: list[str], kind: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    near = _best_by_group(anchors, vectors, same_label, "anchor_id long, positive_id long, positive_score long", sizes)
    chosen = first(near, ["anchor_id"], "positive", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("found")
    )
    judged = saved(anchors.join(chosen, "vec_id"))
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = first(_best_by_group(judged, vectors, other_label, schema, sizes), ["anchor_id", "positive_id"], "negative", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
