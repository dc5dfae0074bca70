"""A quality score for documents: ridge regression on random Fourier features.

Statistics of a document's characters, words and lines are scaled and mapped to
random cosines whose products approximate a Gaussian kernel. The sums that a
ridge regression needs are added up per partition, so any number of labelled
rows fits one small system of equations. Its scores become probabilities by
isotonic regression. That is fitted on scores of rows which the regression did
not see, taken from fits that leave out one fold each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runledger.llm.tables import saved

FEATURES, FOLDS, SEED = 256, 4, 7
_GRID = 2000

_CLASSES = {
    "upper": range(0x41, 0x5B), "lower": range(0x61, 0x7B), "digit": range(0x30, 0x3A), "space": (0x20, 0x09), "line": (0x0A,),
    "stop": b".,;:!?", "quote": b"'\"()-", "other": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_CLASS_OF = np.full(256, len(_CLASSES))
for _i, _c in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_c)] = _i


def statistics(text: str | None) -> list[float]:
    """Twenty figures about a whole text; all are finite, also for null and empty texts."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, w = max(1, len(raw)), max(1, len(words))
    shares = np.bincount(_CLASS_OF, counts, minlength=len(_CLASSES) + 1) / n
    letters = counts[counts > 0] / n
    sizes = np.fromiter(map(len, words), float, len(words)) if words else np.zeros(1)
    return [
        np.log1p(len(raw)), np.log1p(len(words)), np.log1p(len(lines)),
        *np.sqrt(shares),
        -float((letters * np.log(letters)).sum()),
        np.log1p(sizes.mean()), np.log1p(sizes.std()), np.log1p(sizes.max()),
        len(set(words)) / w, len({*lines}) / len(lines), np.log1p(len(raw) / len(lines)),
        float(not words),
    ]


N_STATISTICS = len(statistics(""))


def with_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, x) for every row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), x], names=["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class Model:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    #: Score and probability at the steps of the calibration.
    steps: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def features(self, x: np.ndarray) -> np.ndarray:
        return fourier((x - self.mean) / self.scale)

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, *self.steps)


def fourier(z: np.ndarray) -> np.ndarray:
    """Random cosines of the scaled statistics, and a constant."""
    rng = np.random.default_rng(SEED)
    directions = rng.normal(size=(N_STATISTICS, FEATURES)) / np.sqrt(N_STATISTICS)
    phases = rng.uniform(0, 2 * np.pi, FEATURES)
    return np.hstack([np.sqrt(2 / FEATURES) * np.cos(z @ directions + phases), np.ones((len(z), 1))])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy().reshape(-1, N_STATISTICS)


def _sums(rows: DataFrame, model: Model) -> np.ndarray:
    """For each fold of ``rows`` (x, y, fold) the products of its features and labels.

    Each partition gives one row, and a second stage adds those up, so that the
    driver gets a few rows however many partitions there are.
    """
    side = FEATURES + 2
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, side, side))
        for batch in batches:
            a = np.hstack([shared.value.features(_matrix(batch)), batch.column("y").to_numpy()[:, None]])
            fold = batch.column("fold").to_numpy()
            for k in range(FOLDS):
                total[k] += a[fold == k].T @ a[fold == k]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FOLDS * side * side)
        for batch in batches:
            for part in batch.column("sums"):
                total += np.frombuffer(part.as_py())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()])], names=["sums"])

    parts = rows.mapInArrow(products, "sums binary").repartition(8).mapInArrow(add, "sums binary").collect()
    return sum((np.frombuffer(r[0]) for r in parts), np.zeros(FOLDS * side * side)).reshape(FOLDS, side, side)


def _ridge(sums: np.ndarray, penalty: float) -> np.ndarray:
    gram, moments = sums[:-1, :-1], sums[:-1, -1]
    return np.linalg.solve(gram + penalty * np.eye(len(gram)), moments)


def isotonic(y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to ``y``: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, w in zip(y, weight):
        pools.append([value, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            pools[-1] = [(last[0] * last[1] + v * w) / (last[1] + w), last[1] + w, last[2] + n]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def _calibrated(rows: DataFrame, model: Model, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic steps from scores by the fit that left out the row's fold.

    Scores are counted on a fixed grid, whose size bounds what reaches the driver.
    """
    shared = rows.sparkSession.sparkContext.broadcast((model, weights))

    def bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, weights = shared.value
        for batch in batches:
            score = (model.features(_matrix(batch)) * weights[batch.column("fold").to_numpy()]).sum(axis=1)
            at = np.clip(np.round(score * _GRID), -_GRID, 2 * _GRID).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at), batch.column("y")], names=["bin", "y"])

    counted = rows.mapInArrow(bins, "bin long, y double").groupBy("bin").agg(F.avg("y").alias("y"), F.count("*").alias("n")).orderBy("bin").toPandas()
    return counted["bin"].to_numpy() / _GRID, isotonic(counted["y"].to_numpy(), counted["n"].to_numpy(float))


def train(statistics: DataFrame, labels: DataFrame, penalty: float = 1e-2) -> Model:
    """Fit on the rows of ``labels`` (doc_id, y: 0 or 1), with their ``statistics`` (doc_id, x).

    Rows without a label are ignored. Without any labelled row, every score is 0.5.
    """
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int").alias("fold")
    rows = saved(statistics.join(labels.where("y is not null"), "doc_id").select("x", F.col("y").cast("double").alias("y"), fold))
    moments = rows.select(F.posexplode("x").alias("i", "v")).groupBy("i").agg(F.avg("v"), F.stddev_pop("v")).orderBy("i").toPandas()
    if not len(moments):
        nothing = np.zeros(N_STATISTICS)
        return Model(nothing, nothing + 1, np.zeros(FEATURES + 1), (np.array([0.0]), np.array([0.5])))
    _, mean, spread = moments.to_numpy().T
    model = Model(mean, np.maximum(spread, 1e-3), np.zeros(FEATURES + 1))
    sums = _sums(rows, model)
    model.weights = _ridge(sums.sum(axis=0), penalty)
    without = np.stack([_ridge(sums.sum(axis=0) - part, penalty) for part in sums])
    model.steps = _calibrated(rows, model, without)
    return model


def score(statistics: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) for every row of ``statistics``: the probability of label 1."""
    shared = statistics.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(shared.value.score(_matrix(batch)))], names=["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")
