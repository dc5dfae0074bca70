"""Hard negatives and packed products against plain ones, on random vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from runledger.llm import negatives

SCHEMA = "vec_id long, label int, vector array<float>, row int, rank string"


@pytest.mark.parametrize("size", [1, 300, 10**5, 10**8])
def test_packed_scores_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (7, 9)), rng.integers(-size // 3, size + 1, (11, 9))
    assert negatives.packed_scores(a, b).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]


def _expected(rows):
    vectors = {}
    for vec_id, label, vector, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            vectors[vec_id] = (label, [math.floor(8 * float(np.float32(x))) for x in vector])
    out = []
    for anchor in (i for i in vectors if i % 10 == 0):
        label, own = vectors[anchor]
        scored = sorted((-sum(x * y for x, y in zip(own, v)), i, other) for i, (other, v) in vectors.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:3]:
            hard = [s for s in scored if s[2] != label and 80 * -score <= 100 * -s[0] <= 100 * -score][:2]
            out += [(anchor, positive, k + 1, i, -score, -s) for k, (s, i, _) in enumerate(hard)]
    return sorted(out)


def test_negatives_equal_a_full_search(spark):
    rng = random.Random(5)
    rows = [(i, rng.randrange(3), [rng.uniform(-0.5, 1) for _ in range(4)], 0, "") for i in range(200)]
    # Ties, a repeated row, and rows that can't take part.
    rows += [(200 + i, i % 3, rows[0][2], 0, "") for i in range(9)] + [rows[5]]
    rows += [(300, None, [1.0] * 4, 0, ""), (310, 1, None, 0, ""), (320, 1, [1.0, None, 1.0, 1.0], 0, ""), (330, 1, [math.nan] * 4, 0, "")]
    rows += [(340, 1, [math.inf] * 4, 0, ""), (350, 1, [1.0], 0, ""), (360, 1, [], 0, "")]
    df = spark.createDataFrame(rows, SCHEMA)
    found = negatives.hard_negatives(negatives.integer_vectors(df, 8), F.col("vec_id") % 10 == 0, 3, 2, sizes=(7, 50))
    assert sorted(map(tuple, found.collect())) == _expected(rows)


def test_no_vectors(spark):
    empty = negatives.integer_vectors(spark.createDataFrame([], SCHEMA))
    assert negatives.hard_negatives(empty, F.lit(True)).collect() == []
