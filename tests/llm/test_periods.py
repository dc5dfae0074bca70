"""Periodic runs against a search of all periods, on small made-up texts."""

from __future__ import annotations

import random

import pytest

from runledger.llm import periods

SCHEMA = "doc_id long, text string, period string, start string"


def _text(rng: random.Random) -> str:
    words: list[str] = []
    while len(words) < rng.choice([10, 60, 300, 900]):
        letters = "abcdefgh"[: rng.randint(1, 8)]
        block = rng.choices(letters, k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 33, 70]))
        words += rng.choices(letters, k=rng.randint(1, 40)) if rng.random() < 0.5 else (7 * block)[: rng.randint(1, 6 * len(block))]
    return rng.choice([" ", "\n", "\t "]).join(words)


def _runs(words: list[str], min_words: int) -> list[tuple[int, int, int]]:
    smallest: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end > start and end + q - start >= max(min_words, 3 * q):
                smallest.setdefault((start, end + q), q)
            start = max(end, start + 1)
    return sorted((a, b - a, q) for (a, b), q in smallest.items())


@pytest.mark.parametrize("min_words", [24, 5])
def test_runs_equal_a_search_of_all_periods(spark, min_words):
    rng = random.Random(min_words)
    odd = [None, "", " \n", "one", "a " * 5000, "é\x1cx " * 30, "long " + "x" * 100_000 + " y" * 30]
    texts = [_text(rng) for _ in range(60)] + odd
    rows = [(i, t, "p", "s") for i, t in enumerate(texts)] + [(0, texts[0], "p", "s"), (1, texts[2], "p", "s"), (None, "b c " * 20, "p", "s")]
    found = periods.collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(3), min_words).collect()
    expected = []
    for doc_id, text, *_ in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs, stays = _runs(words, min_words), [True] * len(words)
        for start, length, period in runs:
            stays[start + period : start + length] = [False] * (length - period)
        expected.append((doc_id, runs, " ".join(w for w, s in zip(words, stays) if s)))
    by_id = lambda row: (row[0] is None, row[0] or 0, row[2])
    got = [(r["doc_id"], [(x["start"], x["length"], x["period"]) for x in r["runs"]], r["kept"]) for r in found]
    assert sorted(got, key=by_id) == sorted(((a, sorted(b, key=lambda x: (x[0], x[2])), c) for a, b, c in expected), key=by_id)


def test_no_documents(spark):
    assert periods.collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []
