"""License notices against a plain search of their words, and damaged notices."""

from __future__ import annotations

import random

from runledger.llm import licenses
from runledger.llm.licenses import NAMES, NOTICES, Template, words_of

SCHEMA = "doc_id long, text string, template string, gram string"


def _places(spark, texts, templates, gram=3):
    rows = [(i, t, "t", "g") for i, t in enumerate(texts)]
    found = licenses.license_places(spark.createDataFrame(rows, SCHEMA).repartition(2), templates, gram).collect()
    return {r["doc_id"]: (r["n_words"], sorted((p["template"], p["start"], p["share"]) for p in r["found"])) for r in found}


def test_names_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = ["gnu", "GNU,", "general", "public", "license", "License.", "mit", "cc", "by", "apache", "é", "2"]
    odd = [None, "", "  ", "cc-by", "CC BY cc by", "MIT\x00License", "cc é by", "cc by " * 3000]
    texts = [rng.choice([" ", "\n", "--"]).join(rng.choices(words, k=rng.randrange(1, 200))) for _ in range(80)] + odd
    names = [*NAMES, Template("x", "license mit"), Template("y", "by by by by")]
    got = _places(spark, texts, names)
    for i, text in enumerate(texts):
        spelled = words_of(text)
        expected = [
            (t, at, 1.0)
            for t, name in enumerate(names)
            for at in range(len(spelled))
            if spelled[at : at + len(words_of(name.text))] == words_of(name.text)
        ]
        assert got[i] == (len(spelled), expected)


def test_damaged_notices_are_found(spark):
    for notice in (n for n in NOTICES if n.share < 1):
        words = notice.text.split()
        shorter = [*words[:10], *words[11:]]
        longer = [*words[:12], "and", "so", *words[12:]]
        half = words[: len(words) // 2]
        texts = [" ".join(["before"] * 7 + w + ["after"] * 7) for w in (words, shorter, longer, half)]
        got = _places(spark, texts, [notice])
        assert [len(got[i][1]) for i in range(4)] == [1, 1, 1, 0]
        assert got[0][1] == [(0, 7, 1.0)]


def test_no_documents(spark):
    assert licenses.license_places(spark.createDataFrame([], SCHEMA), NAMES).collect() == []
