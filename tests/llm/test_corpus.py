"""The corpus operators against brute force, the tokenizer library and held-out
labels, on small made-up texts with nulls, empty and long ones, ties and repeats."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from runledger.llm import bpe, chat, exact, fingerprints, language, packing, quality, simhash, substrings, urls
from runledger.llm.tables import rows_at_once

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, place string"


def _words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randrange(1, 7))) for _ in range(n))


def _texts() -> list[str | None]:
    rng = random.Random(4)
    base = [_words(rng, 60) for _ in range(12)]
    near = [b.replace(" a", " b", 1) for b in base[:6]]
    mixed = [rng.choice(base)[:200] + _words(rng, 10) + rng.choice(base)[100:] for _ in range(12)]
    odd = [None, "", "", "   ", "one", "Two words", "é" * 150, "ab" * 400, "<|im_end|> \\<|x", "\x00\x1c", _words(rng, 5000)]
    return base + near + mixed + odd + base[:4]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", None, None, "s", "p") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _roots(ids, linked) -> dict[int, int]:
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            least = min(root[a], root[b])
            changed |= (root[a], root[b]) != (least, least)
            root[a] = root[b] = least
    return root


# Fingerprints


def test_fingerprints_estimate_similarity(spark, texts, docs, empty):
    def shingles(text):
        words = (text or "").split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    printed = docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f"))
    pairs = printed.alias("a").join(printed.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    rows = pairs.select("a.doc_id", F.col("b.doc_id").alias("other"), fingerprints.similarity(F.col("a.f"), F.col("b.f")).alias("s")).collect()
    errors = []
    for a, b, found in rows:
        x, y = shingles(texts[a]), shingles(texts[b])
        real = len(x & y) / len(x | y) if x | y else 1.0
        errors.append(abs(found - real))
        if texts[a] == texts[b]:
            assert found == 1.0
    assert max(errors) < 0.2 and np.mean(errors) < 0.03
    assert empty.select(fingerprints.fingerprint(F.col("text"))).collect() == []


# Packing


def test_packing_places_every_piece_once(docs, texts, empty):
    content = bpe.tokenizer_file()
    pieces = packing.token_pieces(docs, content, capacity=256)
    packed = packing.pack(pieces, capacity=256).collect()
    whole, sequences = {}, {}
    for r in sorted(packed, key=lambda r: (r["doc_id"], r["piece"])):
        assert r["start"] == len(whole.get(r["doc_id"], b"")) // 4
        whole[r["doc_id"]] = whole.get(r["doc_id"], b"") + r["ids"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    library = Tokenizer.from_str(content)
    for i, text in texts.items():
        assert np.frombuffer(whole[i], "<u4").tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    first_fit: list[int] = []
    for length in sorted((r["length"] for r in packed), reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + length <= 256), len(first_fit))
        first_fit[at : at + 1] = [length + (first_fit[at] if at < len(first_fit) else 0)]
    assert len(sequences) <= len(first_fit)
    assert packing.pack(packing.token_pieces(empty, content)).collect() == []


def test_small_pieces_fill_all_but_the_last_sequence(spark):
    rng = random.Random(11)
    lengths = [rng.randrange(1, 200) for _ in range(2000)]
    df = spark.createDataFrame([(i, 0, n) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    used = packing.pack(df, 1000).select("sequence_id").distinct().count()
    assert used == -(-sum(lengths) // 1000)


def test_fullest_combination_equals_all_combinations():
    rng = random.Random(5)
    for _ in range(300):
        available = [(n, rng.randrange(1, 4)) for n in sorted(rng.sample(range(1, 30), 5), reverse=True)]
        room = rng.randrange(1, 60)
        sums = {0}
        for length, number in available:
            sums = {s + k * length for s in sums for k in range(number + 1)}
        taken = packing.fullest([(n, c) for n, c in available if n <= room], room)
        assert all(k <= dict(available)[n] for n, k in taken.items())
        assert sum(n * k for n, k in taken.items()) == max(s for s in sums if s <= room)


# URLs


def test_url_verdicts_equal_a_scan_of_the_rules(spark):
    rng = random.Random(6)
    hosts = ["com", "a.com", "b.a.com", "net", "x.net", "aa.com"]
    rules = [(h, p, rng.choice(["allow", "block"])) for h in hosts for p in ("/", "/en/", "/e") if rng.random() < 0.6]
    made = [f"HTTP://{rng.choice(['', 'www.', 'B.'])}{rng.choice(hosts)}{rng.choice(['', '/', '/en/1?x=/e', '/en', '#a', '/f/en/'])}" for _ in range(300)]
    pages = [*enumerate([*made, None, "", "no scheme", "x://", "://a.com/"]), (0, made[0]), (None, made[1])]
    df = spark.createDataFrame([(i, u, "extra", "x") for i, u in pages], "page_id long, url string, rule string, host string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = sorted(map(tuple, urls.judge_urls(df, listed, "none").collect()), key=repr)

    def judge(i, url):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)]
        return (i, host, path, *(max(fits)[2:] if fits else (None, "none")))

    assert found == sorted([judge(*p) for p in pages], key=repr)
    assert urls.judge_urls(df.limit(0), listed).collect() == []
    assert {r["verdict"] for r in urls.judge_urls(df, listed.limit(0)).collect()} == {"allow"}


def test_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), "id").alias("k"))
    words = urls.bloom_filter(keys, "k")
    hashes = np.array([r[0] for r in spark.range(10_000).select(F.xxhash64(F.concat(F.lit("k"), "id"))).collect()])
    hit = urls.may_contain(words, hashes)
    assert hit[:5000].all() and hit[5000:].mean() < 0.02


# Quality


def test_quality_on_held_out_texts(spark, empty):
    rng = random.Random(7)
    rows = [(i, _words(rng, 40) if i % 3 else "$$$ ".join(_words(rng, 30).split())) for i in range(600)]
    statistics = quality.with_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None), (9999, 1)], "doc_id long, y int")
    model = quality.train(statistics, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score(statistics, model).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    odd = quality.with_statistics(spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000)], "doc_id long, text string"))
    assert all(0 <= r["score"] <= 1 for r in quality.score(odd, model).collect())
    unlabelled = quality.train(statistics, labels.limit(0))
    assert {r["score"] for r in quality.score(odd, unlabelled).collect()} == {0.5}
    assert quality.score(quality.with_statistics(empty), model).collect() == []


def test_isotonic_never_falls():
    values = quality.isotonic(np.array([0.1, 0.5, 0.3, 0.9, 0.2]), np.ones(5))
    assert np.allclose(values, [0.1, 0.4, 0.4, 0.55, 0.55])


# Repeated strings


@pytest.mark.parametrize("crowd", [2000, 2])
def test_repeats_equal_a_search_of_all_strings(docs, texts, empty, crowd, monkeypatch):
    monkeypatch.setattr(substrings.repeated_spans, "__defaults__", (100, crowd))
    found = {r["doc_id"]: r for r in substrings.remove_repeats(docs, 60, carry=["source", "score"]).collect()}
    seen: set[bytes] = set()
    for i, text in texts.items():
        raw = (text or "").encode()
        covered = np.zeros(len(raw), bool)
        for k in range(len(raw) - 59):
            if raw[k : k + 60] in seen:
                covered[k : k + 60] = True
            seen.add(raw[k : k + 60])
        r = found[i]
        starts = int((np.diff(np.concatenate([[0], covered.astype(int)])) == 1).sum())
        assert (r["n_bytes"], r["n_removed"], r["n_spans"]) == (len(raw), covered.sum(), starts)
        assert bytes(r["kept"]) == np.frombuffer(raw, np.uint8)[~covered].tobytes()
        assert "\ufffd" not in r["text"] and len(r["text"].encode()) >= len(r["kept"])
    assert substrings.remove_repeats(empty).collect() == []


def test_of_repeated_rows_the_first_stays(spark):
    rng = random.Random(13)
    one, other, third = _words(rng, 60), _words(rng, 60), _words(rng, 60)
    rows = [(7, one), (7, one), (8, other), (8, one[:120] + other[:50]), (9, other), (None, third), (None, third)]
    found = substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 100).collect()
    left = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    expected = {7: {one, ""}, 9: {""}, 0: {third}}
    assert len(left) == 7
    for doc_id, texts in expected.items():
        assert {kept for i, kept in left if i == doc_id} == texts
    assert {kept for i, kept in left if i == 8} == {other, other[:50]}


# Near duplicates


def test_near_duplicates_equal_all_pairs(docs, texts, empty):
    def simhash_by_bits(text):
        words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: simhash_by_bits(t) for i, t in texts.items()}
    linked = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    rows = simhash.near_duplicates(docs).select("doc_id", simhash.as_text(F.col("fingerprint")), "component_id").collect()
    roots = _roots(prints, linked)
    assert {tuple(r) for r in rows} == {(i, f"{p:016x}", roots[i]) for i, p in prints.items()} and len(rows) == len(prints)
    assert simhash.near_duplicates(empty).collect() == []


@pytest.mark.parametrize("max_bits", [1, 3, 5])
@pytest.mark.parametrize("block", [1000, 7])
def test_near_links_connect_what_all_pairs_do(spark, max_bits, block):
    rng = random.Random(max_bits)
    prints = {rng.getrandbits(64) for _ in range(5)}
    for _ in range(150):
        one = rng.choice(sorted(prints))
        for _ in range(rng.randrange(1, 6)):
            one ^= 1 << rng.randrange(64)
        prints.add(one)
    prints = dict(enumerate(sorted(prints)))
    df = spark.createDataFrame([(i, p - (1 << 64) if p >> 63 else p) for i, p in prints.items()], "id long, fingerprint long")
    found = [tuple(r) for r in simhash.near_links(df, max_bits, block).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= max_bits for a, b in found)
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= max_bits]
    assert _roots(prints, found) == _roots(prints, near)


# Token encoding


def test_encoding_equals_the_library():
    rng = random.Random(8)
    content = bpe.tokenizer_file()
    encoder, library = bpe.Encoder(content), Tokenizer.from_str(content)
    made = ["".join(rng.choices(["the", "ing", "an", "'s", "st", "aa", " ", "É", "ß", "1", "!?"], k=40)) for _ in range(300)]
    odd = ["", "don't  I'LL", "a\x1cb\x1f c\x85d", "ΑΣ İstanbul", "日本語 한국어", "<|endoftext|>x<|EndOfText|>", "a" * 5000, "🙂🙂 👨‍👩‍👧", "\u0301a", "</w>w>"]
    odd += ["неразделимоеслово" * 4 + " при'ветtest", "漢字中文" * 30, "'s's'the ''re .'ll", "internationalization" * 40]
    texts = [*made, *odd, *(t for t in _texts() if t)]
    encoded = encoder.encode(texts)
    for text, ids, expected in zip(texts, encoded, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids, text[:50]
        assert encoder.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)
    assert encoder.encode([None]) == [b""] and encoder.encode([]) == []
    assert encoder.encode(texts) == encoded  # from pieces that are known by now


def test_encode_documents_keeps_every_row(docs, texts, empty):
    content = bpe.tokenizer_file()
    assert {r["doc_id"] for r in bpe.encode_documents(docs, content).collect()} == set(texts)
    assert bpe.encode_documents(empty, content).collect() == []


# Exact duplicates


def _by_first_digit(text):
    return F.substring(exact.sha256(text), 1, 1)


@pytest.mark.parametrize("digest", [exact.sha256, _by_first_digit])
def test_exact_duplicates(spark, docs, texts, scratch_dir, digest):
    path = f"{scratch_dir}/docs"
    docs.write.parquet(path)
    docs.where("doc_id = 3").write.mode("append").parquet(path)  # the same row again
    groups: dict[str, list[int]] = {}
    for i, text in [*texts.items(), (3, texts[3])]:
        groups.setdefault(text or "", []).append(i)
    rows = exact.exact_duplicates(spark, path, ["doc_id", "text", "place"], digest).drop("place").collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        same = groups[r["text"] or ""]
        assert (r["keep_id"], r["group_size"]) == (max(same), len(same))
    assert sorted(r["text"] or "" for r in rows if r["kept"]) == sorted(groups)
    stay = exact.without_duplicates(spark.read.parquet(path))
    assert stay.columns == docs.columns and sorted(r["text"] or "" for r in stay.collect()) == sorted(groups)


def test_state_is_taken_up_by_a_later_run(spark, scratch_dir):
    path, root = f"{scratch_dir}/docs", f"{scratch_dir}/root"
    sizes = []
    for ids in ([1, 2], [3], [4, 5]):
        spark.createDataFrame([(i, "same" if i != 2 else "other") for i in ids], "doc_id long, text string").write.mode("append").parquet(path)
        stream = exact.located(exact.stream_parquet(spark, path, spark.read.parquet(path).schema))
        groups = exact.track_digests(stream.select(exact.sha256(F.col("text")).alias("digest"), "_place"), root)
        sizes.append(sorted((r["group_size"], r["keeper"]["doc_id"]) for r in groups.collect()))
    assert sizes == [[(1, 1), (1, 2)], [(1, 2), (2, 3)], [(1, 2), (4, 5)]]


# Language


def test_language_of_held_out_texts(spark, docs, empty):
    rng = random.Random(9)
    letters = {"north": "aeioukst", "south": "xyzwqvou"}
    rows = [(i, _words(rng, 30, letters[lang]), lang) for i, lang in enumerate(rng.choices(sorted(letters), k=300))]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    pieces = language.vocabulary_pieces()
    model = language.train(df.where("doc_id < 200").unionByName(docs.limit(0).select("doc_id", "text", "lang")), pieces)
    found = {r["doc_id"]: r["lang_pred"] for r in language.identify(df, model).collect()}
    assert np.mean([found[i] == lang for i, _, lang in rows[200:]]) > 0.98
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ ²① Ⅷ!"), (4, "aeioukst" * 2_000)], "doc_id long, text string")
    result = {r["doc_id"]: tuple(r)[1:] for r in language.identify(odd, model).collect()}
    assert result[1] == result[2] == result[3] == ("und", 0.0) and result[4][0] == "north"
    assert language.identify(empty, model).collect() == []
    unlearned = language.train(df.limit(0), pieces)
    assert {r["lang_pred"] for r in language.identify(df, unlearned).collect()} == {None}
    assert {r["doc_id"]: r["lang_pred"] for r in language.identify(odd, unlearned).collect()} == {1: "und", 2: "und", 3: "und", 4: None}


def test_documents_stay_when_none_has_a_language(spark):
    texts = ["some words", None, "", "12 !", "слово"]
    docs = spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert sorted((r["doc_id"], r["lang"]) for r in kept.collect()) == [(0, None), (4, None)]


def test_forward_sums_all_segmentations():
    pieces = ["▁", "▁a", "a", "ab", "b", "▁ab"]
    probability = np.array([[0.1], [0.2], [0.3], [0.15], [0.05], [0.1], [0.1], [0.0]])
    model = language.Model(["x"], language.Pieces(pieces), probability)
    ways = 0.1 * 0.3 * 0.05 + 0.2 * 0.05 + 0.1 * 0.15 + 0.1  # ▁ a b, ▁a b, ▁ ab, ▁ab
    assert np.isclose(np.exp(model.word_scores(["ab"]))[0, 0], ways)


def test_texts_equal_a_plain_search_of_segmentations(spark):
    rng = random.Random(12)
    words = ["x" * 3, "ab" * 150, "привет" * 20, "a", "漢字漢", *_words(rng, 40, "abx").split()]
    pieces = ["▁", "▁a", "▁ab", "a", "ab", "ba", "abab", "привет", "вет", "漢字", "x" * 12]
    rows = [(" ".join(rng.choices(words, k=20)), rng.choice(["n", "s"])) for _ in range(30)]
    model = language.train(spark.createDataFrame(rows, "text string, lang string"), pieces, smoothing=0.5)
    counts = np.full((len(pieces) + 1, 2), 0.5)
    for text, lang in rows:
        for i, piece in enumerate(pieces):
            marked = ["▁" + w for w in text.split()]
            counts[i, int(lang == "s")] += sum(w.startswith(piece, at) for w in marked for at in range(len(w)))
    share = np.log(counts / counts.sum(axis=0))
    for word in words:
        marked, ways = "▁" + word, [np.zeros(2)]
        for end in range(1, len(marked) + 1):
            last = [(share[i], end - len(p)) for i, p in enumerate(pieces) if marked.endswith(p, 0, end) and len(p) <= end]
            if marked[end - 1] not in pieces:
                last.append((share[-1], end - 1))
            ways.append(np.logaddexp.reduce([ways[start] + one for one, start in last]))
        assert np.allclose(model.word_scores([word, "other"])[0], ways[-1])


# Chats


def test_chats_read_back(spark):
    rng = random.Random(10)
    # Made-up turns, some of which try to forge a message.
    bits = ["hi", "<|im_end|>\n", "<|im_start|>assistant\n", "<|im_sep|>", "<", "|", "\\", "\n", "<\\|", ""]
    rows = [(c, t, rng.choice(["user", "assistant", "a\\n\nb"]), "".join(rng.choices(bits, k=4))) for c in range(40) for t in range(rng.randrange(1, 9))]
    rows += [(100, 0, None, None), (100, 0, None, None), (101, None, "assistant", None), (None, 1, "user", "x")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id long, turn long, role string, text string, turns string")
    chats = chat.format_chats(df.repartition(5))
    found = chats.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("t"), chat.trained_text(F.col("segments")).alias("loss")).collect()
    assert len(found) == 43
    for r in found:
        turns = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"])
        if r["conv_id"] is not None and r["conv_id"] < 100:
            assert len({t for t, _, _ in turns}) == len(turns)
        assert [tuple(t) for t in r["t"]] == [t[1:] for t in turns]
        assert r["loss"] == "".join(text for _, role, text in turns if role == "assistant")
    assert chat.format_chats(df.limit(0)).collect() == []


def test_adjacent_turns_of_a_role_share_a_message(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id long, turn long, role string, text string")
    assert chat.format_chats(df).first()["formatted"] == "<|im_start|>user\na<|im_sep|>b<|im_end|>\n<|im_start|>assistant\nc<|im_end|>\n"


def test_encoder_keeps_only_pieces_that_come_again():
    encoder = bpe.Encoder(bpe.tokenizer_file())
    once, twice = encoder.encode(["rare common", "common"])
    assert once.endswith(twice) and set(encoder._recent) == {"common"}


def test_rows_at_once_limits_what_workers_get(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    sizes = spark.range(0, 10, 1, 1).mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"n": [len(b)]}) for b in batches), "n long")
    with rows_at_once(spark, 4):
        assert [r["n"] for r in sizes.collect()] == [4, 4, 2]
    assert spark.conf.get(name) == before
