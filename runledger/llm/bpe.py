"""Byte-pair encoding of texts: propose tokens greedily, then verify.

For each piece of a word the longest matching tokens, from left to right, are
proposed. That is the right encoding exactly if each two neighbours stay apart
when merged on their own. All pairs of a batch are tested together with numpy;
only pieces with a failing pair are merged step by step.

A batch of texts is cut into pieces together, and each different piece is encoded
once. Workers keep the pieces that they met lately.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from runledger.llm.lookup import FACTOR, Lookup, text_hash

#: The vocabulary's tokenizer cuts texts into runs of letters, single digits, runs
#: of other characters, and an apostrophe with one of these endings.
_ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Characters that Python's ``split()`` takes for white space, but Unicode doesn't.
_NOT_SPACE = "\x1c\x1d\x1e\x1f"
_SPACE = regex.compile(r"[^\S\x1c-\x1f]+")
_WORD_END = "</w>"
_NEVER = 1 << 40
#: What counts as a letter is certain for Latin up to U+017F; one capital there has two letters in lower case.
_FOREIGN = re.compile("[\u0130\u0180-\U0010ffff]")
_STAND_IN = "\u0180"
_SPACES, _LETTER, _DIGIT, _OTHER, _WHOLE = range(5)
_MERGED_TOGETHER = 24  # longer pieces that fail are few, and are merged one by one
_END_MARK = 1 << 10
_CACHED_PIECES, _CACHED_LETTERS = 100_000, 1000
#: Texts that are handed over together, and characters up to which texts are
#: encoded together: that takes some 35 bytes for each.
BATCH, _TOGETHER = 1000, 2_000_000


def _kinds() -> np.ndarray:
    """The kind of each character up to the one that stands for a whole word."""
    kinds = [
        _SPACES if _SPACE.fullmatch(c) else _LETTER if regex.match(r"\p{L}", c) else _DIGIT if regex.match(r"\p{N}", c) else _OTHER
        for c in map(chr, range(ord(_STAND_IN)))
    ]
    return np.array([*kinds, _WHOLE], np.uint8)


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it is printable, else the next unused one from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + i) for i, b in enumerate(others)}


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The content of a tokenizer file of ``folder`` (by default the one that TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _spell(name: str) -> list[int]:
    """A token's letters; one that ends a word is marked."""
    letters = [ord(c) for c in name.removesuffix(_WORD_END)]
    return [*letters[:-1], letters[-1] + _END_MARK] if name.endswith(_WORD_END) else letters


def _joined(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slices of ``values`` (one after the other, of ``sizes``) in another order, and their sizes."""
    starts, chosen = (np.cumsum(sizes) - sizes)[order], sizes[order]
    ends = np.cumsum(chosen)
    return values[np.repeat(starts - (ends - chosen), chosen) + np.arange(ends[-1] if len(ends) else 0)], chosen


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist()


class Encoder:
    """Encodes and decodes with a word-level BPE vocabulary (a tokenizer file's content)."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self._library = Tokenizer.from_str(content)
        vocab: dict[str, int] = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.size = max([*vocab.values(), *self.special.values()]) + 1
        self.names = [""] * self.size
        for name, i in [*vocab.items(), *self.special.items()]:
            self.names[i] = name
        self._letters = _byte_letters() | {ord("\n"): "\n"}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([(vocab[a], vocab[b]) for a, b in merges], np.int64)
        made = np.array([vocab[a + b] for a, b in merges], np.int64)
        #: By token: when it is merged (single letters: -1), and of what.
        self.rank, self.left, self.right = np.full(self.size, -1), np.zeros(self.size, int), np.zeros(self.size, int)
        rank = np.arange(len(pairs))
        self.rank[made[::-1]], self.left[made[::-1]], self.right[made[::-1]] = rank[::-1], pairs[::-1, 0], pairs[::-1, 1]
        keys = pairs[:, 0] * self.size + pairs[:, 1]
        self._ranks = Lookup(keys.astype(np.uint64), rank)
        self._merge = {k: (i, int(t)) for i, (k, t) in enumerate(zip(keys.tolist(), made.tolist()))}
        self._made = made
        # A token may be proposed only if its own letters merge to it.
        made = np.unique(made)
        whole = made[self._apart(self.left[made], self.right[made], joined=True)]
        usable = self.rank < 0
        for token in whole[np.argsort(self.rank[whole])]:
            usable[token] = usable[self.left[token]] and usable[self.right[token]]
        spelled = [(_spell(name), i) for name, i in vocab.items() if usable[i]]
        # Also what tokens begin with, so that a search ends where no token goes on.
        hashes = {text_hash(codes[:n]): self.size for codes, _ in spelled for n in range(1, len(codes))}
        hashes |= {text_hash(codes): i for codes, i in spelled}
        self._tokens = Lookup(np.fromiter(hashes, np.uint64, len(hashes)), np.fromiter(hashes.values(), np.int64, len(hashes)))
        self._letter_ids = np.full(2 * _END_MARK, -1)
        for codes, i in spelled:
            if len(codes) == 1:
                self._letter_ids[codes[0]] = i
        self._kinds = _kinds()
        #: Pieces met lately and before, and the special tokens.
        self._recent: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = (a * self.size + b).astype(np.uint64)
        rank = self._ranks.find(keys.ravel()).reshape(keys.shape)
        return np.where(rank < 0, _NEVER, rank)

    def _apart(self, a: np.ndarray, b: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether merging never joins the letters of ``a`` to those of ``b``
        (``joined``: not before both are complete).

        The merges that made the two tokens are undone from the last to the
        first. In between, the parts that touch must not have a merge of their
        own that comes before the next merge within a token.
        """
        a, b = a.copy(), b.copy()
        good, until = np.ones(len(a), bool), np.full(len(a), 0 if joined else _NEVER)
        active = np.arange(len(a))
        while len(active):
            x, y = a[active], b[active]
            good[active] &= self._merge_rank(x, y) >= until[active]
            rx, ry = self.rank[x], self.rank[y]
            undo_right = ry >= rx  # of equal merges, the left one comes first
            # A merge within the right token also waits for an equal one across, which lies further left.
            until[active] = np.where(undo_right, ry + 1, rx)
            a[active] = np.where(undo_right, x, self.right[x])
            b[active] = np.where(undo_right, self.left[y], y)
            active = active[good[active] & (np.maximum(rx, ry) >= 0)]
        return good

    def _propose(self, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For pieces (letters, one piece after the other) the longest tokens from
        left to right, and the piece of each."""
        ends = np.cumsum(lengths)
        token, stop = np.full(len(codes), -1), np.zeros(len(codes), np.int64)
        start, key, end, n = np.arange(len(codes)), np.zeros(len(codes), np.uint64), np.repeat(ends, lengths), 0
        while len(start):
            key = key * np.uint64(FACTOR) + codes[start + n]
            n += 1
            found = self._tokens.find(key)
            whole = (found >= 0) & (found < self.size)
            token[start[whole]], stop[start[whole]] = found[whole], start[whole] + n
            more = (found >= 0) & (start + n < end)
            start, key, end = start[more], key[more], end[more]
        first, at, row = np.zeros(len(codes), bool), ends - lengths, np.arange(len(lengths))
        while len(at):
            first[at] = True
            at = stop[at]
            more = at < ends[row]
            at, row = at[more], row[more]
        return token[first], np.repeat(np.arange(len(lengths)), lengths)[first]

    def _merge_exactly(self, ids: np.ndarray) -> np.ndarray:
        """Merge the letters of words of one length pair by pair, in the order of
        the merge list; one pair of every word at a time."""
        out, row = np.full_like(ids, -1), np.arange(len(ids))
        ranks = self._merge_rank(ids[:, :-1], ids[:, 1:])
        while len(row):
            width = ids.shape[1]
            first = ranks.argmin(axis=1) if width > 1 else np.zeros(len(row), int)
            done = ranks[np.arange(len(row)), first] == _NEVER if width > 1 else np.ones(len(row), bool)
            out[row[done], :width] = ids[done]
            row, ids, ranks, first = row[~done], ids[~done], ranks[~done], first[~done]
            if not len(row):
                break
            here = np.arange(len(row))
            ids[here, first] = self._made[ranks[here, first]]
            columns = np.arange(width - 1)
            ids = np.take_along_axis(ids, columns + (columns > first[:, None]), axis=1)
            ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= first[:, None]), axis=1)
            for left in (first - 1, first):
                inside = (left >= 0) & (left < width - 2)
                i, j = here[inside], left[inside]
                ranks[i, j] = self._merge_rank(ids[i, j], ids[i, j + 1])
        return out

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        """The same for one long word, in time that grows with n log n."""
        n, merge, size = len(ids), self._merge, self.size
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        heap = [(m[0], i, m[1]) for i in range(n - 1) if (m := merge.get(ids[i] * size + ids[i + 1]))]
        heapq.heapify(heap)
        while heap:
            _, i, token = heapq.heappop(heap)
            j = after[i]
            if ids[i] < 0 or j < 0 or merge.get(ids[i] * size + ids[j], (0, -1))[1] != token:
                continue
            ids[i], ids[j], after[i] = token, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and after[k] >= 0 and (m := merge.get(ids[k] * size + ids[after[k]])):
                    heapq.heappush(heap, (m[0], k, m[1]))
        return [i for i in ids if i >= 0]

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Token ids of pieces spelled in byte letters."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        codes = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4").astype(np.uint64)
        ends = np.cumsum(lengths)
        codes[ends - 1] += np.uint64(_END_MARK)
        tokens, row = self._propose(codes, lengths)
        beside = np.flatnonzero(row[1:] == row[:-1])
        pairs, which = np.unique(tokens[beside] * self.size + tokens[beside + 1], return_inverse=True)
        wrong = np.unique(row[beside[~self._apart(pairs // self.size, pairs % self.size)[which]]])
        size = 4 * np.bincount(row, minlength=len(pieces))
        flat, stops = tokens.astype("<u4").tobytes(), np.cumsum(size)
        out = [flat[i:j] for i, j in zip((stops - size).tolist(), stops.tolist())]
        for n in np.unique(lengths[wrong]).tolist():
            group = wrong[lengths[wrong] == n]
            letters = self._letter_ids[codes[(ends[group] - n)[:, None] + np.arange(n)]]
            merged = self._merge_exactly(letters) if n <= _MERGED_TOGETHER else map(self._merge_by_heap, letters.tolist())
            for i, ids in zip(group.tolist(), merged):
                ids = np.asarray(ids)
                out[i] = ids[ids >= 0].astype("<u4").tobytes()
        return out

    def _ids(self, pieces: list[str], repeated: np.ndarray) -> list[bytes]:
        """Token ids of different pieces, foreign words and special tokens; those
        that are ``repeated`` are kept, as they are likely to come again."""
        recent, older = self._recent, self._older
        out = [recent.get(p) or older.get(p) for p in pieces]
        new = [i for i, ids in enumerate(out) if ids is None]
        whole = [i for i in new if pieces[i] in self.special or _FOREIGN.search(pieces[i])]
        latin = sorted(set(new).difference(whole))
        spelled = "\n".join([pieces[i] for i in latin]).encode().decode("latin-1").translate(self._letters).split("\n") if latin else []
        for i in whole:
            if pieces[i] in self.special:
                out[i] = np.uint32(self.special[pieces[i]]).astype("<u4").tobytes()
                continue
            normal = self._library.normalizer.normalize_str(pieces[i])
            parts = [p for p, _ in self._library.pre_tokenizer.pre_tokenize_str(normal)]
            latin += [i] * len(parts)
            spelled += parts
            out[i] = b""
        for i, ids in zip(latin, self._encode_pieces(spelled)):
            out[i] = (out[i] or b"") + ids
        recent.update((pieces[i], out[i]) for i in np.flatnonzero(repeated).tolist() if len(pieces[i]) <= _CACHED_LETTERS)
        if len(recent) > _CACHED_PIECES:
            self._recent, self._older = {}, recent
        return out

    def _pieces(self, text: str) -> tuple[np.ndarray, pa.DictionaryArray]:
        """Where the pieces of a lower-case Latin text start, and the pieces."""
        codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kind = self._kinds[codes]
        starts = np.append(True, kind[1:] != kind[:-1])[: len(kind)] | (kind == _DIGIT) | (kind == _WHOLE)
        quote = np.flatnonzero(starts[:-1] & (codes[:-1] == ord("'")) & (kind[1:] == _LETTER))
        for ending in _ENDINGS:
            here = quote[quote + len(ending) < len(codes)]
            for i, letter in enumerate(ending):
                here = here[codes[here + i + 1] == ord(letter)]
            starts[here + 1] = False
            after = here + len(ending) + 1
            starts[after[after < len(codes)]] = True
        space = kind == _SPACES
        at = np.flatnonzero(starts & ~space)
        size = (codes >= 0x80).view(np.uint8) + np.uint8(1)
        size[space] = 0
        place = np.cumsum(size, dtype=np.int64)
        offsets = np.append(place[at] - 1 - (codes[at] >= 0x80), place[-1:])
        data = codes[~space].tobytes().decode("utf-32-le").encode()
        buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
        return at, pa.Array.from_buffers(pa.large_string(), len(at), buffers).dictionary_encode()

    def _split(self, text: str) -> list[str]:
        if "<|" in text and len(parts := self._special.split(text)) > 1:
            return [w for i, part in enumerate(parts) for w in ([part] if i % 2 else self._split(part))]
        if any(c in text for c in _NOT_SPACE):
            return [w for w in _SPACE.split(text) if w]
        return text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        first = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text or "") > _TOGETHER:
                out += self._encode_together(texts[first:i])
                first, size = i, 0
            size += len(text or "")
        return out + self._encode_together(texts[first:])

    def _encode_together(self, texts: list[str | None]) -> list[bytes]:
        whole: list[str] = []

        def latin(text: str) -> str:
            if "<|" not in text and not _FOREIGN.search(text):
                return text
            words = self._split(text)
            for i, word in enumerate(words):
                if word in self.special or _FOREIGN.search(word):
                    whole.append(word)
                    words[i] = _STAND_IN
            return " ".join(words)

        plain = [latin(text or "") for text in texts]
        at, pieces = self._pieces("\n".join(plain).lower() + "\n")
        names, order = _strings(pieces.dictionary), pieces.indices.to_numpy()
        if whole:
            number = {w: len(names) + i for i, w in enumerate(dict.fromkeys(whole))}
            order = order.copy()
            order[order == names.index(_STAND_IN)] = [number[w] for w in whole]
            names += number
        encoded = self._ids(names, np.bincount(order, minlength=len(names)) > 1)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        ids, sizes = _joined(np.frombuffer(b"".join(encoded), "<u4"), sizes, order)
        ends = np.searchsorted(at, np.cumsum([len(text) + 1 for text in plain]))
        ends = 4 * np.append(0, np.cumsum(sizes))[ends]
        flat = ids.tobytes()
        return [flat[i:j] for i, j in zip([0, *ends.tolist()], ends.tolist())]

    def decode(self, ids: bytes) -> str:
        """The tokens' names with a space between them, as the vocabulary has no other decoder."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_encoders: dict[int, Encoder] = {}


def shared_encoder(content) -> Encoder:
    """The worker's encoder for a broadcast tokenizer file."""
    key = hash(content.value)
    if key not in _encoders:
        _encoders[key] = Encoder(content.value)
    return _encoders[key]


def encode_documents(docs: DataFrame, content: str) -> DataFrame:
    """(doc_id, ids, decoded) for every row of ``docs`` (doc_id, text).

    ``ids`` holds unsigned 32-bit integers, ``decoded`` is their decoded text.
    Null counts as empty. ``content`` is the tokenizer file's.
    """
    spark: SparkSession = docs.sparkSession
    shared = spark.sparkContext.broadcast(content)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared)
        for batch in batches:
            for start in range(0, len(batch), BATCH):
                part = batch.slice(start, BATCH)
                ids = encoder.encode(part.column("text").to_pylist())
                columns = [part.column("doc_id"), pa.array(ids, pa.binary()), pa.array(map(encoder.decode, ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary, decoded string")
