"""Language identification by unigram pieces, summed over all segmentations.

The pieces are those of a fixed public vocabulary. Each language gives each
piece a probability, learned from how often it occurs in that language's words.
A word can be cut into pieces in many ways; the forward algorithm sums the
probabilities of all of them. A text's likelihood is the product of its words'.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runledger.llm.lookup import FACTOR, Lookup, text_hash

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
_LETTERS = regex.compile(r"\p{L}+")
_START = "▁"  # marks a word's first piece in the vocabulary
#: Letters after which the sums of a long word are rescaled, so that they stay normal numbers.
_RESCALED = 8
_BATCH, _CACHED = 250, 100_000


def vocabulary_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> list[str]:
    """The pieces of letters of a SentencePiece vocabulary.

    ``folder`` is by default the one that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(_START).isalpha())


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    words = _WORD.findall(text.lower()) if text else []
    if words and not "".join(words).isalpha():  # the pattern also lets signs for numbers like ½ through
        return [w for word in words for w in _LETTERS.findall(word)]
    return words


class Pieces:
    """Finds the pieces in many words at once, by hashes of their characters."""

    def __init__(self, pieces: list[str]):
        self.count, self.longest = len(pieces), max(map(len, pieces), default=1)
        keys = np.array([text_hash(list(map(ord, piece))) for piece in pieces], np.uint64)
        self._numbers = Lookup(keys, np.arange(len(pieces)))

    def within(self, words: list[str]) -> Iterator[np.ndarray]:
        """For words of one length: the number of the piece at each place, or -1;
        of pieces of one letter first, then two and so on."""
        letters = np.array(words).view(np.uint32).reshape(len(words), -1).astype(np.uint64)
        key = np.zeros_like(letters)
        for size in range(1, min(letters.shape[1], self.longest) + 1):
            key = key[:, : letters.shape[1] - size + 1] * np.uint64(FACTOR) + letters[:, size - 1 :]
            yield self._numbers.find(key.ravel()).reshape(key.shape)


def _by_length(words: list[str]) -> Iterator[tuple[list[str], np.ndarray]]:
    """Marked words grouped by length, each with its position."""
    groups: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        groups.setdefault(len(word), []).append(i)
    for places in groups.values():
        yield [_START + words[i] for i in places], np.array(places)


@dataclass
class Model:
    """``probability[i, k]``: that of piece i in language k. Two rows follow the
    pieces: that of any other letter, and zero."""

    languages: list[str]
    pieces: Pieces
    probability: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, over all segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        for strings, places in _by_length(words):
            n = len(strings[0])
            # A stretch that is no piece has no probability, but a single letter always has some.
            found = [np.where(f < 0, self.pieces.count + (size > 0), f) for size, f in enumerate(self.pieces.within(strings))]
            forward = np.zeros((n + 1, len(strings), len(self.languages)))
            forward[0] = 1
            for start in range(n):
                if start % _RESCALED == _RESCALED - 1:
                    scores[places] += np.log(forward[start])
                    forward[start + 1 : start + len(found)] /= forward[start]
                    forward[start] = 1
                for size, piece in enumerate(found[: n - start], 1):
                    forward[start + size] += forward[start] * self.probability[piece[:, start]]
            scores[places] += np.log(forward[n])
        return scores


def _piece_counts(labelled: DataFrame, pieces: list[str]) -> DataFrame:
    """(lang, piece, n): occurrences of each piece in each language's texts."""
    shared = labelled.sparkSession.sparkContext.broadcast(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(shared.value)
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                words.setdefault(lang.as_py(), Counter()).update(words_of(text.as_py()))
            for lang, counted in words.items():
                counts = np.zeros(pieces.count + 1, np.int64)
                numbers = np.fromiter(counted.values(), np.int64, len(counted))
                for strings, places in _by_length(list(counted)):
                    for found in pieces.within(strings):
                        times = np.repeat(numbers[places], found.shape[1])
                        counts += np.bincount(found.ravel() + 1, times, pieces.count + 1).astype(np.int64)
                counts = counts[1:]
                some = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(counts[some])], names=["lang", "piece", "n"])

    return labelled.select("text", "lang").mapInArrow(run, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, pieces: list[str], smoothing: float = 0.5) -> Model:
    """Learn from all rows of ``labelled`` (text, lang) that have both.

    What reaches the driver is one count per language and piece.
    """
    counts = _piece_counts(labelled.where("text is not null and lang is not null"), pieces).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(pieces) + 1, len(languages)), smoothing)
    np.add.at(table, (counts["piece"].to_numpy(int), np.searchsorted(languages, counts["lang"]) if len(counts) else []), counts["n"])
    table = np.vstack([table / table.sum(axis=0), np.zeros(len(languages))])
    return Model(languages, Pieces(pieces), table)


def identify(docs: DataFrame, model: Model, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``lang_pred`` and ``score`` for every row of ``docs``, after its columns ``carry``.

    ``score`` is the language's share of the probability, all languages being
    as likely at first. A text without a letter, or null, is ``und`` with score
    0. If the model knows no language, other texts have a null language and score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        number: dict[str, int] = {}
        scores = np.zeros((0, len(model.languages)))
        for batch in batches:
            for first in range(0, len(batch), _BATCH):
                part = batch.slice(first, _BATCH)
                texts = [words_of(t) for t in part.column("_text").to_pylist()]
                if len(number) > _CACHED:
                    number, scores = {}, scores[:0]
                new = list(set().union(*texts).difference(number))
                number.update(zip(new, range(len(number), len(number) + len(new))))
                scores = np.vstack([scores, model.word_scores(new)])
                langs, shares = [], []
                for words in texts:
                    if not words or not model.languages:
                        langs.append(None if words else UNDETERMINED)
                        shares.append(0.0)
                        continue
                    total = scores[[number[w] for w in words]].sum(axis=0)
                    best = int(total.argmax())
                    langs.append(model.languages[best])
                    shares.append(float(1 / np.exp(total - total[best]).sum()))
                columns = [*part.columns[:-1], pa.array(langs, pa.string()), pa.array(shares, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    columns = docs.select(*carry, F.col("text").alias("_text"))
    schema = T.StructType(columns.schema.fields[:-1]).add("lang_pred", "string").add("score", "double")
    names = schema.names
    return columns.mapInArrow(run, schema)


def held_out(modulus: int, remainder: int):
    """Whether the checksum of a document's id has this remainder: rows that nothing is learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder
