"""Document fingerprints: one-permutation MinHash of word shingles.

Every shingle is hashed once. The hash's top bits choose one of ``BINS`` bins,
and each bin keeps its smallest hash. A bin without a shingle borrows from a
filled one that a universal hash of (bin, attempt) names, attempt by attempt
(optimal densification), so every filled bin is as likely to be the donor. Each
bin's hash is mixed with its number, so bins with one donor stay independent,
and only its ``BITS`` low-order bits are kept, packed into longs. Two unrelated
bins agree with probability 2^-BITS, which ``similarity`` corrects.

Only SQL functions are used, and all work on a text stays within its row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS, BITS, SHINGLE = 256, 4, 5
_LOW = 56  # bits of a hash below its bin number
_PER_LONG = 64 // BITS
_ATTEMPTS = 8
_SPACE = " \t\n\x0b\f\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingle_hashes(text: Column) -> Column:
    """A hash for each run of ``SHINGLE`` words; a shorter text is one shingle."""
    words = F.transform(F.split(F.btrim(text, F.lit(_SPACE)), r"\s+"), lambda w: F.xxhash64(w))
    return _let(
        words,
        lambda w: F.when(
            F.size(w) > SHINGLE,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - SHINGLE), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)])
            ),
        ).otherwise(F.array(F.xxhash64(*[F.get(w, F.lit(k)) for k in range(SHINGLE)]))),
    )


def _bin_minima(hashes: Column) -> Column:
    """Each bin's smallest hash; null for an empty bin."""
    full = (1 << _LOW) - 1
    # One largest possible value per bin: sorted, each bin then starts with its minimum.
    last = F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.shiftleft(b.cast("long"), _LOW).bitwiseOR(F.lit(full)))
    bin_of = lambda h: F.shiftrightunsigned(h, _LOW)
    return _let(
        F.sort_array(F.concat(hashes, last)),
        lambda s: F.transform(
            F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))),
            lambda h: F.when(h.bitwiseAND(F.lit(full)) != full, h),
        ),
    )


def _densified(minima: Column) -> Column:
    """``minima`` with every empty bin filled from a randomly chosen filled one."""

    def donor(i: Column, attempt: int) -> Column:
        factor, shift = 0x9E3779B1 + 2 * 7919 * attempt, 0x7F4A7C15 * (attempt + 1) & 0xFFFFFFFF
        return F.shiftrightunsigned((i * F.lit(factor) + F.lit(shift)).bitwiseAND(F.lit(0xFFFFFFFF)), 24).cast("int")

    def rest(bins: Column, i: Column) -> Column:
        # Few bins are filled: instead of probing on, take the filled bin that a hash of the pair puts first.
        ranked = F.transform(
            bins, lambda v, j: F.when(v.isNotNull(), F.struct(F.xxhash64(i, j).alias("rank"), v.alias("value")))
        )
        return F.array_min(ranked)["value"]

    return _let(
        minima,
        lambda bins: F.transform(
            bins,
            lambda v, i: F.coalesce(v, *[F.get(bins, donor(i, k)) for k in range(_ATTEMPTS)], rest(bins, i)),
        ),
    )


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of longs.

    Words are separated by white space and compared as they are. A text of
    fewer than five words counts as one shingle; null and texts without a word
    have an empty array. Equal texts have equal fingerprints.
    """
    filled = _densified(_bin_minima(_shingle_hashes(text)))
    bits = F.transform(filled, lambda v, i: F.xxhash64(v, i).bitwiseAND(F.lit((1 << BITS) - 1)))
    packed = _let(
        bits,
        lambda b: F.transform(
            F.sequence(F.lit(0), F.lit(BINS // _PER_LONG - 1)),
            lambda w: F.aggregate(
                F.slice(b, w * _PER_LONG + 1, F.lit(_PER_LONG)),
                F.lit(0).cast("long"),
                lambda acc, v: F.shiftleft(acc, BITS).bitwiseOR(v),
            ),
        ),
    )
    no_word = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACE)) == ""
    return F.when(no_word, F.array().cast("array<bigint>")).otherwise(packed)


def similarity(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the shingles of two texts.

    Two texts without words are alike (1); one without words is unlike any
    text that has some (0).
    """

    def differing(x: Column) -> Column:
        any_bit = x
        for k in range(1, BITS):
            any_bit = any_bit.bitwiseOR(F.shiftrightunsigned(x, k))
        return F.bit_count(any_bit.bitwiseAND(F.lit(sum(1 << (BITS * i) for i in range(_PER_LONG)))))

    unequal = F.aggregate(F.zip_with(a, b, lambda x, y: differing(x.bitwiseXOR(y))), F.lit(0), lambda s, n: s + n)
    chance = 2.0**-BITS
    corrected = (1 - unequal / F.lit(float(BINS)) - chance) / (1 - chance)
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(
        F.greatest(F.lit(0.0), corrected)
    )


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal digits, one per bin (empty for a text without words)."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")
