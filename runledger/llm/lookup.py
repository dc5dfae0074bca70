"""Looking many keys up at once."""

from __future__ import annotations

import numpy as np

#: Multiplier of rolling hashes over characters, and of the table's own.
FACTOR = 0x9E3779B97F4A7C15


def text_hash(codes: list[int]) -> int:
    """The rolling hash that ``key * FACTOR + code`` gives in 64 bits."""
    value = 0
    for c in codes:
        value = (value * FACTOR + c) % (1 << 64)
    return value


class Lookup:
    """A fixed table from 64-bit keys to numbers, for many keys at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        bits = int(8 * len(keys)).bit_length()
        self._shift, self._last = np.uint64(64 - bits), (1 << bits) - 1
        self._keys, self._values = np.zeros(1 << bits, np.uint64), np.full(1 << bits, -1)
        left, slot = np.arange(len(keys)), self._slot(keys)
        while len(left):
            free = self._values[slot] < 0
            self._keys[slot[free]], self._values[slot[free]] = keys[left[free]], values[left[free]]
            again = self._keys[slot] != keys[left]
            left, slot = left[again], slot[again] + 1 & self._last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(FACTOR) >> self._shift).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, or -1."""
        slot = self._slot(keys)
        out = self._values[slot]
        left = np.flatnonzero((self._keys[slot] != keys) & (out >= 0))
        out[left] = -1
        slot = slot[left]
        while len(left):
            slot = slot + 1 & self._last
            values, same = self._values[slot], self._keys[slot] == keys[left]
            out[left[same]] = values[same]
            more = ~same & (values >= 0)
            left, slot = left[more], slot[more]
        return out
