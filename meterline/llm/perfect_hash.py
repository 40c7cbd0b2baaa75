"""Minimal perfect hashing of 128-bit keys: each of n known keys gets its own place below n.

Keys are hashed into a bit array about twice their number. A key alone at its bit is
settled there; the others move on to another array, until none is left. The place of a
key is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

WORD = 64
SPARE = 2
MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
STEP = 0x9E3779B97F4A7C15


def _bits(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bit of each key in the array of a level."""
    mixed = high ^ (low + np.uint64((level + 1) * STEP % 2**64))
    for shift, multiplier in zip((30, 27), MULTIPLIERS):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * multiplier
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Bit arrays of all levels, one after the other, as 64-bit words."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray):
        self.words = words
        self.sizes = sizes
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """high and low are the halves of distinct keys, as uint64."""
        levels, sizes = [], []
        while len(high):
            size = -(-len(high) * SPARE // WORD) * WORD
            bits = _bits(high, low, len(levels), size)
            alone = np.bincount(bits, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            moving = ~alone[bits]
            high, low = high[moving], low[moving]
        words = np.concatenate(levels) if levels else np.empty(0, "<u8")
        return cls(words, np.array(sizes, dtype=np.int64))

    def places(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The place of each key; any place, or -1, for keys it was not built on."""
        places = np.full(len(high), -1, dtype=np.int64)
        open_keys = np.arange(len(high))
        start = 0
        for level, size in enumerate(self.sizes.tolist()):
            bits = start + _bits(high[open_keys], low[open_keys], level, size)
            words, shifts = self.words[bits // WORD], (bits % WORD).astype(np.uint64)
            found = (words >> shifts) & np.uint64(1) == 1
            below = words & ((np.uint64(1) << shifts) - np.uint64(1))
            ranks = self.before[bits // WORD] + np.bitwise_count(below)
            places[open_keys[found]] = ranks[found]
            open_keys = open_keys[~found]
            start += size
        return places
