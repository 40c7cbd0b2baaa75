"""Hashes of any substrings of a byte string from one pass over it.

A substring's hash is a polynomial in an odd base, modulo 2**64, over random values
of its bytes. It depends on the substring alone, not on where it lies.
"""

from __future__ import annotations

import functools

import numpy as np

BASE = 0x9E3779B97F4A7C15


@functools.cache
def byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@functools.cache
def powers(size: int, inverse: bool) -> np.ndarray:
    """The first size powers of the base or of its inverse."""
    base = pow(BASE, -1, 2**64) if inverse else BASE
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out)


class SubstringHashes:
    """Hashes of substrings of codes (bytes), for texts of up to a few million bytes."""

    def __init__(self, codes: np.ndarray, seed: int = 1):
        # Table sizes are powers of two, so that few are ever made.
        self.size = 1 << max(16, int(len(codes)).bit_length())
        self.sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(byte_values(seed)[codes] * powers(self.size, False)[: len(codes)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each substring from starts up to (without) ends."""
        found = (self.sums[ends] - self.sums[starts]) * powers(self.size, True)[starts]
        found ^= found >> np.uint64(32)
        return found * np.uint64(BASE)
