"""Hashes of all stretches of a sequence, from prefix sums modulo 2^64."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(97).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


@lru_cache(maxsize=6)
def _powers(base: int, exponent_bits: int) -> np.ndarray:
    powers = np.full(1 << exponent_bits, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of the values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Stretches:
    """Constant-time hashes of ``values[start:end]``; equal stretches have equal hashes wherever they lie."""

    def __init__(self, values: np.ndarray):
        bits = max(20, len(values).bit_length())
        self.prefix = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(BASE, bits)[:len(values)], out=self.prefix[1:])
        self.back = _powers(INVERSE, bits)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.prefix[end] - self.prefix[start]) * self.back[start] + (end - start).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """Hashes of all stretches of ``size`` values, by start."""
        count = max(0, len(self.prefix) - size)
        return mixed((self.prefix[size:] - self.prefix[:count]) * self.back[:count])
