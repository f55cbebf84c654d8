"""Elias-Fano coding of non-decreasing integers with constant-time selection.

n values up to u take about 2 + log2(u / n) bits each. The low bits of each value are stored as
they are; the high bits are counted in unary in a bit vector, where value i sits at the position of
its i-th one. A small directory of the ones before each 64-byte block leads to that position.
"""

from __future__ import annotations

import numpy as np

BLOCK = 64


class EliasFano:
    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self._high = np.frombuffer(high, np.uint8)
        ones = np.bitwise_count(self._high).astype(np.int64)
        starts = np.arange(0, len(ones), BLOCK)
        sums = np.add.reduceat(ones, starts) if len(ones) else np.zeros(0, np.int64)
        self._before = np.concatenate([[0], np.cumsum(sums)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        if not n:
            return cls(0, 0, b"", b"")
        low_bits = max(0, int(values[-1] // n).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        high = np.zeros(int(values[-1] >> low_bits) + n, np.uint8)
        high[(values >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8), bitorder="little").tobytes(),
                   np.packbits(high, bitorder="little").tobytes())

    def select(self, i: int) -> int:
        """The value at index ``i``, from one block of the high bits."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        block = int(np.searchsorted(self._before, i, side="right")) - 1
        bits = np.unpackbits(self._high[block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        at = block * BLOCK * 8 + int(np.flatnonzero(bits)[i - self._before[block]])
        first, low = i * self.low_bits, 0
        if self.low_bits:
            part = int.from_bytes(self.low[first // 8:(first + self.low_bits + 7) // 8], "little")
            low = (part >> (first % 8)) & ((1 << self.low_bits) - 1)
        return ((at - i) << self.low_bits) | low

    def values(self) -> np.ndarray:
        """All values in order."""
        ones = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[:self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little",
                             count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        low = bits.astype(np.int64) @ (1 << np.arange(self.low_bits, dtype=np.int64))
        return ((ones - np.arange(self.n)) << self.low_bits) | low
