"""Elias-Fano coding of rising integers: about two bits plus the logarithm of the mean gap for each."""

from __future__ import annotations

import struct

import numpy as np

# One sample of the position of every so many values' marks; looking up a value reads no further than that.
SAMPLE = 64
_HEAD = struct.Struct("<qqqqq")


class EliasFano:
    """A sequence of values that never fall. The lowest bits of each are packed; the rest is a row of marks.

    ``select(i)`` returns one value without decoding the others; ``values()`` returns all.
    """

    def __init__(self, n: int, base: int, low_bits: int, low: np.ndarray, high: np.ndarray, samples: np.ndarray):
        self.n, self.base, self.low_bits, self.low, self.high, self.samples = n, base, low_bits, low, high, samples

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        base = int(values[0]) if n else 0
        gaps = (values - base).astype(np.uint64)
        low_bits = max(0, (int(gaps[-1]) // n).bit_length() - 1) if n else 0
        weights = np.arange(low_bits, dtype=np.uint64)
        low = np.packbits(((gaps[:, None] >> weights) & np.uint64(1)).astype(np.uint8), bitorder="little")
        marks = (gaps >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(marks[-1]) + 1 if n else 0, dtype=np.uint8)
        high[marks] = 1
        return cls(n, base, low_bits, low, np.packbits(high, bitorder="little"), marks[::SAMPLE].astype(np.uint32))

    def to_bytes(self) -> bytes:
        head = _HEAD.pack(self.n, self.base, self.low_bits, len(self.low), len(self.high))
        return head + self.samples.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes | memoryview, at: int = 0) -> tuple[EliasFano, int]:
        """Reads a sequence at byte ``at``; also returns where it ends."""
        n, base, low_bits, low, high = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        n_samples = -(-n // SAMPLE)
        samples = np.frombuffer(data, "<u4", n_samples, at)
        at += 4 * n_samples
        made = cls(n, base, low_bits, np.frombuffer(data, np.uint8, low, at), np.frombuffer(data, np.uint8, high, at + low), samples)
        return made, at + low + high

    def values(self) -> np.ndarray:
        marks = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.n)
        bits = np.unpackbits(self.low, count=self.n * self.low_bits, bitorder="little").reshape(self.n, self.low_bits)
        low = (bits.astype(np.int64) << np.arange(self.low_bits)).sum(axis=1, dtype=np.int64)
        return self.base + (marks << self.low_bits) + low

    def select(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        start, left, size = int(self.samples[i // SAMPLE]), i % SAMPLE, 32
        while True:
            first = start // 8
            found = np.flatnonzero(np.unpackbits(self.high[first : first + size], bitorder="little")[start - 8 * first :])
            if len(found) > left:
                break
            size *= 2
        first = i * self.low_bits
        bits = np.unpackbits(self.low[first // 8 : (first + self.low_bits) // 8 + 1], bitorder="little")
        low = sum(int(b) << k for k, b in enumerate(bits[first % 8 : first % 8 + self.low_bits]))
        return self.base + ((start + int(found[left]) - i) << self.low_bits) + low
