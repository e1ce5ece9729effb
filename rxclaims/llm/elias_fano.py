"""Elias-Fano coding of non-decreasing whole numbers, with select.

Each number is cut into low bits, stored as they are, and a high part, stored
in unary in one bit vector: number i sets bit (high part + i). That takes
about 2 + log2(range / count) bits a number. The position of every SAMPLE-th
set bit is kept, so that one number is found by scanning a short run of bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE = 256
ONES = np.array([bin(b).count("1") for b in range(256)], np.uint8)


@dataclass
class Monotone:
    """A coded non-decreasing sequence of count numbers from 0 on."""

    count: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Monotone:
        values = np.asarray(values).astype(np.uint64)
        n = len(values)
        if n == 0:
            return cls(0, 0, np.zeros(0, np.uint8), np.zeros(0, np.uint8), np.zeros(0, np.uint32))
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1)
        low = np.zeros((n, low_bits), bool)
        for bit in range(low_bits):
            low[:, bit] = values >> np.uint64(bit) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        bits = np.zeros(int(ones[-1]) + 1, bool)
        bits[ones] = True
        return cls(n, low_bits, np.packbits(low, bitorder="little"), np.packbits(bits, bitorder="little"), ones[::SAMPLE].astype(np.uint32))

    def run(self, start: int, stop: int) -> np.ndarray:
        """Numbers start to stop, from the samples around them; no other number is decoded."""
        if stop <= start:
            return np.zeros(0, np.uint64)
        sample, after = start // SAMPLE, (stop - 1) // SAMPLE + 1
        first = int(self.samples[sample])
        last = int(self.samples[after]) if after < len(self.samples) else 8 * len(self.high)
        bits = np.unpackbits(self.high[first // 8 : (last + 7) // 8], bitorder="little")
        bits[: first % 8] = 0
        ones = np.flatnonzero(bits)[start - sample * SAMPLE :][: stop - start] + first // 8 * 8
        found = (ones - np.arange(start, stop)).astype(np.uint64) << np.uint64(self.low_bits)
        at = start * self.low_bits
        low = np.unpackbits(self.low[at // 8 : (stop * self.low_bits + 7) // 8], bitorder="little")[at % 8 :]
        low = low[: (stop - start) * self.low_bits].reshape(stop - start, self.low_bits)
        for bit in range(self.low_bits):
            found |= low[:, bit].astype(np.uint64) << np.uint64(bit)
        return found

    def select(self, i: int) -> int:
        """Number i, from its low bits and the place of the i-th set bit."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        start, rest = int(self.samples[i // SAMPLE]), i % SAMPLE
        byte = start // 8
        rest += int(ONES[self.high[byte] & (1 << start % 8) - 1])
        while rest >= (here := int(ONES[self.high[byte]])):
            rest -= here
            byte += 1
        one = byte * 8 + int(np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[rest])
        first = i * self.low_bits
        part = self.low[first // 8 : (first + self.low_bits + 7) // 8]
        low = int.from_bytes(part.tobytes(), "little") >> first % 8 & (1 << self.low_bits) - 1
        return (one - i << self.low_bits) + low

    def parts(self) -> list[bytes]:
        return [self.low.tobytes(), self.high.tobytes(), self.samples.tobytes()]

    @classmethod
    def read(cls, count: int, low_bits: int, parts: list[bytes]) -> Monotone:
        low, high, samples = parts
        return cls(count, low_bits, np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8), np.frombuffer(samples, np.uint32))
