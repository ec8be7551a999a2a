"""A wavelet matrix: one bit-plane per bit of the stored numbers, with rank and
select support, so that single numbers, counts and occurrences are read without
unpacking the sequence."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SAMPLE_WORDS = 8


@dataclass
class Plane:
    """Bits of one level: 64-bit words, ones before every SAMPLE_WORDS-th word,
    and the number of zero bits."""

    bits: np.ndarray
    ones: np.ndarray
    zeros: int

    @classmethod
    def of(cls, bits: np.ndarray) -> Plane:
        packed = np.packbits(bits, bitorder="little")
        words = np.zeros(-(-len(bits) // (64 * SAMPLE_WORDS)) * SAMPLE_WORDS, np.uint64)
        words.view(np.uint8)[: len(packed)] = packed
        each = np.bitwise_count(words).reshape(-1, SAMPLE_WORDS).sum(1, dtype=np.uint32)
        return cls(words, np.concatenate([[0], np.cumsum(each)]).astype(np.uint32), int(len(bits) - each.sum()))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.bits[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        block, inside = at // (64 * SAMPLE_WORDS), at % (64 * SAMPLE_WORDS)
        total = self.ones[block].astype(np.int64)
        for word in range(SAMPLE_WORDS):
            take = np.clip(inside - 64 * word, 0, 64)
            part = self.bits[np.minimum(block * SAMPLE_WORDS + word, len(self.bits) - 1)] if len(self.bits) else 0
            mask = np.where(take == 64, ~np.uint64(0), (np.uint64(1) << (take & 63).astype(np.uint64)) - np.uint64(1))
            total += np.bitwise_count(part & mask)
        return total


@dataclass
class WaveletMatrix:
    """``planes`` run from the highest bit to the lowest."""

    length: int
    planes: list[Plane]

    @classmethod
    def of(cls, numbers: np.ndarray, width: int) -> WaveletMatrix:
        """Store non-negative numbers below 2**width."""
        planes, rest = [], numbers
        for bit in reversed(range(width)):
            ones = (rest >> bit & 1).astype(bool)
            planes.append(Plane.of(ones))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(len(numbers), planes)

    def numbers(self) -> np.ndarray:
        """The whole sequence, rebuilt plane by plane from the lowest bit up."""
        below = np.zeros(self.length, np.uint32)
        for bit, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane.bits.view(np.uint8), count=self.length, bitorder="little").astype(bool)
            here = np.empty_like(below)
            here[~ones] = below[: plane.zeros]
            here[ones] = below[plane.zeros:] | np.uint32(1 << bit)
            below = here
        return below

    def at(self, positions: np.ndarray) -> np.ndarray:
        """The numbers at some positions."""
        place, out = np.asarray(positions, np.int64), np.zeros(len(positions), np.uint32)
        for plane in self.planes:
            bit, ones = plane.get(place), plane.rank(place)
            out = out << np.uint32(1) | bit.astype(np.uint32)
            place = np.where(bit == 1, plane.zeros + ones, place - ones)
        return out

    def _span(self, number: int, stop: int) -> tuple[int, int]:
        low, high = 0, stop
        for bit, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.rank(np.array([low, high]))
            low, high = (plane.zeros + ones if number >> bit & 1 else np.array([low, high]) - ones).tolist()
        return low, high

    def count(self, number: int, stop: int | None = None) -> int:
        """How often a number stands before position ``stop``."""
        low, high = self._span(number, self.length if stop is None else stop)
        return high - low

    def find(self, number: int, nth: int) -> int:
        """The position of the nth occurrence, counted from 0."""
        low, high = self._span(number, self.length)
        if not 0 <= nth < high - low:
            raise IndexError(f"{number} stands {high - low} times")
        place = low + nth
        for bit, plane in zip(range(len(self.planes)), reversed(self.planes)):
            wanted = place - plane.zeros if number >> bit & 1 else place
            left, right = 0, self.length
            while left < right:
                middle = (left + right) // 2
                ones = int(plane.rank(np.array([middle + 1]))[0])
                if (ones if number >> bit & 1 else middle + 1 - ones) <= wanted:
                    left = middle + 1
                else:
                    right = middle
            place = left
        return place
