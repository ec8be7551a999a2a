"""Words of whole Arrow string columns as NumPy arrays of 64-bit fingerprints.

A word is a maximal run of bytes outside a separator set; the default set is
the ASCII white space (space and bytes 9 to 13), which leaves words unchanged
otherwise. Fingerprints come from running polynomial sums modulo two primes, so
every word and every run of consecutive words costs a few array operations,
however long the text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

SPACES = bytes([32, *range(9, 14)])
CHUNK_BYTES = 1 << 18

PRIMES = 4294967291, 4294967279
_BYTE_BASE, _WORD_BASE = (2654435769, 3339675911), (2246822519, 3266489917)
_powers: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, prime: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n-1 of a base and of its inverse, modulo a prime."""
    have = _powers.get((base, prime))
    if have is None or len(have[0]) < n:
        size, both = max(1 << n.bit_length(), CHUNK_BYTES), []
        for b in (base, pow(base, -1, prime)):
            powers = np.ones(1, np.uint64)
            while len(powers) < size:
                more = powers[: size - len(powers)] * np.uint64(pow(b, len(powers), prime)) % np.uint64(prime)
                powers = np.concatenate([powers, more])
            both.append(powers)
        have = (both[0], both[1])
        if size <= 1 << 22:
            _powers[base, prime] = have
    return have


def _run_sums(values: np.ndarray, bases: tuple[int, int], first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Position-free polynomial sums of values[first:last] for many runs, one
    modulo each prime."""
    found, of_bytes = [], bases is _BYTE_BASE
    for base, prime in zip(bases, map(np.uint64, PRIMES)):
        up, down = _powers_of(base, int(prime), len(values) + 1)
        # Sums of up to 2**23 terms of byte values stay below 2**64 as they are.
        terms = (values if of_bytes else values % prime) * up[: len(values)]
        if not of_bytes or len(values) >= 1 << 23:
            terms %= prime
        total = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms, out=total[1:])
        found.append((total[last] - total[first]) % prime * down[first] % prime)
    return found[0] << np.uint64(32) | found[1]


@dataclass
class Words:
    """The words of some consecutive texts.

    ``bounds[d]:bounds[d + 1]`` are the words of text ``d`` and
    ``texts[d]:texts[d + 1]`` its bytes in ``data``; ``rows`` is the slice of the
    column the texts came from; ``values`` is what each byte counts as.
    """

    rows: slice
    data: np.ndarray
    texts: np.ndarray
    first: np.ndarray
    last: np.ndarray
    bounds: np.ndarray
    values: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """The fingerprint of every word."""
        return mix(_run_sums(self.values[self.data], _BYTE_BASE, self.first, self.last))

    def spans(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Fingerprints of any stretches of the bytes."""
        values = self.data.astype(np.uint64) + np.uint64(1)
        return mix(_run_sums(values, _BYTE_BASE, first, last) + (last - first).astype(np.uint64))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``length`` words, by first word, and
        which of them stay inside one text."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        start = np.arange(n)
        sums = mix(_run_sums(self.hashes, _WORD_BASE, start, start + length) + np.uint64(length))
        inside = start + length <= np.repeat(self.bounds[1:], np.diff(self.bounds))[:n]
        return sums, inside


def chunks(column: pa.Array | pa.ChunkedArray, separators: bytes = SPACES, fold: bool = False,
           size: int = CHUNK_BYTES) -> Iterator[Words]:
    """Cut a string column into groups of whole texts of about ``size`` bytes
    and find their words. ``fold`` treats A-Z as a-z. Null texts have no words."""
    table = np.arange(1, 257, dtype=np.uint64)
    if fold:
        table[65:91] = table[97:123]
    is_word = np.ones(256, bool)
    is_word[list(separators)] = False
    done = 0
    for part in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        part = part.cast(pa.large_string()).fill_null("")
        if not len(part):
            continue
        _, offsets, data = part.buffers()
        at = np.frombuffer(offsets, np.int64)[part.offset: part.offset + len(part) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = max(row + 1, int(np.searchsorted(at, at[row] + size, "right")) - 1)
            yield _words_of(raw[at[row]: at[end]], at[row: end + 1] - at[row], is_word, table,
                            slice(done + row, done + end))
            row = end
        done += len(part)


def _words_of(data: np.ndarray, texts: np.ndarray, is_word: np.ndarray, table: np.ndarray, rows: slice) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = texts[(texts > 0) & (texts < len(data))]
    starts[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(rows, data, texts, first, last, np.searchsorted(first, texts), table)
