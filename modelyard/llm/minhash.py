"""Shingle sets of whole texts and their circulant MinHash signatures."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from modelyard.llm.words import Words, chunks, mix

ROWS_PER_BAND = 5
MISS_CHANCE = 1e-6


def bands_for(similarity: float) -> int:
    """Bands needed so that two sets exactly at the threshold fail to meet in
    any band with a chance of at most MISS_CHANCE."""
    return math.ceil(math.log(MISS_CHANCE) / math.log1p(-(similarity ** ROWS_PER_BAND)))


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.flatnonzero(np.diff(values, prepend=~values[:1]))]


def shingle_sets(words: Words, length: int) -> list[np.ndarray]:
    """The sorted distinct runs of ``length`` words of every text; a text with
    fewer words gives its whole word sequence as one run, one without words an
    empty set."""
    sums, _ = words.runs(length)
    short = {n: words.runs(n)[0] for n in range(1, length)}
    sets = []
    for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        n = stop - start
        if n >= length:
            sets.append(_distinct(sums[start: stop - length + 1]))
        else:
            sets.append(short[n][start: start + 1] if n else np.zeros(0, np.uint64))
    return sets


def signatures(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One signature of ``size`` coordinates per non-empty set.

    A first permutation scatters the shingles over the circle of 32-bit
    integers. A second one, shifted round the circle by one place per
    coordinate, gives every coordinate as the smallest image of the set.
    """
    starts = np.cumsum([0, *map(len, sets[:-1])])
    scattered = mix(np.concatenate(sets)).astype(np.uint32)
    out = np.empty((size, len(sets)), np.uint32)
    image, part = np.empty_like(scattered), np.empty_like(scattered)
    for shift in range(size):
        np.add(scattered, np.uint32(shift), out=image)
        for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(image, np.uint32(bits), out=part)
            np.bitwise_xor(image, part, out=image)
            np.multiply(image, np.uint32(factor), out=image)
        np.right_shift(image, np.uint32(16), out=part)
        np.bitwise_xor(image, part, out=image)
        np.minimum.reduceat(image, starts, out=out[shift])
    return out.T


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of ROWS_PER_BAND coordinates, per signature."""
    bands = signature.shape[1] // ROWS_PER_BAND
    parts = signature.astype(np.uint64).reshape(len(signature), bands, ROWS_PER_BAND)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for row in range(ROWS_PER_BAND):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, row])
    return keys


def sketch(texts: pa.ChunkedArray, length: int, bands: int) -> dict[str, pa.Array]:
    """Per text: the size of its shingle set, two fingerprints of the set and
    its band keys (none for an empty set)."""
    sizes, prints, others, keys = [], [], [], []
    for words in chunks(texts, fold=True):
        sets = shingle_sets(words, length)
        full = [s for s in sets if len(s)]
        sizes += map(len, sets)
        prints += [int(s.sum(dtype=np.uint64)) for s in sets]
        others += [int(mix(s ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum(dtype=np.uint64)) for s in sets]
        found = iter(band_keys(signatures(full, bands * ROWS_PER_BAND)).view(np.int64)) if full else iter(())
        keys += [next(found) if len(s) else np.zeros(0, np.int64) for s in sets]
    ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
    flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    return {"n_shingles": pa.array(sizes, pa.int64()),
            "print_a": pa.array(np.array(prints, np.uint64).view(np.int64)),
            "print_b": pa.array(np.array(others, np.uint64).view(np.int64)),
            "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))}
