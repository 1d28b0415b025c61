"""Hashes of words and of runs of words, computed for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from quotaflow.llm.encoding import text_buffers

#: Bytes hashed at once, unless one word is longer.
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: A fixed random number for each byte.
_BYTES = np.random.default_rng(20240229).integers(0, 1 << 63, 256, np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BREAK = np.zeros(256, bool)
_BREAK[[32, *range(9, 14)]] = True
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2 to the 64th."""
    global _powers
    if len(_powers[0]) < n:
        factors = np.ones((2, 1 << (n - 1).bit_length()), np.uint64)
        factors[:, 1:] = np.array([[_BASE], [_INVERSE]], np.uint64)
        _powers = tuple(np.cumprod(factors, 1))
    return _powers


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span of ``values``, wherever it stands."""
    up, down = _grown(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def word_places(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``: runs without space, tab or
    line break that lie within one text."""
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~_BREAK[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    filled = np.diff(offsets) > 0
    begins = offsets[:-1][filled]
    first[begins] = inside[begins]
    last = inside[:-1] & ~inside[1:]
    last[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of all texts in a row, and the offsets of
    each text's words. ``lower`` treats A to Z as a to z; null has no words."""
    data, offsets = text_buffers(texts)
    starts, ends = word_places(data, offsets)
    table, hashes, i = _BYTES[_LOWER] if lower else _BYTES, [np.zeros(0, np.uint64)], 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + CHUNK)))
        hashes.append(span_hashes(table[data[starts[i] : ends[j - 1]]], starts[i:j] - starts[i], ends[i:j] - starts[i]))
        i = j
    return np.concatenate(hashes), np.searchsorted(starts, offsets)


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` consecutive words."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(words) - length + 1)
    return span_hashes(words, starts, starts + length)
