"""Words of a batch of texts as byte ranges and 64-bit hashes, with numpy over the Arrow buffers.

Word classes that only name ASCII characters can be read byte by byte, because every byte of a longer UTF-8
character is 0x80 or more.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
_RNG = np.random.default_rng(20240517)
_BYTE_CODES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_WORD_FACTORS = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def byte_class(pattern: bytes) -> np.ndarray:
    """Flags of the 256 byte values that a one-byte regular expression matches."""
    return np.array([re.fullmatch(pattern, bytes([b]), re.DOTALL) is not None for b in range(256)])


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def word_ranges(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word (one more entry than texts)."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_CACHE = {}


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word that ignores the case of A-Z: differences of prefix sums of a polynomial in the bytes."""
    out = np.empty(len(starts), np.uint64)
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + SLICE_BYTES, "right")))
        first, size = starts[a], int(ends[b - 1] - starts[a])
        if len(_CACHE.get("up", ())) < size or len(_CACHE["up"]) > 4 * max(size, SLICE_BYTES):
            n = max(size, SLICE_BYTES)
            _CACHE["up"], _CACHE["down"] = _powers(_BASE, n), _powers(_BASE_INVERSE, n)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[first : first + size]] * _CACHE["up"][:size], out=sums[1:])
        s, e = starts[a:b] - first, ends[a:b] - first
        out[a:b] = (sums[e] - sums[s]) * _CACHE["down"][s]
        a = b
    return mix(out)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; fewer words make one run, no words none."""
    if len(words) == 0:
        return words
    n = min(size, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i : i + len(total)] * _WORD_FACTORS[i]
    return np.unique(mix(total + np.uint64(n)))
