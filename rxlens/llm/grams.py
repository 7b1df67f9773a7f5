"""Hashes of words and of byte runs, computed for a whole text at once.

The hashes depend on the bytes alone, so every task and every run gets the
same ones (Python's own ``hash`` differs between processes).
"""

from __future__ import annotations

import numpy as np

#: White space that separates words: U+0020 and U+0009 to U+000D.
SPACES = b" \t\n\x0b\x0c\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64; the table grows with the longest text."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, 1 << 16), base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that the high ones can index a table."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash for each word of ``data``, in order."""
    a = np.frombuffer(data, np.uint8)
    if not len(a):
        return np.empty(0, np.uint64)
    inside = np.zeros(len(a) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[a]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(a) + 1, np.uint64)
    np.cumsum((a.astype(np.uint64) + np.uint64(1)) * _power(_BASE, len(a)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(a))[starts])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive items of ``hashes``."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    size = len(hashes) - n + 1
    h = hashes[:size].copy()
    for i in range(1, n):
        h = h * np.uint64(_BASE) + hashes[i:i + size]
    return mix(h)


def rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash of every ``n`` consecutive items; the time does not
    depend on ``n``."""
    if len(hashes) < n:
        return np.empty(0, np.uint64)
    size = len(hashes) - n + 1
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _power(_BASE, len(hashes)), out=sums[1:])
    return mix((sums[n:] - sums[:size]) * _power(_BASE_INVERSE, size))


def byte_grams(data: bytes, n: int) -> np.ndarray:
    """Hash of every ``n`` (at most 8) consecutive bytes of ``data``."""
    a = np.frombuffer(data, np.uint8)
    if len(a) < n:
        return np.empty(0, np.uint64)
    size = len(a) - n + 1
    h = a[:size].astype(np.uint64)
    for i in range(1, n):
        h = (h << np.uint64(8)) | a[i:i + size]
    return (h + np.uint64(n)) * np.uint64(_BASE)


def slot_counts(hashes: np.ndarray, bits: int) -> np.ndarray:
    """How many hashes fall in each of 2^bits slots, by their high bits."""
    return np.bincount((hashes >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
