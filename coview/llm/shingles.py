"""Word-shingle sets of texts as arrays of 64-bit hashes, and their MinHash values.

Words are maximal runs of characters other than space and ``\\t\\n\\v\\f\\r``, with
A-Z lower-cased. A text's set holds its distinct runs of :data:`WIDTH` words; a
text with fewer words has its whole word sequence as its only shingle, and a
text without words has the empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5

_FACTORS = np.cumprod(np.full(WIDTH + 1, 0x9E3779B97F4A7C15, dtype=np.uint64))


def _mix(values: np.ndarray) -> np.ndarray:
    """A bijective scramble, so that sums of word hashes spread over all 64 bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles; null counts as empty."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(WIDTH, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, dtype=np.uint64)
    for offset in range(width):
        total += hashes[offset : offset + count] * _FACTORS[offset]
    return np.unique(_mix(total))


def fingerprint(shingles: np.ndarray) -> bytes:
    """128-bit hash of a whole shingle set: equal for texts with equal sets."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


class MinHasher:
    """``count`` MinHash values per set, by multiply-add hashing of the shingle hashes."""

    def __init__(self, count: int, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(0, 1 << 31, count, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = rng.integers(0, 1 << 32, count, dtype=np.uint32)

    def __call__(self, sets: list[np.ndarray]) -> np.ndarray:
        """Array of shape ``(len(sets), count)``; every set must have a member."""
        starts = np.cumsum([0, *map(len, sets[:-1])])
        joined = np.concatenate(sets)
        values = (joined >> np.uint64(32)).astype(np.uint32) ^ joined.astype(np.uint32)
        out = np.empty((len(sets), len(self.factors)), dtype=np.uint32)
        hashed = np.empty_like(values)
        for k, (factor, offset) in enumerate(zip(self.factors, self.offsets)):
            np.multiply(values, factor, out=hashed)
            hashed += offset
            hashed ^= hashed >> np.uint32(15)
            out[:, k] = np.minimum.reduceat(hashed, starts)
        return out


def overlap_percent_reached(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether ``100 * |a & b| >= percent * |a | b|`` for two non-empty sets."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)
