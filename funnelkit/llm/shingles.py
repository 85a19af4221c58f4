"""Hashed word shingles of texts, computed with array operations over the text's bytes."""

from __future__ import annotations

import numpy as np

#: A fixed pseudo-random number for each byte, and the base of the rolling hash (any odd number).
_BYTES = np.random.default_rng(20260302).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept for the longest text so far."""
    global _powers
    if len(_powers[0]) < size:
        size = max(size, 1 << 16)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        _powers = tuple(tables)
    return _powers


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; of the whole text if it has fewer; none without words.

    Words are separated by ASCII white space; A-Z are lower-cased.
    """
    parts = (text or "").encode().lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    take = min(words, len(parts))
    first, last = starts[: len(parts) - take + 1], ends[take - 1 :]
    return np.unique(_mix((sums[last] - sums[first]) * down[first]))
