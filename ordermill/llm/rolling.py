"""Hashes of many overlapping stretches of a text at once, and minima over sliding windows.

Equal stretches always get equal hashes; unequal ones may collide, so whoever needs certainty
compares the bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
KEPT = 2**18
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    low = _tables.get(base)
    if low is None:
        low = np.full(KEPT, base, np.uint64)
        low[0] = 1
        low = _tables[base] = np.multiply.accumulate(low)
    if n <= KEPT:
        return low[:n]
    steps = np.full(-(-n // KEPT), pow(base, KEPT, 2**64), np.uint64)
    steps[0] = 1
    return (np.multiply.accumulate(steps)[:, None] * low).ravel()[:n]


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def _sums(data: bytes) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((np.frombuffer(data, np.uint8) + np.uint64(1)) * _powers(BASE, len(data)), out=sums[1:])
    return sums


def stretch_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The hash of data[start:end] for each pair of start and end."""
    sums = _sums(data)
    return _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data) + 1)[starts])


def gram_hashes(data: bytes, size: int) -> np.ndarray:
    """The hash of data[i:i+size] for every i."""
    n = len(data) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = _sums(data)
    return _mixed((sums[size:] - sums[:n]) * _powers(INVERSE, n))


def sliding_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The least of values[i:i+window] for every i."""
    if len(values) < window:
        return values[:0]
    span = 1
    while span * 2 <= window:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (window - span)], values[window - span :])
