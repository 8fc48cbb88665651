"""Hashes of word and line sequences, for many texts at once."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread every bit of the 64-bit ``keys`` over all bits."""
    keys = (keys ^ (keys >> np.uint64(32))) * _ODD
    return keys ^ (keys >> np.uint64(29))


def run_hashes(keys: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` neighbouring keys; shorter input gives none.

    Runs are put together from halves, so the cost grows with the logarithm of ``length``.
    """
    if len(keys) < length:
        return keys[:0]
    if length == 1:
        return keys
    half = 1 << ((length - 1).bit_length() - 1)
    left, right = run_hashes(keys, half), run_hashes(keys, length - half)
    total = len(keys) - length + 1
    return mixed(left[:total] * np.uint64(3) + right[half : half + total])


def window_minima(keys: np.ndarray, window: int) -> np.ndarray:
    """For each window of neighbouring keys the place of its smallest, the leftmost if tied.

    Only the upper bits count: the lower ones hold the place.
    """
    if len(keys) < window:
        return np.zeros(0, np.int64)
    bits = np.uint64(int(len(keys)).bit_length())
    packed = ((keys >> bits) << bits) | np.arange(len(keys), dtype=np.uint64)
    width = 1
    while width < window:
        step = min(width, window - width)
        packed = np.minimum(packed[:-step], packed[step:])
        width += step
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
