"""Binary trees held in flat arrays, walked for many rows at once.

A tree of depth ``d`` has ``2**d - 1`` inner nodes in heap order: the children of node
``i`` are ``2 * i + 1`` and ``2 * i + 2``. Rows with ``x[feature] <= threshold`` go left.
A node that needs no split has an infinite threshold.
"""

from __future__ import annotations

import numpy as np


def leaf_of(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """The leaf (0 to ``2**depth - 1``) that each row of ``x`` reaches in one tree."""
    at, rows = np.zeros(len(x), np.int64), np.arange(len(x))
    for _ in range(depth):
        at = 2 * at + 1 + (x[rows, feature[at]] > threshold[at])
    return at - (2**depth - 1)
