"""A k-d tree over vectors of small whole numbers, searched by many vectors at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits space into numbered boxes that each hold about ``box_size`` of the given vectors.

    Every vector, given or not, lies in exactly one box. Equal vectors can't be parted, so a
    box may hold more than ``box_size`` of them.
    """

    def __init__(self, vectors: np.ndarray, box_size: float):
        self.splits: list[tuple[int, int, int, int] | int] = []
        self.boxes = 0
        self._split(vectors, box_size)

    def _split(self, vectors: np.ndarray, box_size: float) -> int:
        """Add the tree of ``vectors``: a box's number, or (axis, last value below, both children)."""
        at = len(self.splits)
        self.splits.append(self.boxes)
        if len(vectors) > box_size:
            # The split that comes closest to halves, among the first few values of every axis.
            below = np.stack([(vectors <= value).sum(0) for value in range(4)])
            uneven = np.abs(2 * below - len(vectors))
            value, axis = np.unravel_index(uneven.argmin(), uneven.shape)
            if 0 < below[value, axis] < len(vectors):
                left = vectors[:, axis] <= value
                children = self._split(vectors[left], box_size), self._split(vectors[~left], box_size)
                self.splits[at] = int(axis), int(value), *children
                return at
        self.boxes += 1
        return at

    def within(self, vectors: np.ndarray, more: int = 0, less: int = 0) -> Iterator[tuple[int, np.ndarray]]:
        """``(box, places)``: the ``vectors`` that may be near one in the box.

        Near vectors exceed each other by at most ``more`` over all axes together, and fall
        short by at most ``less``: their L1 distance is the sum of both at most. With neither these
        are the vectors in the box.
        """
        lowest, highest = np.iinfo(np.int32).min, np.iinfo(np.int32).max
        low, high = (np.full(vectors.shape[1], edge, np.int64) for edge in (lowest, highest))

        def visit(node: int, places: np.ndarray, over: np.ndarray, under: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
            """``over`` and ``under``: how far the vectors at ``places`` exceed or fall short of the node's box."""
            split = self.splits[node]
            if isinstance(split, int):
                yield split, places
                return
            axis, value, below, above = split
            at = vectors[places, axis].astype(np.int64)
            now = over + np.maximum(at - value, 0) - np.maximum(at - high[axis], 0)
            near = np.flatnonzero(now <= more)
            if len(near):
                edge, high[axis] = high[axis], value
                yield from visit(below, places[near], now[near], under[near])
                high[axis] = edge
            now = under + np.maximum(value + 1 - at, 0) - np.maximum(low[axis] - at, 0)
            near = np.flatnonzero(now <= less)
            if len(near):
                edge, low[axis] = low[axis], value + 1
                yield from visit(above, places[near], over[near], now[near])
                low[axis] = edge

        if len(vectors):
            none = np.zeros(len(vectors), np.int64)
            yield from visit(0, np.arange(len(vectors)), none, none)
