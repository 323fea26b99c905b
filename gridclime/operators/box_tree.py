"""Task-local index for the nearest-neighbour join: a k-d tree built and searched one level at a time in NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BRANCHING_FACTOR = 4
_POINTS_PER_BATCH = 1_024

# Widen bounds slightly so that floating-point error does not prune a valid candidate.
_TOLERANCE_FACTOR = 1.0 + 1e-12


class BoxTree:
    """A balanced tree of minimum bounding boxes, given as `low` and `high` with one row per axis.

    Points are represented as zero-size boxes.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.size = low.shape[1]
        self._slots = _kd_order(low / 2 + high / 2)
        low, high = low[:, self._slots % self.size], high[:, self._slots % self.size]
        # Bounding boxes for each level, root first, indexed by (axis, child, parent).
        self._levels = []
        while low.shape[1] > 1:
            siblings = (
                bounds.reshape(len(bounds), -1, min(bounds.shape[1], _BRANCHING_FACTOR))
                for bounds in (low, high)
            )
            low, high = (
                np.ascontiguousarray(bounds.transpose(0, 2, 1)) for bounds in siblings
            )
            self._levels.insert(0, (low, high))
            low, high = low.min(axis=1), high.max(axis=1)

    @property
    def order(self) -> np.ndarray:
        """The box indices in an order that preserves spatial locality."""
        return self._slots[self._slots < self.size]

    def candidates(
        self, points: np.ndarray, slack: float, limit: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield point and box indices, sorted by point, for boxes that may contain each point's nearest neighbour.

        Candidates cover everything up to `slack` farther than the nearest neighbour, excluding boxes beyond `limit`.
        Every face of a minimum bounding box touches an object, so the farthest corner of a nearer face gives an
        upper bound on the distance (MINMAXDIST; Roussopoulos, Kelley and Vincent, SIGMOD 1995).
        """
        for start in range(0, points.shape[1], _POINTS_PER_BATCH):
            batch = points[:, start : start + _POINTS_PER_BATCH]
            point_idx = np.arange(batch.shape[1])
            node_idx = np.zeros(batch.shape[1], np.int64)
            radius_sq = np.full(len(point_idx), (limit * _TOLERANCE_FACTOR) ** 2)
            for low, high in self._levels:
                coords = batch.take(point_idx, axis=1)[:, None, :]
                below = low.take(node_idx, axis=2) - coords
                above = coords - high.take(node_idx, axis=2)
                near_dist = np.maximum(below, above)
                far_dist_sq = np.square(np.minimum(below, above))
                min_dist_sq = np.square(np.maximum(near_dist, 0.0)).sum(axis=0)
                minmax_dist_sq = far_dist_sq.sum(axis=0) * _TOLERANCE_FACTOR - (
                    far_dist_sq - np.square(near_dist)
                ).max(axis=0)
                np.fmin.at(
                    radius_sq,
                    point_idx,
                    np.square(
                        (np.sqrt(minmax_dist_sq.min(axis=0)) + slack)
                        * _TOLERANCE_FACTOR
                    ),
                )
                parent_idx, child_idx = np.nonzero(
                    (min_dist_sq <= radius_sq[point_idx]).T
                )
                point_idx = point_idx[parent_idx]
                node_idx = node_idx[parent_idx] * len(min_dist_sq) + child_idx
            box_idx = self._slots[node_idx]
            yield start + point_idx[box_idx < self.size], box_idx[box_idx < self.size]


def _kd_order(centres: np.ndarray) -> np.ndarray:
    """Return indices in k-d tree order by repeatedly splitting the centres at the median of their widest axis.

    The input is first padded to a power of two. Indices at or above the original size refer to padding copies.
    """
    size = centres.shape[1]
    slots = np.arange(1 << max(size - 1, 1).bit_length())[None, :]
    while (group_size := slots.shape[1]) > _BRANCHING_FACTOR:
        groups = centres[:, slots % size]
        split_axes = np.ptp(groups, axis=2).argmax(axis=0)
        split_order = groups[split_axes, np.arange(len(slots))].argpartition(
            group_size // 2, axis=1
        )
        slots = np.take_along_axis(slots, split_order, axis=1).reshape(
            -1, group_size // 2
        )
    return slots.ravel()
