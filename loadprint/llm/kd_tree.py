"""A balanced kd-tree over low-dimensional points."""

import numpy as np


class KdTree:
    """Splits ``points`` at the median of the highest-variance axis, ``depth`` levels deep.

    Requires at least one point per leaf. ``leaves`` holds the point indices of each leaf. ``low`` and ``high``
    define the leaves' bounding boxes, which cover the whole space, so the tree can also route unseen points.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self.leaves = [np.arange(len(points))]
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = np.full((1, points.shape[1]), np.inf)
        self._levels = []
        for _ in range(depth):
            axes, thresholds, children = [], [], []
            for indices in self.leaves:
                axis = points[indices].var(axis=0).argmax()
                left, right = np.array_split(
                    indices[np.argsort(points[indices, axis], kind="stable")], 2
                )
                axes.append(axis)
                thresholds.append(points[right[0], axis])
                children += [left, right]
            self.leaves, self.low, self.high = (
                children,
                self.low.repeat(2, axis=0),
                self.high.repeat(2, axis=0),
            )
            left_child_ids = 2 * np.arange(len(axes))
            self.high[left_child_ids, axes] = self.low[left_child_ids + 1, axes] = (
                thresholds
            )
            self._levels.append((np.array(axes), np.array(thresholds)))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        leaf_ids = np.zeros(len(points), np.int64)
        for axes, thresholds in self._levels:
            leaf_ids = 2 * leaf_ids + (
                points[np.arange(len(points)), axes[leaf_ids]] >= thresholds[leaf_ids]
            )
        return leaf_ids

    def shrink_to(self, points: np.ndarray) -> None:
        """Shrink the bounding boxes to the ``points`` the tree was built from, for tighter distance bounds."""
        self.low = np.array([points[indices].min(axis=0) for indices in self.leaves])
        self.high = np.array([points[indices].max(axis=0) for indices in self.leaves])

    def squared_gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point (rows) to each leaf's bounding box (columns)."""
        squared_distances = np.zeros((len(points), len(self.low)))
        for coords, low, high in zip(points.T[:, :, None], self.low.T, self.high.T):
            squared_distances += (coords - np.clip(coords, low, high)) ** 2
        return squared_distances
