"""A kd-tree for low-dimensional points with vectorised batch queries."""

import numpy as np


class KdTree:
    """A kd-tree built by median splits on the highest-variance axis, down to ``leaf_size`` points.

    The leaf bounding boxes partition the whole space, so unseen points can also be assigned a leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.members = [np.arange(len(points))]
        self.low = np.full((1, points.shape[1]), -np.inf)
        self.high = -self.low
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        while len(self.members[-1]) > max(leaf_size, 2):
            self._split_leaves(points)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        node = np.zeros(len(points), np.int64)
        for axes, thresholds in self._levels:
            node = 2 * node + (
                points[np.arange(len(points)), axes[node]] >= thresholds[node]
            )
        return node

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point (row) to each leaf bounding box (column)."""
        sq_distances = np.zeros((len(points), len(self.members)))
        for axis, values in enumerate(points.T[:, :, None]):
            sq_distances += (
                values - np.clip(values, self.low[:, axis], self.high[:, axis])
            ) ** 2
        return sq_distances

    def _split_leaves(self, points: np.ndarray) -> None:
        children, axes, thresholds = [], [], []
        for indices in self.members:
            axis = points[indices].var(axis=0).argmax()
            sorted_indices = indices[np.argsort(points[indices, axis], kind="stable")]
            left, right = np.split(sorted_indices, [len(sorted_indices) // 2])
            children += [left, right]
            axes.append(axis)
            thresholds.append(points[right[0], axis])
        left_children = np.arange(0, len(children), 2)
        self.low, self.high = np.repeat(self.low, 2, axis=0), np.repeat(
            self.high, 2, axis=0
        )
        self.high[left_children, axes] = self.low[left_children + 1, axes] = thresholds
        self.members = children
        self._levels.append((np.array(axes), np.array(thresholds)))
