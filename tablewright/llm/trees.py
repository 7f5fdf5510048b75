"""Decision trees as flat arrays, walked for all rows at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Forest:
    """Trees of one forest, node after node. An inner node sends a row to ``left``
    if its feature is at most the threshold, else to the node after ``left``. A
    leaf points to itself and holds a value."""

    def __init__(self):
        self.feature, self.threshold, self.left, self.value = [], [], [], []
        self.roots: list[int] = []
        self.depth = 0

    def add_node(self, value: float = 0.0) -> int:
        node = len(self.left)
        self.feature.append(0)
        self.threshold.append(np.inf)
        self.left.append(node)
        self.value.append(value)
        return node

    def split(self, node: int, feature: int, threshold: float, depth: int) -> int:
        """Turn a leaf into an inner node; returns its left child."""
        left = self.add_node()
        self.add_node()
        self.feature[node], self.threshold[node], self.left[node] = feature, threshold, left
        self.depth = max(self.depth, depth + 1)
        return left

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Sum of the leaf values that each row reaches over all trees."""
        value, total = np.array(self.value), np.zeros(len(rows))
        for leaf in self.leaves(rows):
            total += value[leaf]
        return total

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Tree by tree, the leaf that each row reaches."""
        feature, left, threshold = np.array(self.feature), np.array(self.left), np.array(self.threshold)
        at = np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                node = left[node] + (rows[at, feature[node]] > threshold[node])
            yield node
