"""A forest of random projection trees that indexes the unit vectors of a single task.

Each tree level has one Gaussian direction, and each node splits its rows at the median of their projections
(Dasgupta and Sinha, "Randomized Partition Trees for Nearest Neighbor Search", 2015). The projections of two vectors at
distance d differ by about d, regardless of dimensionality. A leaf's *cost*, the sum of the squared margins that a query
must cross to reach it, therefore indicates how far its rows are likely to be from the query.
"""

from __future__ import annotations

import heapq
import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Random projection trees, each stored as a direction per level, a threshold per node and rows in leaf order.

    The root is node 1, and the children of node n are 2n and 2n + 1.
    """

    directions: np.ndarray
    thresholds: np.ndarray
    rows: np.ndarray

    @classmethod
    def grow(
        cls, unit_vectors: np.ndarray, n_trees: int, n_leaves: int, seed: Sequence[int]
    ) -> Forest:
        """Build trees with at least ``n_leaves`` leaves, row count permitting. Duplicate vectors are split evenly too."""
        n_rows, n_dims = unit_vectors.shape
        depth = max(0, min((n_leaves - 1).bit_length(), n_rows.bit_length() - 1))
        directions = np.random.default_rng(seed).standard_normal(
            (n_trees, depth, n_dims)
        )
        thresholds = np.zeros((n_trees, 1 << depth))
        rows = np.tile(
            np.arange(n_rows, dtype=np.min_scalar_type(n_rows)), (n_trees, 1)
        )
        for tree, order in enumerate(rows):
            for level, projections in enumerate(directions[tree] @ unit_vectors.T):
                boundaries = np.arange((2 << level) + 1) * n_rows >> level + 1
                nodes = np.repeat(np.arange(1 << level), np.diff(boundaries[::2]))
                order[:] = order[np.lexsort((projections[order], nodes))]
                left_max = projections[order[boundaries[1::2] - 1]]
                right_min = projections[order[boundaries[1::2]]]
                thresholds[tree, 1 << level : 2 << level] = (left_max + right_min) / 2
        return cls(directions, thresholds, rows)

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        """Deserialize a forest written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(data)))

    def to_bytes(self) -> bytes:
        """Serialize the forest's arrays in NumPy's ``.npz`` format."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    def home_leaves(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the leaf that each vector falls into in the first tree."""
        nodes = np.ones(len(unit_vectors), np.int64)
        for direction in self.directions[0]:
            # Sum row by row so that a vector's leaf doesn't depend on the other vectors in its batch.
            nodes = 2 * nodes + (
                (unit_vectors * direction).sum(axis=1) > self.thresholds[0, nodes]
            )
        return nodes - self.thresholds.shape[1]

    def leaves_near(self, unit_vector: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Yield ``cost, tree, leaf`` for every leaf in ascending cost order, using one priority queue for all trees."""
        projections = (self.directions @ unit_vector).tolist()
        n_leaves = self.thresholds.shape[1]
        queue = [(0.0, tree, 1) for tree in range(len(projections))]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < n_leaves:
                margin = projections[tree][
                    node.bit_length() - 1
                ] - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield cost, tree, node - n_leaves

    def rows_in(self, tree: int, leaf: int) -> np.ndarray:
        """Return the row indices in the given leaf."""
        n_rows = self.rows.shape[1]
        n_leaves = self.thresholds.shape[1]
        return self.rows[
            tree, leaf * n_rows // n_leaves : (leaf + 1) * n_rows // n_leaves
        ]
