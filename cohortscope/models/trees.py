"""Array representation and traversal of fitted decision trees.

A tree is an array of ``NODE`` records in breadth-first order, so the children of its k-th split are
nodes 2k + 1 and 2k + 2 and need no pointers. An ensemble is the concatenation of its trees. A row
goes left if its value is at most the threshold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np

NODE = np.dtype(
    [
        ("depth", "i2"),
        ("feature", "i4"),
        ("threshold", "f8"),
        ("value", "f8"),
        ("cover", "f8"),
    ]
)
LEAF = -1

# Number of quantile bins per feature used to find candidate splits.
BINS = 32
# Depth used for "unlimited"; this is the maximum that MLlib supports.
MAX_DEPTH = 30
# MLlib's boosting update in log-odds is 8 * learning rate * mean leaf residual (4 * mean residual for the first tree).
STEP_PER_RATE, FIRST_STEP = 8, 4


def left_children(nodes: np.ndarray) -> np.ndarray:
    """Return each node's left child index. The right child is at the next index; a leaf points to itself."""
    is_split = nodes["feature"] != LEAF
    first_child = np.cumsum(nodes["depth"] == 0) + 2 * (np.cumsum(is_split) - 1)
    return np.where(is_split, first_child, np.arange(len(nodes)))


def split_ensemble(nodes: np.ndarray) -> list[np.ndarray]:
    """Split an ensemble into its individual trees."""
    return np.split(nodes, np.flatnonzero(nodes["depth"] == 0)[1:])


def from_levels(levels: Sequence[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Build an ensemble from the (tree number, node) arrays of each depth."""
    tree_numbers, nodes = (np.concatenate(parts) for parts in zip(*levels))
    return nodes[np.argsort(tree_numbers, kind="stable")]


def traverse(
    tree: np.ndarray, columns: np.ndarray, row_subset: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield each row's node index at depth 0, 1, ..., optionally restricted to ``row_subset``.

    ``columns`` has shape (features, rows) and holds raw or binned values.
    """
    n_rows = columns.shape[1]
    left = left_children(tree)
    threshold = tree["threshold"].copy()
    rows = np.arange(n_rows) if row_subset is None else row_subset
    column_offsets = np.maximum(tree["feature"], 0).astype(np.intp) * n_rows
    # Adding a bin number above the threshold overflows the low byte, turning the left child index into the right one.
    packed_splits = (
        (left << 8) + 255 - np.minimum(threshold, 255).astype(np.intp)
        if columns.dtype == np.uint8
        else None
    )
    yield np.zeros(len(rows), np.intp)
    node = 0
    values = columns[tree["feature"][0]][
        slice(None) if row_subset is None else row_subset
    ]
    for depth in range(tree["depth"][-1]):
        if depth:
            flat_indices = column_offsets.take(node, mode="wrap")
            flat_indices += rows
            values = columns.take(flat_indices, mode="wrap")
        if packed_splits is None:
            node = left.take(node, mode="wrap") + (
                values > threshold.take(node, mode="wrap")
            )
        else:
            node = packed_splits.take(node, mode="wrap")
            node += values
            node >>= 8
        yield node


def leaves(
    tree: np.ndarray, columns: np.ndarray, row_subset: np.ndarray | None = None
) -> np.ndarray:
    for node in traverse(tree, columns, row_subset):
        pass
    return node


class SmallTree:
    """Evaluates every split on whole columns, which is faster than per-row traversal for few nodes and many rows.

    Leaves are ranked from left to right, so a row's leaf rank is the maximum reached through its right branches.
    """

    MAX_NODES, MIN_ROWS = 127, 2048

    def __init__(self, tree: np.ndarray):
        self.splits = tree[["feature", "threshold"]].tolist()
        self.left = left_children(tree).tolist()
        self.n_leaves = roll_up(tree, (tree["feature"] == LEAF).astype(int)).tolist()
        self.ranked_values = tree["value"][self._leaves_under(0)]

    def _leaves_under(self, node: int) -> list[int]:
        left = self.left[node]
        return (
            [node]
            if left == node
            else self._leaves_under(left) + self._leaves_under(left + 1)
        )

    def _ranks(
        self, node: int, first_rank: int, goes_right: Callable[[int, float], np.ndarray]
    ) -> np.ndarray | int:
        if (left := self.left[node]) == node:
            return first_rank
        right_mask = goes_right(*self.splits[node])
        if self.n_leaves[node] == 2:
            return right_mask + first_rank
        if self.n_leaves[left] == 1:
            return right_mask * self._ranks(left + 1, 1, goes_right) + first_rank
        ranks = right_mask * self._ranks(
            left + 1, first_rank + self.n_leaves[left], goes_right
        )
        return np.maximum(ranks, self._ranks(left, first_rank, goes_right), out=ranks)

    def values(self, goes_right: Callable[[int, float], np.ndarray]) -> np.ndarray:
        """Return each row's leaf value. ``goes_right`` maps a feature and a threshold to a 0 or 1 byte per row."""
        return self.ranked_values.take(self._ranks(0, 0, goes_right), mode="wrap")


def nodes_at_depths(
    tree: np.ndarray, columns: np.ndarray, depths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield each row's leaf index for the tree truncated at each of ``depths``, which must be ascending."""
    levels = traverse(tree, columns)
    for prev_depth, depth in pairwise([-1, *depths]):
        for node in islice(levels, depth - prev_depth):
            pass
        yield node


def roll_up(nodes: np.ndarray, leaf_sums: np.ndarray) -> np.ndarray:
    """Aggregate leaf sums into all ancestor nodes. Nodes are indexed by the last axis."""
    sums = leaf_sums.copy()
    left = left_children(nodes)
    splits = np.flatnonzero(nodes["feature"] != LEAF)
    depths = nodes["depth"][splits]
    for depth in range(nodes["depth"].max() - 1, -1, -1):
        parents = splits[depths == depth]
        sums[..., parents] = sums[..., left[parents]] + sums[..., left[parents] + 1]
    return sums


def split_gains(nodes: np.ndarray, n_features: int) -> np.ndarray:
    """Return each feature's total reduction in squared error, which for 0/1 labels is half the Gini impurity."""
    node_scores = roll_up(nodes, nodes["value"] * nodes["cover"]) ** 2 / nodes["cover"]
    splits = np.flatnonzero(nodes["feature"] != LEAF)
    left = left_children(nodes)[splits]
    gains = np.maximum(
        node_scores[left] + node_scores[left + 1] - node_scores[splits], 0
    )
    return np.bincount(nodes["feature"][splits], gains, n_features).astype(float)
