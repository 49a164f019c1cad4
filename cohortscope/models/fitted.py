"""Fitted linear, tree ensemble and kernel models, and their serialization in a model table.

``predict`` uses only element-wise arithmetic in a fixed order. A row's score is therefore bitwise
identical regardless of batching, and rows with equal features tie exactly.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortscope.models import trees

Record = dict[str, pa.Scalar | pa.ChunkedArray]

LINKED_NODE_SCHEMA = """struct<
    tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, cover double,
    leaf_value double
>"""

# Memory budget for caching split results during scoring, since trees in an ensemble often share splits.
_SHARED_SPLIT_BYTES = 2**25


def sigmoid(margin: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-margin))


class Scores(NamedTuple):
    margin: np.ndarray
    y_prob: np.ndarray
    y_pred: np.ndarray


def _build_struct_lists(
    offsets: Iterable[int], **fields: pa.Array | np.ndarray
) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays([*offsets, len(structs)], structs)


@dataclass(frozen=True, eq=False)
class LinearModel:
    intercept: float
    weights: np.ndarray

    def predict(self, x: np.ndarray) -> Scores:
        margin = np.full(len(x), self.intercept)
        for weight, values in zip(self.weights, x.T, strict=True):
            margin += weight * values
        probability = sigmoid(margin)
        return Scores(margin, probability, probability > 0.5)

    def to_record(self) -> dict:
        return {"intercept": [self.intercept], "weights": [self.weights]}

    @classmethod
    def from_record(cls, record: Record) -> LinearModel:
        return cls(
            record["intercept"].as_py(), np.array(record["weights"].as_py(), float)
        )


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A random forest (margin and probability are the mean leaf value) or boosted trees (leaves sum to log-odds)."""

    boosted: bool
    intercept: float
    nodes: np.ndarray

    def combine(self, total: np.ndarray | float) -> np.ndarray | float:
        """Convert the sum of per-tree values to the ensemble's margin."""
        return (
            self.intercept + total
            if self.boosted
            else total / np.count_nonzero(self.nodes["depth"] == 0)
        )

    @cached_property
    def _members(self) -> list[tuple[np.ndarray, trees.SmallTree | None]]:
        members = trees.split_ensemble(self.nodes)
        return [
            (
                tree,
                (
                    trees.SmallTree(tree)
                    if len(tree) <= trees.SmallTree.MAX_NODES
                    else None
                ),
            )
            for tree in members
        ]

    def predict(self, x: np.ndarray) -> Scores:
        columns = np.ascontiguousarray(x.T, float)
        total = np.zeros(len(x))
        is_large_batch = len(x) >= trees.SmallTree.MIN_ROWS

        @lru_cache(_SHARED_SPLIT_BYTES // max(len(x), 1))
        def exceeds_threshold(feature: int, threshold: float) -> np.ndarray:
            return (columns[feature] > threshold).view(np.uint8)

        for tree, small_tree in self._members:
            total += (
                small_tree.values(exceeds_threshold)
                if small_tree and is_large_batch
                else tree["value"][trees.leaves(tree, columns)]
            )
        margin = self.combine(total)
        probability = sigmoid(margin) if self.boosted else margin
        return Scores(margin, probability, probability > 0.5)

    @classmethod
    def from_record(cls, record: Record) -> TreeEnsemble:
        node_table = pa.Table.from_struct_array(record["nodes"])
        return cls(
            record["boosted"].as_py(),
            record["intercept"].as_py(),
            nodes_from_table(node_table),
        )


def to_linked_nodes(nodes: np.ndarray, tree_nos: np.ndarray) -> pa.Array:
    """Return a list of ``LINKED_NODE_SCHEMA`` records for each tree, with children referenced by node number."""
    is_root = nodes["depth"] == 0
    is_leaf = nodes["feature"] == trees.LEAF
    tree_idx = np.cumsum(is_root) - 1
    root_idx = np.flatnonzero(is_root)[tree_idx]
    left_no = trees.left_children(nodes) - root_idx
    return _build_struct_lists(
        np.flatnonzero(is_root).tolist(),
        tree_no=pa.array(tree_nos[tree_idx], pa.int32()),
        node_no=pa.array(np.arange(len(root_idx)) - root_idx, pa.int32()),
        feature_no=pa.array(nodes["feature"].copy(), mask=is_leaf),
        threshold=pa.array(nodes["threshold"].copy(), mask=is_leaf),
        left_no=pa.array(left_no, pa.int32(), mask=is_leaf),
        right_no=pa.array(left_no + 1, pa.int32(), mask=is_leaf),
        cover=pa.array(nodes["cover"].copy()),
        leaf_value=pa.array(nodes["value"].copy(), mask=~is_leaf),
    )


def nodes_from_table(node_table: pa.Table) -> np.ndarray:
    """Convert linked nodes, numbered and listed in any order, to a node array in breadth-first order."""

    def get_column(name: str, fill_value: float = 0) -> np.ndarray:
        return node_table[name].fill_null(fill_value).to_numpy()

    tree_no = get_column("tree_no").astype(np.int64)
    node_keys = (tree_no << 32) + get_column("node_no")
    key_order = np.argsort(node_keys)
    child_keys = (
        np.column_stack([get_column("left_no"), get_column("right_no")])
        + (tree_no << 32)[:, None]
    )
    nodes = np.zeros(len(node_table), trees.NODE)
    nodes["feature"], nodes["threshold"] = get_column(
        "feature_no", trees.LEAF
    ), get_column("threshold", np.inf)
    nodes["value"], nodes["cover"] = get_column("leaf_value"), get_column("cover")

    levels = []
    frontier = np.flatnonzero(get_column("node_no") == 0)
    while len(frontier):
        if sum(len(level) for _, level in levels) >= len(nodes):
            raise ValueError("The nodes of a saved model do not form trees")
        nodes["depth"][frontier] = len(levels)
        levels.append((tree_no[frontier], nodes[frontier]))
        split_nodes = frontier[nodes["feature"][frontier] != trees.LEAF]
        frontier = key_order[
            np.searchsorted(
                node_keys, child_keys[split_nodes].ravel(), sorter=key_order
            )
        ]
    return trees.from_levels(levels)


@dataclass(frozen=True, eq=False)
class KernelModel:
    """Weighted RBF kernels centred on ``points``. The margin's sign gives the class; a sigmoid gives the probability."""

    gamma: float
    intercept: float
    points: np.ndarray
    weights: np.ndarray
    background: np.ndarray
    sigmoid_slope: float = 1.0
    sigmoid_offset: float = 0.0

    def predict(self, x: np.ndarray) -> Scores:
        margin = np.full(len(x), self.intercept)
        columns = np.ascontiguousarray(x.T)
        diff = np.empty(len(x))
        for weight, point in zip(self.weights, self.points):
            squared_distance = np.zeros(len(x))
            for values, coordinate in zip(columns, point, strict=True):
                squared_distance += np.square(
                    np.subtract(values, coordinate, out=diff), out=diff
                )
            margin += weight * np.exp(-self.gamma * squared_distance)
        return Scores(
            margin,
            sigmoid(self.sigmoid_slope * margin + self.sigmoid_offset),
            margin > 0,
        )

    def to_record(self) -> dict:
        return {
            **{
                name: [getattr(self, name)]
                for name in ("gamma", "intercept", "sigmoid_slope", "sigmoid_offset")
            },
            "vectors": _build_struct_lists(
                [0], weight=self.weights, coords=pa.array(self.points.tolist())
            ),
            "background": [self.background.tolist()],
        }

    @classmethod
    def from_record(cls, record: Record) -> KernelModel:
        vectors = record["vectors"].as_py()
        return cls(
            points=np.array([vector["coords"] for vector in vectors], float),
            weights=np.array([vector["weight"] for vector in vectors], float),
            background=np.array(record["background"].as_py(), float),
            **{
                name: record[name].as_py()
                for name in ("gamma", "intercept", "sigmoid_slope", "sigmoid_offset")
            },
        )


Model = LinearModel | TreeEnsemble | KernelModel
