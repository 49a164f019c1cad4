"""In-memory training of random forest subtrees whose rows fit in a single task (Panda et al. 2009)."""

from __future__ import annotations

import math

import numpy as np

from cohortscope.models import trees
from cohortscope.models.trees import BINS
from cohortscope.operators.arrays import Block


def leaves(depth: int, totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    level = np.zeros(len(totals), trees.NODE)
    level["depth"], level["feature"], level["threshold"] = depth, trees.LEAF, np.inf
    # A bootstrap sample of a very small dataset can be empty.
    level["cover"] = np.maximum(weights, 1e-12)
    level["value"] = totals / level["cover"]
    return level


def is_impure(nodes: np.ndarray) -> np.ndarray:
    return (nodes["value"] > 0) & (nodes["value"] < 1)


def sample_candidate_features(
    rng: np.random.Generator, n_nodes: int, n_features: int
) -> np.ndarray:
    return rng.random((n_nodes, n_features)).argsort(axis=1)[
        :, : math.ceil(math.sqrt(n_features))
    ]


def _find_best_splits(
    histograms: np.ndarray, totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bin index and left-child sum of the best split for each node whose squared error can be reduced.

    ``histograms`` is indexed by node, candidate feature and bin. Most bins of deep nodes are empty, so only
    non-empty bins are evaluated.
    """
    nonempty_bins = np.flatnonzero(histograms.imag > 0)
    hist_totals = np.repeat(totals, histograms.shape[1])
    hist_idx = nonempty_bins // BINS
    left = histograms.take(nonempty_bins).cumsum() - (
        hist_totals.cumsum() - hist_totals
    ).take(hist_idx)
    right = hist_totals.take(hist_idx) - left
    node = hist_idx // histograms.shape[1]
    gains = (
        (left.real / left.imag - right.real / np.maximum(right.imag, 1e-12)) ** 2
        * left.imag
        * right.imag
    )
    max_gains = np.maximum.reduceat(
        gains, node.searchsorted(np.arange(len(histograms)))
    )
    best = np.flatnonzero((gains == max_gains.take(node)) & (gains > 0))
    best = best[np.diff(node[best], prepend=-1) > 0]
    return nonempty_bins[best], left[best]


def grow_subtrees(
    roots: np.ndarray,
    rows: Block,
    max_depth: int,
    class_weights: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Grow subtrees from ``roots`` of the same depth down to ``max_depth``, returning all nodes in level order.

    ``rows`` holds ``codes`` (rows by features) and each row's ``label``, ``copies`` and ``node`` index into ``roots``.
    """
    n_features, node = rows.codes.shape[1], rows.node.astype(np.intp)
    # The real part holds the positive-class weight and the imaginary part holds the total weight.
    weights = (class_weights * [1j, 1 + 1j]).take(rows.label) * rows.copies
    row_offsets, totals, levels = (
        np.arange(len(node)) * n_features,
        np.zeros(len(roots), complex),
        [roots.copy()],
    )
    np.add.at(totals, node, weights)
    for child_depth in range(roots["depth"][0] + 1, max_depth + 1):
        if not len(impure := np.flatnonzero(is_impure(level := levels[-1]))):
            break
        slots = np.full(len(level) + 1, -1)
        slots[impure] = np.arange(len(impure))
        node = slots.take(node, mode="wrap")
        if len(active_rows := np.flatnonzero(node >= 0)) < len(node):
            node, row_offsets, weights = (
                values.take(active_rows, mode="wrap")
                for values in (node, row_offsets, weights)
            )

        def lookup_bins(features: np.ndarray) -> np.ndarray:
            indices = features.take(node, mode="wrap")
            indices += row_offsets
            return rows.codes.take(indices, mode="wrap")

        features = sample_candidate_features(rng, len(impure), n_features)
        histograms = np.zeros((*features.shape, BINS), complex)
        hist_offsets = node * (features.shape[1] * BINS)
        for position, node_features in enumerate(features.T):
            np.add.at(
                histograms.ravel()[position * BINS :],
                hist_offsets + lookup_bins(node_features),
                weights,
            )
        best_bins, left = _find_best_splits(histograms, totals[impure])
        split_nodes, candidate_idx, thresholds = np.unravel_index(
            best_bins, histograms.shape
        )
        (
            level["feature"][impure[split_nodes]],
            level["threshold"][impure[split_nodes]],
        ) = (features[split_nodes, candidate_idx], thresholds)
        totals = np.column_stack([left, totals[impure[split_nodes]] - left]).ravel()
        levels.append(leaves(child_depth, totals.real, totals.imag))
        # Route rows to child nodes as in ``trees.traverse``. Rows of unsplit nodes go to the sentinel slot at the end.
        packed_splits = np.full(len(impure), len(totals) << 8)
        packed_splits[split_nodes] = (
            (np.arange(0, len(totals), 2) << 8) + 255 - thresholds
        )
        node = (
            packed_splits.take(node, mode="wrap")
            + lookup_bins(level["feature"][impure].astype(np.intp))
        ) >> 8
    return np.concatenate(levels)
