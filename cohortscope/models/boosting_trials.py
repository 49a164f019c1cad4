"""Run the boosting trials of a hyperparameter search on a bounded sample as one grouped Spark job.

MLlib runs a Spark job for every level of every boosted tree, regardless of row count: 192,000 jobs for the default
grid. Here the sample is replicated and partitioned by trial, and each trial runs MLlib's algorithm in one task. MLlib
may break ties between splits of equal gain differently. The best configuration is always refitted on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cohortscope.models import trees
from cohortscope.models.binned import BinnedExamples
from cohortscope.models.fitted import sigmoid
from cohortscope.models.mllib_trees import TreeBatch, FittedTrees, first_tree_numbers
from cohortscope.models.tree_table import TREE_SCHEMA, TreeTable, tree_rows
from cohortscope.models.trees import BINS
from cohortscope.storage import write_scratch_table

# Process nodes in small batches so that temporary arrays fit in the CPU cache.
_CELLS_PER_BATCH = 2**15


def _unpack_residual_and_weight(
    packed: np.ndarray, dtype=np.float64
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the residual (high 32 bits) and weight (low 32 bits). Packing lets one exact addition sum both."""
    return (packed >> 32).astype(dtype), packed.astype(np.int32).astype(dtype)


def _cumulative_histograms(
    flat_bins: np.ndarray, packed: np.ndarray, node_ids: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the packed sums per node, feature and bin, accumulated over the rows at or below each bin."""
    n_features = flat_bins.shape[1]
    hist = np.zeros((n_nodes, n_features, BINS), np.int64)
    np.add.at(
        hist.ravel(),
        (flat_bins + (node_ids * (n_features * BINS))[:, None]).ravel(),
        np.repeat(packed, n_features),
    )
    return np.cumsum(hist, axis=2, out=hist).reshape(n_nodes, -1)


def _find_best_splits(hist: np.ndarray) -> Iterator[np.ndarray]:
    """Yield, in batches, the flat (feature, bin) index that most reduces each node's squared error, or -1 if none does."""
    batch_size = max(1, _CELLS_PER_BATCH // hist.shape[1])
    for start in range(0, len(hist), batch_size):
        left_sum, left_weight = _unpack_residual_and_weight(
            hist[start : start + batch_size], np.float32
        )
        right_sum = left_sum[:, -1:] - left_sum
        right_weight = left_weight[:, -1:] - left_weight
        scores = left_sum * left_sum / (left_weight + 1e-9) + right_sum * right_sum / (
            right_weight + 1e-9
        )
        best = scores.argmax(axis=1)
        yield np.where(
            scores[np.arange(len(best)), best] > scores[:, -1] * 1.000001, best, -1
        )


def _fit_regression_tree(
    flat_bins: np.ndarray, residuals: np.ndarray, weights: np.ndarray, max_depth: int
):
    """Fit a least-squares tree and return it with each row's leaf value. ``flat_bins`` is ``feature * BINS + bin``."""
    scale = 2.0**30 / weights.sum()
    predictions = np.empty(len(flat_bins))
    packed = (np.rint(residuals * weights * scale).astype(np.int64) << 32) + np.ceil(
        weights * scale
    ).astype(np.int64)
    rows = np.arange(len(flat_bins))
    node_ids = np.zeros(len(flat_bins), np.intp)
    totals = packed.sum(keepdims=True)
    hist = _cumulative_histograms(flat_bins, packed, node_ids, 1)
    levels = []
    for depth in count():
        level, (residual, weight) = np.zeros(
            len(totals), trees.NODE
        ), _unpack_residual_and_weight(totals)
        level["depth"], level["feature"], level["threshold"] = depth, trees.LEAF, np.inf
        level["value"], level["cover"], predictions[rows] = (
            residual / weight,
            weight / scale,
            (residual / weight).take(node_ids),
        )
        levels.append(level)
        best = (
            np.concatenate(list(_find_best_splits(hist)))
            if depth < max_depth
            else np.empty(0)
        )
        if not len(split_nodes := np.flatnonzero(best >= 0)):
            return np.concatenate(levels), predictions

        level["feature"][split_nodes], level["threshold"][split_nodes] = np.divmod(
            best[split_nodes], BINS
        )
        if len(split_nodes) < len(best):
            active_idx = np.flatnonzero(best.take(node_ids) >= 0)
            rows = rows.take(active_idx)
            node_ids = (np.cumsum(best >= 0) - 1).take(node_ids.take(active_idx))
            best = best[split_nodes]
            hist = hist[split_nodes]
            totals = totals[split_nodes]
        node_ids = 2 * node_ids + (
            flat_bins.take(rows * flat_bins.shape[1] + (best // BINS).take(node_ids))
            > best.take(node_ids)
        )
        parents = np.arange(len(best))
        left_totals = np.take_along_axis(hist, best[:, None], axis=1)
        totals = np.hstack([left_totals, totals[:, None] - left_totals]).ravel()
        if depth + 1 < max_depth:
            # Histogram subtraction: aggregate only the lower-weight child and derive its sibling from the parent.
            smaller_children = 2 * parents + _unpack_residual_and_weight(totals)[
                1
            ].reshape(-1, 2).argmin(axis=1)
            child_idx = np.flatnonzero(smaller_children.take(node_ids >> 1) == node_ids)
            child_rows = rows.take(child_idx)
            child_hist = _cumulative_histograms(
                flat_bins.take(child_rows, axis=0),
                packed.take(child_rows),
                node_ids.take(child_idx) >> 1,
                len(parents),
            )
            sibling_hist = np.subtract(hist, child_hist, out=hist)
            hist = np.empty((len(totals), hist.shape[1]), np.int64)
            hist[smaller_children], hist[smaller_children ^ 1] = (
                child_hist,
                sibling_hist,
            )


def fit_boosted_trees(
    codes: np.ndarray, y: np.ndarray, weights: np.ndarray, tree_batch: TreeBatch
) -> Iterator[np.ndarray]:
    """Yield trees fitted to the log-loss residuals, with values in log-odds. ``codes`` has shape (rows, features)."""
    flat_bins = np.ascontiguousarray(codes + BINS * np.arange(codes.shape[1]))
    margins = np.zeros(len(y))
    for step_size in [trees.FIRST_STEP] + [trees.STEP_PER_RATE * tree_batch.rate] * (
        tree_batch.n_trees - 1
    ):
        tree, predictions = _fit_regression_tree(
            flat_bins, y - sigmoid(margins), weights, tree_batch.depth
        )
        tree["value"] *= step_size
        margins += step_size * predictions
        yield tree


def boost_side_by_side(
    sample: BinnedExamples, groves: Sequence[TreeBatch]
) -> FittedTrees:
    """Fit boosted tree batches in parallel. Equivalent to ``mllib_trees.grow``, but times each tree individually."""
    code_cols = sample.codes
    tree_offsets = first_tree_numbers(groves)

    def run_trial(rows: pa.Table) -> pa.Table:
        trial_no = rows["trial"][0].as_py()
        codes = np.column_stack([rows[name].to_numpy() for name in code_cols])
        ensemble, timestamps = [], [perf_counter()]
        for tree in fit_boosted_trees(
            codes, rows["label"].to_numpy(), rows["weight"].to_numpy(), groves[trial_no]
        ):
            ensemble.append(tree)
            timestamps.append(perf_counter())
        return tree_rows(
            ensemble, tree_offsets[trial_no] + np.arange(len(ensemble))
        ).append_column("seconds", [np.diff(timestamps)])

    deduplicated_df = sample.rows.groupBy("fold", "label", *code_cols).agg(
        F.sum(sample.weight()).alias("weight")
    )
    trials = expr(
        f"posexplode(array({', '.join(str(batch.held_out) for batch in groves)})) AS (trial, held_out)"
    )
    trials_df = (
        deduplicated_df.select("*", trials)
        .where("fold != held_out")
        .repartitionById(len(groves), col("trial"))
    )
    trees_df = write_scratch_table(
        trials_df.groupBy("trial").applyInArrow(
            run_trial, f"{TREE_SCHEMA}, seconds double"
        ),
        "trees",
    )
    return FittedTrees(
        TreeTable.of(True, trees_df),
        np.array(sorted(trees_df.select("tree_no", "seconds").collect()))[:, 1],
    )
