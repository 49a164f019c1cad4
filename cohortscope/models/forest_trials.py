"""Run the random forest trials of a hyperparameter search on a bounded sample of a large table as one grouped job.

The sample is replicated and partitioned by tree batch, and each batch is fitted in one task using ``subtrees``. The
same algorithm is then used to refit the best configuration on all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, expr

from cohortscope.models import subtrees
from cohortscope.models.binned import BinnedExamples
from cohortscope.models.mllib_trees import TreeBatch, FittedTrees, first_tree_numbers
from cohortscope.models.tree_table import TREE_SCHEMA, TreeTable, tree_rows
from cohortscope.operators.arrays import Block
from cohortscope.storage import write_scratch_table


def _fit_tree(
    codes: np.ndarray,
    y: np.ndarray,
    max_depth: int,
    class_weights: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    sample_counts = rng.poisson(1, len(y))
    weights = sample_counts * class_weights[y]
    in_bag = np.flatnonzero(sample_counts)
    root = subtrees.leaves(0, np.array([weights @ y]), weights.sum(keepdims=True))
    rows = Block(
        codes=codes[in_bag],
        label=y[in_bag],
        copies=sample_counts[in_bag],
        node=np.zeros_like(in_bag),
    )
    return subtrees.grow_subtrees(root, rows, max_depth, class_weights, rng)


def forests_side_by_side(
    seed: int, sample: BinnedExamples, groves: Sequence[TreeBatch]
) -> FittedTrees:
    """Fit batches of class-balanced Gini trees in parallel on bootstraps of the sample, timing each tree individually."""
    code_cols = sample.codes
    tree_offsets = first_tree_numbers(groves)
    class_weights = [
        sample.class_weights(batch.held_out, balanced=True) for batch in groves
    ]

    def run_trial(rows: pa.Table) -> pa.Table:
        trial_no, rows = rows["trial"][0].as_py(), rows.sort_by("key")
        codes = np.column_stack([rows[name].to_numpy() for name in code_cols])
        y = rows["label"].to_numpy()
        batch = groves[trial_no]
        ensemble = []
        timestamps = [perf_counter()]
        for tree_no in range(batch.first_tree, batch.first_tree + batch.n_trees):
            rng = np.random.default_rng([seed % 2**64, tree_no])
            ensemble.append(
                _fit_tree(codes, y, batch.depth, class_weights[trial_no], rng)
            )
            timestamps.append(perf_counter())
        return tree_rows(
            ensemble, tree_offsets[trial_no] + np.arange(len(ensemble))
        ).append_column("seconds", [np.diff(timestamps)])

    trials = expr(
        f"posexplode(array({', '.join(str(batch.held_out) for batch in groves)})) AS (trial, held_out)"
    )
    trials_df = (
        sample.rows.select("*", trials)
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
        TreeTable.of(False, trees_df),
        np.array(sorted(trees_df.select("tree_no", "seconds").collect()))[:, 1],
    )
