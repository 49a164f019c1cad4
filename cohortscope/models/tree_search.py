"""Hyperparameter cross-validation for random forests and gradient-boosted trees.

Each configuration and fold maps to the tree batches that a standalone fit would train. A smaller ensemble is a prefix
of a larger one, so batches are deduplicated across configurations and trained once into a shared tree table. One scan
per fold then traverses each tree once and adds its output to every configuration that uses it. Every trial is
validated on all rows of its held-out fold.

Timings are measured directly rather than apportioned from a total: a configuration's fit time is the training time of
its trees, and its score time is the task time spent traversing those trees to its depth.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import groupby
from time import perf_counter

import numpy as np
from pyspark.sql.functions import col, expr

from cohortscope.functions.columns import aliased_exprs
from cohortscope.functions.statistics import row_log_loss, sigmoid
from cohortscope.models import mllib_trees, trees
from cohortscope.models.binned import (
    ROWS_PER_TASK,
    BinnedExamples,
    get_all_examples,
    sample_search_examples,
)
from cohortscope.models.boosting_trials import boost_side_by_side
from cohortscope.models.forest_trials import forests_side_by_side
from cohortscope.models.mllib_trees import TreeBatch, FittedTrees, depth_of
from cohortscope.models.training_set import NO_FOLD, TrainingSet
from cohortscope.models.tree_table import TOTALS_COLUMN, TreeTable
from cohortscope.session import run_concurrently
from cohortscope.storage import releasing_scratch

# On large tables, concurrent folds use the idle time between passes. Each fold releases its trees once it is scored.
_MAX_CONCURRENT_FOLDS = 3


def _timed_tree_sums(
    users: Mapping[int, list[int]],
    depths: np.ndarray,
    members: Mapping[int, np.ndarray],
    x: np.ndarray,
) -> np.ndarray:
    """Return each row's summed tree outputs per configuration, followed by the per-row scoring times.

    ``users`` maps each tree ID to the indices of the configurations that use it.
    """
    codes = np.ascontiguousarray(x.T, np.uint8)
    totals = np.zeros((2, len(depths), len(x)))
    for config_indices, tree_ids in groupby(members, users.get):
        unique_depths, depth_indices = np.unique(
            depths[config_indices], return_inverse=True
        )
        sums = np.zeros((len(unique_depths), len(x)))
        seconds = np.zeros((len(unique_depths), 1))
        for tree in map(members.get, tree_ids):
            start_time = perf_counter()
            for depth_index, node in enumerate(
                trees.nodes_at_depths(tree, codes, unique_depths.tolist())
            ):
                sums[depth_index] += tree["value"].take(node)
                seconds[depth_index] += perf_counter() - start_time
        totals[0, config_indices] += sums[depth_indices]
        totals[1, config_indices] += seconds[depth_indices] / len(x)
    return np.vstack(totals).T


def _evaluate_fold(
    train: TrainingSet,
    table: TreeTable,
    held_out: int,
    tree_ids_by_config: Sequence[list[int]],
    depths: Sequence[int],
) -> np.ndarray:
    """Return the training loss, validation loss, training error count and score time for each configuration."""
    configs_by_tree = defaultdict(list)
    for config_index, tree_ids in enumerate(tree_ids_by_config):
        for tree_id in tree_ids:
            configs_by_tree[tree_id].append(config_index)
    sample = sample_search_examples(train)
    is_held_out = col("fold") == held_out
    train_df = sample.rows.where(~is_held_out).select(
        *sample.codes, "label", is_held_out.alias("is_valid"), sample.weight()
    )
    validation_df = get_all_examples(train).rows.where(
        is_held_out & (col("copy_no") == 0)
    )
    eval_df = train_df.union(
        validation_df.select(*sample.codes, "label", is_held_out, "n_copies")
    )
    contribution_fn = partial(_timed_tree_sums, dict(configs_by_tree), np.array(depths))
    totals_df = table.only(configs_by_tree).totals(
        eval_df, sample.codes, ["label", "is_valid", "weight"], contribution_fn
    )

    total_expr = f"{TOTALS_COLUMN}[setting]"
    tree_counts_sql = ", ".join(str(len(tree_ids)) for tree_ids in tree_ids_by_config)
    scored_df = totals_df.selectExpr(
        "*", f"explode(sequence(0, {len(depths) - 1})) AS setting"
    ).withColumns(
        {
            "y_prob": expr(
                sigmoid(total_expr)
                if table.boosted
                else f"{total_expr} / array({tree_counts_sql})[setting]"
            ),
            "seconds": expr(f"{TOTALS_COLUMN}[{len(depths)} + setting]"),
        }
    )
    metrics_df = (
        scored_df.withColumn("loss", expr(row_log_loss("label", "y_prob")))
        .groupBy("setting")
        .agg(
            *aliased_exprs(
                train_loss="sum(IF(is_valid, 0, weight * loss)) / sum(IF(is_valid, 0, weight))",
                valid_loss="sum(IF(is_valid, weight * loss, 0)) / sum(IF(is_valid, weight, 0))",
                train_errors="count_if(NOT is_valid AND int(y_prob > 0.5) != label)",
                score_time="sum(seconds)",
            )
        )
    )
    return np.array(sorted(metrics_df.collect()))[:, 1:]


def _cross_validate(
    train: TrainingSet,
    configs: Sequence[Mapping],
    plan_batches: Callable[[Mapping, int], list[TreeBatch]],
    fit_batches: Callable[[BinnedExamples, Sequence[TreeBatch]], FittedTrees],
) -> np.ndarray:
    """Return ``FOLD_MEASURES`` for each configuration and fold."""
    plans = [
        [plan_batches(config, fold) for config in configs]
        for fold in range(len(train.folds))
    ]
    spark = train.rows.sparkSession
    examples = sample_search_examples(train)
    folds = range(len(plans))

    def compute_fold_metrics(
        fitted_trees: FittedTrees, batch_offsets: Mapping[TreeBatch, int], held_out: int
    ) -> np.ndarray:
        tree_ids_by_config = [
            [
                batch_offsets[batch] + i
                for batch in config_batches
                for i in range(batch.n_trees)
            ][: config["n_estimators"]]
            for config, config_batches in zip(configs, plans[held_out])
        ]
        with releasing_scratch(spark):
            metrics = _evaluate_fold(
                train,
                fitted_trees.table,
                held_out,
                tree_ids_by_config,
                list(map(depth_of, configs)),
            )
        return np.column_stack(
            [
                metrics,
                [
                    fitted_trees.seconds[tree_ids].sum()
                    for tree_ids in tree_ids_by_config
                ],
            ]
        )

    def fit_and_evaluate(held_out_folds: Sequence[int]) -> list[np.ndarray]:
        batches = list(
            dict.fromkeys(
                batch
                for fold in held_out_folds
                for config_batches in reversed(plans[fold])
                for batch in config_batches
            )
        )
        batch_offsets = dict(zip(batches, mllib_trees.first_tree_numbers(batches)))
        with releasing_scratch(spark):
            fitted_trees = fit_batches(examples, batches)
            return run_concurrently(
                partial(compute_fold_metrics, fitted_trees, batch_offsets, fold)
                for fold in held_out_folds
            )

    if not all(
        mllib_trees.should_use_level_passes(train, examples, config_batches[0])
        for plan in plans
        for config_batches in plan
    ):
        return np.stack(fit_and_evaluate(folds), axis=1)
    fold_results = run_concurrently(
        (partial(fit_and_evaluate, [fold]) for fold in folds), _MAX_CONCURRENT_FOLDS
    )
    return np.stack([metrics for (metrics,) in fold_results], axis=1)


def cross_validate_forests(
    train: TrainingSet, configs: Sequence[Mapping]
) -> np.ndarray:
    """Cross-validate random forests. Each trial matches the forest that ``fit_forest`` trains on the same rows.

    A search on all rows fits each depth separately. A search limited by ``search_rows`` fits only the maximum depth
    and truncates the trees, so every depth reports the fit time of the deepest. The trees are identical as long as
    MLlib can process a whole level in one pass, and otherwise differ only in the random draws. If the table is too
    large for MLlib to refit the best configuration and the sample fits in one task, the trials run in parallel
    through ``forests_side_by_side`` instead.
    """
    examples = sample_search_examples(train)
    max_depth = max(map(depth_of, configs))

    def plan_batches(config: Mapping, held_out: int) -> list[TreeBatch]:
        depth = depth_of(config) if train.limits.search_rows is None else max_depth
        return mllib_trees.plan_forest_batches(
            train, examples, held_out, config["n_estimators"], depth
        )

    refit_uses_level_passes = mllib_trees.should_use_level_passes(
        train, get_all_examples(train), TreeBatch(NO_FOLD, max_depth, 1)
    )
    if refit_uses_level_passes and examples.tasks == 1:
        return _cross_validate(
            train, configs, plan_batches, partial(forests_side_by_side, train.seed)
        )
    return _cross_validate(
        train, configs, plan_batches, partial(mllib_trees.grow, train)
    )


def cross_validate_boosting(
    train: TrainingSet, configs: Sequence[Mapping]
) -> np.ndarray:
    """Cross-validate boosted trees, fitting once per fold, depth and learning rate with the largest ``n_estimators``.

    Training uses MLlib, and its fit time is assumed to be evenly split across boosting rounds. If ``search_rows``
    limits the sample to one task, MLlib has nothing to distribute, so the trials run in parallel through
    ``boost_side_by_side`` instead.
    """
    max_estimators = max(config["n_estimators"] for config in configs)
    fits_in_one_task = (
        train.limits.search_rows is not None
        and sample_search_examples(train).count() <= ROWS_PER_TASK
    )

    def plan_batches(config: Mapping, held_out: int) -> list[TreeBatch]:
        return [
            TreeBatch(
                held_out, depth_of(config), max_estimators, rate=config["learning_rate"]
            )
        ]

    fit_batches = (
        boost_side_by_side if fits_in_one_task else partial(mllib_trees.grow, train)
    )
    return _cross_validate(train, configs, plan_batches, fit_batches)
