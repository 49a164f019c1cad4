"""Per-group logistic regression, such as a model per site or a calibration per run.

Groups are counted first. Small groups are each solved within a task, after one shuffle. Large groups
are sharded and solved together by distributed Newton passes, so that no task ever holds more than
``MAX_GROUP_ROWS`` rows. Both paths converge to the same optimum.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr
from pyspark.sql.types import StructType

from cohortscope.functions.columns import column, finite_or_null, aliased_exprs
from cohortscope.models.newton import (
    Problem,
    fit_in_memory,
    fit_together,
    ridge_penalty,
    with_intercept,
)
from cohortscope.models.training_set import MAX_SHARD_ROWS, task_count_for_shards
from cohortscope.operators.arrays import (
    Block,
    Blocks,
    to_block_row,
    select_features,
    nan_medians,
    to_matrix,
)
from cohortscope.operators.ordering import with_row_number
from cohortscope.operators.prepare import filter_labelled
from cohortscope.operators.quantiles import exact_quantiles
from cohortscope.operators.reshape import (
    broadcast_if_small,
    feature_name,
    null_safe_join,
    melt_numbers,
    create_local_df,
    union_by_name,
)
from cohortscope.session import get_parallelism
from cohortscope.storage import materialize, write_scratch_table

MAX_GROUP_ROWS = 100_000

# Number of large groups solved at a time, which bounds the coefficients sent to each task.
GROUPS_PER_WAVE = 20_000

_SOLUTION = "coefficients array<double>"


class _Objective(NamedTuple):
    """The ridge penalty and the functions that map a group's class counts to per-class targets and weights."""

    ridge: float
    targets: Callable[[np.ndarray], np.ndarray]
    weights: Callable[[np.ndarray], np.ndarray]

    def problem(
        self, y: np.ndarray, x: np.ndarray, medians: np.ndarray, sizes: np.ndarray
    ) -> Problem:
        """Build a median-centred problem, in which missing values and constant features are exactly zero."""
        return Problem(
            with_intercept(np.nan_to_num(x - medians)),
            self.targets(sizes)[y],
            self.weights(sizes)[y],
        )


def platt_targets(sizes: np.ndarray) -> np.ndarray:
    """Return smoothed 0/1 targets, which keep the coefficients finite when the margins separate the classes."""
    return np.array([1 / (sizes[0] + 2), (sizes[1] + 1) / (sizes[1] + 2)])


def _uncentre_coefficients(solution: np.ndarray, medians: np.ndarray) -> list[float]:
    return [*(solution[:-1] + 0.0), solution[-1] - solution[:-1] @ medians]


def _fit_small_groups(
    rows: DataFrame, by: Sequence[str], cells: Sequence[str], objective: _Objective
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        y = group["_y"].to_numpy()
        x = to_matrix(group.select(cells).columns)
        medians = nan_medians(x)
        problem = objective.problem(y, x, medians, np.bincount(y))
        solution = fit_in_memory(problem, ridge_penalty(len(cells), objective.ridge))
        return (
            group.select(by)
            .slice(0, 1)
            .append_column(
                "coefficients", pa.array([_uncentre_coefficients(solution, medians)])
            )
        )

    schema = StructType(
        rows.select(*by).schema.fields + StructType.fromDDL(_SOLUTION).fields
    )
    return (
        rows.repartition(get_parallelism(rows.sparkSession), *by)
        .groupBy(*by)
        .applyInArrow(fit_group, schema)
    )


def _fit_wave(
    rows: DataFrame, groups_df: DataFrame, cells: Sequence[str], objective: _Objective
) -> DataFrame:
    """Fit one wave of large groups, identified by the ``fit`` column in both ``rows`` and ``groups_df``."""
    spark = rows.sparkSession
    class_counts = np.array(
        sorted(groups_df.select("fit", "n_neg", "n_pos").collect())
    )[:, 1:]
    medians = np.zeros((len(class_counts), len(cells)))
    quantiles = exact_quantiles(
        melt_numbers(rows, cells, ["fit"]), ["fit", "feature_no"], {"median": 0.5}
    ).toArrow()
    medians[quantiles["fit"].to_numpy(), quantiles["feature_no"].to_numpy()] = (
        quantiles["median"].to_numpy()
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        keys = {name: shard[name][0].as_py() for name in ("fit", "shard")}
        arrays = {
            "y": shard["_y"].to_numpy(),
            "x": to_matrix(shard.select(cells).columns),
        }
        return pa.Table.from_batches([to_block_row(keys | arrays)])

    def build_problems(shard: Block, fit_ids: Collection[int]):
        if shard.fit in fit_ids:
            yield shard.fit, objective.problem(
                shard.y, shard.x, medians[shard.fit], class_counts[shard.fit]
            )

    n_tasks = task_count_for_shards(
        spark, int(np.ceil(class_counts.sum(axis=1) / MAX_SHARD_ROWS).sum())
    )
    grouped = rows.repartition(n_tasks, "fit", "shard").groupBy("fit", "shard")
    with Blocks(
        grouped.applyInArrow(pack_shard, "fit int, shard int, y binary, x binary"),
        n_tasks,
    ).cached() as shards:
        solutions = fit_together(
            shards,
            build_problems,
            len(class_counts),
            ridge_penalty(len(cells), objective.ridge),
        )
    records = (
        {"fit": fit_id, "coefficients": _uncentre_coefficients(coefs, medians[fit_id])}
        for fit_id, (coefs, _) in enumerate(solutions)
    )
    return materialize(
        groups_df.join(create_local_df(spark, records, f"fit int, {_SOLUTION}"), "fit")
    )


def _fit_large_groups(
    rows: DataFrame,
    groups_df: DataFrame,
    n_groups: int,
    by: Sequence[str],
    cells: Sequence[str],
    objective: _Objective,
) -> DataFrame:
    numbered_df = with_row_number(
        groups_df, [], [column(name) for name in by], "number"
    )
    numbered_df = materialize(
        numbered_df.select(
            "*",
            *aliased_exprs(
                wave=f"int((number - 1) div {GROUPS_PER_WAVE})",
                fit=f"int((number - 1) % {GROUPS_PER_WAVE})",
            ),
        )
    )
    # Hash the row position so that duplicates are also spread evenly. Write the assignment out to keep it stable.
    shard_expr = f"int(pmod(xxhash64(monotonically_increasing_id()), ceil((n_neg + n_pos) / {MAX_SHARD_ROWS})))"
    joined_df = null_safe_join(rows, broadcast_if_small(numbered_df, n_groups), by)
    sharded_df = joined_df.select(
        "fit", *aliased_exprs(shard=shard_expr), "_y", *cells, "wave"
    )
    sharded_df = write_scratch_table(sharded_df, "large-groups", ["wave"])
    return union_by_name(
        _fit_wave(
            sharded_df.where(f"wave = {wave}"),
            numbered_df.where(f"wave = {wave}"),
            cells,
            objective,
        )
        for wave in range(math.ceil(n_groups / GROUPS_PER_WAVE))
    ).drop("number", "wave", "fit")


def _fit_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    objective: _Objective,
):
    """Fit each group with both classes. Return class counts, whether any feature ``varies``, and ``coefficients``."""
    by = list(by)
    feature_cols = [f"_x{position}" for position in range(len(features))]
    rows = select_features(
        filter_labelled(df, target).withColumn("_y", column(target)),
        features,
        [*by, "_y"],
    )
    counts_df = rows.groupBy(*by).agg(
        *aliased_exprs(
            n_neg="count_if(_y = 0)",
            n_pos="count_if(_y = 1)",
            varies=" OR ".join(f"min({name}) < max({name})" for name in feature_cols),
        )
    )
    groups_df = materialize(counts_df.where("n_neg > 0 AND n_pos > 0"))
    is_large = expr(f"n_neg + n_pos > {MAX_GROUP_ROWS}")
    n_groups, n_large = groups_df.agg(count("*"), count_if(is_large)).first()

    small_df = broadcast_if_small(groups_df.where(~is_large), n_groups)
    fits_df = null_safe_join(
        _fit_small_groups(
            null_safe_join(rows, small_df, by, "left_semi"), by, feature_cols, objective
        ),
        small_df,
        by,
    )
    if n_large:
        fits_df = fits_df.unionByName(
            _fit_large_groups(
                rows, groups_df.where(is_large), n_large, by, feature_cols, objective
            )
        )
    return fits_df


def logistic_per_group(
    df: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    target: str,
    c: float = 1.0,
) -> DataFrame:
    """Fit a class-balanced L2 logistic regression for each group with both classes, returning one row per ``term``.

    Missing values are imputed with the group's exact medians.
    """
    objective = _Objective(
        1 / c,
        lambda sizes: np.array([0.0, 1.0]),
        lambda sizes: sizes.sum() / (2 * sizes),
    )
    terms_df = _fit_per_group(df, by, features, target, objective).selectExpr(
        *by,
        "n_neg + n_pos AS n_rows",
        "posexplode(coefficients) AS (feature_no, coefficient)",
    )
    return terms_df.select(
        *by,
        feature_name([*features, "intercept"], alias="term"),
        "n_rows",
        "coefficient",
    )


def platt_per_group(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit Platt scaling from ``margin`` to ``y_true``, returning each group's ``slope`` and ``intercept``.

    Groups without both classes and two distinct finite margins are omitted.
    """
    objective = _Objective(0.0, platt_targets, lambda sizes: np.ones(2))
    fits_df = _fit_per_group(
        scored_df.where(finite_or_null("margin").isNotNull()),
        by,
        ["margin"],
        "y_true",
        objective,
    )
    return fits_df.where("varies").selectExpr(
        *by,
        "n_pos",
        "n_neg",
        "coefficients[0] AS slope",
        "coefficients[1] AS intercept",
    )
