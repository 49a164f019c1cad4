"""Pearson correlations using pairwise-complete observations.

With SQL aggregates, d features need d * (d + 1) / 2 separate accumulators per row. Instead, the moments
of all pairs are computed with four matrix products per Arrow batch, merged within each task, and
then aggregated across tasks by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr

from cohortscope.functions.columns import aliased_exprs
from cohortscope.operators.arrays import select_features, nan_medians, to_matrix
from cohortscope.operators.reshape import feature_name, feature_numbers

# Recompute a sum of squares directly if cancellation reduces it below this fraction of the raw sum.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry (a, b) describes feature a on the rows where feature b is also present."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _batch_moments(x: np.ndarray) -> _Moments:
    present, medians = ~np.isnan(x), nan_medians(x)
    shifted = np.where(present, x - medians, 0.0)
    mask = present.astype(float)
    n = mask.T @ mask
    sums = shifted.T @ mask
    raw_squares = (shifted * shifted).T @ mask
    offset = sums / np.maximum(n, 1)
    mean = medians[:, None] + offset
    squares = raw_squares - sums * offset
    products = shifted.T @ shifted - sums * offset.T
    for a, b in np.argwhere(squares < _CANCELLATION_THRESHOLD * raw_squares):
        pair = x[present[:, a] & present[:, b]][:, [a, b]]
        shifted_pair = pair - pair[0]
        centred = shifted_pair - shifted_pair.mean(axis=0)
        mean[a, b] = pair[0, 0] + shifted_pair[:, 0].mean()
        squares[a, b], products[a, b] = centred[:, 0] @ centred
        products[b, a] = products[a, b]
    return _Moments(n, np.where(n > 0, mean, 0.0), squares, products)


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge moments with the pairwise update of Chan, Golub and LeVeque (1983).

    A constant feature keeps exactly zero variance.
    """
    n = first.n + second.n
    weight = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    weighted_delta = delta * first.n * weight
    return _Moments(
        n,
        first.mean + delta * weight,
        first.squares + second.squares + weighted_delta * delta,
        first.products + second.products + weighted_delta * delta.T,
    )


def _task_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partials = (_batch_moments(to_matrix(batch.columns)) for batch in batches)
    first = next(partials, None)
    if first is None:
        return
    total = reduce(_merge_moments, partials, first)
    a, b = np.nonzero(np.triu(total.n))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": total.n[a, b].astype(np.int64),
            "mean_a": total.mean[a, b],
            "mean_b": total.mean[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    )


def correlation_matrix(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``pearson_r`` for every ordered feature pair.

    ``pearson_r`` is null if either feature is constant on the rows where both are present.
    """
    moments_df = select_features(df, features).mapInArrow(
        _task_moments,
        "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double",
    )
    # Centre each task's means on those of the largest task to avoid catastrophic cancellation in the merge.
    largest_first = Window.partitionBy("a", "b").orderBy(desc("n"))
    deltas_df = moments_df.withColumns(
        {
            f"gap_{side}": col(f"mean_{side}")
            - F.first(f"mean_{side}").over(largest_first)
            for side in "ab"
        }
    )

    def pooled_sql(moment: str, x: str, y: str) -> str:
        return f"sum({moment} + n * gap_{x} * gap_{y}) - sum(n * gap_{x}) * sum(n * gap_{y}) / sum(n)"

    denominator = f"sqrt({pooled_sql('squares_a', 'a', 'a')}) * sqrt({pooled_sql('squares_b', 'b', 'b')})"
    correlations_df = deltas_df.groupBy("a", "b").agg(
        *aliased_exprs(
            n_rows="sum(n)",
            r=f"try_divide({pooled_sql('products', 'a', 'b')}, {denominator})",
        )
    )
    all_pairs_df = feature_numbers(df.sparkSession, features).selectExpr(
        "feature_no", f"explode(sequence(0, {len(features) - 1})) AS other_no"
    )
    join_condition = expr(
        "a = least(feature_no, other_no) AND b = greatest(feature_no, other_no)"
    )
    return all_pairs_df.join(broadcast(correlations_df), join_condition, "left").select(
        feature_name(features, alias="feature_a"),
        feature_name(features, "other_no", "feature_b"),
        *aliased_exprs(
            n_rows="nvl(n_rows, 0)", pearson_r="IF(a = b OR abs(r) > 1, sign(r), r)"
        ),
    )
