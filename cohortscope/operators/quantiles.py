"""Exact quantiles without a full sort, and approximate quantiles in a single pass.

Values are counted in narrow buckets (their leading 13 bits, keyed by the ``band`` column), which
reduces any number of rows to a few thousand before the shuffle. Cumulative counts identify the bucket
that holds each target rank. Lab values have few significant digits, so that bucket usually holds one
distinct value and one scan is enough. Otherwise a second scan sorts the values in just those buckets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cohortscope.functions.columns import double_sql, aliased_exprs
from cohortscope.operators.ordering import OrderedGroups
from cohortscope.operators.reshape import (
    broadcast_if_small,
    feature_name,
    feature_numbers,
    null_safe_join,
    melt_numbers,
)
from cohortscope.storage import materialize

QUARTILES = {"low": 0, "q25": 0.25, "q50": 0.5, "q75": 0.75, "high": 1}

# Veltkamp splitting rounds a double to its leading bits and preserves order; the clamp avoids overflow.
# Doubles with trailing zero bits collide in Spark's hash maps, so buckets are keyed by a one-to-one hash instead.
_CLAMPED = "least(greatest(value, -1E290D), 1E290D)"
_SCALED = f"{_CLAMPED} * {double_sql(2**40 + 1)}"
_BUCKET_EXPR = f"xxhash64({_SCALED} - ({_SCALED} - {_CLAMPED}))"


def _quantile_position_sql(quantile: float) -> str:
    return f"(n_values - 1) * {double_sql(quantile)}"


def _locate_rank_buckets(
    bucketed_df: DataFrame, by: Sequence[str], quantiles: Sequence[float]
) -> DataFrame:
    """Find each target ``rank``'s bucket and ``offset``, plus its ``value`` if the bucket's bounds determine it."""
    buckets = bucketed_df.groupBy(*by, "band").agg(
        *aliased_exprs(n="count(*)", low="min(value)", high="max(value)")
    )
    window = Window.partitionBy(*by).orderBy("low")
    ranks = ", ".join(
        f"floor({_quantile_position_sql(q)}), ceil({_quantile_position_sql(q)})"
        for q in quantiles
    )
    return (
        buckets.withColumns(
            {
                "upto": F.sum("n").over(
                    window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
                ),
                "n_values": F.sum("n").over(
                    window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
            }
        )
        .selectExpr("*", f"explode(array_distinct(array({ranks}))) AS rank")
        .selectExpr("*", "rank - (upto - n) AS offset")
        .where("offset BETWEEN 0 AND n - 1")
        .select(
            *by,
            "n_values",
            "rank",
            "band",
            "offset",
            *aliased_exprs(
                value="CASE WHEN low = high OR offset = 0 THEN low WHEN offset = n - 1 THEN high END"
            ),
        )
    )


def _search_buckets(
    bucketed_df: DataFrame, target_ranks: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Find the ``value`` at each target offset by sorting the distinct values in its bucket."""
    keys = [*by, "band"]
    counts = materialize(
        null_safe_join(bucketed_df, target_ranks, keys, "left_semi")
        .groupBy(*keys, "value")
        .count()
    )
    ordered = OrderedGroups.plan(counts, keys, [col("value")]).with_running_sums(
        {"upto": col("count")}
    )
    resolved = null_safe_join(ordered.result(), target_ranks, keys).where(
        "offset BETWEEN upto - count AND upto - 1"
    )
    return resolved.drop("upto", "count")


def exact_quantiles(
    values: DataFrame, by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the ``value`` column, which must be finite or null.

    Returns ``by``, ``n_values`` and a column per entry of ``quantiles`` for each group that has values.
    """
    bucketed_df = values.where("value IS NOT NULL").select(
        *by, "value", *aliased_exprs(band=_BUCKET_EXPR)
    )
    ranks = materialize(_locate_rank_buckets(bucketed_df, by, list(quantiles.values())))
    unresolved = ranks.where("value IS NULL").drop("value")
    if not unresolved.isEmpty():
        resolved = _search_buckets(
            bucketed_df, broadcast_if_small(unresolved, unresolved.count()), by
        )
        ranks = materialize(ranks.where("value IS NOT NULL").unionByName(resolved))

    def interpolate_sql(quantile: float) -> str:
        position = _quantile_position_sql(quantile)
        lower, upper = (
            f"max(IF(rank = {round_fn}({position}), value, NULL))"
            for round_fn in ("floor", "ceil")
        )
        fraction = f"({position} - floor({position}))"
        return f"IF({lower} = {upper}, {lower}, {lower} * (1 - {fraction}) + {upper} * {fraction})"

    return ranks.groupBy(*by, "n_values").agg(
        *aliased_exprs(**{name: interpolate_sql(q) for name, q in quantiles.items()})
    )


def column_medians(df: DataFrame, features: Sequence[str]) -> list[float | None]:
    """Return the exact median of each feature's finite values, or None if it has none."""
    medians = exact_quantiles(
        melt_numbers(df, features), ["feature_no"], {"median": 0.5}
    )
    median_by_position = dict(medians.select("feature_no", "median").collect())
    return [median_by_position.get(position) for position in range(len(features))]


def _melt_non_null(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    return melt_numbers(df, features, target=target).where("value IS NOT NULL")


def _explode_subsets(df: DataFrame) -> DataFrame:
    """Emit each row for subset 0 (all rows) and, if it has a ``label``, for subset 1 or 2 (its class)."""
    return df.selectExpr("*", "explode(array(0, label + 1)) AS subset_no").where(
        "subset_no IS NOT NULL"
    )


def _complete_subsets(statistics: DataFrame, features: Sequence[str]) -> DataFrame:
    subsets = feature_numbers(statistics.sparkSession, features).selectExpr(
        "feature_no",
        "posexplode(array('all', 'class0', 'class1')) AS (subset_no, subset)",
    )
    complete = subsets.join(
        broadcast(statistics), ["feature_no", "subset_no"], "left"
    ).fillna(0, ["n_values"])
    return complete.select(feature_name(features), "*").drop("feature_no", "subset_no")


def subset_quartiles(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Compute exact ``QUARTILES`` per ``feature_no`` and ``subset_no`` (0 for all rows, 1 and 2 for the classes).

    This small result is all that medians, histograms and imputation need, so a profile computes it once.
    """
    quartiles = exact_quantiles(
        _explode_subsets(_melt_non_null(df, features, target)),
        ["feature_no", "subset_no"],
        QUARTILES,
    )
    return df.sparkSession.createDataFrame(quartiles.toArrow(), quartiles.schema)


def feature_medians(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Return the exact median of each feature in the subsets ``all``, ``class0`` and ``class1``.

    Pass the result of ``subset_quartiles`` as ``quartiles`` to avoid recomputing it.
    """
    quartiles = (
        subset_quartiles(df, features, target) if quartiles is None else quartiles
    )
    medians = quartiles.selectExpr(
        "feature_no", "subset_no", "n_values", "q50 AS median_value"
    )
    return _complete_subsets(medians, features)


def approx_feature_quartiles(
    df: DataFrame, features: Sequence[str], target: str, k: int = 8192
) -> DataFrame:
    """Compute the exact min and max and approximate quartiles per feature and subset, always in one scan.

    A KLL sketch (Karnin et al. 2016) is built per class, and these are merged into the overall sketch.
    At the default size ``k`` the rank error is under 0.04%, with 99% confidence.
    """
    class_sketches = (
        _melt_non_null(df, features, target)
        .groupBy("feature_no", "label")
        .agg(
            *aliased_exprs(
                n="count(*)",
                low="min(value)",
                high="max(value)",
                sketch=f"kll_sketch_agg_double(value, {int(k)})",
            )
        )
    )
    subset_stats = (
        _explode_subsets(class_sketches)
        .groupBy("feature_no", "subset_no")
        .agg(
            *aliased_exprs(
                n_values="sum(n)",
                min_value="min(low)",
                quartiles=f"kll_sketch_get_quantile_double(kll_merge_agg_double(sketch, {int(k)}), array(0.25D, 0.5D, 0.75D))",
                max_value="max(high)",
            )
        )
    )
    return _complete_subsets(subset_stats, features).selectExpr(
        "feature",
        "subset",
        "n_values",
        "min_value",
        "quartiles[0] AS q25",
        "quartiles[1] AS q50",
        "quartiles[2] AS q75",
        "max_value",
    )
