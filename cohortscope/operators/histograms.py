"""Equal-width histograms with automatic bin count selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from cohortscope.functions.binning import left_closed_bin
from cohortscope.functions.columns import aliased_exprs
from cohortscope.operators.prepare import filter_labelled
from cohortscope.operators.quantiles import QUARTILES, exact_quantiles
from cohortscope.operators.reshape import feature_name, melt_numbers

CLASS_HISTOGRAM_FEATURES = 6

# Sturges' rule, ceil(log2 n) + 1, using integer arithmetic so that powers of two are exact.
_STURGES = "length(bin(n_values - 1)) + 1"
# The Freedman-Diaconis rule, capped at 2 sqrt(n) so that an outlier cannot produce an unbounded bin count.
_FREEDMAN_DIACONIS = "ceil(least(2 * sqrt(n_values), try_divide((high - low) * cbrt(n_values), 2 * (q75 - q25))))"


def _build_histograms(
    values_df: DataFrame, keys: Sequence[str], stats_df: DataFrame | None
) -> DataFrame:
    """Build a histogram of ``value`` for each combination of ``keys``.

    The keys identify a feature and optionally a class, so the bin specifications are small enough to broadcast.
    """
    stats_df = (
        exact_quantiles(values_df, keys, QUARTILES) if stats_df is None else stats_df
    )
    bin_specs_df = stats_df.select(
        *keys,
        *aliased_exprs(
            bins=f"IF(low = high, 1, int(greatest({_STURGES}, {_FREEDMAN_DIACONIS})))",
            start="IF(low = high, low - 0.5D, low)",
            stop="IF(low = high, high + 0.5D, high)",
        ),
    ).withColumn("width", expr("(stop - start) / bins"))

    bin_no = (
        f"IF(width = 0, bins - 1, {left_closed_bin('value', 'start', 'width', 'bins')})"
    )
    joined_df = values_df.where("value IS NOT NULL").join(
        broadcast(bin_specs_df), list(keys)
    )
    counts_df = joined_df.groupBy(*keys, *aliased_exprs(bin_no=bin_no)).count()
    bins_df = bin_specs_df.selectExpr("*", "explode(sequence(0, bins - 1)) AS bin_no")
    return bins_df.join(counts_df, [*keys, "bin_no"], "left").select(
        *keys,
        "bin_no",
        *aliased_exprs(
            low_edge="start + bin_no * width",
            high_edge="IF(bin_no = bins - 1, stop, start + (bin_no + 1) * width)",
            n_values="nvl(count, 0)",
        ),
    )


def auto_histogram(
    df: DataFrame, features: Sequence[str], quartiles: DataFrame | None = None
) -> DataFrame:
    """Return all histogram bins for each non-empty feature. Bins are left-closed; the last includes both edges.

    Pass the features' ``subset_quartiles`` if they have already been computed.
    """
    stats_df = None if quartiles is None else quartiles.where("subset_no = 0")
    bins_df = _build_histograms(melt_numbers(df, features), ["feature_no"], stats_df)
    return bins_df.select(feature_name(features), "*").drop("feature_no")


def class_histogram(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    max_features: int = CLASS_HISTOGRAM_FEATURES,
    quartiles: DataFrame | None = None,
) -> DataFrame:
    """Compute ``auto_histogram`` per class for the first ``max_features`` features. Each class has its own bin edges."""
    selected, stats_df = features[:max_features], None
    if quartiles is not None:
        stats_df = quartiles.selectExpr("*", "subset_no - 1 AS label").where(
            f"label >= 0 AND feature_no < {len(selected)}"
        )
    bins_df = _build_histograms(
        melt_numbers(filter_labelled(df, target), selected, target=target),
        ["feature_no", "label"],
        stats_df,
    )
    return (
        bins_df.select(feature_name(selected), "*")
        .drop("feature_no")
        .withColumnRenamed("label", target)
    )
