"""Hypothesis tests comparing features between classes 0 and 1. Missing values are dropped per feature, not per row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lit, row_number

from cohortscope.functions.columns import aliased_exprs
from cohortscope.functions.statistics import (
    chi_square_tail,
    reported_p_value,
    sample_variance,
    t_tail,
)
from cohortscope.operators.describe import level_counts
from cohortscope.operators.prepare import filter_labelled, split_by_type
from cohortscope.operators.reshape import feature_name, melt_numbers, union_by_name


def _with_p_value(tests_df: DataFrame, tail_sql: str) -> DataFrame:
    return tests_df.withColumn("p_value", expr(tail_sql)).withColumn(
        "p_value", expr(reported_p_value("p_value"))
    )


def welch_t_test(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's two-sided t-test (class 0 minus class 1) on features with at least two values per class.

    ``statistic``, ``dof`` and ``p_value`` are null when both classes are constant.
    """
    values = {label: f"IF(label = {label}, value, NULL)" for label in (0, 1)}
    moments = {
        **{f"n{label}": f"count({value})" for label, value in values.items()},
        **{f"mean{label}": f"avg({value})" for label, value in values.items()},
        **{f"var{label}": sample_variance(value) for label, value in values.items()},
    }
    values_df = melt_numbers(filter_labelled(df, target), features, by, target)
    moments_df = (
        values_df.groupBy(*by, "feature_no")
        .agg(*aliased_exprs(**moments))
        .where("n0 >= 2 AND n1 >= 2")
    )
    se_squared = "nullif(var0 / n0 + var1 / n1, 0D)"
    tests_df = moments_df.select(
        *by,
        feature_name(features),
        *moments,
        *aliased_exprs(
            statistic=f"(mean0 - mean1) / sqrt({se_squared})",
            dof=f"1 / (pow(var0 / n0 / {se_squared}, 2) / (n0 - 1) + pow(var1 / n1 / {se_squared}, 2) / (n1 - 1))",
        ),
    )
    return _with_p_value(tests_df, t_tail("statistic", "dof"))


def _class_level_counts(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> DataFrame:
    return level_counts(filter_labelled(df, target), features, target, by).where(
        "value IS NOT NULL"
    )


def contingency_table(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per class for every level of every feature, including rare levels."""
    return _class_level_counts(df, features, target, by).select(
        *by,
        feature_name(features),
        col("value").alias("category"),
        "n_class0",
        "n_class1",
    )


def chi_square_test(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test of independence, with Yates' correction for two-level features.

    With two classes the statistic is a sum over levels plus a term in the class totals, so a feature
    with millions of levels needs neither a window nor a join back to its marginal totals.
    """
    totals_df = (
        _class_level_counts(df, features, target, by)
        .groupBy(*by, "feature_no")
        .agg(
            *aliased_exprs(
                total="sum(n_rows)",
                dof="count(*) - 1",
                controls="double(sum(n_class0))",
                cases="double(sum(n_class1))",
                control_squares="sum(n_class0 / n_rows * n_class0)",
                case_squares="sum(n_class1 / n_rows * n_class1)",
                level="min(struct(n_rows, n_class0, n_class1))",
            )
        )
    )
    # Both classes give the same sum; use the smaller one to limit precision loss.
    sum_of_squares = "IF(cases < controls, case_squares - pow(cases, 2) / total, control_squares - pow(controls, 2) / total)"
    deviation = "abs(level.n_class1 * controls - level.n_class0 * cases) / total"
    yates_corrected = f"pow(greatest({deviation} - 0.5D, 0D), 2) * total / level.n_rows / (total - level.n_rows)"
    tests_df = totals_df.where("dof >= 1 AND controls > 0 AND cases > 0").select(
        *by,
        feature_name(features),
        *aliased_exprs(
            n_rows="total",
            dof="dof",
            statistic=f"IF(dof = 1, {yates_corrected}, greatest({sum_of_squares}, 0D)) * (total / controls) * (total / cases)",
        ),
    )
    return _with_p_value(tests_df, chi_square_tail("statistic", "dof"))


def ranked_group_tests(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Run Welch's t-test on numeric features and a chi-square test on the others, then rank by ascending p-value.

    There is no correction for multiple testing. P-values are compared at nine significant digits, so
    that ties are broken by feature name rather than by floating-point summation order.
    """
    numeric, categorical = split_by_type(df, features)
    tests_df = union_by_name(
        run_test(df, names, target, by)
        .where(lit(bool(names)))
        .select(
            *by, "feature", lit(test_name).alias("test_name"), "statistic", "p_value"
        )
        for test_name, run_test, names in (
            ("Welch t", welch_t_test, numeric),
            ("Chi-square", chi_square_test, categorical),
        )
    )
    p_value_order = expr(
        "IF(isnull(p_value), NULL, double(format_string('%.8e', p_value)))"
    ).asc_nulls_last()
    return tests_df.withColumn(
        "place",
        row_number().over(Window.partitionBy(*by).orderBy(p_value_order, "feature")),
    )
