"""Descriptive statistics of a cohort's features, overall and by class.

Every operator scans the table once for all its features, and partial aggregation prevents large
groups from causing skew. Null, NaN and infinite values count as missing; strings are compared exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    when,
)
from pyspark.sql.types import BooleanType

from cohortscope.functions.columns import (
    finite_sql,
    aliased_exprs,
    quoted,
    string_array_literal,
    to_number_sql,
)
from cohortscope.functions.statistics import percent, sample_variance
from cohortscope.operators.prepare import require_columns, split_by_type
from cohortscope.operators.reshape import (
    feature_name,
    feature_numbers,
    melt_numbers,
    melt_text,
    create_local_df,
    union_by_name,
)

NUMERIC_STATISTICS = ("mean_all", "sd_all", "mean_0", "sd_0", "mean_1", "sd_1")
BINARY_STATISTICS = ("ones_pct_all", "ones_pct_0", "ones_pct_1")
CATEGORICAL_STATISTICS = ("top_category", "top_pct")

_IS_BINARY = "count(value) <= 2 AND count(flag) = count(value)"


def describe_numeric(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the missing percentage, plus the mean and sample standard deviation overall and per class."""
    statistics = {"missing_pct": percent("count(*) - count(value)", "count(*)")}
    for suffix in ("all", "0", "1"):
        value = "value" if suffix == "all" else f"IF(label = {suffix}, value, NULL)"
        statistics[f"mean_{suffix}"] = f"avg({value})"
        statistics[f"sd_{suffix}"] = f"sqrt({sample_variance(value)})"
    stats_df = (
        melt_numbers(df, features, by, target)
        .groupBy(*by, "feature_no")
        .agg(*aliased_exprs(**statistics))
    )
    return stats_df.select(*by, feature_name(features), *statistics)


def level_counts(
    df: DataFrame, features: Sequence[str], target: str | None, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_class0`` and ``n_class1`` per group, ``feature_no`` and string ``value``, including null."""
    label = "label" if target else "NULL"
    return (
        melt_text(df, features, by, target)
        .groupBy(*by, "feature_no", "value")
        .agg(
            *aliased_exprs(
                n_rows="count(*)",
                n_class0=f"count_if({label} = 0)",
                n_class1=f"count_if({label} = 1)",
            )
        )
    )


def _level_counts_with_flag(
    df: DataFrame, features: Sequence[str], target: str | None, by: Sequence[str] = ()
) -> DataFrame:
    """Return level counts with each level parsed as a 0/1 ``flag``, or null if it is neither.

    Boolean columns are converted; the string 'true' is not.
    """
    boolean_indices = [
        index
        for index, name in enumerate(features)
        if df.schema[name].dataType == BooleanType()
    ]
    boolean_flag = when(
        col("feature_no").isin(boolean_indices), expr("double(value = 'true')")
    )
    levels_df = level_counts(df, features, target, by).withColumn(
        "flag", boolean_flag.otherwise(expr(to_number_sql("value")))
    )
    return levels_df.withColumn("flag", expr("IF(flag IN (0, 1), int(flag), NULL)"))


def _describe_levels(
    df: DataFrame, features: Sequence[str], target: str | None, by: Sequence[str]
) -> DataFrame:
    """Compute all statistics for non-numeric features. Spark prunes the columns that callers do not select."""

    def count_where(condition: str, count_col: str = "n_rows") -> str:
        return f"sum(IF({condition}, {count_col}, 0))"

    mode_sql = "min(IF(isnull(value), NULL, struct(-n_rows AS rarity, value)))"
    binary_stats = {
        name: percent(
            count_where("flag = 1", count_col),
            count_where("isnotnull(flag)", count_col),
        )
        for name, count_col in zip(
            BINARY_STATISTICS, ("n_rows", "n_class0", "n_class1")
        )
    }
    stats_df = (
        _level_counts_with_flag(df, features, target, by)
        .groupBy(*by, "feature_no")
        .agg(
            *aliased_exprs(
                is_binary=_IS_BINARY,
                missing_pct=percent(count_where("isnull(value)"), "sum(n_rows)"),
                unflagged_pct=percent(count_where("isnull(flag)"), "sum(n_rows)"),
                top_category=f"nvl({mode_sql}.value, '')",
                top_pct=percent("max(IF(isnull(value), 0, n_rows))", "sum(n_rows)"),
                **binary_stats,
            )
        )
    )
    return stats_df.withColumn("feature", feature_name(features))


def describe_binary(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the percentage of ones overall and per class. Values that do not parse as 0 or 1 count as missing."""
    stats_df = _describe_levels(df, features, target, by)
    return stats_df.select(
        *by, "feature", col("unflagged_pct").alias("missing_pct"), *BINARY_STATISTICS
    )


def describe_categorical(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each feature's mode and its percentage of all rows.

    Ties go to the lowest value. An all-null feature gets '' and 0.
    """
    return _describe_levels(df, features, None, by).select(
        *by, "feature", "missing_pct", *CATEGORICAL_STATISTICS
    )


def describe_table(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Build a summary table with each feature's ``kind`` and the statistics for that kind."""
    require_columns(df, [target], "Target")
    numeric, non_numeric = split_by_type(df, features)
    numeric_df = describe_numeric(df, numeric, target, by).withColumn(
        "kind", lit("numeric")
    )
    non_numeric_df = _describe_levels(df, non_numeric, target, by).select(
        *by,
        "feature",
        "missing_pct",
        *aliased_exprs(
            kind="IF(is_binary, 'binary', 'categorical')",
            **{name: f"IF(is_binary, {name}, NULL)" for name in BINARY_STATISTICS},
            **{name: f"IF(is_binary, NULL, {name})" for name in CATEGORICAL_STATISTICS},
        ),
    )
    # A constant false filter lets Spark skip the scan when the table has no features of that kind.
    summary_df = union_by_name(
        [
            numeric_df.where(lit(bool(numeric))),
            non_numeric_df.where(lit(bool(non_numeric))),
        ]
    )
    if not by:
        # List every feature even for an empty cohort. Non-numeric columns without values default to binary.
        default_kinds = (
            {"feature": name, "blank": "numeric" if name in numeric else "binary"}
            for name in features
        )
        summary_df = create_local_df(
            df.sparkSession, default_kinds, "feature string, blank string"
        ).join(summary_df, "feature", "left")
        summary_df = summary_df.withColumn("kind", coalesce("kind", "blank"))
    return summary_df.select(
        *by,
        "feature",
        "kind",
        "missing_pct",
        *NUMERIC_STATISTICS,
        *BINARY_STATISTICS,
        *CATEGORICAL_STATISTICS,
    )


def column_roles(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's role based on its data type, its exact distinct count, and whether all values are 0 or 1."""
    numeric, non_numeric = split_by_type(df, features)
    numeric_levels_df = (
        melt_numbers(df, numeric)
        .distinct()
        .selectExpr("*", "IF(value IN (0, 1), 1, NULL) AS flag")
    )

    def summarise_levels(
        levels_df: DataFrame, names: Sequence[str], role: str
    ) -> DataFrame:
        all_features_df = union_by_name(
            [levels_df, feature_numbers(df.sparkSession, names)]
        )
        counts_df = all_features_df.groupBy("feature_no").agg(
            *aliased_exprs(n_distinct="count(value)", binary_like=_IS_BINARY)
        )
        return counts_df.select(
            feature_name(names),
            lit(role).alias("column_role"),
            "n_distinct",
            "binary_like",
        )

    roles_df = union_by_name(
        [
            summarise_levels(numeric_levels_df, numeric, "numeric"),
            summarise_levels(
                _level_counts_with_flag(df, non_numeric, None),
                non_numeric,
                "categorical",
            ),
        ]
    )
    column_no = (
        array_position(string_array_literal(features), col("feature"))
        .cast("int")
        .alias("column_no")
    )
    return roles_df.select(
        "feature", column_no, "column_role", "n_distinct", "binary_like"
    )


def missingness_and_sparsity(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Count missing values in the features and target, and zeros in numeric features, with percentages of all rows.

    ``place`` ranks the columns by descending missing count.
    """
    require_columns(df, [target], "Target")
    names = [*features, target]
    numeric, _ = split_by_type(df, names)

    def counts_sql(name: str) -> str:
        value_sql = finite_sql(name) if name in numeric else quoted(name)
        zero_count_sql = (
            f"count_if({quoted(name)} = 0)"
            if name in numeric and name != target
            else "bigint(NULL)"
        )
        return f"struct(count(*) - count({value_sql}) AS n_missing, {zero_count_sql} AS n_zero)"

    counts_df = df.agg(
        *aliased_exprs(
            n_rows="count(*)", counters=f"array({', '.join(map(counts_sql, names))})"
        )
    )
    stats_df = counts_df.selectExpr(
        "n_rows", "posexplode(counters) AS (feature_no, counts)"
    ).select(
        feature_name(names, alias="column_name"),
        *aliased_exprs(
            n_missing="counts.n_missing",
            missing_pct=percent("counts.n_missing", "n_rows"),
            n_zero="counts.n_zero",
            zero_pct=percent("counts.n_zero", "n_rows"),
        ),
    )
    return stats_df.withColumn(
        "place", row_number().over(Window.orderBy(desc("n_missing"), "column_name"))
    )


def approx_category_profile(
    df: DataFrame, features: Sequence[str], tracked_levels: int = 20_000
) -> DataFrame:
    """Estimate the cardinality and mode of string features using sketches, without shuffling the values.

    ``n_levels`` has a standard error under 1%. The error in ``top_count`` is at most about
    ``3.5 / tracked_levels`` times the feature's non-null count.
    """
    values_df = melt_text(df, features).where("value IS NOT NULL")
    sketches_df = values_df.groupBy("feature_no").agg(
        *aliased_exprs(
            n_values="count(*)",
            n_levels="hll_sketch_estimate(hll_sketch_agg(xxhash64(value), 14))",
            top=f"get(approx_top_k(value, 1, {int(tracked_levels)}), 0)",
            some_value="min(value)",
        )
    )
    # The sketch returns no item when no frequency exceeds its error bound, so any value is a valid fallback.
    return (
        feature_numbers(df.sparkSession, features)
        .join(broadcast(sketches_df), "feature_no", "left")
        .select(
            feature_name(features),
            *aliased_exprs(
                n_values="nvl(n_values, 0)",
                n_levels="nvl(n_levels, 0)",
                top_category="coalesce(top.item, some_value, '')",
                top_count="coalesce(top.count, bigint(isnotnull(some_value)))",
            ),
        )
    )
