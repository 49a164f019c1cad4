"""Cohort preprocessing: target validation, feature imputation and scaling, labelling and unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import DoubleType, FloatType, NumericType

from cohortscope.functions.columns import (
    binary_label,
    column,
    double_sql,
    fill_non_finite,
    finite_or_null,
    finite_sql,
    aliased_exprs,
    quoted,
)
from cohortscope.operators.quantiles import column_medians
from cohortscope.operators.reshape import melt_numbers, union_by_name


def require_columns(
    df: DataFrame, names: Sequence[str], role: str = "Required"
) -> None:
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"{role} column not found: {', '.join(missing)}. The table has: {', '.join(available)}"
        )


def split_by_type(
    df: DataFrame, features: Sequence[str]
) -> tuple[list[str], list[str]]:
    """Split features into numeric (including 0/1 flags) and categorical (all others), preserving order."""
    types = {field.name: field.dataType for field in df.schema}
    numeric = [name for name in features if isinstance(types[name], NumericType)]
    return numeric, [name for name in features if name not in numeric]


def filter_labelled(df: DataFrame, target: str) -> DataFrame:
    """Keep the rows whose target is 0 or 1, and cast the target to an integer."""
    require_columns(df, [target], "Target")
    is_numeric = isinstance(df.schema[target].dataType, NumericType)
    # Filter on the raw column, where its type allows, to enable predicate pushdown.
    has_valid_label = (
        column(target).isin(0, 1) if is_numeric else binary_label(target).isNotNull()
    )
    return df.where(has_valid_label).withColumn(target, binary_label(target))


def _count_missing(features: Sequence[str]) -> Column:
    values_sql = ", ".join(map(finite_sql, features))
    return expr(
        f"{len(features)} - size(array_compact(array({values_sql})))"
        if features
        else "0"
    )


def filter_complete_rows(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Keep the rows in which every feature is a finite number."""
    return df.where(
        " AND ".join(
            f"abs(double({quoted(name)})) < double('inf')" for name in features
        )
    )


def validate_target(df: DataFrame, features: Sequence[str], target: str) -> DataFrame:
    """Add ``status`` (ok, missing_label or bad_label), ``y_true`` and the missing feature count ``n_missing``."""
    require_columns(df, [target], "Target")
    label = binary_label(target)
    status = (
        when(label.isNotNull(), "ok")
        .when(column(target).isNull(), "missing_label")
        .otherwise("bad_label")
    )
    return df.withColumns(
        {"status": status, "y_true": label, "n_missing": _count_missing(features)}
    )


def class_values(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    label: int,
    id_columns: Sequence[str],
) -> DataFrame:
    """Unpivot one class into ``feature`` and ``value`` rows, dropping missing values rather than whole records."""
    class_df = filter_labelled(df, target).where(column(target) == label)
    features_df = class_df.selectExpr(
        *map(quoted, id_columns),
        *(f"{finite_sql(name)} AS {quoted(name)}" for name in features),
    )
    return features_df.unpivot(
        [column(name) for name in id_columns], None, "feature", "value"
    ).where("value IS NOT NULL")


def fill_missing(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    """Replace the null and non-finite values of each named feature; a fill value of None leaves nulls."""
    return df.withColumns(
        {
            name: fill_non_finite(name, fill_value)
            for name, fill_value in fill_values.items()
        }
    )


def median_fills(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    """Return each feature's imputation value: its exact median, or 0 if it has no values."""
    return {
        name: median or 0.0
        for name, median in zip(features, column_medians(df, features))
    }


def median_impute(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Impute missing values with exact medians and count them in ``n_filled``. Empty features stay null."""
    medians = dict(zip(features, column_medians(df, features)))
    imputable_features = [name for name in features if medians[name] is not None]
    return fill_missing(
        df.withColumn("n_filled", _count_missing(imputable_features)), medians
    )


def standardize(
    df: DataFrame, features: Sequence[str], fit_df: DataFrame | None = None
) -> DataFrame:
    """Impute missing values with medians, then scale to mean 0 and population standard deviation 1.

    Constant and empty features become 0. The statistics are computed on ``fit_df``, such as the
    training set, which defaults to ``df``.
    """
    fit_df = df if fit_df is None else fit_df
    fill_values = median_fills(fit_df, features)
    moments = (
        melt_numbers(fill_missing(fit_df, fill_values), features)
        .groupBy("feature_no")
        .agg(
            *aliased_exprs(
                mean="avg(value)",
                sd="IF(min(value) = max(value), 0D, stddev_pop(value))",
            )
        )
    )
    scaled_exprs = dict.fromkeys(features, "0D")
    for position, mean, sd in moments.collect():
        name = features[position]
        if sd > 0:
            imputed_sql = f"nvl({finite_sql(name)}, {double_sql(fill_values[name])})"
            scaled_exprs[name] = (
                f"({imputed_sql} - {double_sql(mean)}) / {double_sql(sd)}"
            )
    return df.withColumns({name: expr(sql) for name, sql in scaled_exprs.items()})


def rule_score_label(
    df: DataFrame, rules: Sequence[Column], min_score: int = 3
) -> DataFrame:
    """Add ``rule_score``, the number of matching rules, and ``rule_label``, 1 if that is at least ``min_score``.

    A rule that evaluates to null does not match. Also supports streaming DataFrames.
    """
    score = sum((when(rule, 1).otherwise(0) for rule in rules), lit(0))
    return df.withColumn("rule_score", score).withColumn(
        "rule_label", (col("rule_score") >= min_score).cast("int")
    )


def union_cohorts(
    cohorts: Mapping[str, DataFrame], column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Union cohorts by column name, keeping every row and recording its source in ``cohort``.

    ``column_mapping`` maps cohort-specific column names to the shared ones. Missing columns and
    non-finite numbers become null.
    """
    combined_df = union_by_name(
        df.withColumnsRenamed(dict(column_mapping or {})).select(
            lit(name).alias("cohort"), "*"
        )
        for name, df in cohorts.items()
    )
    float_cols = [
        field.name
        for field in combined_df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return combined_df.withColumns({name: finite_or_null(name) for name in float_cols})
