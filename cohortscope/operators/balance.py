"""Class balance metrics for a cohort, and checks for whether it needs oversampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from cohortscope.functions.columns import column, double_sql, aliased_exprs, quoted
from cohortscope.functions.statistics import binary_entropy
from cohortscope.operators.prepare import filter_labelled, require_columns

# Training oversamples a cohort if its minority class is below this percentage of its majority class...
IMBALANCE_THRESHOLD = 40.0
# ...or if its label entropy, in bits, is below this value.
ENTROPY_THRESHOLD = 0.65


def class_counts(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Count rows as ``n_rows`` per group and target value, including null."""
    require_columns(df, [target], "Target")
    return df.groupBy(*by, column(target)).agg(count("*").alias("n_rows"))


def class_distribution(df: DataFrame, target: str) -> DataFrame:
    """Return the row count and percentage per target value. Unlabelled rows count only towards the denominator."""
    counts_df = class_counts(df, target).where(column(target).isNotNull())
    return counts_df.withColumn(
        "pct", 100.0 * col("n_rows") / df.select(count("*")).scalar()
    )


def class_balance_from_counts(
    counts_df: DataFrame, target: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``class_balance`` from the output of ``class_counts``."""
    size = f"IF(isnull({quoted(target)}), NULL, n_rows)"
    return counts_df.groupBy(*by).agg(
        *aliased_exprs(
            n_samples="nvl(sum(n_rows), 0)",
            n_labelled=f"nvl(sum({size}), 0)",
            n_classes=f"int(count({size}))",
            imbalance_ratio=f"min({size}) / max({size})",
            entropy_bits=f"IF(count({size}) = 1, 0D, log2(sum({size})) - sum({size} * log2({size})) / sum({size}))",
        )
    )


def class_balance(df: DataFrame, target: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute sample counts, the minority-to-majority ratio and label entropy. Any non-null target value is a class."""
    return class_balance_from_counts(class_counts(df, target, by), target, by)


def flag_imbalanced_groups(
    df: DataFrame,
    target: str,
    by: Sequence[str] = (),
    imbalance_below: float = IMBALANCE_THRESHOLD,
    entropy_below: float = ENTROPY_THRESHOLD,
) -> DataFrame:
    """Set ``resample`` for groups in which classes 0 and 1 are imbalanced. Both thresholds are exclusive."""
    counts_df = (
        filter_labelled(df, target)
        .groupBy(*by)
        .agg(*aliased_exprs(n_rows="count(*)", cases=f"sum({quoted(target)})"))
    )
    metrics_df = counts_df.select(
        *by,
        "n_rows",
        *aliased_exprs(
            positive_share="cases / n_rows",
            imbalance_pct="100D * least(cases, n_rows - cases) / greatest(cases, n_rows - cases)",
            entropy_bits=binary_entropy("cases / n_rows"),
        ),
    )
    is_imbalanced = f"imbalance_pct < {double_sql(imbalance_below)} OR entropy_bits < {double_sql(entropy_below)}"
    return metrics_df.withColumn("resample", expr(is_imbalanced))


def class_sizes(df: DataFrame, target: str) -> tuple[int, int]:
    """Return the row counts of classes 0 and 1."""
    sizes = dict(class_counts(filter_labelled(df, target), target).collect())
    return sizes.get(0, 0), sizes.get(1, 0)


def balanced_weight(target: str, sizes: Sequence[int]) -> Column:
    """Build a sample weight column that gives each class equal total weight and sums to the row count."""
    n_classes = sum(size > 0 for size in sizes)
    control_weight, case_weight = (
        sum(sizes) / (n_classes * size) if size else 0.0 for size in sizes
    )
    return when(column(target) == 1, case_weight).otherwise(control_weight)


def balanced_class_weights(df: DataFrame, target: str) -> DataFrame:
    """Return the labelled rows with their ``balanced_weight`` in a ``weight`` column."""
    return filter_labelled(df, target).withColumn(
        "weight", balanced_weight(target, class_sizes(df, target))
    )
