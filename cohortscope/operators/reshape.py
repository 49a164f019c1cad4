"""Wide-to-long reshaping, unions and null-safe joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, get
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortscope.functions.columns import (
    binary_label_sql,
    finite_sql,
    quoted,
    string_array_literal,
)

MAX_BROADCAST_ROWS = 1_000_000


def _melt(
    df: DataFrame,
    value_exprs: list[str],
    value_type: str,
    id_columns: Sequence[str],
    target: str | None,
) -> DataFrame:
    label_exprs = [f"{binary_label_sql(target)} AS label"] if target else []
    array_sql = f"CAST(array({', '.join(value_exprs)}) AS ARRAY<{value_type}>)"
    # For a non-outer explode Spark infers a filter on the array, whose constraints double with every aliased element.
    explode_fn = "posexplode_outer" if value_exprs else "posexplode"
    return df.selectExpr(
        *map(quoted, id_columns), *label_exprs, f"{array_sql} AS _cells"
    ).selectExpr("* EXCEPT (_cells)", f"{explode_fn}(_cells) AS (feature_no, value)")


def melt_numbers(
    df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Unpivot features into rows of ``id_columns``, the 0/1 ``label`` of ``target``, ``feature_no`` and ``value``.

    Missing and non-finite values are kept as nulls. Features are identified by position, a cheaper
    grouping key than their name, and ``feature_name`` restores the name after aggregation.
    """
    return _melt(
        df, [finite_sql(name) for name in features], "DOUBLE", id_columns, target
    )


def melt_text(
    df: DataFrame,
    features: Sequence[str],
    id_columns: Sequence[str] = (),
    target: str | None = None,
) -> DataFrame:
    """Unpivot features like ``melt_numbers``, casting each ``value`` to a string."""
    return _melt(
        df,
        [f"CAST({quoted(name)} AS STRING)" for name in features],
        "STRING",
        id_columns,
        target,
    )


def feature_name(
    features: Sequence[str], position: str = "feature_no", alias: str = "feature"
) -> Column:
    return get(string_array_literal(features), col(position)).alias(alias)


def feature_numbers(spark: SparkSession, features: Sequence[str]) -> DataFrame:
    """Return one row per ``feature_no``, so that results can include features with no data."""
    return spark.range(len(features), numPartitions=1).selectExpr(
        "int(id) AS feature_no"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a local relation from in-memory rows, such as model parameters."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so null keys match as they do in ``groupBy``."""
    aliases = {key: f"_right_{position}" for position, key in enumerate(keys)}
    condition = expr(
        " AND ".join(f"{quoted(key)} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table of at most ``MAX_BROADCAST_ROWS``; larger ones use a shuffle join."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df
