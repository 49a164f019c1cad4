"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct, xxhash64

from cohortscope.functions.columns import binary_label
from cohortscope.storage import write_scratch_table

TEXT_SQL = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by the empty string."""
    return expr(TEXT_SQL)


def row_key() -> Column:
    """Build a key that distinguishes documents even with duplicate or null ids. Keys sort by id, nulls last."""
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def let(body: str, /, **values: str) -> str:
    """Build SQL for ``body`` with each of ``values`` evaluated once and bound to its name, in order.

    A plain alias may be inlined into a lambda, and would then be recomputed for every array element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def once(value: Column) -> Column:
    """Wrap ``value`` in a generator so that predicate pushdown does not evaluate it twice."""
    return explode(array(value))


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of ``struct_expr`` as top-level columns, replacing any with the same names."""
    temp_col = unique_column_name(df, "result")
    struct_df = df.withColumn(temp_col, once(struct_expr))
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def materialize_for_join(agg_df: DataFrame, label: str) -> DataFrame:
    """Materialize an aggregate before joining it back on its grouping key.

    Spark would otherwise reuse the aggregate's partitioning for the join, where it cannot split a skewed key.
    """
    return write_scratch_table(agg_df, label, release_shuffles=True)


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``(doc_id, label)`` row for each document whose 0/1 labels agree. Other label values are ignored."""
    votes = labels.where("doc_id IS NOT NULL").select(
        "doc_id", binary_label(label_col).alias("vote")
    )
    label_ranges = votes.groupBy("doc_id").agg(
        F.min("vote").alias("label"), F.max("vote").alias("highest")
    )
    return label_ranges.where("label = highest").drop("highest")
