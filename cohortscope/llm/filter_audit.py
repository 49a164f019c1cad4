"""Audit filter interactions by counting the rows each filter removes under every possible ordering.

The documents are scanned once. Each gets a bitmask of the filters it fails, and rows are counted per mask,
giving at most 2^k cells per part for k filters. The orderings are never applied to the documents. Instead, a
recursive CTE extends each ordering prefix with every unused filter, tracking the applied filters in a bitmask,
and each recursion level aggregates the cells into that step's metrics.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    when,
)

from cohortscope.functions.columns import double_sql, quoted, text_sql
from cohortscope.llm.frames import (
    TEXT_SQL,
    let,
    materialize_for_join,
    sanitized_text,
    with_struct_fields,
)
from cohortscope.operators.reshape import null_safe_join
from cohortscope.storage import write_scratch_table

# The report has k * k! rows per part.
MAX_FILTERS = 8

# Failure conditions for the standard per-document filters: too short, too few distinct
# words, too many uppercase letters, and disallowed symbols.
TEXT_FILTERS = {
    "A": "size(words) < 100",
    "B": "100L * size(array_distinct(words)) < 80L * size(words)",
    "C": "100L * regexp_count(body, '[A-Z]') > 10L * length(body)",
    "D": "body RLIKE '[#$%&*|]'",
}
REPEAT_FILTER = "E"

_REPORT_COLUMNS = (
    "part",
    "filter_order",
    "step",
    "filter",
    "kept",
    "removed",
    "redundant",
    "unique_fails",
    "shapley",
)


def evaluate_standard_filters(docs: DataFrame, part: Column) -> DataFrame:
    """Return each row's ``doc_id``, ``part`` and one failure flag per standard filter, named by the filter's letter.

    A row fails ``REPEAT_FILTER`` if a row with a smaller id, in any part, has the same text (compared by SHA-256).
    Null text is treated as empty. Rows sharing an id do not count as duplicates of each other, and null ids sort last.
    """
    flags_sql = let(
        f"struct({', '.join(f'{failure} AS {letter}' for letter, failure in TEXT_FILTERS.items())})",
        body=TEXT_SQL,
        words=r"regexp_extract_all(body, r'\S+', 0)",
    )
    df = docs.select(
        "doc_id",
        "text",
        part.alias("part"),
        unhex(sha2(sanitized_text(), 256)).alias("digest"),
    )
    df = write_scratch_table(
        with_struct_fields(df, expr(flags_sql)).drop("text"), "filter-verdicts"
    )
    min_ids = materialize_for_join(
        df.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "first-holders"
    )
    # Include the id in the join key to spread large duplicate groups across tasks.
    joined = null_safe_join(
        df, min_ids.withColumn("is_first", lit(True)), ["digest", "doc_id"], "left"
    )
    return joined.withColumn(REPEAT_FILTER, col("is_first").isNull()).drop(
        "digest", "is_first"
    )


def _count_failure_masks(
    df: DataFrame, failures: list[Column], part: Column, tracked: list[Column]
) -> DataFrame:
    """Return ``cells`` per ``part``: each observed ``mask`` with its row count and a count per tracked condition."""
    mask = sum(
        (when(failure, 1 << bit).otherwise(0) for bit, failure in enumerate(failures)),
        lit(0),
    )
    flags = (condition.alias(f"marked{i}") for i, condition in enumerate(tracked))
    masks_df = df.select(
        coalesce(part.cast("string"), lit("")).alias("part"), mask.alias("mask"), *flags
    )
    counts = masks_df.groupBy("part", "mask").agg(
        count("*").alias("n_rows"),
        *(count_if(name).alias(name) for name in masks_df.columns[2:]),
    )
    return counts.groupBy("part").agg(
        collect_list(struct(*counts.columns[1:])).alias("cells")
    )


def _prefix_stats_sql(letters: list[str], n_tracked: int) -> str:
    """Build a query over the ``{cells}`` table that returns every ordering prefix with the metrics of its last step."""

    def sum_if_sql(condition: str, count_field: str = "n_rows") -> str:
        return f"aggregate(cells, 0L, (so_far, cell) -> so_far + IF({condition}, cell.{count_field}, 0L))"

    removed_at_step = "cell.mask & bit != 0 AND cell.mask & applied = 0"
    metrics = {
        "kept": sum_if_sql("cell.mask & (applied | bit) = 0"),
        "removed": sum_if_sql(removed_at_step),
        "redundant": sum_if_sql("cell.mask & bit != 0 AND cell.mask & applied != 0"),
        "unique_fails": sum_if_sql("cell.mask = bit"),
        **{
            f"lost{i}": sum_if_sql(removed_at_step, f"marked{i}")
            for i in range(n_tracked)
        },
    }
    filters = ", ".join(
        f"({text_sql(letter)}, {1 << bit})" for bit, letter in enumerate(letters)
    )
    # LIMIT ALL disables Spark's row limit for recursive CTEs, which a table with many parts would exceed.
    return f"""
        WITH RECURSIVE prefixes (part, prefix, applied, {", ".join(metrics)}) AS (
            SELECT part, '', 0, {", ".join(["0L"] * len(metrics))} FROM {{cells}}
            UNION ALL
            SELECT prefixes.part, prefix || letter, applied | bit, {", ".join(metrics.values())}
            FROM prefixes JOIN {{cells}} AS counted ON prefixes.part = counted.part
            LATERAL VIEW inline(array({filters})) AS letter, bit
            WHERE applied & bit = 0
        )
        SELECT * FROM prefixes LIMIT ALL
    """


def audit_filter_orders(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column | None = None,
    tracked: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Report each step's ``filter`` and metrics per ``part``, ``filter_order`` and 1-based ``step``, including zeros.

    ``failures`` maps single-character filter names to failure conditions; a null result passes. The metrics are row
    counts: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail the filter but were already removed) and
    ``unique_fails`` (fail only this filter). Each ``tracked`` condition adds a column counting the removed rows
    that satisfy it. ``shapley`` sums the filter's removals over all orderings; divide it by the number of
    orderings to get the Shapley value.

    A null or omitted ``part`` is reported as the empty string. Duplicate rows are all counted, and an
    empty input produces an empty report.
    """
    letters, tracked = list(failures), dict(tracked or {})
    if not 0 < len(letters) <= MAX_FILTERS or not all(
        len(letter) == 1 and letter.isalnum() for letter in letters
    ):
        raise ValueError(
            f"Give between 1 and {MAX_FILTERS} filters, each named by one letter or digit"
        )
    if conflicts := [name for name in tracked if name.lower() in _REPORT_COLUMNS]:
        raise ValueError(
            f"The report has a column of its own called {', '.join(conflicts)}"
        )
    cells = _count_failure_masks(
        df,
        list(failures.values()),
        lit("") if part is None else part,
        list(tracked.values()),
    )
    prefixes = df.sparkSession.sql(
        _prefix_stats_sql(letters, len(tracked)),
        cells=write_scratch_table(cells, "mask-cells"),
    )
    prefixes = write_scratch_table(prefixes, "filter-prefixes")

    orders = prefixes.where(length("prefix") == len(letters)).selectExpr(
        "part", "prefix AS filter_order"
    )
    steps = orders.withColumn("step", explode(sequence(lit(1), lit(len(letters)))))
    report = steps.withColumn("prefix", expr("left(filter_order, step)")).join(
        prefixes, ["part", "prefix"]
    )
    return report.withColumn("filter", expr("right(prefix, 1)")).selectExpr(
        *_REPORT_COLUMNS[:-1],
        *(f"lost{i} AS {quoted(name)}" for i, name in enumerate(tracked)),
        "sum(removed) OVER (PARTITION BY part, `filter`) AS shapley",
    )


def rank_filter_orders(report: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Return the total ``cost`` and 1-based rank (``place``) of each ``filter_order`` per ``part`` of an audit report.

    All orderings keep the same rows, but a filter's per-row cost in ``costs`` applies only to the rows that reach it.
    Ties are broken alphabetically. The query fails if a filter has no cost.
    """
    if not costs or not all(cost >= 0 for cost in costs.values()):
        raise ValueError("Give each filter a cost that is a number and not negative")
    cases = " ".join(
        f"WHEN {text_sql(letter)} THEN {double_sql(cost)}"
        for letter, cost in costs.items()
    )
    row_cost_sql = f"CASE `filter` {cases} ELSE raise_error('No cost is given for filter ' || `filter`) END"
    # Sum in sorted order so that floating-point rounding, and hence ties, do not depend on step order or partitioning.
    total_sql = f"aggregate(sort_array(collect_list((kept + removed) * {row_cost_sql})), 0D, (so_far, own) -> so_far + own)"
    orders = report.groupBy("part", "filter_order").agg(expr(total_sql).alias("cost"))
    return orders.withColumn(
        "place",
        expr("row_number() OVER (PARTITION BY part ORDER BY cost, filter_order)"),
    )
