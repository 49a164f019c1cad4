"""SQL helpers for arrays of spans: structs with zero-based code point offsets ``start`` and ``end`` (exclusive)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, expr, transform

from cohortscope.functions.columns import quoted
from cohortscope.llm.frames import TEXT_SQL, let


def prefix_scan_sql(array_sql: str, combine_sql: str) -> str:
    """Build SQL for an inclusive prefix scan over an array.

    ``combine_sql`` must be an associative expression of ``earlier`` and ``value``. Spark copies an array on
    every append, so this uses a stride-doubling scan instead, which takes O(n log n) steps.
    """
    combined_sql = let(combine_sql, earlier="so_far[i - shiftleft(1, power)]")
    step_sql = f"transform(so_far, (value, i) -> IF(i < shiftleft(1, power), value, {combined_sql}))"
    powers_sql = "sequence(0, int(log2(greatest(size(items), 1))))"
    return let(
        f"aggregate({powers_sql}, items, (so_far, power) -> {step_sql})",
        items=array_sql,
    )


def replace_spans_sql(spans: str, replacement: str) -> str:
    """Build SQL that replaces each ``span`` in ``text`` with the SQL expression ``replacement``.

    ``spans`` must be sorted by start. Overlapping spans are merged and use the first span's replacement.
    Text with no spans is unchanged.
    """
    segment = let(
        f"""IF(span.start < done, '',
               concat(array_join(slice(characters, done + 1, int(span.start) - done), ''), {replacement}))""",
        done="coalesce(get(ends, n - 1), 0)",
    )
    replaced_text = let(
        f"concat(array_join(transform({spans}, (span, n) -> {segment}), ''), substring(body, element_at(ends, -1) + 1))",
        body=TEXT_SQL,
        characters="split(body, '')",
        ends=prefix_scan_sql(
            f"transform({spans}, span -> int(span.end))", "greatest(earlier, value)"
        ),
    )
    return f"IF(size({spans}) > 0, {replaced_text}, text)"


def redact(docs_df: DataFrame, spans_col: str = "spans") -> DataFrame:
    """Replace each detected PII or secret span in ``text`` with a ``[KIND]`` placeholder."""
    return docs_df.withColumn(
        "text",
        expr(
            replace_spans_sql(quoted(spans_col), "concat('[', upper(span.kind), ']')")
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a ``kind:start:end,kind:start:end`` string."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
