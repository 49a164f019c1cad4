"""CSV record grammar and a parallel parser for files with multiline quoted fields.

Spark's CSV source reads such a file in one task, because a split cannot tell whether it starts inside quotes. Here
the text source splits it at any line feed, and each split is parsed for both initial quote states. A window over
per-split summaries then resolves the actual state, and only the lines of multiline records are reassembled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lag,
    last,
    lit,
    when,
)

from cohortscope.functions.columns import aliased_exprs
from cohortscope.storage import write_scratch_table

# Without this limit, an unclosed quote would shuffle the rest of its file to a single task.
MAX_RECORD_BYTES = 256 << 20

LOCATION_SQL = (
    "replace(url_decode(replace(_metadata.file_path, '+', '%2B')), ':///', ':/')"
)

# Every quantifier is possessive, so a field of any length matches without backtracking or recursion.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_UNQUOTED_RECORD_PATTERN = r'[^"\r\n]++(?=\r?\n|\z)'
RECORD_PATTERN = (
    rf"{_UNQUOTED_RECORD_PATTERN}|(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_QUOTED_FIELD_PATTERN = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'
# Matches a line that does not end inside quotes. Only a quote at the start of a field is an opening quote.
COMPLETE_LINE_PATTERN = (
    rf'\A(?:[^"]++|(?<![^,])"{_QUOTED_CONTENT_PATTERN}"|(?<=[^,])")*+\z'
)

_QUOTE_STATES = _OUTSIDE, _INSIDE = 0, 1


def fields_sql(record: str) -> str:
    """Return SQL that splits a record into an array of unquoted fields."""
    content, suffix = (
        f"regexp_extract(field, r'{_QUOTED_FIELD_PATTERN}', {group})"
        for group in (1, 2)
    )
    unquoted = f"""IF(startswith(field, '"'), replace({content}, '""', '"') || {suffix}, field)"""
    quote_aware_split = f"transform(regexp_extract_all(',' || {record}, r',({_FIELD_PATTERN})', 1), field -> {unquoted})"
    return f"""IF(contains({record}, '"'), {quote_aware_split}, split({record}, ','))"""


def _ordered_window(partition_cols: Sequence[str], order: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(order)


def _with_quote_states(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the state transitions in ``turn`` to get the quote state ``before`` and ``after`` each row.

    Both are arrays indexed by the window's initial state. A transition preserves the state, toggles it, or resets it
    to a constant, so the state is determined by the last reset and the number of toggles since.
    """
    from_outside, from_inside = (col("turn")[state] for state in _QUOTE_STATES)
    transitions = transitions.withColumn(
        "swaps", count_if(from_outside > from_inside).over(window)
    )
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("swaps")), ignorenulls=True
    ).over(window)
    end_states = array(
        *(expr(f"int((nvl(settled, {state}) + swaps) % 2)") for state in _QUOTE_STATES)
    )
    transitions = (
        transitions.withColumn("settled", last_reset)
        .withColumn("after", end_states)
        .drop("turn", "swaps", "settled")
    )
    return transitions.withColumn(
        "before", coalesce(lag("after").over(window), lit(list(_QUOTE_STATES)))
    )


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines with their quote states and the split's running record count ``n_begun``, indexed by initial state."""
    transition_sql = ", ".join(
        f"int({line} NOT RLIKE r'{COMPLETE_LINE_PATTERN}')"
        for line in ("value", "'\"' || value")
    )
    lines = spark.read.text(list(paths), lineSep="\n").select(
        "value",
        *aliased_exprs(
            location=LOCATION_SQL,
            start="_metadata.file_block_start",
            line_no="monotonically_increasing_id()",
            turn=f"""IF(contains(value, '"'), array({transition_sql}), array{_QUOTE_STATES})""",
        ),
    )
    split_window = _ordered_window(["location", "start"], "line_no")
    has_text = ~col("value").isin("", "\r")
    record_counts = (
        count_if(has_text & (col("before")[state] == _OUTSIDE)).over(split_window)
        for state in _QUOTE_STATES
    )
    return _with_quote_states(lines, split_window).withColumn(
        "n_begun", array(*record_counts)
    )


def _get_split_start_states(lines: DataFrame) -> DataFrame:
    """Return each split's actual initial ``state`` and ``n_earlier``, the count of records started earlier in its file."""
    summary_exprs = aliased_exprs(
        turn="max_by(after, line_no)", n_begun="max_by(n_begun, line_no)"
    )
    file_window = _ordered_window(["location"], "start")
    splits = _with_quote_states(
        lines.groupBy("location", "start").agg(*summary_exprs), file_window
    )
    state = col("before")[_OUTSIDE]
    n_records = col("n_begun")[state]
    return splits.select(
        "location",
        "start",
        state.alias("state"),
        (F.sum(n_records).over(file_window) - n_records).alias("n_earlier"),
    )


def _concat_record_lines(lines: DataFrame) -> DataFrame:
    records = lines.groupBy("location", "position")
    if (
        oversized := records.agg(expr("sum(octet_length(value) + 1) AS size"))
        .where(f"size > {MAX_RECORD_BYTES}")
        .first()
    ):
        raise ValueError(
            f"Record {oversized.position} of {oversized.location} runs on for {oversized.size} bytes; is a quote open?"
        )
    sorted_lines_sql = "sort_array(collect_list(struct(start, line_no, value))).value"
    return records.agg(expr(rf"array_join({sorted_lines_sql}, '\n') AS value"))


def split_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return the ``location``, ``position`` and ``fields`` of every record. A file's header has position 0.

    Lines end in LF or CRLF; empty lines and a byte-order mark are ignored. An unclosed quote extends to the end of
    its file, excluding a trailing line ending. A record larger than ``MAX_RECORD_BYTES`` raises ``ValueError``.
    """
    lines = write_scratch_table(
        _read_lines(spark, paths), "csv-lines", release_shuffles=True
    )
    start_states = write_scratch_table(_get_split_start_states(lines), "csv-openings")
    positioned_df = lines.join(start_states, ["location", "start"]).select(
        "location",
        "start",
        "line_no",
        "value",
        *aliased_exprs(
            position="n_earlier + n_begun[state] - 1",
            is_whole=f"before[state] = {_OUTSIDE} AND after[state] = {_OUTSIDE}",
        ),
    )
    single_line_df = positioned_df.where(
        r"is_whole AND value NOT IN ('', '\r')"
    ).select("location", "position", "value")
    records = single_line_df.unionByName(
        _concat_record_lines(positioned_df.where("NOT is_whole"))
    )
    records = records.withColumn(
        "record",
        expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"),
    )
    return records.selectExpr(
        "location", "position", f"{fields_sql('record')} AS fields"
    )
