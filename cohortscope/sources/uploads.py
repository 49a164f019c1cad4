"""Parse uploaded CSV files stored as strings in a table, each with its own header.

An upload has a unique ``upload_id``, a ``file_path`` and a ``body``. Spark's CSV source applies one
schema to all files, so the bodies are instead split into records and fields by regular expressions in
the JVM. Quoted fields may contain commas, line breaks and doubled quotes. Lines end in LF or CRLF;
empty lines and a byte-order mark are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, size

from cohortscope.functions.columns import (
    column,
    aliased_exprs,
    quoted,
    text_sql,
    to_number_sql,
)
from cohortscope.functions.statistics import binary_entropy
from cohortscope.sources.csv import null_if_missing_sql
from cohortscope.sources.csv_records import RECORD_PATTERN, fields_sql

_BODY_TEXT_SQL = "IF(startswith(body, '\\uFEFF'), substr(body, 2), nvl(body, ''))"

# A large file's records are distributed across tasks in chunks of this size.
_RECORDS_PER_CHUNK = 1024


def filter_csv_uploads(uploads: DataFrame) -> DataFrame:
    """Return the uploads whose path ends in .csv (case-insensitive)."""
    return uploads.where(col("file_path").rlike(r"(?i)\.csv\z"))


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` array with the fields of each file's first record; empty if the file has no records."""
    first_record_df = files.withColumn(
        "_first", expr(f"regexp_extract({_BODY_TEXT_SQL}, r'{RECORD_PATTERN}', 0)")
    )
    header_sql = f"IF(_first = '', array(), {fields_sql('_first')})"
    # Explode a single-element array so the optimiser does not inline the header expression at every use.
    return first_record_df.withColumn(
        "header", explode(expr(f"array({header_sql})"))
    ).drop("_first")


def _column_index_sql(name: str) -> str:
    """Return SQL for the 0-based index of the first header field called ``name``, or -1 if there is none."""
    return f"int(array_position(header, {text_sql(name)})) - 1"


def summarize_files(files: DataFrame, target: str) -> DataFrame:
    """Replace ``body`` with ``n_bytes``, ``n_columns``, ``n_records`` and ``has_target``."""
    return (
        with_header(files)
        .select(
            "*",
            *aliased_exprs(
                n_bytes="bigint(nvl(octet_length(body), 0))",
                n_columns="size(header)",
                n_records=f"bigint(greatest(regexp_count({_BODY_TEXT_SQL}, r'{RECORD_PATTERN}') - 1, 0))",
                has_target=f"{_column_index_sql(target)} >= 0",
            ),
        )
        .drop("body", "header")
    )


def _parse_records(
    files: DataFrame, keep_cols: Sequence[str], repartition: bool = True
) -> DataFrame:
    """Return ``keep_cols``, ``record_no`` and ``fields`` for every record. The header is record 0.

    Only record boundary detection runs per file. With ``repartition``, the records are then redistributed so that a
    very large upload is parsed by many tasks.
    """
    records = files.selectExpr(
        *keep_cols,
        f"posexplode(regexp_extract_all({_BODY_TEXT_SQL}, r'{RECORD_PATTERN}', 0)) AS (record_no, record)",
    )
    partitioned_df = (
        records.repartition("upload_id", expr(f"record_no div {_RECORDS_PER_CHUNK}"))
        if repartition
        else records
    )
    return partitioned_df.selectExpr(
        *keep_cols,
        "bigint(record_no) AS record_no",
        f"{fields_sql('record')} AS fields",
    )


def extract_string_columns(
    files: DataFrame,
    names: Sequence[str],
    keep_cols: Sequence[str],
    repartition: bool = True,
) -> DataFrame:
    """Return each data record with the string value of ``names[i]`` as ``_cell<i>``, or null if it is missing."""
    index_exprs = {f"_at{i}": _column_index_sql(name) for i, name in enumerate(names)}
    indexed_df = with_header(files).select(
        "*", *aliased_exprs(n_columns="size(header)", **index_exprs)
    )
    records = _parse_records(
        indexed_df, [*keep_cols, "n_columns", *index_exprs], repartition
    ).where("record_no > 0")
    return records.selectExpr(
        "*",
        *(
            f"{null_if_missing_sql(f'get(fields, _at{i})')} AS _cell{i}"
            for i in range(len(names))
        ),
    )


def _extract_numeric_columns(
    files: DataFrame, names: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Extend ``extract_string_columns`` with each cell's numeric value as ``_number<i>``."""
    numeric_exprs = (
        f"{to_number_sql(f'_cell{i}')} AS _number{i}" for i in range(len(names))
    )
    return extract_string_columns(files, names, keep_cols).selectExpr(
        "*", *numeric_exprs
    )


def parse_numeric_records(files: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``file_path``, ``record_no``, ``upload_id`` and each column in ``names`` parsed as a number, or null."""
    return _extract_numeric_columns(
        files, names, ["upload_id", "file_path"]
    ).selectExpr(
        "file_path",
        "record_no",
        "upload_id",
        *(f"_number{i} AS {quoted(name)}" for i, name in enumerate(names)),
    )


def validate_records(
    files: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Assign each record the first matching validation ``status``. Only 'ok' records have parsed values.

    'no_target': the header lacks the target. 'extra_fields': the record has more fields than the header.
    'bad_value': a cell is neither missing nor numeric. 'no_label': the target is not 0 or 1. Rejected
    records keep their ``raw_fields`` so that they can be repaired.
    """
    target_index = len(features)
    has_invalid_value = " OR ".join(
        f"(_cell{i} IS NOT NULL AND _number{i} IS NULL)"
        for i in range(target_index + 1)
    )
    status_sql = f"""CASE
        WHEN _at{target_index} < 0 THEN 'no_target'
        WHEN size(fields) > n_columns THEN 'extra_fields'
        WHEN {has_invalid_value} THEN 'bad_value'
        WHEN _number{target_index} IN (0, 1) THEN 'ok'
        ELSE 'no_label' END"""
    validated_df = _extract_numeric_columns(
        files, [*features, target], ["upload_id", "file_path"]
    ).withColumn("status", expr(status_sql))
    return validated_df.selectExpr(
        "upload_id",
        "file_path",
        "record_no",
        "status",
        *(
            f"IF(status = 'ok', _number{i}, NULL) AS {quoted(name)}"
            for i, name in enumerate([*features, target])
        ),
        "IF(status = 'ok', NULL, fields) AS raw_fields",
    ).withColumn(target, column(target).cast("int"))


def infer_column_roles(files: DataFrame, target: str) -> DataFrame:
    """Return the missing value count, type (inferred from all values) and role of each column in each file."""
    records = _parse_records(
        with_header(files).withColumn("n_columns", size("header")),
        ["upload_id", "n_columns"],
    )
    fields = records.selectExpr(
        "*", "explode(sequence(1, n_columns)) AS column_no"
    ).selectExpr(
        "upload_id", "record_no", "column_no", "get(fields, column_no - 1) AS field"
    )
    cells = fields.withColumn(
        "cell", expr(f"IF(record_no > 0, {null_if_missing_sql('field')}, NULL)")
    )
    inferred_type_sql = f"""CASE count(cell)
        WHEN count({to_number_sql("cell")}) THEN 'number'
        WHEN count_if(lower(cell) IN ('true', 'false')) THEN 'boolean'
        ELSE 'text' END"""
    column_stats = cells.groupBy("upload_id", "column_no").agg(
        *aliased_exprs(
            n_missing="count(*) - 1 - count(cell)", inferred_type=inferred_type_sql
        )
    )
    header_fields = with_header(files).selectExpr(
        "upload_id", "posexplode(header) AS (position, column_name)"
    )
    role_sql = f"""CASE
        WHEN column_name = {text_sql(target)} THEN 'target'
        WHEN inferred_type = 'number' THEN 'numeric'
        ELSE 'categorical' END"""
    return (
        header_fields.withColumn("column_no", col("position") + 1)
        .join(column_stats, ["upload_id", "column_no"])
        .selectExpr(
            "upload_id",
            "column_no",
            "column_name",
            "n_missing",
            "inferred_type",
            f"{role_sql} AS column_role",
        )
    )


def files_without_target(files: DataFrame, target: str) -> DataFrame:
    return (
        with_header(files)
        .where(f"{_column_index_sql(target)} < 0")
        .select("upload_id", "file_path", "header")
    )


def profile_files(files: DataFrame, target: str) -> DataFrame:
    """Compute the size, missing value count, class balance and target entropy of each file with a target column."""
    indexed_df = with_header(files).select(
        "*",
        *aliased_exprs(n_columns="size(header)", target_at=_column_index_sql(target)),
    )
    records = _parse_records(
        indexed_df.where("target_at >= 0"),
        ["upload_id", "file_path", "n_columns", "target_at"],
    )
    non_null_count_sql = f"size(filter(slice(fields, 1, n_columns), field -> {null_if_missing_sql('field')} IS NOT NULL))"
    record_stats = records.select(
        "*",
        *aliased_exprs(
            gaps=f"IF(record_no > 0, n_columns - {non_null_count_sql}, 0)",
            label_cell="IF(record_no > 0, get(fields, target_at), NULL)",
        ),
    ).withColumn("label", expr(to_number_sql("label_cell")))
    counts = record_stats.groupBy("upload_id", "file_path").agg(
        *aliased_exprs(
            n_samples="count(*) - 1",
            n_features="max(n_columns) - 1",
            n_missing="sum(gaps)",
            n_class0="count_if(label = 0)",
            n_class1="count_if(label = 1)",
        )
    )
    return counts.select(
        "*",
        *aliased_exprs(
            imbalance_ratio="try_divide(least(nullif(n_class0, 0), nullif(n_class1, 0)), greatest(n_class0, n_class1))",
            entropy_bits=binary_entropy("try_divide(n_class1, n_class0 + n_class1)"),
        ),
    )
