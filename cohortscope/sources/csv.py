"""Read and write CSV with a header in the RFC 4180 dialect: UTF-8, with quotes doubled inside quoted fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from cohortscope.functions.columns import column, quoted, text_sql, to_number_sql
from cohortscope.operators.ordering import with_row_number
from cohortscope.sources.csv_records import (
    COMPLETE_LINE_PATTERN,
    LOCATION_SQL,
    split_records,
)
from cohortscope.storage import materialize, materialize_step

# Cell values that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Files with multiline fields up to this size are read by Spark's CSV source in a single task.
WHOLE_FILE_BYTES = 128 << 20


def null_if_missing_sql(cell: str) -> str:
    """Return SQL that replaces any of the ``NULL_VALUES`` in a cell with null."""
    return f"IF({cell} IN ({', '.join(map(text_sql, NULL_VALUES))}), NULL, {cell})"


def write_csv(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` to a new folder of part files, each with a header. File-name order preserves any sort order."""
    df.write.options(**_CSV_OPTIONS, lineSep="\n").partitionBy(*partition_by).csv(path)


def read_csv_as_strings(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read a CSV file or folder with every column as a string.

    Spark cannot split a file in multiline mode. Disable ``multiline`` for very large single files
    that have no line breaks inside fields.
    """
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, enforceSchema=False
    ).csv(path)


def has_multiline_fields(spark: SparkSession, paths: Sequence[str]) -> bool:
    """Check in parallel whether any quoted field contains a line break. If none does, the files are splittable."""
    return (
        not spark.read.text(list(paths))
        .where(~col("value").rlike(COMPLETE_LINE_PATTERN))
        .isEmpty()
    )


def _has_large_file(spark: SparkSession, paths: Sequence[str]) -> bool:
    return (
        not spark.read.text(list(paths))
        .where(col("_metadata.file_size") > WHOLE_FILE_BYTES)
        .isEmpty()
    )


def read_records(
    spark: SparkSession, paths: Sequence[str], n_fields: int, multiline: bool
) -> DataFrame:
    """Read every record, including headers, into a ``fields`` array of up to ``n_fields`` values.

    Each record also has its file ``location``, its split's ``start`` offset, and an increasing ``position`` in the split.
    """
    if multiline and _has_large_file(spark, paths):
        fields_expr = f"slice(fields, 1, {n_fields}) AS fields"
        return split_records(spark, paths).selectExpr(
            "location", "0L AS start", "position", fields_expr
        )
    names = [f"_c{i}" for i in range(max(n_fields, 2))]
    reader = spark.read.options(
        **_CSV_OPTIONS | {"header": False}, multiLine=multiline, lineSep="\n"
    )
    # Setting lineSep stops the parser from normalising line endings inside fields, but leaves the CR of a CRLF.
    cells = reader.schema(", ".join(f"{name} string" for name in names)).csv(
        list(paths)
    )
    return cells.where(r"NOT (_c0 <=> '\r' AND _c1 IS NULL)").selectExpr(
        f"{LOCATION_SQL} AS location",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS position",
        rf"transform(array({', '.join(names)}), cell -> regexp_replace(cell, r'\r\z', '')) AS fields",
    )


def _normalize_nulls(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    normalized_exprs = {
        name: f"{null_if_missing_sql(quoted(name))} AS {quoted(name)}" for name in names
    }
    return cells.selectExpr(
        *(normalized_exprs.get(name, quoted(name)) for name in cells.columns)
    )


def _narrowest_type_sql(name: str) -> str:
    """Return aggregate SQL for the narrowest type that fits a column's non-null values, or DOUBLE if all are null."""
    cell = quoted(name)
    is_number = (
        f"{to_number_sql(name)} IS NOT NULL OR {cell} RLIKE '(?i)^[+-]?inf(inity)?$'"
    )
    return f"""CASE count({cell})
        WHEN 0 THEN 'DOUBLE'
        WHEN count(IF({cell} RLIKE '^ *[+-]?[0-9]+ *$', try_cast({cell} AS BIGINT), NULL)) THEN 'BIGINT'
        WHEN count_if({is_number}) THEN 'DOUBLE'
        WHEN count_if(lower({cell}) IN ('true', 'false')) THEN 'BOOLEAN'
        ELSE 'STRING' END"""


def with_inferred_types(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Cast each named string column to bigint, double or boolean if all its non-null values parse as that type."""
    types = dict(zip(names, cells.selectExpr(*map(_narrowest_type_sql, names)).first()))
    return cells.select(
        *(
            column(name).cast(types[name]) if name in types else column(name)
            for name in cells.columns
        )
    )


def validate_row_id_name(row_id: str, columns: Sequence[str]) -> None:
    if row_id in map(str.lower, columns):
        raise ValueError(
            f"The table already has a column '{row_id}'; name it as the id_column"
        )


def _read_splittable_csv(
    spark: SparkSession, path: str, names: Sequence[str], row_id: str | None
) -> DataFrame:
    records = materialize_step(lambda: split_records(spark, [path]), "csv-records")
    if records.where("position = 0").select("fields").distinct().count() > 1:
        raise ValueError(f"The CSV files in {path} have different headers")
    records = records.where("position > 0")
    field_cols = [get("fields", i).alias(name) for i, name in enumerate(names)]
    if not row_id:
        return records.select(*field_cols)
    numbered_df = with_row_number(
        records, [], [col("location"), col("position")], "number"
    )
    return numbered_df.select(*field_cols, col("number").alias(row_id))


def read_csv(
    spark: SparkSession, path: str, multiline: bool = True, row_id: str | None = None
) -> DataFrame:
    """Read an optionally compressed CSV file, or a folder of them with the same header, inferring types from all rows.

    If ``row_id`` is given, add a row number column with that name.
    """
    multiline = multiline and has_multiline_fields(spark, [path])
    cells = read_csv_as_strings(spark, path, multiline)
    names = cells.columns
    if row_id:
        validate_row_id_name(row_id, names)
    if multiline and _has_large_file(spark, [path]):
        cells = _read_splittable_csv(spark, path, names, row_id)
    elif row_id:
        cells = with_row_numbers(cells, row_id)
    return with_inferred_types(_normalize_nulls(cells, names), names)


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``write_csv`` output with ``schema``. Values round-trip, except that NaN and ``NULL_VALUES`` become null."""
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    # Setting lineSep stops the parser from rewriting carriage returns inside fields.
    cells = (
        spark.read.options(**_CSV_OPTIONS, multiLine=True, lineSep="\n")
        .schema(string_schema)
        .csv(path)
    )
    return _normalize_nulls(cells, schema.names).select(
        *(column(field.name).cast(field.dataType) for field in schema)
    )


def with_row_numbers(cells: DataFrame, name: str) -> DataFrame:
    """Add a 1-based row number to records read directly from files, ordered by file name and position in the file."""
    positioned_df = materialize(
        cells.withColumns(
            {
                "_file": col("_metadata.file_path"),
                "_start": col("_metadata.file_block_start"),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    sort_keys = ["_file", "_start", "_position"]
    return with_row_number(
        positioned_df, [], [col(key) for key in sort_keys], name
    ).drop(*sort_keys)
