"""Versioned Parquet tables with incremental appends and upserts, built on ``storage.publish``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from cohortscope.storage import list_current_versions, exists, publish

# Compact appended versions into one at this threshold to keep reads fast.
MAX_VERSIONS = 16


def read_versioned_table(
    spark: SparkSession, versions: Sequence[str], name: str, schema: StructType
) -> DataFrame:
    """Read table ``name`` across all ``versions``, or return an empty DataFrame if none contains it."""
    paths = [
        f"{version}/{name}"
        for version in versions
        if exists(spark, f"{version}/{name}")
    ]
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else spark.createDataFrame([], schema).limit(0)
    )


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(desc("_generation"))
    return (
        rows.withColumn("_age", row_number().over(window))
        .where("_age = 1")
        .drop("_age", "_generation")
    )


def read_keyed(spark: SparkSession, folder: str, keys: Sequence[str]) -> DataFrame:
    """Read a table maintained by ``upsert``, returning the latest row for each key."""
    versions = list_current_versions(spark, folder)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {folder}")
    return _get_latest_records(
        spark.read.parquet(*(f"{version}/rows" for version in versions)), keys
    )


def upsert(changes: DataFrame, folder: str, keys: Sequence[str]) -> None:
    """Insert or replace rows by key. The operation is atomic and idempotent.

    Between compactions only the changes are written, so the cost scales with the batch size, not the table size.
    """
    spark = changes.sparkSession
    versions = list_current_versions(spark, folder)
    rows = changes.withColumn("_generation", lit(len(versions)))
    should_compact = len(versions) >= MAX_VERSIONS
    if should_compact:
        existing_df = read_versioned_table(spark, versions, "rows", rows.schema)
        rows = _get_latest_records(existing_df.unionByName(rows), keys).withColumn(
            "_generation", lit(0)
        )
    with publish(spark, folder, append=not should_compact) as version:
        rows.write.parquet(f"{version}/rows")
