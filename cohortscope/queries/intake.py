"""Queries for ingesting uploaded CSV files and exporting a cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from cohortscope.catalog import (
    SCREENING_FEATURES,
    SCREENING_NUMERIC,
    TARGET,
    read_table,
)
from cohortscope.functions.columns import to_number
from cohortscope.plans import intake
from cohortscope.plans.profile import run_profile
from cohortscope.sources import csv_tree, folders, uploads
from cohortscope.sources.cohort import CohortSource
from cohortscope.storage import new_scratch_path, scratch_folder
from cohortscope.streaming.inbox import split_by_arrival

_BLOCKS_PER_FILE = 8192


def _restore_directory_tree(files: DataFrame) -> str:
    with scratch_folder(files.sparkSession, "intake") as root:
        folders.restore_uploads(files, root)
    return root


def discover_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the uploads to a directory tree and report the size and shape of each CSV file."""
    files = read_table(spark, data_dir, "uploads")
    shapes = csv_tree.csv_file_shapes(spark, [_restore_directory_tree(files)], TARGET)
    return (
        shapes.withColumn("upload_id", folders.restored_upload_id())
        .join(files, "upload_id")
        .select(
            "upload_id", "file_path", "n_bytes", "n_columns", "n_records", "has_target"
        )
    )


def csv_tree_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the uploads to a directory tree and read its CSV files as one cohort, tagging rows by source upload."""
    files = read_table(spark, data_dir, "uploads")
    raw_records = csv_tree.scan_csv_tree(
        spark,
        [_restore_directory_tree(files)],
        [*SCREENING_NUMERIC, "vegan_diet", "note", TARGET],
    )
    records = raw_records.select(
        folders.restored_upload_id(csv_tree.SOURCE_FILE).alias("upload_id"),
        *(to_number(name).alias(name) for name in SCREENING_NUMERIC),
        expr(
            "CASE lower(vegan_diet) WHEN 'true' THEN true WHEN 'false' THEN false END AS vegan_diet"
        ),
        "note",
        to_number(TARGET).alias(TARGET),
    )
    return files.select("upload_id", col("file_path").alias(csv_tree.SOURCE_FILE)).join(
        records, "upload_id"
    )


def profile_csv_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble the cohort's blocks into CSV files with headers, and profile the cohort from their directory."""
    blocks_by_file = read_table(spark, data_dir, "cohort_csv").groupBy(
        expr(f"block_id DIV {_BLOCKS_PER_FILE} AS upload_id")
    )
    records_expr = (
        "array_join(sort_array(collect_list(struct(block_id, records))).records, '')"
    )
    files = blocks_by_file.agg(
        lit("cohort.csv").alias("file_path"),
        expr(f"min(header) || {records_expr} AS body"),
    )
    return run_profile(
        spark,
        CohortSource(_restore_directory_tree(files), TARGET),
        new_scratch_path(spark, "csv-profile"),
    )


def ingest_screening_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into a typed table and a quarantine table, and return every record with its status."""
    files = read_table(spark, data_dir, "uploads")
    validation_result = intake.ingest_uploads(
        files, SCREENING_NUMERIC, TARGET, new_scratch_path(spark, "ingested")
    )
    return validation_result.all_rows().drop("file_path", "raw_fields")


def infer_csv_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and role of each column in every uploaded CSV file."""
    return uploads.infer_column_roles(
        uploads.filter_csv_uploads(read_table(spark, data_dir, "uploads")), TARGET
    )


def profile_uploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a summary profile of every uploaded cohort that has the target column."""
    files = read_table(spark, data_dir, "uploads")
    return intake.profile_uploads(
        files, TARGET, new_scratch_path(spark, "upload-profiles")
    ).drop("file_path")


def merge_reuploaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the uploads into a table in two batches, keeping the latest upload per path, and read it back."""
    table_dir = new_scratch_path(spark, "merged-uploads")
    for batch in split_by_arrival(
        read_table(spark, data_dir, "uploads"), col("upload_id"), parts=2
    ):
        intake.merge_uploads(batch, [*SCREENING_NUMERIC, TARGET], table_dir)
    return intake.read_merged_uploads(spark, table_dir)


def csv_export_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the screenings as CSV and read them back."""
    screenings = read_table(spark, data_dir, "screenings").select(
        "screening_id", *SCREENING_FEATURES, TARGET
    )
    return intake.export_csv(screenings, new_scratch_path(spark, "export"))
