"""Jobs that ingest uploaded files and raw cohorts, and export cohorts to CSV."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, expr, row_number

from cohortscope.operators.prepare import validate_target
from cohortscope.session import run_concurrently
from cohortscope.sources import uploads as parsing
from cohortscope.sources.csv import read_export, write_csv
from cohortscope.sources.tables import MAX_VERSIONS, read_versioned_table
from cohortscope.storage import list_current_versions, materialize, publish, save_table

_FILE_COLUMNS = ("file_path", "upload_id", "uploaded_at")


class ValidationResult(NamedTuple):
    """Stored rows, split into accepted (``status`` is 'ok') and quarantined."""

    accepted: DataFrame
    quarantine: DataFrame

    def all_rows(self) -> DataFrame:
        return self.accepted.unionByName(self.quarantine)


def _write_validation_result(rows: DataFrame, version: str) -> None:
    """Write both tables in one pass, as the partitions ``outcome=accepted`` and ``outcome=quarantine``."""
    outcome = expr("IF(status = 'ok', 'accepted', 'quarantine')")
    rows.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(
        f"{version}/records"
    )


def _read_validation_result(template_df: DataFrame, table_dir: str) -> ValidationResult:
    spark = template_df.sparkSession
    versions = list_current_versions(spark, table_dir)
    return ValidationResult(
        *(
            read_versioned_table(
                spark, versions, f"records/outcome={outcome}", template_df.schema
            )
            for outcome in ValidationResult._fields
        )
    )


def validate_cohort(
    df: DataFrame, features: Sequence[str], target: str, output_dir: str
) -> ValidationResult:
    """Publish the rows that are valid for training, and quarantine those with missing or invalid labels."""
    validated = validate_target(df, features, target)
    with publish(df.sparkSession, output_dir) as version:
        _write_validation_result(validated, version)
    return _read_validation_result(validated, output_dir)


def ingest_uploads(
    uploads: DataFrame, features: Sequence[str], target: str, table_dir: str
) -> ValidationResult:
    """Append records from CSV uploads to a typed table and its quarantine table, and return both.

    Previously ingested uploads are skipped, so reruns are idempotent.
    """
    spark = uploads.sparkSession
    files = parsing.filter_csv_uploads(uploads)
    if list_current_versions(spark, table_dir):
        ingested_ids = (
            _read_validation_result(files.select("upload_id"), table_dir)
            .all_rows()
            .distinct()
        )
        files = files.join(ingested_ids, "upload_id", "left_anti")
    records = parsing.validate_records(files, features, target)
    with publish(spark, table_dir, append=True) as version:
        _write_validation_result(records, version)
    return _read_validation_result(records, table_dir)


def profile_uploads(uploads: DataFrame, target: str, output_dir: str) -> DataFrame:
    """Publish a JSON summary per CSV upload, and a list of uploads rejected for missing the target column."""
    files = parsing.filter_csv_uploads(uploads)
    profiles = parsing.profile_files(files, target)
    with publish(uploads.sparkSession, output_dir) as version:
        run_concurrently(
            [
                lambda: profiles.write.json(f"{version}/summaries"),
                lambda: parsing.files_without_target(files, target).write.json(
                    f"{version}/refused"
                ),
            ]
        )
    return uploads.sparkSession.read.schema(profiles.schema).json(
        f"{version}/summaries"
    )


def _get_latest_files(files: DataFrame) -> DataFrame:
    recency_window = Window.partitionBy("file_path").orderBy(
        desc("uploaded_at"), desc("upload_id")
    )
    return (
        files.withColumn("_age", row_number().over(recency_window))
        .where("_age = 1")
        .drop("_age")
    )


def read_merged_uploads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the records of each path's latest upload from the table maintained by ``merge_uploads``."""
    versions = list_current_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"Nothing has been published in {table_dir}")
    files = spark.read.parquet(*(f"{version}/files" for version in versions))
    records = spark.read.parquet(*(f"{version}/records" for version in versions))
    return records.join(_get_latest_files(files), "upload_id", "left_semi").select(
        records["*"]
    )


def merge_uploads(uploads: DataFrame, names: Sequence[str], table_dir: str) -> None:
    """Upsert a batch of uploads, replacing all records for each path with those of its latest upload.

    The latest upload has the highest ``uploaded_at``, with ties broken by the highest ``upload_id``. It is
    selected from file metadata alone, and is parsed and written only if not already stored. The merge is
    therefore idempotent and independent of how uploads are batched.
    """
    spark = uploads.sparkSession
    files = parsing.filter_csv_uploads(uploads)
    versions = list_current_versions(spark, table_dir)
    incoming_files = files.select(*_FILE_COLUMNS)
    existing_files = read_versioned_table(
        spark, versions, "files", incoming_files.schema
    )
    latest_files = _get_latest_files(existing_files.unionByName(incoming_files))
    new_files = materialize(
        latest_files.join(
            existing_files.select("upload_id"), "upload_id", "left_anti"
        ).select(*_FILE_COLUMNS)
    )
    if versions and new_files.isEmpty():
        return

    records = parsing.parse_numeric_records(
        files.join(new_files, "upload_id", "left_semi"), names
    )
    should_compact = len(versions) >= MAX_VERSIONS
    with publish(spark, table_dir, append=not should_compact) as version:
        manifest = save_table(
            latest_files if should_compact else new_files, f"{version}/files"
        )
        if should_compact:
            retained_records = read_versioned_table(
                spark, versions, "records", records.schema
            ).join(manifest, "upload_id", "left_semi")
            records = records.unionByName(retained_records)
        records.write.parquet(f"{version}/records")


def export_csv(df: DataFrame, output_dir: str) -> DataFrame:
    """Publish ``df`` as CSV with a header, replacing any previous export, and read it back."""
    with publish(df.sparkSession, output_dir) as version:
        write_csv(df, f"{version}/rows")
    return read_export(df.sparkSession, f"{version}/rows", df.schema)
