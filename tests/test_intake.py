"""Test upload ingestion against Python's csv module and check that table writes are idempotent."""

import csv
import gzip
import io
import math
import random
import re
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cohortscope.catalog import SCREENING_NUMERIC, TARGET, read_table
from cohortscope.plans import intake as jobs
from cohortscope.queries import intake
from cohortscope.sources.csv import NULL_VALUES
from cohortscope.storage import list_current_versions, new_scratch_path
from tests.helpers import read_pandas_table

COLUMN_NAMES = [*SCREENING_NUMERIC, TARGET]


def number(cell):
    is_numeric = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", cell or "")
    return float(cell) if is_numeric and math.isfinite(float(cell)) else None


def get_field(record, position):
    return (
        record[position]
        if position < len(record) and record[position] not in NULL_VALUES
        else None
    )


def get_fields_by_name(header, record):
    return [
        get_field(record, header.index(name)) if name in header else None
        for name in COLUMN_NAMES
    ]


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def parse_uploads(data_dir):
    for upload in read_pandas_table(data_dir, "uploads").itertuples():
        if upload.file_path.lower().endswith(".csv"):
            buffer = io.StringIO((upload.body or "").removeprefix("\ufeff"), newline="")
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            yield upload, header, records


def expected_merged_records(data_dir):
    oldest_first = sorted(
        parse_uploads(data_dir),
        key=lambda parsed: (parsed[0].uploaded_at, parsed[0].upload_id),
    )
    latest_by_path = {parsed[0].file_path: parsed for parsed in oldest_first}
    return Counter(
        (
            path,
            record_no,
            upload.upload_id,
            *map(number, get_fields_by_name(header, record)),
        )
        for path, (upload, header, records) in latest_by_path.items()
        for record_no, record in enumerate(records, 1)
    )


def collect_row_counts(df):
    return Counter(map(tuple, df.collect()))


def test_discovery_reports_metadata_for_every_csv_file(spark, data_dir):
    expected = Counter(
        (
            file.upload_id,
            file.file_path,
            len((file.body or "").encode()),
            len(header),
            len(records),
            TARGET in header,
        )
        for file, header, records in parse_uploads(data_dir)
    )
    assert collect_row_counts(intake.discover_csv_files(spark, data_dir)) == expected


def test_ingestion_assigns_validation_status_to_every_record(spark, data_dir):
    def validate_record(header, record):
        cells = get_fields_by_name(header, record)
        violations = {
            "no_target": TARGET not in header,
            "extra_fields": len(record) > len(header),
            "bad_value": any(
                cell is not None and number(cell) is None for cell in cells
            ),
            "no_label": number(cells[-1]) not in (0, 1),
        }
        status = next((name for name, violated in violations.items() if violated), "ok")
        return status, *(number(cell) if status == "ok" else None for cell in cells)

    expected = Counter(
        (upload.upload_id, record_no, *validate_record(header, record))
        for upload, header, records in parse_uploads(data_dir)
        for record_no, record in enumerate(records, 1)
    )
    assert collect_row_counts(intake.ingest_screening_csv(spark, data_dir)) == expected


def test_column_types_are_inferred_from_all_values(spark, data_dir):
    expected = Counter()
    for upload, header, records in parse_uploads(data_dir):
        for position, name in enumerate(header):
            non_null = [
                cell
                for record in records
                if (cell := get_field(record, position)) is not None
            ]
            dtype = "text"
            if all(number(cell) is not None for cell in non_null):
                dtype = "number"
            elif all(cell.lower() in ("true", "false") for cell in non_null):
                dtype = "boolean"
            role = (
                "target"
                if name == TARGET
                else "numeric" if dtype == "number" else "categorical"
            )
            expected[
                upload.upload_id,
                position + 1,
                name,
                len(records) - len(non_null),
                dtype,
                role,
            ] += 1
    assert (
        collect_row_counts(intake.infer_csv_column_roles(spark, data_dir)) == expected
    )


def test_file_profiles_report_null_counts_and_class_balance(spark, data_dir):
    expected = []
    for upload, header, records in parse_uploads(data_dir):
        if TARGET in header:
            labels = Counter(
                number(get_field(record, header.index(TARGET))) for record in records
            )
            sizes = [labels[label] for label in (0, 1) if labels[label]]
            n_nulls = sum(
                get_field(record, position) is None
                for record in records
                for position in range(len(header))
            )
            entropy = -sum(
                size / sum(sizes) * math.log2(size / sum(sizes)) for size in sizes
            )
            balance = (
                (min(sizes) / max(sizes), pytest.approx(entropy))
                if sizes
                else (None, None)
            )
            expected.append(
                (
                    upload.upload_id,
                    len(records),
                    len(header) - 1,
                    n_nulls,
                    labels[0],
                    labels[1],
                    *balance,
                )
            )
    assert sorted(intake.profile_uploaded_files(spark, data_dir).collect()) == sorted(
        expected
    )


def test_merge_keeps_latest_upload_per_path(spark, data_dir):
    assert collect_row_counts(
        intake.merge_reuploaded_files(spark, data_dir)
    ) == expected_merged_records(data_dir)


def test_merge_is_unaffected_by_batching_replays_and_compaction(
    spark, odd_dir, out, monkeypatch
):
    monkeypatch.setattr(jobs, "MAX_VERSIONS", 2)
    batches = [
        read_table(spark, odd_dir, "uploads").where(col("upload_id") % 3 == bucket)
        for bucket in range(3)
    ]
    for batch_df in batches:
        jobs.merge_uploads(batch_df, COLUMN_NAMES, out)
    versions = list_current_versions(spark, out)
    jobs.merge_uploads(batches[0], COLUMN_NAMES, out)
    assert list_current_versions(spark, out) == versions and len(versions) == 1
    assert collect_row_counts(
        jobs.read_merged_uploads(spark, out)
    ) == expected_merged_records(odd_dir)


def test_incremental_ingestion_adds_only_new_uploads(spark, small_dir, out):
    uploads_df = read_table(spark, small_dir, "uploads")
    for batch_df in (uploads_df.where("upload_id < 10"), uploads_df, uploads_df):
        result = jobs.ingest_uploads(batch_df, SCREENING_NUMERIC, TARGET, out)
    assert result.all_rows().count() == sum(
        len(records) for _, _, records in parse_uploads(small_dir)
    )
    assert result.accepted.where("status != 'ok' OR file_path IS NULL").isEmpty()
    assert result.quarantine.where("status = 'ok' OR raw_fields IS NULL").isEmpty()


def test_files_without_target_column_are_reported_as_rejected(spark, odd_dir, out):
    jobs.profile_uploads(read_table(spark, odd_dir, "uploads"), TARGET, out)
    rejected_ids = {
        row.upload_id for row in spark.read.json(f"{out}/v00001/refused").collect()
    }
    assert rejected_ids == {
        upload.upload_id
        for upload, header, _ in parse_uploads(odd_dir)
        if TARGET not in header
    }


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    st.lists(
        st.text('",\\\r\n\t #aN\x00\ufeff\U0001f9ea', max_size=6),
        min_size=100,
        max_size=100,
    )
)
def test_csv_export_round_trips_arbitrary_text(spark, texts):
    df = spark.createDataFrame(
        [(text, i, text) for i, text in enumerate(texts)], "a string, i int, b string"
    )
    expected_texts = [None if text in NULL_VALUES else text for text in texts]
    actual = (
        jobs.export_csv(df, new_scratch_path(spark, "export")).orderBy("i").collect()
    )
    assert actual == [
        (text, position, text) for position, text in enumerate(expected_texts)
    ]


def test_tree_scan_parses_each_file_with_its_own_header(spark, data_dir):
    def build_row(file, header, record):
        *features, label = map(number, get_fields_by_name(header, record))
        diet, note = (
            get_field(record, header.index(name)) if name in header else None
            for name in ("vegan_diet", "note")
        )
        is_vegan = {"true": True, "false": False}.get((diet or "").lower())
        return file.upload_id, file.file_path, *features, is_vegan, note, label

    expected = Counter(
        build_row(file, header, record)
        for file, header, records in parse_uploads(data_dir)
        for record in records
    )
    assert collect_row_counts(intake.csv_tree_scan(spark, data_dir)) == expected


def test_csv_cohort_profile_covers_all_records(spark, small_dir):
    blocks = read_pandas_table(small_dir, "cohort_csv")
    header, *records = filter(
        None,
        csv.reader(io.StringIO(blocks.header[0] + "".join(blocks.records), newline="")),
    )
    profile = {
        row.feature: row
        for row in intake.profile_csv_cohort(spark, small_dir).collect()
    }
    assert set(profile) == set(header) - {TARGET}
    for name, row in profile.items():
        cells = [get_field(record, header.index(name)) for record in records]
        assert row.missing_pct == pytest.approx(100 * cells.count(None) / len(cells))
