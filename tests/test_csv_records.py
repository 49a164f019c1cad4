"""Test parsing of multiline CSV records across many input splits against Python's ``csv`` reader."""

import csv
import io
import random

import pytest

from cohortscope.sources import csv as csv_source
from cohortscope.sources import csv_records


def parse_reference_records(text):
    return list(filter(None, csv.reader(io.StringIO(text, newline=""))))


def test_split_records_match_sequential_reader(spark, tmp_path, mount, small_splits):
    # Random CSV fragments produce unclosed, stray and doubled quotes at arbitrary offsets in a split.
    fragments = [
        "a",
        "é😀",
        "#",
        "\\",
        " ",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
    ]
    texts = {
        f"{seed}.csv": "".join(random.Random(seed).choices(fragments, k=1500))
        for seed in range(3)
    } | {
        "field over whole splits.csv": 'a,b\n1,"'
        + "2,like a record\n\n" * 120
        + '"\n3,after\n',
        "only swaps.csv": '"\n' * 901,
        "blank start.csv": "\r\n" * 400 + '"a\nb",c\n1,2',
        "empty.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("utf-8-sig"))
    assert spark.read.text(mount).select("_metadata").distinct().count() > 2 * len(
        texts
    )
    # A file's trailing line terminator is not part of any field, even inside an unclosed quote.
    assert sorted(csv_records.split_records(spark, [mount]).collect()) == [
        (f"{mount}/{name}", position, fields)
        for name, text in sorted(texts.items())
        for position, fields in enumerate(
            parse_reference_records(text.removesuffix("\n").removesuffix("\r"))
        )
    ]


def test_oversized_record_from_unclosed_quote_raises_before_lines_are_merged(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 100)
    (tmp_path / "cohort.csv").write_text('a,b\n1,2\n3,"open\n' + "4,5\n" * 50)
    with pytest.raises(
        ValueError, match="Record 2 of .*cohort.csv runs on for 208 bytes"
    ):
        csv_records.split_records(spark, [str(tmp_path)])


def test_split_files_in_one_table_require_matching_headers(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_source, "WHOLE_FILE_BYTES", 0)
    (tmp_path / "a.txt").write_text('position,fields\n1,"two\nlines"\n')
    assert csv_source.read_csv(spark, str(tmp_path)).collect() == [(1, "two\nlines")]
    (tmp_path / "b.txt").write_text("fields,position\nx,2\n")
    with pytest.raises(ValueError, match="different headers"):
        csv_source.read_csv(spark, str(tmp_path))
