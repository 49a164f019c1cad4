import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from cohortscope.llm import queries, queries_sql
from cohortscope.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from cohortscope.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    restore_original_text,
)
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_rows,
    sha256,
    with_conflicting_columns,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def test_rank_and_select_match_reference_for_every_container_type():
    random_values = np.random.default_rng(0).random(CHUNK_SIZE)
    chunks = [
        random_values < 0.01,
        random_values < 0,
        random_values < 0.5,
        random_values < 2,
        np.arange(CHUNK_SIZE) % 1000 > 100,
        random_values < 0,
        (random_values < 0.9)[:40_001],
    ]
    mask = np.concatenate(chunks)
    boundaries = BoundarySet(mask)
    members = np.flatnonzero(mask)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert (boundaries.select(np.arange(len(members))[::-1]) == members[::-1]).all()
    positions = np.arange(len(mask) + 2 * CHUNK_SIZE)
    assert (boundaries.rank(positions) == np.searchsorted(members, positions)).all()
    with pytest.raises(IndexError):
        boundaries.select(np.array([len(members)]))


def test_infilled_documents_match_reference_sql(spark, corpus_dir):
    actual = queries.infilled_documents(spark, corpus_dir).toArrow()
    assert set(actual["form"].to_pylist()) == {"plain", "psm", "spm"}
    assert_same_rows(actual, run_sql(queries_sql.INFILLED_DOCUMENTS_SQL, corpus_dir))


def reference_infill(doc_id, text, infilling):
    units = re.findall(UNIT_PATTERNS[infilling.unit], text)
    digest = sha256(f"{infilling.seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        not text
        or any(marker in text for marker in infilling.markers)
        or draws[2] % 100 >= infilling.percent
    ):
        return len(units), "plain", text, None, None
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    segments = dict(
        zip("psm", map("".join, (units[:low], units[high:], units[low:high])))
    )
    form = "spm" if draws[3] % 100 < infilling.spm_percent else "psm"
    markers = dict(zip("psm", infilling.markers))
    return (
        len(units),
        form,
        "".join(markers[key] + segments[key] for key in form),
        len(segments["p"]),
        len(segments["m"]),
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingConfig(),
        InfillingConfig("word", 100, 50, seed=7),
        InfillingConfig("line", 70, 0, 2, "<|pre'|>", "<|suf\\|>", "«mid»"),
    ],
    ids=lambda infilling: infilling.unit,
)
def test_edge_case_texts_match_reference_and_round_trip(spark, infilling):
    rng = random.Random(0)
    fragments = [
        "<",
        "P>",
        "<S",
        ">",
        "M",
        " ",
        "\n",
        "\r\n",
        "é",
        "語",
        "😀",
        "\x00",
        "word",
    ]
    texts = ["".join(rng.choices(fragments, k=i % 40)) for i in range(400)]
    texts += [*EDGE_CASE_TEXTS, "語 a😀\n" * 300_000, "a <P> b", "«mid»"]
    ids = [None, None, 5, 5, *range(-4, len(texts) - 4)]
    texts = ["same id", "other text", "repeated", "repeated", *texts]
    docs = with_conflicting_columns(make_documents_df(spark, texts, ids)).coalesce(2)
    docs = docs.withColumns(
        dict.fromkeys(
            ("draws", "Cuts", "form", "head", "layout", "digest"), lit("extra")
        )
    )
    infilled_df = fill_in_middle(docs, infilling).withColumn(
        "restored", restore_original_text(col("output"), col("form"), infilling)
    )
    columns = (
        "doc_id",
        "Cuts",
        "restored",
        "n_units",
        "form",
        "output",
        "prefix_chars",
        "middle_chars",
    )
    assert Counter(
        tuple(row[column] for column in columns) for row in collect_rows(infilled_df)
    ) == Counter(
        (doc_id, "extra", text or "", *reference_infill(doc_id, text or "", infilling))
        for doc_id, text in zip(ids, texts)
    )


def test_document_copies_are_split_independently_when_key_includes_copy_number(spark):
    text = "a text to cut, é😀 " * 20
    infilling = InfillingConfig(key=("doc_id", "copy.no"))
    copies = make_documents_df(spark, [text], [7]).withColumn(
        "copy.no", explode(lit(list(range(20))))
    )
    columns = ("n_units", "form", "output", "prefix_chars", "middle_chars")
    actual = {
        row["copy.no"]: tuple(row[column] for column in columns)
        for row in collect_rows(fill_in_middle(copies, infilling))
    }
    assert actual == {
        copy_no: reference_infill(f"7:{copy_no}", text, infilling)
        for copy_no in range(20)
    }
    assert len(set(actual.values())) > 10


def test_handles_empty_input_and_does_not_shuffle(spark):
    infilled_df = fill_in_middle(make_documents_df(spark, [None, ""]))
    assert [row["output"] for row in collect_rows(infilled_df)] == ["", ""]
    assert collect_rows(fill_in_middle(make_documents_df(spark, []))) == []
    plan = infilled_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "settings",
    [
        {"unit": "page"},
        {"percent": 101},
        {"prefix_marker": "<S>"},
        {"middle_marker": "##"},
        {"key": ()},
        {"key": "id"},
    ],
)
def test_rejects_invalid_config(settings):
    with pytest.raises(ValueError):
        InfillingConfig(**settings)
