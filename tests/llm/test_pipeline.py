import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cohortscope.llm import queries
from cohortscope.storage import write_scratch_table
from tests.llm.corpus import (
    make_documents_df,
    prose,
    collect_rows,
    with_conflicting_columns,
)

FOOTER = "Subscribe to our letter for more"


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [prose(77, 15)]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    rows = [(doc_id, f"{prose(doc_id)}\n{FOOTER}") for doc_id in range(12)] + [
        (20, None),
        (21, ""),
        (22, "again and " * 30),
        (30, prose(30, 200)),
        (30, prose(30, 200)),
        (31, prose(30, 200)),
        (32, prose(30, 199)),
        (40, f"{prose(40)} {prose(77, 15)}"),
        (None, prose(50, 30_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
        )
    )
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_scratch_table(stage(spark, docs, folder), name)
        outputs[name] = collect_rows(docs)

    assert [len(output) for output in outputs.values()] == [18, 18, 15, 14, 14]
    assert [
        row["doc_id"] for row in outputs["line_dedup"] if FOOTER in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in outputs["line_dedup"])
    assert {row["doc_id"] for row in outputs["bpe_encoding"]} == {*range(12), 30, None}
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"])
        for row in outputs["bpe_encoding"]
    )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 3, None]),
        ("line_dedup", [3, 3, 3, None]),
        ("jaccard_join", [1, 2, 3, 3, None]),
        ("decontamination", [1, 2, 3, 3, 3, None]),
        ("bpe_encoding", [1, 2, 3, 3, 3, None]),
    ],
)
def test_single_stage_handles_null_empty_long_and_duplicate_rows(
    spark, folder, name, kept
):
    texts = [None, "", prose(1), prose(1), prose(2), prose(3, 30_000)]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts, [1, 2, 3, 3, 3, None], langs=[None] * 6)
    )
    output_df = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert Counter(row["doc_id"] for row in collect_rows(output_df)) == Counter(kept)
    assert name == "bpe_encoding" or output_df.columns == docs.columns


def run_deduplication(spark, texts, data_dir):
    docs = make_documents_df(spark, texts)
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = write_scratch_table(stage(spark, docs, data_dir), name)
    rows = collect_rows(docs)
    assert all(row["n_chars"] == len(row["text"]) for row in rows)
    return {row["doc_id"]: row["text"] for row in rows}


def test_paragraph_dedup_keeps_one_copy_drops_stubs_and_still_matches_near_duplicates(
    spark, folder
):
    shared_paragraph = prose(1, 150)
    body = prose(2, 300)
    texts = [
        f"{prose(3)}\n{shared_paragraph}",
        f"{shared_paragraph}\n{prose(4)}",
        f"{body}\n{prose(5, 9)}",
        f"{body}\n{prose(6, 9)}",
    ]
    stub = f"{shared_paragraph}\n{prose(7, 9)}"
    assert run_deduplication(spark, [*texts, stub], folder) == {
        0: texts[0],
        1: prose(4),
        2: texts[2],
    }


def make_near_duplicates(seed, count):
    """Yield a synthetic text followed by ``count - 1`` near-duplicates, each with one word replaced."""
    rng = random.Random(seed)
    lines = [
        prose(seed + i, n_words)
        for i, n_words in enumerate([4, 47, 75, 43, 95, 11, 49, 130])
    ]
    yield "\n".join(lines)
    for i in range(1, count):
        tokenized_lines = [line.split() for line in lines]
        words = rng.choice(tokenized_lines)
        words[rng.randrange(len(words))] = prose(i, 3).replace(" ", "")
        yield "\n".join(map(" ".join, tokenized_lines))


def test_keeps_one_document_per_near_duplicate_cluster_of_any_size(spark, folder):
    texts = [
        *make_near_duplicates(100, 9),
        *make_near_duplicates(200, 100),
        *make_near_duplicates(300, 1000),
    ]
    assert run_deduplication(spark, texts, folder) == {
        doc_id: texts[doc_id] for doc_id in (0, 9, 109)
    }


def test_near_duplicates_sharing_a_line_are_deduplicated_and_stripped_of_boilerplate(
    spark, folder
):
    near_duplicates = [f"{prose(1, 60)}\n{prose(2, 150 + i)}" for i in range(12)]
    texts = [f"{text}\n{FOOTER}" for text in [prose(3, 200), *near_duplicates]]
    assert run_deduplication(spark, texts, folder) == {
        0: texts[0],
        1: near_duplicates[0],
    }


def test_empty_corpus_returns_no_rows_and_intermediate_tables_are_removed(
    spark, folder
):
    make_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert collect_rows(corpus_pipeline.run(spark, folder)) == []
    assert [
        path.name.split("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["bpe_encoding"]


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_verdicts,
        queries.personal_data_spans,
        queries.deduplicated_lines,
        queries.source_mix,
    ],
)
def test_sql_only_operators_have_no_python_plan_nodes(
    spark, small_dir, query, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or original_write(df)),
    )
    for df in [query(spark, small_dir), *written_dfs]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in ("EvalPython", "InArrow", "InPandas", "ExistingRDD")
        )
