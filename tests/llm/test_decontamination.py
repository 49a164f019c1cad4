import re
from collections import defaultdict

import numpy as np
import pyarrow as pa

from cohortscope.llm import queries
from cohortscope.llm.batches import TokenizedBatch
from cohortscope.llm.decontamination import (
    BenchmarkIndex,
    decontaminate,
    find_contamination,
)
from tests.llm.corpus import (
    ascii_lower,
    collect_by_id,
    make_documents_df,
    prose,
    collect_rows,
    sha256,
    stored,
    with_conflicting_columns,
)


def normalize_tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_overlap_matches_brute_force(spark, corpus_dir, texts):
    items_by_ngram = defaultdict(set)
    for item in stored(corpus_dir, "benchmark"):
        words = normalize_tokens(item["text"])
        for start in range(len(words) - 9):
            items_by_ngram[tuple(words[start : start + 10])].add(str(item["item_id"]))
    actual = collect_by_id(queries.benchmark_overlap(spark, corpus_dir))
    assert actual.keys() == texts.keys() and any(
        row["contaminated"] for row in actual.values()
    )
    for doc_id, text in texts.items():
        words = normalize_tokens(text)
        hits = {
            start: ids
            for start in range(len(words))
            if (ids := items_by_ngram.get(tuple(words[start : start + 10])))
        }
        item_ids = sorted(set().union(*hits.values()))
        n_hit = len({start + offset for start in hits for offset in range(10)})
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            len(words),
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_hit > 0,
        )


BENCHMARK_ITEMS = [
    (9, prose(1, 12)),
    (10, prose(1, 10)),
    (10, "Ça va"),
    (None, "no id"),
    (4, None),
    (5, "?!"),
    (9, prose(1, 12)),
]
TEXTS = [
    f"😀 {prose(1, 12).upper()}, Ça-VA? ça va",
    "Ça",
    "va",
    "with no ID.",
    prose(1, 9),
    None,
    "",
]


def test_detects_short_items_regardless_of_block_size(spark):
    docs = with_conflicting_columns(make_documents_df(spark, TEXTS).coalesce(1))
    actual = collect_by_id(
        find_contamination(docs, make_benchmark_df(spark, BENCHMARK_ITEMS))
    )
    assert [
        (actual[doc_id]["n_hit"], actual[doc_id]["item_ids"]) for doc_id in range(7)
    ] == [(14, ["10", "9"]), (0, []), (0, []), (2, []), (0, []), (0, []), (0, [])]
    assert actual[3]["spans"] == [
        {"start": 5, "end": 10, "first_word": 1, "end_word": 3}
    ]
    assert (
        collect_by_id(
            find_contamination(
                docs, make_benchmark_df(spark, BENCHMARK_ITEMS), max_block_bytes=30
            )
        )
        == actual
    )


def test_removes_contaminated_documents_or_spans(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*TEXTS, "va"], [*range(7), 2])
    )
    filtered_df, redacted_df = (
        decontaminate(docs, make_benchmark_df(spark, BENCHMARK_ITEMS), mode)
        for mode in ("documents", "spans")
    )
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert sorted(row["doc_id"] for row in collect_rows(filtered_df)) == [
        1,
        2,
        2,
        4,
        5,
        6,
    ]
    assert [row["text"] for _, row in sorted(collect_by_id(redacted_df).items())] == [
        "😀 ? ça va",
        "Ça",
        "va",
        "with .",
        *TEXTS[4:],
    ]


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedBatch, "hashes", lambda batch: np.ones(len(batch.starts), np.uint64)
    )
    index = BenchmarkIndex(["1", "2"], pa.array(["red green", "blue black"]), 10)
    _, n_hit, item_ids, _ = index.scan(pa.array(["red black", "a blue black bird"]))
    assert (n_hit.tolist(), item_ids) == ([0, 2], [[], ["2"]])


def test_empty_tables(spark):
    assert (
        collect_rows(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
            )
        )
        == []
    )
    assert decontaminate(
        make_documents_df(spark, TEXTS), make_benchmark_df(spark, [])
    ).count() == len(TEXTS)
