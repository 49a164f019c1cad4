"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import zip_longest

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that the operators use for output columns, intermediate columns or lambda variables.
CONFLICTING_COLUMNS = (
    "result",
    "Measures",
    "key",
    "drops",
    "findings",
    "kept",
    "n_words",
    "spans",
    "score",
    "label",
    "words",
    "body",
    "i",
    "n",
    "c",
    "lines",
    "span",
    "found",
    "set_id",
    "first",
    "language",
    "token_ids",
    "count",
    "a.b",
)


def prose(seed: int, n_words: int = 60) -> str:
    """Generate deterministic pseudo-random text with a different word sequence for each seed."""
    rng = random.Random(seed)
    syllables = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def append_sentences(texts, sentences) -> list[str]:
    """Append each sentence to the corresponding text on a new line; remaining texts get an empty line."""
    return [
        f"{text or ''}\n{sentence or ''}"
        for text, sentence in zip_longest(texts, sentences)
    ]


def count_extra_spans(scanned_df: DataFrame) -> Counter:
    """Count the spans not found by the base patterns, keyed by kind and matched text."""
    return Counter(
        (span["kind"], row["text"][span["start"] : span["end"]])
        for row in collect_rows(scanned_df)
        for span in row["spans"]
        if span not in row["base_spans"]
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def make_documents_df(spark: SparkSession, texts, ids=None, langs=None) -> DataFrame:
    texts = list(texts)
    return spark.createDataFrame(
        pa.table(
            [
                list(range(len(texts)) if ids is None else ids),
                texts,
                langs or ["en"] * len(texts),
                [None] * len(texts),
                [text and len(text) or 0 for text in texts],
            ],
            DOCUMENT_SCHEMA,
        )
    )


def make_labels_df(spark: SparkSession, pairs) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, pair)) for pair in pairs], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in collect_rows(df)}


def stored(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "No\u00a0break\u2003spaces \u0085 and \x1c separators \x00 stay inside words",
    "Émoji 😀😀 and 𝒜stral İstanbul \u017fharp K signs\r\nend a line\r\nend a line\r\n\n\n",
    "x" * 70_000,
    "7" * 30_000,
    prose(999, 40_000),
]
