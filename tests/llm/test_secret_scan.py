"""Tests for secret scanning. All credentials here are fake."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortscope.llm import queries
from cohortscope.llm.secret_scan import EntropyScanner, find_secrets, window_entropies
from cohortscope.llm.spans import redact
from tests.llm.corpus import (
    count_extra_spans,
    collect_by_id,
    make_documents_df,
    append_sentences,
    collect_rows,
    sha256,
    with_conflicting_columns,
)

HIGH_ENTROPY_STRING = "q7Zr2LmX9vTb4KwN8sYd1HgP"


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_corpus_spans_match_brute_force(spark, corpus_dir, texts):
    actual = collect_by_id(queries.secret_spans(spark, corpus_dir))
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = base_spans(text or "")
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized_spans),
            serialized_spans,
        )


def test_base_spans_match_reference_on_random_fragments(spark):
    rng = random.Random(0)
    fragments = ["PassWd", "api_key", "toKen", "to\u212aen", "\u017fecret"]
    fragments += ["=", " : ", '"', " ", "😀", "AKIA", "Z9" * 8, "0a1b2c3d4e5f"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(1500)]
    for doc_id, row in collect_by_id(
        find_secrets(make_documents_df(spark, texts))
    ).items():
        assert [tuple(span.values()) for span in row["base_spans"]] == base_spans(
            texts[doc_id]
        )
        assert [
            span for span in row["spans"] if not span["kind"].startswith("entropy")
        ] == row["base_spans"]


@settings(deadline=None, database=None)
@given(st.text("abc123", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_shannon_formula(text, window):
    window_counts = (
        Counter(text[start : start + window]).values()
        for start in range(len(text) - window + 1)
    )
    expected = [
        -sum(count / window * math.log2(count / window) for count in char_counts)
        for char_counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits + "+/",
    ],
)
def test_detects_random_keys(alphabet):
    rng = random.Random(1)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert (
        sum(
            [span[1:] for span in EntropyScanner().spans(f"é {key}.")] == [(2, 34)]
            for key in keys
        )
        >= 290
    )


def test_detects_injected_keys_without_false_positives(spark, texts):
    rng = random.Random(2)
    alphabets = {
        "hex": "0123456789ABCDEF",
        "base36": string.ascii_lowercase + string.digits,
        "base64": string.ascii_letters + string.digits + "+/",
    }
    keys = [
        (f"entropy_{name}", "".join(rng.choices(alphabet, k=32)))
        for name, alphabet in [*alphabets.items()] * 100
    ]
    detected = count_extra_spans(
        find_secrets(
            make_documents_df(
                spark,
                append_sentences(texts.values(), (f"Use {key}." for _, key in keys)),
            )
        )
    )
    counts_by_kind = Counter(kind for kind, _ in detected)
    assert (
        detected.keys() <= set(keys)
        and len(counts_by_kind) == 3
        and min(counts_by_kind.values()) >= 95
    )


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaft quickBrownFoxJumpsOverLazyDogById src/main/java/org/Widget2Factory",
        "3F2504E0-4f89-41D3-9a0C-0305E82C3301 ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
        f"{HIGH_ENTROPY_STRING}EXAMPLE sha256-{HIGH_ENTROPY_STRING} checksum: {HIGH_ENTROPY_STRING} {'aB3' * 20}",
    ],
)
def test_ignores_allowlisted_and_non_random_strings(text):
    assert list(EntropyScanner().spans(text)) == []


def test_padded_key_is_detected_by_sliding_window_and_redacted(spark):
    texts = [
        f"key {'A' * 200}{HIGH_ENTROPY_STRING} end",
        f"token={'0a1b' * 8}!",
        None,
        None,
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts, [1, None, 2, 2]))
    assert [row["text"] for row in collect_rows(redact(find_secrets(docs)))] == [
        "key [ENTROPY_BASE64] end",
        "[ASSIGN]!",
        None,
        None,
    ]
    assert collect_rows(find_secrets(make_documents_df(spark, []))) == []
