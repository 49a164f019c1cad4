import random

import pytest
from pyspark.sql.functions import lit

from cohortscope.llm import queries
from cohortscope.llm.line_dedup import (
    TemplateTreeConfig,
    dedup_lines,
    drop_recurring_lines,
)
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    prose,
    collect_rows,
    with_conflicting_columns,
)
from tests.llm.plain_templates import deduplicate_lines

MIN_THREE_DOCS_TREE = TemplateTreeConfig(min_documents=3)
FOOTER = "All rights reserved by the owner"


def test_templates_match_masked_values_and_variable_fields(spark):
    # Synthetic log lines: user and host are variable fields, and the time is masked as a value.
    sessions = zip(["ann", "bo", "cy", "di"], ["north", "south", "east", "west"])
    bodies = [f"{prose(i)}\n\n  {prose(i + 10)} \nYes." for i in range(4)]
    texts = [
        f"Session opened for user {user} on host {host} at 10:0{i}\n{bodies[i]}\nPage {i}   of 4\r"
        for i, (user, host) in enumerate(sessions)
    ]
    unmatched_line = "Session opened with nothing else that the other lines have"
    result = collect_by_id(
        dedup_lines(
            make_documents_df(spark, [*texts, unmatched_line]), MIN_THREE_DOCS_TREE
        )
    )
    assert [result[i]["text"] for i in range(5)] == [*bodies, unmatched_line]
    assert (
        result[0]["n_lines"],
        result[0]["n_dropped_lines"],
        result[4]["n_dropped_lines"],
    ) == (6, 2, 0)


def test_duplicate_documents_and_repeats_within_a_document_count_once(spark):
    texts = [f"{prose(1)}\n{FOOTER}"] * 5 + ["\n".join([FOOTER] * 5)]
    assert sorted(
        row["text"]
        for row in collect_rows(
            dedup_lines(make_documents_df(spark, texts), MIN_THREE_DOCS_TREE)
        )
    ) == sorted(texts)


def test_keep_first_retains_first_occurrence_and_drops_emptied_documents(spark):
    texts = [
        f"{prose(1)}\n{FOOTER}",
        f"{prose(2)}\n{FOOTER}",
        f"{prose(3)}\n{FOOTER}",
        f"{FOOTER}\n",
        None,
        "",
    ]
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [*texts, texts[2], prose(4)], [None, 5, 6, 7, 8, 9, 6, 6]
        )
    )
    cleaned_df = drop_recurring_lines(
        docs, TemplateTreeConfig(min_documents=3, keep_first=True)
    )
    expected = [
        (None, prose(1)),
        (5, texts[1]),
        (6, prose(3)),
        (6, prose(3)),
        (6, prose(4)),
        (8, None),
        (9, ""),
    ]
    assert cleaned_df.columns == docs.columns
    assert sorted(
        ((row["doc_id"], row["text"]) for row in collect_rows(cleaned_df)), key=str
    ) == sorted(expected, key=str)


@pytest.mark.parametrize(
    "n_words, n_texts", [(150, 2), (51, 2), (50, 3), (25, 5), (10, 10)]
)
def test_long_lines_use_lower_threshold_and_keep_first_occurrence(
    spark, n_words, n_texts
):
    at_threshold = [f"{prose(i)}\n{prose(100, n_words)}" for i in range(n_texts)]
    below_threshold = [
        f"{prose(i + 20)}\n{prose(101, n_words)}" for i in range(n_texts - 1)
    ] * 2
    result = collect_by_id(
        dedup_lines(make_documents_df(spark, at_threshold + below_threshold))
    )
    expected_first = at_threshold[0] if n_texts < 10 else prose(0)
    assert [result[doc_id]["text"] for doc_id in sorted(result)] == [
        expected_first,
        *map(prose, range(1, n_texts)),
        *below_threshold,
    ]


def test_wildcards_and_near_duplicates_do_not_cause_content_loss(spark):
    # Synthetic sentences without spaces, each containing a digit, plus rows of random numbers.
    rng = random.Random(0)
    cjk_chars = list(map(chr, range(0x4E00, 0x5000)))
    sentences = [
        "".join(rng.choices(cjk_chars, k=120))
        + "3"
        + "".join(rng.choices(cjk_chars, k=124))
        for _ in range(12)
    ]
    texts = [
        *(f"记者 {sentence[:200]} 1{sentence[200:]}" for sentence in sentences),
        *(f"The reporter wrote this : {sentence}" for sentence in sentences),
        *(f"Sum {rng.random()} {rng.random()} {rng.random()}" for _ in range(12)),
        prose(1, 400),
    ]
    near_duplicates = [prose(1, 400) + "\n" * count for count in range(1, 13)]
    result = collect_by_id(
        dedup_lines(make_documents_df(spark, texts + near_duplicates))
    )
    assert [result[doc_id]["text"].strip() for doc_id in sorted(result)] == texts + [
        ""
    ] * 12


@pytest.mark.parametrize("n_texts", [500, 25_000])
def test_drops_short_boilerplate_and_keeps_incidental_repeats_at_any_corpus_size(
    spark, n_texts
):
    # Synthetic banners, two of them in a script without spaces.
    banners = ["Advertisement"] * 100 + ["Privacy Policy"] * 20
    banners += ["版权所有2024未经许可不得转载", "このサイトについて"] * 10
    incidental_repeats = (
        ["Yes."] * 99
        + ["Thank you."] * 19
        + ["}"] * 100
        + [f"Chapter {i}" for i in range(100)]
    )
    bodies = [prose(i, 8) for i in range(n_texts)]
    texts = [
        f"{body}\n{line}" for body, line in zip(bodies, banners + incidental_repeats)
    ] + bodies[len(banners + incidental_repeats) :]
    result = collect_by_id(dedup_lines(make_documents_df(spark, texts)))
    assert [result[doc_id]["text"] for doc_id in sorted(result)] == bodies[
        : len(banners)
    ] + texts[len(banners) :]


def test_corpus_matches_reference_template_tree(spark, corpus_dir, texts):
    actual = collect_by_id(queries.deduplicated_lines(spark, corpus_dir))
    expected = deduplicate_lines(texts)
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected != texts


def test_random_lines_with_conflicting_columns_match_reference_template_tree(spark):
    rng = random.Random(0)
    tokens = ["a"] * 9 + ["bb", "7", "x@y", "é1", "\t", "", "long" * 5, "語" * 9]
    texts = [
        "\n".join(" ".join(rng.choices(tokens, k=rng.randint(0, 14))) for _ in range(6))
        for _ in range(1500)
    ]
    docs = with_conflicting_columns(make_documents_df(spark, texts))
    docs = docs.withColumns(
        dict.fromkeys(("line", "n_lines", "tidy", "tokens"), lit("extra"))
    )
    actual = collect_by_id(dedup_lines(docs))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == deduplicate_lines(
        dict(enumerate(texts))
    )
    assert (actual[0]["drops"], actual[0]["line"], actual[0]["n_lines"]) == (
        "extra",
        "extra",
        6,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_lines(make_documents_df(spark, []))) == []
