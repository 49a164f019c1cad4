import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortscope.catalog import read_table
from cohortscope.llm import queries
from cohortscope.llm.kneser_ney import (
    ALL_CONTEXTS,
    Alphabet,
    CharacterModel,
    NgramLookupKeys,
    compute_surprisal_bits,
)
from cohortscope.llm.language_id import fit_language_models, identify_language
from cohortscope.llm.model_blocks import ModelBlocks
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    prose,
    collect_rows,
    stored,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def alphabet():
    return Alphabet.build()


def pack_ngrams(*ngrams):
    return np.array(
        [int.from_bytes(ngram.encode("utf-16-be")) for ngram in ngrams], np.uint64
    )


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    predictions = collect_by_id(queries.language_predictions(spark, corpus_dir))
    is_correct = []
    for doc in stored(corpus_dir, "documents"):
        row = predictions.pop(doc["doc_id"])
        assert (
            row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
            and 0 <= row["score"] <= 1
        )
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, doc["text"] or ""))
        )
        if row["held_out"] and doc["lang"]:
            is_correct.append(row["lang_pred"] == doc["lang"])
    assert not predictions and np.mean(is_correct) > 0.97


def test_ngrams_normalize_case_and_separators_and_respect_text_boundaries(alphabet):
    ngrams, offsets = alphabet.ngrams(pa.array(["Ab, 1 É", "", "42", "c"]))
    assert (
        ngrams.tolist()
        == pack_ngrams("   a", "  ab", " ab ", "ab é", "b é ", "   c", "  c ").tolist()
    )
    assert offsets.tolist() == [0, 5, 5, 5, 7]


@pytest.mark.parametrize("context", [" ba", "zba", "zzz"])
def test_probabilities_sum_to_one_after_any_context(alphabet, context):
    model = CharacterModel.estimate(
        *np.unique(alphabet.ngrams(pa.array([prose(1, 300)]))[0], return_counts=True)
    )
    continuations = pack_ngrams(context + "\0") + np.arange(2**16, dtype=np.uint64)
    assert NgramLookupKeys.of(continuations).probabilities(
        model
    ).sum() == pytest.approx(1, abs=1e-5)


def test_unseen_context_backs_off_to_continuation_counts():
    model = CharacterModel.estimate(
        pack_ngrams("aaax", "aaay", "bbby", "cccy"), np.array([1000, 1, 1, 1])
    )
    p_frequent, p_many_contexts = NgramLookupKeys.of(
        pack_ngrams("zzzx", "zzzy")
    ).probabilities(model)
    assert (p_frequent, p_many_contexts) == pytest.approx(
        [(1 - 0.75) / 4, (3 - 0.75) / 4], abs=1e-4
    )


def four_grams(text):
    symbols = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [symbols[end - 4 : end] for end in range(4, len(symbols) + 1)]


def reference_cross_entropy(training_texts, text):
    """Compute the cross-entropy of ``text`` directly from the definition of interpolated Kneser-Ney."""
    counts_by_order = [
        Counter(
            ngram
            for training_text in training_texts
            for ngram in four_grams(training_text)
        )
    ]
    while len(counts_by_order) < 4:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 2.0**-16
        counts = counts_by_order[len(ngram) - 1]
        n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        context_counts = [n for other, n in counts.items() if other[:-1] == ngram[:-1]]
        p_backoff = probability(ngram[1:])
        return (
            (
                max(counts[ngram] - discount, 0)
                + discount * len(context_counts) * p_backoff
            )
            / sum(context_counts)
            if context_counts
            else p_backoff
        )

    return np.mean([-math.log2(probability(ngram)) for ngram in four_grams(text)])


def test_cross_entropy_matches_reference(spark):
    training = {
        "aa": [prose(1, 150), prose(2, 40)],
        "bb": [prose(3, 150)[::-1], "Ça va, ÉTÉ 2024?"],
    }
    docs = make_documents_df(
        spark, [*training["aa"], *training["bb"]], langs=["aa", "aa", "bb", "bb"]
    )
    texts = [prose(4, 10), prose(5, 10)[::-1], "été ça", "한국어 qqq"]
    for doc_id, row in collect_by_id(
        identify_language(make_documents_df(spark, texts), fit_language_models(docs))
    ).items():
        bits, language = min(
            (reference_cross_entropy(lang_texts, texts[doc_id]), lang)
            for lang, lang_texts in training.items()
        )
        assert (row["lang_pred"], row["cross_entropy"]) == (
            language,
            pytest.approx(bits, abs=1e-5),
        )


def test_pruning_to_small_budget_preserves_most_predictions(spark, corpus_dir, texts):
    docs = read_table(spark, corpus_dir, "documents")
    text_array = pa.array([text or "" for text in texts.values()])
    unpruned, pruned = (
        fit_language_models(docs, max_ngrams=budget) for budget in (10**6, 2000)
    )
    assert sum(len(model.shares[-1].hashes) for model in unpruned.models) > 10 * 2000
    assert (
        np.mean(unpruned.identify(text_array)[0] == pruned.identify(text_array)[0])
        > 0.98
    )


def test_rejects_unknown_language_with_low_false_rejection_rate(spark):
    def generate_text(language, seed):
        text = prose(seed, random.Random(seed).randint(10, 100))
        return {
            "aa": text,
            "bb": text[::-1],
            "cc": text.translate(str.maketrans("aeiou", "eioua")),
        }[language]

    langs = ["aa", "bb"] * 1000
    docs = make_documents_df(
        spark,
        [generate_text(language, seed) for seed, language in enumerate(langs)],
        langs=langs,
    )
    models = fit_language_models(docs, false_rejection=0.05)
    for language, min_rate, max_rate in [
        ("aa", 0, 0.15),
        ("bb", 0, 0.15),
        ("cc", 0.99, 1),
    ]:
        predicted, _, _, rejected = models.identify(
            pa.array([generate_text(language, 5000 + seed) for seed in range(300)])
        )
        assert min_rate <= rejected.mean() <= max_rate
        assert language == "cc" or set(predicted) == {language}


@pytest.mark.parametrize("shortfall", [0, 500])
def test_prunes_four_grams_only_over_budget_and_preserves_remaining_probabilities(
    spark, alphabet, shortfall
):
    texts = [prose(1, 2000), "ba " * 5000, "한국어 글자 " * 9]
    ngrams, counts = np.unique(alphabet.ngrams(pa.array(texts))[0], return_counts=True)
    unpruned = CharacterModel.estimate(ngrams, counts)
    budget = len(ngrams) - shortfall
    [model] = fit_language_models(
        make_documents_df(spark, texts), max_ngrams=budget
    ).models
    sizes = [np.sum(counts >= cutoff) for cutoff in np.unique(counts)]
    assert len(model.shares[-1].hashes) == max(size for size in sizes if size <= budget)
    for actual, expected in zip(model.shares, unpruned.shares):
        assert actual.get(actual.hashes) == pytest.approx(expected.get(actual.hashes))
    for context in (" ba", "ace", "한국어", "zzz"):
        continuations = pack_ngrams(context + "\0") + np.arange(2**16, dtype=np.uint64)
        assert NgramLookupKeys.of(continuations).probabilities(
            model
        ).sum() == pytest.approx(1, abs=1e-5)


def test_blocks_respect_size_limit_and_sum_to_full_model_surprisal(spark, alphabet):
    # One in three four-grams follows a word separator, and the Korean ones have their most significant bit set.
    training = {
        "aa": prose(1, 300),
        "bb": " ".join(a + b for a in "abcdefg한국" for b in "abcdefg한국"),
    }
    counts_by_lang = {
        lang: np.unique(alphabet.ngrams(pa.array([text]))[0], return_counts=True)
        for lang, text in training.items()
    }
    counts = pa.concat_tables(
        pa.table({"language": [lang] * len(n), "ngram": ngrams.view(np.int64), "n": n})
        for lang, (ngrams, n) in counts_by_lang.items()
    )
    stored_models = ModelBlocks.cut(spark.createDataFrame(counts), block_ngrams=120)
    total_bits = 0
    texts = pa.array([*training.values(), prose(2, 200), "zzz 한글 qq ba", ""])
    assert len(stored_models.blocks) > 8
    for contexts in stored_models.blocks:
        models = stored_models.models(contexts)
        n_symbols = sum(len(model.shares[0].hashes) for model in models)
        assert (
            sum(len(table.hashes) for model in models for table in model.shares)
            <= 120 + 4 * n_symbols
        )
        total_bits += compute_surprisal_bits(alphabet, models, contexts, texts)[0]
    full_models = [
        CharacterModel.estimate(*lang_counts) for lang_counts in counts_by_lang.values()
    ]
    np.testing.assert_allclose(
        total_bits,
        compute_surprisal_bits(alphabet, full_models, ALL_CONTEXTS, texts)[0],
        rtol=1e-7,
    )


def test_block_models_match_full_model_calibration_and_edge_case_results(spark):
    training = [prose(seed, 20)[:: 1 if seed % 2 else -1] for seed in range(200)]
    docs = make_documents_df(spark, training, langs=["aa", "bb"] * 100)
    full_models, block_models = (
        fit_language_models(docs, false_rejection=0.2, block_ngrams=size)
        for size in (10**6, 1200)
    )
    assert full_models.stored is None and len(block_models.stored.blocks) > 1
    assert (block_models.temperature, block_models.max_excess) == pytest.approx(
        (full_models.temperature, full_models.max_excess)
    )

    texts = [*EDGE_CASE_TEXTS, prose(500), prose(500), prose(501)[::-1]]
    test_docs = with_conflicting_columns(make_documents_df(spark, texts))
    test_docs = test_docs.selectExpr(
        "*", "1 AS digest", "2 AS bits", "3 AS stored_bits"
    )
    expected = collect_by_id(identify_language(test_docs, full_models))
    actual = collect_rows(identify_language(test_docs.union(test_docs), block_models))
    assert len(actual) == 2 * len(texts) and all(
        row == pytest.approx(expected[row["doc_id"]]) for row in actual
    )
    assert (
        collect_rows(identify_language(make_documents_df(spark, []), block_models))
        == []
    )
    with pytest.raises(ValueError, match="identify_language"):
        block_models.identify(pa.array(["a text"]))


def test_handles_edge_case_rows_ties_and_empty_tables(spark):
    docs = make_documents_df(
        spark,
        ["same words", "same words", None, "12 !?", "other"],
        [1, 1, 2, None, 4],
        ["zz", "aa", "en", "de", None],
    )
    docs = with_conflicting_columns(docs)
    actual = [
        (row["lang_pred"], row["score"])
        for row in collect_rows(identify_language(docs, fit_language_models(docs)))
    ]
    assert actual == [("aa", 0.5), ("aa", 0.5), ("und", 0), ("und", 0), ("aa", 0.5)]
    empty_models = fit_language_models(make_documents_df(spark, []))
    assert {
        row["lang_pred"] for row in collect_rows(identify_language(docs, empty_models))
    } == {"und"}
    assert (
        collect_rows(identify_language(make_documents_df(spark, []), empty_models))
        == []
    )
