import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from cohortscope.llm import quality_classifier, queries
from cohortscope.llm.batches import TokenizedBatch
from cohortscope.llm.network import fit_network, fit_temperature
from cohortscope.llm.quality_classifier import (
    DIMENSIONS,
    EmbeddingVocabulary,
    fit_quality_model,
    pool,
    score_quality,
    word_keys,
    build_vocabulary,
    fit_word_vectors,
)
from tests.helpers import auc, log_loss, sigmoid
from tests.llm.corpus import (
    collect_by_id,
    make_documents_df,
    make_labels_df,
    prose,
    collect_rows,
    stored,
    with_conflicting_columns,
)


def test_held_out_documents_are_classified(spark, corpus_dir, texts):
    scored = collect_by_id(queries.quality_scores(spark, corpus_dir))
    assert scored.keys() == texts.keys()
    for doc_id, row in scored.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    labelled = [row | scored[row["doc_id"]] for row in stored(corpus_dir, "labels")]
    held_out = [(row["quality"], row["score"]) for row in labelled if row["held_out"]]
    assert auc(*zip(*held_out)) > 0.97 and log_loss(*zip(*held_out)) < 0.15


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = make_documents_df(
        spark, ["the cat sat", "the dog sat", "red car stops", "cat", "car"]
    )
    vocabulary = build_vocabulary(docs)
    vectors = fit_word_vectors(docs.coalesce(1), vocabulary)
    cat, dog, car = pool(pa.array(["cat", "dog", "car"]), vocabulary, vectors)[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and cat @ car < 0.8
    assert np.array_equal(vectors, fit_word_vectors(docs.repartition(3), vocabulary))


@pytest.mark.parametrize(
    "own_rows", [100, 10_000], ids=["rare words share rows", "a row for every word"]
)
def test_vectors_and_scores_match_reference_implementation(spark, own_rows):
    texts = [
        prose(seed, 30).upper() if seed % 3 else prose(seed, 30) for seed in range(60)
    ]
    docs = make_documents_df(spark, texts)
    counts = Counter(" ".join(texts).split())
    labels_df = make_labels_df(
        spark, ((doc_id, int(doc_id % 3 == 0)) for doc_id in range(60))
    )
    model = fit_quality_model(docs, labels_df, own_rows=own_rows, shared_rows=64)

    word_to_row = dict(
        zip(
            counts,
            model.table.rows(word_keys(TokenizedBatch.split(pa.array(list(counts))))),
        )
    )
    frequent_words = {
        word
        for word, n in counts.items()
        if sum(count >= n for count in counts.values()) <= own_rows
    }
    assert {
        word for word, row in word_to_row.items() if row >= 64
    } == frequent_words and len(model.table) == 64 + len(frequent_words)
    (indices, signs), context_sums = model.table.index_vectors(seed=0), defaultdict(int)
    for pair in (
        pair for text in texts for pair in pairwise(map(word_to_row.get, text.split()))
    ):
        for target, context in (pair, pair[::-1]):
            context_sums[target] += np.bincount(
                indices[:, context], signs[:, context], DIMENSIONS
            )
    vectors = {
        word: context_sums[row] / np.linalg.norm(context_sums[row])
        for word, row in word_to_row.items()
    }
    np.testing.assert_allclose(
        model.vectors[list(word_to_row.values())], list(vectors.values()), atol=1e-6
    )

    net = model.network
    for doc_id, row in collect_by_id(score_quality(docs, model)).items():
        words = texts[doc_id].split()
        x = np.array([vectors[word] for word in words])
        pooled = [
            *x.mean(axis=0),
            *x.std(axis=0),
            (x[1:] * x[:-1]).sum() / 30,
            len(set(words)) / 30,
            np.log(31),
        ]
        hidden = np.maximum(
            (pooled - net.centre) / net.scale @ net.hidden_weights + net.hidden_bias, 0
        )
        log_odds = (hidden @ net.output_weights + net.output_bias[0]) / net.temperature
        assert row["score"] == pytest.approx(sigmoid(log_odds), abs=1e-4)


def test_chunked_pooling_matches_unchunked_pooling(monkeypatch):
    vocabulary = EmbeddingVocabulary(256, np.empty(0, np.int64))
    texts = pa.array([prose(1, 1000), ""])
    vectors = (
        np.random.default_rng(0)
        .normal(size=(len(vocabulary), DIMENSIONS))
        .astype(np.float32)
    )
    unchunked = pool(texts, vocabulary, vectors)
    monkeypatch.setattr(quality_classifier, "_POOLED_WORDS_AT_ONCE", 64)
    np.testing.assert_allclose(pool(texts, vocabulary, vectors), unchunked, atol=1e-4)
    assert not unchunked[1].any()


def test_network_learns_nonlinear_decision_boundary():
    x = np.random.default_rng(0).normal(size=(3000, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(int)
    assert (
        np.mean(
            (fit_network(x[:2000], y[:2000]).probabilities(x[2000:]) > 0.5) == y[2000:]
        )
        > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    log_odds = rng.normal(0, 2, 20_000)
    outcomes = (rng.random(len(log_odds)) < sigmoid(log_odds)).astype(int)
    assert fit_temperature(
        np.column_stack([0 * log_odds, 3 * log_odds]), outcomes
    ) == pytest.approx(3, rel=0.1)


def test_single_class_or_empty_training_data_predicts_smoothed_prior(spark):
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [prose(1), prose(1), None, prose(2), prose(3)], [1, 1, 2, 3, None]
        )
    )
    single_class_model = fit_quality_model(
        docs,
        make_labels_df(
            spark,
            [(1, 1), (1, 1), (2, 1), (3, 0), (3, 1), (None, 0), (9, 0), (1, None)],
        ),
    )
    assert [
        row["score"] for row in collect_rows(score_quality(docs, single_class_model))
    ] == pytest.approx([0.75] * 5)
    untrained_model = fit_quality_model(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert untrained_model.scores(pa.array(["any text"])) == pytest.approx([0.5])
    assert (
        collect_rows(score_quality(make_documents_df(spark, []), untrained_model)) == []
    )


def test_training_sample_is_capped_at_max_training_rows(spark):
    model = fit_quality_model(
        make_documents_df(spark, map(prose, range(20))),
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(20)]),
        max_training_rows=8,
    )
    assert model.scores(pa.array([""])) == pytest.approx([0.9])
