"""Document quality classifier: a two-layer network over pooled random-indexing word embeddings.

Every word has a sparse random index vector. Its embedding is the sum of its neighbours' index vectors over
the whole corpus (Kanerva et al. 2000), so words in similar contexts get similar embeddings without supervision.
The most frequent words have dedicated rows in the embedding table. The rest, which have too little context for
a reliable embedding, are hashed into shared rows, so the model size does not grow with the corpus. Shared rows
are partitioned by word shape to keep rare noise tokens separate from rare words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from cohortscope.llm.batches import (
    TokenizedBatch,
    broadcast,
    mix_hash64,
    find_run_offsets,
    sliced_udf,
    iter_slices,
)
from cohortscope.llm.frames import (
    get_consistent_labels,
    sanitized_text,
    with_struct_fields,
)
from cohortscope.llm.network import Network, fit_network
from cohortscope.operators.arrays import to_matrix
from cohortscope.storage import write_scratch_table

DIMENSIONS = 32
NONZEROS = 4
DEDICATED_ROWS = SHARED_ROWS = 1 << 16
MAX_TRAINING_ROWS = 50_000
N_FEATURES = 2 * DIMENSIONS + 3

_POOLED_WORDS_AT_ONCE = 1 << 14
_N_SHAPES = 16
_SLICES_PER_COUNT_BATCH = 8
# Byte classes: lowercase or non-ASCII (0), uppercase (1), digit (2) and symbol (3).
_BYTE_CLASSES = np.array(
    [
        (
            0
            if byte > 127 or chr(byte).islower()
            else 1 if chr(byte).isupper() else 2 if chr(byte).isdigit() else 3
        )
        for byte in range(256)
    ]
)


def word_keys(words: TokenizedBatch) -> np.ndarray:
    """Hash each word, storing its shape (the classes of its first and second-to-last bytes) in the low bits."""
    penultimate = np.maximum(words.ends - 2, words.starts)
    shapes = (
        4 * _BYTE_CLASSES[words.data[words.starts]]
        + _BYTE_CLASSES[words.data[penultimate]]
    )
    return (words.hashes().view(np.int64) & -_N_SHAPES) | shapes


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenizedBatch]:
    return (
        TokenizedBatch.split(batch[0][row_slice])
        for batch in batches
        for row_slice in iter_slices(batch[0])
    )


@dataclass(frozen=True)
class EmbeddingVocabulary:
    """Maps words to embedding rows: ``n_shared`` hash buckets, then one dedicated row per ``frequent`` word."""

    n_shared: int
    frequent: np.ndarray

    def __len__(self) -> int:
        return self.n_shared + len(self.frequent)

    def rows(self, keys: np.ndarray) -> np.ndarray:
        frequent_idx = (
            pc.index_in(keys, pa.array(self.frequent)).fill_null(-1).to_numpy()
        )
        return np.where(
            frequent_idx < 0, keys % self.n_shared, self.n_shared + frequent_idx
        )

    def index_vectors(self, seed: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and signs of each row's nonzero entries. Words of the same shape share the first."""
        keys = np.tile(
            np.append(np.arange(self.n_shared), self.frequent).view(np.uint64),
            (NONZEROS, 1),
        )
        keys[0] %= _N_SHAPES
        hashes = mix_hash64(
            mix_hash64(keys)
            + np.arange(NONZEROS, dtype=np.uint64)[:, None]
            + np.uint64(seed * NONZEROS % 2**63)
        )
        return (hashes % DIMENSIONS).astype(np.uint8), np.where(hashes >> 63, 1, -1)


def build_vocabulary(
    docs: DataFrame, own_rows: int = DEDICATED_ROWS, shared_rows: int = SHARED_ROWS
) -> EmbeddingVocabulary:
    """Build the vocabulary from exact word counts. Words with equal counts all get dedicated rows, or none do."""
    if own_rows < 0 or shared_rows < 1 or shared_rows % _N_SHAPES:
        raise ValueError(
            f"own_rows must not be negative, and shared_rows a positive multiple of {_N_SHAPES}"
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in batched(
            map(word_keys, _tokenize_batches(batches)), _SLICES_PER_COUNT_BATCH
        ):
            yield pa.record_batch(
                pa.chunked_array(keys).value_counts().flatten(), ["key", "n"]
            )

    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_words, "key bigint, n bigint"
    )
    counts = write_scratch_table(
        partial_counts.groupBy("key").agg(F.sum("n").alias("n")),
        "word-counts",
        release_shuffles=True,
    )
    # A corpus of n words has at most sqrt(2n) distinct counts, so this unpartitioned window stays small.
    histogram = (
        counts.groupBy("n")
        .count()
        .withColumn("needed", expr("sum(count) OVER (ORDER BY n DESC)"))
    )
    min_count = histogram.where(col("needed") <= own_rows).select(F.min("n")).scalar()
    return EmbeddingVocabulary(
        shared_rows,
        np.sort(counts.where(col("n") >= min_count).toArrow()["key"].to_numpy()),
    )


def fit_word_vectors(
    docs: DataFrame, vocab: EmbeddingVocabulary, seed: int = 0
) -> np.ndarray:
    """Fit a unit vector for each row of ``vocab`` from all pairs of adjacent words in ``docs``.

    Each task computes its own partial sums. These are integers, so the result does not depend on partitioning.
    """
    dim_cols = [f"d{dimension}" for dimension in range(DIMENSIONS)]

    def sum_context_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(vocab) * DIMENSIONS, np.int64)
        index_vectors = vocab.index_vectors(seed)
        for words in _tokenize_batches(batches):
            rows = vocab.rows(word_keys(words))
            has_previous = np.ones(len(words.starts) + 1, bool)
            has_previous[words.bounds] = False
            left = rows[has_previous[1:]]
            right = rows[has_previous[:-1]]
            for row_offsets, neighbours in (
                (left * DIMENSIONS, right),
                (right * DIMENSIONS, left),
            ):
                for positions, signs in zip(*index_vectors):
                    np.add.at(
                        sums, row_offsets + positions[neighbours], signs[neighbours]
                    )
        sums_by_row = sums.reshape(-1, DIMENSIONS)
        nonzero_rows = np.flatnonzero(sums_by_row.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *sums_by_row[nonzero_rows].T.copy()], ["row", *dim_cols]
        )

    partial_sums = docs.select(sanitized_text()).mapInArrow(
        sum_context_vectors, ", ".join(f"{name} bigint" for name in ["row", *dim_cols])
    )
    totals = partial_sums.groupBy("row").sum(*dim_cols).toArrow()
    vectors = np.zeros((len(vocab), DIMENSIONS))
    vectors[totals["row"].to_numpy()] = to_matrix(totals.columns[1:])
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool(
    texts: pa.Array, vocab: EmbeddingVocabulary, vectors: np.ndarray
) -> np.ndarray:
    """Compute features per text: the mean and standard deviation of its word vectors, mean similarity of adjacent
    words, distinct-word ratio and log length. Mean pooling alone cannot detect repetition.
    """
    words = TokenizedBatch.split(texts)
    keys = word_keys(words)
    rows = vocab.rows(keys)
    features = np.zeros((len(texts), N_FEATURES), np.float32)
    for text_idx in np.flatnonzero(words.counts):
        start, end = words.bounds[text_idx : text_idx + 2]
        for chunk_start in range(start, end, _POOLED_WORDS_AT_ONCE):
            chunk_with_overlap = vectors.take(
                rows[chunk_start : min(chunk_start + _POOLED_WORDS_AT_ONCE + 1, end)],
                axis=0,
            )
            chunk = chunk_with_overlap[:_POOLED_WORDS_AT_ONCE]
            features[text_idx, :DIMENSIONS] += np.einsum("wd->d", chunk)
            features[text_idx, DIMENSIONS:-3] += np.einsum("wd,wd->d", chunk, chunk)
            features[text_idx, -3] += np.vdot(
                chunk_with_overlap[1:], chunk_with_overlap[:-1]
            )
        features[text_idx, -2] = len(find_run_offsets(np.sort(keys[start:end]))) - 1
    features /= np.maximum(words.counts, 1)[:, None]
    features[:, DIMENSIONS:-3] = np.sqrt(
        np.maximum(features[:, DIMENSIONS:-3] - features[:, :DIMENSIONS] ** 2, 0)
    )
    features[:, -1] = np.log1p(words.counts)
    return features


@dataclass(frozen=True)
class QualityModel:
    table: EmbeddingVocabulary
    vectors: np.ndarray
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(pool(texts, self.table, self.vectors))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    seed: int = 0,
    own_rows: int = DEDICATED_ROWS,
    shared_rows: int = SHARED_ROWS,
) -> QualityModel:
    """Fit word vectors on all texts, then train the network on at most ``max_training_rows`` labelled documents.

    Training documents are sampled by a hash of the id, and only their pooled features are collected to the driver.
    Null, unknown and conflicting labels are ignored, and examples are deduplicated by id. Unless both classes are
    present, every document is scored with the smoothed rate of label 1, which is 0.5 if there are no labels.

    Up to ``own_rows`` words get dedicated embedding rows, and the rest are hashed into ``shared_rows``. Each row
    takes 256 bytes per task and 128 bytes in the model.
    """
    vocab = build_vocabulary(docs, own_rows, shared_rows)
    vectors = fit_word_vectors(docs, vocab, seed)
    embeddings_bc = broadcast(docs.sparkSession, (vocab, vectors))
    pool_udf = sliced_udf(
        lambda texts: [[row.tobytes() for row in pool(texts, *embeddings_bc.value)]],
        "features binary",
    )

    sample_order = [xxhash64(lit(seed), "doc_id"), "doc_id"]
    matched_labels = get_consistent_labels(labels, label).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(matched_labels.orderBy(*sample_order).limit(max_training_rows)),
        "doc_id",
    )
    examples = training_docs.select(
        "doc_id", "label", pool_udf(sanitized_text())["features"].alias("features")
    )
    training_table = (
        examples.groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(
        b"".join(training_table["features"].to_pylist()), np.float32
    ).reshape(-1, N_FEATURES)
    return QualityModel(
        vocab, vectors, fit_network(features, training_table["label"].to_numpy(), seed)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the calibrated probability of label 1. A text without words is scored as the zero vector."""
    model_bc = broadcast(docs.sparkSession, model)
    return with_struct_fields(
        docs,
        sliced_udf(lambda texts: [model_bc.value.scores(texts)], "score double")(
            sanitized_text()
        ),
    )
