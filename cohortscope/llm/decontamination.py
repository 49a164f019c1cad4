"""Detect benchmark contamination in training text and remove the matching spans or documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task hashes every window in its documents,
looks it up, and verifies matches byte by byte, so hash collisions cannot cause false positives. This requires
no shuffle. A benchmark too large for one broadcast is split into blocks, with one scan per block. Earlier scans
materialize only their matches, which are joined to the documents once, before the final scan.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from cohortscope.llm.batches import (
    TokenizedBatch,
    broadcast,
    concat_ranges,
    segment_sums,
    sliced_udf,
    window_hashes,
)
from cohortscope.llm.frames import (
    once,
    unique_column_name,
    sanitized_text,
    with_struct_fields,
)
from cohortscope.llm.spans import replace_spans_sql
from cohortscope.operators.reshape import union_by_name
from cohortscope.storage import write_scratch_table, materialize_step

WINDOW_WORDS = 10
# Benchmark text per broadcast. Its index takes about ten times as much memory in each Python worker.
MAX_BLOCK_BYTES = 8 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SPANS_SCHEMA = (
    "array<struct<start bigint, end bigint, first_word bigint, end_word bigint>>"
)
_SCAN_RESULT_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_SCHEMA}"
)


def _normalise_and_tokenize(texts: pa.Array) -> TokenizedBatch:
    return TokenizedBatch.split(pc.ascii_lower(texts), _SEPARATORS)


class WindowIndex:
    """Index of the distinct windows of one width: their sorted hashes, their words and the items containing them."""

    def __init__(self, hashes: np.ndarray, words: np.ndarray, items: np.ndarray):
        rows = np.unique(np.column_stack([hashes.view(np.int64), words, items]), axis=0)
        group_starts = np.flatnonzero(
            np.append(True, (rows[1:, :-1] != rows[:-1, :-1]).any(axis=1))
        )
        self.hashes = rows[group_starts, 0]
        self.words = rows[group_starts, 1:-1].astype(np.int32)
        self.items = rows[:, -1].astype(np.int32)
        self.item_bounds = np.append(group_starts, len(rows))
        # Prefilter on the leading hash bits to reject most windows before the binary search.
        self.shift = 60 - len(group_starts).bit_length()
        self.occupied = np.zeros(1 << 64 - self.shift, bool)
        self.occupied[hashes >> self.shift] = True

    def occurrences(
        self, hashes: np.ndarray, words: TokenizedBatch, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position in ``words`` and the window index of each verified match."""
        positions = np.flatnonzero(self.occupied[(hashes >> self.shift).view(np.int64)])
        low, high = (
            np.searchsorted(self.hashes, hashes[positions].view(np.int64), side)
            for side in ("left", "right")
        )
        positions, windows = np.repeat(positions, high - low), concat_ranges(
            low, high - low
        )
        width = self.words.shape[1]
        verified = words.owners(positions) == words.owners(positions + width - 1)
        for offset in range(width):
            is_equal = pc.equal(
                words.spelled(positions + offset),
                vocabulary.take(self.words[windows, offset]),
            )
            verified &= is_equal.to_numpy(zero_copy_only=False)
        return positions[verified], windows[verified]

    def holders(self, text_indices: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Return (text index, item index) rows for the benchmark items containing each text's matched windows."""
        text_indices, windows = np.divmod(
            np.unique(text_indices * len(self.hashes) + windows), len(self.hashes)
        )
        sizes = self.item_bounds[windows + 1] - self.item_bounds[windows]
        return np.column_stack(
            [
                np.repeat(text_indices, sizes),
                self.items[concat_ranges(self.item_bounds[windows], sizes)],
            ]
        )


class BenchmarkIndex:
    """Index of the word windows in benchmark items. An item shorter than a window is indexed as one narrower window."""

    def __init__(self, item_ids: list[str | None], texts: pa.Array, window_words: int):
        words = _normalise_and_tokenize(texts)
        encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
        self.item_ids = item_ids
        self.vocabulary = encoded.dictionary
        self.by_width = {}
        for width, hashes in window_hashes(words.hashes(), window_words):
            items = np.flatnonzero(np.minimum(words.counts, window_words) == width)
            if len(items):
                n_windows = words.counts[items] - width + 1
                positions = concat_ranges(words.bounds[items], n_windows)
                word_ids = encoded.indices.to_numpy()[
                    positions[:, None] + np.arange(width)
                ]
                self.by_width[width] = WindowIndex(
                    hashes[positions], word_ids, np.repeat(items, n_windows)
                )

    def scan(
        self, texts: pa.Array, prior_results: pa.StructArray | None = None
    ) -> tuple:
        """Scan ``texts`` for matches and merge them with ``prior_results`` from other blocks."""
        words = _normalise_and_tokenize(texts)
        # Difference array: match starts minus match ends at each word, with one padding slot after each text.
        deltas = np.zeros(len(words.starts) + len(texts), np.int32)
        text_offsets = words.bounds + np.arange(len(texts) + 1)
        item_ids = [set() for _ in range(len(texts))]
        for text_idx, result in enumerate(
            [] if prior_results is None else prior_results.to_pylist()
        ):
            item_ids[text_idx].update(result["item_ids"] if result else ())
            for span in result["spans"] if result else ():
                deltas[
                    text_offsets[text_idx] + [span["first_word"], span["end_word"]]
                ] += (1, -1)

        for width, hashes in window_hashes(
            words.hashes(), max(self.by_width, default=1)
        ):
            if width in self.by_width:
                positions, windows = self.by_width[width].occurrences(
                    hashes, words, self.vocabulary
                )
                text_indices = words.owners(positions)
                deltas[positions + text_indices] += 1
                deltas[positions + text_indices + width] -= 1
                for text_idx, item_idx in (
                    self.by_width[width].holders(text_indices, windows).tolist()
                ):
                    item_ids[text_idx].add(self.item_ids[item_idx])

        endpoints = np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False))
        bounds = np.searchsorted(endpoints[::2], text_offsets)
        n_hit = segment_sums(endpoints[1::2] - endpoints[::2], bounds)
        return (
            words.counts,
            n_hit,
            [sorted(ids - {None}) for ids in item_ids],
            _build_match_spans(words, endpoints, bounds),
        )


def _build_match_spans(
    words: TokenizedBatch, endpoints: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Convert runs of matched words to code point and word ranges, relative to the start of each text."""
    text_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    first_word = endpoints[::2] - text_indices
    end_word = endpoints[1::2] - text_indices
    continuations = np.flatnonzero(words.data >> 6 == 0b10)

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    text_starts = to_code_point_offsets(words.origins[text_indices])
    fields = {
        "start": to_code_point_offsets(words.starts[first_word]) - text_starts,
        "end": to_code_point_offsets(words.ends[end_word - 1]) - text_starts,
        "first_word": first_word - words.bounds[text_indices],
        "end_word": end_word - words.bounds[text_indices],
    }
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.record_batch(fields).to_struct_array()
    )


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of at most ``max_bytes``, not counting each block's longest item."""
    items = benchmark.select(
        col("item_id").cast("string"), sanitized_text().alias("text")
    ).distinct()
    size = octet_length(concat_ws(" ", "item_id", "text"))
    n_blocks = 1
    while True:
        block_id = pmod(xxhash64("item_id", "text"), lit(n_blocks))
        sizes = items.groupBy(block_id).agg((F.sum(size) - F.max(size)).alias("size"))
        largest_size = sizes.agg(F.max("size")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(1.1 * n_blocks * largest_size / max_bytes)


def _scan_block(block: DataFrame, window_words: int, *prior_results: Column) -> Column:
    items = block.toArrow()
    index = BenchmarkIndex(
        items["item_id"].to_pylist(), items["text"].combine_chunks(), window_words
    )
    broadcast_index = broadcast(block.sparkSession, index)
    return sliced_udf(
        lambda *columns: broadcast_index.value.scan(*columns), _SCAN_RESULT_SCHEMA
    )(sanitized_text(), *prior_results)


def _with_scan_results(
    docs: DataFrame,
    result_col: str,
    benchmark: DataFrame,
    window_words: int,
    max_bytes: int,
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    *prior_blocks, last_block = _partition_benchmark(benchmark, max_bytes)
    if not prior_blocks:
        return docs.withColumn(result_col, once(_scan_block(last_block, window_words)))
    digest = sha2(sanitized_text(), 256).alias("digest")

    def materialize_block_matches(block: DataFrame) -> DataFrame:
        # Writing the table ends the job, so workers hold only one block at a time.
        matches = docs.select(
            digest, once(_scan_block(block, window_words)).alias("found")
        ).where("found.n_hit > 0")
        return write_scratch_table(
            matches.select("digest", "found.item_ids", "found.spans").distinct(),
            "block-hits",
        )

    def merge_block_matches() -> DataFrame:
        agg_exprs = (
            flatten(collect_list(field)).alias(field) for field in ("item_ids", "spans")
        )
        return (
            union_by_name(map(materialize_block_matches, prior_blocks))
            .groupBy("digest")
            .agg(*agg_exprs)
        )

    prior_results = materialize_step(merge_block_matches, "hits").select(
        struct("*").alias(result_col)
    )
    joined = docs.join(prior_results, digest == col(result_col)["digest"], "left")
    return joined.withColumn(
        result_col, once(_scan_block(last_block, window_words, col(result_col)))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words covered by a benchmark window), sorted ``item_ids`` and ``spans``.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are runs of ASCII alphanumeric and non-ASCII
    characters, with A-Z lowercased. Spans are maximal runs of matched words, given as end-exclusive code point
    and word offsets. Null and empty texts in either input have no words. Items with a null id still match
    but are omitted from ``item_ids``, and duplicate ids are listed once.
    """
    result_col = unique_column_name(docs, "findings")
    return with_struct_fields(
        _with_scan_results(docs, result_col, benchmark, window_words, max_block_bytes),
        col(result_col),
    ).drop(result_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_words: int = WINDOW_WORDS,
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Drop the ``documents`` flagged by ``find_contamination``, or remove only the matching ``spans`` from their text."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    result_col = unique_column_name(docs, "findings")
    scanned = _with_scan_results(
        docs, result_col, benchmark, window_words, max_block_bytes
    )
    if remove == "documents":
        return scanned.where(f"{result_col}.n_hit = 0").drop(result_col)
    return scanned.withColumn(
        "text", expr(replace_spans_sql(f"{result_col}.spans", "''"))
    ).drop(result_col)
