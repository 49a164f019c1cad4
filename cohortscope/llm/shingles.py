"""Build word shingle sets and find the shingles shared between sets.

There are about as many (shingle, set) postings as words in the corpus, so they are packed into arrays for
the shuffle, one row per input slice and bucket. Shingles and sets are identified by 64-bit hashes, and
duplicate documents have the same set ID.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, expr, inline

from cohortscope.llm.batches import (
    TokenizedBatch,
    sizes_to_offsets,
    broadcast,
    find,
    mix_hash64,
    concat_ranges,
    find_run_offsets,
    segment_sums,
    iter_slices,
    get_text_buffers,
    window_hashes,
)
from cohortscope.llm.frames import row_key, sanitized_text
from cohortscope.session import get_parallelism
from cohortscope.storage import write_scratch_table

POSTINGS_PER_BUCKET = 1_000_000
# Upper bound on the number of hot shingles. A shingle is hot if its postings would fill 1/64 of a bucket.
MAX_HOT_SHINGLES = 1 << 20
_SLICE_HOT_THRESHOLD = 4
_MAX_FREQUENCY = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text in a batch, stored as consecutive segments of length ``sizes[i]``."""

    shingles: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        words = TokenizedBatch.split(pc.ascii_lower(texts))
        word_counts = words.counts
        # Zero-pad each text so that a text shorter than a shingle still produces one window.
        starts = sizes_to_offsets(word_counts + shingle_size - 1)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        padded_hashes[concat_ranges(starts[:-1], word_counts)] = words.hashes()
        *_, (_, windows) = window_hashes(padded_hashes, shingle_size)
        n_windows = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
        shingles = mix_hash64(windows[concat_ranges(starts[:-1], n_windows)])
        offsets = sizes_to_offsets(n_windows)
        for segment in np.split(shingles, offsets[1:-1]):
            segment.sort()
        unique_indices = find_run_offsets(
            shingles, np.repeat(np.arange(len(texts), dtype=np.int32), n_windows)
        )[:-1]
        shingles = shingles[unique_indices]
        offsets = np.searchsorted(unique_indices, offsets)
        return cls(
            shingles, np.diff(offsets), mix_hash64(segment_sums(shingles, offsets))
        )


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def _pack_buckets(buckets: np.ndarray, **arrays: np.ndarray) -> pa.RecordBatch:
    """Pack each array into a binary column, one row per bucket. The stable sort preserves runs for compression."""
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    columns = {"bucket": pa.array(buckets[order[offsets[:-1]]], pa.int32())}
    for name, values in arrays.items():
        buffers = [
            None,
            pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
            pa.py_buffer(values[order]),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.record_batch(columns)


def _unpack_arrays(column: pa.ChunkedArray, dtype: type = np.uint64) -> np.ndarray:
    buffers = [get_text_buffers(chunk)[0] for chunk in column.chunks if len(chunk)]
    return np.concatenate([np.empty(0, np.uint8), *buffers]).view(dtype)


def summarise_shingle_sets(docs_df: DataFrame, shingle_size: int) -> DataFrame:
    """Return the ``key``, ``set_id`` and ``n_shingles`` of each document.

    One row per slice also lists that slice's frequent shingles in ``common``, with their ``counts``.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            sets = ShingleSets.of(rows["text"], shingle_size)
            shingles, counts = np.unique(sets.shingles, return_counts=True)
            is_frequent = counts >= _SLICE_HOT_THRESHOLD
            list_offsets = pa.array(
                np.minimum(np.arange(len(rows) + 1), 1) * is_frequent.sum(), pa.int32()
            )
            yield pa.record_batch(
                {
                    "key": rows["key"],
                    "set_id": sets.ids.view(np.int64),
                    "n_shingles": sets.sizes,
                    "common": pa.ListArray.from_arrays(
                        list_offsets, shingles[is_frequent].view(np.int64)
                    ),
                    "counts": pa.ListArray.from_arrays(
                        list_offsets, counts[is_frequent]
                    ),
                }
            )

    texts_df = docs_df.select(row_key().alias("key"), sanitized_text().alias("text"))
    key_type = texts_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, set_id bigint, n_shingles bigint, common array<bigint>, counts array<bigint>"
    return write_scratch_table(
        texts_df.mapInArrow(summarise_batches, schema), "shingle-sets"
    )


def _find_hot_shingles(
    summary_df: DataFrame, n_postings: int, n_buckets: int
) -> np.ndarray:
    """Return the sorted shingles that each exceed ``1 / limit`` of all postings, so fewer than ``limit`` in total."""
    limit = min(64 * n_buckets, MAX_HOT_SHINGLES)
    totals_df = (
        summary_df.select(inline(arrays_zip("common", "counts")))
        .groupBy("common")
        .sum("counts")
    )
    hot_shingles_df = totals_df.where(
        col("sum(counts)") > max(n_postings / limit, 256)
    ).select("common")
    return np.sort(hot_shingles_df.toArrow()["common"].to_numpy().view(np.uint64))


def _filter_shared_postings(
    shingles: np.ndarray, set_ids: np.ndarray, hot_keys: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return a bucket's deduplicated postings for shingles that occur in multiple sets, with their set frequencies.

    A hot shingle's postings are salted across many buckets, so it is assigned the maximum frequency, not a count.
    """
    order = np.argsort(shingles)
    offsets = find_run_offsets(shingles[order])
    run_lengths = np.diff(offsets)
    is_candidate = (run_lengths > 1) | (
        find(hot_keys, shingles[order[offsets[:-1]]]) >= 0
    )
    order = order[np.repeat(is_candidate, run_lengths)]
    order = order[np.lexsort((set_ids[order], shingles[order]))]
    order = order[find_run_offsets(shingles[order], set_ids[order])[:-1]]
    run_lengths = np.diff(find_run_offsets(shingles[order]))
    frequencies = np.repeat(
        np.minimum(run_lengths, _MAX_FREQUENCY).astype(np.uint16), run_lengths
    )
    frequencies[find(hot_keys, shingles[order]) >= 0] = _MAX_FREQUENCY
    shared_indices = np.flatnonzero(frequencies > 1)
    shared_indices = shared_indices[np.argsort(set_ids[order[shared_indices]])]
    return (
        shingles[order[shared_indices]],
        set_ids[order[shared_indices]],
        frequencies[shared_indices],
    )


@dataclass(frozen=True)
class SharedShingles:
    """The shingles a set shares with other sets, in ascending order of frequency. ``size`` is the full set's size."""

    set_id: int
    size: int
    shingles: np.ndarray
    frequencies: np.ndarray


def map_shared_shingles(
    docs_df: DataFrame,
    summary_df: DataFrame,
    shingle_size: int,
    min_shared: Callable[[np.ndarray], np.ndarray],
    func: Callable[[Iterator[SharedShingles]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func``, per bucket, to the distinct sets that share at least ``min_shared(size)`` shingles.

    Postings are partitioned by shingle and counted across the corpus, then the shared ones are repartitioned by
    set ID. Each task deduplicates its sets before the shuffle, and hot shingles are salted with the set ID.
    """
    spark = docs_df.sparkSession
    n_postings = summary_df.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(get_parallelism(spark), math.ceil(n_postings / POSTINGS_PER_BUCKET))
    hot_keys_bc = broadcast(
        spark, _find_hot_shingles(summary_df, n_postings, n_buckets)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_ids: set[int] = set()
        for texts in (
            batch["text"][row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            sets = ShingleSets.of(texts, shingle_size)
            new_rows_by_id = {
                set_id: idx
                for idx, set_id in enumerate(sets.ids.tolist())
                if set_id not in seen_ids
            }
            seen_ids.update(new_rows_by_id)
            row_indices = np.fromiter(new_rows_by_id.values(), np.int64)
            shingles = sets.shingles[
                concat_ranges(
                    sizes_to_offsets(sets.sizes)[row_indices], sets.sizes[row_indices]
                )
            ]
            set_ids = np.repeat(sets.ids[row_indices], sets.sizes[row_indices])
            salted_keys = np.where(
                find(hot_keys_bc.value, shingles) >= 0, shingles ^ set_ids, shingles
            )
            yield _pack_buckets(
                _assign_buckets(salted_keys, n_buckets),
                shingles=shingles,
                owners=set_ids,
            )

    def count_frequencies(bucket: pa.Table) -> pa.Table:
        postings = _unpack_arrays(bucket["shingles"]), _unpack_arrays(bucket["owners"])
        shingles, set_ids, frequencies = _filter_shared_postings(
            *postings, hot_keys_bc.value
        )
        return pa.table(
            _pack_buckets(
                _assign_buckets(set_ids, n_buckets),
                shingles=shingles,
                owners=set_ids,
                frequencies=frequencies,
            )
        )

    def apply_to_sets(bucket: pa.Table, sets: pa.Table) -> pa.Table:
        shingles = _unpack_arrays(bucket["shingles"])
        posting_set_ids = _unpack_arrays(bucket["owners"], np.int64)
        frequencies = _unpack_arrays(bucket["frequencies"], np.uint16)
        order = np.lexsort((shingles, frequencies, posting_set_ids))
        ids = sets["set_id"].to_numpy()
        sizes = sets["n_shingles"].to_numpy()
        starts, stops = (
            np.searchsorted(posting_set_ids[order], ids, side)
            for side in ("left", "right")
        )
        groups = (
            (i, order[starts[i] : stops[i]])
            for i in np.flatnonzero(stops - starts >= min_shared(sizes))
        )
        return func(
            SharedShingles(int(ids[i]), int(sizes[i]), shingles[idx], frequencies[idx])
            for i, idx in groups
        )

    postings_schema = "bucket int, shingles binary, owners binary"
    postings_df = docs_df.select(sanitized_text().alias("text")).mapInArrow(
        emit_postings, postings_schema
    )
    shared_df = postings_df.groupBy("bucket").applyInArrow(
        count_frequencies, f"{postings_schema}, frequencies binary"
    )
    sets_df = (
        summary_df.where("n_shingles > 0").select("set_id", "n_shingles").distinct()
    )
    sets_df = sets_df.withColumn(
        "bucket", expr(f"int((set_id >>> 32) * {n_buckets} >>> 32)")
    )
    return (
        shared_df.groupBy("bucket")
        .cogroup(sets_df.groupBy("bucket"))
        .applyInArrow(apply_to_sets, schema)
    )
