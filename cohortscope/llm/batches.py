"""Executor-side NumPy utilities for Arrow text batches: slicing, word tokenization and hashing."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so limit the bytes a task processes at once.
SLICE_BYTES = 1 << 21

WHITESPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_FIRST, _MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_slices(array: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of strings or lists whose total length exceeds ``limit`` by at most one row."""
    is_list = pa.types.is_list(array.type) or pa.types.is_large_list(array.type)
    lengths = (
        (pc.list_value_length(array) if is_list else pc.binary_length(array))
        .fill_null(0)
        .to_numpy()
    )
    split_indices = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(array)])
    )


def sliced_udf(
    func: Callable[..., Sequence], schema_ddl: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Build an Arrow UDF that applies ``func`` to each batch slice and returns a struct matching ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def to_struct_array(outputs: Sequence) -> pa.StructArray:
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(outputs, arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in columns))
            for row_slice in iter_slices(columns[0], limit)
        )
        return pa.concat_arrays([to_struct_array(outputs) for outputs in results])

    return arrow_udf(apply, schema)


@dataclass
class _CloudpickleWrapper:
    value: object

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model once per Python worker, using cloudpickle to include its class definition."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + GOLDEN
    values ^= values >> 30
    values *= _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment between consecutive ``offsets``, which must span ``values``. Empty segments sum to 0."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive rows with equal values in all ``keys``."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment of ``values`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of texts split into words, stored as byte ranges in a shared buffer.

    Text ``i`` starts at byte offset ``origins[i]`` and spans word indices ``bounds[i]:bounds[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedBatch:
        """Split texts on ``separators``, which must be ASCII and include the space character."""
        empty = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        data, text_offsets = get_text_buffers(
            pc.binary_join_element_wise(texts, empty, space)
        )
        word_mask = data.tobytes().translate(
            bytes(byte not in separators for byte in range(256))
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(word_mask, bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def spelled(self, word_indices: np.ndarray) -> pa.Array:
        """Return the bytes of the given words as an Arrow binary array."""
        sizes = self.ends[word_indices] - self.starts[word_indices]
        return to_binary_array(
            self.data[concat_ranges(self.starts[word_indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix_hash64(
            blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        ) + sizes.astype(np.uint64)

        long_words = np.flatnonzero(sizes > 8)
        n_tail_blocks = (sizes[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix_hash64(tail_blocks ^ mix_hash64(offsets.astype(np.uint64))),
            sizes_to_offsets(n_tail_blocks),
        )
        return hashes


def window_hashes(hashes: np.ndarray, max_n: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``n`` and the hashes of all word n-grams, for each ``n`` from 1 to ``max_n``."""
    ngram_hashes = hashes
    yield 1, ngram_hashes
    for n in range(2, max_n + 1):
        ngram_hashes = ngram_hashes[:-1] * GOLDEN
        ngram_hashes += hashes[n - 1 :]
        yield n, ngram_hashes
