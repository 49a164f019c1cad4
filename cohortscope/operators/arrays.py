"""Conversion between DataFrames and NumPy arrays inside Spark tasks.

``map_features`` runs a vectorised function over the feature matrix of each Arrow batch. ``Blocks``
is for iterative fits: rows are serialised once into arrays, one block per DataFrame row, so that later
passes transfer a few large binary values to Python instead of converting every value again.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from time import perf_counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortscope.functions.columns import finite_sql, quoted

Block = SimpleNamespace
KeyedArrays = Iterable[tuple[int, np.ndarray]]

# Maximum number of partial sums per key merged by a single task or by the driver.
FAN_IN = 32


def select_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select ``keep``, then the features as doubles with positional aliases. Non-finite values become null."""
    feature_exprs = (
        f"{finite_sql(name)} AS _x{index}" for index, name in enumerate(features)
    )
    return df.selectExpr(*map(quoted, keep), *feature_exprs)


def to_matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a column-major matrix of shape (rows, columns), with NaN for null."""
    return np.array(
        [values.to_numpy(zero_copy_only=False) for values in columns], dtype=float
    ).T


def nan_medians(x: np.ndarray) -> np.ndarray:
    """Return each column's median, ignoring NaN, or 0 if no values remain."""
    non_nan_columns = (values[~np.isnan(values)] for values in x.T)
    return np.array(
        [np.median(values) if len(values) else 0.0 for values in non_nan_columns]
    )


def require_no_overflow(squares: np.ndarray) -> None:
    if not np.isfinite(squares).all():
        raise ValueError(
            "A feature holds values so large that their squares overflow; treat them as missing"
        )


def rebatch(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all except the last have at least ``min_rows`` rows."""
    buffered, n_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        n_rows += batch.num_rows
        if n_rows >= min_rows:
            combined = pa.Table.from_batches(buffered).combine_chunks()
            buffered = []
            n_rows = 0
            yield from combined.to_batches()
    if n_rows:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def map_features(
    df: DataFrame,
    features: Sequence[str],
    keep: Sequence[str],
    compute: Callable[[np.ndarray], Iterable[Sequence]],
    schema: str,
    batch_rows: int = 1,
) -> DataFrame:
    """Return the ``keep`` columns plus the ``schema`` columns that ``compute`` derives from the feature matrix.

    ``compute`` may yield several sets of columns, such as one per model; the rows are repeated for each set.
    A scalar becomes a constant column, and NaN becomes null. Batches smaller than ``batch_rows`` are concatenated.
    """
    features_df = select_features(df, features, keep)
    n_passthrough = len(keep)
    added_schema = StructType.fromDDL(schema)
    types = to_arrow_schema(added_schema).types
    names = [*keep, *added_schema.names]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, batch_rows):
            for outputs in compute(to_matrix(batch.columns[n_passthrough:])):
                columns = [
                    (
                        pa.repeat(pa.scalar(values, arrow_type), batch.num_rows)
                        if np.isscalar(values)
                        else pa.array(values, arrow_type, from_pandas=True)
                    )
                    for values, arrow_type in zip(outputs, types, strict=True)
                ]
                yield pa.record_batch([*batch.columns[:n_passthrough], *columns], names)

    return features_df.mapInArrow(
        map_batches,
        StructType(features_df.schema.fields[:n_passthrough] + added_schema.fields),
    )


def pack_array(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()


def unpack_array(packed: pa.BinaryScalar) -> np.ndarray:
    """Return a read-only, zero-copy view of a serialised array."""
    stream = pa.BufferReader(packed.as_buffer())
    np.lib.format.read_magic(stream)
    shape, fortran_order, dtype = np.lib.format.read_array_header_1_0(stream)
    array = np.ndarray(
        shape,
        dtype,
        packed.as_buffer(),
        stream.tell(),
        order="F" if fortran_order else "C",
    )
    array.flags.writeable = False
    return array


def to_block_row(cells: Mapping[str, int | np.ndarray]) -> pa.RecordBatch:
    """Serialise a block as a single-row batch, with arrays as binary columns and other values as ints."""
    return pa.record_batch(
        {
            name: (
                pa.array([pack_array(cell)], pa.binary())
                if isinstance(cell, np.ndarray)
                else pa.array([cell], pa.int32())
            )
            for name, cell in cells.items()
        }
    )


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield Block(
                **{
                    name: (
                        column[row_index].as_py()
                        if pa.types.is_integer(column.type)
                        else unpack_array(column[row_index])
                    )
                    for name, column in zip(batch.column_names, batch.columns)
                }
            )


def with_timing(parts: KeyedArrays) -> KeyedArrays:
    """Append each array's compute time in seconds, so that summing over blocks also totals the timings."""
    start_time = perf_counter()
    for key, part in parts:
        yield key, np.append(part, perf_counter() - start_time)
        start_time = perf_counter()


def _sum_by_key(parts: KeyedArrays) -> dict[int, np.ndarray]:
    totals: dict[int, np.ndarray] = {}
    for key, part in parts:
        totals[key] = totals[key] + part if key in totals else part
    return totals


def _sum_group(group: pa.Table) -> pa.Table:
    total = reduce(np.add, (block.total for block in read_blocks(group.to_batches())))
    row = {
        "key": group["key"][0].as_py(),
        "total": total,
        "lane": group["lane"][0].as_py(),
    }
    return pa.Table.from_batches([to_block_row(row)])


def _sum_per_task(
    frame: DataFrame, parts: Callable[[Iterator[pa.RecordBatch]], KeyedArrays]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_block_row({"key": key, "total": total})
            for key, total in _sum_by_key(parts(batches)).items()
        )

    return frame.mapInArrow(sum_partition, "key int, total binary")


def collect_totals(totals_df: DataFrame, tasks: int) -> dict[int, np.ndarray]:
    """Collect and sum the per-task totals by key, applying tree aggregation first if ``tasks`` exceeds ``FAN_IN``."""
    if tasks > FAN_IN:
        totals_df = totals_df.withColumn("lane", spark_partition_id())
    while tasks > FAN_IN:
        tasks = math.ceil(tasks / FAN_IN)
        grouped = totals_df.withColumn("lane", col("lane") % tasks).groupBy(
            "key", "lane"
        )
        totals_df = grouped.applyInArrow(_sum_group, "key int, total binary, lane int")
    return _sum_by_key(
        (block.key, block.total.copy())
        for block in read_blocks(totals_df.toArrow().to_batches())
    )


def sum_over_features(
    df: DataFrame, features: Sequence[str], func: Callable[[np.ndarray], np.ndarray]
):
    """Apply ``func`` to each batch's feature matrix and sum the resulting model-sized arrays."""
    features_df = select_features(df, features)
    totals_df = _sum_per_task(
        features_df,
        lambda batches: ((0, func(to_matrix(batch.columns))) for batch in batches),
    )
    totals = collect_totals(totals_df, features_df.rdd.getNumPartitions())
    return totals[0] if totals else func(np.empty((0, len(features))))


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of int and serialised array columns in ``tasks`` partitions."""

    frame: DataFrame
    tasks: int

    def where(self, condition: str) -> Blocks:
        return replace(self, frame=self.frame.where(condition))

    def copied(self, n_copies: int) -> Blocks:
        """Replicate every block to ``n_copies`` partitions, with the partition ID as ``copy_no``."""
        replicated_df = self.frame.withColumn(
            "copy_no", explode(sequence(lit(0), lit(n_copies - 1)))
        )
        return Blocks(
            (
                replicated_df.repartitionById(n_copies, col("copy_no"))
                if n_copies > 1
                else replicated_df
            ),
            n_copies,
        )

    def map(
        self,
        func: Callable[[Block], Mapping[str, int | np.ndarray]],
        schema: StructType | str,
    ) -> Blocks:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (to_block_row(func(block)) for block in read_blocks(batches))

        return replace(self, frame=self.frame.mapInArrow(map_batches, schema))

    @contextmanager
    def cached(self) -> Iterator[Blocks]:
        """Persist the blocks for the duration of the context. A lost partition is recomputed from its lineage."""
        self.frame.persist()
        try:
            yield self
        finally:
            self.frame.unpersist()

    def sum(self, func: Callable[[Block], KeyedArrays]) -> dict[int, np.ndarray]:
        """Apply ``func`` to every block and sum the resulting model-sized arrays by key."""

        def compute_partials(batches: Iterator[pa.RecordBatch]) -> KeyedArrays:
            return (part for block in read_blocks(batches) for part in func(block))

        return collect_totals(_sum_per_task(self.frame, compute_partials), self.tasks)

    def gather(self, func: Callable[[Block], KeyedArrays]) -> dict[int, np.ndarray]:
        """Like ``sum``, but skip tree aggregation. Use when each key comes from a single block."""
        return replace(self, tasks=1).sum(func)
