"""Deterministic splits, folds, samples and shuffles of exact size.

Randomness comes from a hash of the seed and each row's unique id, never ``rand()``, so results do
not depend on partitioning, row order or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from cohortscope.functions.columns import column, quoted
from cohortscope.operators.balance import class_sizes
from cohortscope.operators.ordering import OrderedGroups, with_row_number
from cohortscope.operators.prepare import filter_labelled

SEED = 42
TEST_SIZE = 0.2
FOLDS = 5
BACKGROUND_ROWS = 200

_RADIX_BITS = 12
_DRAWS_PER_TASK = 4_000_000


def random_key(id_column: str, salt: str, seed: int = SEED) -> Column:
    """Return a uniform 64-bit key per row, independent across salts. Distinct integer ids never collide."""
    return xxhash64(lit(f"{salt}:{seed}"), column(id_column))


def _prefix_counts(keys: DataFrame, shift: int) -> np.ndarray:
    """Return sorted (label, key prefix, row count) triples."""
    counts = keys.groupBy("label", shiftright("key", shift)).count().toArrow()
    triples = np.column_stack([values.to_numpy() for values in counts.columns])
    return triples[np.lexsort((triples[:, 1], triples[:, 0]))]


def _keys_at_ranks(
    keys: DataFrame, counts: np.ndarray, target_ranks: Sequence[tuple[int, int]]
) -> list[int]:
    """Find the key at each (label, rank) by radix selection, starting from the prefix ``counts``.

    Each pass counts the next bits within the prefixes found so far. It collects a few thousand
    counts per target rank regardless of table size, and four passes suffice for a trillion rows.
    """
    shift, prev_shift = 64 - _RADIX_BITS, None
    searches = [(label, None, rank) for label, rank in target_ranks]
    while searches:
        next_searches, max_bucket_size = [], 0
        for label, prefix, rank in searches:
            buckets = counts[counts[:, 0] == label]
            if prefix is not None:
                buckets = buckets[buckets[:, 1] >> (prev_shift - shift) == prefix]
            position = np.searchsorted(buckets[:, 2].cumsum(), rank, side="right")
            next_searches.append(
                (
                    label,
                    int(buckets[position, 1]),
                    rank - int(buckets[:position, 2].sum()),
                )
            )
            max_bucket_size = max(max_bucket_size, buckets[position, 2])
        searches = next_searches
        if shift == 0:
            break
        predicates = (
            f"(label = {label} AND shiftright(key, {shift}) = {prefix})"
            for label, prefix, _ in searches
        )
        candidates = keys.where(" OR ".join(predicates))
        prev_shift, shift = shift, (
            0 if max_bucket_size <= 2 ** _RADIX_BITS else max(shift - _RADIX_BITS, 0)
        )
        counts = _prefix_counts(candidates, shift)
    return [key for _, key, _ in searches]


def round_robin_fold_sizes(
    n_first: int, n_second: int, folds: int
) -> tuple[list[int], list[int]]:
    """Return each class's fold sizes when rows are assigned round-robin, one class after the other."""

    def fold_sizes(n_rows: int) -> np.ndarray:
        return n_rows // folds + (np.arange(folds) < n_rows % folds)

    return (
        fold_sizes(n_first).tolist(),
        (fold_sizes(n_first + n_second) - fold_sizes(n_first)).tolist(),
    )


def _part_number(target: str, position: str, starts: Sequence[Sequence[int]]) -> Column:
    """Count the ``starts`` of a row's class that are less than or equal to its ``position``."""
    control, case = (
        " + ".join(["0", *(f"int({position} >= {start})" for start in class_starts)])
        for class_starts in starts
    )
    return expr(f"IF({quoted(target)} = 0, {control}, {case})")


def stratified_split(
    df: DataFrame,
    id_column: str,
    target: str,
    test_size: float = TEST_SIZE,
    seed: int = SEED,
    folds: int = 1,
) -> DataFrame:
    """Return the labelled rows with a ``split`` (train or test) and, for training rows, a ``fold``.

    Exactly ``ceil(test_size * n)`` rows are held out, in proportion to the class sizes. Each class
    is split at fixed ranks of its random key. Only the keys at those ranks are looked up, so the
    rows themselves are never sorted or shuffled.
    """
    if not 0 <= test_size < 1:
        raise ValueError(f"test_size must lie in [0, 1), not {test_size}")
    labelled_df = filter_labelled(df, target).withColumn(
        "_key", random_key(id_column, "split", seed)
    )
    keys = labelled_df.selectExpr(f"{quoted(target)} AS label", "_key AS key")
    counts = _prefix_counts(keys, 64 - _RADIX_BITS)
    sizes = [int(counts[counts[:, 0] == label, 2].sum()) for label in (0, 1)]

    n_test = math.ceil(Fraction(str(test_size)) * sum(sizes))
    n_test_cases = round(Fraction(n_test * sizes[1], max(sum(sizes), 1)))
    test_counts = [n_test - n_test_cases, n_test_cases]
    fold_sizes = round_robin_fold_sizes(
        sizes[0] - test_counts[0], sizes[1] - test_counts[1], folds
    )
    boundary_ranks = [
        (label, rank)
        for label in (0, 1)
        for rank in accumulate([test_counts[label], *fold_sizes[label][:-1]])
        if rank < sizes[label]
    ]
    boundaries = list(zip(boundary_ranks, _keys_at_ranks(keys, counts, boundary_ranks)))
    starts = [
        [key for (key_label, _), key in boundaries if key_label == label]
        for label in (0, 1)
    ]
    assigned_df = labelled_df.withColumn("_part", _part_number(target, "_key", starts))
    return assigned_df.withColumns(
        {
            "split": expr("IF(_part = 0, 'test', 'train')"),
            "fold": expr("nullif(_part, 0) - 1"),
        }
    ).drop("_key", "_part")


def stratified_kfold(
    df: DataFrame, id_column: str, target: str, folds: int = FOLDS
) -> DataFrame:
    """Return the labelled rows with an unshuffled, stratified ``fold``.

    Each class is split into consecutive folds in id order. The class with the lowest id is
    allocated first, which determines the folds that get an extra row.
    """
    labelled_df = filter_labelled(df, target)
    ids = labelled_df.select(
        column(target).alias("label"), column(id_column).alias("id")
    )
    class_stats = (
        ids.groupBy("label")
        .agg(F.min("id").alias("first_id"), count("*").alias("size"))
        .collect()
    )
    first_label = (
        min(class_stats, key=lambda row: row.first_id).label if class_stats else 0
    )
    sizes = {row.label: row.size for row in class_stats}
    fold_sizes = dict(
        zip(
            (first_label, 1 - first_label),
            round_robin_fold_sizes(
                sizes.get(first_label, 0), sizes.get(1 - first_label, 0), folds
            ),
        )
    )
    starts = [
        (label, offset + 1)
        for label in (0, 1)
        for offset in accumulate(fold_sizes[label][:-1])
    ]

    # Sort only the ids, then use the few boundary ids to assign folds to the full rows without a shuffle.
    numbered_ids = with_row_number(ids, ["label"], [col("id")], "position")
    is_fold_start = " OR ".join(
        [
            "false",
            *(f"(label = {label} AND position = {start})" for label, start in starts),
        ]
    )
    boundary_ids = {
        (row.label, row.position): row.id
        for row in numbered_ids.where(is_fold_start).collect()
    }
    boundary_flags = (
        (
            (column(target) == label)
            & (column(id_column) >= boundary_ids[label, start])
        ).cast("int")
        for label, start in starts
        if (label, start) in boundary_ids
    )
    return labelled_df.withColumn("fold", sum(boundary_flags, lit(0)))


def seeded_shuffle(
    df: DataFrame, id_column: str, seed: int = SEED, name: str = "row_no"
) -> DataFrame:
    """Number the rows from 0 to n - 1 in a random order."""
    shuffled = OrderedGroups.by_hash(df, random_key(id_column, "shuffle", seed))
    return (
        shuffled.with_running_sums({name: lit(1)})
        .result()
        .withColumn(name, col(name) - 1)
    )


def bounded_sample(
    df: DataFrame, id_column: str, n: int = BACKGROUND_ROWS, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of ``n`` rows without replacement, or all rows if there are fewer.

    Selects the rows with the lowest random keys. A plain top-n would collect ``n`` rows from every
    task, so the keys are prefiltered by a threshold. Its margin is wide enough that the probability
    of keeping too few rows is below 1e-40.
    """
    key = random_key(id_column, "sample", seed)
    keep_fraction = Fraction(2 * n + 200, df.count() + 1)
    candidates = (
        df.where(key < math.floor((keep_fraction - Fraction(1, 2)) * 2**64))
        if keep_fraction < 1
        else df
    )
    return candidates.orderBy(key).limit(n)


def random_oversample(
    train_df: DataFrame, id_column: str, target: str, seed: int = SEED
) -> DataFrame:
    """Return the labelled rows with the ``n_copies`` that oversample the minority class to the majority size.

    Every row is kept once, and the extra copies are sampled uniformly with replacement from the minority
    class. Model fitting uses the count as a sample weight; ``explode_copies`` expands it into rows.
    """
    labelled_df = filter_labelled(train_df, target)
    single_copy = lit(1).cast("bigint")
    sizes = class_sizes(labelled_df, target)
    n_minority, n_majority = sorted(sizes)
    if n_minority in (0, n_majority):
        return labelled_df.withColumn("n_copies", single_copy)

    draws = labelled_df.sparkSession.range(
        n_majority - n_minority,
        numPartitions=math.ceil((n_majority - n_minority) / _DRAWS_PER_TASK),
    )
    draw_counts = draws.groupBy(
        pmod(random_key("id", "draw", seed), lit(n_minority)).alias("_slot")
    ).agg(count("*").alias("_drawn"))
    is_minority = column(target) == sizes.index(n_minority)
    minority_df = seeded_shuffle(
        labelled_df.where(is_minority), id_column, seed, "_slot"
    ).join(draw_counts, "_slot", "left")
    minority_df = minority_df.withColumn("n_copies", expr("1 + nvl(_drawn, 0)")).drop(
        "_slot", "_drawn"
    )
    return (
        labelled_df.where(~is_minority)
        .withColumn("n_copies", single_copy)
        .unionByName(minority_df)
    )


def explode_numbered_copies(df: DataFrame, chunk_size: int = 1024) -> DataFrame:
    """Emit one row per copy with a 0-based ``copy_no``. Large counts are chunked and repartitioned to avoid skew."""
    chunks = (
        df.where(col("n_copies") > chunk_size)
        .withColumn(
            "copy_no", explode(expr(f"sequence(0L, n_copies - 1, {chunk_size})"))
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    starts = (
        df.where(col("n_copies") <= chunk_size)
        .withColumn("copy_no", lit(0).cast("bigint"))
        .unionByName(chunks)
    )
    sequence_sql = f"sequence(copy_no, least(copy_no + {chunk_size}, n_copies) - 1)"
    return starts.withColumn("copy_no", explode(expr(sequence_sql)))


def explode_copies(df: DataFrame, chunk_size: int = 1024) -> DataFrame:
    """Repeat each row ``n_copies`` times and drop that column."""
    return explode_numbered_copies(df, chunk_size).drop("n_copies", "copy_no")
