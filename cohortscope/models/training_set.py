"""Training data packed once into bounded-size shards for iterative fitting.

Each shard holds the labels ``y``, each row's validation ``fold``, its number of ``copies`` after
oversampling, and the imputed feature matrix ``x``. The first few hundred shards are hash-partitioned
by row ID, so each is a uniform sample suitable for an initial estimate, regardless of the input
layout. Any remaining rows are only used in aggregations, so they are packed within their existing
partitions. This bounds the shuffle size however large the table is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from threading import RLock
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from cohortscope.functions.columns import column
from cohortscope.functions.statistics import PROBABILITY_CLIP
from cohortscope.operators.arrays import (
    Block,
    Blocks,
    to_block_row,
    select_features,
    to_matrix,
)
from cohortscope.operators.balance import class_sizes
from cohortscope.operators.prepare import fill_missing, filter_labelled, median_fills
from cohortscope.operators.sampling import (
    SEED,
    bounded_sample,
    random_key,
    random_oversample,
)
from cohortscope.session import run_concurrently

T = TypeVar("T")

# Target shard count, adjusted as needed to keep shard sizes within the bounds below.
TYPICAL_SHARDS = 8
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 8192, 32768
MAX_DEALT_SHARDS = 512
SHARDS_PER_TASK = 16

# Sentinel held-out fold for a fit that uses every training row.
NO_FOLD = -1

# Metrics that cross-validation records for each configuration and fold, in this order.
FOLD_MEASURES = ("train_loss", "valid_loss", "train_errors", "score_time", "fit_time")

_METADATA_COLUMNS = ("_shard", "_key", "_y", "fold", "n_copies")
_SHARD_SCHEMA = "shard int, y binary, fold binary, copies binary, x binary"


class SingleClassError(ValueError):
    """Raised when the training data does not contain both classes."""


@dataclass(frozen=True)
class Limits:
    """Limits on training cost, independent of table size.

    ``search_rows``: maximum training rows per trial in a tree hyperparameter search. Trials are validated on
    all held-out rows, and the best configuration is refitted on all training rows. If None, every trial uses
    all rows of its training folds.
    ``tree_rows``: approximate maximum bootstrap sample size per forest tree. If None, the full row count is used.
    A tree of unlimited depth grows with its sample and must fit in driver memory.
    ``landmarks``: number of rows used to approximate the RBF kernel.
    """

    search_rows: int | None = 10_000
    tree_rows: int | None = None
    landmarks: int = 128

    def __post_init__(self) -> None:
        if (
            any(
                limit is not None and limit < 100
                for limit in (self.search_rows, self.tree_rows)
            )
            or self.landmarks < 1
        ):
            raise ValueError(
                "search_rows and tree_rows must be at least 100 or None, and landmarks positive"
            )


def log_losses(y: np.ndarray, y_prob: np.ndarray) -> np.ndarray:
    return -np.log(
        np.clip(
            np.where(y == 1, y_prob, 1 - y_prob), PROBABILITY_CLIP, 1 - PROBABILITY_CLIP
        )
    )


@dataclass(frozen=True)
class FoldCounts:
    """Row counts by fold and class, including oversampled copies, used to compute weights and mean losses."""

    sizes: np.ndarray

    def __len__(self) -> int:
        return len(self.sizes)

    def fitted_sizes(self, held_out: int) -> np.ndarray:
        return self.sizes[np.arange(len(self)) != held_out].sum(axis=0)

    def class_weights(self, held_out: int) -> np.ndarray:
        """Return balanced class weights, scaled so that the total weight equals the training row count."""
        sizes = self.fitted_sizes(held_out)
        return sizes.sum() / (2 * np.maximum(sizes, 1))

    def row_weights(self, shard: Block, held_out: int, balanced: bool) -> np.ndarray:
        weights = np.where(shard.fold == held_out, 0.0, shard.copies)
        return weights * self.class_weights(held_out)[shard.y] if balanced else weights

    def outcome_shares(
        self, shard: Block, held_out: int, y_prob: np.ndarray, y_pred: np.ndarray
    ) -> np.ndarray:
        """Return a shard's contribution to the mean training and validation log losses and the training error count."""
        losses = log_losses(shard.y, y_prob) * shard.copies
        is_held_out = shard.fold == held_out
        row_counts = [self.fitted_sizes(held_out).sum(), self.sizes[held_out].sum()]
        errors = shard.copies @ ((y_pred != shard.y) & ~is_held_out)
        return np.append(np.bincount(is_held_out, losses, 2) / row_counts, errors)


class SharedTables(ExitStack):
    """Thread-safe cache of tables shared by model families, built lazily and released when the training set closes."""

    def __init__(self) -> None:
        super().__init__()
        self._lock, self._built = RLock(), {}

    def get(self, key: Hashable, factory: Callable[[], AbstractContextManager[T]]) -> T:
        with self._lock:
            if key not in self._built:
                self._built[key] = self.enter_context(factory())
            return self._built[key]


@dataclass(frozen=True)
class TrainingSet:
    """Imputed training ``rows`` and their packed ``shards``. Shards with IDs below ``n_dealt`` are uniform samples."""

    rows: DataFrame
    shards: Blocks
    n_dealt: int
    folds: FoldCounts
    fills: dict[str, float]
    seed: int
    limits: Limits
    shared: SharedTables

    @property
    def cells(self) -> list[str]:
        """The feature columns of ``rows``."""
        return self.rows.columns[len(_METADATA_COLUMNS) :]

    def sample(self, n_rows: int) -> Block:
        """Return a uniform sample of at most ``n_rows`` rows, in random order."""
        return Block(
            **_to_shard_arrays(
                bounded_sample(self.rows, "_key", n_rows, self.seed)
                .toArrow()
                .sort_by("_key")
            )
        )


def require_both_classes(sizes: Sequence[int], target: str) -> None:
    if min(sizes) == 0:
        raise SingleClassError(
            f"Training needs both classes of '{target}', but they have {sizes} rows"
        )


def shard_count(n_rows: int) -> int:
    return math.ceil(
        n_rows / min(max(n_rows / TYPICAL_SHARDS, MIN_SHARD_ROWS), MAX_SHARD_ROWS)
    )


def task_count_for_shards(spark: SparkSession, n_shards: int) -> int:
    """Return the task count: one task per shard until all cores are used, then multiple shards per task."""
    return min(
        n_shards,
        max(
            spark.sparkContext.defaultParallelism, math.ceil(n_shards / SHARDS_PER_TASK)
        ),
    )


def _to_shard_arrays(rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        "y": rows["_y"].to_numpy().astype(np.int8),
        "fold": rows["fold"].to_numpy().astype(np.int16),
        "copies": rows["n_copies"].to_numpy().astype(float),
        "x": to_matrix(rows.columns[len(_METADATA_COLUMNS) :]),
    }


def _pack_shards(rows: DataFrame, n_dealt: int, n_unshuffled_tasks: int) -> Blocks:
    """Pack ``rows`` into shards. Expects ``_METADATA_COLUMNS`` followed by the feature columns."""

    def pack_shard(shard: pa.Table | pa.RecordBatch) -> pa.RecordBatch:
        return to_block_row(
            {"shard": shard["_shard"][0].as_py(), **_to_shard_arrays(shard)}
        )

    n_shuffled_tasks = task_count_for_shards(rows.sparkSession, n_dealt)
    needs_shuffle = col("_shard") < n_dealt
    shards_df = rows.where(needs_shuffle) if n_unshuffled_tasks else rows
    shards_df = (
        shards_df.repartitionById(n_shuffled_tasks, col("_shard"))
        .groupBy("_shard")
        .applyInArrow(
            lambda shard: pa.Table.from_batches([pack_shard(shard.sort_by("_key"))]),
            _SHARD_SCHEMA,
        )
    )
    if n_unshuffled_tasks:
        shards_df = shards_df.union(
            rows.where(~needs_shuffle).mapInArrow(
                lambda batches: map(pack_shard, batches), _SHARD_SCHEMA
            )
        )
    return Blocks(shards_df, n_shuffled_tasks + n_unshuffled_tasks)


@contextmanager
def training_set(
    df: DataFrame,
    id_column: str,
    features: Sequence[str],
    target: str,
    folds: int = 1,
    oversample: bool = False,
    seed: int = SEED,
    limits: Limits = Limits(),
) -> Iterator[TrainingSet]:
    """Cache the labelled rows of ``df`` for training. If ``folds > 1``, ``df`` must have a ``fold`` column.

    Missing values are imputed with the medians of the labelled rows, computed before oversampling.
    Oversampled copies are stored as a row weight, so they always stay in the original row's fold.
    """
    labelled_df = filter_labelled(df, target).withColumns(
        {"fold": col("fold") if folds > 1 else lit(0), "n_copies": lit(1)}
    )
    fill_values, class_counts, weighted_df = run_concurrently(
        [
            lambda: median_fills(labelled_df, features),
            lambda: class_sizes(labelled_df, target),
            lambda: (
                random_oversample(labelled_df, id_column, target, seed)
                if oversample
                else labelled_df
            ),
        ]
    )
    require_both_classes(class_counts, target)
    if sum(class_counts) < folds:
        raise ValueError(f"{sum(class_counts)} training rows cannot fill {folds} folds")
    n_shards = shard_count(sum(class_counts))
    shard_key = random_key(id_column, "shard", seed)
    n_shuffled_shards = min(n_shards, MAX_DEALT_SHARDS)
    metadata_columns = {
        "_shard": pmod(shard_key, lit(n_shards)).cast("int"),
        "_key": shard_key,
        "_y": column(target),
    }
    imputed_df = select_features(
        fill_missing(weighted_df, fill_values).withColumns(metadata_columns),
        features,
        _METADATA_COLUMNS,
    )
    fold_sizes = np.zeros((folds, 2))
    for fold, label, copies in (
        imputed_df.groupBy("fold", "_y").sum("n_copies").collect()
    ):
        fold_sizes[fold, label] = copies
    packed_shards = _pack_shards(
        imputed_df,
        n_shuffled_shards,
        labelled_df.rdd.getNumPartitions() if n_shards > n_shuffled_shards else 0,
    )
    with packed_shards.cached() as shards, SharedTables() as shared:
        yield TrainingSet(
            imputed_df,
            shards,
            n_shuffled_shards,
            FoldCounts(fold_sizes),
            fill_values,
            seed,
            limits,
            shared,
        )
