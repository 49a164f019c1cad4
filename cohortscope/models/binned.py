"""Binned training data for random forests and boosted trees: one row per record copy, with bin indices as features.

The table is built once per training set and shared by both model families for hyperparameter search and refitting.
MLlib seeds its sampling per partition, so rows are partitioned and sorted by key, and the partition count depends
only on the row count. The same seed therefore produces the same model on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from cohortscope.models import trees
from cohortscope.models.training_set import NO_FOLD, FoldCounts, TrainingSet
from cohortscope.operators.quantiles import exact_quantiles
from cohortscope.operators.reshape import melt_numbers, union_by_name
from cohortscope.operators.sampling import bounded_sample, explode_numbered_copies
from cohortscope.storage import materialize

# Each task keeps a histogram for every active node, so forest tasks need many rows to justify the overhead.
ROWS_PER_TASK = 262_144
# Boosting has few nodes and no sub-forests to train in parallel, so even a small table is split into a few tasks.
_FEW_TASKS, _MIN_BOOSTED_TASK_ROWS = 8, 16_384

_METADATA_COLUMNS = ("key", "fold", "label", "n_copies", "copy_no")
# Weights quantised to this step sum without rounding error, so the learner can detect pure nodes.
_WEIGHT_STEP = 2.0**-16


@dataclass(frozen=True)
class QuantileBins:
    """Per-feature quantile bins that define the candidate splits for tree models."""

    edges: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, features: Sequence[str]) -> QuantileBins:
        """Compute bin edges from exact quantiles of all rows.

        The minimum and maximum are included so that even the rarest binary feature gets two bins. An edge is
        placed between each pair of consecutive distinct quantiles: directly next to a value that spans several
        quantiles, giving that value its own bin, and otherwise at the midpoint.
        """
        probabilities = {
            f"q{level}": level / (trees.BINS - 1) for level in range(trees.BINS)
        }
        quantiles_df = exact_quantiles(
            melt_numbers(rows, features), ["feature_no"], probabilities
        )
        edges = np.full((len(features), trees.BINS - 1), np.inf)
        for feature_idx, *quantiles in quantiles_df.select(
            "feature_no", *probabilities
        ).collect():
            values, counts = np.unique(quantiles, return_counts=True)
            lower = values[:-1]
            upper = np.nextafter(values[1:], -np.inf)
            midpoints = np.clip(lower / 2 + values[1:] / 2, lower, upper)
            edges[feature_idx, : len(lower)] = np.where(
                counts[:-1] > 1, lower, np.where(counts[1:] > 1, upper, midpoints)
            )
        return cls(edges)

    def with_codes(
        self, rows: DataFrame, features: Sequence[str], codes: Sequence[str]
    ) -> DataFrame:
        """Add a bin index column for each feature, named by the corresponding entry in ``codes``."""
        # Bucketizer uses left-closed bins and requires at least two, even for a constant feature.
        inner_splits = (
            np.nextafter(edges[np.isfinite(edges)], math.inf).tolist() or [0.0]
            for edges in self.edges
        )
        splits = [
            [-math.inf, *feature_splits, math.inf] for feature_splits in inner_splits
        ]
        return Bucketizer(
            splitsArray=splits, inputCols=list(features), outputCols=list(codes)
        ).transform(rows)

    @property
    def counts(self) -> list[int]:
        return (np.isfinite(self.edges).sum(axis=1) + 1).tolist()

    @property
    def n_combinations(self) -> int:
        return math.prod(self.counts)

    @property
    def attributes(self) -> dict:
        """ML attribute metadata that marks two-bin features as binary.

        MLlib derives thresholds for numeric features from a sample, which can miss a rare binary value.
        """
        attrs_by_type: dict[str, list] = {}
        for feature_idx, n_bins in enumerate(self.counts):
            attrs_by_type.setdefault("binary" if n_bins == 2 else "numeric", []).append(
                {"idx": feature_idx}
            )
        return {"ml_attr": {"num_attrs": len(self.edges), "attrs": attrs_by_type}}

    def with_real_thresholds(self, nodes: np.ndarray) -> np.ndarray:
        nodes, is_split = nodes.copy(), nodes["feature"] != trees.LEAF
        nodes["threshold"][is_split] = self.edges[
            nodes["feature"][is_split], nodes["threshold"][is_split].astype(int)
        ]
        return nodes


@dataclass(frozen=True)
class BinnedExamples:
    """Binned training ``rows``, with per-fold counts in ``folds``.

    ``stands_for`` is the sampling weight per class: the number of training set rows that each row represents.
    """

    rows: DataFrame
    bins: QuantileBins
    folds: FoldCounts
    stands_for: np.ndarray

    @property
    def codes(self) -> list[str]:
        """Names of the bin index columns."""
        return self.rows.columns[len(_METADATA_COLUMNS) :]

    def count(self, holdout_fold: int = NO_FOLD) -> int:
        return int(self.folds.fitted_sizes(holdout_fold).sum())

    @property
    def tasks(self) -> int:
        return math.ceil(self.count() / ROWS_PER_TASK)

    def thinned(self, fraction: float, seed: int) -> BinnedExamples:
        """Sample a ``fraction`` of the rows using ``seed``. Counts and weights still reflect all rows."""
        is_sampled = pmod(xxhash64("key", lit(seed)), lit(2**52)) < fraction * 2**52
        return replace(
            self,
            rows=_repartition_and_sort(
                self.rows.where(is_sampled), math.ceil(fraction * self.tasks)
            ),
        )

    def class_weights(
        self, holdout_fold: int = NO_FOLD, balanced: bool = False
    ) -> np.ndarray:
        """Return weights that equalise the classes if ``balanced``, or else restore the training set's class ratio."""
        weights = (
            self.folds.class_weights(holdout_fold)
            if balanced
            else self.stands_for / self.stands_for.min()
        )
        return np.rint(weights / _WEIGHT_STEP) * _WEIGHT_STEP

    def weight(self, holdout_fold: int = NO_FOLD, balanced: bool = False) -> Column:
        control_weight, case_weight = self.class_weights(
            holdout_fold, balanced
        ).tolist()
        return (
            when(col("label") == 1, case_weight)
            .otherwise(control_weight)
            .alias("weight")
        )

    def for_mllib(self, holdout_fold: int, boosted: bool) -> DataFrame:
        """Return ``label``, ``weight`` and ``features``, excluding the holdout fold. Forests use balanced weights."""
        train_df = self.rows.where(col("fold") != holdout_fold)
        tasks = min(math.ceil(self.count() / _MIN_BOOSTED_TASK_ROWS), _FEW_TASKS)
        if boosted and tasks > self.tasks:
            train_df = _repartition_and_sort(train_df, tasks)
        vector = array_to_vector(
            expr(f"CAST(array({', '.join(self.codes)}) AS ARRAY<DOUBLE>)")
        )
        features = vector.alias("features", metadata=self.bins.attributes)
        return train_df.select(
            "label", self.weight(holdout_fold, balanced=not boosted), features
        )


def _repartition_and_sort(rows: DataFrame, tasks: int) -> DataFrame:
    return rows.repartition(tasks, "key").sortWithinPartitions("key")


@contextmanager
def _cached(
    train: TrainingSet, rows: DataFrame, n_rows: int, bins: QuantileBins
) -> Iterator[BinnedExamples]:
    partitioned_df = _repartition_and_sort(rows, math.ceil(n_rows / ROWS_PER_TASK))
    # Checkpointing also truncates the lineage, so the upstream query is not replanned for every fit.
    cached_df = materialize(partitioned_df).persist()
    sizes = np.zeros_like(train.folds.sizes)
    try:
        for fold, label, count in cached_df.groupBy("fold", "label").count().collect():
            sizes[fold, label] = count
        yield BinnedExamples(
            cached_df,
            bins,
            FoldCounts(sizes),
            train.folds.sizes.sum(axis=0) / sizes.sum(axis=0),
        )
    finally:
        cached_df.unpersist()


def get_all_examples(train: TrainingSet) -> BinnedExamples:
    def build_examples():
        bins = QuantileBins.of(train.rows, train.cells)
        bin_cols = [f"bin{idx}" for idx in range(len(train.cells))]
        binned_df = explode_numbered_copies(
            bins.with_codes(train.rows, train.cells, bin_cols)
        ).selectExpr(
            "xxhash64(_key, copy_no) AS key",
            "fold",
            "int(_y) AS label",
            "n_copies",
            "copy_no",
            *(f"tinyint({bin_col}) AS {bin_col}" for bin_col in bin_cols),
        )
        return _cached(train, binned_df, train.folds.sizes.sum(), bins)

    return train.shared.get("examples", build_examples)


def sample_search_examples(train: TrainingSet) -> BinnedExamples:
    """Return a stratified sample of at most ``limits.search_rows`` rows from ``get_all_examples``.

    Rows are sampled uniformly within each class, and the minority class gets up to half of the limit.
    """
    examples = get_all_examples(train)
    max_rows = train.limits.search_rows
    if max_rows is None or examples.count() <= max_rows:
        return examples

    def build_sample():
        quotas = [
            max(max_rows // 2, max_rows - int(n_other))
            for n_other in examples.folds.fitted_sizes(NO_FOLD)[::-1]
        ]
        sampled_df = union_by_name(
            bounded_sample(
                examples.rows.where(col("label") == label), "key", quota, train.seed
            )
            for label, quota in enumerate(quotas)
        )
        return _cached(train, sampled_df, max_rows, examples.bins)

    return train.shared.get(("examples", max_rows), build_sample)
