"""Random forests and gradient-boosted trees trained with MLlib, which evaluates splits on all training rows.

MLlib assembles a model on the driver, and the size of a tree of unlimited depth grows with the row count. Forests are
therefore trained in small batches of trees (``groves``), concurrently as far as driver memory allows. Each batch is
saved as soon as it completes, and the executors convert the files to a ``TreeTable``. Only the depth limits a tree.

Forests are trained as regressions on the 0/1 label. This gives the same splits as the Gini criterion, with class
proportions as leaf values, whereas MLlib's classifier merges sibling leaves with the same majority class, which
coarsens the probabilities.

When the data exceeds one task, forests and depth-limited boosted trees are trained by ``level_passes``, which
implements the same algorithm.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import accumulate, chain
from time import perf_counter
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from cohortscope.functions.columns import double_sql, aliased_exprs
from cohortscope.models import level_passes
from cohortscope.models.binned import ROWS_PER_TASK, BinnedExamples, get_all_examples
from cohortscope.models.training_set import NO_FOLD, TrainingSet
from cohortscope.models.tree_table import TreeTable, pack_trees
from cohortscope.models.trees import BINS, MAX_DEPTH
from cohortscope.operators.reshape import union_by_name
from cohortscope.session import MAX_CONCURRENT_JOBS, driver_heap_bytes, run_concurrently
from cohortscope.storage import scratch_folder, materialize_step

# Use large batches on small data, where overhead dominates, and on large data, which each fit converts and caches
# again. Medium-sized data fills only a few tasks, so more, smaller batches improve core utilisation.
FEW_ROWS, MANY_ROWS = 16_384, 8 * ROWS_PER_TASK
LARGE_GROVE, SMALL_GROVE = 50, 10
MAX_GROVE_NODES = 1_000_000
# The batch size doubles as long as a batch's bootstrap samples total at most this many rows.
_DOUBLING_ROWS = 500_000
# Row limit for a batch of deep trees, whose bootstrap samples are shuffled together. A single sample may exceed it.
_MAX_BAGGED_ROWS = 2**25
# Minimum sampling pool size, in bootstrap samples, so that even a single tree rarely samples a row twice.
_MIN_POOL_BOOTSTRAPS = 8
# Driver memory that MLlib needs to assemble and write one node.
_DRIVER_BYTES_PER_NODE = 450
# Node histogram memory per running task, outside Spark's managed memory.
_HISTOGRAM_MB = 64
_STEPS_PER_CHECKPOINT = 10
_SEED_STRIDE = 1_000_003


class TreeBatch(NamedTuple):
    """One fit excluding fold ``held_out``: forest trees starting at ``first_tree``, or boosting at ``rate``."""

    held_out: int
    depth: int
    n_trees: int
    first_tree: int = 0
    rate: float | None = None


class FittedTrees(NamedTuple):
    """Fitted trees, numbered consecutively across batches, and the training time of each in seconds."""

    table: TreeTable
    seconds: np.ndarray


def depth_of(params: Mapping) -> int:
    return MAX_DEPTH if params["max_depth"] is None else params["max_depth"]


def first_tree_numbers(groves: Sequence[TreeBatch]) -> list[int]:
    return list(accumulate((batch.n_trees for batch in groves[:-1]), initial=0))


def _bootstrap_size(train: TrainingSet, examples: BinnedExamples, held_out: int) -> int:
    return min(examples.count(held_out), train.limits.tree_rows or examples.count())


def pool_fraction(
    train: TrainingSet, examples: BinnedExamples, batch: TreeBatch
) -> float:
    """Return the fraction of rows a batch bootstraps from; 1 unless ``tree_rows`` makes the samples small.

    MLlib scans every input row at every level, sampled or not. A batch with small samples therefore gets its own
    random pool, sized to their total. Every row of the table keeps the same sampling probability.
    """
    if batch.rate is not None:
        return 1.0
    pool_rows = max(batch.n_trees, _MIN_POOL_BOOTSTRAPS) * _bootstrap_size(
        train, examples, batch.held_out
    )
    return min(pool_rows / examples.count(batch.held_out), 1.0)


def _estimate_tree_nodes(examples: BinnedExamples, n_rows: int, depth: int) -> int:
    """Estimate the node count conservatively: even on pure noise, a full tree has fewer nodes than half its rows."""
    return min(2 ** (depth + 1), 2 * examples.bins.n_combinations, n_rows // 2 + 1)


def plan_forest_batches(
    train: TrainingSet,
    examples: BinnedExamples,
    held_out: int,
    n_trees: int,
    depth: int,
) -> list[TreeBatch]:
    """Split a forest into batches, independently of the cluster. A larger forest starts with the same batches."""
    n_rows = _bootstrap_size(train, examples, held_out)
    max_batch_size = (
        MAX_GROVE_NODES // _estimate_tree_nodes(examples, n_rows, depth) or 1
    )
    use_level_passes = should_use_level_passes(
        train, examples, TreeBatch(held_out, depth, n_trees)
    )
    if use_level_passes and depth > level_passes.MAX_LEVELS:
        max_batch_size = _MAX_BAGGED_ROWS // n_rows or 1
    use_small_batches = FEW_ROWS < n_rows < MANY_ROWS and not use_level_passes
    batches = []
    first_tree = 0
    batch_size = min(SMALL_GROVE if use_small_batches else LARGE_GROVE, max_batch_size)
    while first_tree < n_trees:
        if (
            batch_size < first_tree <= max_batch_size
            and first_tree * n_rows <= _DOUBLING_ROWS
        ):
            batch_size = first_tree
        batches.append(
            TreeBatch(
                held_out, depth, min(batch_size, n_trees - first_tree), first_tree
            )
        )
        first_tree += batch_size
    return batches


def _max_concurrent_fits(
    train: TrainingSet, examples: BinnedExamples, groves: Sequence[TreeBatch]
) -> int:
    """Return how many batches fit in half the driver heap, capped at the number needed to saturate the cores.

    Each running fit caches a copy of its rows. One extra fit uses the idle time between the others' passes.
    """

    def estimate_driver_bytes(batch: TreeBatch) -> int:
        n_rows = (
            examples.count(batch.held_out)
            if batch.rate
            else _bootstrap_size(train, examples, batch.held_out)
        )
        return (
            batch.n_trees
            * _estimate_tree_nodes(examples, n_rows, batch.depth)
            * _DRIVER_BYTES_PER_NODE
        )

    spark = examples.rows.sparkSession
    required_bytes = max(map(estimate_driver_bytes, groves))
    available_bytes = driver_heap_bytes(spark) // 2
    if required_bytes > available_bytes:
        raise ValueError(
            f"Trees this deep on {examples.count()} rows could need a driver heap of {2 * required_bytes >> 20} MB; "
            "give it that much, or lower max_depth or a forest's tree_rows"
        )
    n_tasks = math.ceil(
        examples.tasks * max(pool_fraction(train, examples, batch) for batch in groves)
    )
    parallelism_limit = math.ceil(spark.sparkContext.defaultParallelism / n_tasks) + 1
    return min(
        available_bytes // (required_bytes + (_HISTOGRAM_MB << 20)) or 1,
        parallelism_limit,
        MAX_CONCURRENT_JOBS,
    )


def _build_estimator(
    train: TrainingSet, examples: BinnedExamples, batch: TreeBatch
) -> RandomForestRegressor | GBTClassifier:
    common_params = {
        "weightCol": "weight",
        "maxDepth": batch.depth,
        "maxBins": BINS,
        "maxMemoryInMB": _HISTOGRAM_MB,
        "checkpointInterval": _STEPS_PER_CHECKPOINT,
        "seed": train.seed + _SEED_STRIDE * batch.first_tree,
    }
    if batch.rate is not None:
        return GBTClassifier(
            maxIter=batch.n_trees, stepSize=batch.rate, **common_params
        )
    pool_rows = pool_fraction(train, examples, batch) * examples.count(batch.held_out)
    sample_rate = _bootstrap_size(train, examples, batch.held_out) / pool_rows
    return RandomForestRegressor(
        numTrees=batch.n_trees,
        featureSubsetStrategy="sqrt",
        subsamplingRate=sample_rate,
        cacheNodeIds=True,
        **common_params,
    )


def _read_saved_nodes(
    spark: SparkSession, folder: str, groves: Sequence[TreeBatch], parts: Sequence[int]
) -> DataFrame:
    """Read saved models as one row per node, with child pointers and the subfolder number as ``part``."""
    nodes_df = spark.read.parquet(*(f"{folder}/{part}/data" for part in parts)).select(
        regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]*$", 1)
        .cast("int")
        .alias("part"),
        "treeID",
        "nodeData.*",
    )
    value_expr = "prediction"
    if groves[0].rate is not None:
        # MLlib's margin is half the log-odds, and its first tree is not scaled by the learning rate.
        value_expr += f" * 2 * IF(treeID = 0, 1, array({', '.join(double_sql(batch.rate) for batch in groves)})[part])"
    flag_goes_left = (
        "split.numCategories > 0 AND get(split.leftCategoriesOrThreshold, 0) = 1"
    )
    return nodes_df.select(
        "part",
        *aliased_exprs(
            tree_no=f"array({', '.join(map(str, first_tree_numbers(groves)))})[part] + treeID",
            node_no="id",
            feature_no="IF(leftChild < 0, NULL, split.featureIndex)",
            threshold=f"IF(leftChild < 0, NULL, IF({flag_goes_left}, 0, split.leftCategoriesOrThreshold[0]))",
            left_no=f"IF({flag_goes_left}, rightChild, leftChild)",
            right_no=f"IF({flag_goes_left}, leftChild, rightChild)",
            # A bootstrap sample of a very small dataset can be empty.
            cover="greatest(impurityStats[0], 1E-12D)",
            leaf_value=value_expr,
        ),
    )


def should_use_level_passes(
    train: TrainingSet, examples: BinnedExamples, batch: TreeBatch
) -> bool:
    """Return whether to train the batch with ``level_passes`` instead of MLlib.

    Small datasets do not justify a Python pass, and small bootstrap samples already use small pools.
    """
    is_full_bootstrap = _bootstrap_size(
        train, examples, batch.held_out
    ) == examples.count(batch.held_out)
    is_eligible = (
        is_full_bootstrap
        if batch.rate is None
        else batch.depth <= level_passes.MAX_LEVELS
    )
    return examples.tasks > 1 and batch.depth > 0 and is_eligible


def grow(
    train: TrainingSet,
    examples: BinnedExamples,
    groves: Sequence[TreeBatch],
    finish: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> FittedTrees:
    """Fit tree batches of one model family.

    Internal nodes also keep their values, and thresholds are bin indices until ``finish`` is applied.
    """
    spark = examples.rows.sparkSession
    boosted = groves[0].rate is not None
    get_rows_excluding_fold = cache(partial(examples.for_mllib, boosted=boosted))
    seconds = np.zeros(len(groves))

    def get_training_rows(batch: TreeBatch) -> DataFrame:
        if (fraction := pool_fraction(train, examples, batch)) < 1:
            return examples.thinned(fraction, batch.first_tree).for_mllib(
                batch.held_out, boosted
            )
        return get_rows_excluding_fold(batch.held_out)

    def fit_and_save(folder: str, part: int) -> None:
        estimator = _build_estimator(train, examples, groves[part])
        train_df = get_training_rows(groves[part])
        start_time = perf_counter()
        # ``fit`` would also wrap every tree in a Python object, which takes longer than training a small batch.
        model = estimator._fit_java(train_df)
        seconds[part] = perf_counter() - start_time
        model.write().save(f"{folder}/{part}")

    def fit_with_mllib(parts: list[int]) -> DataFrame:
        concurrency = _max_concurrent_fits(
            train, examples, [groves[part] for part in parts]
        )
        with scratch_folder(spark, "groves") as folder:
            largest_first = sorted(
                parts, key=lambda part: -groves[part].n_trees * groves[part].depth
            )
            run_concurrently(
                (partial(fit_and_save, folder, part) for part in largest_first),
                concurrency,
            )
        return pack_trees(
            _read_saved_nodes(spark, folder, groves, parts), len(groves), finish
        )

    def fit_with_level_passes(parts: list[int]) -> Iterator[DataFrame]:
        """Fit the batches of one ensemble, yielding a DataFrame of trees for each."""
        batches = [groves[part] for part in parts]
        tree_offsets = first_tree_numbers(groves)
        if boosted:
            grower = level_passes.boosting_grower(
                examples, batches[0].held_out, batches[0].depth, batches[0].rate
            )
        else:
            grower = level_passes.forest_grower(
                examples, batches[0].held_out, batches[0].depth, train.seed
            )
        with grower as grow_trees:
            for part, batch in zip(parts, batches):
                pack = partial(
                    level_passes.packed_tree,
                    finish,
                    tree_offsets[part] - batch.first_tree,
                )
                start_time = perf_counter()
                trees_df = grow_trees(
                    range(batch.first_tree, batch.first_tree + batch.n_trees), pack
                )
                seconds[part] = perf_counter() - start_time
                yield trees_df

    def fit_all_batches() -> DataFrame:
        ensembles = defaultdict(list)
        for part, batch in enumerate(groves):
            key = (
                (batch.held_out, batch.depth, batch.rate)
                if should_use_level_passes(train, examples, batch)
                else None
            )
            ensembles[key].append(part)
        mllib_dfs = [fit_with_mllib(ensembles.pop(None))] if None in ensembles else []
        return union_by_name(
            chain(mllib_dfs, *map(fit_with_level_passes, ensembles.values()))
        )

    table = TreeTable.of(boosted, materialize_step(fit_all_batches, "trees"))
    sizes = [batch.n_trees for batch in groves]
    return FittedTrees(table, np.repeat(seconds / sizes, sizes))


def fit_forest(train: TrainingSet, params: Mapping) -> TreeTable:
    """Fit class-balanced Gini trees on bootstrap samples, with sqrt(n_features) candidate features per node."""
    examples = get_all_examples(train)
    batches = plan_forest_batches(
        train, examples, NO_FOLD, params["n_estimators"], depth_of(params)
    )
    return grow(train, examples, batches, examples.bins.with_real_thresholds).table


def fit_boosted(train: TrainingSet, params: Mapping) -> TreeTable:
    """Fit unweighted gradient-boosted trees with log loss."""
    examples = get_all_examples(train)
    batch = TreeBatch(
        NO_FOLD, depth_of(params), params["n_estimators"], rate=params["learning_rate"]
    )
    return grow(train, examples, [batch], examples.bins.with_real_thresholds).table
