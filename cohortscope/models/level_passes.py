"""Level-wise tree training for large tables, using one Spark aggregation over all rows per level.

MLlib passes each row through every tree in a batch, which is memory-bound on large tables. Here the binned rows are
packed into columnar blocks, each task builds histograms one tree at a time, and Spark sums them. Binning, split
criterion and steps match MLlib. Sums are exact and bootstrap samples are derived from hashes of the row keys, so the
same seed gives the same model regardless of partitioning.

Deep forests use histogram passes only until their nodes are small. Each bootstrap sample is then partitioned by node,
tasks finish the ``subtrees``, and a second shuffle assembles the full trees without collecting them to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from functools import partial
from itertools import batched, combinations, count, groupby, pairwise, starmap
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from cohortscope.functions.columns import aliased_exprs
from cohortscope.models import binned, subtrees, trees
from cohortscope.models.binned import BinnedExamples
from cohortscope.models.fitted import sigmoid
from cohortscope.models.subtrees import leaves
from cohortscope.models.tree_table import TREE_SCHEMA, tree_rows
from cohortscope.models.trees import BINS
from cohortscope.operators.arrays import (
    Block,
    Blocks,
    KeyedArrays,
    to_block_row,
    read_blocks,
    rebatch,
)
from cohortscope.storage import (
    IterationState,
    write_scratch_table,
    write_scratch_and_clean_shuffles,
)

# Histogram size doubles with every level. Beyond this depth it would exceed the size of a task's rows.
MAX_LEVELS = 12
MAX_TASK_CELLS = 2**26
_BLOCK_ROWS = 60_000
_DRAW_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])
_POISSON_QUANTILES = _POISSON_CDF.searchsorted(
    (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
).astype(np.uint8)
# Residuals quantized to this step can be summed without rounding error.
_RESIDUAL_STEP = 2.0**-24
# Boosting updates the stored margins once the recent trees total this many levels; until then each pass evaluates them.
_LEVELS_PER_UPDATE = 15
_UPDATES_PER_CHECKPOINT = 25
# Within these limits on feature pairs and on pairs times rows per task, pairwise histograms are faster than an extra pass.
_MAX_PAIRS, _MAX_PAIR_CELLS = 66, 10_000_000

# Serializes a tree number and its tree, with bin indices as thresholds, to a ``TREE_SCHEMA`` row.
TreePacker = Callable[[int, np.ndarray], pa.Table]
# Trains the trees with the given numbers and returns them as a scratch table.
TreeTrainer = Callable[[range, TreePacker], DataFrame]


def packed_tree(
    finish: Callable[[np.ndarray], np.ndarray],
    shift: int,
    tree_no: int,
    tree: np.ndarray,
) -> pa.Table:
    return tree_rows([finish(tree)], [tree_no + shift])


def _build_tree_table(
    blocks: Blocks, members: Iterable[tuple[int, np.ndarray]], pack_tree: TreePacker
) -> DataFrame:
    table = pa.concat_tables(starmap(pack_tree, members)).combine_chunks()
    return write_scratch_table(
        blocks.frame.sparkSession.createDataFrame(table, TREE_SCHEMA), "groves"
    )


def _merge_duplicate_rows(
    codes: np.ndarray, key: np.ndarray, label: np.ndarray
) -> dict[str, np.ndarray]:
    """Deduplicate consecutive equal rows. ``key`` lists the retained rows' keys, followed by the duplicates' keys.

    ``several`` indexes the rows that had duplicates, and ``key_starts`` gives their offsets into the duplicates' keys.
    """
    is_first = np.append(
        True, (codes[:, 1:] != codes[:, :-1]).any(axis=0) | (label[1:] != label[:-1])
    )
    run_starts = np.flatnonzero(is_first)
    merged_idx = np.flatnonzero(np.diff(run_starts, append=len(key)) > 1)
    return {
        "codes": codes.take(run_starts, axis=1),
        "key": np.concatenate([key[is_first], key[~is_first]]),
        "label": label[is_first],
        "several": merged_idx,
        "key_starts": run_starts[merged_idx] - merged_idx,
    }


def _build_binned_blocks(
    df: DataFrame, codes: Sequence[str], n_rows: int, merge: bool = False
) -> Blocks:
    """Pack rows into blocks with a ``codes`` matrix of shape (features, rows) and an array for each other column.

    With ``merge``, equal rows are co-located and deduplicated. Very large groups are still split across partitions by key.
    """
    other_cols = [name for name in df.columns if name not in codes]
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = parallelism * math.ceil(
        n_rows * len(df.columns) / MAX_TASK_CELLS / parallelism
    )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, _BLOCK_ROWS):
            matrix = np.array([batch[name].to_numpy() for name in codes]).view(np.uint8)
            arrays = {
                "codes": matrix,
                **{name: batch[name].to_numpy() for name in other_cols},
            }
            yield to_block_row(_merge_duplicate_rows(**arrays) if merge else arrays)

    sort_keys = xxhash64("label", *codes), "key"
    partitioned_df = (
        df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(*sort_keys)
        if merge
        else df.repartition(n_partitions)
    )
    schema = ", ".join(
        f"{name} binary"
        for name in [
            "codes",
            *other_cols,
            *(["several", "key_starts"] if merge else []),
        ]
    )
    return Blocks(partitioned_df.mapInArrow(pack_blocks, schema), n_partitions)


def _init_tree() -> np.ndarray:
    return leaves(0, np.zeros(1), np.zeros(1))


def _last_level_start(tree: np.ndarray) -> int:
    """Return the index of the first node in the tree's last level, which is the next level to split."""
    return int(np.searchsorted(tree["depth"], tree["depth"][-1]))


def _split_last_level(
    tree: np.ndarray, features: np.ndarray, target_sums: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Apply the split that most reduces the squared error, if any does, to each node of the last level.

    The weighted ``target_sums`` and the ``weights`` are indexed by node, candidate feature and bin.
    """
    start, (left_sum, left_weight) = _last_level_start(tree), (
        hist.cumsum(axis=2) for hist in (target_sums, weights)
    )
    right_sum = left_sum[:, :, -1:] - left_sum
    right_weight = left_weight[:, :, -1:] - left_weight
    level = leaves(tree["depth"][-1], left_sum[:, 0, -1], left_weight[:, 0, -1])
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = np.nan_to_num(
            (left_sum / left_weight - right_sum / right_weight) ** 2
            * left_weight
            * right_weight
        )
    nodes = np.flatnonzero(gains.any(axis=(1, 2)))
    best_candidate, best_bin = np.divmod(
        gains.reshape(len(level), -1).argmax(axis=1)[nodes], BINS
    )
    level["feature"][nodes], level["threshold"][nodes] = (
        features[nodes, best_candidate],
        best_bin,
    )
    child_stats = (
        np.column_stack(
            [side[nodes, best_candidate, best_bin] for side in sides]
        ).ravel()
        for sides in ((left_sum, right_sum), (left_weight, right_weight))
    )
    return np.concatenate(
        [tree[:start], level, leaves(tree["depth"][-1] + 1, *child_stats)]
    )


def _bootstrap_counts(keys: np.ndarray, multiplier: int) -> np.ndarray:
    """Return each row's Poisson bootstrap count, using a multiply-shift hash of its key with the tree's odd multiplier."""
    hashed = keys.view(np.uint64) * np.uint64(multiplier)
    hashed >>= np.uint64(64 - _DRAW_BITS)
    return _POISSON_QUANTILES.take(hashed.view(np.int64), mode="wrap")


def _bootstrap_block(block: Block, multiplier: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's in-bag row indices and their sample counts. A merged row sums the counts of all its keys."""
    sample_counts, duplicate_counts = np.split(
        _bootstrap_counts(block.key, multiplier), [len(block.label)]
    )
    if len(duplicate_counts):
        sample_counts = sample_counts.astype(np.int32)
        sample_counts[block.several] += np.add.reduceat(
            duplicate_counts, block.key_starts, dtype=np.int32
        )
    rows = np.flatnonzero(sample_counts > 0)
    return rows, sample_counts.take(rows, mode="wrap").astype(np.int32, copy=False)


def _draw_sampling_params(
    seed: int, tree_no: int, tree: np.ndarray, n_features: int
) -> tuple[int, np.ndarray]:
    """Return the tree's bootstrap hash multiplier and the candidate features for each node of its last level."""
    tree_rng, level_rng = (
        np.random.default_rng([seed % 2**64, tree_no, salt])
        for salt in (0, 1 + int(tree["depth"][-1]))
    )
    features = subtrees.sample_candidate_features(
        level_rng, len(tree) - _last_level_start(tree), n_features
    )
    return 2 * int(tree_rng.integers(2**63)) + 1, features


def _class_histograms(
    blocks: Sequence[Block], tree: np.ndarray, multiplier: int, features: np.ndarray
) -> np.ndarray:
    """Count a bootstrap sample's rows by last-level node, candidate feature, bin and class."""
    start = _last_level_start(tree)
    # Rows in leaves above the last level are counted in a dummy slot at index 0.
    counts = np.zeros((features.shape[1], len(features) + 1, BINS, 2), np.int32)
    slots = np.maximum(np.arange(len(tree)) - (start - 1), 0)
    node_offsets = slots * (2 * BINS)
    candidates = np.vstack([features[:1], features])[slots].T.copy()
    for block in blocks:
        rows, sample_counts = _bootstrap_block(block, multiplier)
        node_ids = trees.leaves(tree, block.codes, rows)
        hist_offsets = node_offsets.take(node_ids, mode="wrap")
        label = block.label.view(np.uint8).take(rows, mode="wrap")
        for hist, column_offsets in zip(counts, candidates * len(block.label)):
            flat_idx = column_offsets.take(node_ids, mode="wrap")
            flat_idx += rows
            cell_idx = block.codes.take(flat_idx, mode="wrap")
            cell_idx += cell_idx
            cell_idx += label
            np.add.at(
                hist.ravel(),
                np.add(hist_offsets, cell_idx, out=flat_idx),
                sample_counts,
            )
    return np.ascontiguousarray(
        counts[:, 1:].swapaxes(0, 1), np.min_scalar_type(counts.max())
    )


def _grow_forest_level(
    blocks: Blocks,
    active_trees: dict[int, np.ndarray],
    n_features: int,
    class_weights: np.ndarray,
    seed: int,
) -> dict[int, np.ndarray]:
    """Grow each tree by one level. Histogram aggregation and split selection run on the executors, grouped by tree."""
    broadcast_trees = blocks.frame.sparkSession.sparkContext.broadcast(active_trees)

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_blocks = list(read_blocks(batches))
        for tree_no, tree in broadcast_trees.value.items():
            counts = _class_histograms(
                local_blocks,
                tree,
                *_draw_sampling_params(seed, tree_no, tree, n_features),
            )
            yield to_block_row({"tree_no": tree_no, "counts": counts})

    def apply_best_splits(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tree_no, parts in groupby(read_blocks(batches), lambda part: part.tree_no):
            tree = broadcast_trees.value[tree_no]
            weighted_hist = (
                sum(part.counts.astype(np.int64) for part in parts) * class_weights
            )
            features = _draw_sampling_params(seed, tree_no, tree, n_features)[1]
            updated_tree = _split_last_level(
                tree,
                features,
                weighted_hist[..., 1],
                weighted_hist[..., 0] + weighted_hist[..., 1],
            )
            yield to_block_row({"tree_no": tree_no, "nodes": updated_tree})

    hist_df = blocks.frame.mapInArrow(build_histograms, "tree_no int, counts binary")
    by_tree_df = hist_df.repartitionById(
        min(blocks.tasks, len(active_trees)), col("tree_no")
    ).sortWithinPartitions("tree_no")
    try:
        updated_trees = by_tree_df.mapInArrow(
            apply_best_splits, "tree_no int, nodes binary"
        ).toArrow()
    finally:
        broadcast_trees.destroy()
    return {
        tree.tree_no: tree.nodes.copy()
        for tree in read_blocks(updated_trees.to_batches())
    }


def _splittable_row_counts(tree: np.ndarray, class_weights: np.ndarray) -> np.ndarray:
    """Return the number of sampled rows in each node of the last level, or 0 for pure nodes."""
    level = tree[_last_level_start(tree) :]
    rows_per_weight = (1 - level["value"]) / class_weights[0] + level[
        "value"
    ] / class_weights[1]
    return level["cover"] * rows_per_weight * subtrees.is_impure(level)


def _needs_histogram_pass(tree: np.ndarray, class_weights: np.ndarray) -> bool:
    """Return whether the tree is only a root, or has a node too large for one task in a level narrow enough for histograms."""
    sizes = _splittable_row_counts(tree, class_weights)
    return len(tree) == 1 or (
        sizes.max() > binned.ROWS_PER_TASK and len(sizes) <= 2**MAX_LEVELS
    )


def _partition_bounds(tree: np.ndarray, class_weights: np.ndarray) -> list[int]:
    """Return the bounds that partition the last level into node ranges trained together. A large node gets its own range."""
    bounds, partition_size = [], math.inf
    for node, size in enumerate(sizes := _splittable_row_counts(tree, class_weights)):
        if (partition_size := partition_size + size) > _BLOCK_ROWS:
            bounds.append(node)
            partition_size = size
    return [*bounds, len(sizes)]


def _partition_bootstrap_rows(
    blocks: Sequence[Block], tree: np.ndarray, multiplier: int, bounds: Sequence[int]
) -> Iterator[dict]:
    """Yield the bootstrap rows that fall in splittable nodes of the last level, grouped by ``part``."""
    is_splittable = subtrees.is_impure(tree)
    start = _last_level_start(tree)
    chunks = []
    is_splittable[:start] = False
    for block in blocks:
        rows, sample_counts = _bootstrap_block(block, multiplier)
        node_ids = trees.leaves(tree, block.codes, rows)
        rows, sample_counts, node_ids = (
            values[is_splittable.take(node_ids)]
            for values in (rows, sample_counts, node_ids - start)
        )
        chunks.append(
            (
                block.by_row.take(rows, axis=0),
                block.label.take(rows),
                sample_counts,
                node_ids,
            )
        )
    codes, label, sample_counts, node_ids = map(np.concatenate, zip(*chunks))
    for part, (lower, upper) in enumerate(pairwise(bounds)):
        part_idx = np.flatnonzero((node_ids >= lower) & (node_ids < upper))
        arrays = {
            "label": label.take(part_idx),
            "copies": sample_counts.take(part_idx),
            "node": node_ids.take(part_idx) - lower,
        }
        downcast = {
            name: values.astype(np.min_scalar_type(values.max(initial=0)))
            for name, values in arrays.items()
        }
        yield {"part": part, "codes": codes.take(part_idx, axis=0), **downcast}


def _finish_trees(
    blocks: Blocks,
    partial_trees: dict[int, np.ndarray],
    depth: int,
    class_weights: np.ndarray,
    seed: int,
    pack_tree: TreePacker,
) -> DataFrame:
    """Grow ``partial_trees`` to ``depth`` and return the completed trees as a scratch table."""
    bounds = {
        tree_no: _partition_bounds(tree, class_weights)
        for tree_no, tree in partial_trees.items()
    }
    columns = ("codes", "label", "copies", "node")

    def partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_blocks = [
            Block(**vars(block), by_row=block.codes.T.copy())
            for block in read_blocks(batches)
        ]
        for tree_no, tree in partial_trees.items() if local_blocks else ():
            for rows in _partition_bootstrap_rows(
                local_blocks,
                tree,
                _draw_sampling_params(seed, tree_no, tree, 1)[0],
                bounds[tree_no],
            ):
                yield to_block_row({"tree_no": tree_no, **rows})

    def fit_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tree_no, part), chunks in groupby(
            read_blocks(batches), attrgetter("tree_no", "part")
        ):
            rows = Block(
                **dict(
                    zip(
                        columns,
                        map(np.concatenate, zip(*map(attrgetter(*columns), chunks))),
                    )
                )
            )
            roots = partial_trees[tree_no][_last_level_start(partial_trees[tree_no]) :][
                slice(*bounds[tree_no][part : part + 2])
            ]
            rng = np.random.default_rng([seed % 2**64, tree_no, 0, 1 + part])
            nodes = subtrees.grow_subtrees(roots, rows, depth, class_weights, rng)
            yield to_block_row({"tree_no": tree_no, "part": part, "nodes": nodes})

    def assemble_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree_no, parts in groupby(read_blocks(batches), attrgetter("tree_no")):
            nodes = np.concatenate(
                [
                    partial_trees[tree_no][: _last_level_start(partial_trees[tree_no])],
                    *(part.nodes for part in parts),
                ]
            )
            yield from pack_tree(
                tree_no, nodes.take(nodes["depth"].argsort(kind="stable"))
            ).to_batches()

    def repartition_and_sort(df: DataFrame, partition_expr: str) -> DataFrame:
        return df.repartitionById(
            blocks.tasks, expr(partition_expr)
        ).sortWithinPartitions("tree_no", "part")

    bootstrap_df = blocks.frame.mapInArrow(
        partition_rows,
        f"tree_no int, part int, {', '.join(f'{name} binary' for name in columns)}",
    )
    subtrees_df = repartition_and_sort(bootstrap_df, "tree_no + part").mapInArrow(
        fit_subtrees, "tree_no int, part int, nodes binary"
    )
    return write_scratch_and_clean_shuffles(
        repartition_and_sort(subtrees_df, "tree_no").mapInArrow(
            assemble_trees, TREE_SCHEMA
        ),
        "groves",
    )


@contextmanager
def forest_grower(
    examples: BinnedExamples, held_out: int, depth: int, seed: int
) -> Iterator[TreeTrainer]:
    """Yield a trainer of bagged, class-balanced Gini trees, excluding fold ``held_out``. Trees in one call share passes."""
    train_df = examples.rows.where(col("fold") != held_out).selectExpr(
        "key", "tinyint(label) AS label", *examples.codes
    )
    class_weights = examples.class_weights(held_out, balanced=True)

    def train_trees(tree_nos: range, pack_tree: TreePacker) -> DataFrame:
        ensemble, is_deep = dict.fromkeys(tree_nos, _init_tree()), depth > MAX_LEVELS
        for level in range(depth):
            active_trees = {
                tree_no: tree
                for tree_no, tree in ensemble.items()
                if tree["depth"][-1] == level
                and (not is_deep or _needs_histogram_pass(tree, class_weights))
            }
            if active_trees:
                ensemble |= _grow_forest_level(
                    blocks, active_trees, len(examples.codes), class_weights, seed
                )
        if is_deep:
            return _finish_trees(
                blocks, ensemble, depth, class_weights, seed, pack_tree
            )
        return _build_tree_table(blocks, ensemble.items(), pack_tree)

    is_oversampled = not examples.rows.where("copy_no > 0").isEmpty()
    with _build_binned_blocks(
        train_df, examples.codes, examples.count(held_out), merge=is_oversampled
    ).cached() as blocks:
        yield train_trees


def _compute_margins(
    block: Block, members: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Return the log-odds of ``rows``, adding the trees in ``members`` that ``block.margin`` does not yet include."""
    leaf_values = (
        tree["value"].take(trees.leaves(tree, block.codes, rows)) for tree in members
    )
    return sum(leaf_values, block.margin.take(rows))


def _update_block_margins(
    members: Sequence[np.ndarray], block: Block
) -> dict[str, np.ndarray]:
    return {
        **vars(block),
        "margin": _compute_margins(block, members, np.arange(len(block.label))),
    }


def _bin_sums(
    codes: np.ndarray,
    rows: np.ndarray,
    row_slots: np.ndarray,
    n_slots: int,
    values: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield one histogram per feature, summing the ``values`` of ``rows`` by slot and bin.

    When rows far outnumber bin pairs, features are aggregated two at a time in a joint histogram.
    """

    def build_histogram(
        bins: np.ndarray, offsets: np.ndarray, *shape: int
    ) -> np.ndarray:
        hist = np.zeros((n_slots, *shape), values.dtype)
        np.add.at(
            hist.ravel(),
            offsets
            + (bins if len(bins) == len(rows) else bins.take(rows, mode="wrap")),
            values,
        )
        return hist

    n_paired = len(codes) // 2 * 2 if 4 * n_slots * BINS**2 <= len(rows) else 0
    bin_offsets = row_slots * BINS
    pair_offsets = row_slots * BINS**2
    for bins_a, bins_b in batched(codes[:n_paired], 2):
        joint_hist = build_histogram(
            bins_a * np.uint16(BINS) + bins_b, pair_offsets, BINS, BINS
        )
        yield from (joint_hist.sum(axis=2), joint_hist.sum(axis=1))
    yield from (build_histogram(bins, bin_offsets, BINS) for bins in codes[n_paired:])


def _weighted_residuals(
    block: Block, recent: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Return the weighted residuals of ``rows`` as complex numbers, with the weights in the imaginary part."""
    residuals = block.label.take(rows) - sigmoid(_compute_margins(block, recent, rows))
    return (
        np.rint(residuals / _RESIDUAL_STEP) * _RESIDUAL_STEP + 1j
    ) * block.weight.take(rows)


def _residual_histograms(
    recent: Sequence[np.ndarray], tree: np.ndarray, nodes: np.ndarray, block: Block
) -> KeyedArrays:
    """Sum ``_weighted_residuals`` by feature and bin for each of ``nodes``."""
    node_slots = np.full(len(tree), -1)
    node_slots[nodes] = np.arange(len(nodes))
    row_slots = node_slots.take(trees.leaves(tree, block.codes))
    rows = np.flatnonzero(row_slots >= 0)
    packed_residuals = _weighted_residuals(block, recent, rows)
    yield 0, np.stack(
        list(
            _bin_sums(
                block.codes, rows, row_slots.take(rows), len(nodes), packed_residuals
            )
        ),
        axis=1,
    )


def _pairwise_histograms(recent: Sequence[np.ndarray], block: Block) -> KeyedArrays:
    """Sum ``_weighted_residuals`` over all rows into a joint histogram for each feature pair."""
    packed_residuals = _weighted_residuals(block, recent, np.arange(len(block.label)))
    pair_hists = np.zeros((math.comb(len(block.codes), 2), BINS, BINS), complex)
    for hist, (bins_a, bins_b) in zip(pair_hists, combinations(block.codes, 2)):
        np.add.at(
            hist.ravel(),
            (bins_a * np.uint16(BINS) + bins_b).astype(np.intp),
            packed_residuals,
        )
    yield 0, pair_hists


def _expand_pairwise_histograms(pair_hists: np.ndarray, n_features: int) -> np.ndarray:
    """Expand ``_pairwise_histograms`` to a (feature, bin, feature, bin) array that also pairs each feature with itself."""
    joint_hist, (features_a, features_b) = np.zeros(
        (n_features, BINS, n_features, BINS), complex
    ), np.triu_indices(n_features, 1)
    joint_hist[features_a, :, features_b], joint_hist[features_b, :, features_a] = (
        pair_hists,
        pair_hists.swapaxes(1, 2),
    )
    for feature, hist in enumerate(joint_hist):
        hist[:, feature] = np.diag(hist[:, feature - 1].sum(axis=1))
    return joint_hist


def _fit_regression_tree(
    blocks: Blocks, recent: Sequence[np.ndarray], depth: int, n_pairwise_features: int
) -> np.ndarray:
    """Fit a least-squares tree to the residuals, deriving each higher-weight sibling by histogram subtraction.

    ``n_pairwise_features`` is 0 or the feature count. If nonzero, pairwise histograms fit two levels in the first pass.
    """
    tree = _init_tree()
    if n_pairwise_features:
        joint_hist = _expand_pairwise_histograms(
            blocks.sum(partial(_pairwise_histograms, recent))[0], n_pairwise_features
        )
        hist = joint_hist[:1].sum(axis=1)
    else:
        hist = blocks.sum(partial(_residual_histograms, recent, tree, np.array([0])))[0]
    for level in count(1):
        parents = slice(_last_level_start(tree), len(tree))
        features = np.indices(hist.shape[:2])[1]
        tree = _split_last_level(tree, features, hist.real, hist.imag)
        if level == depth or len(tree) == parents.stop:
            return tree
        if level == 1 and n_pairwise_features:
            sides = np.split(
                joint_hist[tree["feature"][0]], [int(tree["threshold"][0]) + 1]
            )
            hist = np.stack([side.sum(axis=0) for side in sides])
            continue
        sibling_weights = tree["cover"][parents.stop :].reshape(-1, 2)
        smaller_children = 2 * np.arange(len(sibling_weights)) + sibling_weights.argmin(
            axis=1
        )
        child_hist = blocks.sum(
            partial(_residual_histograms, recent, tree, parents.stop + smaller_children)
        )[0]
        hist = np.repeat(
            hist[tree["feature"][parents] != trees.LEAF] - child_hist, 2, axis=0
        )
        hist[smaller_children] = child_hist


@contextmanager
def boosting_grower(
    examples: BinnedExamples, held_out: int, depth: int, rate: float
) -> Iterator[TreeTrainer]:
    """Yield a trainer that fits trees to the log-loss residuals, excluding fold ``held_out``. Values are in log-odds."""
    train_df, weight = examples.rows.where(col("fold") != held_out), examples.weight(
        held_out
    )
    if (examples.stands_for == 1).all():
        # No copies were dropped, so keep only the first and weight it by the number of copies.
        train_df, weight = train_df.where("copy_no = 0"), (
            weight * col("n_copies")
        ).alias("weight")
    train_df = train_df.select(
        *aliased_exprs(label="tinyint(label)", margin="0D"), weight, *examples.codes
    )

    def train_trees(tree_nos: range, pack_tree: TreePacker) -> DataFrame:
        blocks = _build_binned_blocks(
            train_df, examples.codes, examples.count(held_out)
        )
        ensemble = []
        recent = []
        n_pairs = math.comb(len(examples.codes), 2)
        rows_per_task = examples.count(held_out) / blocks.tasks
        use_pairwise = depth > 1 and 0 < n_pairs <= min(
            _MAX_PAIRS, _MAX_PAIR_CELLS / rows_per_task
        )
        for tree_no in tree_nos:
            if not ensemble or len(recent) * depth >= _LEVELS_PER_UPDATE:
                updated_blocks = blocks.map(
                    partial(_update_block_margins, recent), blocks.frame.schema
                )
                blocks = Blocks(state.advance(updated_blocks.frame), blocks.tasks)
                recent = []
            tree = _fit_regression_tree(
                blocks, recent, depth, len(examples.codes) if use_pairwise else 0
            )
            tree["value"] *= trees.STEP_PER_RATE * rate if tree_no else trees.FIRST_STEP
            ensemble.append(tree)
            recent.append(tree)
        return _build_tree_table(blocks, zip(tree_nos, ensemble), pack_tree)

    with closing(IterationState(_UPDATES_PER_CHECKPOINT)) as state:
        yield train_trees
