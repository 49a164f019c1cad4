"""Tree ensembles stored as one row per tree, because a fully grown forest can be larger than its training data.

No process needs to load the whole ensemble. Sums over trees, such as scores and Shapley values, are computed one group
of trees at a time. An ensemble that fits in one group needs a single lazy scan with no shuffle, so it also supports
streaming. Otherwise, each group scans the input in turn and writes only row IDs and partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from cohortscope.functions.columns import column, quoted
from cohortscope.functions.statistics import sigmoid
from cohortscope.models import trees
from cohortscope.models.fitted import (
    LINKED_NODE_SCHEMA,
    to_linked_nodes,
    nodes_from_table,
)
from cohortscope.operators.arrays import select_features, map_features
from cohortscope.session import spread, spread_if_narrow
from cohortscope.storage import materialize, scratch_folder

# Memory limit for each broadcast group of trees. A single oversized tree may exceed it.
GROUP_BYTES = 64 * 2**20
# Below this node count, partitioning the trees across tasks is not worth the shuffle cost.
MIN_LANE_NODES = 250_000

TREE_SCHEMA = "tree_no int, size int, nodes binary"
TOTALS_COLUMN = "_totals"

# Takes trees keyed by ID and a feature matrix, and returns their partial sums with shape (n_rows, n_outputs).
Contribution = Callable[[Mapping[int, np.ndarray], np.ndarray], np.ndarray]


def tree_rows(tree_arrays: Sequence[np.ndarray], tree_ids: Iterable[int]) -> pa.Table:
    """Serialize trees to an Arrow table with schema ``TREE_SCHEMA``."""
    return pa.table(
        {
            "tree_no": pa.array(tree_ids, pa.int32()),
            "size": pa.array(map(len, tree_arrays), pa.int32()),
            "nodes": pa.array((tree.tobytes() for tree in tree_arrays), pa.binary()),
        }
    )


def pack_trees(
    nodes_df: DataFrame,
    n_partitions: int,
    postprocess: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Convert one row per linked node to ``TREE_SCHEMA`` rows. A single task orders the trees of each ``part``."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        return tree_rows(
            trees.split_ensemble(postprocess(nodes_from_table(partition))),
            np.unique(partition["tree_no"].to_numpy()),
        )

    return (
        nodes_df.repartitionById(n_partitions, col("part"))
        .groupBy("part")
        .applyInArrow(pack_partition, TREE_SCHEMA)
    )


def _unpack_nodes(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(rows["nodes"].to_pylist()), trees.NODE)


def _to_list_array(sums: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, sums.shape[1], np.int32), sums.ravel()
    )


def _sum_contributions(
    indexed_df: DataFrame, partial_sums_df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Add up the partial sums for each ``_row`` in ``group_no`` order and join the totals to ``keep_columns``."""
    sorted_partials = expr(
        f"sort_array(collect_list(struct(group_no, {TOTALS_COLUMN}))).{TOTALS_COLUMN} AS shares"
    )
    sum_expr = "aggregate(slice(shares, 2, size(shares)), shares[0], (a, b) -> zip_with(a, b, (x, y) -> x + y))"
    totals_df = (
        partial_sums_df.groupBy("_row")
        .agg(sorted_partials)
        .selectExpr("_row", f"{sum_expr} AS {TOTALS_COLUMN}")
    )
    return indexed_df.join(totals_df, "_row").select(
        *map(column, keep_columns), TOTALS_COLUMN
    )


@dataclass(frozen=True, eq=False)
class TreeTable:
    """A forest, whose leaf values average to a probability, or ``boosted`` trees, whose leaf values sum to log-odds.

    ``rows`` is a materialized table with schema ``TREE_SCHEMA``. ``sizes`` maps the ID of each tree in the ensemble
    to its node count.
    """

    boosted: bool
    rows: DataFrame
    sizes: Mapping[int, int]

    @classmethod
    def of(cls, boosted: bool, trees_df: DataFrame) -> TreeTable:
        return cls(
            boosted,
            trees_df,
            dict(sorted(trees_df.select("tree_no", "size").collect())),
        )

    def only(self, tree_ids: Iterable[int]) -> TreeTable:
        return replace(
            self, sizes={tree_id: self.sizes[tree_id] for tree_id in sorted(tree_ids)}
        )

    def groups(self) -> list[list[int]]:
        """Split the tree IDs into consecutive groups whose nodes fit within ``GROUP_BYTES``."""
        groups, remaining_capacity = [], 0
        for tree_id, size in self.sizes.items():
            if size > remaining_capacity:
                groups.append([])
                remaining_capacity = GROUP_BYTES // trees.NODE.itemsize
            groups[-1].append(tree_id)
            remaining_capacity -= size
        return groups

    def nodes(self, group: Sequence[int]) -> np.ndarray:
        """Collect the trees in ``group`` into one concatenated node array."""
        arrow_table = (
            self.rows.where(col("tree_no").between(group[0], group[-1]))
            .select("tree_no", "nodes")
            .toArrow()
        )
        return _unpack_nodes(
            arrow_table.filter(
                np.isin(arrow_table["tree_no"].to_numpy(), group)
            ).sort_by("tree_no")
        )

    def totals(
        self,
        df: DataFrame,
        features: Sequence[str],
        keep_columns: Sequence[str],
        contribution_fn: Contribution,
        batch_rows: int = 1,
        deal: Callable[[DataFrame], DataFrame] = spread,
    ) -> DataFrame:
        """Return ``keep_columns`` and the ``TOTALS_COLUMN`` array, which sums ``contribution_fn`` over all tree groups.

        Identical rows get identical totals.
        """
        spark, groups = df.sparkSession, self.groups()

        def evaluate_group(
            input_df: DataFrame,
            input_columns: Sequence[str],
            passthrough_columns: Sequence[str],
            group: list[int],
            broadcast_nodes: Broadcast,
        ):
            def evaluate_batch(x: np.ndarray):
                yield [
                    _to_list_array(
                        contribution_fn(
                            dict(
                                zip(group, trees.split_ensemble(broadcast_nodes.value))
                            ),
                            x,
                        )
                    )
                ]

            return map_features(
                input_df,
                input_columns,
                passthrough_columns,
                evaluate_batch,
                f"{TOTALS_COLUMN} array<double>",
                batch_rows,
            )

        if len(groups) == 1:
            return evaluate_group(
                deal(df),
                features,
                keep_columns,
                groups[0],
                spark.sparkContext.broadcast(self.nodes(groups[0])),
            )
        if df.isStreaming:
            raise ValueError(
                "This ensemble takes several scans, so apply it to a stream within foreachBatch"
            )
        features_df = select_features(df, features, keep_columns)
        indexed_df = materialize(
            spread(features_df).withColumn("_row", monotonically_increasing_id())
        )
        with scratch_folder(spark, "tree-sums") as folder:
            for group_id, group in enumerate(groups):
                broadcast_nodes = spark.sparkContext.broadcast(self.nodes(group))
                partial_sums_df = evaluate_group(
                    indexed_df,
                    features_df.columns[len(keep_columns) :],
                    ["_row"],
                    group,
                    broadcast_nodes,
                )
                partial_sums_df.write.parquet(f"{folder}/group_no={group_id}")
                broadcast_nodes.destroy()
        return _sum_contributions(indexed_df, spark.read.parquet(folder), keep_columns)

    def totals_in_lanes(
        self,
        df: DataFrame,
        features: Sequence[str],
        keep_columns: Sequence[str],
        contribution_fn: Contribution,
        batch_rows: int,
    ) -> DataFrame:
        """Compute ``totals`` for a ``contribution_fn`` with a high fixed setup cost per tree.

        If there are too few rows to fill a batch on every core, the trees are also partitioned across cores.
        """
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        if (
            df.isStreaming
            or sum(self.sizes.values()) < MIN_LANE_NODES
            or len(self.groups()) > 1
        ):
            return self.totals(df, features, keep_columns, contribution_fn, batch_rows)
        n_batches = max(math.ceil(df.count() / batch_rows), 2)
        if (n_tree_partitions := min(n_cores // n_batches, len(self.sizes))) < 2:
            return self.totals(df, features, keep_columns, contribution_fn, batch_rows)
        tree_ids = list(self.sizes)
        features_df = select_features(df, features, keep_columns)
        broadcast_nodes = df.sparkSession.sparkContext.broadcast(self.nodes(tree_ids))

        def evaluate_batch(x: np.ndarray):
            indexed_trees = list(
                zip(tree_ids, trees.split_ensemble(broadcast_nodes.value))
            )
            yield [
                _to_list_array(
                    contribution_fn(
                        dict(indexed_trees[int(x[0, 0]) :: n_tree_partitions]), x[:, 1:]
                    )
                )
            ]

        indexed_df = materialize(
            features_df.withColumn("_row", monotonically_increasing_id())
        )
        replicated_df = indexed_df.select(
            "_row", *features_df.columns[len(keep_columns) :]
        ).selectExpr(f"explode(sequence(0, {n_tree_partitions - 1})) AS group_no", "*")
        partitioned_df = replicated_df.repartitionById(
            n_tree_partitions * n_batches,
            expr(f"int(pmod(_row, {n_batches}) * {n_tree_partitions} + group_no)"),
        )
        input_columns = partitioned_df.drop("_row").columns
        schema = f"{TOTALS_COLUMN} array<double>"
        return _sum_contributions(
            indexed_df,
            map_features(
                partitioned_df,
                input_columns,
                ["_row", "group_no"],
                evaluate_batch,
                schema,
                batch_rows,
            ),
            keep_columns,
        )

    @property
    def divisor(self) -> int:
        """The divisor that converts a sum of tree outputs to a margin."""
        return 1 if self.boosted else len(self.sizes)

    def score(
        self, df: DataFrame, features: Sequence[str], keep_columns: Sequence[str]
    ) -> DataFrame:
        """Return ``keep_columns``, ``margin``, ``y_prob`` and ``y_pred``. Features must have no missing values."""

        def sum_leaf_values(
            trees_by_id: Mapping[int, np.ndarray], x: np.ndarray
        ) -> np.ndarray:
            columns = np.ascontiguousarray(x.T)
            return sum(
                tree["value"][trees.leaves(tree, columns)]
                for tree in trees_by_id.values()
            )[:, None]

        margin_expr = f"{TOTALS_COLUMN}[0] / {self.divisor}"
        probability_expr = sigmoid(margin_expr) if self.boosted else margin_expr
        return self.totals(
            df, features, keep_columns, sum_leaf_values, deal=spread_if_narrow
        ).selectExpr(
            *map(quoted, keep_columns),
            f"{margin_expr} AS margin",
            f"{probability_expr} AS y_prob",
            f"int({probability_expr} > 0.5) AS y_pred",
        )

    def importances(self, n_features: int) -> np.ndarray:
        """Return each feature's fraction of the total split gain, or zeros if there are no splits."""

        def compute_gains(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                gains = [
                    trees.split_gains(tree, n_features)
                    for tree in trees.split_ensemble(_unpack_nodes(batch))
                ]
                yield pa.record_batch({"tree_no": batch["tree_no"], "gains": gains})

        gains_by_tree = dict(
            self.rows.mapInArrow(
                compute_gains, "tree_no int, gains array<double>"
            ).collect()
        )
        total_gains = np.sum([gains_by_tree[tree_id] for tree_id in self.sizes], axis=0)
        return total_gains / (total_gains.sum() or 1.0)

    def as_model_table(self) -> DataFrame:
        """Export a portable table with ``boosted``, ``intercept`` and the linked ``nodes`` of each tree."""

        def link_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "nodes": to_linked_nodes(
                            _unpack_nodes(batch), batch["tree_no"].to_numpy()
                        )
                    }
                )

        linked_df = self.rows.mapInArrow(
            link_nodes, f"nodes array<{LINKED_NODE_SCHEMA}>"
        )
        return linked_df.select(
            lit(self.boosted).alias("boosted"), lit(0.0).alias("intercept"), "nodes"
        )
