"""Window calculations that stay parallel on skewed data.

A window partitioned by group sends each group to one task. Here, an oversized group is
range-partitioned into blocks by its sort key. Windows run within each block, and a summary table
with one row per block propagates totals across block boundaries. The number of blocks depends on the
shuffle parallelism, not the data size, so the summary table is always small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    lead,
    lit,
    min_by,
    rank,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from cohortscope.functions.columns import column
from cohortscope.operators.reshape import null_safe_join, create_local_df, union_by_name
from cohortscope.session import get_parallelism
from cohortscope.storage import materialize

MIN_BLOCK_ROWS = 100_000
BLOCKS_PER_TASK = 4
_KEYS_PER_BLOCK = 32


def _find_large_groups(
    rows: DataFrame, group_hash: Column
) -> tuple[dict[int, int], int]:
    """Return the sizes of the groups that exceed one block, and the target number of rows per block."""
    max_blocks = BLOCKS_PER_TASK * get_parallelism(rows.sparkSession)
    sizes = rows.groupBy(group_hash).count().where(col("count") > MIN_BLOCK_ROWS)
    # A group beyond this limit is no larger than the mean of those within it, so it fits in one block.
    largest = dict(sizes.orderBy(desc("count")).limit(max_blocks).collect())
    block_rows = max(MIN_BLOCK_ROWS // 2, sum(largest.values()) // max_blocks, 1)
    return {key: size for key, size in largest.items() if size > block_rows}, block_rows


def _assign_blocks(
    rows: DataFrame, sample: DataFrame, key: Column, stride: int, max_boundaries: int
) -> DataFrame:
    """Add each row's ``_block``, using every ``stride``-th sorted sample key as a block boundary.

    The sample affects only how evenly the blocks are sized, never the results.
    """
    boundaries = (
        sample.select("_group", key.alias("key"))
        .groupBy("_group")
        .agg(
            F.expr(
                f"filter(sort_array(collect_list(key)), (key, i) -> (i + 1) % {stride} = 0) AS _cuts"
            )
        )
    )
    blocks = rows.join(broadcast(boundaries), "_group", "left").withColumn(
        "_block", lit(0)
    )
    # Binary search over the boundaries, unrolled so that it stays within whole-stage codegen.
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = col("_block") + 2**bit
        boundary_reached = get("_cuts", candidate - 1) <= key
        blocks = blocks.withColumn(
            "_block", when(boundary_reached, candidate).otherwise(col("_block"))
        )
    return blocks.drop("_group", "_cuts")


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``by`` and sorted ascending by ``order``, which must be unique within a group."""

    rows: DataFrame
    by: Sequence[str]
    order: Sequence[Column]
    is_cut: bool

    @classmethod
    def plan(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[Column],
        sized_by: DataFrame | None = None,
    ) -> OrderedGroups:
        """Count the rows per group and split the large groups into blocks.

        If ``rows`` is an aggregate, pass its input as ``sized_by`` to plan without running its shuffle.
        """
        sized_by = rows if sized_by is None else sized_by
        group_hash = xxhash64(lit(0), *map(column, by)).alias("_group")
        sizes, block_rows = _find_large_groups(sized_by, group_hash)
        if not sizes:
            return cls(rows, by, order, is_cut=False)

        large_groups = broadcast(
            create_local_df(
                rows.sparkSession,
                ({"_group": value} for value in sizes),
                "_group bigint",
            )
        )

        def filter_groups(df: DataFrame, how: str) -> DataFrame:
            return df.withColumn("_group", group_hash).join(large_groups, "_group", how)

        key = struct(
            *(expr.alias(f"key_{position}") for position, expr in enumerate(order))
        )
        stride = min(_KEYS_PER_BLOCK, block_rows)
        sample = filter_groups(sized_by, "left_semi").sample(
            stride / block_rows, seed=0
        )
        blocks = _assign_blocks(
            filter_groups(rows, "left_semi"),
            sample,
            key,
            stride,
            2 * max(sizes.values()) // block_rows,
        )
        # Checkpoint so that block assignments are consistent across plan branches and task retries.
        return cls(
            union_by_name(
                [filter_groups(rows, "left_anti").drop("_group"), materialize(blocks)]
            ),
            by,
            order,
            is_cut=True,
        )

    @classmethod
    def by_hash(cls, rows: DataFrame, key: Column) -> OrderedGroups:
        """Order the whole table by a uniform 64-bit key, using its leading bits as the block id."""
        bits = (16 * get_parallelism(rows.sparkSession)).bit_length()
        return cls(
            rows.withColumn("_block", shiftright(key, 64 - bits)),
            (),
            [key],
            is_cut=True,
        )

    def with_running_sums(
        self, running: Mapping[str, Column], totals: Mapping[str, Column] | None = None
    ):
        """Add integer sums: ``running`` up to and including each row, ``totals`` over its whole group."""
        totals = totals or {}
        running_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        total_window = self._within_block().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rows = self.rows.withColumns(
            {name: F.sum(value).over(running_window) for name, value in running.items()}
            | {name: F.sum(value).over(total_window) for name, value in totals.items()}
        )
        if not self.is_cut:
            return replace(self, rows=rows)

        preceding_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, -1
        )
        all_blocks = self._across_blocks().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        sums = {**running, **totals}
        offsets = self._per_block(
            *(F.sum(value).alias(f"_{name}") for name, value in sums.items())
        ).withColumns(
            {f"_{name}": F.sum(f"_{name}").over(preceding_blocks) for name in running}
            | {
                f"_{name}": F.sum(f"_{name}").over(all_blocks) - col(f"_{name}")
                for name in totals
            }
        )
        rows = self._attach(rows, offsets).withColumns(
            {name: F.expr(f"{name} + nvl(_{name}, 0)") for name in sums}
        )
        return replace(self, rows=rows.drop(*(f"_{name}" for name in sums)))

    def with_next(
        self, name: str, value: Column, is_first: str = "is_first"
    ) -> OrderedGroups:
        """Add the lead of the non-null ``value`` (null on a group's last row) and flag each group's first row."""
        row_window = self._within_block()
        rows = self.rows.withColumns(
            {
                name: lead(value).over(row_window),
                is_first: row_number().over(row_window) == 1,
            }
        )
        if not self.is_cut:
            return replace(self, rows=rows)

        block_window = self._across_blocks()
        first_values = self._per_block(
            min_by(value, struct(*self.order)).alias("_next")
        )
        boundaries = first_values.withColumns(
            {
                "_next": lead("_next").over(block_window),
                "_first": row_number().over(block_window) == 1,
            }
        )
        # Materialize this small table so that later steps, which each read ``rows`` twice, do not recompute it.
        rows = self._attach(rows, materialize(boundaries)).withColumns(
            {
                name: coalesce(name, "_next"),
                is_first: col(is_first) & coalesce("_first", lit(True)),
            }
        )
        return replace(self, rows=rows.drop("_next", "_first"))

    def result(self) -> DataFrame:
        return self.rows.drop("_block")

    def _within_block(self) -> WindowSpec:
        block_cols = ["_block"] if self.is_cut else []
        return Window.partitionBy(*map(column, self.by), *block_cols).orderBy(
            *self.order
        )

    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*map(column, self.by)).orderBy("_block")

    def _per_block(self, *aggregates: Column) -> DataFrame:
        return (
            self.rows.where("_block IS NOT NULL")
            .groupBy(*map(column, self.by), "_block")
            .agg(*aggregates)
        )

    def _attach(self, rows: DataFrame, block_summary: DataFrame) -> DataFrame:
        return null_safe_join(
            rows, broadcast(block_summary), [*self.by, "_block"], "left"
        )


def ascending(name: str) -> list[Column]:
    """Return sort keys that order a column ascending, nulls last."""
    return [column(name).isNull(), column(name)]


def descending(name: str) -> list[Column]:
    """Return sort keys that order a numeric column descending, nulls last."""
    return [column(name).isNull(), 0 - column(name)]


def with_row_number(
    rows: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return (
        OrderedGroups.plan(rows, by, order, sized_by)
        .with_running_sums({name: lit(1)})
        .result()
    )


def with_rank(
    rows: DataFrame,
    by: Sequence[str],
    key: str,
    name: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Rank each group's rows by ascending ``key``, nulls last. Ties share the lowest rank (1, 1, 3)."""
    key_counts = rows.groupBy(*map(column, by), column(key)).agg(
        count("*").alias("_tied")
    )
    ordered = OrderedGroups.plan(
        key_counts, by, ascending(key), rows if sized_by is None else sized_by
    )
    if not ordered.is_cut:
        window = Window.partitionBy(*map(column, by)).orderBy(*ascending(key))
        return rows.withColumn(name, rank().over(window).cast("bigint"))
    # Tied rows cannot be split across blocks, so for large groups rank the distinct keys and join back.
    ranks = ordered.with_running_sums({name: col("_tied")}).result()
    return null_safe_join(
        rows,
        ranks.withColumn(name, F.expr(f"{name} - _tied + 1")).drop("_tied"),
        [*by, key],
    )
