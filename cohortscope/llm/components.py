"""Distributed connected components, computed entirely on Spark tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cohortscope.llm.frames import materialize_for_join
from cohortscope.storage import write_scratch_table

EDGES_PER_FILE = 1_000_000


def _compute_node_stats(edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and ``lowest`` parent (null if it has no parent)."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (node, parent)"
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("degree")
    )


def _contract_edges(edges: DataFrame, min_parents: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent, or to that parent's own minimum parent, if any."""
    hooked = edges.join(min_parents, "node").selectExpr(
        "IF(parent = lowest, node, parent) AS node", "lowest AS parent"
    )
    with_grandparents = hooked.join(
        min_parents.withColumnRenamed("node", "parent"), "parent", "left"
    )
    return with_grandparents.selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    ).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the two-column edge list ``links``.

    A component's root is its smallest node. Hooking and pointer jumping (Liu and Tarjan 2019) converge in a few
    iterations even on long chains, and never increase the edge count. Edges of high-degree nodes only pass
    through partial aggregations and joins whose skewed partitions Spark can split.
    """
    edges = (
        links.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    # The shuffle partition count is sized for the corpus; this much smaller graph would get tiny files on every iteration.
    n_files = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(edges.count() / EDGES_PER_FILE),
    )
    while True:
        children = materialize_for_join(
            _compute_node_stats(edges).where("lowest IS NOT NULL").coalesce(n_files),
            "children",
        )
        if children.where("degree > 1").isEmpty():
            return edges.toDF("node", "root")
        contracted = _contract_edges(edges, children.drop("degree"))
        edges = write_scratch_table(
            contracted.coalesce(n_files), "components", release_shuffles=True
        )
