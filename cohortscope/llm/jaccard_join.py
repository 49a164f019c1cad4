"""Near-duplicate document detection using an exact Jaccard self-join over word shingles.

Exact duplicates are first collapsed into one shingle set. Sets that share a signature (``prefix_signatures``) form
a bucket, and only sets in the same bucket can be similar. A bucket may hold millions of near duplicates, so its
pairs are never enumerated. Instead, each pass verifies a few pivots against the bucket and merges the matches,
skipping pairs already in the same component. A bucket is complete once it lies within one component or all members
outside that component have been pivots. The resulting components are identical to those of the full join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    least,
    struct,
)

from cohortscope.llm.components import connected_components
from cohortscope.llm.frames import row_key, materialize_for_join, unique_column_name
from cohortscope.llm.prefix_signatures import PrefixScheme
from cohortscope.llm.shingles import (
    SharedShingles,
    summarise_shingle_sets,
    map_shared_shingles,
)
from cohortscope.storage import write_scratch_table, materialize_step

# The first pass uses one pivot per bucket; each later pass multiplies the pivot count by this factor.
PIVOT_GROWTH_FACTOR = 32


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles have a Jaccard index of at least ``threshold``.

    ``class_limits`` (see ``PrefixScheme``) affects performance only, not the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (64, 1024)

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError("shingle_words must be positive and threshold in (0, 1]")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check the threshold using integer arithmetic, so that pairs exactly at the threshold match."""
        overlap = overlap.cast("bigint")
        return (
            overlap * self.ratio.denominator
            >= (size + other_size - overlap) * self.ratio.numerator
        )


def _build_signature_index(
    docs: DataFrame, set_summaries: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the sets that share enough shingles to have a match, with their shared shingles and signatures."""
    scheme = PrefixScheme(config.ratio, config.class_limits)
    scalar_cols = ("set_id", "size")
    array_cols = ("shingles", "signature", "reach")

    def build_index_table(shingle_sets: Iterator[SharedShingles]) -> pa.Table:
        rows = []
        for shingle_set in shingle_sets:
            signatures = scheme.signatures(shingle_set)
            rows.append(
                {
                    "set_id": shingle_set.set_id,
                    "size": shingle_set.size,
                    "shingles": shingle_set.shingles.view(np.int64),
                    "signature": np.fromiter(signatures, np.uint64).view(np.int64),
                    "reach": np.fromiter(signatures.values(), np.int64),
                }
            )
        types = dict.fromkeys(scalar_cols, pa.int64()) | dict.fromkeys(
            array_cols, pa.list_(pa.int64())
        )
        return pa.Table.from_pylist(rows, pa.schema(types))

    schema = ", ".join(
        [f"{name} bigint" for name in scalar_cols]
        + [f"{name} array<bigint>" for name in array_cols]
    )
    indexed = map_shared_shingles(
        docs,
        set_summaries,
        config.shingle_words,
        scheme.min_overlap,
        build_index_table,
        schema,
    )
    return write_scratch_table(indexed, "indexed-sets", release_shuffles=True)


def _select_active_members(
    members: DataFrame, n_pivots: int, config: SimilarityConfig
) -> DataFrame:
    """Return the members that could still link two components, with ``is_pivot`` and ``is_settled`` for this pass.

    The pivots are the member with the highest ``reach`` (overlap upper bound) relative to its size, which tends to
    be the original of the others, plus about ``n_pivots`` members from outside the bucket's largest component.
    """
    pivot_priority = struct(col("reach") / col("size"), "set_id")
    component_stats = members.groupBy("signature", "component").agg(
        count("*").alias("n"),
        F.min("size").alias("min_size"),
        F.max("reach").alias("max_reach"),
        F.max(pivot_priority).alias("best"),
    )
    bucket_stats = component_stats.groupBy("signature").agg(
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.min("min_size").alias("min_size"),
        F.max("max_reach").alias("max_reach"),
        F.max("best")["set_id"].alias("best"),
    )
    bucket_stats = materialize_for_join(bucket_stats.where("n_outside > 0"), "buckets")
    can_match = config.is_met(least("reach", "max_reach"), col("size"), col("min_size"))
    is_pivot = f"set_id = best OR component != largest AND pmod(xxhash64(set_id, {n_pivots}), n_outside) < {n_pivots}"
    return (
        members.join(bucket_stats, "signature")
        .where(can_match)
        .selectExpr(
            *members.columns,
            f"{is_pivot} AS is_pivot",
            f"{is_pivot} OR n_outside <= {n_pivots} OR n_members = 2 AS is_settled",
        )
    )


def _generate_candidate_pairs(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Pair each pivot with the bucket members in other components whose overlap bound meets the threshold."""
    pivots = members.where("is_pivot").select(
        "signature", struct("set_id", "component", "size", "reach").alias("p")
    )
    can_match = config.is_met(least("reach", "p.reach"), col("size"), col("p.size"))
    pairs = members.join(pivots, "signature").where(
        (col("component") != col("p.component")) & can_match
    )
    return pairs.selectExpr(
        "least(set_id, p.set_id) AS a", "greatest(set_id, p.set_id) AS b"
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(
            shingle_sets.selectExpr(
                f"set_id AS {side}", f"size AS {side}_size", f"shingles AS {side}_set"
            ),
            side,
        )
    overlap = F.size(array_intersect("a_set", "b_set"))
    return pairs.where(config.is_met(overlap, col("a_size"), col("b_size"))).select(
        "a", "b"
    )


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    labelled = df.join(roots.toDF("set_id", "root"), "set_id", "left")
    return labelled.withColumn("component", coalesce("root", "set_id")).drop("root")


def _cluster_sets(shingle_sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``(set_id, root)`` for each set linked, directly or transitively, to a set with a lower id."""
    pending = shingle_sets.select(
        "set_id", "size", inline(arrays_zip("signature", "reach"))
    )
    roots = shingle_sets.selectExpr("set_id", "set_id AS root").limit(0)
    n_pivots = 0
    while not pending.isEmpty():
        members = _select_active_members(
            _with_component(pending, roots), n_pivots, config
        )
        # The members of a large bucket are co-located at this point, so rebalance to avoid partition skew.
        members = write_scratch_table(
            members.hint("rebalance"), "open-buckets", release_shuffles=True
        )
        if members.isEmpty():
            break
        edges = _verify_pairs(
            _generate_candidate_pairs(members, config), shingle_sets, config
        )
        roots = connected_components(
            roots.union(write_scratch_table(edges, "links", release_shuffles=True))
        )
        pending = members.where("NOT is_settled").select(*pending.columns)
        n_pivots = max(n_pivots, 1) * PIVOT_GROWTH_FACTOR
    return roots


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and the lowest key in its group as ``first``."""
    set_summaries = summarise_shingle_sets(docs, config.shingle_words)
    roots = _cluster_sets(_build_signature_index(docs, set_summaries, config), config)
    labelled = _with_component(
        set_summaries.select("key", "set_id", "n_shingles"), roots
    )
    canonical_keys = (
        labelled.where("n_shingles > 0")
        .groupBy("component")
        .agg(F.min("key").alias("first"))
    )
    labelled = labelled.join(
        materialize_for_join(canonical_keys, "first-rows"), "component", "left"
    )
    return labelled.select("key", "n_shingles", coalesce("first", "key").alias("first"))


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the lowest id in its connected component.

    Text is split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle yields one shingle.
    A null or blank text yields none and never matches. Rows with duplicate ids are treated as separate
    documents, and a group whose ids are all null has a null ``component_id``.
    """
    return _assign_duplicate_groups(docs, config).selectExpr(
        "key.doc_id", "n_shingles", "first.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each group. Ties on both id and text are broken arbitrarily."""
    key_col = unique_column_name(docs, "key")

    def find_canonical_keys() -> DataFrame:
        return (
            _assign_duplicate_groups(docs, config)
            .where("key = first")
            .select(col("key").alias(key_col))
            .distinct()
        )

    canonical_keys = materialize_step(
        find_canonical_keys, "group-firsts", release_shuffles=True
    )
    # Deduplication and the join share one shuffle of the texts, and each task drops its own duplicates map-side.
    deduplicated = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated.join(
        canonical_keys.hint("shuffle_hash"), key_col, "left_semi"
    ).drop(key_col)
