"""Exact block-wise scoring with Kneser-Ney models that are too large to broadcast and are stored as a table.

A symbol's probability depends only on n-grams whose context is a suffix of its own. Sorting by reversed context
groups those n-grams together, so each key range can score its part of every text without the rest of the model.
A text's surprisal in bits is the sum over all ranges. Each range takes one scan and stores a few numbers per text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, sha2, struct, unhex

from cohortscope.llm.batches import broadcast, sliced_udf
from cohortscope.llm.frames import sanitized_text
from cohortscope.llm.kneser_ney import (
    ALL_CONTEXTS,
    SYMBOL_BITS,
    NGRAM_ORDER,
    Alphabet,
    CharacterModel,
    NgramCounts,
    compute_surprisal_bits,
)
from cohortscope.operators.ordering import with_row_number
from cohortscope.operators.reshape import union_by_name
from cohortscope.storage import write_scratch_table, materialize_step

# SQL version of ``kneser_ney.context_keys``. A lower-order n-gram gets the smallest key with its context as a suffix.
_CONTEXT_KEY_SQL = " + ".join(
    f"shiftleft(shiftrightunsigned(ngram, {SYMBOL_BITS * pos}) & {(1 << SYMBOL_BITS) - 1}, {SYMBOL_BITS * (NGRAM_ORDER - 1 - pos)})"
    for pos in range(1, NGRAM_ORDER)
)


class NgramOrderStats(NamedTuple):
    """Counts (``language``, ``ngram``, ``n``) for one n-gram order, with singleton and doubleton totals by language."""

    order: int
    counts: DataFrame
    rare: Mapping[str, tuple[int, int]]


def ngram_suffix(order: int) -> Column:
    return col("ngram").bitwiseAND((1 << SYMBOL_BITS * order) - 1).alias("ngram")


def ngram_counts_to_numpy(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["ngram"].to_numpy().view(np.uint64), table["n"].to_numpy()


def iter_order_stats(counts: DataFrame) -> Iterator[NgramOrderStats]:
    """Yield stats per order, from the four-gram ``counts`` down to unigrams. Lower orders use continuation counts."""
    for order in range(NGRAM_ORDER, 0, -1):
        if order < NGRAM_ORDER:
            continuation_counts = counts.groupBy("language", ngram_suffix(order)).agg(
                count("*").alias("n")
            )
            counts = write_scratch_table(continuation_counts, "continuations")
        rare_counts = counts.groupBy("language").agg(
            expr("count_if(n = 1)"), expr("count_if(n = 2)")
        )
        yield NgramOrderStats(
            order,
            counts,
            {language: (n1, n2) for language, n1, n2 in rare_counts.collect()},
        )


@dataclass(frozen=True)
class ModelBlocks:
    """N-grams of all orders (``rows``), partitioned into context key ranges (``blocks``)."""

    rows: DataFrame
    rare: Mapping[int, Mapping[str, tuple[int, int]]]
    blocks: Sequence[range]

    @classmethod
    def cut(cls, counts: DataFrame, block_ngrams: int) -> ModelBlocks:
        """Split into blocks of at most ``block_ngrams`` n-grams, plus those of one context per order and language."""
        order_stats = list(iter_order_stats(counts))
        ngrams = union_by_name(
            stats.counts.selectExpr(
                "*", f"{stats.order} AS length", f"{_CONTEXT_KEY_SQL} AS key"
            )
            for stats in order_stats
        )
        numbered = with_row_number(
            ngrams, [], list(map(col, ["key", "length", "language", "ngram"])), "place"
        )
        start_keys = {
            key
            for key, in numbered.where((col("place") - 1) % block_ngrams == 0)
            .select("key")
            .collect()
        }
        blocks = [
            range(*bounds)
            for bounds in pairwise([*sorted(start_keys), ALL_CONTEXTS.stop])
        ]
        return cls(ngrams, {stats.order: stats.rare for stats in order_stats}, blocks)

    @property
    def languages(self) -> list[str]:
        return sorted(self.rare[NGRAM_ORDER])

    def models(self, contexts: range) -> list[CharacterModel]:
        """Build a partial model per language that matches the full model on ``contexts``."""
        overlaps_block = f"key < {contexts.stop} AND key + shiftleft(1L, {SYMBOL_BITS} * ({NGRAM_ORDER} - length)) > {contexts.start}"
        table = self.rows.where(overlaps_block).drop("key").toArrow()

        def build_model(language: str) -> CharacterModel:
            ngrams = table.filter(pc.field("language") == language)
            return CharacterModel.of(
                [
                    NgramCounts.whole(
                        *ngram_counts_to_numpy(
                            ngrams.filter(pc.field("length") == order)
                        ),
                        *self.rare[order][language],
                    )
                    for order in range(1, NGRAM_ORDER + 1)
                ]
            )

        return list(map(build_model, self.languages))

    def beside_bits(
        self, docs: DataFrame, alphabet: Alphabet, output_col: str
    ) -> DataFrame:
        """Add the array column ``output_col`` with each text's surprisal in bits per language, summed over blocks."""
        digest = unhex(sha2(sanitized_text(), 256)).alias("digest")

        def score_block(contexts: range) -> DataFrame:
            block_broadcast = broadcast(
                docs.sparkSession, (alphabet, self.models(contexts), contexts)
            )
            score_udf = sliced_udf(
                lambda texts: [
                    list(compute_surprisal_bits(*block_broadcast.value, texts)[0])
                ],
                "bits array<double>",
            )
            scores = docs.select(
                digest, score_udf(sanitized_text())["bits"].alias("bits")
            ).dropDuplicates(["digest"])
            # Writing the table completes the job, so workers hold only one block at a time.
            table = write_scratch_table(scores, "block-bits", release_shuffles=True)
            block_broadcast.destroy()
            return table

        def sum_block_scores() -> DataFrame:
            # Sum in sorted order to keep the floating-point results deterministic.
            sum_sql = f"""aggregate(sort_array(collect_list(bits)), array_repeat(0D, {len(self.languages)}),
                                  (so_far, own) -> zip_with(so_far, own, (a, b) -> a + b)) AS bits"""
            return (
                union_by_name(map(score_block, self.blocks))
                .groupBy("digest")
                .agg(expr(sum_sql))
            )

        totals = materialize_step(sum_block_scores, "bits").select(
            struct("*").alias(output_col)
        )
        return docs.join(
            totals, digest == col(output_col)["digest"], "left"
        ).withColumn(output_col, col(output_col)["bits"])
