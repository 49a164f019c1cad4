"""Mix sources to target weights by sampling each document an integer number of times.

A source's target determines its sampling rate, such as 1.4 copies per document. Rounding each document independently
gives an error that grows with the square root of the document count, so fractions are rounded by pivotal sampling
(Deville and Tillé 1998; Srinivasan 2001). Each step randomly transfers mass (expected words) between two documents
until one is fully selected or rejected, preserving the pair's total mass and each document's expectation. The
undecided document (the survivor) is then paired with the next one. Sampling runs in small groups whose survivors are
regrouped at the next level, so even a large source is spread over all tasks. Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    regexp_count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortscope.functions.columns import column, double_sql, aliased_exprs
from cohortscope.llm.frames import (
    let,
    row_key,
    materialize_for_join,
    unique_column_name,
    sanitized_text,
)
from cohortscope.operators.ordering import ascending, with_row_number
from cohortscope.operators.reshape import null_safe_join, union_by_name
from cohortscope.storage import write_scratch_table, materialize_step

# Adds a ``weight`` column to a DataFrame that has one row per ``source`` with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_COPIES_PER_CHUNK = 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Mixing settings: the total target is ``budget`` times the corpus size, with at most ``max_epochs`` per source.

    Each value of the ``source`` column, including null, is a source. ``fan_in`` is the approximate number of
    documents per sampling group. Sizes are in words by default; to mix by tokens or another unit, set ``size`` to
    the column holding that count. Null, negative or unparseable sizes are treated as 0.
    """

    budget: float = 1.0
    max_epochs: float = 2.0
    source: str = "source"
    seed: int = 0
    fan_in: int = 64
    size: str | None = None

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs > 0 and self.fan_in >= 2):
            raise ValueError(
                "budget must not be negative, max_epochs must be positive and fan_in at least 2"
            )

    def measure(self) -> Column:
        if self.size is None:
            return (
                regexp_count(sanitized_text(), lit(r"\S+")).cast("bigint").alias("size")
            )
        return greatest(column(self.size).try_cast("bigint"), lit(0)).alias("size")

    def document(self) -> Column:
        """Return the deduplication key. An explicit size is included because it cannot be derived from the text."""
        size_cols = [] if self.size is None else [self.measure()]
        return struct(
            row_key().alias("key"),
            column(self.source).cast("string").alias("source"),
            *size_cols,
        )


def named_weights(weights: Mapping[str | None, float]) -> WeightFunction:
    """Return a weight function that looks up each source in ``weights``. Unlisted sources are excluded from the mix."""
    named_sources = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = map_from_arrays(
        lit(list(named_sources)).cast("array<string>"),
        lit(list(named_sources.values())),
    )
    weight = when(col("source").isNull(), float(weights.get(None, 0))).otherwise(
        weight_map[col("source")]
    )
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``weights``, with sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], ascending("source"), "place")
        return ranked.withColumn(
            "weight", lit(list(map(float, weights)))[(col("place") - 1) % len(weights)]
        )

    return assign_weights


def compute_source_targets(
    weighted_sources: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add each source's ``target`` in words, proportional to weight, redistributing any excess over the epoch cap.

    Each iteration runs one aggregation over the sources. If every source is capped, part of the budget is unused.
    """
    n_words, min_weight = weighted_sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(min(nanvl(weight, -1)), 0)"
    ).first()
    if min_weight < 0:
        raise ValueError("Weights must be numbers, and not negative")
    cap = f"{double_sql(config.max_epochs)} * source_size"
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = f"{double_sql(words_per_weight)} * weight > {cap}"
        n_capped, capped_words, uncapped_weight = weighted_sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, {cap}, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return weighted_sources.withColumn(
                "target", expr(f"least({double_sql(words_per_weight)} * weight, {cap})")
            )
        words_per_weight = max(
            words_per_weight, (config.budget * n_words - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _pivotal_sampling_sql(seed: int, level: int) -> str:
    """Build SQL that runs pivotal sampling over the ``members`` array.

    The result holds the survivor's index (``place``) and ``mass``, and the selected indices (``winners``).
    A member's ``mass`` is between 0 and its ``size``. Each step moves the survivor's mass to the upper or lower
    bound allowed by the pair, with probabilities that preserve its expectation.
    """

    def build_state_sql(
        index: str, mass: str, selected_index: str | None = None
    ) -> str:
        selected = (
            f"array_append(so_far.winners, {selected_index})"
            if selected_index
            else "so_far.winners"
        )
        return f"struct({index} AS place, {mass} AS mass, {selected} AS winners)"

    survivor_size = "members[so_far.place].size"
    next_size = "members[rival].size"
    uniform_draw = f"shiftrightunsigned(xxhash64({seed}L, {level}, members[rival].lot), 11) / {2**53}D"
    min_mass = f"greatest(pooled - {next_size}, 0)"
    max_mass = f"least(pooled, {survivor_size})"
    next_state = let(
        f"""IF({min_mass} + {uniform_draw} * ({max_mass} - {min_mass}) < so_far.mass,
            IF(pooled >= {survivor_size}, {build_state_sql("rival", f"pooled - {survivor_size}", "so_far.place")},
                                     {build_state_sql("so_far.place", "pooled")}),
            IF(pooled >= {next_size}, {build_state_sql("so_far.place", f"pooled - {next_size}", "rival")},
                                       {build_state_sql("rival", "pooled")}))""",
        pooled="so_far.mass + members[rival].mass",
    )
    initial_state = "struct(0 AS place, members[0].mass AS mass, CAST(array() AS ARRAY<INT>) AS winners)"
    return f"aggregate(slice(sequence(0, size(members) - 1), 2, size(members)), {initial_state}, (so_far, rival) -> {next_state})"


def pivotal_sample(candidates: DataFrame, seed: int, fan_in: int) -> DataFrame:
    """Round each candidate's ``mass`` to 0 or its ``size``, and return the ``document`` of those rounded up.

    ``n_entrants`` is an upper bound on the number of candidates in the document's source. A source's selected
    sizes sum to its total mass, except for the final survivor, which is rounded to the nearer bound.
    """
    random_key = xxhash64(lit(seed), "document")
    undecided = candidates.withColumns(
        {"lot": random_key, "n_groups": expr(f"(n_entrants - 1) DIV {fan_in} + 1")}
    )
    undecided = undecided.withColumn("group", pmod("lot", "n_groups"))
    selected_by_level = []
    for level in count():
        groups = undecided.groupBy("document.source", "n_groups", "group").agg(
            sort_array(collect_list(struct("lot", "document", "size", "mass"))).alias(
                "members"
            )
        )
        group_results = groups.selectExpr(
            "*", f"inline(array({_pivotal_sampling_sql(seed, level)}))"
        ).selectExpr(
            "n_groups",
            "group",
            "mass",
            "members[place] AS survivor",
            "transform(winners, winner -> members[winner].document) AS won",
        )
        group_results = write_scratch_table(
            group_results, "duels", release_shuffles=True
        )
        selected = "IF(n_groups = 1 AND 2 * mass >= survivor.size, array_append(won, survivor.document), won)"
        selected_by_level.append(
            group_results.selectExpr(f"explode({selected}) AS document")
        )
        undecided = group_results.where("n_groups > 1").selectExpr(
            "survivor.lot",
            "survivor.document",
            "survivor.size",
            "mass",
            f"(n_groups - 1) DIV {fan_in} + 1 AS n_groups",
            f"group DIV {fan_in} AS group",
        )
        if undecided.isEmpty():
            return union_by_name(selected_by_level)


def _compute_copy_counts(
    docs: DataFrame, weight_fn: WeightFunction, config: MixtureConfig
) -> DataFrame:
    """Return ``size``, ``n_rows``, total ``copies``, ``source_size`` and ``target`` per distinct ``document``."""
    sizes = docs.select(config.document().alias("document"), config.measure())
    documents = materialize_for_join(
        sizes.groupBy("document", "size").agg(F.count("*").alias("n_rows")),
        "document-sizes",
    )
    documents = documents.withColumn("source", col("document.source"))
    sources = documents.groupBy("source").agg(
        *aliased_exprs(source_size="sum(size * n_rows)", n_entrants="count(*)")
    )
    weighted = weight_fn(write_scratch_table(sources, "source-sizes"))
    weighted = weighted.selectExpr(*sources.columns, "nvl(double(weight), 0) AS weight")
    with_targets = null_safe_join(
        documents,
        compute_source_targets(
            materialize_for_join(weighted, "source-weights"), config
        ),
        ["source"],
    )
    sampling_rate = f"least(nvl(try_divide(target, source_size), 0), {double_sql(config.max_epochs)})"
    with_targets = with_targets.withColumn(
        "expected", expr(f"IF(size > 0, n_rows * {sampling_rate}, 0)")
    )
    candidates = with_targets.withColumn(
        "mass", expr("size * (expected - floor(expected))")
    ).where("mass > 0")
    selected = pivotal_sample(candidates, config.seed, config.fan_in).withColumn(
        "extra", lit(1)
    )
    counts = with_targets.join(selected, "document", "left").withColumn(
        "copies", expr("floor(expected) + nvl(extra, 0)")
    )
    return counts.select(
        "document", "size", "n_rows", "copies", "source_size", "target"
    )


def _replicate_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times with a zero-based ``index_col``, spreading large counts across tasks."""
    chunk_starts = f"sequence(0L, {count_col} - 1, {_COPIES_PER_CHUNK})"
    chunks = df.where(f"{count_col} > 0").withColumn(
        index_col, explode(expr(chunk_starts))
    )
    copy_indices = f"sequence({index_col}, least({index_col} + {_COPIES_PER_CHUNK}, {count_col}) - 1)"
    return chunks.hint("rebalance").withColumn(index_col, explode(expr(copy_indices)))


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return the sampling plan, with one row per input row.

    Columns are ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and words ``taken``.

    A row's copy count is its source's sampling rate rounded up or down, and a source misses its target by at most half
    its longest document. The result is deterministic for a given seed, regardless of row order or partitioning. Null
    and blank texts have no words and get no copies. Rows with the same id, text and source split their copies evenly.
    """
    rows = _replicate_rows(
        _compute_copy_counts(docs, weight_fn, config), "n_rows", "row_no"
    )
    plan = rows.withColumn(
        "copies", expr("copies DIV n_rows + int(row_no < copies % n_rows)")
    )
    return plan.selectExpr(
        "document.key.doc_id",
        "document.source",
        "size",
        "source_size",
        "target",
        "copies",
        "copies * size AS taken",
    )


def mix_sources(
    docs: DataFrame, weight_fn: WeightFunction, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Build the mix described by ``plan_mix``: one row per copy, with a zero-based ``copy_no`` per document.

    Rows with the same id, text and source are deduplicated to an arbitrary one. Texts are shuffled once and never
    compared. Only documents with very many copies are rebalanced afterwards.
    """
    document_col = unique_column_name(docs, "document")
    copies_col = unique_column_name(docs, "copies")
    counts = materialize_step(
        lambda: _compute_copy_counts(docs, weight_fn, config)
        .where("copies > 0")
        .select("document", "copies"),
        "mix",
    )
    counts = counts.toDF(document_col, copies_col)
    needs_chunking = col(copies_col) > _COPIES_PER_CHUNK
    distinct_docs = docs.withColumn(document_col, config.document()).dropDuplicates(
        [document_col]
    )
    sampled = distinct_docs.join(counts.hint("shuffle_hash"), document_col)
    mix = sampled.where(~needs_chunking).withColumn(
        "copy_no", explode(expr(f"sequence(0L, {copies_col} - 1)"))
    )
    if not counts.where(needs_chunking).isEmpty():
        mix = mix.union(
            _replicate_rows(sampled.where(needs_chunking), copies_col, "copy_no")
        )
    return mix.drop(document_col, copies_col)
