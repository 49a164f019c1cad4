import math
import random
import struct
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
import xxhash
from pyspark.sql.functions import lit

from cohortscope.llm import queries
from cohortscope.llm.mixing import (
    MixtureConfig,
    cyclic_weights,
    mix_sources,
    named_weights,
    pivotal_sample,
    plan_mix,
)
from tests.llm.corpus import (
    make_documents_df,
    prose,
    collect_rows,
    stored,
    with_conflicting_columns,
    split_words,
)


def reference_targets(sizes, weights, budget, max_epochs):
    """Allocate the budget by weight in exact fractions, redistributing any excess over each source's epoch cap."""
    capped = {}
    while uncapped_weight := sum(
        weight for source, weight in weights.items() if source not in capped
    ):
        remaining_budget = Fraction(budget) * sum(sizes.values()) - sum(capped.values())
        allocations = {
            source: remaining_budget * weight / uncapped_weight
            for source, weight in weights.items()
            if source not in capped
        }
        if not (
            over_cap := [
                source
                for source, allocation in allocations.items()
                if allocation > max_epochs * sizes[source]
            ]
        ):
            return capped | allocations
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return dict.fromkeys(sizes, 0) | capped


def assert_valid_plan(plan, weights, budget, max_epochs):
    by_source = defaultdict(list)
    for row in plan:
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    for source, target in reference_targets(sizes, weights, budget, max_epochs).items():
        rows, rate = by_source[source], Fraction(target) / (sizes[source] or 1)
        assert {row["source_size"] for row in rows} == {sizes[source]}
        assert [row["target"] for row in rows] == pytest.approx(
            [float(target)] * len(rows), rel=1e-12
        )
        assert all(
            row["taken"]
            in (row["size"] * math.floor(rate), row["size"] * math.ceil(rate))
            for row in rows
        )
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def make_source_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string"
    ).coalesce(2)


def test_corpus_plan_meets_source_targets(spark, corpus_dir, texts):
    plan = collect_rows(queries.source_mix(spark, corpus_dir))
    sources = {row["doc_id"]: row["source"] for row in stored(corpus_dir, "documents")}
    assert Counter(
        (row["doc_id"], row["source"], row["size"]) for row in plan
    ) == Counter(
        (doc_id, sources[doc_id], len(split_words(text)))
        for doc_id, text in texts.items()
    )
    sorted_sources = [*sorted(set(sources.values()) - {None}), None]
    assert_valid_plan(
        plan,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5,
        2,
    )


def test_multilevel_sampling_preserves_mass_and_ignores_row_order(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["Z", "é", "～", "😀", "", None]
    rows = [
        (doc_id, "w " * rng.randint(0, 50), rng.choice(sources))
        for doc_id in range(600)
    ]
    weight_fn = cyclic_weights([5, 2, 1])
    config = MixtureConfig(budget=1.2, fan_in=8)
    plan, reversed_plan = (
        collect_rows(plan_mix(make_source_df(spark, input_rows), weight_fn, config))
        for input_rows in (rows, rows[::-1])
    )
    assert_valid_plan(
        plan, {"": 5, "Z": 2, "hot": 1, "é": 5, "～": 2, "😀": 1, None: 5}, 1.2, 2
    )
    assert sorted(plan, key=str) == sorted(reversed_plan, key=str)


def test_selection_rate_matches_inclusion_probability_regardless_of_size(spark):
    candidates_df = spark.range(24_000).selectExpr(
        "struct(id AS key, string(id % 5) AS source) AS document",
        "4800L AS n_entrants",
        "array(1L, 30L, 900L)[id % 3] AS size",
        "size * array(0.1D, 0.75D)[id % 2] AS mass",
    )
    selection_counts = Counter(
        row["document"]["key"] % 6
        for row in collect_rows(pivotal_sample(candidates_df, seed=3, fan_in=70))
    )
    assert [selection_counts[group] / 4000 for group in range(6)] == pytest.approx(
        [0.1, 0.75] * 3, abs=0.025
    )


def spark_hash(format_codes, *values):
    """Return Spark's ``xxhash64`` of longs (q) and ints (i) as an unsigned integer."""
    state = 42
    for code, value in zip(format_codes, values, strict=True):
        state = xxhash.xxh64_intdigest(struct.pack(f"<{code}", value), state)
    return state


def reference_tournament_winners(candidates, seed, fan_in):
    """Run pivotal sampling pair by pair on one source's (key, size, mass) tuples and return the selected keys."""
    selected_keys = set()
    groups = defaultdict(list)
    n_groups = math.ceil(len(candidates) / fan_in)
    level = 0
    for key, size, mass in candidates:
        key_hash = (spark_hash("iq", seed, key) + 2**63) % 2**64 - 2**63
        groups[key_hash % n_groups].append(
            {"lot": key_hash, "key": key, "size": size, "mass": mass}
        )
    while True:
        next_groups = defaultdict(list)
        for group, members in groups.items():
            pivot, *remaining = sorted(members, key=lambda member: member["lot"])
            for candidate in remaining:
                gain = min(pivot["size"] - pivot["mass"], candidate["mass"])
                loss = min(pivot["mass"], candidate["size"] - candidate["mass"])
                pivot_gains = (
                    spark_hash("qiq", seed, level, candidate["lot"]) >> 11
                ) / 2**53 < loss / (gain + loss)
                recipient, donor, transferred = (
                    (pivot, candidate, gain)
                    if pivot_gains
                    else (candidate, pivot, loss)
                )
                if is_selected := transferred == recipient["size"] - recipient["mass"]:
                    selected_keys.add(recipient["key"])
                recipient["mass"], donor["mass"] = (
                    recipient["mass"] + transferred,
                    donor["mass"] - transferred,
                )
                pivot = donor if is_selected else recipient
            next_groups[group // fan_in].append(pivot)
        if n_groups == 1:
            return selected_keys | (
                {pivot["key"]} if 2 * pivot["mass"] >= pivot["size"] else set()
            )
        groups = next_groups
        n_groups = math.ceil(n_groups / fan_in)
        level = level + 1


def test_pivotal_sample_matches_sequential_reference(spark):
    rng = random.Random(1)
    candidates = [
        (key, size := rng.randint(1, 500), size * rng.random()) for key in range(700)
    ]
    candidates_df = spark.createDataFrame(
        candidates, "key long, size long, mass double"
    ).selectExpr(
        "struct(key, string(NULL) AS source) AS document",
        "700L AS n_entrants",
        "size",
        "mass",
    )
    selected_keys = sorted(
        row["document"]["key"]
        for row in collect_rows(pivotal_sample(candidates_df, seed=5, fan_in=10))
    )
    assert selected_keys == sorted(
        reference_tournament_winners(candidates, seed=5, fan_in=10)
    )


def test_mix_contains_planned_copies_of_edge_case_rows(spark):
    rows = [(1, "a b c", "web")] * 1500 + [
        (1, "other words", "web"),
        (None, "no id", "web"),
        (2, None, "web"),
        (3, " ", "blank"),
        (4, prose(4, 20_000), None),
        (5, "left out", "unnamed"),
    ]
    docs = with_conflicting_columns(make_source_df(spark, rows))
    weights = {"web": 1, "blank": 9, None: 4}
    docs = docs.withColumns(
        dict.fromkeys(("document", "copies", "size", "copy_no"), lit("extra"))
    )
    plan = collect_rows(
        plan_mix(docs, named_weights(weights), MixtureConfig(budget=1.3))
    )
    assert len(plan) == len(rows)
    assert_valid_plan(plan, weights | {"unnamed": 0}, 1.3, 2)

    mixed_df = mix_sources(docs, named_weights(weights), MixtureConfig(budget=1.3))
    planned_copies = Counter()
    for row in plan:
        planned_copies[row["doc_id"], row["size"]] += row["copies"]
    actual = Counter(
        (row["doc_id"], len(split_words(row["text"])), row["copy_no"], row["copies"])
        for row in collect_rows(mixed_df)
    )
    assert mixed_df.columns == docs.columns
    assert actual == Counter(
        (*key, copy_no, "extra")
        for key, copies in planned_copies.items()
        for copy_no in range(copies)
    )


def test_token_count_column_overrides_word_count(spark):
    rng = random.Random(2)
    rows = [
        (i % 150, "one", ("web", "code")[i % 2], str(rng.randint(1, 900)))
        for i in range(200)
    ]
    rows += [
        (200, "two words", "web", None),
        (201, "two words", "web", "-5"),
        (202, None, "code", "many"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, `n.tokens` string"
    ).coalesce(2)
    weights = {"web": 1, "code": 3}
    config = MixtureConfig(size="n.tokens")
    plan = collect_rows(plan_mix(docs, named_weights(weights), config))
    assert Counter(row["size"] for row in plan) == Counter(
        [*(int(row[3]) for row in rows[:200]), 0, 0, 0]
    )
    assert_valid_plan(plan, weights, 1, 2)

    mixed_df = mix_sources(docs, named_weights(weights), config)
    assert "REBALANCE" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    assert Counter(
        (row["doc_id"], int(row["n.tokens"])) for row in collect_rows(mixed_df)
    ) == Counter(
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    )


def test_oversized_budget_caps_every_source_at_max_epochs(spark):
    docs = make_source_df(spark, [(1, "a", "x"), (2, "b c", "y")])
    plan = collect_rows(
        plan_mix(docs, cyclic_weights([1, 9]), MixtureConfig(budget=10, max_epochs=3))
    )
    assert sorted((row["target"], row["taken"]) for row in plan) == [(3, 3), (6, 6)]


def test_empty_input_returns_no_rows_and_invalid_config_raises(spark):
    assert (
        collect_rows(plan_mix(make_documents_df(spark, []), cyclic_weights([1]))) == []
    )
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(make_documents_df(spark, ["a"]), named_weights({None: -1}))
    with pytest.raises(ValueError, match="fan_in"):
        MixtureConfig(fan_in=1)
