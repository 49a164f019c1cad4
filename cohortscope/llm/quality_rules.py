"""Rule-based quality filtering with a statistical bound on the false rejection rate.

Each rule rejects a document when one of its measures exceeds a cutoff, chosen from a fixed grid. A policy is a
subset of the rules, all at the same strictness level. Policies are certified per stratum on its own labelled
documents, which are not used to define the grids ("Learn then Test", Angelopoulos et al. 2021). Everything runs
as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    size,
    struct,
    when,
)

from cohortscope.functions.columns import column, double_sql, aliased_exprs
from cohortscope.llm.frames import (
    TEXT_SQL,
    get_consistent_labels,
    let,
    once,
    unique_column_name,
    with_struct_fields,
)
from cohortscope.operators.reshape import MAX_BROADCAST_ROWS, broadcast_if_small
from cohortscope.storage import write_scratch_table, materialize_step

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
# Every subset of the rules is tested, so the cost is exponential in their number.
MAX_RULES = 8


@dataclass(frozen=True)
class Rule:
    """Rejects a document when the ratio of the measures ``part`` / ``whole`` exceeds a cutoff. Cutoffs are descending."""

    name: str
    part: str
    whole: str
    cutoffs: tuple[float, ...]

    def share(self, measures: Column) -> Column:
        return measures[self.part] / greatest(measures[self.whole], lit(1))


RULES = (
    Rule("symbols", "n_symbols", "word_chars", (0.3, 0.2, 0.15, 0.1, 0.07, 0.05)),
    Rule("capitals", "n_capitals", "word_chars", (0.8, 0.6, 0.5, 0.4, 0.3)),
    Rule("doubled_words", "n_doubled_words", "n_words", (0.6, 0.45, 0.3, 0.2)),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", (0.8, 0.6, 0.45, 0.3)),
)


@dataclass(frozen=True)
class RiskControl:
    """Settings for the false rejection bound. With probability ``confidence``, the combined rules reject at most
    ``max_false_rejection`` of the good documents in every stratum, provided its labelled sample is representative.

    A stratum is a value of the column ``stratum``, including null. Each is certified on its own labels only, so
    none of ``rules`` apply to a stratum with too few labels (by default, it needs about 100 good documents).
    """

    stratum: str = "lang"
    rules: Sequence[Rule] = RULES
    max_false_rejection: float = 0.05
    confidence: float = 0.9

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "Give a max_false_rejection in (0, 1) and a confidence in (0.5, 1)"
            )
        cutoff_grids = [list(rule.cutoffs) for rule in self.rules]
        if not 0 < len(cutoff_grids) <= MAX_RULES or not all(
            grid and grid == sorted(grid)[::-1] for grid in cutoff_grids
        ):
            raise ValueError(
                f"Give between 1 and {MAX_RULES} rules, each with falling cutoffs"
            )

    def stratum_value(self) -> Column:
        return column(self.stratum).cast("string")

    def policies(self) -> list[list[float]]:
        """List the policies, least strict level first, each as one cutoff per rule (infinity if disabled).

        A rule with a shorter grid reuses its last cutoff at the remaining levels.
        """
        rule_masks = list(product((True, False), repeat=len(self.rules)))[:-1]
        return [
            [
                float(rule.cutoffs[: level + 1][-1]) if enabled else math.inf
                for rule, enabled in zip(self.rules, rule_mask)
            ]
            for level in range(max(len(rule.cutoffs) for rule in self.rules))
            for rule_mask in rule_masks
        ]


def _repeated_words_sql(words: str) -> str:
    """Build SQL that counts words in repeated n-grams. Candidates are found by hash and verified by exact match."""
    ngram_sql = ", ".join(f"{words}[i + {offset}]" for offset in range(REPEAT_WINDOW))
    position_sql = "int(k & 4294967295)"
    count_sql = let(
        f"aggregate(transform(starts, (s, j) -> least({REPEAT_WINDOW}, get(starts, j + 1) - s)), 0, (a, b) -> a + b)",
        keys=f"""sort_array(transform(sequence(0, size({words}) - {REPEAT_WINDOW}),
                                      i -> shiftleft(bigint(hash({ngram_sql})), 32) | i))""",
        suspects="""filter(keys, (k, j) -> shiftright(k ^ get(keys, j - 1), 32) = 0
                                        OR shiftright(k ^ get(keys, j + 1), 32) = 0)""",
        spelled=f"""sort_array(transform(suspects, k -> named_struct(
            'phrase', array_join(slice({words}, {position_sql} + 1, {REPEAT_WINDOW}), ' '), 'place', {position_sql})))""",
        starts="""sort_array(filter(spelled, (w, j) -> w.phrase = get(spelled, j - 1).phrase
                                                    OR w.phrase = get(spelled, j + 1).phrase).place)""",
    )
    return f"IF(size({words}) > {REPEAT_WINDOW}, {count_sql}, 0)"


def text_measures() -> Column:
    """Return a struct of counts computed from the ``text`` column. Words are delimited by ASCII whitespace."""
    counts = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(body, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _repeated_words_sql("words"),
        "n_lines": "size(lines)",
        "n_capitals": r"regexp_count(body, r'\p{Lu}')",
        "n_doubled_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
    }
    return expr(
        let(
            f"struct({', '.join(f'bigint({sql}) AS {name}' for name, sql in counts.items())})",
            body=TEXT_SQL,
            words=r"regexp_extract_all(body, r'\S+', 0)",
            lines=r"filter(split(body, '\n'), line -> line RLIKE r'\S')",
        )
    )


def _fails_base_rule(measures: Column) -> Column:
    too_repetitive = (
        100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * measures["n_words"]
    )
    return (measures["n_words"] < MIN_WORDS) | too_repetitive


def log_binomial_cdf_sql(k: str, n: str, rate: float) -> str:
    """Build SQL for the exact log-probability of at most ``k`` successes in ``n`` trials.

    Terms are summed in log space in chunks of 1,000, to avoid underflow and bound memory use for large ``n``.
    """
    log_pmf_zero = f"{n} * {double_sql(math.log1p(-rate))}"
    merge_sql = let(
        "struct(term AS term, greatest(s.total, term) + log1p(exp(-abs(s.total - term))) AS total)",
        term=f"s.term + ln(({n} - j) / (j + 1)) + {double_sql(math.log(rate / (1 - rate)))}",
    )
    return f"""aggregate(
        sequence(0L, {k}, 1000L), struct({log_pmf_zero} AS term, {log_pmf_zero} AS total),
        (so_far, low) -> aggregate(filter(sequence(low, low + 999), j -> j < {k}), so_far, (s, j) -> {merge_sql})
    ).total"""


def evaluate_policies(holdout: DataFrame, risk: RiskControl) -> DataFrame:
    """Return the ``cutoffs``, holdout rejection counts and ``certified`` flag for each stratum and policy.

    ``holdout`` has the columns ``stratum``, ``measures`` and ``label``. The significance level is divided among the
    rule subsets and the strata with enough labels to reach significance (Tarone's modified Bonferroni correction).
    Strictness levels need no correction: p-values rise as cutoffs tighten, so they form a fixed-sequence test.
    """
    max_rate = risk.max_false_rejection
    alpha = (1 - risk.confidence) / (2 ** len(risk.rules) - 1)
    # Pre-aggregate documents that exceed the same cutoffs before exploding by policy.
    exceeded_cutoffs = (
        coalesce(
            *(
                when(rule.share(col("measures")) > cutoff, float(cutoff))
                for cutoff in rule.cutoffs
            )
        )
        for rule in risk.rules
    )
    buckets = holdout.groupBy("stratum", array(*exceeded_cutoffs).alias("exceeded"))
    buckets = write_scratch_table(
        buckets.agg(
            *aliased_exprs(good="count_if(label = 1)", bad="count_if(label = 0)")
        ),
        "holdout-cells",
    )
    good_counts = buckets.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    n_testable_strata = max(
        good_counts.where(F.pow(1 - max_rate, "n_good") <= alpha).count(), 1
    )

    policies_sql = ", ".join(
        f"array({', '.join(map(double_sql, policy))})" for policy in risk.policies()
    )
    is_rejected = "array_contains(zip_with(exceeded, cutoffs, (highest, cutoff) -> highest >= cutoff), true)"
    policy_buckets = buckets.selectExpr(
        "*", f"posexplode(array({policies_sql})) AS (policy_no, cutoffs)"
    )
    rejection_counts = policy_buckets.groupBy("stratum", "policy_no", "cutoffs").agg(
        *aliased_exprs(
            n_good="sum(good)",
            good_rejected=f"sum(IF({is_rejected}, good, 0))",
            bad_rejected=f"sum(IF({is_rejected}, bad, 0))",
        )
    )
    p_value = f"exp({log_binomial_cdf_sql('good_rejected', 'n_good', max_rate)})"
    is_certified = f"good_rejected < {double_sql(max_rate)} * n_good AND {p_value} <= {double_sql(alpha / n_testable_strata)}"
    return rejection_counts.withColumn("certified", expr(is_certified))


def select_cutoffs(holdout: DataFrame, risk: RiskControl) -> DataFrame:
    """Return the ``cutoffs`` of the certified policy that maximises ``bad_rejected - good_rejected`` per ``stratum``.

    Ties are broken by the order of ``risk.policies``. Strata where no certified policy has a net gain are omitted.
    """
    candidates = evaluate_policies(holdout, risk).where(
        "certified AND bad_rejected > good_rejected"
    )
    return candidates.groupBy("stratum").agg(
        *aliased_exprs(
            cutoffs="min_by(cutoffs, (good_rejected - bad_rejected, policy_no))"
        )
    )


def _fit_certified_cutoffs(
    measured_docs: DataFrame,
    measures_col: str,
    consistent_labels: DataFrame,
    risk: RiskControl,
) -> DataFrame:
    eligible_docs = measured_docs.where(~_fails_base_rule(col(measures_col)))
    holdout = eligible_docs.select(
        "doc_id",
        risk.stratum_value().alias("stratum"),
        col(measures_col).alias("measures"),
    )
    return select_cutoffs(holdout.distinct().join(consistent_labels, "doc_id"), risk)


def _with_verdict(
    measured_docs: DataFrame,
    measures_col: str,
    verdict_col: str,
    cutoffs: DataFrame,
    risk: RiskControl,
) -> DataFrame:
    """Add the struct column ``verdict_col`` with fields ``base_failed``, ``kept`` and ``failed_rules`` (rule names)."""
    policies = broadcast_if_small(
        cutoffs.select(struct("*").alias(verdict_col)), cutoffs.count()
    )
    joined = measured_docs.join(
        policies, risk.stratum_value().eqNullSafe(col(verdict_col)["stratum"]), "left"
    )
    failures = (
        when(
            rule.share(col(measures_col)) > col(verdict_col)["cutoffs"][position],
            rule.name,
        )
        for position, rule in enumerate(risk.rules)
    )
    base_failed = _fails_base_rule(col(measures_col))
    failed_rules = array_compact(array(*failures))
    passes_rules = ~base_failed & (size(failed_rules) == 0)
    verdict = struct(
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        failed_rules.alias("failed_rules"),
    )
    return joined.withColumn(verdict_col, verdict)


def evaluate_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Replace ``text`` with the fields of ``text_measures`` and the verdict struct. Label 1 marks a good document.

    The base rule rejects texts with fewer than 10 words (including null and empty texts) or with more than 20%
    of their words in repeated 5-grams. The bound set by ``risk`` covers only documents that pass the base rule.
    The holdout is deduplicated and excludes documents with missing or conflicting labels. If a stratum has
    no labels, or too few to certify a policy, only the base rule applies.
    """
    measures_col = unique_column_name(docs, "measures")
    verdict_col = unique_column_name(docs, "verdict")
    measured_docs = write_scratch_table(
        docs.withColumn(measures_col, text_measures()).drop("text"), "measures"
    )
    cutoffs = materialize_step(
        lambda: _fit_certified_cutoffs(
            measured_docs, measures_col, get_consistent_labels(labels, label), risk
        ),
        "cutoffs",
    )
    evaluated_docs = _with_verdict(
        measured_docs, measures_col, verdict_col, cutoffs, risk
    )
    return with_struct_fields(
        with_struct_fields(evaluated_docs, col(verdict_col)), col(measures_col)
    ).drop(measures_col, verdict_col)


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    risk: RiskControl = RiskControl(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_documents``, unchanged. Cutoffs act as a filter, so no text is shuffled."""
    measures_col = unique_column_name(docs, "measures")
    verdict_col = unique_column_name(docs, "verdict")

    def fit_cutoffs() -> DataFrame:
        consistent_labels = write_scratch_table(
            get_consistent_labels(labels, label), "labels"
        )
        calibration_docs = docs
        # Above the broadcast limit, measuring all texts is cheaper than shuffling them to find the labelled ones.
        if consistent_labels.count() <= MAX_BROADCAST_ROWS:
            calibration_docs = docs.join(
                broadcast(consistent_labels.select("doc_id")), "doc_id", "left_semi"
            )
        return _fit_certified_cutoffs(
            calibration_docs.withColumn(measures_col, once(text_measures())),
            measures_col,
            consistent_labels,
            risk,
        )

    cutoffs = materialize_step(fit_cutoffs, "cutoffs", release_shuffles=True)
    evaluated_docs = _with_verdict(
        docs.withColumn(measures_col, once(text_measures())),
        measures_col,
        verdict_col,
        cutoffs,
        risk,
    )
    return evaluated_docs.where(col(verdict_col)["kept"]).drop(
        measures_col, verdict_col
    )
