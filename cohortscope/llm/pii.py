"""Detect personally identifiable information (PII) using weak supervision.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first scan counts
vote combinations across the corpus. From those counts, ``label_model`` estimates each labeler's reliability
and trains one classifier per entity kind, which a second scan applies. Both scans use row-level Spark SQL
expressions, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from cohortscope.functions.columns import double_sql, text_sql
from cohortscope.llm.frames import TEXT_SQL, let, with_struct_fields
from cohortscope.llm.label_model import (
    LabelModel,
    estimate_reliabilities,
    train_classifier,
)
from cohortscope.llm.pii_labelers import KINDS, SHAPE_FEATURES, EntityKind
from cohortscope.llm.spans import prefix_scan_sql

CONTEXT_CHARACTERS = 40
# Bounds the rows collected to the driver: each kind has up to 2 ** (labelers + features) signal combinations.
MAX_LABELERS = 12


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for one entity kind: labeler reliabilities and weights for votes, shape features and intercept."""

    kind: EntityKind
    reliabilities: LabelModel
    weights: np.ndarray

    def accepts_sql(self, signals: str) -> str:
        """Build a SQL predicate requiring at least one positive vote and a predicted probability above 0.5."""
        positive_mask = sum(
            1 << bit
            for bit, labeler in enumerate(self.kind.labelers)
            if not labeler.against
        )
        terms = [
            f"getbit({signals}, {bit}) * {double_sql(weight)}"
            for bit, weight in enumerate(self.weights[:-1])
        ]
        return f"({signals} & {positive_mask}) != 0 AND {' + '.join(terms)} + {double_sql(self.weights[-1])} > 0"


def _kind_candidates_sql(kind_no: int, kind: EntityKind) -> str:
    """Build SQL for one kind's candidate spans in ``body``. Offsets are cumulative sums of match and gap lengths."""
    predicates = [*(labeler.test for labeler in kind.labelers), *SHAPE_FEATURES]
    signals = " + ".join(
        f"IF({predicate}, {1 << bit}, 0)" for bit, predicate in enumerate(predicates)
    )
    candidate = let(
        f"""named_struct('start', ends[n] - length(found), 'kind_no', {kind_no}, 'end', ends[n],
                         'is_base', {kind.base_test}, 'signals', {signals})""",
        before=f"right(gaps[n], {CONTEXT_CHARACTERS})",
        after=f"left(gaps[n + 1], {CONTEXT_CHARACTERS})",
    )
    candidates = let(
        f"transform(matches, (found, n) -> {candidate})",
        matches=f"regexp_extract_all(body, {text_sql(kind.pattern)}, 0)",
        ends=prefix_scan_sql(
            "transform(matches, (found, n) -> length(gaps[n]) + length(found))",
            "earlier + value",
        ),
    )
    return let(
        f"IF(size(gaps) > 1, {candidates}, array())",
        gaps=f"split(body, {text_sql(kind.pattern)})",
    )


def _candidates_sql(kinds: Sequence[EntityKind]) -> str:
    """Build SQL for all candidate spans in ``text``. ``signals`` is a bitmask of votes followed by shape features."""
    hint_aliases = {
        hint: f"hint_{index}"
        for index, hint in enumerate(dict.fromkeys(kind.hint for kind in kinds))
    }
    candidate_arrays = (
        f"IF({hint_aliases[kind.hint]}, {_kind_candidates_sql(kind_no, kind)}, array())"
        for kind_no, kind in enumerate(kinds)
    )
    hint_predicates = {
        alias: f"body RLIKE {text_sql(hint)}" for hint, alias in hint_aliases.items()
    }
    return let(
        f"concat({', '.join(candidate_arrays)})", body=TEXT_SQL, **hint_predicates
    )


def fit_span_classifiers(
    docs: DataFrame, kinds: Sequence[EntityKind] = KINDS
) -> list[SpanClassifier]:
    """Fit one classifier per kind on all candidates in ``docs``. A kind with none keeps its prior reliabilities."""
    if any(len(kind.labelers) > MAX_LABELERS for kind in kinds):
        raise ValueError(f"A kind may have {MAX_LABELERS} labelers at most")
    candidates = docs.select(inline(expr(_candidates_sql(kinds))))
    signal_counts = np.array(
        sorted(candidates.groupBy("kind_no", "signals").count().collect()), np.int64
    ).reshape(-1, 3)
    classifiers = []
    for kind_no, kind in enumerate(kinds):
        _, signals, counts = signal_counts[signal_counts[:, 0] == kind_no].T
        features = (
            signals[:, None] >> np.arange(len(kind.labelers) + len(SHAPE_FEATURES)) & 1
        )
        prior = LabelModel.prior(
            [labeler.against for labeler in kind.labelers],
            [labeler.prior_error for labeler in kind.labelers],
        )
        trusted = [labeler.is_trusted for labeler in kind.labelers]
        reliabilities = estimate_reliabilities(
            features[:, : len(kind.labelers)], counts, prior, trusted
        )
        classifiers.append(
            SpanClassifier(
                kind, reliabilities, train_classifier(reliabilities, features, counts)
            )
        )
    return classifiers


def find_personal_data(
    docs: DataFrame, classifiers: Sequence[SpanClassifier]
) -> DataFrame:
    """Add ``base_spans`` and ``spans``: arrays of (kind, start, end) in code points, sorted by start and then kind.

    Base spans are well-formed email and IP addresses, card numbers and international phone numbers, and are always
    included. ``spans`` also includes candidates accepted by the classifiers, unless they start inside an earlier
    span. A candidate that extends into a base span is truncated before it. Null and empty texts have no spans.
    """
    kinds = [classifier.kind for classifier in classifiers]
    cases = " ".join(
        f"WHEN {kind_no} THEN {classifier.accepts_sql('c.signals')}"
        for kind_no, classifier in enumerate(classifiers)
    )
    kind_names = f"array({', '.join(text_sql(kind.name) for kind in kinds)})"

    def build_spans_sql(condition: str) -> str:
        span = f"named_struct('kind', {kind_names}[c.kind_no], 'start', bigint(c.start), 'end', bigint(c.end))"
        return f"transform(filter(trimmed, (c, n) -> {condition}), c -> {span})"

    keep_span = "c.is_base OR c.start >= coalesce(get(reached, n - 1), 0)"
    overlaps_base = "other.is_base AND NOT c.is_base AND other.start > c.start + 1 AND other.start < c.end"
    trimmed_end = f"nvl(array_min(filter(slice(accepted, n + 2, {len(kinds)}), other -> {overlaps_base}).start) - 1, c.end)"
    return with_struct_fields(
        docs,
        expr(
            let(
                f"named_struct('base_spans', {build_spans_sql('c.is_base')}, 'spans', {build_spans_sql(keep_span)})",
                accepted=f"sort_array(filter({_candidates_sql(kinds)}, c -> c.is_base OR CASE c.kind_no {cases} END))",
                trimmed=f"""transform(accepted, (c, n) -> named_struct(
            'start', c.start, 'kind_no', c.kind_no, 'end', {trimmed_end}, 'is_base', c.is_base))""",
                reached=prefix_scan_sql("trimmed.end", "greatest(earlier, value)"),
            )
        ),
    )
