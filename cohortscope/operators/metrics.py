"""Confusion matrices, classification reports and probability losses for scored rows.

A scored table has the true label ``y_true``, the class-1 probability ``y_prob`` and the predicted
label ``y_pred``. The stored prediction is used as is, because a margin classifier's prediction can
disagree with its probability. Each operator ignores rows in which a required column is null or out
of range, and aggregates by the grouping columns ``by``, such as run and model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cohortscope.functions.columns import aliased_exprs
from cohortscope.functions.statistics import row_log_loss, share

CONFUSION_COUNTS = {
    "tp": "count_if(y_true = 1 AND y_pred = 1)",
    "fp": "count_if(y_true = 0 AND y_pred = 1)",
    "fn": "count_if(y_true = 1 AND y_pred = 0)",
    "tn": "count_if(y_true = 0 AND y_pred = 0)",
}
PROBABILITY_LOSSES = {
    "log_loss": f"avg({row_log_loss('y_true', 'y_prob')})",
    "brier": "avg((y_true - y_prob) * (y_true - y_prob))",
}


def filter_valid_predictions(scored: DataFrame) -> DataFrame:
    return scored.where("y_true IN (0, 1) AND y_pred IN (0, 1)")


def filter_valid_probabilities(scored: DataFrame) -> DataFrame:
    return scored.where("y_true IN (0, 1) AND y_prob >= 0 AND y_prob <= 1")


def _confusion_counts(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        filter_valid_predictions(scored)
        .groupBy(*by)
        .agg(*aliased_exprs(**CONFUSION_COUNTS))
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` for all four combinations of ``y_true`` and ``y_pred``."""
    stack_expr = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (y_true, y_pred, n_rows)"
    )
    return _confusion_counts(scored, by).selectExpr(*by, stack_expr)


def classification_report(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute precision, recall, F1 and support for each ``entry``: '0', '1', 'macro' and 'weighted'.

    A metric with a zero denominator is 0. The macro average excludes a class that appears in
    neither the true nor the predicted labels.
    """
    metrics = ("precision_score", "recall_score", "f1_score")

    def class_metrics_sql(tp: str, fp: str, fn: str) -> str:
        return f"""struct(
            {share(tp, f"{tp} + {fp}")} AS precision_score,
            {share(tp, f"{tp} + {fn}")} AS recall_score,
            {share(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}")} AS f1_score,
            {tp} + {fn} AS support)"""

    def report_row_sql(entry: str, formula: str, support: str) -> str:
        return ", ".join(
            [f"'{entry}'", *(formula.format(name) for name in metrics), support]
        )

    class_metrics = _confusion_counts(scored, by).select(
        *by,
        *aliased_exprs(
            controls=class_metrics_sql("tn", "fn", "fp"),
            cases=class_metrics_sql("tp", "fp", "fn"),
            n_classes="int(tn + fn + fp > 0) + int(tp + fp + fn > 0)",
            total="tp + fp + fn + tn",
        ),
    )
    report_rows = [
        report_row_sql("0", "controls.{0}", "controls.support"),
        report_row_sql("1", "cases.{0}", "cases.support"),
        report_row_sql("macro", "(controls.{0} + cases.{0}) / n_classes", "total"),
        report_row_sql(
            "weighted",
            "(controls.{0} * controls.support + cases.{0} * cases.support) / total",
            "total",
        ),
    ]
    return class_metrics.where("total > 0").selectExpr(
        *by,
        f"stack(4, {', '.join(report_rows)}) AS (entry, {', '.join(metrics)}, n_support)",
    )


def probability_losses(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``log_loss`` and ``brier``. Does not require ``y_pred``."""
    return (
        filter_valid_probabilities(scored)
        .groupBy(*by)
        .agg(*aliased_exprs(n_rows="count(*)", **PROBABILITY_LOSSES))
    )


def holdout_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute accuracy, class-1 precision and recall, log-loss and Brier score over the same rows."""
    valid_df = filter_valid_predictions(filter_valid_probabilities(scored))
    totals = valid_df.groupBy(*by).agg(
        *aliased_exprs(n_rows="count(*)", **CONFUSION_COUNTS, **PROBABILITY_LOSSES)
    )
    rates = aliased_exprs(
        accuracy=share("tp + tn", "n_rows"),
        precision_pos=share("tp", "tp + fp"),
        recall_pos=share("tp", "tp + fn"),
    )
    return totals.select(*by, "n_rows", *rates, *PROBABILITY_LOSSES)
