"""Shared expressions and subqueries for the DuckDB reference SQL."""

from __future__ import annotations

from collections.abc import Sequence

from cohortscope.catalog import LAB_ANALYTES, SCREENING_CATEGORICAL, SCREENING_NUMERIC


def finite(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"


def parse_number_sql(expr: str) -> str:
    is_numeric = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    return (
        f"CASE WHEN {is_numeric} THEN {finite(f'try_cast(trim({expr}) AS DOUBLE)')} END"
    )


def clipped_log_loss_sql(label: str, probability: str) -> str:
    true_class_prob = (
        f"CASE WHEN {label} = 1 THEN {probability} ELSE 1 - {probability} END"
    )
    return f"-ln(least(greatest({true_class_prob}, pow(2, -52)), 1 - pow(2, -52)))"


def _unpivot_sql(table: str, feature_exprs: Sequence[tuple[str, str]]) -> str:
    selects = (
        f"SELECT *, '{name}' AS feature, {expr} AS v FROM {table}"
        for name, expr in feature_exprs
    )
    return f"({' UNION ALL '.join(selects)})"


UNPIVOTED_PANELS = _unpivot_sql(
    "blood_panels", [(name, finite(name)) for name in LAB_ANALYTES]
)
UNPIVOTED_SCREENING_NUMERIC = _unpivot_sql(
    "screenings", [(name, finite(name)) for name in SCREENING_NUMERIC]
)

# ``flag`` is the category value parsed as 0 or 1, or NULL if it is not binary.
UNPIVOTED_SCREENING_CATEGORICAL = f"""(
    SELECT *, CASE WHEN feature = 'vegan_diet' THEN vegan_diet::INT
        WHEN {parse_number_sql('v')} IN (0, 1) THEN {parse_number_sql('v')} END AS flag
    FROM {_unpivot_sql("screenings", [(name, f"{name}::VARCHAR") for name in SCREENING_CATEGORICAL])})"""

VALID_SCORES = (
    "(SELECT * FROM predictions WHERE y_true IN (0, 1) AND y_prob BETWEEN 0 AND 1)"
)
VALID_PREDICTIONS = f"(SELECT * FROM {VALID_SCORES} WHERE y_pred IN (0, 1))"

# The number of bin edges strictly below the predicted probability.
BIN_EDGES_BELOW_COUNT = " + ".join(
    f"({edge} * 0.05::DOUBLE < y_prob)::INT" for edge in range(20)
)


def roc_auc_sql(relation: str, keys: str) -> str:
    """Build a rank-sum ROC AUC subquery grouped by ``keys``. ``relation`` must have ``y_true`` and ``y_prob``."""
    return f"""(
        SELECT {keys}, count(*) FILTER (y_true = 1) AS n_pos, count(*) FILTER (y_true = 0) AS n_neg,
            (sum(midrank) FILTER (y_true = 1) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS auc_roc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY y_prob)
                + (count(*) OVER (PARTITION BY {keys}, y_prob) - 1) / 2 AS midrank
            FROM {relation})
        GROUP BY {keys})"""


def aggregate_folds_sql(aggregate: str, name: str) -> str:
    is_valid = (
        f"len({name}) > 0 AND len([x FOR x IN {name} IF isfinite(x)]) = len({name})"
    )
    return f"list_{aggregate}(CASE WHEN {is_valid} THEN {name} END)"


CONFIGURATIONS = f"(SELECT DISTINCT *, -{aggregate_folds_sql('avg', 'test_scores')} AS loss FROM grid_results)"

BEST_GRID_RESULTS = f"""(
    SELECT * FROM {CONFIGURATIONS} WHERE loss IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, model ORDER BY round(loss, 10), config_no) = 1)"""
