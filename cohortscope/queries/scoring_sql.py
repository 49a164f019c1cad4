"""DuckDB reference SQL for saved model scoring and linear SHAP attributions."""

from cohortscope.catalog import SCREENING_NUMERIC
from cohortscope.queries.shared_sql import roc_auc_sql, clipped_log_loss_sql, finite

_FEATURE_POSITIONS = range(1, len(SCREENING_NUMERIC) + 1)

_FEATURE_VECTORS = f"""(
    SELECT screening_id, diagnosed, [{', '.join(map(finite, SCREENING_NUMERIC))}] AS x,
        list_count(x) = {len(SCREENING_NUMERIC)} AS complete
    FROM screenings)"""


def _cross_join_models_sql(model_table: str) -> str:
    return f"(SELECT *, unnest((SELECT list(model_id) FROM {model_table})) AS model_id FROM {_FEATURE_VECTORS})"


_LINEAR_MARGIN = " + ".join(
    ["intercept", *(f"weights[{pos}] * x[{pos}]" for pos in _FEATURE_POSITIONS)]
)

LINEAR_SCORES = f"""
SELECT model_id, screening_id, {_LINEAR_MARGIN} AS margin,
    1 / (1 + exp(-margin)) AS y_prob, (y_prob > 0.5)::INT AS y_pred
FROM {_cross_join_models_sql('linear_models')} JOIN linear_models USING (model_id)
"""

TREE_SCORES = f"""
WITH RECURSIVE tree_nodes AS (SELECT model_id, unnest(nodes, recursive := true) FROM tree_models),
walk AS (
    SELECT model_id, screening_id, x, tree_no, node_no
    FROM {_cross_join_models_sql('tree_models')} JOIN tree_nodes USING (model_id) WHERE complete AND node_no = 0
    UNION ALL
    SELECT model_id, screening_id, x, tree_no, CASE WHEN x[feature_no + 1] <= threshold THEN left_no ELSE right_no END
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) WHERE feature_no IS NOT NULL),
reached AS (
    SELECT model_id, screening_id, sum(leaf_value ORDER BY tree_no) AS total, total / count(leaf_value) AS mean
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no) GROUP BY model_id, screening_id)
SELECT model_id, screening_id, CASE WHEN boosted THEN 1 / (1 + exp(-(intercept + total))) ELSE mean END AS y_prob,
    (y_prob > 0.5)::INT AS y_pred
FROM {_cross_join_models_sql('tree_models')}
JOIN (SELECT model_id, boosted, intercept FROM tree_models) USING (model_id)
LEFT JOIN reached USING (model_id, screening_id)
"""

_SQUARED_DISTANCE = " + ".join(
    f"pow(x[{pos}] - vector.coords[{pos}], 2)" for pos in _FEATURE_POSITIONS
)

KERNEL_SCORES = f"""
SELECT model_id, screening_id,
    intercept + sum(vector.weight * exp(-gamma * ({_SQUARED_DISTANCE})) ORDER BY vector.weight) AS margin,
    1 / (1 + exp(-(sigmoid_slope * margin + sigmoid_offset))) AS y_prob, (margin > 0)::INT AS y_pred
FROM {_cross_join_models_sql('kernel_models')}
JOIN (SELECT * EXCLUDE (vectors, background), unnest(vectors) AS vector FROM kernel_models) USING (model_id)
GROUP BY model_id, screening_id, intercept, sigmoid_slope, sigmoid_offset
"""

SAVED_MODEL_COMPARISON = f"""
WITH scores AS MATERIALIZED (
    SELECT kind, model_id, diagnosed AS y_true, y_prob
    FROM (
        SELECT 'linear' AS kind, * FROM ({LINEAR_SCORES})
        UNION ALL BY NAME SELECT 'tree' AS kind, * FROM ({TREE_SCORES})
        UNION ALL BY NAME SELECT 'kernel' AS kind, * FROM ({KERNEL_SCORES}))
    JOIN screenings USING (screening_id) WHERE diagnosed IN (0, 1) AND y_prob IS NOT NULL),
losses AS (
    SELECT kind, model_id, count(*) AS n_rows, avg({clipped_log_loss_sql('y_true', 'y_prob')}) AS log_loss,
        avg(pow(y_true - y_prob, 2)) AS brier
    FROM scores GROUP BY kind, model_id)
SELECT losses.*, auc_roc, row_number() OVER (ORDER BY log_loss, auc_roc DESC, kind, model_id)::INT AS place
FROM losses JOIN {roc_auc_sql('scores', 'kind, model_id')} USING (kind, model_id)
"""

_FEATURE_MEANS = [
    f"avg(x[{pos}]) OVER (PARTITION BY model_id)" for pos in _FEATURE_POSITIONS
]

LINEAR_ATTRIBUTIONS = f"""
SELECT model_id, screening_id,
    intercept + {' + '.join(f'weights[{pos}] * {mean}' for pos, mean in zip(_FEATURE_POSITIONS, _FEATURE_MEANS))} AS base_value,
    {_LINEAR_MARGIN} AS margin,
    {', '.join(
        f'weights[{pos}] * (x[{pos}] - {mean}) AS shap_{name}'
        for pos, mean, name in zip(_FEATURE_POSITIONS, _FEATURE_MEANS, SCREENING_NUMERIC)
    )}
FROM {_cross_join_models_sql('linear_models')} JOIN linear_models USING (model_id) WHERE complete
"""

ATTRIBUTION_SUMMARY = f"""
SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY mean_abs_shap DESC, feature)::INT AS place
FROM (
    SELECT model_id, substr(heading, 6) AS feature, count(*) AS n_rows,
        avg(abs(shap)) AS mean_abs_shap, min(shap) AS min_shap, max(shap) AS max_shap
    FROM (UNPIVOT ({LINEAR_ATTRIBUTIONS}) ON COLUMNS('^shap_') INTO NAME heading VALUE shap) GROUP BY 1, 2)
"""
