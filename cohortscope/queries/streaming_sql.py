"""DuckDB reference SQL for the output of the streaming queries after all rows have been processed."""

from cohortscope.queries.preparation_sql import RULE_SCORES
from cohortscope.queries.scoring_sql import LINEAR_SCORES
from cohortscope.queries.shared_sql import (
    CONFIGURATIONS,
    BIN_EDGES_BELOW_COUNT,
    UNPIVOTED_PANELS,
    VALID_PREDICTIONS,
    BEST_GRID_RESULTS,
    clipped_log_loss_sql,
)

SCORED_SCREENINGS = f"""
SELECT screening_id, model_id, y_prob, y_pred, rule_label
FROM ({LINEAR_SCORES}) JOIN ({RULE_SCORES}) USING (screening_id)
WHERE model_id = (SELECT min(model_id) FROM linear_models)
"""

DAILY_PROFILE = f"""
SELECT drawn_at::DATE AS drawn_on, feature, count(*) AS n_rows, count(*) - count(v) AS n_missing,
    count(*) FILTER (v = 0) AS n_zero, avg(v) AS mean_value, stddev_samp(v) AS sd_value
FROM {UNPIVOTED_PANELS} WHERE drawn_at IS NOT NULL GROUP BY 1, 2
"""

RUNNING_METRICS = f"""
SELECT run_id, model,
    count(*) FILTER (y_true = 1 AND y_pred = 1) AS tp, count(*) FILTER (y_true = 0 AND y_pred = 1) AS fp,
    count(*) FILTER (y_true = 1 AND y_pred = 0) AS fn, count(*) FILTER (y_true = 0 AND y_pred = 0) AS tn,
    avg({clipped_log_loss_sql('y_true', 'y_prob')}) AS log_loss, avg(pow(y_true - y_prob, 2)) AS brier,
    avg(CASE WHEN y_prob > 0 THEN abs(bin_gap) ELSE 0 END) AS ece
FROM (SELECT *, avg(y_true - y_prob) OVER (PARTITION BY run_id, model, {BIN_EDGES_BELOW_COUNT}) AS bin_gap
    FROM {VALID_PREDICTIONS})
GROUP BY run_id, model
"""

SEARCH_PROGRESS = f"""
SELECT run_id, model, n_configs, n_failed, config_no AS best_config_no, params AS best_params, loss AS best_loss
FROM (SELECT run_id, model, count(*) AS n_configs, count(*) - count(loss) AS n_failed
    FROM {CONFIGURATIONS} GROUP BY 1, 2)
LEFT JOIN {BEST_GRID_RESULTS} USING (run_id, model)
"""
