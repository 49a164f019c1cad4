"""DuckDB reference SQL for the grid search and leaderboard queries."""

from cohortscope.queries.evaluation_sql import HOLDOUT_METRICS
from cohortscope.queries.shared_sql import (
    CONFIGURATIONS,
    VALID_PREDICTIONS,
    BEST_GRID_RESULTS,
    roc_auc_sql,
    parse_number_sql,
    aggregate_folds_sql,
)

CV_RESULTS = f"""
SELECT run_id, model, config_no, loss AS mean_loss, {aggregate_folds_sql('stddev_pop', 'test_scores')} AS sd_loss,
    -{aggregate_folds_sql('avg', 'train_scores')} AS train_loss, {aggregate_folds_sql('stddev_pop', 'train_scores')} AS sd_train_loss,
    {aggregate_folds_sql('avg', 'fit_times')} AS fit_time, {aggregate_folds_sql('stddev_pop', 'fit_times')} AS sd_fit_time,
    {aggregate_folds_sql('avg', 'score_times')} AS score_time, {aggregate_folds_sql('stddev_pop', 'score_times')} AS sd_score_time,
    rank() OVER (PARTITION BY run_id, model ORDER BY round(loss, 10) NULLS LAST)::INT AS loss_rank
FROM {CONFIGURATIONS}
"""

BEST_CONFIGURATION = f"""
SELECT run_id, model, best.config_no, best.params AS best_params, best.loss AS best_cv_logloss,
    count(other.loss) AS n_candidates, count(*) FILTER (round(other.loss, 10) = round(best.loss, 10)) AS n_tied
FROM {BEST_GRID_RESULTS} best JOIN {CONFIGURATIONS} other USING (run_id, model) GROUP BY 1, 2, 3, 4, 5
"""

_UNPIVOTED_PARAMS = f"""(
    SELECT run_id, model, loss, substr(heading, 7) AS param, setting
    FROM (UNPIVOT {CONFIGURATIONS} ON COLUMNS('^param_') INTO NAME heading VALUE setting))"""

PARAM_SENSITIVITY = f"""
SELECT run_id, model, param, setting, count(loss) AS n_configs, avg(loss) AS mean_loss, stddev_samp(loss) AS sd_loss,
    coalesce(1.96 * stddev_samp(loss) / sqrt(count(loss)), 0) AS ci95
FROM {_UNPIVOTED_PARAMS} GROUP BY 1, 2, 3, 4
"""

PARAM_DOMAIN = f"""
SELECT run_id, param, setting, n_models, bool_and(amount IS NOT NULL) OVER pooled AS is_numeric,
    CASE WHEN bool_and(amount IS NOT NULL) OVER pooled
        THEN row_number() OVER (PARTITION BY run_id, param ORDER BY amount, setting) END::INT AS place
FROM (
    SELECT run_id, param, setting, count(DISTINCT model) AS n_models, {parse_number_sql('setting')} AS amount
    FROM {_UNPIVOTED_PARAMS} GROUP BY 1, 2, 3)
WINDOW pooled AS (PARTITION BY run_id, param) QUALIFY count(*) OVER pooled >= 2
"""

GRID_OVERVIEW = f"""
WITH settings AS {_UNPIVOTED_PARAMS},
configurations AS {CONFIGURATIONS},
lines AS (
    SELECT run_id, param, setting, model, own.yes IS NOT NULL AS has_param
    FROM ({PARAM_DOMAIN})
    JOIN (SELECT DISTINCT run_id, model FROM configurations) USING (run_id)
    LEFT JOIN (SELECT DISTINCT run_id, model, param, true AS yes FROM settings) own USING (run_id, model, param)),
losses AS (
    SELECT lines.*, loss FROM lines LEFT JOIN settings USING (run_id, model, param, setting) WHERE has_param
    UNION ALL
    SELECT lines.*, loss FROM lines JOIN configurations USING (run_id, model) WHERE NOT has_param)
SELECT run_id, param, setting, model, has_param, count(loss) AS n_configs, min(loss) AS min_loss,
    CASE WHEN count(loss) = 1 THEN 0 ELSE 1.96 * stddev_samp(loss) / sqrt(count(loss)) END AS ci95
FROM losses GROUP BY 1, 2, 3, 4, 5
"""

RUN_COMPARISONS = f"""
SELECT run_id, model, auc_roc, accuracy, precision_pos, recall_pos, log_loss,
    loss AS best_cv_logloss, params AS best_params,
    row_number() OVER (PARTITION BY run_id ORDER BY round(log_loss, 10), auc_roc DESC NULLS LAST, model)::INT AS place
FROM ({HOLDOUT_METRICS})
JOIN {roc_auc_sql(VALID_PREDICTIONS, 'run_id, model')} USING (run_id, model)
LEFT JOIN {BEST_GRID_RESULTS} USING (run_id, model)
"""

_METRIC_COLUMNS = (
    "auc_roc",
    "accuracy",
    "precision_pos",
    "recall_pos",
    "log_loss",
    "best_cv_logloss",
)

LEADERBOARD = f"""
SELECT study_id, line_no,
    row_number() OVER (
        PARTITION BY study_id ORDER BY log_loss NULLS LAST, auc_roc DESC NULLS LAST, line_no)::INT AS place,
    * EXCLUDE (study_id, line_no)
FROM (
    SELECT DISTINCT study_id, line_no,
        CASE WHEN upper(model) IN ('LOGISTIC', 'RF', 'XGB', 'SVM') THEN upper(model) END AS model,
        {', '.join(f'{parse_number_sql(name)} AS {name}' for name in _METRIC_COLUMNS)}, best_params
    FROM comparisons)
"""

LEADERBOARD_SEARCH = f"""
SELECT study_id, top_only, line_no,
    row_number() OVER (PARTITION BY study_id, top_only ORDER BY recall_pos DESC NULLS LAST, place)::INT AS row_no,
    model, log_loss, auc_roc, recall_pos
FROM (SELECT *, unnest([false, true]) AS top_only FROM ({LEADERBOARD}))
WHERE model ILIKE '%g%' AND (place = 1 OR NOT top_only)
"""

REPORT_HEADLINES = f"""
SELECT study_id, count(*) OVER (PARTITION BY study_id) AS n_models, line_no AS best_line_no, model AS best_model,
    log_loss AS best_logloss, auc_roc AS best_auc, precision_pos AS best_precision, recall_pos AS best_recall
FROM ({LEADERBOARD}) QUALIFY place = 1
"""
