"""DuckDB reference SQL for the evaluation queries."""

from cohortscope.queries.shared_sql import (
    BIN_EDGES_BELOW_COUNT,
    VALID_SCORES,
    VALID_PREDICTIONS,
    roc_auc_sql,
    clipped_log_loss_sql,
)

_VALID_PREDICTIONS = (
    "(SELECT * FROM predictions WHERE y_true IN (0, 1) AND y_pred IN (0, 1))"
)

CONFUSION_MATRIX = " UNION ALL ".join(
    f"""SELECT run_id, model, {actual} AS y_true, {predicted} AS y_pred,
        count(*) FILTER (p.y_true = {actual} AND p.y_pred = {predicted}) AS n_rows
    FROM {_VALID_PREDICTIONS} p GROUP BY run_id, model"""
    for actual in (0, 1)
    for predicted in (0, 1)
)

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_id, model, c, count(*) FILTER (y_true = c) AS n_support, count(*) FILTER (y_pred = c) AS n_decided,
        coalesce(count(*) FILTER (y_true = c AND y_pred = c) / nullif(n_decided, 0), 0) AS p,
        coalesce(count(*) FILTER (y_true = c AND y_pred = c) / nullif(n_support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS c FROM {_VALID_PREDICTIONS}) GROUP BY run_id, model, c)
SELECT run_id, model, c::VARCHAR AS entry, p AS precision_score, r AS recall_score, f AS f1_score, n_support
FROM classes
UNION ALL
SELECT run_id, model, 'macro', avg(p), avg(r), avg(f), sum(n_support)::BIGINT
FROM classes WHERE n_support + n_decided > 0 GROUP BY run_id, model
UNION ALL
SELECT run_id, model, 'weighted', sum(p * n_support) / sum(n_support), sum(r * n_support) / sum(n_support),
    sum(f * n_support) / sum(n_support), sum(n_support)::BIGINT
FROM classes GROUP BY run_id, model
"""

HOLDOUT_METRICS = f"""
SELECT run_id, model, count(*) AS n_rows, avg((y_true = y_pred)::INT) AS accuracy,
    coalesce(avg(y_true) FILTER (y_pred = 1), 0) AS precision_pos,
    coalesce(avg(y_pred) FILTER (y_true = 1), 0) AS recall_pos,
    avg({clipped_log_loss_sql('y_true', 'y_prob')}) AS log_loss, avg(pow(y_true - y_prob, 2)) AS brier
FROM {VALID_PREDICTIONS} GROUP BY run_id, model
"""

ROC_AUC = f"SELECT * FROM {roc_auc_sql(VALID_SCORES, 'run_id, model')}"

_DESC_THRESHOLD_WINDOW = (
    "WINDOW down AS (PARTITION BY run_id, model ORDER BY threshold DESC)"
)

_THRESHOLDS = f"""(
    SELECT DISTINCT run_id, model, threshold,
        (sum(y_true) OVER down)::BIGINT AS tp, (sum(1 - y_true) OVER down)::BIGINT AS fp,
        nullif(sum(y_true) OVER (PARTITION BY run_id, model), 0) AS n_pos,
        nullif(sum(1 - y_true) OVER (PARTITION BY run_id, model), 0) AS n_neg
    FROM (SELECT *, y_prob AS threshold FROM {VALID_SCORES}) {_DESC_THRESHOLD_WINDOW})"""

ROC_CURVE = f"""
WITH corners AS (
    SELECT * FROM {_THRESHOLDS} {_DESC_THRESHOLD_WINDOW}
    QUALIFY (2 * tp = lag(tp) OVER down + lead(tp) OVER down
        AND 2 * fp = lag(fp) OVER down + lead(fp) OVER down) IS NOT TRUE)
SELECT run_id, model, row_number() OVER down AS point_no, threshold, tp, fp, tp / n_pos AS tpr, fp / n_neg AS fpr
FROM corners {_DESC_THRESHOLD_WINDOW}
UNION ALL
SELECT DISTINCT run_id, model, 0, NULL, 0, 0, 0 / n_pos, 0 / n_neg FROM corners
"""

PR_CURVE = f"""
SELECT run_id, model, row_number() OVER down AS point_no, threshold,
    tp / (tp + fp) AS precision_pos, tp / n_pos AS recall_pos
FROM {_THRESHOLDS} {_DESC_THRESHOLD_WINDOW}
UNION ALL
SELECT DISTINCT run_id, model, 0, NULL, 1, 0 FROM {VALID_SCORES}
"""

PR_AUC = f"""
WITH strips AS (
    SELECT run_id, model,
        (recall_pos - lag(recall_pos) OVER along) * (precision_pos + lag(precision_pos) OVER along) / 2 AS area
    FROM ({PR_CURVE}) WINDOW along AS (PARTITION BY run_id, model ORDER BY point_no))
SELECT *
FROM (SELECT run_id, model, count(*) AS n_rows, sum(y_true)::BIGINT AS n_pos FROM {VALID_SCORES} GROUP BY run_id, model)
JOIN (SELECT run_id, model, sum(area) AS auc_pr FROM strips GROUP BY run_id, model) USING (run_id, model)
"""

RELIABILITY_BINS = f"""
SELECT run_id, model, greatest({BIN_EDGES_BELOW_COUNT}, 1) AS bin_no,
    count(*) AS n_rows, avg(y_prob) AS mean_prob, avg(y_true) AS observed_rate
FROM {VALID_SCORES} GROUP BY 1, 2, 3
"""

EXPECTED_CALIBRATION_ERROR = f"""
SELECT run_id, model, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (bin_no = 0), 0)::BIGINT AS n_zero,
    coalesce(sum(n * gap) FILTER (bin_no > 0), 0) / sum(n) AS ece
FROM (
    SELECT run_id, model, {BIN_EDGES_BELOW_COUNT} AS bin_no, count(*) AS n, abs(avg(y_true) - avg(y_prob)) AS gap
    FROM {VALID_SCORES} GROUP BY 1, 2, 3)
GROUP BY run_id, model
"""

PROBABILITY_HISTOGRAM = f"""
SELECT run_id, model, bin_no, low_edge, high_edge,
    count(*) FILTER (y_prob >= low_edge AND (y_prob < high_edge OR bin_no = 20)) AS n_rows
FROM (
    SELECT *, (bin_no - 1) * 0.05::DOUBLE AS low_edge, bin_no * 0.05::DOUBLE AS high_edge
    FROM (SELECT *, unnest(range(1, 21))::INT AS bin_no FROM {VALID_SCORES}))
GROUP BY run_id, model, bin_no, low_edge, high_edge
"""

_CURVE_POINTS = f"""
    SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY bin_no) AS i,
        count(*) OVER (PARTITION BY run_id, model) AS m
    FROM ({RELIABILITY_BINS})"""

LOWESS_CURVE = f"""
WITH points AS MATERIALIZED ({_CURVE_POINTS}),
nearest AS (
    SELECT a.*, b.mean_prob - a.mean_prob AS x, b.observed_rate AS y
    FROM points a JOIN points b USING (run_id, model)
    QUALIFY row_number() OVER (PARTITION BY run_id, model, a.bin_no ORDER BY abs(x)) <= greatest(2, a.m // 4)),
weighted AS (
    SELECT *, pow(1 - pow(abs(x) / nullif(max(abs(x)) OVER (PARTITION BY run_id, model, bin_no), 0), 3), 3) AS w
    FROM nearest)
SELECT run_id, model, bin_no, mean_prob, observed_rate,
    CASE WHEN count(*) FILTER (w > 0) < 3 THEN observed_rate
        ELSE (sum(w * x * x) * sum(w * y) - sum(w * x) * sum(w * x * y))
            / (sum(w) * sum(w * x * x) - pow(sum(w * x), 2))
    END AS smoothed_rate
FROM weighted GROUP BY run_id, model, bin_no, mean_prob, observed_rate
"""

MOVING_AVERAGE_CURVE = f"""
WITH points AS MATERIALIZED ({_CURVE_POINTS}),
steps AS (
    SELECT *, unnest(range(-half, half + 1)) AS step
    FROM (SELECT *, greatest(3, m // 4) // 2 AS half FROM points))
SELECT a.run_id, a.model, a.bin_no, a.mean_prob, a.observed_rate, avg(b.observed_rate) AS smoothed_rate
FROM steps a JOIN points b ON a.run_id = b.run_id AND a.model = b.model AND b.i = least(greatest(a.i + a.step, 1), a.m)
GROUP BY 1, 2, 3, 4, 5
"""
