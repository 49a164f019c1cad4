"""Test metrics, curves and leaderboards against hand-computed examples."""

import numpy as np
import pytest
from pytest import approx

from cohortscope.operators import metrics
from cohortscope.queries import evaluation, evaluation_sql
from tests.helpers import frame, run_sql


@pytest.fixture(scope="module")
def scored(spark):
    rows = zip([1, 0, 0, 1, 0, 1, 0, 1], [0.0, 0.05, 0.3, 0.5, 0.5, 0.8, 0.9, 1.0])
    predictions = [(y, p, int(p > 0.5)) for y, p in rows]
    return spark.createDataFrame(
        predictions, "y_true int, y_prob double, y_pred int"
    ).cache()


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approximate_auc_bounds_contain_exact_auc(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = run_sql(evaluation_sql.ROC_AUC, data_dir).to_pandas()
    merged = frame(evaluation.approx_roc_auc(spark, data_dir)).merge(
        exact, on=["run_id", "model", "n_pos", "n_neg"]
    )
    assert len(merged) == len(exact)
    assert (
        merged[merged.auc_roc.isna()][["auc_estimate", "auc_low", "auc_high"]]
        .isna()
        .all(axis=None)
    )
    merged = merged.dropna(subset="auc_roc")
    assert merged.auc_roc.between(merged.auc_low, merged.auc_high).all()
    assert (merged.auc_high - merged.auc_low).max() <= 0.01 and (
        merged.auc_estimate - merged.auc_roc
    ).abs().max() <= 0.005


@pytest.fixture(scope="module")
def sheet(spark):
    rows = [
        (1, 1, "knn", 0.99, 1, 1, 1, 0.3),
        (1, 2, "rf", 0.8, 1, 1, 1, 0.1),
        (1, 3, "xgb", 0.9, 1, 1, 1, 0.1),
    ]
    columns = [
        "study_id",
        "line_no",
        "Model",
        "AUC_ROC",
        "Accuracy",
        "Precision",
        "recall",
        "Log_Loss",
    ]
    return spark.createDataFrame(rows, columns)
