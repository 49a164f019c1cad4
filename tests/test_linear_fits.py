"""Test that logistic regression and Platt scaling converge to their optima regardless of sharding."""

import numpy as np
import pandas as pd
import pytest
from cohortscope.models import per_group
from cohortscope.models.newton import (
    Problem,
    fit_in_memory,
    ridge_penalty,
    with_intercept,
)
from cohortscope.queries import evaluation
from tests.helpers import max_newton_step, frame, read_pandas_table


@pytest.fixture(params=["whole groups", "groups in shards"])
def either_way(request, monkeypatch):
    if request.param == "groups in shards":
        monkeypatch.setattr(per_group, "MAX_GROUP_ROWS", 40)
        monkeypatch.setattr(per_group, "MAX_SHARD_ROWS", 60)
        monkeypatch.setattr(per_group, "GROUPS_PER_WAVE", 4)


@pytest.mark.filterwarnings("error")
@pytest.mark.parametrize("start", [0.0, 1.0, -1.0])
def test_newton_handles_separation_collinearity_and_extreme_outlier(start):
    x = np.random.default_rng(0).normal(size=(200, 3))
    x[:, 2], x[0, 1] = x[:, 0], 1e9
    y = (x[:, 0] > 0).astype(int)
    weights = np.full(200, 100.0)
    solution = fit_in_memory(
        Problem(with_intercept(x), y, weights),
        ridge_penalty(3),
        start=np.full(4, start),
    )
    assert max_newton_step(x, y, weights, 1, solution) < 1e-8


@pytest.mark.filterwarnings("error")
def test_newton_converges_from_zero_curvature_start():
    problem = Problem(
        with_intercept(np.zeros(3)),
        np.array([0, 1, 1]),
        np.ones(3),
        offset=-100.0,
        flat=1e-5,
    )
    assert fit_in_memory(problem, ridge_penalty(1)) == pytest.approx(
        [0, 100 + np.log(2)]
    )


@pytest.mark.usefixtures("either_way")
def test_platt_scaling_calibrates_every_run_with_valid_margins(spark, odd_dir):
    actual = frame(evaluation.platt_calibrate(spark, odd_dir)).set_index(
        ["run_id", "model"]
    )
    scores = read_pandas_table(odd_dir, "predictions").query("y_true in (0, 1)")
    groups = dict(list(scores[np.isfinite(scores.margin)].groupby(["run_id", "model"])))
    eligible = {
        key: rows
        for key, rows in groups.items()
        if rows.y_true.nunique() == 2 and rows.margin.nunique() > 1
    }
    assert sorted(actual.index) == sorted(eligible) and len(eligible) < len(groups)
    for key, rows in eligible.items():
        fit = actual.loc[key]
        counts = pd.Series(rows.y_true).value_counts()
        targets = np.where(
            rows.y_true == 1, (counts[1] + 1) / (counts[1] + 2), 1 / (counts[0] + 2)
        )
        assert (fit.n_pos, fit.n_neg) == (counts[1], counts[0])
        assert (
            max_newton_step(
                rows[["margin"]].to_numpy(), targets, 1, 0, [fit.slope, fit.intercept]
            )
            < 1e-7
        )
