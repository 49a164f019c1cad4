"""Class-balanced L2 logistic regression.

The objective is half the sum of squared coefficients plus ``C`` times the weighted log-loss. The
intercept is not penalised.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

import numpy as np

from cohortscope.models.fitted import LinearModel
from cohortscope.models.newton import (
    Problem,
    fit_together,
    ridge_penalty,
    with_intercept,
)
from cohortscope.models.training_set import NO_FOLD, TrainingSet
from cohortscope.operators.arrays import Block, with_timing


def _fit_models(
    train: TrainingSet, fit_specs: Sequence[tuple[float, int]]
) -> list[tuple[LinearModel, float]]:
    """Return the model and fit time in seconds for each (C, held-out fold). Median centring affects only the intercept."""
    folds = train.folds
    medians = np.array(list(train.fills.values()))

    def build_problems(shard: Block, fit_indices: Collection[int]):
        design_matrix = with_intercept(shard.x - medians)
        for fit_idx in fit_indices:
            c, held_out = fit_specs[fit_idx]
            yield fit_idx, Problem(
                design_matrix,
                shard.y,
                c * folds.row_weights(shard, held_out, balanced=True),
            )

    solutions = fit_together(
        train.shards, build_problems, len(fit_specs), ridge_penalty(len(medians))
    )
    return [
        (LinearModel(float(coefs[-1] - coefs[:-1] @ medians), coefs[:-1]), seconds)
        for coefs, seconds in solutions
    ]


def fit(train: TrainingSet, params: Mapping) -> LinearModel:
    [(model, _)] = _fit_models(train, [(params["C"], NO_FOLD)])
    return model


def cross_validate(train: TrainingSet, configs: Sequence[Mapping]) -> np.ndarray:
    """Return ``FOLD_MEASURES`` by configuration and fold. Fits share data passes and are timed individually in the tasks."""
    folds = train.folds
    fit_specs = [
        (config["C"], held_out) for config in configs for held_out in range(len(folds))
    ]
    models, fit_times = zip(*_fit_models(train, fit_specs))

    def evaluate_shard(shard: Block):
        for fit_idx, (model, (_, held_out)) in enumerate(zip(models, fit_specs)):
            scores = model.predict(shard.x)
            yield fit_idx, folds.outcome_shares(
                shard, held_out, scores.y_prob, scores.y_pred
            )

    eval_results = train.shards.sum(lambda shard: with_timing(evaluate_shard(shard)))
    metrics = [
        [*eval_results[fit_idx], fit_time] for fit_idx, fit_time in enumerate(fit_times)
    ]
    return np.reshape(metrics, (len(configs), len(folds), -1))
