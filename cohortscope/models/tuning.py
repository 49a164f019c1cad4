"""The four model families, their default hyperparameter grids, and cross-validated grid search."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortscope.models import logistic, mllib_trees, svm, tree_search
from cohortscope.models.fitted import KernelModel, LinearModel
from cohortscope.models.store import Classifier
from cohortscope.models.training_set import FOLD_MEASURES, TrainingSet
from cohortscope.models.tree_table import TreeTable
from cohortscope.operators.reshape import create_local_df
from cohortscope.operators.searches import LOSS_DECIMALS, PARAM_PREFIX

Grid = Mapping[str, Sequence]


class ModelFamily(NamedTuple):
    fit: Callable[[TrainingSet, Mapping], LinearModel | KernelModel | TreeTable]
    cross_validate: Callable[[TrainingSet, Sequence[Mapping]], np.ndarray]
    grid: Grid


# Model families and their default hyperparameter grids. A depth of None is unlimited.
FAMILIES = {
    "logistic": ModelFamily(
        logistic.fit, logistic.cross_validate, {"C": [0.1, 1, 10, 100]}
    ),
    "rf": ModelFamily(
        mllib_trees.fit_forest,
        tree_search.cross_validate_forests,
        {"n_estimators": [50, 100, 200, 400], "max_depth": [5, 10, 20, None]},
    ),
    "xgb": ModelFamily(
        mllib_trees.fit_boosted,
        tree_search.cross_validate_boosting,
        {
            "n_estimators": [50, 100, 200, 400],
            "max_depth": [3, 5, 7, 9],
            "learning_rate": [0.03, 0.1, 0.2, 0.3],
        },
    ),
    "svm": ModelFamily(
        svm.fit,
        svm.cross_validate,
        {"C": [0.1, 1, 10, 100], "gamma": ["scale", 0.01, 0.1, 1], "kernel": ["rbf"]},
    ),
}


def get_family(name: str) -> ModelFamily:
    if name not in FAMILIES:
        raise ValueError(
            f"Unknown model family {name!r}; choose one of {', '.join(FAMILIES)}"
        )
    return FAMILIES[name]


def resolve_grid(family: str, grid: Grid | None) -> Grid:
    """Validate the overrides in ``grid`` and merge them into the family's default grid."""
    defaults = get_family(family).grid
    for name, values in (grid or {}).items():
        if name not in defaults:
            raise ValueError(
                f"The family {family!r} has no parameter {name}; it has {', '.join(defaults)}"
            )
        if not isinstance(values, (list, tuple)) or not values:
            raise ValueError(
                f"The parameter {name} needs a list of settings, not {values!r}"
            )
        if name == "kernel" and list(values) != defaults[name]:
            raise ValueError("The only kernel is 'rbf'")
    return {**defaults, **(grid or {})}


def expand_grid(grid: Grid) -> list[dict]:
    """Return all parameter combinations, with parameters sorted by name and the last one varying fastest."""
    names = sorted(grid)
    return [
        dict(zip(names, values)) for values in product(*(grid[name] for name in names))
    ]


def fit_classifier(train: TrainingSet, family: str, params: Mapping) -> Classifier:
    """Fit one configuration on the full training set."""
    return Classifier(
        family, params, train.fills, get_family(family).fit(train, params)
    )


@dataclass(frozen=True)
class SearchResult:
    """Grid search results. ``measures`` holds the ``FOLD_MEASURES`` by configuration and fold."""

    family: str
    configs: Sequence[Mapping]
    measures: np.ndarray
    fold_rows: Sequence[int]

    def measure(self, name: str) -> np.ndarray:
        return self.measures[:, :, FOLD_MEASURES.index(name)]

    @property
    def losses(self) -> np.ndarray:
        return self.measure("valid_loss").mean(axis=1)

    @property
    def best(self) -> int:
        """Index of the configuration with the lowest mean validation loss; ties go to the first."""
        return int(np.argmin(self.losses.round(LOSS_DECIMALS)))

    def fold_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per configuration and fold, with ``params``, ``fold``, ``n_valid`` and the metrics."""
        rows = (
            {
                "config_no": config_no,
                "params": json.dumps(self.configs[config_no], sort_keys=True),
                "fold": fold,
                "n_valid": self.fold_rows[fold],
                **dict(zip(FOLD_MEASURES, self.measures[config_no, fold])),
            }
            for config_no, fold in np.ndindex(self.measures.shape[:2])
        )
        metrics_ddl = ", ".join(f"{name} double" for name in FOLD_MEASURES)
        return create_local_df(
            spark,
            rows,
            f"config_no int, params string, fold int, n_valid bigint, {metrics_ddl}",
        )

    def records(self, spark: SparkSession, run_id: int = 1) -> DataFrame:
        """Return one row per configuration, in the schema that ``operators.searches`` expects."""
        rows = [
            {
                "run_id": run_id,
                "model": self.family.upper(),
                "config_no": config_no,
                "params": json.dumps(config, sort_keys=True),
                **{
                    PARAM_PREFIX + name.lower(): str(value)
                    for name, value in config.items()
                },
                "train_scores": -self.measure("train_loss")[config_no],
                "test_scores": -self.measure("valid_loss")[config_no],
                "fit_times": self.measure("fit_time")[config_no],
                "score_times": self.measure("score_time")[config_no],
            }
            for config_no, config in enumerate(self.configs)
        ]
        params_ddl = "".join(
            f"{name} string, " for name in rows[0] if name.startswith(PARAM_PREFIX)
        )
        return create_local_df(
            spark,
            rows,
            f"""
            run_id bigint, model string, config_no int, params string, {params_ddl}
            test_scores array<double>, train_scores array<double>, fit_times array<double>, score_times array<double>
        """,
        )


def grid_search(
    train: TrainingSet, family: str, grid: Grid | None = None
) -> SearchResult:
    """Cross-validate every configuration in the grid returned by ``resolve_grid``."""
    configs = expand_grid(resolve_grid(family, grid))
    if len(train.folds) < 2:
        raise ValueError("A search needs a training set with at least two folds")
    fold_sizes = [int(n_rows) for n_rows in train.folds.sizes.sum(axis=1)]
    return SearchResult(
        family, configs, get_family(family).cross_validate(train, configs), fold_sizes
    )


def refit_best(train: TrainingSet, search: SearchResult) -> Classifier:
    return fit_classifier(train, search.family, search.configs[search.best])
