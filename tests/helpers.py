"""Result comparison helpers and single-machine reference implementations."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import combinations
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortscope.models.fitted import TreeEnsemble
from cohortscope.models.tree_table import TreeTable

RING_FEATURES = ["a", "b", "flat"]


def frame(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def to_local_ensemble(model: TreeTable) -> TreeEnsemble:
    return TreeEnsemble(model.boosted, 0.0, model.nodes(list(model.sizes)))


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _sort_rows(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        if pa.types.is_floating(actual[name].type):
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def mask_non_finite(pdf: pd.DataFrame, features) -> pd.DataFrame:
    values = pdf[list(features)].astype(float)
    return values.where(np.isfinite(values))


def impute_median(pdf: pd.DataFrame, features) -> np.ndarray:
    values = mask_non_finite(pdf, features)
    return values.fillna(values.dropna(axis=1, how="all").median()).fillna(0).to_numpy()


def standardize_features(pdf: pd.DataFrame, features) -> np.ndarray:
    x = impute_median(pdf, features)
    return np.where(
        np.ptp(x, axis=0) > 0,
        (x - x.mean(axis=0)) / np.maximum(x.std(axis=0), 1e-300),
        0,
    )


def auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_cases = labels.sum()
    return (ranks[labels == 1].sum() - n_cases * (n_cases + 1) / 2) / (
        n_cases * (len(labels) - n_cases)
    )


def log_loss(labels, probabilities, weights=None) -> float:
    true_class_probs = np.where(
        np.asarray(labels) == 1, probabilities, 1 - np.asarray(probabilities)
    )
    return np.average(
        -np.log(np.clip(true_class_probs, 2.0**-52, 1 - 2.0**-52)), weights=weights
    )


def sigmoid(z):
    return 0.5 + 0.5 * np.tanh(np.asarray(z) / 2)


def max_newton_step(x, targets, weights, ridge: float, coefficients) -> float:
    """Return the largest absolute Newton update for a penalised logistic fit; the intercept is the last coefficient."""
    design = np.column_stack([x, np.ones(len(x))])
    penalty = np.append(np.full(x.shape[1], ridge), 0)
    p = sigmoid(design @ coefficients)
    gradient = design.T @ (weights * (p - targets)) + penalty * coefficients
    hessian = design.T @ (design * (weights * p * (1 - p))[:, None]) + np.diag(penalty)
    return np.abs(np.linalg.solve(hessian, gradient)).max()


def balanced_weights(labels) -> np.ndarray:
    labels = np.asarray(labels, int)
    return (len(labels) / (2 * np.bincount(labels)))[labels]


def shapley_values(
    value_fn: Callable[[frozenset], float], n_features: int
) -> np.ndarray:
    """Compute exact Shapley values by evaluating ``value_fn`` on every feature subset."""
    subsets = [
        frozenset(members)
        for size in range(n_features + 1)
        for members in combinations(range(n_features), size)
    ]
    values = {subset: value_fn(subset) for subset in subsets}
    return np.array(
        [
            sum(
                (values[subset | {feature}] - values[subset])
                / (n_features * math.comb(n_features - 1, len(subset)))
                for subset in subsets
                if feature not in subset
            )
            for feature in range(n_features)
        ]
    )
