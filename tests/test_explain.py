"""Test Shapley values against their mathematical definition."""

import numpy as np
import pytest

from cohortscope.catalog import SCREENING_NUMERIC
from cohortscope.models.boosting_trials import fit_boosted_trees
from cohortscope.models.fitted import TreeEnsemble
from cohortscope.models.mllib_trees import TreeBatch
from tests.helpers import mask_non_finite, frame, shapley_values, read_pandas_table

SHAP_COLUMNS = [f"shap_{name}" for name in SCREENING_NUMERIC]


def tree_coalition_value(nodes, x: np.ndarray, coalition: frozenset) -> np.ndarray:
    """Return the sum of expected tree outputs given only the features in ``coalition``."""
    nodes_by_id = {(node["tree_no"], node["node_no"]): node for node in nodes}

    def expected_value(node):
        if node["feature_no"] is None:
            return node["leaf_value"]
        left, right = (
            nodes_by_id[node["tree_no"], node[side]] for side in ("left_no", "right_no")
        )
        if node["feature_no"] in coalition:
            return np.where(
                x[:, int(node["feature_no"])] <= node["threshold"],
                expected_value(left),
                expected_value(right),
            )
        return (
            left["cover"] * expected_value(left)
            + right["cover"] * expected_value(right)
        ) / (left["cover"] + right["cover"])

    return sum(
        (expected_value(node) for node in nodes if node["node_no"] == 0),
        np.zeros(len(x)),
    )


@pytest.fixture(scope="module")
def complete(odd_dir):
    return mask_non_finite(
        read_pandas_table(odd_dir, "screenings").set_index("screening_id"),
        SCREENING_NUMERIC,
    ).dropna()


def black_box_shap_values(predict, x: np.ndarray, background: np.ndarray) -> np.ndarray:
    def evaluate_coalition(coalition):
        masked_inputs = np.where(
            np.isin(range(x.shape[1]), list(coalition)), x[:, None], background
        )
        return (
            predict(masked_inputs.reshape(-1, x.shape[1]))
            .reshape(len(x), -1)
            .mean(axis=1)
        )

    return shapley_values(evaluate_coalition, x.shape[1]).T


def test_large_batch_on_small_trees_gives_same_scores_without_traversal(monkeypatch):
    rng = np.random.default_rng(6)
    bin_indices = rng.integers(0, 6, (4000, 4), dtype=np.uint8)
    y = (bin_indices[:60].sum(axis=1) + rng.normal(0, 3, 60) > 10).astype(float)
    trees = [
        tree
        for depth in (0, 1, 6)
        for tree in fit_boosted_trees(
            bin_indices[:60], y, np.ones(60), TreeBatch(0, depth, 3, rate=0.3)
        )
    ]
    model = TreeEnsemble(True, 0.1, np.concatenate(trees))
    x = bin_indices.astype(float)
    traversal_scores = np.concatenate(
        [model.predict(batch).y_prob for batch in np.split(x, 8)]
    )
    monkeypatch.delattr("cohortscope.models.trees.leaves")
    assert model.predict(x).y_prob.tolist() == traversal_scores.tolist()
