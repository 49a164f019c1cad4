"""Test model tuning, fitting and persistence against brute-force references and held-out data."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from cohortscope.catalog import LAB_ANALYTES
from cohortscope.models import newton
from cohortscope.models import training_set as sharding
from cohortscope.models.training_set import Limits, SingleClassError, training_set
from cohortscope.models.tuning import (
    FAMILIES,
    SearchResult,
    expand_grid,
    fit_classifier,
    grid_search,
)
from tests.helpers import RING_FEATURES as FEATURES
from tests.helpers import auc, balanced_weights, frame, to_local_ensemble, impute_median


@pytest.fixture(
    scope="module", params=[4, 3], ids=["all dealt", "some packed in place"]
)
def sharded(request, spark, rings):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "MIN_SHARD_ROWS", 400)
        patch.setattr(sharding, "MAX_DEALT_SHARDS", request.param)
        with training_set(
            spark.createDataFrame(rings).coalesce(2), "id", FEATURES, "y", folds=3
        ) as train:
            patch.undo()
            assert (train.n_dealt, train.folds.sizes.sum()) == (
                request.param,
                len(rings),
            )
            yield train


def test_held_out_rows_do_not_leak_into_kernel_model(sharded):
    def flip_fold_0_labels(shard):
        return {**vars(shard), "y": np.where(shard.fold == 0, 1 - shard.y, shard.y)}

    flipped = replace(
        sharded,
        shards=sharded.shards.map(flip_fold_0_labels, sharded.shards.frame.schema),
    )
    before, after = (
        grid_search(train, "svm", {"C": [1], "gamma": [1]}).measures[0, 0]
        for train in (sharded, flipped)
    )
    assert after[0] == approx(before[0], abs=1e-4) and after[1] > 5 * before[1]


def test_landmark_count_is_configurable_and_non_convergence_raises(
    sharded, monkeypatch
):
    limited_train = replace(sharded, limits=Limits(landmarks=9))
    assert fit_classifier(
        limited_train, "svm", {"C": 1, "gamma": 1}
    ).model.points.shape == (9, len(FEATURES))
    monkeypatch.setattr(newton, "MAX_PASSES", 1)
    with pytest.raises(newton.ConvergenceError):
        newton.fit_in_memory(
            newton.Problem(np.ones((3, 1)), np.array([0, 1, 1]), np.ones(3)),
            np.zeros(1),
        )


@pytest.mark.parametrize(
    ("family", "grid"),
    [
        ("rf", {"n_estimators": [10, 40], "max_depth": [1, 8]}),
        (
            "xgb",
            {"n_estimators": [2, 40], "max_depth": [1, 3], "learning_rate": [0.2, 0.3]},
        ),
        ("svm", {"C": [1, 10], "gamma": [1e-9, "scale"]}),
    ],
)
def test_grid_search_finds_low_loss_hyperparameters_on_rings_dataset(
    sharded, family, grid
):
    search = grid_search(sharded, family, grid)
    assert (
        search.measures.shape == (math.prod(map(len, grid.values())), 3, 5)
        and (search.measures > 0).all()
    )
    assert search.losses[search.best] < 0.16 and search.losses.max() > 0.4


@pytest.mark.parametrize(
    ("family", "grid"),
    [
        ("rf", {"n_estimators": [10, 20], "max_depth": [2, None]}),
        (
            "xgb",
            {"n_estimators": [3, 6], "max_depth": [2, 4], "learning_rate": [0.3, 0.1]},
        ),
    ],
)
def test_sharing_trees_between_configurations_preserves_losses(
    spark, rings, family, grid
):
    with training_set(
        spark.createDataFrame(rings), "id", FEATURES, "y", folds=3
    ) as train:
        standalone = grid_search(
            train, family, {name: values[:1] for name, values in grid.items()}
        )
        shared = grid_search(train, family, grid)
    np.testing.assert_allclose(
        shared.measures[0, :, :2], standalone.measures[0, :, :2], rtol=1e-5
    )


def test_validation_rows_and_their_oversampled_copies_do_not_leak_into_training(
    spark, rings
):
    permuted = rings.assign(y=np.random.default_rng(1).permutation(rings.y))
    with training_set(
        spark.createDataFrame(permuted), "id", FEATURES, "y", folds=3, oversample=True
    ) as train:
        assert list(train.folds.sizes.sum(axis=0)) == [(permuted.y == 0).sum()] * 2
        for family, grid in (
            ("rf", {"max_depth": [None]}),
            ("xgb", {"max_depth": [9], "learning_rate": [0.3]}),
        ):
            train_loss, valid_loss = (
                grid_search(train, family, {"n_estimators": [40], **grid})
                .measures[0, :, :2]
                .T
            )
            assert train_loss.max() < 0.6 and valid_loss.min() > math.log(2)


def test_kernel_model_approximates_exact_svm(spark, rings):
    sample = rings[:300]
    x = sample[FEATURES].to_numpy()
    sign = 2 * sample.y.to_numpy() - 1
    cost = balanced_weights(sample.y)
    with training_set(
        spark.createDataFrame(sample), "id", FEATURES, "y", folds=3
    ) as train:
        model = fit_classifier(train, "svm", {"C": 1, "gamma": "scale"}).model
    assert model.gamma == approx(1 / (3 * x.var())) and model.sigmoid_slope > 0

    # Solve the dual by coordinate ascent; the constant added to the kernel acts as the intercept.
    kernel = np.exp(-model.gamma * np.square(x[:, None] - x).sum(axis=2)) + 10
    dual = np.zeros(len(x))
    for i in np.random.default_rng(0).integers(0, len(x), 100_000):
        dual[i] = np.clip(
            dual[i] + (1 - sign[i] * kernel[i] @ (dual * sign)) / kernel[i, i],
            0,
            cost[i],
        )
    exact_margin = kernel @ (dual * sign)
    margin = model.predict(x).margin
    assert (
        np.corrcoef(margin, exact_margin)[0, 1] > 0.995
        and np.mean((margin > 0) == (exact_margin > 0)) > 0.98
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, rings):
    def fit_forest_nodes(df):
        with training_set(df, "id", FEATURES, "y") as train:
            return to_local_ensemble(
                fit_classifier(train, "rf", {"n_estimators": 5, "max_depth": 4}).model
            ).nodes

    assert (
        fit_forest_nodes(spark.createDataFrame(rings))
        == fit_forest_nodes(spark.createDataFrame(rings[::-1]).repartition(3))
    ).all()


def test_grid_search_recovers_from_cache_eviction_between_passes(
    spark, sharded, monkeypatch
):
    grid = {"n_estimators": [8], "max_depth": [2]}
    expected_losses = grid_search(sharded, "rf", grid).losses
    block_manager_master = spark.sparkContext._jsc.sc().env().blockManager().master()

    def to_arrow_after_eviction(df):
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            block_manager_master.removeRdd(rdd_id, True)
        return original_to_arrow(df)

    original_to_arrow = type(sharded.shards.frame).toArrow
    monkeypatch.setattr(type(sharded.shards.frame), "toArrow", to_arrow_after_eviction)
    assert grid_search(sharded, "rf", grid).losses == approx(expected_losses, abs=1e-12)


def best_single_analyte_auc(panels: pd.DataFrame) -> float:
    return 0.5 + max(
        abs(auc(panels.diagnosed, values) - 0.5)
        for values in impute_median(panels, LAB_ANALYTES).T
    )


def test_default_grid_sizes_and_ties_resolve_to_first_configuration():
    sizes = {name: len(expand_grid(family.grid)) for name, family in FAMILIES.items()}
    assert sizes == {"logistic": 4, "rf": 16, "xgb": 64, "svm": 16}
    metrics = np.array([0.3, 0.2 + 1e-13, 0.2])[:, None, None] * np.ones((3, 5, 5))
    assert SearchResult("logistic", [{}] * 3, metrics, [1] * 5).best == 1


def test_invalid_inputs_raise_descriptive_errors(spark, sharded, rings):
    with pytest.raises(ValueError, match="Unknown model family 'knn'"):
        grid_search(sharded, "knn")
    with pytest.raises(ValueError, match="no parameter depth"):
        grid_search(sharded, "rf", {"depth": [1]})
    single_class_df = spark.createDataFrame(rings.query("y == 0"))
    with pytest.raises(SingleClassError), training_set(
        single_class_df, "id", FEATURES, "y"
    ):
        pass


def test_largest_boosted_ensemble_in_default_grid_can_be_refitted(spark, rings):
    n_trees = max(FAMILIES["xgb"].grid["n_estimators"])
    with training_set(spark.createDataFrame(rings), "id", FEATURES, "y") as train:
        classifier = fit_classifier(
            train,
            "xgb",
            {"n_estimators": n_trees, "max_depth": 1, "learning_rate": 0.1},
        )
    assert len(classifier.model.sizes) == n_trees
