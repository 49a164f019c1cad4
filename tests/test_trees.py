"""Test tree ensembles: grid search against standalone MLlib fits, and node tables against a reference implementation."""

import json
import math
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pytest import approx
from cohortscope.models import binned, mllib_trees, trees
from cohortscope.models.binned import (
    QuantileBins,
    get_all_examples,
    sample_search_examples,
)
from cohortscope.models.boosting_trials import fit_boosted_trees
from cohortscope.models.mllib_trees import TreeBatch
from cohortscope.models.training_set import NO_FOLD, FoldCounts, Limits, training_set
from cohortscope.models.tuning import fit_classifier, grid_search, refit_best
from cohortscope.storage import get_latest_version
from tests.helpers import RING_FEATURES as FEATURES
from tests.helpers import frame, to_local_ensemble, log_loss


@pytest.fixture(scope="module")
def train(spark, rings):
    with training_set(
        spark.createDataFrame(rings), "id", FEATURES, "y", folds=3
    ) as prepared:
        yield prepared


def reference_mllib_losses(train, estimator, held_out_fold):
    """Yield the training and validation loss of a standalone MLlib fit, using MLlib's own predictions."""
    examples = get_all_examples(train)
    is_boosted = isinstance(estimator, GBTClassifier)
    model = estimator.setParams(weightCol="weight", seed=42).fit(
        examples.for_mllib(held_out_fold, is_boosted)
    )
    for op in ("!=", "="):
        df = replace(
            examples, rows=examples.rows.where(f"fold {op} {held_out_fold}")
        ).for_mllib(NO_FOLD, False)
        probability = vector_to_array("probability")[1] if is_boosted else "prediction"
        yield log_loss(
            *zip(*model.transform(df).select("label", probability).collect())
        )


@pytest.mark.parametrize(
    "search_rows", [10_000, None], ids=["cut from the deepest", "each depth fitted"]
)
def test_forest_trial_losses_match_standalone_mllib_fits(train, search_rows):
    grid = {"n_estimators": [6], "max_depth": [3, None]}
    search = grid_search(replace(train, limits=Limits(search_rows)), "rf", grid)
    for trial_idx, depth in enumerate([3, 30]):
        estimator = RandomForestRegressor(
            numTrees=6, maxDepth=depth, featureSubsetStrategy="sqrt"
        )
        assert search.measures[trial_idx, 1, :2] == approx(
            list(reference_mllib_losses(train, estimator, 1)), abs=1e-9
        )


@pytest.fixture(scope="module")
def noise(spark):
    """Yield a training set with random labels, so unbounded trees grow until traversal time dominates task jitter."""
    feature_exprs = [
        f"pmod(xxhash64(id, {salt}), 1000) AS {name}" for salt, name in enumerate("abc")
    ]
    df = spark.range(60_000).selectExpr(
        "id", *feature_exprs, "int(pmod(xxhash64(id), 2)) AS y", "int(id % 2) AS fold"
    )
    with training_set(df, "id", "abc", "y", folds=2) as prepared:
        yield prepared


@pytest.mark.parametrize(
    "search_rows", [10_000, None], ids=["cut from the deepest", "each depth fitted"]
)
def test_deeper_forests_report_longer_runtimes(noise, search_rows):
    grid = {"n_estimators": [6], "max_depth": [3, None]}
    search = grid_search(replace(noise, limits=Limits(search_rows)), "rf", grid)
    assert (search.measure("score_time")[0] < search.measure("score_time")[1]).all()
    if search_rows is None:
        assert (search.measure("fit_time")[0] < search.measure("fit_time")[1]).all()


@pytest.mark.parametrize(
    "search_rows", [10_000, None], ids=["side by side", "by MLlib"]
)
def test_boosting_trial_losses_match_standalone_mllib_fits(train, search_rows):
    grid = {"n_estimators": [2, 5], "max_depth": [3], "learning_rate": [0.3]}
    search = grid_search(replace(train, limits=Limits(search_rows)), "xgb", grid)
    for trial_idx, n_trees in enumerate([2, 5]):
        estimator = GBTClassifier(maxIter=n_trees, maxDepth=3, stepSize=0.3)
        assert search.measures[trial_idx, 2, :2] == approx(
            list(reference_mllib_losses(train, estimator, 2)), abs=1e-6
        )


def test_best_params_and_validation_loss_match_refitted_model(spark, monkeypatch):
    # With three distinct values per feature, every fold has the same bins and therefore the same trees.
    feature_exprs = [
        f"pmod(xxhash64(id, {salt}), 3) AS {name}" for salt, name in enumerate("abcn")
    ]
    df = spark.range(600).selectExpr(
        "id", *feature_exprs, "int(a + b * c + n > 3) AS y", "int(id % 2) AS fold"
    )
    monkeypatch.setattr(mllib_trees, "LARGE_GROVE", 2)
    with training_set(df, "id", "abc", "y", folds=2) as train:
        search = grid_search(train, "rf", {"n_estimators": [1, 5], "max_depth": [1, 3]})
        best_model = refit_best(train, search)
    assert best_model.params == {"n_estimators": 5, "max_depth": 3}
    for fold, loss in enumerate(search.measure("valid_loss")[search.best]):
        with training_set(df.where(f"fold != {fold}"), "id", "abc", "y") as fold_train:
            scores = frame(
                fit_classifier(fold_train, "rf", best_model.params).score(
                    df.where(f"fold = {fold}"), ["y"]
                )
            )
        assert log_loss(scores.y, scores.y_prob) == approx(loss, abs=1e-12)


def test_deep_forests_learn_rare_binary_feature(spark):
    df = spark.range(200_000).selectExpr(
        "id", "int(id < 40) AS flag", "int(id < 40 OR id % 5 = 0) AS y"
    )
    with training_set(df, "id", ["flag"], "y") as train:
        for depth in (20, None):
            forest = to_local_ensemble(
                fit_classifier(
                    train, "rf", {"n_estimators": 5, "max_depth": depth}
                ).model
            )
            assert forest.predict(np.ones((1, 1))).y_prob > 0.9


def test_tree_growth_is_limited_only_by_depth_and_bootstrap_size_is_configurable(
    train, rings
):
    full_nodes, bounded_nodes = (
        to_local_ensemble(
            fit_classifier(dataset, "rf", {"n_estimators": 5, "max_depth": None}).model
        ).nodes
        for dataset in (train, replace(train, limits=Limits(tree_rows=500)))
    )
    np.testing.assert_allclose(
        full_nodes["cover"][full_nodes["depth"] == 0], len(rings), rtol=0.1
    )
    np.testing.assert_allclose(
        bounded_nodes["cover"][bounded_nodes["depth"] == 0], 500, rtol=0.2
    )
    assert full_nodes["cover"].min() == approx(
        len(rings) / (2 * (rings.y == 0).sum()), abs=1e-4
    )


def test_small_bootstraps_use_independent_sample_pool_per_tree_batch(
    noise, monkeypatch
):
    pools = []
    original_for_mllib = binned.BinnedExamples.for_mllib

    def for_mllib_spy(examples, *args):
        pools.append(frozenset(frame(examples.rows).key))
        return original_for_mllib(examples, *args)

    monkeypatch.setattr(binned.BinnedExamples, "for_mllib", for_mllib_spy)
    monkeypatch.setattr(mllib_trees, "LARGE_GROVE", 10)
    bounded_train = replace(noise, limits=Limits(tree_rows=600))
    params = {"n_estimators": 20, "max_depth": 2}
    nodes, refit_nodes = (
        to_local_ensemble(fit_classifier(bounded_train, "rf", params).model).nodes
        for _ in range(2)
    )
    assert nodes.tolist() == refit_nodes.tolist()
    np.testing.assert_allclose(
        nodes["cover"][nodes["depth"] == 0], np.full(20, 600), rtol=0.2
    )
    # Expect two independent 10% samples of the 60,000 rows.
    pool_a, pool_b = set(pools)
    assert (len(pool_a), len(pool_b), len(pool_a & pool_b)) == approx(
        (6000, 6000, 600), rel=0.15
    )


def test_huge_table_is_limited_to_two_concurrent_large_tree_batches(train):
    huge_examples = replace(
        get_all_examples(train), folds=FoldCounts(np.full((3, 2), 1e9))
    )
    batches = mllib_trees.plan_forest_batches(
        train, huge_examples, NO_FOLD, 400, depth=5
    )
    assert [batch.n_trees for batch in batches] == [50] * 8
    assert {
        mllib_trees.pool_fraction(train, huge_examples, batch) for batch in batches
    } == {1}
    assert mllib_trees._max_concurrent_fits(train, huge_examples, batches) == 2


def test_tree_batches_double_on_small_data_and_share_prefix_across_forest_sizes(
    train, monkeypatch
):
    def plan_batches(n_trees):
        return mllib_trees.plan_forest_batches(
            train, get_all_examples(train), NO_FOLD, n_trees, depth=5
        )

    assert [batch.n_trees for batch in plan_batches(830)] == [
        50,
        50,
        100,
        200,
        200,
        200,
        30,
    ]
    assert [
        batch.first_tree for batch in plan_batches(830)
    ] == mllib_trees.first_tree_numbers(plan_batches(830))
    assert [plan_batches(n_trees) for n_trees in (50, 100, 200, 400)] == [
        plan_batches(830)[:n] for n in (1, 2, 3, 4)
    ]
    monkeypatch.setattr(mllib_trees, "MAX_GROVE_NODES", 64 * 70)
    assert [batch.n_trees for batch in plan_batches(200)] == [50] * 4


def test_forest_exceeding_driver_memory_raises_instead_of_shrinking(train, monkeypatch):
    monkeypatch.setattr(mllib_trees, "driver_heap_bytes", lambda spark: 2**20)
    with pytest.raises(ValueError, match="tree_rows"):
        fit_classifier(train, "rf", {"n_estimators": 50, "max_depth": None})


def test_forest_with_single_tree_batch_scores_streaming_dataframe(
    spark, train, rings, out
):
    fitted = fit_classifier(train, "rf", {"n_estimators": 2, "max_depth": 2})
    df = spark.createDataFrame(rings[:50])
    df.coalesce(1).write.parquet(f"{out}/inbox")
    scored = fitted.score(
        spark.readStream.schema(df.schema).parquet(f"{out}/inbox"), ["id"]
    )
    query = scored.writeStream.trigger(availableNow=True).start(
        f"{out}/scores", checkpointLocation=f"{out}/progress"
    )
    query.awaitTermination()
    assert sorted(spark.read.parquet(f"{out}/scores").collect()) == sorted(
        fitted.score(df, ["id"]).collect()
    )


@pytest.mark.parametrize("family", ["rf", "svm"])
def test_repeated_scoring_avoids_shuffle_when_input_has_enough_partitions(
    spark, train, family
):
    fitted = fit_classifier(
        train, family, {"n_estimators": 2, "max_depth": 2, "C": 1, "gamma": 1}
    )
    df = spark.range(1000).selectExpr(
        "id", *(f"id / 500 AS {name}" for name in FEATURES)
    )
    rescored = fitted.score(
        fitted.score(df, df.columns).withColumnRenamed("y_prob", "first"), ["first"]
    )
    assert "Exchange" not in rescored._jdf.queryExecution().executedPlan().toString()
    assert rescored.where("first = y_prob").count() == 1000


def test_forest_and_boosting_share_one_partitioned_binned_table(
    spark, rings, monkeypatch
):
    calls, original_of = [], QuantileBins.of
    monkeypatch.setattr(
        QuantileBins, "of", lambda *args: calls.append(True) or original_of(*args)
    )
    monkeypatch.setattr(binned, "ROWS_PER_TASK", 800)
    with training_set(
        spark.createDataFrame(rings), "id", FEATURES, "y", oversample=True
    ) as train:
        fit_classifier(train, "rf", {"n_estimators": 1, "max_depth": 1})
        fit_classifier(
            train, "xgb", {"n_estimators": 1, "max_depth": 1, "learning_rate": 0.1}
        )
        examples = get_all_examples(train)
        assert (len(calls), examples.rows.rdd.getNumPartitions(), examples.count()) == (
            1,
            3,
            2 * sum(rings.y == 0),
        )
    assert not examples.rows.is_cached


def reference_tree_predictions(codes, target, weight, depth):
    """Return each row's leaf value under exhaustive greedy splitting."""

    def node_score(rows):
        return target[rows].sum() ** 2 / weight[rows].sum()

    splits = (
        [
            column <= threshold
            for column in codes
            for threshold in np.unique(column)[:-1]
        ]
        if depth
        else []
    )
    best_split = max(
        splits, key=lambda left: node_score(left) + node_score(~left), default=None
    )
    values = np.full(len(target), target.sum() / weight.sum())
    if best_split is not None and node_score(best_split) + node_score(
        ~best_split
    ) > node_score(slice(None)):
        for mask in (best_split, ~best_split):
            values[mask] = reference_tree_predictions(
                codes[:, mask], target[mask], weight[mask], depth - 1
            )
    return values


@pytest.mark.parametrize("depth", [1, 3, 6])
def test_trial_tree_matches_exhaustive_splitting(depth):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 9, (4, 300), dtype=np.uint8)
    y = (rng.random(300) + (codes[0] > 4)) / 2
    weights = 1 + rng.random(300)
    (tree,) = fit_boosted_trees(
        codes.T, y, weights, TreeBatch(0, depth, n_trees=1, rate=1)
    )
    expected = 4 * reference_tree_predictions(
        codes, weights * (y - 0.5), weights, depth
    )
    np.testing.assert_allclose(
        tree["value"][trees.leaves(tree, codes)], expected, atol=1e-5
    )


def test_rare_values_get_separate_bins(spark):
    df = spark.range(50_000).selectExpr(
        "double(id != 49999) AS flag", "double(greatest(id - 49990, 0)) AS count"
    )
    test_df = spark.createDataFrame([(1.0, 0.0), (0.0, 1.0)], df.schema)
    codes = (
        QuantileBins.of(df, df.columns)
        .with_codes(test_df, df.columns, "ab")
        .select(*"ab")
    )
    assert codes.collect() == [(1, 0), (0, 1)]


def test_sampled_search_preserves_class_proportions_and_validates_on_all_rows(
    train, rings
):
    bounded_train = replace(train, limits=Limits(search_rows=200))
    sample = sample_search_examples(bounded_train)
    assert sample.folds.sizes.sum(axis=0).tolist() == [100, 100]
    assert 100 * sample.stands_for == approx(np.bincount(rings.y))
    # A single-leaf tree predicts a constant, so the loss depends only on which rows are used.
    search = grid_search(
        bounded_train,
        "xgb",
        {"n_estimators": [1], "max_depth": [0], "learning_rate": [1]},
    )
    for fold, loss in enumerate(search.measure("valid_loss")[0]):
        base_rate = np.average(
            [0, 1], weights=sample.folds.fitted_sizes(fold) * sample.stands_for
        )
        y_valid = rings.y[rings.fold == fold]
        assert loss == approx(
            log_loss(
                y_valid, np.full(len(y_valid), 1 / (1 + math.exp(2 - 4 * base_rate)))
            ),
            abs=1e-5,
        )
