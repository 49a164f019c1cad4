"""Test that kernel fitting optimisations for large tables preserve the objective and its optimum."""

import numpy as np
import pyarrow as pa
import pytest

from cohortscope.models import newton, svm
from cohortscope.models.newton import Problem, with_intercept
from cohortscope.models.training_set import training_set
from cohortscope.operators.arrays import Block, Blocks, to_block_row


def test_collapsing_rows_far_from_all_landmarks_preserves_derivatives():
    rng = np.random.default_rng(1)
    x = rng.normal(0, 40, (5000, 3))
    y = rng.integers(0, 2, 5000)
    fold = rng.integers(0, 3, 5000)
    shard = Block(x=x, y=y, fold=fold, copies=1.0 + rng.poisson(1, len(y)))
    shard.set_aside, landmarks, coefficients = (
        svm._inner_holdout_mask(shard),
        x[:20],
        rng.normal(size=21),
    )
    collapsed = svm._collapse_distant_rows(
        shard,
        np.square(x[:, None] - landmarks).sum(axis=2).min(axis=1)
        > svm._KERNEL_EXPONENT_CUTOFF,
    )

    def compute_derivatives(block: Block) -> np.ndarray:
        design = with_intercept(
            svm._kernel_matmul(
                block.x, landmarks, 1.0, svm._whitening_matrix(landmarks, 1.0)
            )
        )
        weights = block.copies * (block.fold != 1) * ~block.set_aside
        return Problem(design, block.y, weights).derivatives(coefficients)

    assert len(collapsed.y) < len(y) / 10
    np.testing.assert_allclose(
        compute_derivatives(collapsed),
        compute_derivatives(shard),
        rtol=1e-11,
        atol=1e-15,
    )


@pytest.mark.parametrize("is_large", [False, True])
@pytest.mark.parametrize("gamma", [1e-4, 1.0])
def test_tiling_narrow_and_wide_kernels_reduces_columns_and_preserves_derivatives(
    monkeypatch, gamma, is_large
):
    monkeypatch.setattr(svm, "_TILE_ROWS", 300)
    rng = np.random.default_rng(3)
    x = np.column_stack([np.sort(rng.uniform(0, 200, 5000)), rng.normal(size=5000)])
    y = rng.integers(0, 2, len(x))
    weights = rng.poisson(1, len(x))
    landmarks = x[::125]
    whitening = svm._whitening_matrix(landmarks, gamma)
    coefficients = rng.normal(size=len(landmarks) + 1)
    distances = np.pad(np.square(x[:, None] - landmarks).sum(axis=2), [(0, 0), (0, 1)])
    row_transform, basis = svm._factor_whitening(whitening, is_large)
    tiles = list(svm._kernel_tiles(distances, np.arange(len(x)), gamma, row_transform))
    dense = with_intercept(np.exp(-gamma * distances[:, :-1]) @ whitening)

    widths = {len(tile.columns) for tile in tiles}
    if gamma < 1:
        assert widths == {np.linalg.matrix_rank(whitening, 1e-3) + 1} and max(
            widths
        ) < len(landmarks)
    elif is_large:
        assert max(widths) < len(landmarks) / 2
    actual = Problem(tiles, y, weights, 1.0 - 2 * y, basis=basis).derivatives(
        coefficients
    )
    np.testing.assert_allclose(
        actual,
        Problem(dense, y, weights, 1.0 - 2 * y).derivatives(coefficients),
        1e-9,
        1e-7,
    )


def test_warm_started_folds_reach_their_own_optimum_in_fewer_passes(spark, monkeypatch):
    column_exprs = [
        f"pmod(xxhash64(id, {salt}), 1000) / 100 AS {name}"
        for salt, name in enumerate("abn")
    ]
    df = spark.range(9000).selectExpr(
        "id", *column_exprs, "int(a * b + 3 * n > 40) AS y", "int(id % 5) AS fold"
    )
    fit_specs = [svm._FitSpec(0.5, fold, False, 10) for fold in range(5)]
    evaluations = []
    original_sum = Blocks.sum
    monkeypatch.setattr(
        Blocks,
        "sum",
        lambda *args: evaluations.append(original_sum(*args)) or evaluations[-1],
    )
    monkeypatch.setattr(svm, "_TOLERANCE", 1e-10)

    def fit_and_count_passes(train) -> tuple[list[np.ndarray], int]:
        evaluations.clear()
        models = svm._fit_margins(train, fit_specs)[0].values()
        return [
            svm._compute_margins(model.background, [model]) for model in models
        ], sum(map(len, evaluations))

    with training_set(df, "id", "ab", "y", folds=5) as train:
        warm_margins, warm_passes = fit_and_count_passes(train)
        monkeypatch.setattr(
            svm, "fit_together", lambda *args: newton.fit_together(*args[:7])
        )
        independent_margins, independent_passes = fit_and_count_passes(train)
    np.testing.assert_allclose(warm_margins, independent_margins, atol=1e-4)
    assert (
        warm_passes < independent_passes
        and np.abs(warm_margins[0] - warm_margins[1]).max() > 0.01
    )


def test_whitening_after_aggregation_matches_per_row_whitening(spark, monkeypatch):
    column_exprs = [
        f"pmod(xxhash64(id, {salt}), 1000) / 100 AS {name}"
        for salt, name in enumerate("abcdefn")
    ]
    df = spark.range(9000).selectExpr(
        "id", *column_exprs, "int(a * b + 3 * n > 40) AS y", "int(id % 2) AS fold"
    )
    bases, original_basis = [], svm._mild_basis
    monkeypatch.setattr(
        svm,
        "_mild_basis",
        lambda whitening: bases.append(original_basis(whitening)) or bases[-1],
    )
    with training_set(df, "id", "abcdef", "y", folds=2) as train:
        aggregated = svm.fit(train, {"C": 100, "gamma": 0.005})
        monkeypatch.setattr(svm, "_MILD_WHITENING", 0)
        per_row = svm.fit(train, {"C": 100, "gamma": 0.005})
    assert [basis is None for basis in bases] == [False, True]
    np.testing.assert_allclose(
        *(model.predict(per_row.background).y_prob for model in (aggregated, per_row)),
        atol=1e-6,
    )


def test_progressive_sampling_reduces_full_passes(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(48, 150, 12))
    y = (x.sum(axis=2) + rng.logistic(size=x.shape[:2]) > 0).astype(int)
    arrow_table = pa.Table.from_batches(
        [to_block_row({"shard": i, "x": x[i], "y": y[i]}) for i in range(48)]
    )
    shards = Blocks(spark.createDataFrame(arrow_table).coalesce(2), 2)
    passes = []
    original_sum = Blocks.sum
    monkeypatch.setattr(
        Blocks,
        "sum",
        lambda blocks, fn: passes.append(blocks is shards) or original_sum(blocks, fn),
    )

    def build_problems(shard: Block, requested_fits):
        yield 0, Problem(with_intercept(shard.x), shard.y, np.ones(len(shard.y)))

    def fit_and_count_passes(n_shards: int) -> tuple[np.ndarray, int]:
        passes.clear()
        (solution,) = newton.fit_together(
            shards,
            build_problems,
            1,
            newton.ridge_penalty(12, 20),
            1e-8,
            n_dealt=n_shards,
        )
        return solution.coefficients, sum(passes)

    (baseline, baseline_passes), (sampled, sampled_passes) = fit_and_count_passes(
        1
    ), fit_and_count_passes(48)
    np.testing.assert_allclose(sampled, baseline, atol=1e-6)
    assert sampled_passes < baseline_passes
