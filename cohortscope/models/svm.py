"""Class-balanced RBF support vector classifier with calibrated probabilities.

The exact kernel is quadratic in the row count. A Nystroem approximation with ``Limits.landmarks`` random rows
(Williams and Seeger 2001) makes training linear instead. The hinge loss is smoothed into a shifted logistic loss
(Zhang et al. 2003) so that Newton's method can minimize it. Probabilities are calibrated with Platt scaling
on held-out margins (Platt 1999).

The per-row cost of a pass is quadratic in the feature count, and most kernels need far fewer features than landmarks:
a narrow kernel is sparse within a tile of neighbouring rows, and a wide kernel has low rank.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import replace
from functools import lru_cache, partial
from itertools import batched, groupby
from time import perf_counter
from typing import NamedTuple

import numpy as np

from cohortscope.models.fitted import KernelModel, sigmoid
from cohortscope.models.newton import (
    Problem,
    Solution,
    Tile,
    fit_together,
    ridge_penalty,
    with_intercept,
)
from cohortscope.models.per_group import platt_targets
from cohortscope.models.training_set import NO_FOLD, TrainingSet
from cohortscope.operators.arrays import Block
from cohortscope.operators.sampling import BACKGROUND_ROWS
from cohortscope.session import run_concurrently

# The smoothed hinge loss exceeds the exact loss by at most ln(2) / HINGE_SHARPNESS, at the hinge point.
HINGE_SHARPNESS = 8.0

_TOLERANCE = 1e-4
_SATURATION_TOLERANCE = 1e-5
_ROWS_AT_ONCE, _TILE_ROWS = 512, 2048
# Keeps the sigmoid's slope finite when a model gives every row nearly the same margin.
_SLOPE_PENALTY = 0.01
_MIN_SLOPE = 1e-6
_INNER_FOLDS = 5
_CHAIN_FITS, _CHAIN_LEADERS = 20, 4
# Kernel values below exp(-50) are lost to floating-point rounding, even after the strongest whitening.
_KERNEL_EXPONENT_CUTOFF = 50
_DISTANT_REPRESENTATIVES = 10
# Whitening a Hessian amplifies rounding errors by the whitening matrix's squared norm. This cap keeps them negligible.
_MILD_WHITENING = 3e3


class _FitSpec(NamedTuple):
    """Hyperparameters for a fit that excludes the ``held_out`` fold and, if ``inner``, a fifth of the other rows."""

    gamma: float | str
    held_out: int
    inner: bool
    cost: float


def _inner_holdout_mask(shard: Block) -> np.ndarray:
    return np.arange(len(shard.y)) % _INNER_FOLDS == 0


def _squared_distances(
    x: np.ndarray, landmarks: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield the slice and squared landmark distances for each chunk of rows."""
    origin = np.median(landmarks, axis=0)
    landmarks = landmarks - origin
    squared_norms = (landmarks * landmarks).sum(axis=1)
    for start in range(0, len(x), _ROWS_AT_ONCE):
        rows = x[start : start + _ROWS_AT_ONCE] - origin
        distances = -2 * rows @ landmarks.T
        distances += (rows * rows).sum(axis=1)[:, None]
        distances += squared_norms
        yield slice(start, start + _ROWS_AT_ONCE), distances


def _rbf_kernel(distances: np.ndarray, gamma: float, out: np.ndarray) -> np.ndarray:
    # Clip the exponent to avoid subnormal floats, which make matrix multiplication very slow.
    return np.exp(
        np.multiply(distances, -gamma, out=out).clip(-100, 0, out=out), out=out
    )


def _kernel_matmul(
    x: np.ndarray, landmarks: np.ndarray, gamma: float, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``kernel(x, landmarks) @ matrix`` in chunks of rows."""
    product = np.empty((len(x), matrix.shape[1]))
    for row_slice, distances in _squared_distances(x, landmarks):
        np.matmul(
            _rbf_kernel(distances, gamma, distances), matrix, out=product[row_slice]
        )
    return product


def _collapse_distant_rows(shard: Block, is_distant: np.ndarray) -> Block:
    """Collapse each group of equivalent distant rows into a few representatives, preserving total ``copies``.

    Rows far from every landmark have identical kernel features, so those with the same fold, class and ``set_aside``
    flag are interchangeable in every fit. ``shard`` must include the ``set_aside`` mask.
    """
    columns = {
        name: getattr(shard, name) for name in ("y", "fold", "copies", "x", "set_aside")
    }
    distant_indices = np.flatnonzero(is_distant)
    copies = shard.copies.copy()
    group_keys = (4 * shard.fold + 2 * shard.y + columns["set_aside"])[distant_indices]
    for group in np.split(
        distant_indices[group_keys.argsort(kind="stable")],
        np.bincount(group_keys).cumsum(),
    ):
        copies[group[:1]] += copies[group[_DISTANT_REPRESENTATIVES:]].sum()
        copies[group[_DISTANT_REPRESENTATIVES:]] = 0
    selection = slice(None) if copies.all() else np.flatnonzero(copies)
    return Block(
        **{
            name: values[selection]
            for name, values in (columns | {"copies": copies}).items()
        }
    )


def _whitening_matrix(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Return the matrix that maps kernel values to features whose dot products reproduce the kernel."""
    eigvals, eigvecs = np.linalg.eigh(
        _kernel_matmul(landmarks, landmarks, gamma, np.eye(len(landmarks)))
    )
    is_nonzero = eigvals > 1e-10 * eigvals[-1]
    return (
        eigvecs[:, is_nonzero] / np.sqrt(eigvals[is_nonzero]) @ eigvecs[:, is_nonzero].T
    )


def _pad_for_intercept(linear_map: np.ndarray) -> np.ndarray:
    padded = np.pad(linear_map, (0, 1))
    padded[-1, -1] = 1
    return padded


def _mild_basis(whitening: np.ndarray) -> np.ndarray | None:
    """Return the intercept-padded whitening matrix, or None if applying it after aggregation would be unstable."""
    return (
        _pad_for_intercept(whitening)
        if np.linalg.norm(whitening, 2) <= _MILD_WHITENING
        else None
    )


def _factor_whitening(
    whitening: np.ndarray, is_large: bool
) -> tuple[np.ndarray | None, np.ndarray | None]:
    """Factor ``whitening`` into a per-row transform and a basis applied after aggregation. None means identity."""
    if is_large and (basis := _mild_basis(whitening)) is not None:
        return None, basis
    # Kernel eigenvalues never exceed the landmark count, so any whitening eigenvalue below this threshold is zero.
    eigvals, eigvecs = np.linalg.eigh(whitening)
    components = eigvecs[:, eigvals > 0.5 / np.sqrt(len(eigvals))]
    if components.shape == eigvecs.shape:
        return _pad_for_intercept(whitening), None
    return _pad_for_intercept(whitening @ components), _pad_for_intercept(components.T)


def _kernel_tiles(
    distances: np.ndarray,
    places: np.ndarray,
    gamma: float,
    row_transform: np.ndarray | None,
) -> Iterator[Tile]:
    """Yield kernel tiles for row indices ``places``, skipping distant landmarks and applying any ``row_transform``."""
    for start in range(0, len(places), _TILE_ROWS):
        row_slice = slice(start, start + _TILE_ROWS)
        tile_distances = distances.take(places[row_slice], axis=0)
        columns = np.flatnonzero(
            ~(gamma * tile_distances.min(axis=0) > _KERNEL_EXPONENT_CUTOFF)
        )
        if len(columns) < tile_distances.shape[1]:
            tile_distances = tile_distances.take(columns, axis=1)
        kernel = _rbf_kernel(tile_distances, gamma, tile_distances)
        if row_transform is None:
            yield Tile(row_slice, columns, kernel)
        else:
            yield Tile(
                row_slice,
                np.arange(row_transform.shape[1]),
                kernel @ row_transform[columns],
            )


def _scale_gammas(train: TrainingSet) -> dict[int, float]:
    """Resolve ``gamma='scale'`` for each held-out fold as ``1 / (n_features * x.var())`` over its training rows."""
    n_folds = len(train.folds)
    origin = np.mean(list(train.fills.values()))

    def compute_moments(shard: Block):
        row_moments = (((shard.x - origin) ** power).sum(axis=1) for power in range(3))
        yield 0, np.column_stack(
            [
                np.bincount(shard.fold, shard.copies * sums, n_folds)
                for sums in row_moments
            ]
        )

    fold_moments = train.shards.sum(compute_moments)[0]
    gammas = {}
    for held_out in [*range(n_folds), NO_FOLD]:
        count, total, sum_squares = fold_moments[np.arange(n_folds) != held_out].sum(
            axis=0
        )
        variance = sum_squares / count - (total / count) ** 2
        gammas[held_out] = (
            float(1 / (len(train.fills) * variance)) if variance > 0 else 1.0
        )
    return gammas


def _fit_margins(
    train: TrainingSet, specs: Sequence[_FitSpec]
) -> tuple[dict[_FitSpec, KernelModel], dict[_FitSpec, float]]:
    """Return the uncalibrated model and fit time in seconds for each spec.

    All fits share passes over the data, regardless of kernel. Each warm-starts from the previous fit, and consecutive
    fits with the same kernel reuse its features. With multiple shards, the first fit of each hyperparameter
    combination is the leader for the others, which differ only in their held-out rows.
    """
    folds = train.folds
    draw_sample = partial(train.sample, train.limits.landmarks + BACKGROUND_ROWS)
    sample, scale_gammas = run_concurrently(
        [draw_sample, partial(_scale_gammas, train)]
    )
    landmarks = sample.x[: train.limits.landmarks]
    background = sample.x[-BACKGROUND_ROWS:]
    gammas = [
        scale_gammas[spec.held_out] if spec.gamma == "scale" else float(spec.gamma)
        for spec in specs
    ]
    whitenings = {gamma: _whitening_matrix(landmarks, gamma) for gamma in set(gammas)}
    factors = {
        gamma: _factor_whitening(whitening, train.n_dealt > 1)
        for gamma, whitening in whitenings.items()
    }
    sort_feature = landmarks.std(axis=0).argmax()

    def build_problems(shard: Block, fit_indices: Collection[int]):
        # Sort by the highest-variance feature so that adjacent rows can skip many of the same distant landmarks.
        order = shard.x[:, sort_feature].argsort(kind="stable")
        columns = {
            name: getattr(shard, name)[order] for name in ("y", "fold", "copies")
        }
        sorted_shard = Block(
            **columns,
            set_aside=_inner_holdout_mask(shard)[order],
            x=np.arange(len(order)),
        )
        # The last column stays at distance 0, so its kernel value is 1 and it acts as the intercept.
        distances = np.zeros((len(order), len(landmarks) + 1))
        for row_slice, chunk_distances in _squared_distances(shard.x[order], landmarks):
            distances[row_slice, :-1] = chunk_distances
        min_distances = distances[:, :-1].min(axis=1)

        @lru_cache(maxsize=1)
        def build_design(gamma: float) -> tuple[Block, list[Tile], np.ndarray | None]:
            rows, (row_transform, basis) = (
                _collapse_distant_rows(
                    sorted_shard, gamma * min_distances > _KERNEL_EXPONENT_CUTOFF
                ),
                factors[gamma],
            )
            return (
                rows,
                list(_kernel_tiles(distances, rows.x, gamma, row_transform)),
                basis,
            )

        for fit_index in sorted(fit_indices):
            (_, held_out, inner, cost), (rows, design, basis) = specs[
                fit_index
            ], build_design(gammas[fit_index])
            weights = (
                HINGE_SHARPNESS
                * cost
                * folds.row_weights(rows, held_out, balanced=True)
            )
            weights *= ~(inner & rows.set_aside)
            offsets = HINGE_SHARPNESS * (1.0 - 2 * rows.y)
            yield fit_index, Problem(
                design, rows.y, weights, offsets, _SATURATION_TOLERANCE, basis
            )

    penalty = ridge_penalty(len(landmarks))
    hyperparams = [(spec.gamma, spec.cost) for spec in specs]
    chain_length, leaders = (
        (_CHAIN_LEADERS, list(map(hyperparams.index, hyperparams)))
        if train.n_dealt > 1
        else (_CHAIN_FITS, None)
    )
    solutions = fit_together(
        train.shards,
        build_problems,
        len(specs),
        penalty,
        _TOLERANCE,
        chain_length,
        train.n_dealt,
        leaders,
    )
    models = {}
    for spec, gamma, solution in zip(specs, gammas, solutions):
        *weights, intercept = solution.coefficients / HINGE_SHARPNESS
        models[spec] = KernelModel(
            gamma, float(intercept), landmarks, whitenings[gamma] @ weights, background
        )
    return models, {spec: solution.seconds for spec, solution in zip(specs, solutions)}


def _compute_margins(x: np.ndarray, models: Sequence[KernelModel]) -> np.ndarray:
    """Return margins of shape (n_models, n_rows) for models with the same landmarks.

    Consecutive models with the same gamma share one kernel evaluation.
    """
    products = [
        _kernel_matmul(
            x,
            models[0].points,
            gamma,
            np.column_stack([model.weights for model in group]),
        )
        for gamma, group in groupby(models, lambda model: model.gamma)
    ]
    return (np.hstack(products) + [model.intercept for model in models]).T


def _fit_sigmoids(
    train: TrainingSet,
    held_out_folds: Sequence[int],
    to_calibration_rows: Callable[[Block], dict],
) -> list[Solution]:
    """Fit a Platt scaling slope and offset for each of ``held_out_folds``, excluding that fold's rows.

    ``to_calibration_rows`` maps a shard to calibration rows whose ``x`` holds their margins for each sigmoid.
    """
    folds = train.folds

    def build_problems(shard: Block, fit_indices: Collection[int]):
        for fit_index in fit_indices:
            targets = platt_targets(folds.fitted_sizes(held_out_folds[fit_index]))[
                shard.y
            ]
            weights = folds.row_weights(
                shard, held_out_folds[fit_index], balanced=False
            )
            yield fit_index, Problem(
                with_intercept(shard.x[fit_index]), targets, weights
            )

    with train.shards.map(
        to_calibration_rows, train.shards.frame.schema
    ).cached() as margins:
        sigmoids = fit_together(
            margins,
            build_problems,
            len(held_out_folds),
            ridge_penalty(1, _SLOPE_PENALTY),
            1e-6,
        )
    for held_out, (coefficients, _) in zip(held_out_folds, sigmoids):
        if coefficients[0] < _MIN_SLOPE:
            # Fall back to the class prior when margins are uninformative or negatively correlated with the label.
            controls, cases = folds.fitted_sizes(held_out) + 1
            coefficients[:] = _MIN_SLOPE, np.log(cases / controls)
    return sigmoids


def fit(train: TrainingSet, params: Mapping) -> KernelModel:
    if len(train.folds) < 2:
        raise ValueError(
            "Probabilities are fitted on out-of-fold margins, so the training set needs folds"
        )
    specs = [
        _FitSpec(params["gamma"], held_out, False, params["C"])
        for held_out in [*range(len(train.folds)), NO_FOLD]
    ]
    *fold_models, model = _fit_margins(train, specs)[0].values()

    def score_out_of_fold(shard: Block) -> dict:
        margins = np.empty((1, len(shard.y)))
        for fold, fold_model in enumerate(fold_models):
            margins[:, shard.fold == fold] = _compute_margins(
                shard.x[shard.fold == fold], [fold_model]
            )
        return {**vars(shard), "x": margins}

    slope, offset = _fit_sigmoids(train, [NO_FOLD], score_out_of_fold)[0].coefficients
    return replace(model, sigmoid_slope=float(slope), sigmoid_offset=float(offset))


def cross_validate(train: TrainingSet, configs: Sequence[Mapping]) -> np.ndarray:
    """Return ``FOLD_MEASURES`` for each configuration and fold.

    The whole grid shares passes over the data, and each fit is timed inside the tasks. Each fold is calibrated on
    an inner split of its training rows to avoid leaking validation labels into the model.
    """
    folds = train.folds
    costs = sorted({config["C"] for config in configs})
    kernel_keys = list(
        dict.fromkeys(
            (config["gamma"], fold) for config in configs for fold in range(len(folds))
        )
    )
    # Sweep C in ascending then descending order so that each fit is a good warm start for the next.
    cost_path = [(False, cost) for cost in costs] + [
        (True, cost) for cost in reversed(costs)
    ]
    models, seconds = _fit_margins(
        train, [_FitSpec(*key, *step) for key in kernel_keys for step in cost_path]
    )
    outer_specs = [_FitSpec(*key, False, cost) for key in kernel_keys for cost in costs]

    def score_inner_holdout(shard: Block) -> dict:
        rows = {
            name: getattr(shard, name)[_inner_holdout_mask(shard)]
            for name in ("y", "fold", "copies", "x")
        }
        return {
            **vars(shard),
            **rows,
            "x": _compute_margins(
                rows["x"], [models[spec._replace(inner=True)] for spec in outer_specs]
            ),
        }

    sigmoids = dict(
        zip(
            outer_specs,
            _fit_sigmoids(
                train, [spec.held_out for spec in outer_specs], score_inner_holdout
            ),
        )
    )

    def evaluate_shard(shard: Block):
        partial_metrics = []
        for kernel_specs in batched(outer_specs, len(costs)):
            start_time = perf_counter()
            margins = _compute_margins(shard.x, [models[spec] for spec in kernel_specs])
            kernel_time = perf_counter() - start_time
            for spec, margin in zip(kernel_specs, margins):
                slope, offset = sigmoids[spec].coefficients
                spec_metrics = folds.outcome_shares(
                    shard, spec.held_out, sigmoid(slope * margin + offset), margin > 0
                )
                partial_metrics.append([*spec_metrics, kernel_time])
        yield 0, np.array(partial_metrics)

    fit_times = [
        seconds[spec] + seconds[spec._replace(inner=True)] + sigmoids[spec].seconds
        for spec in outer_specs
    ]
    metrics = dict(
        zip(
            outer_specs,
            np.column_stack([train.shards.sum(evaluate_shard)[0], fit_times]),
        )
    )
    return np.array(
        [
            [
                metrics[config["gamma"], fold, False, config["C"]]
                for fold in range(len(folds))
            ]
            for config in configs
        ]
    )
