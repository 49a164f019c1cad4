"""Newton's method for penalised cross-entropy, with many fits sharing each pass over the data.

Logistic models, the kernel classifier and Platt scaling all minimise this objective. Each pass is
one Spark aggregation of every unconverged fit's loss, gradient and Hessian. Warm-started from the
solution on one shard, a few passes reach the optimum over all rows to machine precision, whereas a
quasi-Newton solver on unscaled lab values needs hundreds for each fit.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np

from cohortscope.operators.arrays import Block, Blocks, require_no_overflow, with_timing

MAX_PASSES = 200

# A fit has converged once a full step would reduce its objective by less than this fraction.
FULL_PRECISION = 1e-15

_MAX_INTERCEPT_STEP = 16
_ROWS_PER_CHUNK = 1024
_SAMPLE_GROWTH, _MIN_SAMPLE_SHARDS = 6, 4


class ConvergenceError(ValueError):
    """Raised when a fit fails to converge, leaving no model to return."""


class Tile(NamedTuple):
    """A dense block of a design matrix: the ``values`` of a slice of ``rows`` in its non-zero ``columns``."""

    rows: slice
    columns: np.ndarray
    values: np.ndarray


class Problem(NamedTuple):
    """A subset of one fit's training data. ``target`` lies in [0, 1], and ``offset`` is added to the log-odds.

    Rows whose probability is within ``flat`` of 0 or 1 are excluded from the Hessian. This saves work
    and slightly perturbs the steps, but does not change the optimum.

    With a ``basis``, the features are ``design @ basis``. The basis is applied to the aggregates, not to each row.
    With a tiled design matrix, the cost per row is quadratic in the width of its tile rather than the full width.
    """

    design: np.ndarray | Sequence[Tile]
    target: np.ndarray
    weight: np.ndarray
    offset: np.ndarray | float = 0.0
    flat: float = 0.0
    basis: np.ndarray | None = None

    def _sums(self, coefficients: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the loss, gradient and Hessian in terms of the design matrix columns."""
        log_odds = self.design @ coefficients + self.offset
        odds = np.exp(-np.abs(log_odds))
        min_prob = odds / (1 + odds)
        label_error = (log_odds > 0) - self.target
        loss = self.weight @ (label_error * log_odds + np.log1p(odds))
        gradient = (
            self.weight * (label_error + np.where(log_odds > 0, -min_prob, min_prob))
        ) @ self.design
        curvature = self.weight * min_prob * (1 - min_prob)
        hessian = np.zeros((len(gradient), len(gradient)))
        active_rows = np.flatnonzero(curvature * (min_prob > self.flat))
        for start in range(0, len(active_rows), _ROWS_PER_CHUNK):
            rows = active_rows[start : start + _ROWS_PER_CHUNK]
            scaled = self.design.take(rows, axis=0).astype(float, copy=False)
            scaled *= np.sqrt(curvature[rows])[:, None]
            hessian += scaled.T @ scaled
        return loss, gradient, hessian

    def _tile_sums(
        self, coefficients: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        loss = 0.0
        gradient = np.zeros(len(coefficients))
        hessian = np.zeros((len(coefficients), len(coefficients)))
        offsets = np.broadcast_to(self.offset, len(self.target))
        for rows, columns, values in self.design:
            tile = Problem(
                values, self.target[rows], self.weight[rows], offsets[rows], self.flat
            )
            tile_loss, tile_gradient, tile_hessian = tile._sums(coefficients[columns])
            loss += tile_loss
            gradient[columns] += tile_gradient
            hessian[columns[:, None], columns] += tile_hessian
        return loss, gradient, hessian

    def derivatives(self, coefficients: np.ndarray) -> np.ndarray:
        """Concatenate the weighted loss, a bound on the loss at zero, the gradient and the Hessian's upper triangle."""
        compute_sums = (
            self._sums if isinstance(self.design, np.ndarray) else self._tile_sums
        )
        loss, gradient, hessian = compute_sums(
            coefficients if self.basis is None else self.basis @ coefficients
        )
        if self.basis is not None:
            gradient = gradient @ self.basis
            hessian = self.basis.T @ hessian @ self.basis
        null_loss_bound = np.sum(self.weight * (np.log(2) + np.abs(self.offset)))
        return np.concatenate(
            [[loss, null_loss_bound], gradient, hessian[np.triu_indices(len(gradient))]]
        )


ProblemBuilder = Callable[[Block, Collection[int]], Iterator[tuple[int, Problem]]]


def with_intercept(x: np.ndarray) -> np.ndarray:
    """Append a column of ones, making the last coefficient the intercept."""
    return np.ascontiguousarray(np.column_stack([x, np.ones(len(x))]))


def ridge_penalty(n_features: int, strength: float = 1.0) -> np.ndarray:
    """Return a uniform L2 penalty vector that leaves the intercept unpenalised."""
    return np.append(np.full(n_features, strength), 0.0)


def _newton_step(
    gradient: np.ndarray, upper_triangle: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    require_no_overflow(upper_triangle)
    hessian = np.zeros((len(gradient), len(gradient)))
    hessian[np.triu_indices(len(gradient))] = upper_triangle
    # Damp the intercept step, which is otherwise unbounded where the loss is flat. Damping vanishes with the gradient.
    hessian[-1, -1] += abs(gradient[-1]) / _MAX_INTERCEPT_STEP
    hessian += np.triu(hessian, 1).T + np.diag(penalty)
    # Scaling to a unit diagonal normalises feature scales; a small damping term handles collinearity.
    scale = 1 / np.sqrt(np.maximum(hessian.diagonal(), 1e-30))
    return -scale * np.linalg.solve(
        hessian * np.outer(scale, scale) + 1e-14 * np.eye(len(scale)), scale * gradient
    )


class _Iterate(NamedTuple):
    coefficients: np.ndarray
    objective: float
    gradient: np.ndarray

    def short_of(self, overshoot: _Iterate) -> np.ndarray:
        """Backtrack to where the tangents at the step's endpoints intersect. Outliers bend the loss sharply there."""
        step = overshoot.coefficients - self.coefficients
        start_slope = self.gradient @ step
        end_slope = overshoot.gradient @ step
        step_size = (
            (self.objective - overshoot.objective + end_slope)
            / (end_slope - start_slope)
            if end_slope > start_slope
            else 0
        )
        return self.coefficients + step * (step_size if 0 < step_size < 1 else 0.25)


def minimise(
    evaluate: Callable[[Mapping[int, np.ndarray]], Mapping[int, np.ndarray]],
    starts: Mapping[int, np.ndarray],
    penalty: np.ndarray,
    tolerance: float,
) -> dict[int, np.ndarray]:
    """Minimise each fit's loss plus half its ``penalty``-weighted squared coefficients.

    ``evaluate`` returns the summed ``Problem.derivatives`` of the fits passed to it.
    """
    trials = dict(starts)
    solutions = dict(starts)
    accepted = {}
    for _ in range(MAX_PASSES):
        for fit_id, sums in evaluate(dict(trials)).items():
            trial = trials.pop(fit_id)
            (loss, null_loss_bound), gradient, hessian = np.split(
                sums, [2, 2 + len(trial)]
            )
            if fit_id not in accepted and trial.any() and not loss <= null_loss_bound:
                # An outlier that the warm start was not fitted on can make it worse than starting from zero.
                trials[fit_id] = np.zeros_like(trial)
                continue
            point = _Iterate(
                trial, loss + penalty @ trial**2 / 2, gradient + penalty * trial
            )
            if fit_id in accepted and not point.objective <= accepted[
                fit_id
            ].objective * (1 + 1e-12):
                trials[fit_id] = accepted[fit_id].short_of(point)
                continue
            step = _newton_step(point.gradient, hessian, penalty)
            if -(point.gradient @ step) <= tolerance * (point.objective + 1):
                solutions[fit_id] = trial + step
            else:
                accepted[fit_id], solutions[fit_id], trials[fit_id] = (
                    point,
                    trial,
                    trial + step,
                )
        if not trials:
            return solutions
    raise ConvergenceError(
        f"{len(trials)} fits had not converged after {MAX_PASSES} passes"
    )


def fit_in_memory(
    problem: Problem,
    penalty: np.ndarray,
    tolerance: float = FULL_PRECISION,
    start: np.ndarray | None = None,
) -> np.ndarray:
    start = np.zeros(len(penalty)) if start is None else start
    return minimise(
        lambda trials: {0: problem.derivatives(trials[0])},
        {0: start},
        penalty,
        tolerance,
    )[0]


class Solution(NamedTuple):
    """Fitted coefficients and the total task time spent on the fit, in seconds."""

    coefficients: np.ndarray
    seconds: float


def _sample_sizes(n_shards: int) -> list[int]:
    """Return geometrically increasing shard counts below ``n_shards``."""
    size = n_shards // _SAMPLE_GROWTH
    return [*_sample_sizes(size), size] if size >= _MIN_SAMPLE_SHARDS else []


def fit_together(
    shards: Blocks,
    build_problems: ProblemBuilder,
    n_fits: int,
    penalty: np.ndarray,
    tolerance: float = FULL_PRECISION,
    chain_length: int | None = None,
    n_dealt: int = 1,
    leaders: Sequence[int] | None = None,
) -> list[Solution]:
    """Solve fits 0 to ``n_fits - 1`` over all shards. ``build_problems`` yields a shard's data for the requested fits.

    Each initial estimate is warm-started from the previous one. With ``chain_length``, each chain of that many fits
    runs in its own task. If the first ``n_dealt`` shards are uniform samples, the estimates are refined on growing
    subsets of them, with the penalty scaled proportionally. Larger tables then need fewer full passes.

    ``leaders`` maps each fit to one with a nearby optimum. Only the leaders are solved from an initial estimate. The
    others are warm-started from their leader's solution and converge to the same ``tolerance``.
    """
    zero = np.zeros(len(penalty))
    seconds = np.zeros(n_fits)
    leaders = range(n_fits) if leaders is None else leaders
    starts = dict.fromkeys(sorted(leaders), zero)
    chains = list(batched(starts, chain_length or n_fits))

    def fit_initial_estimates(shard: Block):
        estimate = zero
        for fit_id, problem in build_problems(shard, chains[shard.copy_no]):
            # A shard with very few rows of either class would give an estimate far from the optimum.
            if (
                np.bincount(problem.target[problem.weight > 0] > 0.5, minlength=2).min()
                >= 10
            ):
                estimate = fit_in_memory(
                    problem, penalty / n_dealt, tolerance, estimate
                )
                yield fit_id, estimate

    def record_timings(timed_sums: Mapping[int, np.ndarray]) -> dict[int, np.ndarray]:
        for fit_id, sums in timed_sums.items():
            seconds[fit_id] += sums[-1]
        return {fit_id: sums[:-1] for fit_id, sums in timed_sums.items()}

    def evaluate(
        blocks: Blocks, trials: Mapping[int, np.ndarray]
    ) -> dict[int, np.ndarray]:
        def compute_derivatives(shard: Block):
            return with_timing(
                (fit_id, problem.derivatives(trials[fit_id]))
                for fit_id, problem in build_problems(shard, trials)
            )

        return record_timings(blocks.sum(compute_derivatives))

    estimates = (
        shards.where("shard = 0")
        .copied(len(chains))
        .gather(lambda shard: with_timing(fit_initial_estimates(shard)))
    )
    estimates = record_timings(estimates)
    for size in _sample_sizes(n_dealt):
        sample = shards.where(f"shard < {size}")
        estimates = minimise(
            partial(evaluate, sample), estimates, penalty * size / n_dealt, tolerance
        )
    solutions = minimise(
        partial(evaluate, shards), starts | estimates, penalty, tolerance
    )
    if follower_starts := {
        fit_id: solutions[leader]
        for fit_id, leader in enumerate(leaders)
        if fit_id not in starts
    }:
        solutions |= minimise(
            partial(evaluate, shards), follower_starts, penalty, tolerance
        )
    return [Solution(solutions[fit_id], seconds[fit_id]) for fit_id in range(n_fits)]
