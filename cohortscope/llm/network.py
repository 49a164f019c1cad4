"""A two-layer neural network trained on a bounded sample and calibrated by temperature scaling (Guo et al. 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS, BATCH_ROWS = 1500, 128
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-3
CALIBRATION_FRACTION = 0.2


def softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on held-out ``logits`` and ``labels``, or 1 if empty.

    Targets are Laplace-smoothed so that an error-free holdout set does not imply certainty.
    """
    n_rows, n_classes = logits.shape
    if not n_rows:
        return 1.0
    targets = (n_rows * np.eye(n_classes)[labels] + 1) / (n_rows + n_classes)

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(np.geomspace(1 / 8, 128, 81), key=loss))


@dataclass(frozen=True)
class Network:
    """A binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (x - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return _sigmoid(self.layers(x)[-1] / self.temperature)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _train(
    network: Network, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
) -> None:
    """Train ``network`` in place, minimising log loss with Adam and linear learning rate decay."""
    parameters = [
        network.hidden_weights,
        network.hidden_bias,
        network.output_weights,
        network.output_bias,
    ]
    first_moments, second_moments = (
        [np.zeros_like(parameter) for parameter in parameters] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.integers(len(x), size=BATCH_ROWS)
        inputs, hidden, logits = network.layers(x[batch])
        errors = (_sigmoid(logits) - y[batch]) / BATCH_ROWS
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = [
            inputs.T @ hidden_errors + WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + WEIGHT_DECAY * network.output_weights,
            errors.sum(),
        ]
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, first_moment, second_moment in zip(
            parameters, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
    """Train on 80% of the data, stratified by the 0/1 labels ``y``, and fit the temperature on the rest."""
    rng = np.random.default_rng(seed)
    n_inputs = x.shape[1]
    prior = Network(
        centre=np.zeros(n_inputs),
        scale=np.ones(n_inputs),
        hidden_weights=rng.normal(0, np.sqrt(2 / n_inputs), (n_inputs, HIDDEN_UNITS)),
        hidden_bias=np.zeros(HIDDEN_UNITS),
        output_weights=np.zeros(HIDDEN_UNITS),
        output_bias=np.log([(y.sum() + 1) / (len(y) - y.sum() + 1)]),
    )
    if len(np.unique(y)) < 2:
        return prior

    held_out = np.zeros(len(y), bool)
    for class_indices in (np.flatnonzero(y == 0), np.flatnonzero(y == 1)):
        held_out[
            rng.choice(
                class_indices,
                int(CALIBRATION_FRACTION * len(class_indices)),
                replace=False,
            )
        ] = True
    network = replace(
        prior,
        centre=x[~held_out].mean(axis=0, dtype=float),
        scale=x[~held_out].std(axis=0) + 1e-3,
    )
    _train(network, x[~held_out], y[~held_out], rng)
    logits = network.layers(x[held_out])[-1]
    return replace(
        network,
        temperature=fit_temperature(np.column_stack([0 * logits, logits]), y[held_out]),
    )
