"""A two-layer neural network for binary classification, calibrated with temperature scaling."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

HIDDEN_UNITS = 32
STEPS = 1000
BATCH_ROWS = 256
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.002
CALIBRATION_FOLDS = 4

_TEMPERATURES = np.geomspace(0.25, 8, 61)


@dataclass(frozen=True)
class Network:
    """An MLP with standardised inputs, one ReLU layer and one logit. ``layers`` alternates weights and biases."""

    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, output_weights, output_bias = self.layers
        hidden = np.maximum(
            (features - self.centre) / self.scale @ hidden_weights + hidden_bias, 0
        )
        return hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return _sigmoid(self.logits(features) / self.temperature)


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int = 0) -> Network:
    """Train on all rows and calibrate the temperature on out-of-fold logits.

    Unless both classes are present, the model predicts the smoothed label mean (0.5 for empty input). A rare class
    reduces the number of folds. A class with one row cannot be both held out and trained on, so the temperature stays 1.
    """
    network = _train_with_adam(features, labels, seed)
    n_folds = int(min(CALIBRATION_FOLDS, labels.sum(), len(labels) - labels.sum()))
    if n_folds < 2:
        return network
    folds = np.argsort(np.argsort(labels, kind="stable")) % n_folds
    logits = np.empty(len(labels))
    for fold in range(n_folds):
        held_out = folds == fold
        logits[held_out] = _train_with_adam(
            features[~held_out], labels[~held_out], seed
        ).logits(features[held_out])
    return replace(network, temperature=fit_temperature(logits, labels))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search for the temperature that minimises cross-entropy."""
    negated_margins = np.where(labels > 0, -logits, logits)
    return float(
        min(
            _TEMPERATURES,
            key=lambda temperature: np.logaddexp(
                0, negated_margins / temperature
            ).sum(),
        )
    )


def _train_with_adam(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Minimise L2-regularised cross-entropy with Adam, decaying the learning rate linearly to zero."""
    rng, (n_rows, n_features) = np.random.default_rng(seed), features.shape
    prior_log_odds = np.log((labels.sum() + 1) / (n_rows - labels.sum() + 1))
    hidden_weights = rng.normal(0, n_features**-0.5, (n_features, HIDDEN_UNITS))
    layers = [
        hidden_weights,
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.array([prior_log_odds]),
    ]
    if labels.sum() in (0, n_rows):
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    centre = features.mean(axis=0)
    scale = features.std(axis=0) + 1e-3
    standardised = (features - centre) / scale
    first_moments = [np.zeros_like(param) for param in layers]
    second_moments = [np.zeros_like(param) for param in layers]
    for step in range(1, STEPS + 1):
        batch = rng.integers(n_rows, size=BATCH_ROWS)
        step_size = (
            LEARNING_RATE
            * (1 - step / STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, m, v, grad in zip(
            layers,
            first_moments,
            second_moments,
            _compute_gradients(layers, standardised[batch], labels[batch]),
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
    return Network(centre, scale, layers)


def _compute_gradients(
    layers: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = layers
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    logit_grads = (_sigmoid(hidden @ output_weights + output_bias) - labels) / len(
        labels
    )
    hidden_grads = np.outer(logit_grads, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_grads + WEIGHT_DECAY * hidden_weights,
        hidden_grads.sum(axis=0),
        logit_grads @ hidden + WEIGHT_DECAY * output_weights,
        logit_grads.sum(keepdims=True),
    ]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
