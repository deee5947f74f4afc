"""A two-layer neural network for binary classification, calibrated by temperature scaling (Guo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_HIDDEN_UNITS = 32
_STEPS = 1500
_BATCH_ROWS = 128
_LEARNING_RATE = 3e-3
_WEIGHT_DECAY = 1e-2
_INPUT_NOISE = 0.5
_INPUT_LIMIT = 6
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


class Network(NamedTuple):
    """A binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    center: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardised(self, features: np.ndarray) -> np.ndarray:
        """Standardise the features using training statistics, and clip them so that no single feature dominates."""
        return ((features - self.center) / self.spread).clip(
            -_INPUT_LIMIT, _INPUT_LIMIT
        )

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logit for each row of standardised inputs."""
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _logistic(
            self.forward(self.standardised(features))[1] / self.temperature
        )


def fit_network(features: np.ndarray, labels: np.ndarray, seed: int) -> Network:
    """Train on a stratified 80% split and calibrate on the rest. With no rows, the network always predicts 0.5."""
    rng = np.random.default_rng(seed)
    n_features = features.shape[1]
    params = [
        rng.normal(0, n_features**-0.5, (n_features, _HIDDEN_UNITS)),
        *np.zeros((2, _HIDDEN_UNITS)),
        np.zeros(1),
    ]
    if not len(labels):
        return Network(np.zeros(n_features), np.ones(n_features), *params)
    std = features.std(axis=0, dtype=np.float64)
    network = Network(
        features.mean(axis=0, dtype=np.float64), std + np.median(std) + 1e-6, *params
    )

    is_holdout = np.zeros(len(labels), bool)
    is_holdout[
        np.argsort(labels, kind="stable")[
            _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
        ]
    ] = True
    inputs = network.standardised(features)
    _train_with_adam(network, params, inputs[~is_holdout], labels[~is_holdout], rng)
    return network._replace(
        temperature=fit_temperature(
            network.forward(inputs[is_holdout])[1], labels[is_holdout]
        )
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss. Return 1 for empty input.

    Labels are Laplace-smoothed so that perfectly classified data does not drive the temperature to 0.
    """
    if not len(labels):
        return 1.0
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train_with_adam(
    network: Network,
    params: list[np.ndarray],
    inputs: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss with Adam, updating the network's parameters in place. Input noise widens the margins."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        batch_indices = rng.integers(len(labels), size=_BATCH_ROWS)
        batch = inputs[batch_indices] + rng.normal(
            0, _INPUT_NOISE, (_BATCH_ROWS, inputs.shape[1])
        )
        hidden, logits = network.forward(batch)
        logit_gradients = (_logistic(logits) - labels[batch_indices]) / _BATCH_ROWS
        hidden_gradients = np.outer(logit_gradients, network.output_weights) * (
            hidden > 0
        )
        gradients = (
            batch.T @ hidden_gradients,
            hidden_gradients.sum(axis=0),
            logit_gradients @ hidden,
            logit_gradients.sum(),
        )
        for param, gradient, first_moment, second_moment in zip(
            params, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
            param -= _LEARNING_RATE * (update + _WEIGHT_DECAY * param)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
