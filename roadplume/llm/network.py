"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from dataclasses import dataclass, replace

import numpy as np

from roadplume.llm import learning

_BATCH_SIZE = 128
_MAX_Z_SCORE = 8.0
_CALIBRATION_EVERY = 5
_TEMPERATURES = np.geomspace(0.1, 100, 181)


@dataclass(frozen=True)
class NetworkSettings:
    """Hidden layer size and training hyperparameters."""

    hidden_units: int = 32
    steps: int = 3_000
    learning_rate: float = 0.01
    weight_decay: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Network:
    """A network with standardised inputs, one ReLU hidden layer and a temperature-scaled logit."""

    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    temperature: float = 1.0

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return learning.sigmoid(self.forward(features)[-1] / self.temperature)

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logits."""
        w1, b1, w2, b2 = self.layers
        inputs = np.clip(
            (features - self.centre) / self.scale, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2


def fit_network(
    features: np.ndarray,
    labels: np.ndarray,
    settings: NetworkSettings = NetworkSettings(),
) -> Network:
    """Fit the weights on 80% of each class and the temperature on the held-out rows.

    With no training rows, the network always predicts 0.5.
    """
    is_holdout = np.zeros(len(labels), bool)
    for label in (0, 1):
        class_indices = np.flatnonzero(labels == label)
        is_holdout[class_indices[_CALIBRATION_EVERY - 1 :: _CALIBRATION_EVERY]] = True
    network = _fit_weights(
        features[~is_holdout].astype(float), labels[~is_holdout], settings
    )
    if not is_holdout.any():
        return network
    logits = network.forward(features[is_holdout])[-1]
    return replace(network, temperature=fit_temperature(logits, labels[is_holdout]))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss (Guo, Pleiss, Sun and Weinberger, 2017).

    Labels are smoothed as in Platt scaling, so separable data doesn't push probabilities to 0 or 1.
    """
    n_pos = np.sum(labels == 1)
    n_neg = np.sum(labels == 0)
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    losses = [
        np.sum(np.logaddexp(0, logits / t) - targets * logits / t)
        for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _fit_weights(
    features: np.ndarray, labels: np.ndarray, settings: NetworkSettings
) -> Network:
    (n_samples, n_features), n_hidden = features.shape, settings.hidden_units
    rng = np.random.default_rng(settings.seed)
    w1 = rng.standard_normal((n_features, n_hidden)) / np.sqrt(n_features)
    w2 = np.zeros(n_hidden)
    layers = (w1, np.zeros(n_hidden), w2, np.zeros(1))
    if n_samples == 0:
        return Network(np.zeros(n_features), np.ones(n_features), layers)

    network = Network(features.mean(axis=0), features.std(axis=0) + 1e-6, layers)
    optimiser = learning.Adam(layers)
    decay = settings.weight_decay / n_samples
    for step in range(settings.steps):
        batch_indices = rng.integers(n_samples, size=_BATCH_SIZE)
        inputs, hidden, logits = network.forward(features[batch_indices])
        logit_grad = (learning.sigmoid(logits) - labels[batch_indices]) / _BATCH_SIZE
        hidden_grad = np.outer(logit_grad, w2) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_grad + decay * w1,
            hidden_grad.sum(axis=0),
            logit_grad @ hidden + decay * w2,
            logit_grad.sum(),
        )
        optimiser.step(gradients, settings.learning_rate * (1 - step / settings.steps))
    return network
