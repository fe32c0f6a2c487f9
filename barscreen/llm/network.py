"""A two-layer neural network for binary classification, calibrated by temperature scaling."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np

_HIDDEN_UNITS = 32
_BATCH_SIZE = 256
_TRAINING_STEPS = 2000
_MAX_Z_SCORE = 8
_CALIBRATION_DIVISOR = 5


@dataclass(frozen=True)
class Network:
    """An MLP with one ReLU layer and one output, on standardised inputs scaled by ``gains``."""

    centre: np.ndarray
    spread: np.ndarray
    gains: np.ndarray | float
    weights: Sequence[np.ndarray]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        gains: np.ndarray | float = 1,
        seed: int = 0,
    ) -> "Network":
        """Train on a stratified 80% split and fit the temperature on the remaining 20%.

        If either class is missing, the network always predicts the smoothed positive rate.
        """
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        w1 = rng.normal(
            scale=0.3 / np.sqrt(num_features), size=(num_features, _HIDDEN_UNITS)
        )
        weights = [
            w1,
            np.zeros(_HIDDEN_UNITS),
            np.zeros(_HIDDEN_UNITS),
            np.log([prior_odds]),
        ]
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), gains, weights)

        std = np.array([column.std(dtype=np.float64) for column in features.T]) + 1e-3
        network = cls(features.mean(0, np.float64), std, gains, weights)
        sorted_idx = np.argsort(labels, kind="stable")
        calibration_idx = sorted_idx[_CALIBRATION_DIVISOR - 1 :: _CALIBRATION_DIVISOR]
        train_idx = np.setdiff1d(sorted_idx, calibration_idx)
        weight_decay = min(3e-3 + 8 / len(train_idx), 0.03)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_idx = rng.choice(train_idx, _BATCH_SIZE)
            return network._gradients(
                features[batch_idx], labels[batch_idx], weight_decay
            )

        minimise(weights, compute_batch_gradients, _TRAINING_STEPS, rate=0.01)
        logits = network.logits(features[calibration_idx])
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration_idx])
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logits."""
        return self._forward(features)[-1]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1."""
        return _sigmoid(self.logits(features) / self.temperature)

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        inputs = ((features - self.centre) / self.spread).clip(
            -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        inputs *= self.gains
        hidden = np.maximum(inputs @ w1 + b1, 0)
        return inputs, hidden, hidden @ w2 + b2

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray, weight_decay: float
    ) -> list:
        """Compute the gradients of the mean log loss with L2 regularisation."""
        w1, _, w2, _ = self.weights
        inputs, hidden, logits = self._forward(features)
        d_logits = (_sigmoid(logits) - labels) / len(labels)
        d_hidden = np.outer(d_logits, w2) * (hidden > 0)
        d_w1 = inputs.T @ d_hidden + weight_decay * w1
        d_w2 = hidden.T @ d_logits + weight_decay * w2
        return [d_w1, d_hidden.sum(0), d_w2, d_logits.sum(keepdims=True)]


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises log loss, regularised towards 1 for small samples."""
    log_temps = np.linspace(-2, 2, 161)
    margins = np.where(labels == 1, logits, -logits)
    losses = [
        np.logaddexp(0, -margins / np.exp(log_t)).sum() + 2 * log_t**2
        for log_t in log_temps
    ]
    return float(np.exp(log_temps[np.argmin(losses)]))


def minimise(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place using Adam, with a learning rate that decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, m, v, gradient in zip(
            weights, first_moments, second_moments, gradient_fn()
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
