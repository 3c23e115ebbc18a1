"""Sparse multinomial logistic regression using follow-the-regularized-leader (FTRL), with temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A sparse vector: the indices and values of an example's non-zero features.
Example = tuple[np.ndarray, np.ndarray]

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal (McMahan et al., KDD 2013) with per-coordinate learning rates and elastic-net regularization."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self,
        examples: Sequence[Example],
        labels: Sequence[int],
        n_features: int,
        n_classes: int,
    ) -> np.ndarray:
        """Fit one weight column per class. A weight is exactly zero if its accumulated gradient stays within ``l1``."""
        z, grad_sq_sum = np.zeros((2, n_features, n_classes), np.float32)
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(examples)):
                features, values = examples[i]
                prev_z = z[features]
                prev_sq_sum = grad_sq_sum[features]
                weights = self._weights(prev_z, prev_sq_sum)
                error = softmax(values @ weights)
                error[labels[i]] -= 1
                gradient = np.outer(values, error)
                grad_sq_sum[features] = new_sq_sum = prev_sq_sum + gradient**2
                z[features] = (
                    prev_z
                    + gradient
                    - (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum))
                    / self.alpha
                    * weights
                )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss on held-out examples, or 1 if there are none.

    Labels are smoothed as if one extra example had been misclassified. Otherwise, a perfectly classified sample would
    push the model toward 100% confidence.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        return (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        ).sum()

    return float(min(_TEMPERATURES, key=loss))
