"""Shared utilities for the small NumPy models: activations, the Adam optimiser and temperature scaling."""

from __future__ import annotations

import numpy as np

Parameters = dict[str, np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the maximum-likelihood temperature for held-out ``logits``, one column per class (Guo et al. 2017).

    Labels are smoothed with a pseudocount, as in Platt scaling, to avoid overconfidence on an error-free sample.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 2)
    targets = (
        np.eye(logits.shape[1])[labels] * (1 - smoothing) + smoothing / logits.shape[1]
    )
    return float(
        max(
            np.geomspace(0.1, 10, 93),
            key=lambda temperature: np.sum(targets * log_softmax(logits / temperature)),
        )
    )


class Adam:
    """Adam optimiser (Kingma and Ba 2015) with in-place updates and linear learning rate decay to 0 over ``total_steps``."""

    def __init__(
        self,
        parameters: Parameters,
        learning_rate: float,
        total_steps: int,
        weight_decay: float = 0.0,
    ):
        self.parameters = parameters
        self.rate = learning_rate
        self.steps = total_steps
        self.decay = weight_decay
        self.taken = 0
        self.means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self.squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def step(self, gradients: Parameters) -> None:
        learning_rate = self.rate * (1 - self.taken / self.steps)
        self.taken += 1
        for name, gradient in gradients.items():
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.001 * (gradient**2 - self.squares[name])
            m_hat = self.means[name] / (1 - 0.9**self.taken)
            v_hat = self.squares[name] / (1 - 0.999**self.taken)
            self.parameters[name] -= learning_rate * (
                m_hat / (np.sqrt(v_hat) + 1e-8) + self.decay * self.parameters[name]
            )
