"""Gradient descent for the small neural models."""

import numpy as np

# Decay rates (beta1, beta2) and epsilon, which prevents division by zero, as recommended by Kingma and Ba (2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_GUARD = 1e-8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic sigmoid, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimizer that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += (1 - _MEAN_DECAY) * (gradient - self._mean)
        self._square += (1 - _SQUARE_DECAY) * (gradient * gradient - self._square)
        m_hat = self._mean / (1 - _MEAN_DECAY**self._steps)
        v_hat = self._square / (1 - _SQUARE_DECAY**self._steps)
        self._parameters -= learning_rate * m_hat / (np.sqrt(v_hat) + _GUARD)
