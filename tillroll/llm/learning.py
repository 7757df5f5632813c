"""Numerical utilities shared by the two classifiers."""

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015) whose learning rate decays linearly to zero over `steps`."""

    def __init__(
        self, parameters: Sequence[np.ndarray], learning_rate: float, steps: int
    ):
        self._states = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rate = learning_rate
        self._steps = steps
        self._done = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Apply one optimization step to each parameter using its gradient."""
        learning_rate = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.1 * (gradient * gradient - second_moment)
            param -= (
                learning_rate
                * first_moment
                / (np.sqrt(second_moment * (1 - 0.9**self._done)) + 1e-8)
            )
