"""Gradient descent utilities for the small NumPy models."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam (Kingma and Ba, ICLR 2015). Updates `weights` in place, decaying the learning rate to zero over `steps`."""

    def __init__(self, weights: Sequence[np.ndarray], learning_rate: float, steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._done = 0
        self._means = [np.zeros_like(weight) for weight in weights]
        self._squares = [np.zeros_like(weight) for weight in weights]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        lr = self._rate * (1 - self._done / self._steps)
        self._done += 1
        for weight, exp_avg, exp_avg_sq, grad in zip(
            self._weights, self._means, self._squares, gradients, strict=True
        ):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.01 * (grad * grad - exp_avg_sq)
            weight -= (
                lr
                * (exp_avg / (1 - 0.9**self._done))
                / (np.sqrt(exp_avg_sq / (1 - 0.99**self._done)) + 1e-8)
            )
