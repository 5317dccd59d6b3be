"""Temperature scaling of classifier outputs."""

from __future__ import annotations

import numpy as np


def softmax(outputs: np.ndarray) -> np.ndarray:
    """Probabilities of each row of ``outputs``."""
    powers = np.exp(outputs - outputs.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_temperature(outputs: np.ndarray, target: np.ndarray) -> float:
    """The divisor of ``outputs`` that makes the true classes ``target`` likeliest."""

    def loss(temperature: float) -> float:
        chances = softmax(outputs / temperature)[np.arange(len(target)), target]
        return -np.log(np.maximum(chances, 1e-12)).mean()

    return float(min(np.geomspace(0.5, 20, 121), key=loss))
