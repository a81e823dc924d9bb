"""Linear classifiers fitted with numpy on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def descend(gradient: Callable[[np.ndarray], np.ndarray], size: int, steps: int, rate: float) -> np.ndarray:
    """Minimise from zero by full-batch gradient steps, each weight with a step of its own size (Adam)."""
    w, mean, square = np.zeros(size), np.zeros(size), np.zeros(size)
    for t in range(1, steps + 1):
        g = gradient(w)
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        w = w - rate * (1 - t / (steps + 1)) * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.999 ** t)) + 1e-8)
    return w


def linear_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), classes weighing the same."""
    sign = np.where(positive, 1.0, -1.0)
    weight = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))

    def gradient(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - sign * (x @ w.astype(x.dtype)))
        return penalty * w - 2 * ((weight * sign * short).astype(x.dtype) @ x)

    return descend(gradient, x.shape[1], steps=150, rate=0.1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))
