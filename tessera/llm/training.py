"""Gradient steps for the small models of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


def batches(rows: int, size: int, steps: int, seed: int) -> Iterator[np.ndarray]:
    """Row numbers of ``steps`` batches, drawn at random; none without rows."""
    draw = np.random.default_rng(seed)
    yield from (draw.integers(0, rows, size) for _ in range(steps if rows else 0))


def descend(weights: list[np.ndarray], gradients: Callable[[np.ndarray], list[np.ndarray]],
            rows: Iterator[np.ndarray], rate: float = 0.01) -> None:
    """Adjust ``weights`` in place by Adam steps, one for each batch of rows."""
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step, chosen in enumerate(rows, 1):
        for w, g, m, v in zip(weights, gradients(chosen), first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
