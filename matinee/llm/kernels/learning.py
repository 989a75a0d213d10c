"""Gradient descent for the small models that are fitted on bounded samples."""

from collections.abc import Callable, Sequence

import numpy as np


def minimise(
    weights: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``weights`` in place with Adam, decaying ``rate`` to 0 over the last half of steps."""
    first_moments = [np.zeros_like(param) for param in weights]
    second_moments = [np.zeros_like(param) for param in weights]
    for step in range(1, steps + 1):
        step_size = rate * min(1, 2 * (steps - step + 1) / steps)
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, grad, m, v in zip(weights, grad_fn(), first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
