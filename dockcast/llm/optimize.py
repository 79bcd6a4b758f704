"""Minimise smooth loss functions for models with a few dozen weights."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def minimize(
    loss: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_weights: np.ndarray,
    max_steps: int = 100,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Run BFGS with backtracking line search. ``loss`` maps weights to ``(value, gradient)``."""
    weights = np.array(initial_weights, np.float64)
    identity = np.eye(len(initial_weights))
    value, gradient = loss(weights)
    inv_hessian = identity / max(1.0, np.linalg.norm(gradient)) ** 0.5
    for _ in range(max_steps):
        step = -inv_hessian @ gradient
        while (trial := loss(weights + step))[0] > value + 1e-4 * gradient @ step:
            step /= 2
            if abs(step).max() < 1e-12:
                return weights
        improvement = value - trial[0]
        gradient_delta = trial[1] - gradient
        weights, (value, gradient) = weights + step, trial
        if improvement <= tolerance * (1 + abs(value)):
            break
        if (curvature := gradient_delta @ step) > 0:
            projection = identity - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                projection @ inv_hessian @ projection.T
                + np.outer(step, step) / curvature
            )
    return weights


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))
