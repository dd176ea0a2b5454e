"""Minimize the smooth, convex loss functions of the small linear models."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(objective: Objective, x0: np.ndarray, max_iter: int = 100) -> np.ndarray:
    """Run BFGS with backtracking line search. ``objective`` returns the loss and its gradient."""
    x, inv_hessian = x0, np.eye(len(x0))
    loss, gradient = objective(x)
    for _ in range(max_iter):
        step = -inv_hessian @ gradient
        if -gradient @ step < 1e-9:
            break
        while (trial := objective(x + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        x, (loss, gradient) = x + step, trial
        if (curvature := step @ gradient_delta) > 1e-14:
            correction = np.eye(len(x0)) - np.outer(step, gradient_delta) / curvature
            inv_hessian = (
                correction @ inv_hessian @ correction.T
                + np.outer(step, step) / curvature
            )
    return x


def logistic(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
