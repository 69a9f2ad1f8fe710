"""Gradient-based minimisation of smooth functions with L-BFGS (Nocedal, 1980)."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4
_MIN_STEP_SIZE = 1e-12


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Return the minimiser of a convex ``objective``, which must return its value and gradient.

    Stops when the relative decrease is at most ``tolerance`` or the line search fails.
    """
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while True:
        direction = _lbfgs_direction(gradient, history)
        step_size = 1.0
        while True:
            step = step_size * direction
            next_value, next_gradient = objective(x + step)
            if next_value <= value + _SUFFICIENT_DECREASE * np.vdot(gradient, step):
                break
            if (step_size := step_size / 2) < _MIN_STEP_SIZE:
                return x
        if np.vdot(step, grad_diff := next_gradient - gradient) > 0:
            history.append((step, grad_diff))
        if value - next_value <= tolerance * max(1.0, abs(value)):
            return x + step
        x = x + step
        value = next_value
        gradient = next_gradient


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the quasi-Newton search direction from recent steps with the L-BFGS two-loop recursion."""
    if not history:
        return -gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(np.vdot(step, direction) / np.vdot(step, grad_diff))
        direction = direction - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction = direction * (np.vdot(step, grad_diff) / np.vdot(grad_diff, grad_diff))
    for step, grad_diff in history:
        direction = (
            direction
            + (alphas.pop() - np.vdot(grad_diff, direction) / np.vdot(step, grad_diff))
            * step
        )
    return direction
