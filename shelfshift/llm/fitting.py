"""L-BFGS optimiser for the smooth convex losses of the small models used by filters."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(
    loss_fn: Loss, initial_params: np.ndarray, steps: int = 150, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimise a loss using L-BFGS with backtracking line search. ``loss_fn`` returns ``(loss, gradient)``."""
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(steps):
        step = -_newton_step(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * max(abs(loss), 1):
            break
        history.append((step, grad_delta))
    return params


def _newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from ``history`` (two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append((step @ direction) / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction = (
            direction
            + (alphas.pop() - (grad_delta @ direction) / (step @ grad_delta)) * step
        )
    return direction


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
