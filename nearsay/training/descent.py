"""Driver-side L-BFGS optimizer for small models whose loss is aggregated by Spark.

The update steps and stopping criteria match Spark ML's estimators, which do not support custom loss functions.
"""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_STEPS_KEPT, _LOSSES_KEPT, _TRIALS = 10, 20, 10

# Strong Wolfe constants for the sufficient decrease and curvature conditions, as fractions of the initial slope.
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchPoint(NamedTuple):
    length: float
    loss: float
    gradient: np.ndarray
    slope: float


def minimize(
    objective: Objective, weights: np.ndarray, iterations: int, tolerance: float = 1e-6
) -> np.ndarray:
    """Minimize ``objective``, which returns the loss and its gradient, starting from ``weights``."""
    loss, gradient = objective(weights)
    history = deque(maxlen=_STEPS_KEPT)
    losses = deque([np.inf], _LOSSES_KEPT)
    min_improvement = tolerance * loss
    iteration = 0
    while iteration < iterations and max(losses) - loss > min_improvement:
        if np.linalg.norm(gradient) <= max(tolerance * loss, 1e-8):
            break
        direction = _search_direction(gradient, history)
        start = _LineSearchPoint(0, loss, gradient, gradient @ direction)
        step_size = 1 if iteration else 1 / np.linalg.norm(direction)
        if accepted := _line_search(objective, weights, direction, start, step_size):
            history.append((accepted.length * direction, accepted.gradient - gradient))
            weights = weights + accepted.length * direction
            loss = accepted.loss
            gradient = accepted.gradient
            losses.append(loss)
            iteration += 1
        elif history:
            history.clear()
        else:
            break
    return weights


def _search_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the descent direction with the L-BFGS two-loop recursion over past steps and gradient differences."""
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction


def _line_search(
    objective: Objective,
    weights: np.ndarray,
    direction: np.ndarray,
    start: _LineSearchPoint,
    step_size: float,
) -> _LineSearchPoint | None:
    """Run a strong Wolfe line search. Return None if the bracketing or zoom phase runs out of trials."""
    best = start
    bracket_end = None
    trials_left = _TRIALS if start.slope < 0 else 0
    while trials_left:
        loss, gradient = objective(weights + step_size * direction)
        trial = _LineSearchPoint(step_size, loss, gradient, gradient @ direction)
        was_unbracketed = bracket_end is None
        if (
            not loss <= start.loss + _DECREASE * step_size * start.slope
            or loss >= best.loss
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _CURVATURE * abs(start.slope):
            return trial
        elif (
            trial.slope * (1 if was_unbracketed else bracket_end.length - best.length)
            >= 0
        ):
            best, bracket_end = trial, best
        else:
            best = trial
        trials_left = _TRIALS if was_unbracketed and bracket_end else trials_left - 1
        step_size = (
            _cubic_interpolate(best, bracket_end) if bracket_end else 1.5 * step_size
        )
    return None


def _cubic_interpolate(*endpoints: _LineSearchPoint) -> float:
    """Return the step size that minimizes the cubic through two trial points, clamped away from both endpoints."""
    left, right = sorted(endpoints, key=lambda trial: trial.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.loss - left.loss) / width
    d2 = np.sqrt(d1**2 - left.slope * right.slope)
    return right.length - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )
