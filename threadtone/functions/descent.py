"""L-BFGS with the same steps and convergence criteria as MLlib, for use inside Spark tasks.

The optimizer is a generator: it yields a point, receives the objective value and gradient through
``send()``, and returns the final point. This lets the caller compute each gradient with Spark.
"""

import sys
from collections import deque
from collections.abc import Generator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOLERANCE = 1e-6
LBFGS_HISTORY_SIZE = 10
OBJECTIVE_HISTORY_SIZE = 20
MAX_LINE_SEARCH_STEPS = 10
# The strong Wolfe conditions (Nocedal and Wright, 2006, algorithms 3.5 and 3.6).
WOLFE_C1 = 1e-4
WOLFE_C2 = 0.9


class LineSearchPoint(NamedTuple):
    """An objective evaluation at step size ``length`` along the search direction."""

    length: float
    value: float
    slope: float
    gradient: np.ndarray


def minimize_lbfgs(
    point: np.ndarray, max_iterations: int
) -> Generator[np.ndarray, tuple, np.ndarray]:
    """Minimize starting from ``point``. Retry a failed line search once with steepest descent."""
    value, gradient = yield point
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    objective_history = deque([np.inf], OBJECTIVE_HISTORY_SIZE)
    min_improvement = TOLERANCE * abs(value)
    iteration = 0
    while (
        iteration < max_iterations and max(objective_history) - value > min_improvement
    ):
        if np.linalg.norm(gradient) <= max(TOLERANCE * abs(value), 1e-8):
            break
        direction = _compute_search_direction(gradient, history)
        step_size = 1.0 if iteration else 1 / np.linalg.norm(direction)
        start = LineSearchPoint(0.0, value, gradient @ direction, gradient)
        result = yield from _line_search(point, direction, start, step_size)
        if result is None:
            if not history:
                break
            history.clear()
            continue
        next_point = point + result.length * direction
        history.append((next_point - point, result.gradient - gradient))
        point = next_point
        value = result.value
        gradient = result.gradient
        iteration = iteration + 1
        objective_history.append(value)
    return point


def _compute_search_direction(
    gradient: np.ndarray, history: Sequence[tuple]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction


def _line_search(
    point: np.ndarray, direction: np.ndarray, start: LineSearchPoint, step_size: float
) -> Generator[np.ndarray, tuple, LineSearchPoint | None]:
    low = start
    high = None
    trials_left = MAX_LINE_SEARCH_STEPS
    while trials_left:
        value, gradient = yield point + step_size * direction
        trial = LineSearchPoint(step_size, value, gradient @ direction, gradient)
        was_unbracketed = high is None
        violates_armijo = value > start.value + WOLFE_C1 * step_size * start.slope
        if violates_armijo or (
            value >= low.value and not (was_unbracketed and low is start)
        ):
            high = trial
        elif abs(trial.slope) <= WOLFE_C2 * abs(start.slope):
            return trial
        else:
            if trial.slope * (1 if was_unbracketed else high.length - low.length) >= 0:
                high = low
            low = trial
        trials_left = (
            MAX_LINE_SEARCH_STEPS
            if was_unbracketed and high is not None
            else trials_left - 1
        )
        step_size = 1.5 * step_size if high is None else _interpolate_cubic(low, high)
    return None


def _interpolate_cubic(*endpoints: LineSearchPoint) -> float:
    """Return the cubic interpolant's minimizer, clamped to the middle 80% of the bracket."""
    left, right = sorted(endpoints, key=lambda endpoint: endpoint.length)
    width = right.length - left.length
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1 * d1 - left.slope * right.slope, 0))
    fraction = 1 - (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2)
    return left.length + width * min(0.9, max(0.1, fraction))
