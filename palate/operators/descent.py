"""L-BFGS for a convex loss where each evaluation is a full pass over the training data.

The line search follows Nocedal and Wright (2006). L1 regularisation uses the orthant-wise method
(OWL-QN) of Andrew and Gao (2007).
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_MAX_LINE_SEARCH_TRIALS = 20
_WOLFE_C1 = 1e-4
_WOLFE_C2 = 0.9


class Point(NamedTuple):
    """Weights with the loss value and gradient evaluated at them."""

    weights: np.ndarray
    value: float
    gradient: np.ndarray


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float


LossFn = Callable[[np.ndarray], Point]


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = -gradient, []
    for weight_delta, grad_delta in reversed(history):
        alphas.append(
            np.vdot(weight_delta, direction) / np.vdot(weight_delta, grad_delta)
        )
        direction -= alphas[-1] * grad_delta
    if history:
        weight_delta, grad_delta = history[-1]
        direction *= np.vdot(weight_delta, grad_delta) / np.vdot(grad_delta, grad_delta)
    for weight_delta, grad_delta in history:
        direction += (
            alphas.pop()
            - np.vdot(grad_delta, direction) / np.vdot(weight_delta, grad_delta)
        ) * weight_delta
    return direction


def _cubic_interpolate(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step minimising the cubic through two trials, clipped away from both endpoints."""
    span = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / span
    d2 = np.sqrt(max(d1**2 - left.slope * right.slope, 0.0))
    fraction = (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2 or 1.0)
    return right.step - span * np.clip(fraction, 0.1, 0.9)


def _wolfe_line_search(
    loss_fn: LossFn, start: Point, direction: np.ndarray, step: float
) -> Point | None:
    initial_slope = np.vdot(start.gradient, direction)
    low = _LineSearchTrial(0.0, start.value, initial_slope)
    high = None
    for _ in range(_MAX_LINE_SEARCH_TRIALS):
        point = loss_fn(start.weights + step * direction)
        trial = _LineSearchTrial(step, point.value, np.vdot(point.gradient, direction))
        if (
            trial.value > start.value + _WOLFE_C1 * step * initial_slope
            or trial.value >= low.value
        ):
            high = trial
        elif abs(trial.slope) <= _WOLFE_C2 * abs(initial_slope):
            return point
        else:
            overshot = trial.slope * (high.step - low.step if high else 1.0) >= 0
            low, high = trial, low if overshot else high
        step = _cubic_interpolate(*sorted([low, high])) if high else 1.5 * step
    return None


def _orthant_line_search(
    loss_fn: LossFn,
    start: Point,
    pseudo_grad: np.ndarray,
    l1: np.ndarray,
    weight_delta: np.ndarray,
) -> Point | None:
    orthant = np.sign(np.where(start.weights == 0, -pseudo_grad, start.weights))
    for num_backtracks in range(_MAX_LINE_SEARCH_TRIALS):
        weights = start.weights + weight_delta / 2**num_backtracks
        point = loss_fn(np.where(np.sign(weights) == orthant, weights, 0.0))
        objective_delta = (
            point.value
            - start.value
            + np.vdot(l1, abs(point.weights) - abs(start.weights))
        )
        if objective_delta < _WOLFE_C1 * np.vdot(
            pseudo_grad, point.weights - start.weights
        ):
            return point
    return None


def minimize(
    loss_fn: LossFn,
    initial_weights: np.ndarray,
    l1: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> tuple[np.ndarray, int]:
    """Minimise ``loss_fn`` plus a per-weight L1 penalty; return the weights and iteration count."""
    point = loss_fn(initial_weights)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    recent_objectives = deque(maxlen=_CONVERGENCE_WINDOW)
    for iteration in range(max_iterations):
        weights, value, gradient = point
        l1_subgradient = np.where(
            weights == 0, np.clip(-gradient, -l1, l1), l1 * np.sign(weights)
        )
        pseudo_grad = gradient + l1_subgradient
        recent_objectives.append(value + np.vdot(l1, abs(weights)))
        if (
            np.linalg.norm(pseudo_grad) <= tolerance
            or iteration
            and recent_objectives[0] - recent_objectives[-1] <= tolerance
        ):
            return weights, iteration
        direction = _lbfgs_direction(pseudo_grad, history)
        step = 1.0 if history else 1 / np.linalg.norm(direction)
        if l1.any():
            weight_delta = np.where(direction * pseudo_grad < 0, step * direction, 0.0)
            point = _orthant_line_search(loss_fn, point, pseudo_grad, l1, weight_delta)
        else:
            point = _wolfe_line_search(loss_fn, point, direction, step)
        if point is None:
            return weights, iteration
        weight_delta = point.weights - weights
        grad_delta = point.gradient - gradient
        if np.vdot(weight_delta, grad_delta) > 0:
            history.append((weight_delta, grad_delta))
    return point.weights, max_iterations
