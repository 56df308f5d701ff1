"""A damped Newton solver for many small convex problems that share each pass over the data.

Data passes dominate the cost, and Newton's method needs about ten where a gradient method needs
hundreds. The only work between passes is linear algebra on one small matrix per problem.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Maps problem indices and one weight vector per problem to mean losses, gradients and Hessians.
LossFunction = Callable[
    [np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]

_MAX_PASSES = 200
# Smaller differences in objectives and gradients are treated as rounding error.
_NOISE_TOLERANCE = 1e-12
# Keeps steps finite when inputs are collinear. It does not change the optimum.
_DAMPING = 1e-10
# For large, nearly collinear inputs the damping dominates the curvature and allows only tiny steps.
# It is therefore reduced after each full step, down to just above the rounding error of a Hessian.
_MIN_DAMPING = 1e-14


class ConvergenceError(RuntimeError):
    """Raised when some problems do not converge within the maximum number of passes."""


def minimise(
    loss_fn: LossFunction,
    initial_weights: np.ndarray,
    l1: np.ndarray | float = 0.0,
    l2: np.ndarray | float = 0.0,
    tolerance: float = _NOISE_TOLERANCE,
) -> np.ndarray:
    """Minimise ``loss(w) + sum(l1 * |w| + l2 * w**2 / 2)`` for each row ``w`` of ``initial_weights``.

    A problem converges once a step's predicted improvement is within ``tolerance``. The step size
    is set by backtracking: it shrinks when a trial is rejected and grows back when one is accepted.
    """
    l1 = np.broadcast_to(l1, initial_weights.shape)
    l2 = np.broadcast_to(l2, initial_weights.shape)
    w = initial_weights.copy()
    step = np.zeros_like(initial_weights)
    step_size = np.ones((len(initial_weights), 1))
    best_objective = np.full(len(initial_weights), np.inf)
    is_unconverged = np.ones(len(initial_weights), bool)
    damping = np.full(len(initial_weights), _DAMPING)
    for _ in range(_MAX_PASSES):
        problem_ids = np.flatnonzero(is_unconverged)
        if not len(problem_ids):
            return w + step
        trials = (w + step_size * step)[problem_ids]
        for i, trial, loss, gradient, hessian in zip(
            problem_ids, trials, *loss_fn(problem_ids, trials)
        ):
            objective = loss + l1[i] @ np.abs(trial) + l2[i] @ trial**2 / 2
            if not objective <= best_objective[i] + _NOISE_TOLERANCE:
                step_size[i] /= 8
                continue
            damped_hessian = hessian + np.diag(
                l2[i] + damping[i] * hessian.diagonal() + _DAMPING**2
            )
            if step_size[i] == 1:
                damping[i] = max(damping[i] / 3, _MIN_DAMPING)
            w[i], best_objective[i], step_size[i] = (
                trial,
                objective,
                np.minimum(3 * step_size[i], 1),
            )
            step[i] = _newton_step(
                trial, gradient + l2[i] * trial, damped_hessian, l1[i]
            )
            is_unconverged[i] = step[i] @ damped_hessian @ step[i] > tolerance
    raise ConvergenceError(
        f"{is_unconverged.sum()} problems did not converge in {_MAX_PASSES} passes"
    )


def _newton_step(
    w: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return the step that minimises the L1-penalised quadratic model, using feature-sign search.

    See Lee, Battle, Raina and Ng, "Efficient sparse coding algorithms", 2006.
    """
    w_new = w.copy()
    signs = np.sign(w)
    is_unpenalised = l1 == 0
    for _ in range(20 * len(w)):
        active = is_unpenalised | (signs != 0)
        model_gradient = gradient + hessian @ (w_new - w) + l1 * signs
        delta = np.zeros_like(w)
        delta[active] = np.linalg.solve(
            hessian[np.ix_(active, active)], -model_gradient[active]
        )
        sign_flips = np.flatnonzero(~is_unpenalised & ((w_new + delta) * signs < 0))
        if len(sign_flips):
            zero_crossings = -w_new[sign_flips] / delta[sign_flips]
            w_new += zero_crossings.min() * delta
            at_zero = sign_flips[zero_crossings == zero_crossings.min()]
            w_new[at_zero] = signs[at_zero] = 0
            continue
        w_new += delta
        model_gradient = gradient + hessian @ (w_new - w)
        to_activate = ~active & (np.abs(model_gradient) > l1 + _NOISE_TOLERANCE)
        if not to_activate.any():
            break
        signs[to_activate] = -np.sign(model_gradient[to_activate])
    return w_new - w
