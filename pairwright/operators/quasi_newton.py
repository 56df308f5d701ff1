"""Limited-memory BFGS (Nocedal, 1980) for several convex problems that share each pass over the data.

Unlike ``newton``, it needs no Hessians, so each task's output is linear in the number of weights.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Generator, Sequence

import numpy as np

# Maps problem indices and one point per problem to their objective values and gradients.
ObjectiveFunction = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

_MAX_PASSES = 1_000
_HISTORY_SIZE = 50
# Armijo condition: a step must achieve this fraction of the decrease predicted by the gradient.
_SUFFICIENT_DECREASE = 1e-4
# Limits the initial step size along directions with near-zero curvature at the starting point.
_MIN_CURVATURE = 1e-2


def minimise(
    objective_fn: ObjectiveFunction, initial_points: np.ndarray, tolerance: float
) -> np.ndarray:
    """Minimise from each row of ``initial_points`` until the predicted decrease is within ``tolerance``."""
    solvers = {
        problem_id: _run_lbfgs(point, tolerance)
        for problem_id, point in enumerate(initial_points)
    }
    points = np.array([next(solver) for solver in solvers.values()])
    for _ in range(_MAX_PASSES):
        if not solvers:
            return points
        active_ids = np.array(list(solvers))
        for problem_id, *evaluation in zip(
            active_ids, *objective_fn(active_ids, points[active_ids]), strict=True
        ):
            try:
                points[problem_id] = solvers[problem_id].send(evaluation)
            except StopIteration as stop:
                points[problem_id] = stop.value
                del solvers[problem_id]
    raise RuntimeError(
        f"{len(solvers)} problems did not converge in {_MAX_PASSES} passes"
    )


def minimise_preconditioned(
    objective_fn: ObjectiveFunction,
    initial_points: np.ndarray,
    hessian: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run ``minimise`` preconditioned with an approximate ``hessian`` shared by all problems."""
    eigenvalues, basis = np.linalg.eigh(hessian)
    basis /= np.sqrt(np.maximum(eigenvalues, _MIN_CURVATURE))

    def evaluate_preconditioned(
        problem_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        objectives, gradients = objective_fn(
            problem_ids, initial_points[problem_ids] + offsets @ basis.T
        )
        return objectives, gradients @ basis

    return (
        initial_points
        + minimise(evaluate_preconditioned, np.zeros_like(initial_points), tolerance)
        @ basis.T
    )


def _run_lbfgs(
    point: np.ndarray, tolerance: float
) -> Generator[np.ndarray, tuple, np.ndarray]:
    """Yield trial points, receive their objective and gradient, and return the last accepted point."""
    (objective, gradient), history = (yield point), deque(maxlen=_HISTORY_SIZE)
    step = -gradient
    while -(gradient @ step) > tolerance:
        next_objective, next_gradient = yield point + step
        if not next_objective <= objective + _SUFFICIENT_DECREASE * (gradient @ step):
            step = step / 3
            continue
        if step @ (next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        point = point + step
        objective = next_objective
        gradient = next_gradient
        step = -_apply_inverse_hessian(gradient, history)
    return point


def _apply_inverse_hessian(vector: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append((step @ vector) / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    if history:
        step, grad_diff = history[-1]
        vector = vector * (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        vector = (
            vector + (alphas.pop() - (grad_diff @ vector) / (step @ grad_diff)) * step
        )
    return vector
