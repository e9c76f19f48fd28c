"""Numerical solvers for the small, fixed-size problems that operators derive from a corpus."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 12
_SUFFICIENT_DECREASE = 1e-4

# Maps a point to the loss value and gradient at that point.
Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974).

    The number of nonzero entries is at most the number of rows in ``matrix``.
    """
    norms = np.linalg.norm(matrix, axis=0)
    tolerance = 1e-7 * np.linalg.norm(target)
    support = np.empty(0, int)
    coefs = np.empty(0)
    residual = target.astype(float)
    while (correlations := residual @ matrix / norms).max() > tolerance:
        support = np.append(support, correlations.argmax())
        coefs = np.append(coefs, 0.0)
        # Step towards the unconstrained solution, dropping columns whose coefficients reach zero.
        while (
            (unconstrained := np.linalg.lstsq(matrix[:, support], target)[0]) < 0
        ).any():
            negative_idx = np.flatnonzero(unconstrained < 0)
            step_sizes = coefs[negative_idx] / (
                coefs[negative_idx] - unconstrained[negative_idx]
            )
            coefs += step_sizes.min() * (unconstrained - coefs)
            drop_idx = negative_idx[step_sizes.argmin()]
            support = np.delete(support, drop_idx)
            coefs = np.delete(coefs, drop_idx)
        coefs, prev_residual = unconstrained, residual
        residual = target - matrix[:, support] @ coefs
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return np.bincount(support, coefs, matrix.shape[1])


def minimize(
    loss: Loss, initial_point: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Minimize a smooth, convex ``loss`` with L-BFGS and return the solution.

    Stops when the relative decrease in loss falls below ``tolerance``.
    """
    point, (value, gradient) = initial_point, loss(initial_point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss(point + step))[0] > value + _SUFFICIENT_DECREASE * (
            gradient @ step
        ):
            step /= 2
        if not np.isfinite(trial[0]):
            raise ArithmeticError("The loss is not finite.")
        if value - trial[0] <= tolerance * max(abs(value), 1.0):
            return point + step
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        point, (value, gradient) = point + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= (step @ grad_diff) / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
