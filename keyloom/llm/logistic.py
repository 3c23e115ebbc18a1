"""Logistic regression for training sets small enough to fit on a single machine."""

from collections.abc import Callable

import numpy as np

LinearMap = Callable[[np.ndarray], np.ndarray]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def fit_logistic_regression(
    matvec: LinearMap,
    rmatvec: LinearMap,
    n_weights: int,
    penalty: float,
    max_iter: int = 25,
) -> np.ndarray:
    """Return the weights that minimize ``sum(log(1 + exp(-matvec(weights)))) + penalty * |weights|^2 / 2``.

    ``matvec`` multiplies the design matrix by a weight vector, with each row signed so that a positive margin means a
    correct prediction. ``rmatvec`` multiplies the transposed matrix by a vector. Newton steps are solved with the
    conjugate gradient method, so the matrix may be sparse and wide.
    """

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -matvec(candidate)).sum()
            + penalty * candidate @ candidate / 2
        )

    weights = np.zeros(n_weights)
    for _ in range(max_iter):
        error_probs = sigmoid(-matvec(weights))
        neg_gradient = rmatvec(error_probs) - penalty * weights
        if np.abs(neg_gradient).max(initial=0) < 1e-6:
            break
        curvature = error_probs * (1 - error_probs)
        step = _conjugate_gradient(
            lambda vector: rmatvec(curvature * matvec(vector)) + penalty * vector,
            neg_gradient,
        )
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
    return weights


def _conjugate_gradient(
    matvec: LinearMap, rhs: np.ndarray, max_iter: int = 30
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` by conjugate gradient, stopping once the relative residual norm is below 1%."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    for _ in range(max_iter):
        product = matvec(direction)
        residual_sq_norm = residual @ residual
        step_size = residual_sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        if residual @ residual < 1e-4 * (rhs @ rhs):
            break
        direction = residual + (residual @ residual) / residual_sq_norm * direction
    return solution
