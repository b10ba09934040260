"""Elastic net regression on cross-products, using accelerated proximal gradient descent."""

import math

import numpy as np

from batchspectra.models.calibration import Calibration, Regression
from batchspectra.models.moments import Moments

_MAX_STEPS = 100_000


def _soft_threshold(values: np.ndarray, threshold: float) -> np.ndarray:
    return values - np.clip(values, -threshold, threshold)


def fit_elastic_net(
    moments: Moments, l1: float = 0.05, l2: float = 0.05, tolerance: float = 1e-5
) -> Calibration:
    """Minimize ``mse / 2 + l1 * sum(|coefs|) + l2 / 2 * sum(coefs ** 2)``, with ``l2 > 0``.

    Iteration stops when the duality gap guarantees that the objective is within a relative
    ``tolerance`` of its minimum.
    """
    problem = Regression(moments)
    covariances = problem.xty / problem.n
    variance = problem.y_squares / problem.n

    # The trace of the correlation matrix bounds its largest eigenvalue, giving a safe step size.
    lipschitz = problem.x_squares / problem.n + l2
    sqrt_condition_number = math.sqrt(lipschitz / l2)
    momentum = (sqrt_condition_number - 1) / (sqrt_condition_number + 1)

    coefs = prev_iterate = np.zeros_like(covariances)
    for _ in range(_MAX_STEPS):
        neg_grad = covariances - problem.xtx_times(coefs) / problem.n
        penalty = l1 * np.abs(coefs).sum() + l2 / 2 * (coefs @ coefs)
        objective = (variance - coefs @ (covariances + neg_grad)) / 2 + penalty
        duality_gap = (
            penalty
            + np.square(_soft_threshold(neg_grad, l1)).sum() / (2 * l2)
            - coefs @ neg_grad
        )
        if not duality_gap > tolerance * (objective - duality_gap):
            return problem.calibration(coefs)
        iterate = coefs + (neg_grad - l2 * coefs) / lipschitz
        coefs = _soft_threshold(
            iterate + momentum * (iterate - prev_iterate), l1 / lipschitz
        )
        prev_iterate = iterate
    raise ArithmeticError(f"the elastic net did not converge in {_MAX_STEPS} steps")
