"""Single-target partial least squares using the kernel algorithm of Dayal and MacGregor (1997).

The algorithm needs only cross-products, so all components are fitted from one pass over the data.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from batchspectra.models.calibration import Calibration, Regression
from batchspectra.models.moments import Moments

MAX_COMPONENTS = 5

# Fractions of the total covariance and variance below which values are treated as rounding error.
_NEGLIGIBLE_COVARIANCE = 1e-10
_NEGLIGIBLE_VARIANCE = 1e-14


class Component(NamedTuple):
    """One latent variable. A row's score is its standardized features times ``rotation``."""

    weights: np.ndarray
    rotation: np.ndarray
    loadings: np.ndarray
    target_loading: float
    score_squares: float

    @property
    def gain(self) -> float:
        """Reduction in the target's residual sum of squares."""
        return self.target_loading**2 * self.score_squares


class PlsFit:
    """A PLS fit of up to ``n_components``, stopping early if the data supports no more."""

    def __init__(self, moments: Moments, n_components: int = MAX_COMPONENTS):
        self.problem = problem = Regression(moments)
        self.n_components = n_components
        self.components: list[Component] = []

        covariances = problem.xty
        tolerance = _NEGLIGIBLE_COVARIANCE * math.sqrt(
            problem.x_squares * problem.y_squares
        )
        while len(self.components) < min(n_components, problem.n - 1):
            norm = np.linalg.norm(covariances)
            if not norm > tolerance:
                break
            weights = covariances / norm
            rotation = weights - sum(
                (c.loadings @ weights) * c.rotation for c in self.components
            )
            xtx_r = problem.xtx_times(rotation)
            sum_sq = float(rotation @ xtx_r)
            if not sum_sq > _NEGLIGIBLE_VARIANCE * problem.x_squares:
                break
            loading = float(rotation @ covariances) / sum_sq
            self.components.append(
                Component(weights, rotation, xtx_r / sum_sq, loading, sum_sq)
            )
            covariances = covariances - loading * xtx_r

    def calibration(self, n_components: int | None = None) -> Calibration:
        """Build a model from the first ``n_components`` components (all by default)."""
        n_components = n_components or self.n_components
        terms = (c.target_loading * c.rotation for c in self.components[:n_components])
        return self.problem.calibration(
            sum(terms, np.zeros_like(self.problem.xty)), n_components
        )

    def candidates(self) -> list[Calibration]:
        """Return one model for each component count from 1 to ``n_components``."""
        return [self.calibration(count) for count in range(1, self.n_components + 1)]

    def importance(self) -> np.ndarray | None:
        """Return variable importance in projection (VIP) scores, or None without components."""
        if not self.components:
            return None
        weights_sq = np.square([c.weights for c in self.components])
        gains = [c.gain for c in self.components]
        return np.sqrt(
            weights_sq.shape[1] * np.average(weights_sq, axis=0, weights=gains)
        )


def select_best_candidate(
    candidates: Sequence[Calibration], holdout: Moments | None
) -> Calibration:
    """Return the candidate with the lowest holdout RMSE, using the first on ties or no holdout."""
    if holdout is None:
        return candidates[0]
    return min(candidates, key=lambda model: model.errors(holdout).rmse)
