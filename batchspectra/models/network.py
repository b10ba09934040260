"""A non-linear regressor: one hidden layer of random tanh units over PLS scores.

This is an extreme learning machine (Huang, Zhu and Siew, 2006): only the output weights are fitted.
That is a linear problem, so like PLS it needs only moments, and training takes two passes over the
spectra.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np

from batchspectra.functions.filters import STANDARD_PREPROCESSING, Preprocessing
from batchspectra.models.moments import Moments
from batchspectra.models.pls import PlsFit
from batchspectra.schemas import CHANNELS

# Scale of a hidden unit's input. tanh is mildly non-linear for normal spectra and saturates for
# faulty ones.
_INPUT_SCALE = 0.5


@dataclass(frozen=True, eq=False)
class Network:
    """Predicts ``intercept + tanh(features @ weights + offsets) @ coefs``."""

    weights: np.ndarray
    offsets: np.ndarray
    coefs: np.ndarray
    intercept: float = 0.0
    preprocessing: Preprocessing = STANDARD_PREPROCESSING
    channels: Sequence[int] = tuple(CHANNELS)

    @classmethod
    def over(cls, fit: PlsFit, n_units: int, seed: int) -> Self:
        """Build an untrained network from random projections of a PLS fit's standardized scores."""
        rng = np.random.default_rng(seed)
        linear_model = fit.calibration()
        weights = np.zeros((len(linear_model.means), n_units))
        for component in fit.components:
            scale = np.sqrt(
                component.score_squares / linear_model.n_rows * len(fit.components)
            )
            score_weights = rng.normal(0, _INPUT_SCALE / scale, n_units)
            weights += np.outer(component.rotation / linear_model.stds, score_weights)
        offsets = rng.normal(0, _INPUT_SCALE, n_units) - linear_model.means @ weights
        return cls(weights, offsets, np.zeros(n_units))

    def units(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(features @ self.weights + self.offsets)

    def trained(self, moments: Moments, ridge: float) -> Self:
        """Return a copy fitted by ridge regression on the moments of its activations and target."""
        scatter = moments.times(np.eye(len(moments.mean)))
        penalty = ridge * moments.n * np.eye(len(self.coefs))
        coefs = np.linalg.solve(scatter[:-1, :-1] + penalty, scatter[:-1, -1])
        intercept = float(moments.mean[-1] - coefs @ moments.mean[:-1])
        return replace(self, coefs=coefs, intercept=intercept)

    def raw_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        weights = np.ascontiguousarray(self.preprocessing.raw_weights(self.weights).T)
        offsets = self.offsets
        coefs = self.coefs
        intercept = self.intercept

        def score(spectra: np.ndarray) -> np.ndarray:
            # Unlike matmul, einsum gives a row the same result at any position in the block.
            activations = np.tanh(np.einsum("ij,kj->ik", spectra, weights) + offsets)
            return np.einsum("ik,k->i", activations, coefs) + intercept

        return score
