"""Linear calibration model and the standardized regression problem used to fit it."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np

from batchspectra.functions.filters import STANDARD_PREPROCESSING, Preprocessing
from batchspectra.models.moments import MIN_DEVIATION, Moments, scaling_stds
from batchspectra.schemas import CHANNELS


class Estimator(Protocol):
    """The interface a fitted model must implement to be used for scoring."""

    channels: Sequence[int]

    def raw_scorer(self) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function mapping a batch of raw spectra over ``channels`` to predictions."""


class ErrorMetrics(NamedTuple):
    """The mean and root mean square of the prediction errors (predicted minus measured)."""

    bias: float
    rmse: float


class RawScorer(NamedTuple):
    """Scores each raw spectrum with one dot product; the weights include filtering and scaling."""

    weights: np.ndarray
    offset: float

    def __call__(self, spectra: np.ndarray) -> np.ndarray:
        # Unlike matmul, einsum gives a row the same result regardless of its position in the batch.
        return np.einsum("ij,j->i", spectra, self.weights) + self.offset


@dataclass(frozen=True, eq=False)
class Calibration:
    """Predicts ``intercept + sum(coefs * (features - means) / stds)``; a zero std counts as 1."""

    means: np.ndarray
    stds: np.ndarray
    coefs: np.ndarray
    intercept: float
    n_components: int | None = None
    n_rows: int | None = None
    model_id: int = 1
    preprocessing: Preprocessing = STANDARD_PREPROCESSING
    channels: Sequence[int] = tuple(CHANNELS)

    def standardize(self, features: np.ndarray) -> np.ndarray:
        return (features - self.means) / self._divisors()

    def raw_scorer(self) -> RawScorer:
        weights = self.coefs / self._divisors()
        offset = self.intercept - float(weights @ self.means)
        return RawScorer(self.preprocessing.raw_weights(weights), offset)

    def errors(self, moments: Moments) -> ErrorMetrics:
        """Compute bias and RMSE on a dataset using only the moments of its features and target."""
        bias = (
            self.intercept
            + float(self.coefs @ self.standardize(moments.mean[:-1]))
            - moments.mean[-1]
        )
        error_variance = (
            moments.sum_of_squares(np.append(self.coefs / self._divisors(), -1.0))
            / moments.n
        )
        return ErrorMetrics(float(bias), math.sqrt(error_variance + bias * bias))

    def _divisors(self) -> np.ndarray:
        return np.where(self.stds == 0, 1.0, self.stds)


class Regression:
    """Standardized features ``X`` and a centred target ``y``, represented by their moments.

    The target is the last column of ``moments``.
    """

    def __init__(self, moments: Moments):
        deviations = moments.deviations
        has_variance = deviations[:-1] >= MIN_DEVIATION
        self._moments = moments
        self.n = moments.n
        self.stds = scaling_stds(deviations[:-1])
        self._scale = has_variance / self.stds
        self.x_squares = float(self.n * has_variance.sum())
        self.y_squares = float(self.n * deviations[-1] ** 2)
        self.xty = (
            moments.times(np.append(np.zeros_like(self.stds), 1.0))[:-1] * self._scale
        )

    def xtx_times(self, vector: np.ndarray) -> np.ndarray:
        return (
            self._moments.times(np.append(vector * self._scale, 0.0))[:-1] * self._scale
        )

    def calibration(
        self, coefs: np.ndarray, n_components: int | None = None
    ) -> Calibration:
        mean = self._moments.mean
        return Calibration(
            mean[:-1], self.stds, coefs, float(mean[-1]), n_components, self.n
        )
