"""Space-filling curves that map each spectrum to a locality-preserving integer key."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from batchspectra.models.moments import Moments, scaling_stds

CURVE_BITS = 40

_N_AXES = 16


@dataclass(frozen=True)
class ZOrderCurves:
    """Randomly shifted Z-order curves over the leading principal components.

    A single curve separates some nearby points at cell boundaries, but curves with different shifts
    rarely separate the same pair (Zhang, Li and Jestes, 2012).
    """

    centre: np.ndarray
    axes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def through(cls, moments: Moments) -> Self:
        """Build curves along the principal axes computed from ``moments``."""
        variances, axes = np.linalg.eigh(
            moments.times(np.eye(len(moments.mean))) / moments.n
        )
        return cls(
            moments.mean, axes[:, -_N_AXES:], np.sqrt(variances[-_N_AXES:].clip(0))
        )

    def positions(self, points: np.ndarray, n_curves: int, seed: int) -> np.ndarray:
        """Return each point's Z-value on each curve."""
        scores = ((points - self.centre) @ self.axes / scaling_stds(self.spreads)).T
        rng = np.random.default_rng(seed)
        z_values = np.zeros((n_curves, len(points)), np.int64)
        for curve_values in z_values:
            shift = rng.normal(scale=0.5, size=(len(scores), 1))
            unit_coords = 0.5 + np.arctan(scores - shift) / np.pi
            widths = self.spreads * rng.uniform(0.8, 1.25, len(scores))
            # Each bit bisects the current cell along its widest axis.
            for _ in range(CURVE_BITS):
                axis = widths.argmax()
                widths[axis] /= 2
                in_upper_half = unit_coords[axis] >= 0.5
                unit_coords[axis] = 2 * unit_coords[axis] - in_upper_half
                curve_values[:] = 2 * curve_values + in_upper_half
        return z_values.T
