"""Linear filters for a matrix of spectra, one spectrum per row.

Every filter preserves the spectrum's length. Boundaries are padded with the nearest edge value.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_TILE_SIZE = 96


def _half_width(size: int) -> int:
    if size < 1 or size % 2 == 0:
        raise ValueError(
            f"filter windows and gaps must be odd and positive, not {size}"
        )
    return size // 2


def remove_baseline(spectra: np.ndarray) -> np.ndarray:
    """Subtract the linear baseline through each spectrum's two endpoints."""
    ramp = np.linspace(0.0, 1.0, spectra.shape[1])
    baselines = spectra[:, [0, -1]] @ np.stack([1.0 - ramp, ramp])
    return np.subtract(spectra, baselines, out=baselines)


def savgol_kernels(window: int = 15, polynomial_order: int = 2) -> list[np.ndarray]:
    """Build the Savitzky-Golay smoothing kernel (centre value of a least-squares polynomial)."""
    half_width = _half_width(window)
    if not 0 <= polynomial_order < window:
        raise ValueError(
            f"a window of {window} is too short for order {polynomial_order}"
        )
    offsets = np.arange(-half_width, half_width + 1) / max(half_width, 1)
    return [
        np.linalg.pinv(np.vander(offsets, polynomial_order + 1, increasing=True))[0]
    ]


def norris_williams_kernels(window: int = 15, gap: int = 3) -> list[np.ndarray]:
    """Build the Norris-Williams first-derivative kernels: moving average, then gap difference."""
    average = np.full(2 * _half_width(window) + 1, 1.0 / window)
    if _half_width(gap) == 0:
        raise ValueError("a gap must span at least 3 channels")
    difference = np.zeros(gap)
    difference[[0, -1]] = -1.0 / gap, 1.0 / gap
    return [average, difference]


def apply_kernels(spectra: np.ndarray, kernels: Sequence[np.ndarray]) -> np.ndarray:
    """Apply the kernels in order to every spectrum.

    The kernels are fused into one small band matrix, which is then multiplied with overlapping
    tiles of the input. This is several times faster than sequential convolutions.
    """
    n_channels = spectra.shape[1]
    radius = sum(len(kernel) // 2 for kernel in kernels)
    tile_width = min(n_channels, _TILE_SIZE + 2 * radius)

    band = np.eye(tile_width)
    for kernel in kernels:
        padded = np.pad(band, [(0, 0), (len(kernel) // 2,) * 2], mode="edge")
        band = (
            np.lib.stride_tricks.sliding_window_view(padded, len(kernel), axis=1)
            @ kernel
        )

    filtered = np.empty(spectra.shape)
    for start in [
        *range(0, n_channels - tile_width, _TILE_SIZE),
        n_channels - tile_width,
    ]:
        low = 0 if start == 0 else radius
        high = tile_width if start + tile_width == n_channels else tile_width - radius
        tile = spectra[:, start : start + tile_width]
        np.matmul(tile, band[:, low:high], out=filtered[:, start + low : start + high])
    return filtered


@dataclass(frozen=True)
class Preprocessing:
    """Transform raw spectra into features: baseline removal, smoothing, then gap derivative."""

    smooth_window: int = 15
    polynomial_order: int = 2
    derivative_window: int = 15
    gap: int = 3

    def __call__(self, spectra: np.ndarray) -> np.ndarray:
        smoothing = savgol_kernels(self.smooth_window, self.polynomial_order)
        derivative = norris_williams_kernels(self.derivative_window, self.gap)
        return apply_kernels(remove_baseline(spectra), smoothing + derivative)

    def raw_weights(self, feature_weights: np.ndarray) -> np.ndarray:
        """Convert ``feature_weights`` to equivalent weights on the raw spectrum.

        Every stage is linear, so a linear model can score spectra without filtering them.
        """
        return self(np.eye(len(feature_weights))) @ feature_weights


STANDARD_PREPROCESSING = Preprocessing()
