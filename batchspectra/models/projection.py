"""Linear projections: principal component analysis and two-class linear discriminant analysis."""

import math

import numpy as np

from batchspectra.models.moments import MIN_DEVIATION, Moments, scaling_stds

_NEGLIGIBLE_VARIANCE_RATIO = 1e-12
_TIE_TOLERANCE = 1e-9


def principal_axes(moments: Moments, n_axes: int) -> np.ndarray:
    """Return the leading unit eigenvectors of the standardized features' covariance, as columns.

    Signs are chosen so that each axis's first entry of greatest magnitude is positive. Axes with
    negligible variance are set to zero.
    """
    stds = moments.deviations
    scale = (stds >= MIN_DEVIATION) / scaling_stds(stds)
    variances, axes = np.linalg.eigh(moments.times(np.diag(scale)) * scale[:, None])
    variances = variances[::-1][:n_axes]
    axes = axes[:, ::-1][:, :n_axes]

    magnitudes = np.abs(axes)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=0) * (1 - _TIE_TOLERANCE), axis=0
    )
    signs = np.sign(axes[max_indices, np.arange(axes.shape[1])])
    return axes * signs * (variances > _NEGLIGIBLE_VARIANCE_RATIO * variances[0])


def fit_linear_discriminant(
    negative: Moments, positive: Moments, ridge: float
) -> tuple[np.ndarray, float]:
    """Fit a linear discriminant and return the weights and offset of the positive-class log odds.

    The pooled covariance is regularized by adding ``ridge`` times its mean variance to the
    diagonal, which keeps the direction stable when a class has very few rows.
    """
    identity = np.eye(len(positive.mean))
    delta = positive.mean - negative.mean
    pooled_cov = (negative.times(identity) + positive.times(identity)) / (
        negative.n + positive.n
    )
    mean_variance = (np.trace(pooled_cov) + _TIE_TOLERANCE * (delta @ delta)) / len(
        delta
    ) or 1.0
    weights = np.linalg.solve(pooled_cov + ridge * mean_variance * identity, delta)
    midpoint = (positive.mean + negative.mean) / 2
    return weights, math.log(positive.n / negative.n) - float(weights @ midpoint)
