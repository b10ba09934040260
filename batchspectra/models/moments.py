"""Summary statistics for sets of vectors, mergeable in any order.

``VarianceStats`` and ``Moments`` both store centred sums and merge using the pairwise update of
Chan, Golub and LeVeque (1979), so they are numerically stable over any number of rows, and a
constant column has a variance of exactly 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar, Self

import numpy as np

MIN_DEVIATION = 1e-9

_STRIP_ROWS = 128


def scaling_stds(deviations: np.ndarray) -> np.ndarray:
    """Return divisors for standardization. Constant columns use 1, so they standardize to zero."""
    return np.where(deviations < MIN_DEVIATION, 1.0, deviations)


def _centre(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    centred = block - block[0]
    shift = centred.mean(axis=0)
    centred -= shift
    return block[0] + shift, centred


def _merge_means(left, right) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the combined count and mean, and a row whose products correct for the mean shift."""
    n = left.n + right.n
    delta = right.mean - left.mean
    return (
        n,
        left.mean + delta * (right.n / n),
        delta[None] * np.sqrt(left.n * right.n / n),
    )


@dataclass(frozen=True)
class VarianceStats:
    """Count, mean and centred sum of squares of each column."""

    FAN_IN: ClassVar[int] = 4096

    n: int
    mean: np.ndarray
    sums: np.ndarray

    @staticmethod
    def products(centred: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->j", centred, centred)[None]

    @classmethod
    def of(cls, block: np.ndarray) -> Self:
        mean, centred = _centre(block)
        return cls(len(block), mean, cls.products(centred))

    def merge(self, other: Self) -> Self:
        n, mean, correction = _merge_means(self, other)
        return type(self)(n, mean, self.sums + other.sums + self.products(correction))

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations."""
        return np.sqrt(self.sums[0] / self.n)

    @property
    def nbytes(self) -> int:
        return self.mean.nbytes + self.sums.nbytes

    def to_bytes(self) -> bytes:
        return np.concatenate(
            [[self.n, len(self.mean)], self.mean, self.sums.ravel()]
        ).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        values = np.frombuffer(data)
        rows = values[2:].reshape(-1, int(values[1]))
        return cls(int(values[0]), rows[0], rows[1:])


class TargetCovarianceStats(VarianceStats):
    """``VarianceStats`` plus each column's cross-product with the target (the last column)."""

    @staticmethod
    def products(centred: np.ndarray) -> np.ndarray:
        return np.vstack([VarianceStats.products(centred), centred[:, -1] @ centred])

    def correlations(self) -> list[float | None]:
        """Return Pearson's r of each feature with the target, or None where either is constant."""
        *feature_stds, target_std = self.deviations
        return [
            (
                None
                if min(std, target_std) < MIN_DEVIATION
                else cross_sum / self.n / std / target_std
            )
            for std, cross_sum in zip(feature_stds, self.sums[1])
        ]


@dataclass(frozen=True)
class Moments:
    """Count, mean and scatter matrix (the centred cross-products) of all columns.

    The scatter matrix is the sum of ``triangle``, a packed symmetric matrix, and the cross-products
    of the rows in ``factors``. Rows are compacted into the triangle once they would use more memory
    than it does, so a summary is at most about the size of its input and has a fixed upper bound.
    """

    FAN_IN: ClassVar[int] = 16

    n: int
    mean: np.ndarray
    factors: tuple[np.ndarray, ...] = ()
    triangle: np.ndarray | None = None

    @classmethod
    def of(cls, block: np.ndarray) -> Self:
        mean, centred = _centre(block)
        return cls(len(block), mean, (centred,) if len(block) > 1 else ())._compact()

    def merge(self, other: Self) -> Self:
        n, mean, correction = _merge_means(self, other)
        triangles = [
            part.triangle for part in (self, other) if part.triangle is not None
        ]
        triangle = sum(triangles[1:], triangles[0]) if triangles else None
        return Moments(
            n, mean, (*self.factors, *other.factors, correction), triangle
        )._compact()

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Multiply the scatter matrix by a vector, or by each column of a matrix."""
        if self.triangle is None:
            return self._factor.T @ (self._factor @ vectors)
        return self._scatter @ vectors

    def sum_of_squares(self, weights: np.ndarray) -> float:
        """Return the centred sum of squares of the given linear combination of columns."""
        if self.triangle is None:
            return float(np.square(self._factor @ weights).sum())
        total = sum(np.square(factor @ weights).sum() for factor in self.factors)
        for start, end, strip in _iter_unpacked_strips(self.triangle, len(self.mean)):
            # The matrix is symmetric, so entries below the diagonal count twice.
            doubled = 2 * (strip @ weights[:end])
            total += weights[start:end] @ (
                doubled - strip.diagonal(start) * weights[start:end]
            )
        return max(float(total), 0.0)

    @property
    def deviations(self) -> np.ndarray:
        """Population standard deviations."""
        if self.triangle is None:
            return np.sqrt(np.square(self._factor).sum(axis=0) / self.n)
        return np.sqrt(self._scatter.diagonal() / self.n)

    def mapped(self, linear_map: Callable[[np.ndarray], np.ndarray]) -> Self:
        """Return the moments after applying ``linear_map``, which operates on blocks of rows."""
        mean = linear_map(self.mean[None])[0]
        if self.triangle is None:
            return Moments(self.n, mean, (linear_map(self._factor),))
        scatter = linear_map(linear_map(self._scatter).T)
        # Zero out columns whose variance the map cancels, since only rounding error remains.
        has_variance = scatter.diagonal() > 1e-14 * self._scatter.diagonal().max()
        return Moments(
            self.n, mean, (), _pack(scatter * np.outer(has_variance, has_variance))
        )

    @property
    def nbytes(self) -> int:
        triangle_nbytes = 0 if self.triangle is None else self.triangle.nbytes
        return (
            self.mean.nbytes
            + triangle_nbytes
            + sum(factor.nbytes for factor in self.factors)
        )

    def to_bytes(self) -> bytes:
        is_packed = self.triangle is not None
        body = self._folded().triangle if is_packed else self._factor.ravel()
        return b"".join(
            [np.concatenate([[self.n, len(self.mean), is_packed], self.mean]), body]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        values = np.frombuffer(data)
        n, width, is_packed = map(int, values[:3])
        mean = values[3 : 3 + width]
        body = values[3 + width :]
        return (
            cls(n, mean, (), body)
            if is_packed
            else cls(n, mean, (body.reshape(-1, width),))
        )

    @cached_property
    def _factor(self) -> np.ndarray:
        if len(self.factors) == 1:
            return self.factors[0]
        return np.vstack([np.empty((0, len(self.mean))), *self.factors])

    @cached_property
    def _scatter(self) -> np.ndarray:
        matrix = np.empty((len(self.mean),) * 2)
        for start, end, strip in _iter_unpacked_strips(self.triangle, len(self.mean)):
            if self.factors:
                strip += self._factor[:, start:end].T @ self._factor[:, :end]
            _, mask = _strip_layout(start, end)
            matrix[start:end, :end][mask] = matrix.T[start:end, :end][mask] = strip[
                mask
            ]
        return matrix

    def _folded(self) -> Self:
        if not self.factors:
            return self
        width, rows = len(self.mean), self._factor
        triangle = np.empty(width * (width + 1) // 2)
        for start, end in _iter_strip_bounds(width):
            packed_slice, mask = _strip_layout(start, end)
            triangle[packed_slice] = (rows[:, start:end].T @ rows[:, :end])[mask]
        if self.triangle is not None:
            triangle += self.triangle
        return Moments(self.n, self.mean, (), triangle)

    def _compact(self) -> Self:
        return (
            self._folded() if 2 * sum(map(len, self.factors)) > len(self.mean) else self
        )


def _pack(symmetric: np.ndarray) -> np.ndarray:
    return symmetric[np.tri(len(symmetric), dtype=bool)]


def _iter_strip_bounds(width: int) -> Iterator[tuple[int, int]]:
    """Yield the row range of each matrix strip. Processing strips avoids a full-size temporary."""
    return (
        (start, min(start + _STRIP_ROWS, width))
        for start in range(0, width, _STRIP_ROWS)
    )


def _strip_layout(start: int, end: int) -> tuple[slice, np.ndarray]:
    """Return a strip's packed slice and the lower-triangular mask of its first ``end`` columns."""
    packed_slice = slice(start * (start + 1) // 2, end * (end + 1) // 2)
    return packed_slice, np.tri(end - start, end, start, dtype=bool)


def _iter_unpacked_strips(
    triangle: np.ndarray, width: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each strip's bounds and first ``end`` columns, with zeros above the diagonal."""
    for start, end in _iter_strip_bounds(width):
        packed_slice, mask = _strip_layout(start, end)
        strip = np.zeros(mask.shape)
        strip[mask] = triangle[packed_slice]
        yield start, end, strip
