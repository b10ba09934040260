"""Set similarity join using pivot-based Voronoi partitioning under Jaccard distance."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from batchspectra.llm import arrays

N_PIVOTS = 8
# Widens the replication windows so that rounding errors never exclude a point.
_MARGIN = 1e-9


class Sets:
    """Non-empty token sets stored in one flat array, with token ids starting at 0."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self.tokens = tokens
        self.sizes = sizes
        self.offsets = arrays.lengths_to_offsets(sizes)

    @classmethod
    def of_hashes(cls, hashes: np.ndarray, sizes: np.ndarray) -> "Sets":
        return cls(np.unique(hashes, return_inverse=True)[1], sizes)

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(self.tokens[arrays.ranges(self.offsets[indices], sizes)], sizes)

    def overlaps(self, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes of each pivot (rows) with each set (columns)."""
        intersections = np.empty((len(pivots), len(self.sizes)), np.int64)
        for row, pivot in enumerate(pivots):
            in_pivot = np.zeros(self.tokens.max() + 1, np.int32)
            in_pivot[self.tokens[self.offsets[pivot] : self.offsets[pivot + 1]]] = 1
            intersections[row] = np.add.reduceat(
                in_pivot[self.tokens], self.offsets[:-1]
            )
        return intersections, self.sizes[pivots, None] + self.sizes - intersections


def meets_threshold(
    intersections: np.ndarray, unions: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether Jaccard similarity meets the threshold, using exact integer arithmetic."""
    return intersections * threshold.denominator >= unions * threshold.numerator


def cells(distances: np.ndarray, pivots: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return a cell-by-point membership mask, given a pivot-by-point distance matrix.

    Each point is assigned to its nearest pivot's cell, or to an extra outer cell if no pivot is
    close. It is also replicated to each later cell whose window contains it. The windows follow from
    the triangle inequality: if x is assigned to pivot p and a point within r of x is assigned to q,
    then d(x, q) <= d(x, p) + 2r. Every matching pair therefore shares a cell.

    A pivot within 2r of an earlier one gets no cell, since its window would cover everything.
    """
    radius = float(1 - threshold) + _MARGIN
    outer_cutoff = (1 + radius) / 2
    centres = []
    for row, pivot in enumerate(pivots):
        if np.all(distances[centres, pivot] > 2 * radius):
            centres.append(row)
    centre_distances = np.full(distances.shape, np.inf)
    centre_distances[centres] = distances[centres]

    min_distances = centre_distances.min(axis=0)
    cell_ids = np.where(
        min_distances <= outer_cutoff, centre_distances.argmin(axis=0), len(pivots)
    )
    in_window = centre_distances <= np.minimum(
        min_distances + 2 * radius, outer_cutoff + radius
    )
    in_inner_cell = in_window & (np.arange(len(pivots))[:, None] >= cell_ids)
    return np.vstack([in_inner_cell, min_distances > outer_cutoff - radius])


def join_region(
    sets: Sets, threshold: Fraction, components: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield matching pairs as arrays of left index, right index, intersection size and union size.

    The first few sets serve as pivots and are compared with every other set. The remaining sets are
    partitioned into cells, and each cell is joined in the same way.

    If ``components`` labels the known connected components, only pairs that merge two components
    are yielded. A cluster of near-duplicates then takes one pass instead of an all-pairs comparison.
    """
    pending = [np.arange(len(sets.sizes))]
    while pending:
        members = pending.pop()
        pivots = _choose_pivots(members, components)
        if not len(pivots):
            continue
        intersections, unions = sets.take(members).overlaps(pivots)
        is_remaining = np.ones(len(members), bool)
        for row, pivot in enumerate(pivots):
            is_remaining[pivot] = False
            matches = np.flatnonzero(
                is_remaining
                & meets_threshold(intersections[row], unions[row], threshold)
            )
            if components is not None:
                matches = matches[
                    _merge_classes(components, members[pivot], members[matches])
                ]
            endpoints = np.full(len(matches), members[pivot]), members[matches]
            yield *endpoints, intersections[row, matches], unions[row, matches]
        if is_remaining.sum() > 1:
            cell_masks = (
                cells(1 - intersections / unions, pivots, threshold) & is_remaining
            )
            reduces_pairs = np.square(cell_masks.sum(axis=1)).sum() < np.square(
                is_remaining.sum()
            )
            pending += [
                members[mask]
                for mask in (cell_masks if reduces_pairs else [is_remaining])
            ]


def _choose_pivots(members: np.ndarray, components: np.ndarray | None) -> np.ndarray:
    """Select the first members with pairs left to compare, ignoring pairs within one component."""
    if components is not None and len(members) > 1:
        labels, sizes = np.unique(components[members], return_counts=True)
        if sizes.max() > 1:
            return np.flatnonzero(components[members] != labels[sizes.argmax()])[
                :N_PIVOTS
            ]
    return np.arange(min(len(members) - 1, N_PIVOTS))


def _merge_classes(
    components: np.ndarray, pivot: int, matches: np.ndarray
) -> np.ndarray:
    """Merge the matches' components into the pivot's in place; return one match index per merge."""
    labels, first_indices = np.unique(components[matches], return_index=True)
    is_new = labels != components[pivot]
    components[arrays.find(labels, components) >= 0] = components[pivot]
    return first_indices[is_new]
