"""K-means centre initialization by clustering a small set of weighted points."""

import numpy as np

# Squared distance below which two points are treated as equal up to rounding error.
SAME_POINT_TOLERANCE = 1e-12

_RESTARTS = 40
_MAX_STEPS = 30


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre."""
    return np.argmin(np.square(centres).sum(axis=1) - 2 * (points @ centres.T), axis=1)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return row-wise squared distances between two matrices, or from a matrix to one point."""
    diffs = points - others
    return np.einsum("ij,ij->i", diffs, diffs)


def _compute_centroids(
    points: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    membership = (np.unique(labels)[:, None] == labels) * weights
    return membership @ points / membership.sum(axis=1, keepdims=True)


def _run_kmeans_once(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run k-means++ seeding followed by Lloyd's algorithm, and return the cost and labels."""
    seeds = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dists = squared_distances(points, points[seeds[0]])
    while len(seeds) < k and min_sq_dists.max() > SAME_POINT_TOLERANCE:
        sampling_weights = (
            weights * min_sq_dists * (min_sq_dists > SAME_POINT_TOLERANCE)
        )
        seeds.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        min_sq_dists = np.minimum(
            min_sq_dists, squared_distances(points, points[seeds[-1]])
        )

    labels = nearest_centre(points, points[seeds])
    for _ in range(_MAX_STEPS):
        centres = _compute_centroids(points, weights, labels)
        prev_labels = labels
        labels = nearest_centre(points, centres)
        if np.array_equal(labels, prev_labels):
            break
    return float(weights @ squared_distances(points, centres[labels])), labels


def initialize_centres(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Return up to ``k`` centres from the lowest-cost k-means restart."""
    # Projecting onto the points' span preserves all distances with far fewer dimensions.
    projected = np.linalg.qr(points.T, mode="r").T
    rng = np.random.default_rng(seed)
    runs = (_run_kmeans_once(projected, weights, k, rng) for _ in range(_RESTARTS))
    return _compute_centroids(points, weights, min(runs, key=lambda run: run[0])[1])
