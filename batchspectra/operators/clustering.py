"""K-means over standardized spectra, with results independent of partitioning and row order.

A few faulty readouts can account for most of the variance, so a single random initialization often
converges to a poor local optimum. Instead, k-means|| (Bahmani et al., 2012) samples many candidate
centroids from the whole table, and each row is assigned to the Voronoi cell of its nearest
candidate. The cost over all rows of clustering those cells depends only on their means and sizes.
Many initializations are compared by that cost, and the best is refined with Lloyd's algorithm.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import column_to_numpy
from batchspectra.models.kmeans import (
    SAME_POINT_TOLERANCE,
    nearest_centre,
    squared_distances,
    initialize_centres,
)
from batchspectra.models.moments import VarianceStats, scaling_stds
from batchspectra.operators.channels import fit_scaler
from batchspectra.operators.spectra import (
    filter_complete_spectra,
    features_of,
    collect_top_spectra,
    map_spectra,
)
from batchspectra.operators.summaries import summarize
from batchspectra.schemas import N_CHANNELS
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.scratch import stage

PointExtractor = Callable[[pa.RecordBatch | pa.Table], np.ndarray]

_INIT_ROUNDS = 3
_MAX_ITERATIONS = 100


def cluster_spectra(
    spectra: DataFrame,
    k: int = 4,
    oversampling: int = 64,
    tolerance: float = 0.015,
    seed: int = 1,
) -> DataFrame:
    """Return each complete spectrum's ``cluster_no`` and ``distance`` from that cluster's mean.

    Clusters are numbered in order of their lowest id. ``tolerance`` is the maximum fraction of rows
    that may be closer to another cluster's mean. Each initialization round samples
    ``oversampling`` rows.
    """
    complete_df = filter_complete_spectra(spectra)
    scaler = fit_scaler(complete_df)
    if scaler is None:
        schema = "id long, batch_number long, cluster_no int, distance double"
        return create_empty_df(spectra.sparkSession, schema)
    mean = scaler.mean
    stds = scaling_stds(scaler.deviations)

    def get_points(block: pa.RecordBatch | pa.Table) -> np.ndarray:
        return (features_of(block) - mean) / stds

    cells = _summarize_clusters(
        complete_df,
        get_points,
        _sample_initial_centroids(complete_df, get_points, oversampling, seed),
    )
    sizes = np.array([cell.n for cell in cells], float)
    initial_centroids = initialize_centres(
        np.array([cell.mean for cell in cells]), sizes, k, seed
    )
    centroids, means = _refine_centroids(
        complete_df, get_points, initial_centroids, k, tolerance * scaler.n
    )

    assignments = stage(_assign_clusters(complete_df, get_points, centroids, means))
    min_ids = assignments.groupBy("label").agg(F.min("id").alias("id")).collect()
    labels = [row.label for row in sorted(min_ids, key=lambda row: row.id)]
    cluster_no = F.array_position(F.lit(labels), F.col("label")).cast("int")
    return assignments.select(
        "id", "batch_number", cluster_no.alias("cluster_no"), "distance"
    )


def _sample_initial_centroids(
    df: DataFrame, get_points: PointExtractor, n_per_round: int, seed: int
) -> np.ndarray:
    """Sample candidate centroids in rounds, starting from the global mean.

    Rows are weighted by their squared distance from the nearest existing candidate.
    """
    candidates = np.zeros((1, N_CHANNELS))
    for round_index in range(_INIT_ROUNDS):
        row_hash = F.xxhash64(F.lit(seed), F.lit(round_index), "id")
        uniform = (F.shiftrightunsigned(row_hash, 11) + 1) / 2.0**53
        scored_df = _assign_clusters(df, get_points, candidates, candidates)
        scored_df = scored_df.withColumn("score", F.col("distance") ** 2 / uniform)
        sample = collect_top_spectra(df, scored_df, n_per_round)
        candidates = np.vstack([candidates, get_points(sample)])
    return candidates


def _summarize_clusters(
    df: DataFrame, get_points: PointExtractor, centroids: np.ndarray
) -> list[VarianceStats]:
    """Compute the count and mean of the rows nearest to each centroid."""

    def assign_labels(points: np.ndarray) -> list[np.ndarray]:
        return [nearest_centre(points, centroids)]

    cells = summarize(
        df.select("intensities"), VarianceStats, get_points, ["cell"], assign_labels
    )
    return list(cells.collect(max_groups=len(centroids)).values())


def _assign_clusters(
    df: DataFrame, get_points: PointExtractor, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Label each row with its nearest centroid and its distance from the corresponding mean."""

    def compute_labels_and_distances(block: pa.RecordBatch) -> list[np.ndarray]:
        points = get_points(block)
        labels = nearest_centre(points, centroids)
        return [
            labels.astype(np.int32),
            np.sqrt(squared_distances(points, means[labels])),
        ]

    output_schema = "label int, distance double"
    return map_spectra(
        df, ["id", "batch_number"], output_schema, compute_labels_and_distances
    )


def _run_lloyd_iteration(
    df: DataFrame,
    get_points: PointExtractor,
    centroids: np.ndarray,
    prev_centroids: np.ndarray,
) -> tuple[np.ndarray, int]:
    """Return non-empty cluster means and the number of rows reassigned since ``prev_centroids``."""

    def assign_labels(points: np.ndarray) -> list[np.ndarray]:
        labels = nearest_centre(points, centroids)
        return [labels, labels != nearest_centre(points, prev_centroids)]

    partials = summarize(
        df.select("intensities"),
        VarianceStats,
        get_points,
        ["label", "moved"],
        assign_labels,
    )
    clusters: dict[int, VarianceStats] = {}
    n_reassigned = 0
    for (label, is_reassigned), stats in partials.collect(
        max_groups=2 * len(centroids)
    ).items():
        clusters[label] = clusters[label].merge(stats) if label in clusters else stats
        n_reassigned += is_reassigned * stats.n
    return np.array([cluster.mean for cluster in clusters.values()]), n_reassigned


def _refine_centroids(
    df: DataFrame,
    get_points: PointExtractor,
    centroids: np.ndarray,
    k: int,
    max_reassigned: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the centroids and exact cluster means."""
    means, _ = _run_lloyd_iteration(df, get_points, centroids, centroids)
    for _ in range(_MAX_ITERATIONS):
        if len(means) < k:
            # Start a new cluster at the farthest row, unless every row equals its cluster mean.
            scored_df = _assign_clusters(
                df, get_points, means, means
            ).withColumnRenamed("distance", "score")
            farthest_row = collect_top_spectra(df, scored_df, 1)
            if column_to_numpy(farthest_row, "score")[0] ** 2 <= SAME_POINT_TOLERANCE:
                return means, means
            centroids = np.vstack([means, get_points(farthest_row)])
            means, _ = _run_lloyd_iteration(df, get_points, centroids, centroids)
            continue
        next_means, n_reassigned = _run_lloyd_iteration(
            df, get_points, means, centroids
        )
        if n_reassigned <= max_reassigned:
            return centroids, means
        centroids, means = means, next_means
    raise ArithmeticError(f"the clusters did not settle in {_MAX_ITERATIONS} passes")
