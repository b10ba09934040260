"""Approximate nearest-neighbour search between spectra of different batches.

Spectra are sorted along several space-filling curves, and each curve is split into cells with a
fixed number of candidates. Each spectrum is compared only within its cell on each curve, so the
cost is linear in the table size. Reported distances are always exact. Ground-truth neighbours for a
sample of probe spectra are computed in one pass, and curves are added until the search meets the
accuracy target on that sample.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchspectra.functions.blocks import in_blocks, column_to_numpy
from batchspectra.functions.scalars import finite_or_null
from batchspectra.models.curves import CURVE_BITS, ZOrderCurves
from batchspectra.models.kmeans import SAME_POINT_TOLERANCE, squared_distances
from batchspectra.models.moments import Moments
from batchspectra.operators.channels import fit_scaler
from batchspectra.operators.ordered import (
    group_sum,
    with_running_aggregates,
    cumulative_frame,
    cumulative_sum,
    with_trailing_window,
    with_chunks,
)
from batchspectra.operators.spectra import (
    TARGET,
    filter_complete_spectra,
    features_of,
    collect_top_spectra,
    map_spectra,
)
from batchspectra.operators.summaries import summarize
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.scratch import stage

_MATCHES_SCHEMA = (
    "id long, neighbor_id long, distance double, neighbor_concentration double"
)
# A neighbour counts towards recall if it is within this multiple of the true distance at its rank.
MAX_DISTANCE_RATIO = 1.2
_MAX_ROUNDS = 16
# The rows farthest from the mean are mostly faulty readouts, so exclude them when fitting curves.
_INLIER_FRACTION = 0.9

# Low bits of the sort key, used as a salt to spread identical spectra across chunks. The key must
# remain exactly representable as a double, because chunk boundaries are computed on doubles.
_SALT_BITS = 53 - CURVE_BITS


def find_similar_spectra(
    spectra: DataFrame,
    k: int = 5,
    min_recall: float = 0.98,
    n_probes: int = 512,
    n_curves: int = 3,
    cell_size: int = 1536,
    seed: int = 1,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbours in other batches for each complete spectrum.

    If fewer than ``k`` exist, all are returned. Each round searches ``n_curves`` curves, until the
    recall (within ``MAX_DISTANCE_RATIO``) on ``n_probes`` random spectra reaches ``min_recall``.
    The defaults keep full-table recall several standard errors above 95%, at any table size.
    Raises ``ArithmeticError`` if the target is not met within the round limit.
    """
    if cell_size < k * (k + 1):
        raise ValueError(f"cells of {cell_size} cannot be sure to hold {k} neighbours")
    complete_df = filter_complete_spectra(spectra).select(
        "id",
        "batch_number",
        "intensities",
        finite_or_null(TARGET).alias("concentration"),
    )
    top_k_df = _nearest(create_empty_df(spectra.sparkSession, _MATCHES_SCHEMA), k)
    if not (feature_stats := fit_scaler(complete_df)):
        return top_k_df
    curves = _fit_curves(complete_df, feature_stats.mean)
    exact_df = _compute_exact_distances(complete_df, n_probes, k, seed)
    for round_index in range(_MAX_ROUNDS):
        sort_keys_df = stage(
            _compute_sort_keys(complete_df, curves, n_curves, seed + round_index)
        )
        matches_df = (
            complete_df.join(
                stage(
                    _assign_search_cells(sort_keys_df, feature_stats.n, k, cell_size)
                ),
                "id",
            )
            .groupBy("curve", "cell", "part")
            .applyInArrow(lambda cell: _search_cell(cell, k), _MATCHES_SCHEMA)
        )
        top_k_df = stage(
            _nearest(matches_df.unionByName(top_k_df.drop("neighbor_rank")), k)
        )
        is_close = (
            F.col("distance") <= MAX_DISTANCE_RATIO * F.col("true_distance") + 1e-9
        )
        probe_matches_df = top_k_df.join(F.broadcast(exact_df), ["id", "neighbor_rank"])
        (recall,) = probe_matches_df.agg(F.avg(is_close.cast("int"))).first()
        if recall is None or recall >= min_recall:
            return top_k_df
    raise ArithmeticError(
        f"only {recall:.1%} of the neighbours are close enough; use larger cells"
    )


def _nearest(matches_df: DataFrame, k: int) -> DataFrame:
    distance_window = Window.partitionBy("id").orderBy("distance", "neighbor_id")
    return (
        matches_df.dropDuplicates(["id", "neighbor_id"])
        .withColumn("neighbor_rank", F.row_number().over(distance_window))
        .where(F.col("neighbor_rank") <= k)
        .select(
            "id", "neighbor_rank", "neighbor_id", "distance", "neighbor_concentration"
        )
    )


def _fit_curves(df: DataFrame, mean: np.ndarray) -> ZOrderCurves:
    """Fit Z-order curves to the moments of the inlier rows."""

    def compute_squared_distances(block: pa.RecordBatch) -> list[np.ndarray]:
        return [squared_distances(features_of(block), mean)]

    distances_df = map_spectra(df, [], "remoteness double", compute_squared_distances)
    (threshold,) = distances_df.approxQuantile("remoteness", [_INLIER_FRACTION], 0.001)

    def extract_inliers(block: pa.RecordBatch) -> np.ndarray:
        points = features_of(block)
        return points[
            squared_distances(points, mean)
            <= threshold * (1 + 1e-9) + SAME_POINT_TOLERANCE
        ]

    return ZOrderCurves.through(
        summarize(df.select("intensities"), Moments, extract_inliers).total()
    )


def _compute_exact_distances(
    df: DataFrame, n_probes: int, k: int, seed: int
) -> DataFrame:
    """Compute ``id, neighbor_rank, true_distance`` for random probes by brute-force search."""
    random_scores_df = df.select("id", F.xxhash64(F.lit(seed), "id").alias("score"))
    sample = collect_top_spectra(df, random_scores_df, n_probes)
    probes = features_of(sample)
    probe_ids = column_to_numpy(sample, "id")
    probe_batches = column_to_numpy(sample, "batch_number")[:, None]

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k_sq_distances = np.full((len(probes), k), np.inf)
        for block in in_blocks(batches):
            points, is_same_batch = features_of(
                block
            ), probe_batches == column_to_numpy(block, "batch_number")
            ranking_scores = squared_distances(points, 0.0) - 2 * (probes @ points.T)
            top_k_indices = np.argsort(np.where(is_same_batch, np.inf, ranking_scores))[
                :, :k
            ]
            sq_distances = np.column_stack(
                [squared_distances(probes, points[idx]) for idx in top_k_indices.T]
            )
            sq_distances[np.take_along_axis(is_same_batch, top_k_indices, axis=1)] = (
                np.inf
            )
            top_k_sq_distances = np.sort(np.hstack([top_k_sq_distances, sq_distances]))[
                :, :k
            ]
        yield pa.record_batch(
            {
                "id": probe_ids.repeat(k),
                "true_distance": np.sqrt(top_k_sq_distances).ravel(),
            }
        )

    distances_df = df.mapInArrow(search_partition, "id long, true_distance double")
    rank = F.row_number().over(Window.partitionBy("id").orderBy("true_distance"))
    return stage(
        distances_df.withColumn("neighbor_rank", rank).where(
            F.col("neighbor_rank") <= k
        )
    )


def _compute_sort_keys(
    df: DataFrame, curves: ZOrderCurves, n_curves: int, seed: int
) -> DataFrame:
    positions_df = map_spectra(
        df,
        ["id", "batch_number"],
        "positions array<long>",
        lambda block: [curves.positions(features_of(block), n_curves, seed)],
    )
    salt = F.shiftrightunsigned(F.xxhash64("curve", "id"), 64 - _SALT_BITS)
    key = F.shiftleft("position", _SALT_BITS) + salt
    return positions_df.select(
        "id", "batch_number", F.posexplode("positions").alias("curve", "position")
    ).select("id", "batch_number", "curve", key.alias("key"))


def _assign_search_cells(
    sort_keys_df: DataFrame, n_rows: int, k: int, cell_size: int
) -> DataFrame:
    """Assign each id a search cell on each curve and flag whether it is a neighbour candidate.

    A large batch can form a long consecutive run on a curve. Rows far into such a run are not
    candidates on that curve, so every cell is wide enough to contain ``k`` rows from other batches.
    Those rows are still used as queries: they are split into partitions of bounded size, and the
    cell's candidates are replicated to each.
    """
    order_by = ["key", "id"]
    run_limit = cell_size // k - 1

    def flag_candidates(df: DataFrame, window: WindowSpec) -> DataFrame:
        batch_changed = F.col("batch_number") != F.lag("batch_number").over(window)
        exceeds_run_limit = F.col("run").eqNullSafe(
            F.lag("run", run_limit).over(window)
        )
        return (
            df.withColumn("switches", batch_changed)
            .withColumn("run", F.count_if("switches").over(cumulative_frame(window)))
            .withColumn("is_candidate", ~exceeds_run_limit)
            .drop("switches", "run")
        )

    # This chunk count keeps both the chunk size and the total boundary rows at O(sqrt(n_rows)).
    chunked_df = with_chunks(
        sort_keys_df, "key", n_chunks=math.isqrt(n_rows // (2 * run_limit)) + 1
    )
    flagged_df = with_trailing_window(
        chunked_df, order_by, ["curve"], run_limit, flag_candidates
    )
    candidate_flag = F.col("is_candidate").cast("int")
    ranked_df = with_running_aggregates(
        flagged_df,
        order_by,
        ["curve"],
        rank=cumulative_sum(candidate_flag),
        total=group_sum(candidate_flag),
        passed_over=cumulative_sum(1 - candidate_flag),
    )
    # Merge the remainder into each curve's last cell so that no cell has too few candidates.
    assignments_df = stage(
        ranked_df.selectExpr(
            "id",
            "is_candidate",
            "curve",
            f"least((rank - 1) div {cell_size}, greatest(total div {cell_size} - 1, 0)) AS cell",
            f"passed_over div {cell_size} AS part",
        )
    )
    query_only_df = assignments_df.where(~F.col("is_candidate"))
    partitions_df = query_only_df.select("curve", "cell", "part").distinct()
    candidates_df = (
        assignments_df.where("is_candidate")
        .drop("part")
        .join(partitions_df, ["curve", "cell"], "left")
    )
    return candidates_df.unionByName(query_only_df)


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    """Find each row's ``k`` nearest candidates from other batches."""
    points, batch_numbers = features_of(cell), column_to_numpy(cell, "batch_number")
    points -= points.mean(axis=0)
    candidate_indices = np.flatnonzero(column_to_numpy(cell, "is_candidate"))
    candidates = (
        points if len(candidate_indices) == len(points) else points[candidate_indices]
    )

    ranking_scores = squared_distances(candidates, 0.0) - 2 * (points @ candidates.T)
    ranking_scores[batch_numbers[:, None] == batch_numbers[candidate_indices]] = np.inf
    n_neighbours = min(k, len(candidate_indices))
    top_k_indices = candidate_indices[
        np.argpartition(ranking_scores, n_neighbours - 1, axis=1)[:, :n_neighbours]
    ]
    distances = np.sqrt(
        [squared_distances(points, points[idx]) for idx in top_k_indices.T]
    ).T

    row_indices, col_indices = np.nonzero(
        batch_numbers[:, None] != batch_numbers[top_k_indices]
    )
    neighbour_indices = top_k_indices[row_indices, col_indices]
    return pa.table(
        {
            "id": cell["id"].take(row_indices),
            "neighbor_id": cell["id"].take(neighbour_indices),
            # Round so that identical spectra tie exactly, even when found in different cells.
            "distance": distances[row_indices, col_indices].round(11),
            "neighbor_concentration": cell["concentration"].take(neighbour_indices),
        }
    )
