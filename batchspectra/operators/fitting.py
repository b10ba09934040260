"""Fit calibration models to labelled spectra and compute fit diagnostics.

Each fit aggregates the feature and target moments in a single pass, then runs a solve whose cost is
independent of the row count.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import spectra_of, column_to_numpy
from batchspectra.functions.filters import STANDARD_PREPROCESSING, Preprocessing
from batchspectra.functions.scalars import is_finite, is_holdout
from batchspectra.models.calibration import Calibration
from batchspectra.models.moments import Moments
from batchspectra.models.network import Network
from batchspectra.models.pls import MAX_COMPONENTS, PlsFit, select_best_candidate
from batchspectra.operators.spectra import (
    TARGET,
    filter_complete_spectra,
    features_of,
    labelled,
    map_spectra,
    with_target,
)
from batchspectra.operators.summaries import Summaries, VectorExtractor, summarize
from batchspectra.schemas import CHANNELS, N_CHANNELS
from batchspectra.sources.frames import create_empty_df, create_small_df

TRAINING, HOLDOUT = (0,), (1,)

_EXACT_FIT_TOLERANCE = 1e-6


def features_and_target(block: pa.RecordBatch) -> np.ndarray:
    """Return a block's feature matrix with the lab concentration as the last column."""
    return with_target(features_of(block), block)


def compute_labelled_moments(
    spectra: DataFrame,
    extractor: VectorExtractor = features_and_target,
    n_channels: int = N_CHANNELS,
    task_bytes: int | None = None,
    **keys: Column,
) -> Summaries:
    """Compute the moments of the labelled spectra, grouped by the given key expressions."""
    key_columns = (key.cast("long").alias(name) for name, key in keys.items())
    labelled_df = labelled(spectra, n_channels).select(
        "intensities", TARGET, *key_columns
    )
    return summarize(labelled_df, Moments, extractor, list(keys), task_bytes=task_bytes)


def compute_train_holdout_moments(
    spectra: DataFrame,
    extractor: VectorExtractor = features_and_target,
    n_channels: int = N_CHANNELS,
) -> tuple[Moments | None, Moments | None]:
    """Compute the moments of the training and holdout sets in a single pass."""
    moments_by_split = compute_labelled_moments(
        spectra, extractor, n_channels, side=is_holdout()
    ).collect(max_groups=2)
    return moments_by_split.get(TRAINING), moments_by_split.get(HOLDOUT)


def fit_pls(spectra: DataFrame, n_components: int = MAX_COMPONENTS) -> PlsFit | None:
    """Fit partial least squares (PLS) on all labelled spectra, or return None if there are none."""
    moments = compute_labelled_moments(spectra).total()
    return moments and PlsFit(moments, n_components)


def select_best_pls(
    spectra: DataFrame,
    max_components: int = MAX_COMPONENTS,
    channels: Sequence[int] = CHANNELS,
    preprocessing: Preprocessing = STANDARD_PREPROCESSING,
) -> tuple[Calibration | None, float | None]:
    """Fit on the training set and return the model with the lowest holdout RMSE, and that RMSE.

    ``channels`` labels the intensities. It is stored on the model along with ``preprocessing``.
    """
    training, holdout = compute_train_holdout_moments(
        spectra,
        lambda block: with_target(preprocessing(spectra_of(block)), block),
        len(channels),
    )
    if training is None:
        return None, None
    model = select_best_candidate(
        PlsFit(training, max_components).candidates(), holdout
    )
    model = replace(model, channels=tuple(channels), preprocessing=preprocessing)
    return model, holdout and model.errors(holdout).rmse


def fit_network(
    spectra: DataFrame,
    n_components: int = MAX_COMPONENTS,
    n_units: int = 48,
    ridge: float = 1e-3,
    seed: int = 1,
) -> Network | None:
    """Fit a non-linear regressor on all labelled spectra, or return None if there are none."""
    if not (fit := fit_pls(spectra, n_components)):
        return None
    network = Network.over(fit, n_units, seed)
    activation_moments = compute_labelled_moments(
        spectra, lambda b: with_target(network.units(features_of(b)), b)
    )
    return network.trained(activation_moments.total(), ridge)


def compute_channel_importance(spectra: DataFrame) -> DataFrame:
    """Compute variable importance in projection (VIP) per channel, using all labelled spectra."""
    rows = []
    if fit := fit_pls(spectra):
        importance = fit.importance()
        rows = zip(CHANNELS, [None] * N_CHANNELS if importance is None else importance)
    return create_small_df(spectra.sparkSession, "channel int, vip double", rows)


def compute_outlier_scores(spectra: DataFrame) -> DataFrame:
    """Compute Hotelling's T-squared and the Q residual for each complete spectrum.

    T-squared measures distance within the PLS component space. Q is the squared spectral residual.
    """
    output_schema = "t_squared double, q_residual double"
    fit = fit_pls(spectra)
    if fit is None:
        return create_empty_df(
            spectra.sparkSession, f"id long, {output_schema}, was_fitted boolean"
        )

    model = fit.calibration()
    rotations = np.reshape([c.rotation for c in fit.components], (-1, N_CHANNELS))
    loadings = np.reshape([c.loadings for c in fit.components], (-1, N_CHANNELS))
    precisions = np.array([model.n_rows / c.score_squares for c in fit.components])

    def compute_distances(block: pa.RecordBatch) -> list[np.ndarray]:
        scaled = model.standardize(features_of(block))
        scores = scaled @ rotations.T
        residuals = scaled - scores @ loadings
        return [
            np.square(scores) @ precisions,
            np.einsum("ij,ij->i", residuals, residuals),
        ]

    complete_df = filter_complete_spectra(spectra).withColumn(
        "was_fitted", is_finite(TARGET)
    )
    scored_df = map_spectra(
        complete_df, ["id", "was_fitted"], output_schema, compute_distances
    )
    return scored_df.select("id", "t_squared", "q_residual", "was_fitted")


def refit_without_outliers(
    spectra: DataFrame, max_fits: int = 5, cutoff: float = 3.0
) -> DataFrame:
    """Refit iteratively, dropping rows whose error exceeds ``cutoff`` times the inlier RMSE.

    Inliers are determined solely by the earlier models and their thresholds. Each fit is therefore
    a single pass over the input, with no per-row state and no growing lineage.
    """
    labelled_df = labelled(spectra)
    outlier_checks: list[tuple[Calibration, float]] = []
    while len(outlier_checks) < max_fits:
        inlier_moments = _compute_inlier_moments(labelled_df, outlier_checks)
        if inlier_moments is None or (
            outlier_checks and inlier_moments.n == outlier_checks[-1][0].n_rows
        ):
            break
        model = PlsFit(inlier_moments).calibration()
        outlier_checks.append(
            (
                model,
                max(cutoff * model.errors(inlier_moments).rmse, _EXACT_FIT_TOLERANCE),
            )
        )
    output_schema = "dropped_in_round int, predicted double"
    if not outlier_checks:
        return create_empty_df(
            spectra.sparkSession, f"id long, {output_schema}, n_rounds int"
        )

    find_first_failure = _make_first_failure_kernel(outlier_checks)
    scorer = outlier_checks[-1][0].raw_scorer()

    def flag_and_predict(block: pa.RecordBatch) -> list[np.ndarray]:
        raw = spectra_of(block)
        return [find_first_failure(raw, column_to_numpy(block, TARGET)), scorer(raw)]

    return map_spectra(
        labelled_df,
        ["id"],
        output_schema,
        flag_and_predict,
        reads=["intensities", TARGET],
    ).withColumns(
        {
            "dropped_in_round": F.nullifzero("dropped_in_round"),
            "n_rounds": F.lit(len(outlier_checks)),
        }
    )


def _make_first_failure_kernel(outlier_checks: Sequence[tuple[Calibration, float]]):
    """Build a kernel returning the 1-based index of each row's first failed check, or 0 if none."""
    scorer_thresholds = [
        (model.raw_scorer(), threshold) for model, threshold in outlier_checks
    ]

    def find_first_failure(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
        failed_round = np.zeros(len(raw), np.int32)
        for round_number, (scorer, threshold) in enumerate(scorer_thresholds, 1):
            failed_round[
                (failed_round == 0) & (np.abs(scorer(raw) - target) > threshold)
            ] = round_number
        return failed_round

    return find_first_failure


def _compute_inlier_moments(
    df: DataFrame, outlier_checks: Sequence[tuple[Calibration, float]]
) -> Moments | None:
    find_first_failure = _make_first_failure_kernel(outlier_checks)

    def extract_inlier_vectors(block: pa.RecordBatch) -> np.ndarray:
        raw = spectra_of(block)
        target = column_to_numpy(block, TARGET)
        is_inlier = find_first_failure(raw, target) == 0
        return np.column_stack(
            [STANDARD_PREPROCESSING(raw[is_inlier]), target[is_inlier]]
        )

    return compute_labelled_moments(df, extract_inlier_vectors).total()
