"""Exploratory analysis of spectra: PCA, probe fault scoring and stratified sampling."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import spectra_of
from batchspectra.functions.filters import STANDARD_PREPROCESSING
from batchspectra.functions.scalars import is_holdout
from batchspectra.models.moments import Moments, scaling_stds
from batchspectra.models.projection import fit_linear_discriminant, principal_axes
from batchspectra.operators.ordered import (
    group_sum,
    with_running_aggregates,
    cumulative_sum,
    with_random_order,
)
from batchspectra.operators.spectra import (
    TARGET,
    filter_complete_spectra,
    features_of,
    labelled,
    map_spectra,
)
from batchspectra.operators.summaries import summarize
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.scratch import stage


def compute_pca_scores(spectra: DataFrame, n_components: int = 3) -> DataFrame:
    """Compute PCA scores ``pc1``, ``pc2``, ... from complete spectra's standardized features."""
    complete_df = filter_complete_spectra(spectra)
    output_schema = ", ".join(
        f"pc{component + 1} double" for component in range(n_components)
    )
    moments = summarize(complete_df.select("intensities"), Moments, features_of).total()
    if moments is None:
        return create_empty_df(
            spectra.sparkSession, f"id long, batch_number long, {output_schema}"
        )

    weights = (
        principal_axes(moments, n_components)
        / scaling_stds(moments.deviations)[:, None]
    )
    raw_weights = STANDARD_PREPROCESSING.raw_weights(weights)
    offset = moments.mean @ weights
    return map_spectra(
        complete_df,
        ["id", "batch_number"],
        output_schema,
        lambda block: (spectra_of(block) @ raw_weights - offset).T,
    )


def _compute_band_profile(block: pa.RecordBatch) -> np.ndarray:
    """Compute each spectrum's level in 50-channel bands, normalized by its mean level.

    This preserves the broad background caused by fouling. Five-channel medians suppress spikes and
    missing channels, and normalization removes the overall gain.
    """
    spectra = spectra_of(block)
    levels = np.sort(spectra.reshape(len(spectra), -1, 10, 5))[..., 2].mean(axis=2)
    return levels / np.maximum(np.abs(levels).mean(axis=1, keepdims=True), 1.0)


def score_probe_faults(spectra: DataFrame, ridge: float = 1e-3) -> DataFrame:
    """Score probe fouling risk from 0 to 1 with a linear discriminant fit on the training flags."""
    complete_df = filter_complete_spectra(spectra).withColumn(
        "is_holdout", is_holdout()
    )
    keep_cols = ["id", "is_holdout", "fault_flag"]
    train_df = complete_df.where(~F.col("is_holdout") & F.col("fault_flag").isin(0, 1))
    class_moments = summarize(
        train_df.select("intensities", "fault_flag"),
        Moments,
        _compute_band_profile,
        ["fault_flag"],
    ).collect(max_groups=2)
    if len(class_moments) < 2:
        return complete_df.select(*keep_cols, F.lit(0.5).alias("fault_score"))

    weights, intercept = fit_linear_discriminant(
        class_moments[0,], class_moments[1,], ridge
    )

    def compute_scores(block: pa.RecordBatch) -> list[np.ndarray]:
        log_odds = (
            np.einsum("ij,j->i", _compute_band_profile(block), weights) + intercept
        )
        # Compress the log-odds so that confident scores don't all saturate at 0 or 1.
        return [1 / (1 + np.exp(-np.arcsinh(log_odds)))]

    return map_spectra(complete_df, keep_cols, "fault_score double", compute_scores)


def draw_stratified_sample(
    spectra: DataFrame,
    downsample_factor: int = 5,
    band_width: float = 5.0,
    n_bands: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Draw a reproducible random sample of labelled spectra, stratified by concentration band.

    Bands have equal quotas that add up to ``1 / downsample_factor`` of the rows. A band smaller
    than its quota is included in full. ``weight`` is the inverse of the band's sampling fraction.
    """
    clamped = F.greatest(
        F.lit(0.0), F.least(F.col(TARGET) / band_width, F.lit(n_bands - 1.0))
    )
    band = F.floor(clamped).cast("int").alias("band")
    banded_df = stage(labelled(spectra).select("id", "batch_number", TARGET, band))
    quota = math.ceil(banded_df.count() / (downsample_factor * n_bands))

    randomized_df = with_random_order(banded_df, "id", "lot", seed)
    ranked_df = with_running_aggregates(
        randomized_df,
        ["lot"],
        ["band"],
        rank=cumulative_sum(F.lit(1)),
        size=group_sum(F.lit(1)),
    )
    weight = F.col("size") / F.least("size", F.lit(quota))
    return ranked_df.where(F.col("rank") <= quota).select(
        *banded_df.columns, weight.alias("weight")
    )
