"""Queries that screen, filter and profile spectra."""

from pyspark.sql import DataFrame, SparkSession

from batchspectra.functions.filters import (
    STANDARD_PREPROCESSING,
    apply_kernels,
    norris_williams_kernels,
    savgol_kernels,
)
from batchspectra.jobs.ingest import archive_spectra
from batchspectra.operators import channels, screening
from batchspectra.operators.spectra import apply_spectral_filter, subtract_baseline
from batchspectra.sources.model_store import get_latest_valid_model
from batchspectra.sources.scratch import scratch_folder
from batchspectra.sources.snapshot import Snapshot


def pack_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each recorded raw row's channels as one spectrum, and read the archive back."""
    folder = scratch_folder(spark, "spectra")
    archive_spectra(Snapshot(spark, data_dir).raw_samples(), folder)
    return spark.read.parquet(folder)


def raw_channel_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every detector channel to find dead, missing and saturated ones."""
    return channels.profile_channel_health(Snapshot(spark, data_dir).raw_samples())


def spectrum_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen archived spectra for wrong length, missing values, saturation, flatlines or spikes."""
    return screening.screen_spectra(Snapshot(spark, data_dir).spectra())


def spectral_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare consecutive spectra in each batch to detect frozen readings and abrupt changes."""
    return screening.compute_spectral_change(Snapshot(spark, data_dir).spectra())


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract each spectrum's linear baseline, the line through its two endpoints."""
    return subtract_baseline(Snapshot(spark, data_dir).spectra())


def savgol_smooth(
    spark: SparkSession, data_dir: str, window: int = 15, polynomial_order: int = 2
) -> DataFrame:
    """Smooth each raw spectrum with a Savitzky-Golay filter."""
    spectra_df = Snapshot(spark, data_dir).spectra()
    kernels = savgol_kernels(window, polynomial_order)
    return apply_spectral_filter(
        spectra_df, lambda values: apply_kernels(values, kernels)
    )


def norris_williams(
    spark: SparkSession, data_dir: str, window: int = 15, gap: int = 3
) -> DataFrame:
    """Compute the first Norris-Williams gap derivative of each raw spectrum."""
    spectra_df = Snapshot(spark, data_dir).spectra()
    kernels = norris_williams_kernels(window, gap)
    return apply_spectral_filter(
        spectra_df, lambda values: apply_kernels(values, kernels)
    )


def preprocess_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn raw spectra into model features: baseline removal, smoothing, then gap derivative."""
    return apply_spectral_filter(
        Snapshot(spark, data_dir).spectra(), STANDARD_PREPROCESSING
    )


def channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler by computing the mean and population standard deviation of every feature."""
    return channels.compute_feature_statistics(Snapshot(spark, data_dir).spectra())


def standardize_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the features to zero mean and unit variance per channel."""
    return channels.standardize(Snapshot(spark, data_dir).spectra())


def batch_mean_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's mean raw spectrum and per-channel standard deviation."""
    return channels.compute_batch_mean_spectra(Snapshot(spark, data_dir).spectra())


def channel_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each channel with the measured concentration, before and after preprocessing."""
    return channels.compute_target_correlation(Snapshot(spark, data_dir).spectra())


def channel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's feature drift relative to the deployed model's training data."""
    snapshot = Snapshot(spark, data_dir)
    return channels.compute_feature_drift(
        snapshot.spectra(), get_latest_valid_model(snapshot.models())
    )


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles of each channel."""
    return channels.compute_channel_quantiles(Snapshot(spark, data_dir).spectra())
