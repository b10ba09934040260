"""Statistics per detector channel, over a whole table or per batch."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import spectra_of
from batchspectra.functions.filters import STANDARD_PREPROCESSING
from batchspectra.functions.scalars import finite_or_null
from batchspectra.models.calibration import Calibration
from batchspectra.models.moments import (
    VarianceStats,
    TargetCovarianceStats,
    scaling_stds,
)
from batchspectra.operators.spectra import (
    TARGET,
    explode_by_channel,
    filter_complete_spectra,
    features_of,
    apply_spectral_filter,
    labelled,
    pack_channels,
    filter_recorded_rows,
    with_target,
)
from batchspectra.operators.summaries import Summaries, summarize
from batchspectra.schemas import CHANNELS, N_CHANNELS, RAW_CHANNELS, SATURATION_COUNT
from batchspectra.sources.frames import create_empty_df, create_small_df

_STRIP_LENGTH = 100


def fit_scaler(spectra: DataFrame) -> VarianceStats | None:
    """Compute feature means and variances over complete spectra, or None if there are none."""
    return summarize(
        filter_complete_spectra(spectra).select("intensities"),
        VarianceStats,
        features_of,
    ).total()


def compute_feature_statistics(spectra: DataFrame) -> DataFrame:
    """Compute the count, mean and population standard deviation of each channel's feature."""
    rows = []
    if scaler := fit_scaler(spectra):
        rows = zip(CHANNELS, [scaler.n] * N_CHANNELS, scaler.mean, scaler.deviations)
    return create_small_df(
        spectra.sparkSession, "channel int, n long, mean double, std double", rows
    )


def standardize(spectra: DataFrame) -> DataFrame:
    """Z-score features using their own statistics, returning ``id``, ``channel`` and ``value``."""
    scaler = fit_scaler(spectra)
    means, stds = (
        (scaler.mean, scaling_stds(scaler.deviations)) if scaler else (0.0, 1.0)
    )
    return apply_spectral_filter(
        spectra, lambda raw: (STANDARD_PREPROCESSING(raw) - means) / stds
    )


def compute_batch_mean_spectra(spectra: DataFrame) -> DataFrame:
    """Compute the count, mean and population std of the raw intensity per batch and channel."""

    def build_rows(batch_key, entries):
        return [
            (*batch_key, stats.n, stats.mean, stats.deviations) for _, stats in entries
        ]

    batch_stats = _summarize_by_batch(spectra).apply(
        ["batch_number"],
        build_rows,
        "batch_number long, n long, mean array<double>, std array<double>",
    )
    long_form = explode_by_channel(batch_stats, ["batch_number", "n"], ["mean", "std"])
    return long_form.select("batch_number", "channel", "n", "mean", "std")


def compute_feature_drift(spectra: DataFrame, model: Calibration | None) -> DataFrame:
    """Compute each batch's mean feature shift from the model, in model standard deviations."""
    schema = "batch_number long, n long, rms_shift double, max_shift double, worst_channel int"
    if model is None:
        return create_empty_df(spectra.sparkSession, schema)

    def compute_batch_drift(batch_key, entries):
        for _, stats in entries:
            # The filters are linear, so only the batch's mean spectrum needs preprocessing.
            shifts = np.abs(model.standardize(model.preprocessing(stats.mean[None])[0]))
            rms = np.sqrt(np.square(shifts).mean())
            yield *batch_key, stats.n, rms, shifts.max(), CHANNELS[shifts.argmax()]

    return _summarize_by_batch(spectra).apply(
        ["batch_number"], compute_batch_drift, schema
    )


def compute_target_correlation(spectra: DataFrame) -> DataFrame:
    """Correlate each channel with the lab concentration, before and after preprocessing."""

    def extract_features_and_target(block: pa.RecordBatch) -> np.ndarray:
        raw = spectra_of(block)
        return with_target(np.hstack([raw, STANDARD_PREPROCESSING(raw)]), block)

    labelled_df = labelled(spectra).select("intensities", TARGET)
    rows = []
    if stats := summarize(
        labelled_df, TargetCovarianceStats, extract_features_and_target
    ).total():
        r = stats.correlations()
        rows = zip(CHANNELS, [stats.n] * N_CHANNELS, r[:N_CHANNELS], r[N_CHANNELS:])
    schema = "channel int, n long, raw_r double, feature_r double"
    return create_small_df(spectra.sparkSession, schema, rows)


def profile_channel_health(raw_df: DataFrame) -> DataFrame:
    """Profile missing, zero and saturated readings for each channel column of the wide table."""
    packed = pack_channels(filter_recorded_rows(raw_df), channels=RAW_CHANNELS)
    readings = explode_by_channel(packed, [], ["intensities"], RAW_CHANNELS)
    value = finite_or_null("intensities")
    counts = {
        "n_values": F.count(value),
        "n_missing": F.count_if(value.isNull()),
        "n_zero": F.count_if(value == 0),
        "n_saturated": F.count_if(value >= SATURATION_COUNT),
    }
    profile = readings.groupBy("channel").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.avg(value).alias("mean_value"),
    )
    channels = create_small_df(raw_df.sparkSession, "channel int", zip(RAW_CHANNELS))
    return channels.join(profile, "channel", "left").fillna(0, list(counts))


def compute_channel_quantiles(spectra: DataFrame, sketch_size: int = 1024) -> DataFrame:
    """Compute the count and 5th, 50th and 95th percentiles of finite intensities per channel.

    Percentiles are approximated with KLL sketches, with a maximum rank error of about
    ``3 / sketch_size``.
    """
    # Spark falls back to sort-based aggregation once a task holds more than 128 groups of sketches.
    # To avoid that, slice the spectrum into strips and group by the offset within a strip.
    starts = range(0, N_CHANNELS, _STRIP_LENGTH)
    strips = F.arrays_zip(
        *(F.slice("intensities", start + 1, _STRIP_LENGTH) for start in starts)
    )
    sketches = (
        F.kll_sketch_agg_double(finite_or_null(f"strips.{strip}"), sketch_size)
        for strip in range(len(starts))
    )
    channel_sketches = (
        filter_complete_spectra(spectra)
        .select(F.posexplode(strips).alias("offset", "strips"))
        .groupBy("offset")
        .agg(F.array(*sketches).alias("sketches"))
        .select("offset", F.posexplode("sketches").alias("strip", "sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
    )
    return channel_sketches.where(F.col("n") > 0).selectExpr(
        f"{CHANNELS[0]} - strip * {_STRIP_LENGTH} - offset AS channel",
        "n",
        "kll_sketch_get_quantile_double(sketch, 0.05D) AS p05",
        "kll_sketch_get_quantile_double(sketch, 0.50D) AS p50",
        "kll_sketch_get_quantile_double(sketch, 0.95D) AS p95",
    )


def _summarize_by_batch(spectra: DataFrame) -> Summaries:
    complete_df = filter_complete_spectra(spectra).select("batch_number", "intensities")
    return summarize(complete_df, VarianceStats, spectra_of, ["batch_number"])
