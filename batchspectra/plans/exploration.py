"""Exploratory analysis queries on the archived spectra."""

from pyspark.sql import DataFrame, SparkSession

from batchspectra.operators import clustering, exploration, neighbours
from batchspectra.sources.snapshot import Snapshot


def spectra_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all spectra onto their first three principal components."""
    return exploration.compute_pca_scores(Snapshot(spark, data_dir).spectra())


def cluster_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the spectra into four process states, without using lab values."""
    return clustering.cluster_spectra(Snapshot(spark, data_dir).spectra())


def classify_probe_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a probe fouling classifier on spectral features only, and score every spectrum."""
    return exploration.score_probe_faults(Snapshot(spark, data_dir).spectra())


def similar_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest-neighbour spectra in other batches, with their lab values."""
    return neighbours.find_similar_spectra(Snapshot(spark, data_dir).spectra())


def balanced_calibration_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a stratified calibration sample that covers the concentration range evenly."""
    return exploration.draw_stratified_sample(Snapshot(spark, data_dir).spectra())
