"""Queries on the ingested raw rows: production batches, process times and lab values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.functions.times import fixed_rate_timestamp
from batchspectra.jobs.ingest import write_batch_context
from batchspectra.operators import batches
from batchspectra.operators.batches import (
    CALIBRATION_BATCHES,
    LeadingBatches,
    is_batch_start,
)
from batchspectra.operators.relational import range_join
from batchspectra.plans.export import ANCHOR_TIME
from batchspectra.sources.lake import Lake
from batchspectra.sources.scratch import scratch_folder, stage
from batchspectra.sources.snapshot import Snapshot


def build_batch_context(
    spark: SparkSession, data_dir: str, anchor_time: datetime = ANCHOR_TIME
) -> DataFrame:
    """Write each raw row's batch number and fixed-rate sample time, and read them back."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    write_batch_context(Snapshot(spark, data_dir).process_values(), lake, anchor_time)
    return lake.context()


def segment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch number to every raw row from the first start marker onward."""
    return batches.segment_batches(_read_process_hours(spark, data_dir))


def number_batch_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the start markers from 1, in id order."""
    starts_df = batches.assign_batch_numbers(
        _read_process_hours(spark, data_dir).where(is_batch_start())
    )
    return starts_df.select("batch_number", F.col("id").alias("start_id"))


def batch_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every batch as a half-open id range, with its size and duration."""
    return batches.batch_intervals(_read_process_hours(spark, data_dir))


def context_in_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each sample in the context feed to the marker-derived id range that contains it."""
    feed_df = Snapshot(spark, data_dir).context_feed()
    samples_df = feed_df.select(
        "id", F.col("batch_number").alias("lot_number")
    ).distinct()
    intervals_df = batch_intervals(spark, data_dir).select(
        "batch_number", "start_id", "next_start_id"
    )
    return range_join(
        samples_df, stage(intervals_df), "id", "start_id", "next_start_id"
    )


def batch_first_id(
    spark: SparkSession, data_dir: str, batch_number: int = CALIBRATION_BATCHES + 1
) -> DataFrame:
    """Find the first id of the given batch, or null if the batch doesn't exist.

    Defaults to the first batch after the calibration batches.
    """
    markers_df = (
        _read_process_hours(spark, data_dir)
        .where(is_batch_start())
        .orderBy("id")
        .limit(batch_number)
    )
    return markers_df.agg(
        F.lit(batch_number).cast("long").alias("batch_number"),
        F.when(F.count("*") == batch_number, F.max("id")).alias("first_id"),
    )


def cadence_timestamps(
    spark: SparkSession, data_dir: str, anchor_time: datetime = ANCHOR_TIME
) -> DataFrame:
    """Assign every raw row a fixed-rate sample time based on its offset from the minimum id."""
    hours_df = _read_process_hours(spark, data_dir)
    first_id = hours_df.agg(F.min("id")).first()[0]
    return hours_df.select(
        "id", fixed_rate_timestamp("id", first_id or 0, anchor_time).alias("sample_ts")
    )


def calibration_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the raw rows of the calibration batches, including all channel columns."""
    raw_df = Snapshot(spark, data_dir).raw_samples()
    return raw_df.where(LeadingBatches.find(raw_df).inside())


def reconcile_batch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare marker-derived batches with plant lots to detect missing and duplicate markers."""
    return batches.reconcile_batch_ids(Snapshot(spark, data_dir).process_values())


def batch_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that process hours increase steadily within each lot."""
    return batches.audit_process_clock(Snapshot(spark, data_dir).process_values())


def interpolate_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing lab concentrations from the neighbouring samples of the same lot."""
    return batches.interpolate_concentration(Snapshot(spark, data_dir).process_values())


def _read_process_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).process_values().select("id", "time_h")
