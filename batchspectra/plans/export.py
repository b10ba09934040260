"""Queries on the CSV export: validation, ingestion and initial deployment."""

from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchspectra.functions.scalars import sum_or_zero
from batchspectra.jobs.ingest import deploy, land_by_header, land_export, validate_lines
from batchspectra.operators import export_lines
from batchspectra.operators.export_layouts import compute_column_totals
from batchspectra.operators.export_lines import FILE_ORDER, good_lines, with_status
from batchspectra.operators.export_profile import profile_columns
from batchspectra.operators.relational import union_target_tables
from batchspectra.operators.spectra import fill_missing_channels, pack_channels
from batchspectra.schemas import (
    EXPORT_CHANNELS,
    ID_RANGE,
    LANDED,
    MEASURED,
    PROCESS_TYPES,
)
from batchspectra.sources.export_files import write_export
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.lake import Lake
from batchspectra.sources.scratch import scratch_folder, stage
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import Warehouse

# Start time of the first batch after the plant's completed batches.
ANCHOR_TIME = datetime(2025, 3, 11, tzinfo=UTC)


def validate_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's valid, skipped and malformed lines, and quarantine the malformed ones."""
    lines = Snapshot(spark, data_dir).export_lines()
    return validate_lines(lines, scratch_folder(spark, "quarantine"))


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer one type per CSV column, and report type conflicts between files."""
    return profile_columns(Snapshot(spark, data_dir).export_lines())


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row id assigned during ingestion to its source file and line number."""
    valid_lines = good_lines(with_status(Snapshot(spark, data_dir).export_lines()))
    return export_lines.assign_row_ids(stage(valid_lines.select(*FILE_ORDER))).select(
        "id", *FILE_ORDER
    )


def range_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model's channels by position from each valid line with a recorded spectrum."""
    valid_lines = good_lines(with_status(Snapshot(spark, data_dir).export_lines()))
    spectra = valid_lines.where(export_lines.parse_cell("raman_recorded") == 1).select(
        *FILE_ORDER, export_lines.parse_channel_values().alias("intensities")
    )
    return fill_missing_channels(spectra)


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files as raw Parquet, and return the rows with channels packed into an array."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    land_export(export_as_files(spark, data_dir), lake, line_ending="\n")
    return pack_channels(
        lake.raw(), "id", "file_name", *PROCESS_TYPES, channels=EXPORT_CHANNELS
    )


def ingest_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land CSV files of any layout by header name, and return statistics for each column."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    layouts = land_by_header(export_as_files(spark, data_dir), lake, line_ending="\n")
    landed = lake.raw(StructType([LANDED["id"], *layouts.schema])).drop(ID_RANGE)
    column_metadata = zip(count(), layouts.headers, layouts.n_files)
    columns = create_small_df(
        spark, "position long, column_name string, n_files long", column_metadata
    )
    totals = columns.join(compute_column_totals(landed), "position", "left").drop(
        "position"
    )
    return totals.fillna(0, ["n_values", "value_sum"])


def ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the CSV files as raw Parquet with consecutive ids, and return a summary of each row."""
    passthrough_columns = ["id", "time_h", "penicillin_g_l", "batch_id"]
    packed = csv_to_parquet(spark, data_dir)
    has_intensities = F.array_max("intensities").isNotNull()
    non_null_intensities = F.when(
        has_intensities, F.array_compact("intensities")
    ).otherwise(F.array())
    return packed.withColumn("present", non_null_intensities).select(
        *passthrough_columns,
        F.size("present").alias("n_channels"),
        F.aggregate("present", F.lit(0.0), lambda acc, x: acc + x).alias("channel_sum"),
    )


def ingest_and_backfill(
    spark: SparkSession, data_dir: str, anchor_time: datetime = ANCHOR_TIME
) -> DataFrame:
    """Run the initial deployment at the anchor time, and return load statistics per batch."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    export_dir = export_as_files(spark, data_dir)
    deploy(
        export_dir,
        lake,
        warehouse,
        anchor_time,
        anchor_time,
        line_ending="\n",
        matching="position",
    )

    loaded_rows = union_target_tables(
        {
            "context": lake.context().select("batch_number", "id", "sample_ts"),
            "sample": warehouse.samples.read().select("batch_number", MEASURED),
            "raman": warehouse.raman.read().select("batch_number", "fault_flag"),
        }
    )
    return loaded_rows.groupBy("batch_number").agg(
        F.count("id").alias("n_rows"),
        F.min("id").alias("first_id"),
        F.min("sample_ts").alias("first_ts"),
        F.max("sample_ts").alias("last_ts"),
        F.count_if(F.col("target") == "sample").alias("n_sample_rows"),
        F.count_if(F.col("target") == "raman").alias("n_raman_rows"),
        sum_or_zero(MEASURED).alias("concentration_sum"),
        F.count_if(F.col("fault_flag") == 1).alias("n_flagged"),
    )


def export_as_files(spark: SparkSession, snapshot_dir: str) -> str:
    """Write a snapshot's export as CSV files to a new scratch directory and return its path."""
    export_dir = scratch_folder(spark, "export")
    write_export(Snapshot(spark, snapshot_dir).export_lines(), export_dir)
    return export_dir
