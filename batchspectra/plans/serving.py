"""Dry runs of the jobs that write the serving tables.

Each runs its job on a scratch copy of the snapshot's tables and returns the job's output.
"""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchspectra.functions.scalars import finite_or_null, sum_or_zero
from batchspectra.functions.times import CYCLE, utc_date
from batchspectra.jobs import loading, maintenance, scoring
from batchspectra.operators.relational import union_target_tables, union_all
from batchspectra.operators.serving import FEATURE_COLUMNS
from batchspectra.schemas import MEASURED, PREDICTED, PREDICTION_TABLE
from batchspectra.sources.scratch import scratch_folder
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import CONTEXT_TARGETS, Warehouse

# Default run times: the last scheduled run before the snapshot, and the nightly maintenance run.
LAST_RUN = datetime(2025, 3, 10, 23, tzinfo=UTC)
NIGHTLY_RUN = datetime(2025, 3, 11, 2, tzinfo=UTC)


class ScratchWarehouse:
    """A scratch warehouse seeded with copies of selected serving tables from a snapshot."""

    def __init__(self, snapshot: Snapshot, *targets: str):
        self.warehouse = Warehouse(
            snapshot.spark, scratch_folder(snapshot.spark, "warehouse")
        )
        seed_dfs = snapshot.serving(*targets)
        self.warehouse.restore(seed_dfs)
        self._copied_files = {
            target: self.warehouse.tables[target].files() for target in seed_dfs
        }

    def appended(self, columns: Sequence[str]) -> DataFrame:
        """Return the rows appended since seeding, with the table name in ``target``."""
        appended_dfs = {
            target: self.warehouse.tables[target].read_added(files)
            for target, files in self._copied_files.items()
        }
        return union_target_tables(appended_dfs).select(*columns)


def copy_to_named_tables(snapshot: Snapshot, *targets: str) -> Warehouse:
    """Copy the selected tables to a scratch warehouse of named tables in a unique dataset."""
    folder = scratch_folder(snapshot.spark, "warehouse")
    warehouse = Warehouse(snapshot.spark, folder, dataset=f"dry_run_{uuid.uuid4().hex}")
    warehouse.restore(snapshot.serving(*targets))
    return warehouse


def backfill_serving_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Create both context tables, backfill the last two days, and return them joined on id."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    loading.backfill(
        warehouse, snapshot.process_values(), snapshot.context_feed(), run_time
    )
    flags_df = warehouse.raman.read().drop("batch_number", "sample_ts")
    columns = [name for name in FEATURE_COLUMNS if name != PREDICTED]
    return warehouse.samples.read().join(flags_df, "id").select(columns)


def load_increment(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LAST_RUN + CYCLE,
    dedupe: bool = True,
) -> DataFrame:
    """Append the samples since each context table's high-water mark, and return them."""
    snapshot = Snapshot(spark, data_dir)
    dry_run = ScratchWarehouse(snapshot, *CONTEXT_TARGETS)
    raw_df = snapshot.process_values()
    feed_df = snapshot.context_feed()
    loading.load_increment(dry_run.warehouse, raw_df, feed_df, run_time, dedupe=dedupe)
    return dry_run.appended(
        ["target", "id", "batch_number", "sample_ts", MEASURED, "fault_flag"]
    )


def load_whole_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental load without skipping existing ids, and return the appended rows."""
    return load_increment(spark, data_dir, dedupe=False)


def score_increment(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = LAST_RUN,
    scaling: scoring.ScalingMode = "model",
) -> DataFrame:
    """Predict the concentration of newly loaded samples, and return the appended predictions."""
    snapshot = Snapshot(spark, data_dir)
    dry_run = ScratchWarehouse(snapshot, "sample", "prediction")
    raw_df = snapshot.raw_samples()
    models_df = snapshot.models()
    scoring.score_increment(
        dry_run.warehouse, raw_df, models_df, run_time, scaling=scaling
    )
    return dry_run.appended(PREDICTION_TABLE.names)


def score_increment_rescaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the newly loaded samples with the scaler refitted on just those samples."""
    return score_increment(spark, data_dir, scaling="increment")


def load_and_score_cycles(
    spark: SparkSession, data_dir: str, first_run: datetime = LAST_RUN
) -> DataFrame:
    """Run three five-minute cycles, simulating a partial write and a retry in the second."""
    snapshot = Snapshot(spark, data_dir)
    dry_run = ScratchWarehouse(snapshot)
    inputs = dry_run.warehouse, snapshot.raw_samples(), snapshot.context_feed()
    scoring.run_cycle(*inputs, snapshot.models(), first_run)
    loading.load_increment(*inputs, first_run + CYCLE, targets=["sample"])
    scoring.run_cycle(*inputs, snapshot.models(), first_run + CYCLE)
    scoring.run_cycle(*inputs, snapshot.models(), first_run + 2 * CYCLE)
    return dry_run.appended(["target", "id", "sample_ts", "scored_ts", PREDICTED])


def resume_after_outage(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Catch up loading and scoring from each table's high-water mark, with no lookback limit."""
    snapshot = Snapshot(spark, data_dir)
    dry_run = ScratchWarehouse(snapshot)
    inputs = snapshot.raw_samples(), snapshot.context_feed(), snapshot.models()
    scoring.run_cycle(dry_run.warehouse, *inputs, run_time, catch_up=True)
    return dry_run.appended(["target", "id", "sample_ts", PREDICTED])


def serve_named_tables(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Summarize the feature view over named tables by batch, before and after a catch-up run."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = copy_to_named_tables(snapshot)
    view = loading.create_feature_view(warehouse)
    summary_dir = scratch_folder(spark, "summaries")

    def write_summary(stage: str) -> None:
        features_df = loading.read_feature_view(warehouse, view)
        summary_df = features_df.groupBy(
            F.lit(stage).alias("stage"), "batch_number"
        ).agg(
            F.count("*").alias("n_samples"),
            F.max("sample_ts").alias("last_ts"),
            F.count_if(F.col("fault_flag") == 1).alias("n_flagged"),
            sum_or_zero(finite_or_null(MEASURED)).alias("measured_sum"),
            sum_or_zero(finite_or_null(PREDICTED)).alias("predicted_sum"),
        )
        summary_df.write.mode("append").parquet(summary_dir)

    write_summary("before")
    inputs = snapshot.raw_samples(), snapshot.context_feed(), snapshot.models()
    scoring.run_cycle(warehouse, *inputs, run_time, catch_up=True)
    write_summary("after")
    return spark.read.parquet(summary_dir)


def repair_missed_rows(
    spark: SparkSession, data_dir: str, last_run: datetime = LAST_RUN
) -> DataFrame:
    """Backfill rows missing before the high-water marks, and label each with its cause."""
    snapshot = Snapshot(spark, data_dir)
    dry_run = ScratchWarehouse(snapshot, *CONTEXT_TARGETS)
    loading.repair(
        dry_run.warehouse, snapshot.process_values(), snapshot.context_feed(), last_run
    )

    # Both tables now hold every expected id, so an id added to only one was already in the other.
    added_to_one_table = F.count("*").over(Window.partitionBy("id")) == 1
    cause = F.when(added_to_one_table, "half_written").otherwise("never_loaded")
    appended_df = dry_run.appended(["target", "id", "batch_number", "sample_ts"])
    return appended_df.withColumn("cause", cause)


def score_backlog(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Score the samples that the five-minute runs missed, using the archived spectra."""
    snapshot = Snapshot(spark, data_dir)
    dry_run = ScratchWarehouse(snapshot, "sample", "prediction")
    scoring.score_backlog(
        dry_run.warehouse, snapshot.spectra(), snapshot.models(), run_time
    )
    return dry_run.appended(PREDICTION_TABLE.names)


def upsert_restated_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the current raw rows into the sample table, and report the merge action per id."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = ScratchWarehouse(snapshot, "sample").warehouse
    actions_df = maintenance.upsert_samples(
        warehouse, snapshot.process_values(), snapshot.context_feed()
    )
    return (
        union_all([warehouse.samples.read(), actions_df])
        .groupBy("id")
        .agg(
            F.coalesce(F.max("action"), F.lit("kept")).alias("action"),
            F.count("sample_ts").alias("n_rows"),
            F.max("sample_ts").alias("sample_ts"),
            F.max_by(MEASURED, "sample_ts").alias(MEASURED),
        )
    )


def compact_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the sample table deduplicated by id, and compare row counts before and after."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = ScratchWarehouse(snapshot, "sample").warehouse
    maintenance.compact(warehouse, "sample")

    before_df = snapshot.samples().select("sample_ts", "batch_number")
    return (
        union_all([warehouse.samples.read(), before_df])
        .groupBy(utc_date("sample_ts").alias("sample_date"), "batch_number")
        .agg(
            F.count_if(F.col("id").isNull()).alias("rows_before"),
            F.count("id").alias("rows_after"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            sum_or_zero(finite_or_null(MEASURED)).alias("concentration_sum"),
        )
    )


def rescore_and_merge(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Rescore the stored predictions with the latest model, and flag the updated rows."""
    snapshot = Snapshot(spark, data_dir)
    warehouse = ScratchWarehouse(snapshot, "prediction").warehouse
    rescored_df = maintenance.rescore(
        warehouse, snapshot.spectra(), snapshot.models(), run_time
    )
    flags_df = rescored_df.withColumn("rescored", F.lit(True))
    return (
        warehouse.predictions.read()
        .join(flags_df, "id", "left")
        .fillna(False, ["rescored"])
    )
