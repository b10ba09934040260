"""Replays of a snapshot through the streaming jobs. Each returns its job's final output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.functions.scalars import sum_or_zero
from batchspectra.operators.batches import is_batch_start
from batchspectra.operators.relational import union_all
from batchspectra.plans.calibration import parameters_by_channel
from batchspectra.schemas import MEASURED, PREDICTED
from batchspectra.session import run_concurrently
from batchspectra.sources.lake import Lake, read_folder
from batchspectra.sources.model_store import (
    get_latest_valid_model,
    next_model_id,
    read_models,
)
from batchspectra.sources.scratch import scratch_folder
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import Warehouse
from batchspectra.streaming import ingest, lag, learning, monitors, serving
from batchspectra.streaming.replay import ReplayInbox, replay


def stream_ingest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV files in micro-batches, and return ingestion metrics per file."""
    inbox = ReplayInbox.of_export(Snapshot(spark, data_dir).export_lines())
    lake = Lake(spark, scratch_folder(spark, "lake"))
    replay(
        spark,
        [inbox],
        partial(ingest.start_ingest, inbox.folder, lake, line_ending="\n"),
    )
    return (
        union_all([lake.process_values(), lake.quarantine()])
        .groupBy("file_name")
        .agg(
            F.count("id").alias("n_landed"),
            F.count("status").alias("n_quarantined"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count_if(is_batch_start()).alias("n_markers"),
            sum_or_zero("penicillin_g_l").alias("concentration_sum"),
        )
    )


def stream_segment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign batch numbers to arriving raw rows, keeping open-batch state across micro-batches."""
    inbox = ReplayInbox.of_rows(
        Snapshot(spark, data_dir).process_values(), "id", n_deliveries=3
    )
    folder = scratch_folder(spark, "context")
    replay(
        spark, [inbox], partial(ingest.start_segmenting, spark, inbox.folder, folder)
    )
    return read_folder(spark, folder, ingest.BATCH_LABELS)


def stream_load_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score each arriving sample exactly once, and join the three output tables on id."""
    snapshot = Snapshot(spark, data_dir)
    inbox = ReplayInbox.of_rows(snapshot.context_feed(), "arrived_ts")
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    inputs = inbox.folder, warehouse, snapshot.raw_samples, snapshot.models
    replay(spark, [inbox], partial(serving.start_load_and_score, *inputs))
    return (
        warehouse.samples.read()
        .select("id", "batch_number", "sample_ts", MEASURED)
        .join(warehouse.raman.read().select("id", "fault_flag"), "id")
        .join(warehouse.predictions.read().select("id", PREDICTED), "id", "left")
    )


def stream_feature_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the dashboard's feature view from the three serving tables."""
    snapshot = Snapshot(spark, data_dir)
    feeds = [
        (snapshot.samples(), "sample_ts"),
        (snapshot.raman(), "sample_ts"),
        (snapshot.predictions(), "scored_ts"),
    ]
    inboxes = run_concurrently(spark, lambda feed: ReplayInbox.of_rows(*feed), feeds)
    folders = [inbox.folder for inbox in inboxes]
    table = serving.feature_table(spark, scratch_folder(spark, "features"))
    replay(spark, inboxes, partial(serving.start_feature_view, *folders, table))
    return serving.current_features(table)


def stream_window_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor prediction accuracy in five-minute tumbling windows of sample time."""
    predictions_df = Snapshot(spark, data_dir).predictions()
    return _run_monitor(monitors.WINDOW_ACCURACY, predictions_df, "scored_ts")


def stream_batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one status row per batch with its latest reading and running aggregates."""
    return _run_monitor(
        monitors.BATCH_PROGRESS, Snapshot(spark, data_dir).samples(), "sample_ts"
    )


def stream_fault_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flagged Raman measurements into fault episodes per batch as they arrive."""
    return _run_monitor(
        monitors.FAULT_EPISODES, Snapshot(spark, data_dir).raman(), "sample_ts"
    )


def stream_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor arrival lag, and count samples that arrive outside the load's lookback window."""
    inbox = ReplayInbox.of_rows(Snapshot(spark, data_dir).context_feed(), "arrived_ts")
    table = lag.lag_table(spark, scratch_folder(spark, "lag"))
    replay(spark, [inbox], partial(lag.start_lag_monitor, inbox.folder, table))
    return table.read()


def stream_update_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the PLS model after each micro-batch of spectra, and return the latest parameters."""
    inbox = ReplayInbox.of_rows(
        Snapshot(spark, data_dir).spectra(), "sample_ts", n_deliveries=3
    )
    model_dir = scratch_folder(spark, "models")
    replay(
        spark,
        [inbox],
        partial(learning.start_model_updates, spark, inbox.folder, model_dir),
    )
    latest_model_df = read_models(spark, model_dir).orderBy(F.desc("model_id")).limit(1)
    return parameters_by_channel(latest_model_df).select(
        "channel", F.col("n_rows").alias("n"), "mean", "std", "coef", "intercept"
    )


def stream_score_with_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score arriving spectra with the live model, promoting retrained models that outperform it."""
    snapshot = Snapshot(spark, data_dir)
    inbox = ReplayInbox.of_rows(snapshot.spectra(), "sample_ts", n_deliveries=3)
    model_dir = scratch_folder(spark, "models")
    output_dir = scratch_folder(spark, "estimates")
    deployed_model = get_latest_valid_model(snapshot.models())
    first_model_id = next_model_id(snapshot.models())

    def start_query(run):
        return learning.start_scoring_with_retraining(
            spark,
            inbox.folder,
            model_dir,
            output_dir,
            run,
            deployed_model,
            first_model_id,
        )

    replay(spark, [inbox], start_query)
    return read_folder(spark, output_dir, learning.LIVE_ESTIMATES)


def _run_monitor(
    monitor: monitors.Monitor, readings_df: DataFrame, order_col: str
) -> DataFrame:
    spark = readings_df.sparkSession
    inbox = ReplayInbox.of_rows(readings_df, order_col)
    folder = scratch_folder(spark, "monitor")
    replay(spark, [inbox], partial(monitor.start, spark, inbox.folder, folder))
    return monitor.table(spark, folder).read()
