"""Audit queries for the load jobs and the serving tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.functions.times import (
    BACKFILL_LOOKBACK,
    CYCLE,
    LOAD_LOOKBACK,
    SCORE_LOOKBACK,
    SECOND,
    as_utc,
    ceil_to,
    earlier_by,
    floor_to,
    within,
)
from batchspectra.jobs.loading import get_latest_timestamps
from batchspectra.operators import audits
from batchspectra.operators.relational import union_target_tables
from batchspectra.plans.serving import LAST_RUN
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.snapshot import Snapshot


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List late-arriving samples that the five-minute load misses and that need a backfill."""
    return audits.find_late_rows(Snapshot(spark, data_dir).context_feed())


def load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages: gaps longer than the lookback in which a serving table has no samples."""
    return audits.find_load_gaps(Snapshot(spark, data_dir).serving())


def reconcile_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check per day that the three serving tables contain the same samples, without duplicates."""
    return audits.reconcile_tables(Snapshot(spark, data_dir).serving())


def approx_loaded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and approximate distinct samples in each serving table, per day and overall."""
    return audits.summarize_loaded_rows(Snapshot(spark, data_dir).serving())


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each serving table."""
    tables = Snapshot(spark, data_dir).serving()
    counts = {
        target: df.agg(F.count("*").alias("n_rows")) for target, df in tables.items()
    }
    return union_target_tables(counts).select("target", "n_rows")


def high_water_mark(
    spark: SparkSession, data_dir: str, run_time: datetime = LAST_RUN + CYCLE
) -> DataFrame:
    """Return each serving table's watermark for the next cycle, bounded by its job's lookback."""
    tables = Snapshot(spark, data_dir).serving()
    end_time = as_utc(run_time)
    lookbacks = {
        "sample": LOAD_LOOKBACK,
        "raman": LOAD_LOOKBACK,
        "prediction": SCORE_LOOKBACK,
    }
    start_times = {
        target: end_time - lookback for target, lookback in lookbacks.items()
    }
    recent_dfs = {
        target: df.where(within("sample_ts", start_times[target], end_time))
        for target, df in tables.items()
    }
    watermarks = start_times | get_latest_timestamps(recent_dfs)
    return create_small_df(
        spark, "target string, mark_ts timestamp", watermarks.items()
    )


def lookback_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start of each job's lookback window for every run with newly arrived rows."""
    feed_df = Snapshot(spark, data_dir).context_feed()
    runs_df = feed_df.groupBy(ceil_to("arrived_ts", CYCLE).alias("run_ts")).agg(
        F.count("*").alias("n_arrived")
    )
    return runs_df.withColumns(
        {
            "score_from": earlier_by("run_ts", SCORE_LOOKBACK),
            "load_from": earlier_by("run_ts", LOAD_LOOKBACK),
            "backfill_from": earlier_by("run_ts", BACKFILL_LOOKBACK),
        }
    )


def truncate_to_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per second: the overlap when resuming from a watermark at that second."""
    samples_df = Snapshot(spark, data_dir).samples()
    return samples_df.groupBy(floor_to("sample_ts", SECOND).alias("second_ts")).agg(
        F.count("*").alias("n_rows")
    )
