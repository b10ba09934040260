"""Data quality checks on loads: late-arriving rows, time gaps and cross-table reconciliation."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.functions.times import (
    CYCLE,
    LOAD_LOOKBACK,
    SECOND,
    ceil_to,
    earlier_by,
    floor_to,
    to_micros,
    utc_date,
)
from batchspectra.operators.ordered import before
from batchspectra.operators.relational import union_target_tables, union_all

# 2 ** 14 retained hashes: exact up to that many ids, with a standard error of 0.8% beyond.
_SKETCH_BITS = 14


def find_late_rows(
    feed_df: DataFrame, period: timedelta = CYCLE, lookback: timedelta = LOAD_LOOKBACK
) -> DataFrame:
    """Return samples that are already behind the high-water mark at their first eligible load."""
    scheduled_df = feed_df.select(
        "id",
        "batch_number",
        "sample_ts",
        ceil_to("greatest(sample_ts, arrived_ts)", period).alias("run_ts"),
    )
    sample_ts = F.col("sample_ts")
    lookback_start = earlier_by("run_ts", lookback)

    # This unpartitioned window has one row per run, so it grows with time, not with data volume.
    prev_max_ts = F.max("reached").over(before(Window.orderBy("run_ts")))
    watermarks_df = (
        scheduled_df.groupBy("run_ts")
        .agg(floor_to("max(sample_ts)", SECOND).alias("reached"))
        .select("run_ts", F.greatest(lookback_start, prev_max_ts).alias("mark_ts"))
    )

    # A watermark cannot be later than both the previous run and the start of the lookback.
    delayed_df = scheduled_df.where(
        sample_ts < earlier_by("run_ts", min(period, lookback))
    ).distinct()
    cause = F.when(sample_ts < lookback_start, "beyond_lookback").otherwise(
        "behind_mark"
    )
    return (
        delayed_df.join(watermarks_df, "run_ts")
        .where(sample_ts < F.col("mark_ts"))
        .select(*scheduled_df.columns, "mark_ts", cause.alias("cause"))
    )


def find_load_gaps(
    tables: Mapping[str, DataFrame], threshold: timedelta = LOAD_LOOKBACK
) -> DataFrame:
    """Return the intervals longer than ``threshold`` that have no samples, per table.

    Such a gap cannot fit inside a time bucket of length ``threshold``, so only the first and last
    timestamps of each bucket are compared.
    """
    buckets_df = (
        union_target_tables(tables)
        .groupBy("target", floor_to("sample_ts", threshold).alias("slot"))
        .agg(F.min("sample_ts").alias("first_ts"), F.max("sample_ts").alias("last_ts"))
    )
    gaps_df = buckets_df.select(
        "target",
        F.lag("last_ts")
        .over(Window.partitionBy("target").orderBy("slot"))
        .alias("gap_start"),
        F.col("first_ts").alias("gap_end"),
    )
    gap_us = F.unix_micros("gap_end") - F.unix_micros("gap_start")
    return gaps_df.where(gap_us > to_micros(threshold)).withColumn(
        "gap_seconds", gap_us / 1e6
    )


def reconcile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count present, missing and conflicting ids and duplicate rows per sample date and table."""

    def select_versions(target: str, df: DataFrame) -> DataFrame:
        version_col = "scored_ts" if "scored_ts" in df.columns else "sample_ts"
        return df.select("id", "sample_ts", F.col(version_col).alias(target))

    per_id_df = (
        union_all(select_versions(*table) for table in tables.items())
        .groupBy("id")
        .agg(
            utc_date("min(sample_ts)").alias("sample_date"),
            *(F.count(target).alias(f"{target}_rows") for target in tables),
            *(
                (F.min(target) < F.max(target)).alias(f"{target}_differs")
                for target in tables
            ),
        )
    )

    def count_ids(target: str):
        n_present = F.count_if(F.col(f"{target}_rows") > 0)
        return F.struct(
            F.lit(target).alias("target"),
            F.count("*").alias("n_expected"),
            n_present.alias("n_present"),
            (F.count("*") - n_present).alias("n_missing"),
            (F.sum(f"{target}_rows") - n_present).alias("n_surplus"),
            F.count_if(F.col(f"{target}_differs")).alias("n_conflicting"),
        )

    daily_df = per_id_df.groupBy("sample_date").agg(
        F.array(*map(count_ids, tables)).alias("targets")
    )
    return daily_df.select("sample_date", F.inline("targets"))


def summarize_loaded_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, latest time and approximate distinct ids, daily and overall.

    A theta sketch depends only on the set of ids, so duplicates and row order do not affect it. The
    overall estimate comes from the union of the daily sketches.
    """
    daily_df = (
        union_target_tables(tables)
        .groupBy("target", utc_date("sample_ts").alias("day"))
        .agg(
            F.count("*").alias("n_rows"),
            F.max("sample_ts").alias("latest_ts"),
            F.theta_sketch_agg("id", _SKETCH_BITS).alias("ids"),
        )
    )
    return (
        daily_df.withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("target", "period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.max("latest_ts").alias("latest_ts"),
            F.theta_sketch_estimate(F.theta_union_agg("ids", _SKETCH_BITS)).alias(
                "approx_ids"
            ),
        )
    )
