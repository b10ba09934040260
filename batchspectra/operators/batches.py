"""Segment rows into production batches by start marker, and reconcile them with plant lots."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from batchspectra.functions.scalars import finite_or_null, is_finite
from batchspectra.functions.times import SAMPLE_PERIOD, fixed_rate_timestamp
from batchspectra.operators.ordered import (
    CHUNK,
    before,
    cumulative_max,
    reverse_cumulative_min,
    with_running_aggregates,
    cumulative_sum,
    with_chunks,
)
from batchspectra.schemas import BATCH_START_HOURS
from batchspectra.sources.scratch import stage

# Number of batches completed before the first deployment and used to calibrate the model.
CALIBRATION_BATCHES = 30


def is_batch_start(hours: Column | None = None) -> Column:
    """Return true where the process time exactly equals the first sampling time of a batch."""
    return (F.col("time_h") if hours is None else hours).eqNullSafe(BATCH_START_HOURS)


def assign_batch_numbers(rows: DataFrame, marker: Column | None = None) -> DataFrame:
    """Add ``batch_number``, the running count of markers in id order (0 before the first)."""
    marker = is_batch_start() if marker is None else marker
    n_markers = cumulative_sum(F.when(marker, 1).otherwise(0))
    return with_running_aggregates(
        with_chunks(rows, "id"), ["id"], batch_number=n_markers
    ).drop(CHUNK)


def segment_batches(rows: DataFrame, marker: Column | None = None) -> DataFrame:
    """Add a 1-based ``batch_number`` and drop the rows before the first marker."""
    return assign_batch_numbers(rows, marker).where(F.col("batch_number") > 0)


class OpenBatch(NamedTuple):
    """The batch of the last processed row, and that row's position within it."""

    batch_number: int = 0
    batch_start_id: int | None = None
    sample_no: int = 0


def continue_batch_numbering(rows: DataFrame, open_batch: OpenBatch) -> DataFrame:
    """Assign each row its batch number, start id and position, resuming from ``open_batch``."""
    segmented_df = with_running_aggregates(
        with_chunks(rows.select("id", "time_h"), "id"),
        ["id"],
        new_batches=cumulative_sum(is_batch_start().cast("int")),
        start_id=cumulative_max(F.when(is_batch_start(), F.col("id"))),
    )
    numbered_df = with_running_aggregates(
        segmented_df, ["id"], ["new_batches"], position=cumulative_sum(F.lit(1))
    )
    sample_offset = F.when(F.col("new_batches") == 0, open_batch.sample_no).otherwise(0)
    return numbered_df.select(
        "id",
        (F.col("new_batches") + open_batch.batch_number).alias("batch_number"),
        F.coalesce("start_id", F.lit(open_batch.batch_start_id)).alias(
            "batch_start_id"
        ),
        (F.col("position") + sample_offset).alias("sample_no"),
    ).where(F.col("batch_number") > 0)


@dataclass(frozen=True)
class LeadingBatches:
    """Id boundaries of the first ``count`` batches, as literal filters for predicate pushdown."""

    count: int
    starts: Sequence[Row]

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        count: int = CALIBRATION_BATCHES,
        marker: Column | None = None,
    ) -> "LeadingBatches":
        """Locate the first ``count`` batches with a top-k over the markers, avoiding a shuffle."""
        markers_df = rows.where(is_batch_start() if marker is None else marker).select(
            "id"
        )
        return cls(count, markers_df.orderBy("id").limit(count + 1).collect())

    def later(self) -> Column:
        """Return a predicate matching rows after the leading batches."""
        return self._from_start(self.count)

    def inside(self) -> Column:
        """Return a predicate matching rows in the leading batches."""
        return self._from_start(0) & ~self.later()

    def _from_start(self, index: int) -> Column:
        return (
            F.col("id") >= self.starts[index].id
            if index < len(self.starts)
            else F.lit(False)
        )


def build_batch_context(
    raw: DataFrame,
    anchor_time: datetime,
    completed_batches: int = CALIBRATION_BATCHES,
    step: timedelta = SAMPLE_PERIOD,
) -> DataFrame:
    """Return each row's batch number and fixed-rate sample timestamp.

    The first row after the completed batches is assigned ``anchor_time``. If there are too few
    batches, the first row of the last batch is used instead.
    """
    df = raw.select("id", "time_h")
    starts = LeadingBatches.find(df, completed_batches).starts
    sample_ts = fixed_rate_timestamp(
        "id", starts[-1].id if starts else 0, anchor_time, step
    )
    return segment_batches(df).withColumn("sample_ts", sample_ts)


def batch_intervals(raw: DataFrame) -> DataFrame:
    """Return one row per batch with its half-open id range, row count and maximum process time."""
    batches_df = (
        segment_batches(raw.select("id", "time_h"))
        .groupBy("batch_number")
        .agg(
            F.min("id").alias("start_id"),
            (F.max("id") + 1).alias("end_id"),
            F.count("*").alias("n_rows"),
            F.max(finite_or_null("time_h")).alias("max_time_h"),
        )
    )
    # Also emit each batch's start id as the previous batch's end, to avoid an unpartitioned window.
    stacked_df = batches_df.selectExpr("""stack(2,
            batch_number, start_id, end_id, n_rows, max_time_h,
            batch_number - 1, NULL, start_id, NULL, NULL
        ) AS (batch_number, start_id, next_start_id, n_rows, max_time_h)""")
    aggregates = (F.max(name).alias(name) for name in stacked_df.columns[1:])
    return (
        stacked_df.where(F.col("batch_number") > 0)
        .groupBy("batch_number")
        .agg(*aggregates)
    )


def reconcile_batch_ids(raw: DataFrame) -> DataFrame:
    """Return each overlapping (marker-derived batch, plant lot) pair, flagging one-to-one pairs."""
    overlaps_df = stage(
        assign_batch_numbers(raw.select("id", "time_h", "batch_id"))
        .where(F.col("batch_id").isNotNull())
        .groupBy("batch_number", "batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
    )
    # One lot can overlap every batch, so aggregate the counts and join them back to avoid skew.
    counts_df = overlaps_df
    for key, count_col in (
        ("batch_number", "lots_in_batch"),
        ("batch_id", "batches_in_lot"),
    ):
        counts_df = counts_df.join(
            overlaps_df.groupBy(key).agg(F.count("*").alias(count_col)), key
        )
    return counts_df.selectExpr(
        *overlaps_df.columns,
        "lots_in_batch",
        "batches_in_lot",
        "lots_in_batch = 1 AND batches_in_lot = 1 AND batch_number != 0 AS agrees",
    )


def audit_process_clock(raw: DataFrame) -> DataFrame:
    """Count how often each lot's process time is missing, restarts, stalls or runs backward."""
    df = raw.where(F.col("batch_id").isNotNull()).select(
        "batch_id", "id", finite_or_null("time_h").alias("hours")
    )

    def diff_from_previous(
        current_col: str, previous_col: str, window: WindowSpec
    ) -> Column:
        return F.col(current_col) - F.last(previous_col, ignorenulls=True).over(
            before(window)
        )

    # Count time steps within each chunk first, then add the steps that cross chunk boundaries.
    chunk_window = Window.partitionBy("batch_id", CHUNK).orderBy("id")
    id_with_hours = F.when(F.col("hours").isNotNull(), F.col("id"))
    step = F.col("step")
    chunks_df = (
        with_chunks(df, "id")
        .withColumn("step", diff_from_previous("hours", "hours", chunk_window))
        .groupBy("batch_id", CHUNK)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("hours").isNull()).alias("n_missing"),
            F.count_if(is_batch_start(F.col("hours"))).alias("n_markers"),
            F.count_if(step == 0).alias("n_stalled"),
            F.count_if(step < 0).alias("n_backward"),
            F.max(step).alias("max_step_h"),
            F.min_by("hours", id_with_hours).alias("first_hours"),
            F.max_by("hours", id_with_hours).alias("last_hours"),
        )
    )
    lot_window = Window.partitionBy("batch_id").orderBy(CHUNK)
    return (
        chunks_df.withColumn(
            "step", diff_from_previous("first_hours", "last_hours", lot_window)
        )
        .groupBy("batch_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_missing", "n_markers")),
            (F.sum("n_stalled") + F.count_if(step == 0)).alias("n_stalled"),
            (F.sum("n_backward") + F.count_if(step < 0)).alias("n_backward"),
            F.max(F.greatest("max_step_h", step)).alias("max_step_h"),
        )
    )


def interpolate_concentration(raw: DataFrame) -> DataFrame:
    """Fill missing concentrations within each lot by linear interpolation on id.

    Rows with a measurement on only one side take the nearest measured value.
    """
    df = raw.select(
        "id", "batch_id", finite_or_null("penicillin_g_l").alias("measured")
    )
    is_valid = is_finite("measured") & F.col("batch_id").isNotNull()
    point = F.when(is_valid, F.struct("id", "measured"))
    df = with_running_aggregates(
        with_chunks(df, "id"),
        ["id"],
        ["batch_id"],
        below=cumulative_max(point),
        above=reverse_cumulative_min(point),
    )

    below, above = F.col("below"), F.col("above")
    fraction = (F.col("id") - below["id"]) / (above["id"] - below["id"])
    interpolated = (
        below["measured"] + (above["measured"] - below["measured"]) * fraction
    )
    method = (
        F.when(F.col("measured").isNotNull(), "measured")
        .when(below.isNotNull() & above.isNotNull(), "interpolated")
        .when(below.isNotNull() | above.isNotNull(), "nearest")
        .otherwise("none")
    )
    concentration = F.coalesce(
        "measured", interpolated, below["measured"], above["measured"]
    )
    return df.select(
        "id", "batch_id", concentration.alias("concentration"), method.alias("method")
    )
