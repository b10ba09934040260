"""Per-batch trends in concentration and prediction error."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchspectra.functions.scalars import finite_or_null, is_finite
from batchspectra.operators.ordered import (
    CHUNK,
    compute_exact_percentiles,
    cumulative_frame,
    with_trailing_window,
    with_chunks,
)
from batchspectra.operators.relational import (
    join_group_stats,
    latest_per_id,
    build_latest_value_exprs,
    union_all,
)
from batchspectra.schemas import MEASURED
from batchspectra.sources.scratch import stage

STAGE_HOURS = 24
LAST_STAGE = 12

_CUSUM_SIDES = ("high", "low")


def rolling_error(
    pairs: DataFrame, size: int = 25, like: DataFrame | None = None
) -> DataFrame:
    """Compute each batch's rolling mean prediction, bias and RMSE over the last ``size`` pairs.

    ``like`` is a cheaper DataFrame with roughly the same ids, used to choose chunk boundaries.
    """

    def add_window_sums(df: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(1 - size, 0)
        error = F.col("error")
        return df.withColumns(
            {
                "n_window": F.least(F.row_number().over(window), F.lit(size)),
                "predicted_sum": F.sum("predicted").over(frame),
                "error_sum": F.sum(error).over(frame),
                "square_sum": F.sum(error * error).over(frame),
            }
        )

    chunked_df = with_chunks(
        pairs.select("id", "batch_number", "predicted", "error"), "id", like
    )
    return with_trailing_window(
        chunked_df, ["id"], ["batch_number"], size - 1, add_window_sums
    ).selectExpr(
        "id",
        "batch_number",
        "n_window",
        "predicted_sum / n_window AS mean_predicted",
        "error_sum / n_window AS bias",
        "sqrt(square_sum / n_window) AS rmse",
    )


def residual_cusum(
    pairs: DataFrame, allowance: float = 1.0, like: DataFrame | None = None
) -> DataFrame:
    """Compute the two-sided CUSUM of each batch's errors, in id order.

    Each chunk's CUSUM is first computed from 0. For a higher initial value, the whole chunk is
    equivalent to two steps: add its minimum prefix sum (at most 0), then add its final local CUSUM.
    A CUSUM over those steps gives every chunk its true initial value, which affects the result
    only until the chunk's first reset.
    ``like`` is a cheaper DataFrame with roughly the same ids, used to choose chunk boundaries.
    """
    chunk_keys = ["batch_number", CHUNK]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("id")
    steps_df = (
        with_chunks(pairs.select("id", "batch_number", "error"), "id", like)
        .repartition(*chunk_keys)
        .withColumns(
            {"high": F.col("error") - allowance, "low": -F.col("error") - allowance}
        )
        .withColumns(
            {
                f"total_{side}": F.sum(side).over(cumulative_frame(chunk_window))
                for side in _CUSUM_SIDES
            }
        )
    )
    local_cusum_df = _with_cusum(steps_df, chunk_window)

    chunk_ends_df = local_cusum_df.groupBy(*chunk_keys).agg(
        *map(
            F.expr,
            build_latest_value_exprs(
                "id", ["total_high", "total_low", "cusum_high", "cusum_low"]
            ),
        )
    )
    chunk_steps_df = chunk_ends_df.selectExpr(
        *chunk_keys,
        """stack(3,
            0, 0D, 0D,
            1, total_high - cusum_high, total_low - cusum_low,
            2, cusum_high, cusum_low
        ) AS (turn, high, low)""",
    )
    chunk_starts_df = (
        _with_cusum(
            chunk_steps_df, Window.partitionBy("batch_number").orderBy(CHUNK, "turn")
        )
        .where("turn = 0")
        .selectExpr(
            *chunk_keys, *(f"cusum_{side} AS start_{side}" for side in _CUSUM_SIDES)
        )
    )
    return local_cusum_df.join(chunk_starts_df, chunk_keys).selectExpr(
        "id",
        "batch_number",
        "error",
        "greatest(cusum_high, start_high + total_high) AS cusum_high",
        "greatest(cusum_low, start_low + total_low) AS cusum_low",
    )


def _with_cusum(steps_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``cusum_high`` and ``cusum_low``: running sums of ``high`` and ``low``, reset at 0.

    The CUSUM equals the running sum minus its running minimum. Negative steps are first clamped to
    the sum of the positive steps so far. This leaves the result unchanged but prevents an outlier
    prediction from causing a loss of floating-point precision.
    """
    frame, zero = cumulative_frame(window), F.lit(0.0)
    positive_sums, running_sums, cusums = {}, {}, {}
    for side in _CUSUM_SIDES:
        clamped_step = F.greatest(side, -F.col(f"climbed_{side}"))
        running_min = F.least(F.min(f"level_{side}").over(frame), zero)
        positive_sums[f"climbed_{side}"] = F.sum(F.greatest(side, zero)).over(frame)
        running_sums[f"level_{side}"] = F.sum(clamped_step).over(frame)
        cusums[f"cusum_{side}"] = F.col(f"level_{side}") - running_min
    return (
        steps_df.withColumns(positive_sums)
        .withColumns(running_sums)
        .withColumns(cusums)
        .drop(*positive_sums, *running_sums)
    )


def summarize_batches(samples_df: DataFrame, predictions_df: DataFrame) -> DataFrame:
    """Summarize each batch's time range, sample counts, faults and peak and final concentration."""
    value_cols = ["batch_number", "time_hrs", MEASURED, "fault_reference"]
    scored_ids_df = predictions_df.select("id", F.lit(True).alias("scored"))
    latest_df = (
        union_all([samples_df, scored_ids_df])
        .groupBy("id")
        .agg(
            *map(F.expr, build_latest_value_exprs("sample_ts", value_cols)),
            F.max("scored").alias("scored"),
        )
        .where(F.col("sample_ts").isNotNull())
    )

    # The table stores a missing concentration as 0.
    has_concentration = is_finite(MEASURED) & (F.col(MEASURED) > 0)
    peak = F.min(F.when(has_concentration, F.struct(-F.col(MEASURED), "id", MEASURED)))
    return latest_df.groupBy("batch_number").agg(
        F.count("*").alias("n_samples"),
        F.min("sample_ts").alias("first_ts"),
        F.max("sample_ts").alias("last_ts"),
        F.max(finite_or_null("time_hrs")).alias("duration_hrs"),
        F.count_if(F.col("fault_reference") == 1).alias("n_faulty"),
        F.count("scored").alias("n_scored"),
        peak[MEASURED].alias("peak_concentration"),
        peak["id"].alias("peak_id"),
        F.max_by(MEASURED, F.when(has_concentration, F.col("id"))).alias(
            "final_concentration"
        ),
    )


def compute_trajectory_envelope(samples_df: DataFrame) -> DataFrame:
    """Compare concentrations per batch and process day with the band of fault-free batches."""
    hours = F.col("time_hrs")
    concentration = F.col(MEASURED)
    is_valid = (
        is_finite(hours) & is_finite(concentration) & (hours > 0) & (concentration > 0)
    )
    stage_index = F.floor(F.least(hours / STAGE_HOURS, F.lit(LAST_STAGE))).cast("int")
    latest_df = stage(
        latest_per_id(samples_df).select(
            "id",
            "batch_number",
            "fault_reference",
            MEASURED,
            F.when(is_valid, stage_index).alias("stage"),
        )
    )
    valid_df = latest_df.where(F.col("stage").isNotNull())

    fault_free_batches_df = (
        latest_df.groupBy("batch_number")
        .agg(
            F.count("*").alias("size"),
            F.count_if(F.col("fault_reference") == 1).alias("faults"),
        )
        .where(F.col("faults") == 0)
    )
    reference_df = join_group_stats(
        valid_df, stage(fault_free_batches_df), "batch_number", "size"
    )
    percentiles = {"band_low": 5, "band_median": 50, "band_high": 95}
    bands_df = compute_exact_percentiles(
        reference_df, "stage", MEASURED, percentiles, like=valid_df
    )

    # Safe to broadcast: there is one band per stage, so at most 13 rows.
    return (
        valid_df.join(F.broadcast(bands_df), "stage", "left")
        .groupBy("batch_number", "stage")
        .agg(
            F.count("*").alias("n"),
            F.avg(concentration).alias("mean_concentration"),
            *(F.max(name).alias(name) for name in percentiles),
            F.sum((concentration < F.col("band_low")).cast("int")).alias("n_below"),
            F.sum((concentration > F.col("band_high")).cast("int")).alias("n_above"),
        )
    )
