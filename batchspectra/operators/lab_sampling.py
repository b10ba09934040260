"""Evaluate how well spectral predictions can replace lab samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.scalars import is_finite
from batchspectra.operators.relational import join_group_stats
from batchspectra.sources.scratch import stage


def backtest(
    predictions_df: DataFrame, intervals: Sequence[int] = (12, 24, 48)
) -> DataFrame:
    """Compute per-batch RMSE when simulating one lab sample per interval of process hours.

    The first row in each period is the lab sample and the rest are test rows. Each test row is
    predicted three ways: from the lab sample's value, from its own spectrum, and from its spectrum
    corrected for the lab sample's error. Rows with a time or lab value of 0 (missing) are excluded.
    """
    valid_df = predictions_df.where(is_finite("time_hrs")).where(
        "time_hrs > 0 AND measured > 0"
    )
    valid_df = stage(
        valid_df.select("id", "batch_number", "time_hrs", "measured", "error")
    )
    # Round down with modulo, because the floor of a large double would overflow an integer.
    elapsed = F.col("time_hrs") / F.col("interval_hrs")
    period = F.struct(
        "interval_hrs", "batch_number", (elapsed - elapsed % 1).alias("number")
    )
    exploded_df = valid_df.withColumn("interval_hrs", F.explode(F.lit(list(intervals))))
    exploded_df = exploded_df.withColumn("period", period)

    first_sample = F.min(F.struct("time_hrs", "id", "measured", "error")).alias("lab")
    lab_samples_df = stage(
        exploded_df.groupBy("period").agg(first_sample, F.count("*").alias("n_rows"))
    )
    is_test = F.col("id") != F.col("lab.id")

    def rmse(error: Column) -> Column:
        return F.sqrt(F.avg(F.when(is_test, error * error)))

    return (
        join_group_stats(exploded_df, lab_samples_df, "period", "n_rows", row_bytes=160)
        .groupBy("interval_hrs", "batch_number")
        .agg(
            F.count_if(~is_test).alias("n_lab"),
            F.count_if(is_test).alias("n_test"),
            rmse(F.col("lab.measured") - F.col("measured")).alias("lab_only_rmse"),
            rmse(F.col("error")).alias("spectrum_only_rmse"),
            rmse(F.col("error") - F.col("lab.error")).alias("corrected_rmse"),
        )
    )
