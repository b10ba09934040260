"""Bootstrap confidence intervals for the overall error metrics, resampling whole batches."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import column_to_numpy
from batchspectra.operators.accuracy import (
    ERROR_SUMS,
    sum_columns,
    error_metrics,
    error_sums,
)
from batchspectra.operators.ordered import (
    group_sum,
    with_running_aggregates,
    cumulative_sum,
    with_random_order,
)
from batchspectra.sources.scratch import stage


def bootstrap_accuracy(
    pairs_df: DataFrame,
    n_resamples: int = 2000,
    confidence: float = 0.95,
    seed: int = 1,
    block_size: int = 512,
) -> DataFrame:
    """Compute overall bias, MAE and RMSE with percentile bootstrap confidence intervals.

    Pairs are first aggregated to one row of sums per batch. The batches are partitioned into
    blocks, and each block draws its portion of every resample, so no task needs the full list of
    batches and every resample still has exactly as many draws as there are batches.
    """

    def resample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("rank")
        index = block["block"][0].as_py()
        n_batches = block["n_batches"][0].as_py()
        draws = _count_block_draws(index, block_size, n_batches, n_resamples, seed)
        probabilities = np.full(len(block), 1 / len(block))
        draw_counts = np.random.default_rng([seed, 0, index]).multinomial(
            draws, probabilities
        )
        # Resample 0 is the original sample: every batch has weight 1.
        weights = np.vstack([np.ones(len(block)), draw_counts])
        sums = {name: weights @ column_to_numpy(block, name) for name in ERROR_SUMS}
        return pa.table(
            {"resample": np.arange(len(weights)), "draws": weights.sum(axis=1), **sums}
        )

    batches_df = stage(pairs_df.groupBy("batch_number").agg(*error_sums()))
    agg_cols = ["draws", *ERROR_SUMS]
    ranked_df = with_running_aggregates(
        with_random_order(batches_df, "batch_number", "lot", seed),
        ["lot"],
        rank=cumulative_sum(F.lit(1)),
        n_batches=group_sum(F.lit(1)),
    )
    metrics_df = (
        ranked_df.withColumn("block", F.expr(f"(rank - 1) div {block_size}"))
        .groupBy("block")
        .applyInArrow(
            resample_block,
            ", ".join(["resample long", *(f"{c} double" for c in agg_cols)]),
        )
        .groupBy("resample")
        .agg(*sum_columns(agg_cols))
        .select("resample", "draws", *error_metrics())
        .unpivot(["resample", "draws"], None, "metric", "value")
    )

    def compute_percentile(quantile: float) -> Column:
        return F.expr(
            f"percentile_disc({quantile}D) WITHIN GROUP (ORDER BY value) FILTER (WHERE resample > 0)"
        )

    return metrics_df.groupBy("metric").agg(
        F.max("draws").cast("long").alias("n_batches"),
        F.min_by("value", "resample").alias("estimate"),
        compute_percentile((1 - confidence) / 2).alias("ci_low"),
        compute_percentile((1 + confidence) / 2).alias("ci_high"),
    )


def _count_block_draws(
    index: int, block_size: int, n_batches: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return the number of draws allocated to block ``index`` in each resample.

    The draws are split binomially down a binary tree over the blocks. Each node's RNG is seeded by
    its block range, so all blocks compute the same splits without coordination.
    """

    def count_batches(low: int, high: int) -> int:
        return min(high * block_size, n_batches) - low * block_size

    draws = np.full(n_resamples, n_batches)
    low, high = 0, -(-n_batches // block_size)
    while high - low > 1:
        middle = (low + high) // 2
        left_fraction = count_batches(low, middle) / count_batches(low, high)
        left = np.random.default_rng([seed, 1, low, high]).binomial(
            draws, left_fraction
        )
        draws, low, high = (
            (left, low, middle) if index < middle else (draws - left, middle, high)
        )
    return draws
