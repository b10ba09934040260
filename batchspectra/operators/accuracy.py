"""Accuracy reports on pairs of ``measured`` and ``predicted`` concentration and their ``error``."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.operators.ordered import CHUNK, before, cumulative_frame, with_chunks
from batchspectra.schemas import CONTROL_MODE

ERROR_SUMS = {
    "n": "count(error)",
    "error_sum": "sum(error)",
    "absolute_sum": "sum(abs(error))",
    "square_sum": "sum(error * error)",
}
CONDITIONS = ("fault_reference", CONTROL_MODE, "pat_control", "fault_flag")

# Concentrations at or above this value (g/L) fall into the last bin of the dashboard's plots.
PLOT_LIMIT = 40


def error_sums() -> list[Column]:
    """Return additive aggregates of ``error`` that can be rolled up to a coarser grain."""
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in ERROR_SUMS.items()]


def error_metrics() -> list[Column]:
    """Derive ``bias``, ``mae`` and ``rmse`` from the ``error_sums`` columns; null if ``n`` is 0."""
    return [
        F.expr("try_divide(error_sum, n) AS bias"),
        F.expr("try_divide(absolute_sum, n) AS mae"),
        F.expr("sqrt(try_divide(square_sum, n)) AS rmse"),
    ]


def sum_columns(names: Iterable[str]) -> list[Column]:
    """Return a sum aggregate for each column, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in names]


def _scope_column() -> Column:
    return (
        F.when(F.col("batch_number").isNull(), "all").otherwise("batch").alias("scope")
    )


def _bin(col_name: str, width: int) -> Column:
    """Return the fixed-width bin index, or -1 if negative. Values are capped at ``PLOT_LIMIT``."""
    bin_index = F.floor(F.least(F.col(col_name), F.lit(PLOT_LIMIT)) / width)
    return F.when(F.col(col_name) < 0, -1).otherwise(bin_index).cast("int")


def accuracy_by_batch(pairs_df: DataFrame) -> DataFrame:
    """Compute the count, means and error metrics per batch and overall."""
    series = ("measured", "predicted")
    return (
        pairs_df.groupBy("batch_number")
        .agg(*error_sums(), *sum_columns(series))
        .rollup("batch_number")
        .agg(*sum_columns([*ERROR_SUMS, *series]))
        .select(
            _scope_column(),
            "batch_number",
            "n",
            *((F.col(name) / F.col("n")).alias(f"mean_{name}") for name in series),
            *error_metrics(),
        )
    )


def accuracy_by_condition(pairs_df: DataFrame) -> DataFrame:
    """Compute error metrics over a cube of the operating conditions; null means all values."""
    return (
        pairs_df.groupBy(*CONDITIONS)
        .agg(*error_sums())
        .cube(*CONDITIONS)
        .agg(*sum_columns(ERROR_SUMS))
        .select(*CONDITIONS, "n", *error_metrics())
    )


def concentration_histogram(pairs_df: DataFrame, width: int = 2) -> DataFrame:
    """Count measured and predicted values in bins of ``width`` g/L. Bin 0 holds negative values."""
    counts_df = (
        pairs_df.unpivot([], ["measured", "predicted"], "series", "value")
        .groupBy("series", (_bin("value", width) + 1).alias("bin"))
        .agg(F.count("*").alias("n"))
    )
    return counts_df.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("series"))
    )


def parity_grid(pairs_df: DataFrame) -> DataFrame:
    """Build a 2D histogram of predicted against measured values, with bins of 1 by 1 g/L."""
    bin_cols = [
        _bin(name, 1).alias(f"{name}_bin") for name in ("measured", "predicted")
    ]
    return pairs_df.groupBy(*bin_cols).agg(
        F.count("*").alias("n"),
        F.count_distinct("batch_number").alias("n_batches"),
        F.count_if(F.col("fault_flag") == 1).alias("n_flagged"),
    )


def worst_predictions(pairs_df: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each batch's top absolute errors. Spark applies the rank limit before the shuffle."""
    error_window = Window.partitionBy("batch_number").orderBy(
        F.abs("error").desc(), "id"
    )
    detail_cols = ["id", "time_hrs", "fault_flag", "measured", "predicted", "error"]
    return pairs_df.select(
        "batch_number",
        F.row_number().over(error_window).alias("error_rank"),
        *detail_cols,
    ).where(F.col("error_rank") <= top_k)


def recalibrate(pairs_df: DataFrame) -> DataFrame:
    """Regress measured on predicted values per batch, and report the RMSE before and after.

    A batch with constant predictions gets only an offset correction.
    """
    batch_stats_df = pairs_df.groupBy("batch_number").agg(
        F.count("*").alias("n"),
        F.avg("measured").alias("mean_measured"),
        F.avg("predicted").alias("mean_predicted"),
        F.var_pop("measured").alias("variance"),
        F.covar_pop("measured", "predicted").alias("covariance"),
        F.when(F.min("predicted") < F.max("predicted"), F.var_pop("predicted")).alias(
            "spread"
        ),
        F.expr("sqrt(avg(error * error)) AS rmse_before"),
    )
    slope = F.coalesce(F.try_divide("covariance", "spread"), F.lit(1.0))
    return batch_stats_df.withColumn("slope", slope).selectExpr(
        "batch_number",
        "n",
        "slope",
        "mean_measured - slope * mean_predicted AS intercept",
        "rmse_before",
        "least(sqrt(greatest(variance - slope * covariance, 0)), rmse_before) AS rmse_after",
    )


def concentration_quantiles(
    pairs_df: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    sketch_size: int = 2048,
) -> DataFrame:
    """Compute percentiles of measured, predicted and absolute error, per batch and overall.

    Uses one KLL sketch per batch and merges them for the overall result. Results are exact for
    groups of up to ``sketch_size`` pairs; beyond that the rank error is about ``3 / sketch_size``.
    """
    series = {
        "measured": "measured",
        "predicted": "predicted",
        "abs_error": F.abs("error"),
    }
    sketches_df = (
        pairs_df.groupBy("batch_number")
        .agg(
            *(
                F.kll_sketch_agg_double(series[name], sketch_size).alias(name)
                for name in series
            )
        )
        .rollup("batch_number")
        .agg(
            *(F.kll_merge_agg_double(name, sketch_size).alias(name) for name in series)
        )
        .unpivot("batch_number", list(series), "series", "sketch")
    )
    values = F.kll_sketch_get_quantile_double(
        "sketch", F.lit([pct / 100 for pct in percentiles])
    )
    return sketches_df.select(
        "*", F.posexplode(values).alias("position", "value")
    ).select(
        _scope_column(),
        "batch_number",
        "series",
        F.lit(list(percentiles))[F.col("position")].alias("pct"),
        F.kll_sketch_get_n_double("sketch").alias("n"),
        "value",
    )


def compute_ks_distance(
    pairs_df: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the two series, per batch and overall.

    The difference between the cumulative counts is a running sum over the sorted values. Each chunk
    is reduced to its total and its two extrema, and only those are combined across chunks.
    ``like`` is a cheaper DataFrame whose ``value`` is distributed like the concentrations.
    """
    points_df = pairs_df.selectExpr(
        "explode(array(batch_number, NULL)) AS batch_number", "measured", "predicted"
    ).selectExpr(
        "batch_number", "stack(2, measured, 1, predicted, -1) AS (value, step)"
    )

    chunk_window = Window.partitionBy("batch_number", CHUNK).orderBy("value")
    steps_df = points_df.groupBy("batch_number", "value").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("n")
    )
    chunks_df = (
        with_chunks(steps_df, "value", like=points_df if like is None else like)
        .withColumn("lead", F.sum("step").over(cumulative_frame(chunk_window)))
        .groupBy("batch_number", CHUNK)
        .agg(
            *sum_columns(["step", "n"]),
            F.min(F.struct((-F.col("lead")).alias("order"), "value", "lead")).alias(
                "peak"
            ),
            F.min(F.struct(F.col("lead").alias("order"), "value", "lead")).alias(
                "trough"
            ),
        )
    )

    preceding_window = before(Window.partitionBy("batch_number").orderBy(CHUNK))
    diff = F.abs(F.col("carried") + F.col("extreme.lead"))
    return (
        chunks_df.withColumn(
            "carried", F.coalesce(F.sum("step").over(preceding_window), F.lit(0))
        )
        .withColumn("n", F.sum("n").over(Window.partitionBy("batch_number")))
        .withColumn("extreme", F.explode(F.array("peak", "trough")))
        .groupBy("batch_number", "n")
        .agg(
            F.max(diff).alias("gap"),
            F.min(F.struct(-diff, "extreme.value")).alias("widest"),
        )
        .select(
            _scope_column(),
            "batch_number",
            "n",
            (F.col("gap") / F.col("n")).alias("ks"),
            F.col("widest.value").alias("at_value"),
        )
    )
