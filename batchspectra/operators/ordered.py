"""Skew-resistant running aggregates and trailing windows over ordered groups.

A standard window sends an entire group to one task, and a single batch can be a third of a table.
These operators first range-partition the rows into chunks of roughly equal size. Windows then run
within chunks, and only a few rows per chunk are exchanged between them. Results never depend on the
chunk boundaries.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from batchspectra.functions.scalars import as_column
from batchspectra.session import task_count

CHUNK = "_chunk"
_CHUNKS_PER_TASK = 8
_MAX_CHUNKS = 32768
_MAX_SKETCH_SIZE = 65535
_SKETCH_MERGERS = 256


def _get_chunk_count(rows: DataFrame) -> int:
    return min(_CHUNKS_PER_TASK * task_count(rows.sparkSession), _MAX_CHUNKS)


def _compute_quantile_boundaries(
    rows: DataFrame, order_col: str, n_chunks: int
) -> list[float]:
    """Estimate the distinct interior quantiles of a column with a KLL sketch."""
    n_tasks = task_count(rows.sparkSession)
    sketch_size = min(16 * n_chunks + 1024, _MAX_SKETCH_SIZE)
    sketch_expr = f"kll_sketch_agg_double(double({order_col}), {sketch_size}) AS sketch"
    if n_tasks > _SKETCH_MERGERS:
        rows = rows.groupBy(F.spark_partition_id() % _SKETCH_MERGERS).agg(
            F.expr(sketch_expr)
        )
        sketch_expr = f"kll_merge_agg_double(sketch, {sketch_size}) AS sketch"

    probabilities = ", ".join(f"{i / n_chunks}D" for i in range(n_chunks))
    quantiles_row = (
        rows.selectExpr(sketch_expr)
        .where("kll_sketch_get_n_double(sketch) > 0")
        .selectExpr(f"kll_sketch_get_quantile_double(sketch, array({probabilities}))")
        .first()
    )
    # Adding 0.0 normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as distinct values.
    return (
        sorted({q + 0.0 for q in quantiles_row[0][1:] if math.isfinite(q)})
        if quantiles_row
        else []
    )


def with_chunks(
    rows: DataFrame,
    order_col: str,
    like: DataFrame | None = None,
    n_chunks: int | None = None,
) -> DataFrame:
    """Add a chunk number that increases with the numeric column ``order_col``.

    Boundaries are approximate quantiles, so gaps and outliers don't skew the chunk sizes. They are
    computed from ``like`` if given: a DataFrame that is cheaper to scan and has a similar
    distribution of ``order_col``.
    """
    boundaries = _compute_quantile_boundaries(
        rows if like is None else like, order_col, n_chunks or _get_chunk_count(rows)
    )
    if not boundaries:
        return rows.withColumn(CHUNK, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=order_col,
        outputCol=CHUNK,
        handleInvalid="keep",
    )
    # Joining on a nullable chunk column would add a filter and prevent shuffle reuse across sides.
    return bucketizer.transform(rows).withColumn(
        CHUNK, F.coalesce(F.col(CHUNK).cast("int"), F.lit(0))
    )


def with_random_order(
    rows: DataFrame, key: str, order_col: str, seed: int
) -> DataFrame:
    """Add ``order_col``, a seeded random ordering of a unique integer key, and its chunk number."""
    chunk_bits = (_get_chunk_count(rows) - 1).bit_length()
    hashed_df = rows.withColumn(order_col, F.xxhash64(F.lit(seed), key))
    return hashed_df.withColumn(CHUNK, F.shiftright(order_col, 64 - chunk_bits))


def before(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate that can be reapplied to merge its partial results, and its window frame."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    whole_group: bool = False

    def along(self, partition_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        direction = F.desc_nulls_first if self.backward else F.asc_nulls_first
        return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))


def cumulative_sum(value: Column | str) -> RunningAggregate:
    """Define a sum from the start of the group through the current row."""
    return RunningAggregate(F.sum, as_column(value))


def cumulative_max(value: Column | str) -> RunningAggregate:
    """Define a maximum from the start of the group through the current row."""
    return RunningAggregate(F.max, as_column(value))


def reverse_cumulative_min(value: Column | str) -> RunningAggregate:
    """Define a minimum from the current row through the end of the group."""
    return RunningAggregate(F.min, as_column(value), backward=True)


def group_sum(value: Column | str) -> RunningAggregate:
    """Define a sum over the entire group."""
    return RunningAggregate(F.sum, as_column(value), whole_group=True)


def with_running_aggregates(
    chunked_df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per ``partition_by`` group. ``order_by`` columns must not be null.

    Each chunk is reduced to one row of partial aggregates. A window over those rows computes the
    carry-over from other chunks, which is prepended to the chunk as a row with a null sort key.
    """
    keys = [*partition_by, CHUNK]
    chunk_totals_df = chunked_df.groupBy(*keys).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in columns.items())
    )

    def build_carry_over(name: str, spec: RunningAggregate) -> Column:
        cross_chunk_window = spec.along(partition_by, [CHUNK])
        unbounded_window = cross_chunk_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return spec.aggregate(name).over(
            unbounded_window if spec.whole_group else before(cross_chunk_window)
        )

    carry_over_df = chunk_totals_df.select(
        *keys, *(build_carry_over(*item).alias(item[0]) for item in columns.items())
    )
    input_cols = {
        name: spec.value for name, spec in columns.items() if not spec.whole_group
    }
    result_cols = {
        name: spec.aggregate(name).over(cumulative_frame(spec.along(keys, order_by)))
        for name, spec in columns.items()
    }
    return (
        chunked_df.withColumns(input_cols)
        .unionByName(carry_over_df, allowMissingColumns=True)
        .withColumns(result_cols)
        .where(F.col(order_by[0]).isNotNull())
    )


def with_trailing_window(
    chunked_df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str],
    lookback: int,
    transform: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to add window columns that look back at most ``lookback`` rows per group.

    All but the first ``lookback`` rows of a chunk are computed within the chunk. Those first rows
    depend only on each other and on the last ``lookback`` rows of earlier chunks, so they are
    computed by a second window over just these boundary rows.
    """
    keys = [*partition_by, CHUNK]
    chunk_window = Window.partitionBy(*keys).orderBy(*order_by)
    rows = chunked_df.repartition(*keys).withColumns(
        {
            "_opens": F.row_number().over(chunk_window) <= lookback,
            "_closes": F.lead(order_by[0], lookback).over(chunk_window).isNull(),
        }
    )
    interior_df = transform(rows, chunk_window).where(~F.col("_opens"))
    boundary_df = rows.where(F.col("_opens") | F.col("_closes"))
    boundary_results_df = transform(
        boundary_df, Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return interior_df.unionByName(boundary_results_df.where("_opens")).drop(
        "_opens", "_closes"
    )


def compute_exact_percentiles(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    like: DataFrame | None = None,
) -> DataFrame:
    """Compute exact percentiles per group, with one column per entry in ``percentiles``.

    Uses the nearest-rank method: the smallest value with at least the given percentage of rows at
    or below it. See ``with_chunks`` for ``like``.
    """
    value_counts_df = rows.groupBy(group_col, value_col).agg(
        F.count("*").alias("_weight")
    )
    chunked_df = with_chunks(
        value_counts_df, value_col, like=rows if like is None else like
    )
    ranked_df = with_running_aggregates(
        chunked_df,
        [value_col],
        [group_col],
        _rank=cumulative_sum("_weight"),
        n=group_sum("_weight"),
    )
    return ranked_df.groupBy(group_col).agg(
        *(
            F.min(
                F.when(F.col("_rank") * 100 >= F.col("n") * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        )
    )
