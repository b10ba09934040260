"""DataFrame operations on spectra: packing channels into an array, validation and filtering.

A spectrum is stored in the ``intensities`` column, where index ``i`` holds channel ``2088 - i``.
Filters and models use only complete spectra, and treat null and non-finite intensities as 0.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from batchspectra.functions.blocks import (
    in_blocks,
    spectra_of,
    to_arrow,
    column_to_numpy,
)
from batchspectra.functions.filters import STANDARD_PREPROCESSING
from batchspectra.functions.scalars import finite_or_zero, is_finite
from batchspectra.schemas import CHANNELS, N_CHANNELS, channel_columns
from batchspectra.session import map_arrow_batches
from batchspectra.sources.frames import as_schema
from batchspectra.sources.scratch import stage

TARGET = "penicillin_g_l"


def filter_recorded_rows(raw: DataFrame) -> DataFrame:
    """Keep the wide-format raw rows that have a recorded spectrum."""
    return raw.where(F.col("raman_recorded") == 1)


def filter_complete_spectra(
    spectra: DataFrame, n_channels: int = N_CHANNELS
) -> DataFrame:
    """Keep the rows that have one intensity per channel."""
    return spectra.where(F.size("intensities") == n_channels)


def labelled(spectra: DataFrame, n_channels: int = N_CHANNELS) -> DataFrame:
    """Keep the complete spectra that have a finite lab concentration."""
    return filter_complete_spectra(spectra, n_channels).where(is_finite(TARGET))


def pack_channels(
    raw: DataFrame, *keep: str, channels: Sequence[int] = CHANNELS
) -> DataFrame:
    """Select the ``keep`` columns and pack the channel columns, by label, into ``intensities``."""
    channel_cols = channel_columns(channels)
    available_cols = set(raw.columns)
    if missing_cols := [name for name in channel_cols if name not in available_cols]:
        raise ValueError(
            f"the raw table lacks {len(missing_cols)} channel columns, first {missing_cols[0]}"
        )
    packed = F.expr(f"CAST(array({', '.join(channel_cols)}) AS ARRAY<DOUBLE>)")
    return raw.select(*keep, packed.alias("intensities"))


def select_channels(spectra: DataFrame, channels: Sequence[int]) -> DataFrame:
    """Select channels from complete spectra by label, in the given order."""
    if list(channels) == list(CHANNELS):
        return spectra
    if missing_channels := [channel for channel in channels if channel not in CHANNELS]:
        raise ValueError(
            f"the spectra lack {len(missing_channels)} channels, first {missing_channels[0]}"
        )
    positions = ", ".join(str(CHANNELS.index(channel)) for channel in channels)
    selected_intensities = F.expr(
        f"transform(array({positions}), position -> intensities[position])"
    )
    return spectra.withColumn("intensities", selected_intensities)


def prepare_model_input(
    rows: DataFrame, channels: Sequence[int], *keep: str
) -> DataFrame:
    """Select ``keep`` columns and a model's channels from recorded raw rows or complete spectra."""
    if "intensities" in rows.columns:
        return select_channels(filter_complete_spectra(rows), channels).select(
            *keep, "intensities"
        )
    return pack_channels(filter_recorded_rows(rows), *keep, channels=channels)


def fill_missing_channels(spectra: DataFrame) -> DataFrame:
    """Replace null and non-finite intensities with 0, and count them in ``n_filled``."""
    # Lambdas are interpreted element by element, so whole-array checks let most spectra skip them.
    # array_contains returns null if it finds no match and the array contains a null.
    all_finite = F.expr(
        "array_max(intensities) < double('inf') AND NOT array_contains(intensities, double('-inf'))"
    )
    n_missing = F.size(F.filter("intensities", lambda value: ~is_finite(value)))
    filled = F.transform("intensities", lambda value: finite_or_zero(value))
    return spectra.withColumn(
        "n_filled", F.when(all_finite, 0).otherwise(n_missing)
    ).withColumn(
        "intensities",
        F.when(F.col("n_filled") > 0, filled).otherwise(F.col("intensities")),
    )


def features_of(block: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Compute model features by applying the standard preprocessing to a block's spectra."""
    return STANDARD_PREPROCESSING(spectra_of(block))


def with_target(matrix: np.ndarray, block: pa.RecordBatch) -> np.ndarray:
    """Append the block's lab concentrations to the matrix as its last column."""
    return np.column_stack([matrix, column_to_numpy(block, TARGET)])


def map_spectra(
    spectra: DataFrame,
    keep: Sequence[str],
    output_schema: str,
    compute_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    reads: Sequence[str] = ("intensities",),
) -> DataFrame:
    """Return ``keep`` plus the ``output_schema`` columns, computed per block without a shuffle.

    ``compute_fn`` receives the ``keep`` and ``reads`` columns, and returns one vector per scalar
    output and one matrix per array output.
    """
    input_df = spectra.select(*keep, *(name for name in reads if name not in keep))
    passthrough_fields = [
        StructField(name, input_df.schema[name].dataType) for name in keep
    ]
    schema = StructType([*passthrough_fields, *as_schema(output_schema)])
    column_names = schema.names

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            output_arrays = map(to_arrow, compute_fn(block))
            yield pa.record_batch(
                [*(block[name] for name in keep), *output_arrays], names=column_names
            )

    return map_arrow_batches(input_df, map_partition, schema)


def collect_top_spectra(spectra: DataFrame, scores: DataFrame, top_n: int) -> pa.Table:
    """Collect the rows and ``score`` of the ``top_n`` highest-scoring ids, sorted by id.

    Ranking uses only the narrow scores table, so only the selected spectra leave the executors.
    """
    top_scores_df = stage(
        scores.select("id", "score").orderBy(F.desc("score"), "id").limit(top_n)
    )
    return spectra.join(F.broadcast(top_scores_df), "id").toArrow().sort_by("id")


def explode_by_channel(
    rows: DataFrame,
    keep: Sequence[str],
    array_cols: Sequence[str],
    channels: range = CHANNELS,
) -> DataFrame:
    """Explode the array columns together into one row per input row and ``channel``."""
    first_col, *other_cols = array_cols
    exploded_df = rows.select(
        *keep, *other_cols, F.posexplode(first_col).alias("position", first_col)
    )
    position = F.col("position")
    return exploded_df.select(
        *keep,
        (channels.start + channels.step * position).alias("channel"),
        first_col,
        *(F.col(name)[position].alias(name) for name in other_cols),
    )


def apply_spectral_filter(
    spectra: DataFrame, transform: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Apply a signal filter to complete spectra, returning ``id``, ``channel`` and ``value``."""
    filtered_df = map_spectra(
        filter_complete_spectra(spectra),
        ["id"],
        "value array<double>",
        lambda block: [transform(spectra_of(block))],
    )
    return explode_by_channel(filtered_df, ["id"], ["value"])


def subtract_baseline(spectra: DataFrame) -> DataFrame:
    """Subtract the linear baseline through the endpoints of each complete spectrum.

    The result has the columns ``id``, ``channel`` and ``value``.
    """
    endpoints_df = filter_complete_spectra(spectra).withColumns(
        {
            "first": finite_or_zero(F.get("intensities", 0)),
            "last": finite_or_zero(F.get("intensities", N_CHANNELS - 1)),
        }
    )
    first = F.col("first")
    last = F.col("last")
    position = CHANNELS[0] - F.col("channel")
    baseline = first + (last - first) * position / (N_CHANNELS - 1)
    return explode_by_channel(
        endpoints_df, ["id", "first", "last"], ["intensities"]
    ).select("id", "channel", (finite_or_zero("intensities") - baseline).alias("value"))
