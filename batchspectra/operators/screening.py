"""Detect faulty readouts: defects in a spectrum, and freezes or jumps between consecutive ones."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from batchspectra.functions.blocks import spectra_of, column_to_numpy
from batchspectra.operators.ordered import CHUNK, with_trailing_window, with_chunks
from batchspectra.operators.relational import union_all
from batchspectra.operators.spectra import filter_complete_spectra, map_spectra
from batchspectra.schemas import N_CHANNELS, SATURATION_COUNT
from batchspectra.sources.scratch import stage

SPIKE_HEIGHT = 50

_CHANGE_SCHEMA = "rms_change double, is_frozen boolean"


def screen_spectra(spectra: DataFrame) -> DataFrame:
    """Return each spectrum's length, missing value and spike counts, and first failed check."""
    status = F.expr(f"""CASE WHEN n_values = 0 THEN 'absent'
                 WHEN n_values != {N_CHANNELS} THEN 'wrong_length'
                 WHEN n_missing > 0 THEN 'missing_channels'
                 WHEN n_saturated > 0 THEN 'saturated'
                 WHEN n_steps = 0 THEN 'flat'
                 WHEN n_spikes > 0 THEN 'spiked'
                 ELSE 'ok' END""")
    counts_schema = (
        "n_values int, n_missing int, n_saturated int, n_steps int, n_spikes int"
    )
    return map_spectra(spectra, ["id"], counts_schema, _count_defects).select(
        "id", "n_values", "n_missing", "n_spikes", status.alias("status")
    )


def _count_defects(block: pa.RecordBatch) -> list[np.ndarray]:
    """Count defects per spectrum, using the flattened values to support arrays of any length."""
    lengths = block["intensities"].value_lengths().fill_null(0).to_numpy()
    offsets = np.append(0, np.cumsum(lengths))
    values = block["intensities"].flatten().to_numpy(zero_copy_only=False)
    is_missing = ~np.isfinite(values)

    # Difference from the previous value; NaN next to missing values and at spectrum boundaries.
    diffs = np.diff(np.where(is_missing, np.nan, values), prepend=np.nan, append=np.nan)
    diffs[offsets] = np.nan
    is_spike = (diffs[:-1] > SPIKE_HEIGHT) & (diffs[1:] < -SPIKE_HEIGHT)

    def count_per_spectrum(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets)).astype(np.int32)

    n_steps = lengths - 1 - count_per_spectrum(diffs == 0)
    is_saturated = values >= SATURATION_COUNT
    return [
        lengths,
        count_per_spectrum(is_missing),
        count_per_spectrum(is_saturated),
        n_steps,
        count_per_spectrum(is_spike),
    ]


def compute_spectral_change(spectra: DataFrame) -> DataFrame:
    """Compute the RMS change between each complete spectrum and the previous one in its batch.

    Archives are mostly stored in order, so each spectrum is first compared with its likely
    predecessor in the same block. A window over the ids alone then finds the actual predecessors.
    Only the spectra for which the two differ are re-read and shuffled.
    """
    complete_df = filter_complete_spectra(spectra)
    key_cols = ["id", "batch_number", "previous_id"]

    def with_previous_id(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous_id", F.lag("id").over(window))

    output_schema = f"compared_id long, {_CHANGE_SCHEMA}"
    provisional_df = stage(
        map_spectra(
            complete_df, ["id", "batch_number"], output_schema, _compare_within_block
        )
    )
    chunked_df = with_chunks(provisional_df, "id")
    lagged_df = stage(
        with_trailing_window(
            chunked_df, ["id"], ["batch_number"], 1, with_previous_id
        ).drop(CHUNK)
    )

    mismatched_df = lagged_df.where("compared_id != previous_id").select(
        *key_cols, F.explode(F.array("id", "previous_id")).alias("member")
    )
    pairs_df = (
        complete_df.select(F.col("id").alias("member"), "intensities")
        .join(stage(mismatched_df), "member")
        .groupBy(*key_cols)
        .agg(F.flatten(F.collect_list("intensities")).alias("intensities"))
    )
    result_dfs = [
        lagged_df.where("previous_id IS NULL").select(
            *key_cols, F.lit(False).alias("is_frozen")
        ),
        lagged_df.where("compared_id = previous_id"),
        map_spectra(pairs_df, key_cols, _CHANGE_SCHEMA, _compare_halves),
    ]
    return union_all(result_dfs).select(*key_cols, "rms_change", "is_frozen")


def _compute_change_metrics(
    spectra: np.ndarray, other_spectra: np.ndarray
) -> list[np.ndarray]:
    diffs = spectra - other_spectra
    return [
        np.sqrt(np.einsum("ij,ij->i", diffs, diffs) / diffs.shape[1]),
        ~diffs.any(axis=1),
    ]


def _compare_halves(block: pa.RecordBatch) -> list[np.ndarray]:
    """Compute change metrics between two spectra concatenated in either order."""
    return _compute_change_metrics(*np.hsplit(spectra_of(block), 2))


def _compare_within_block(block: pa.RecordBatch) -> list[np.ndarray]:
    ids = column_to_numpy(block, "id")
    spectra = spectra_of(block)
    sort_indices = np.lexsort([ids, column_to_numpy(block, "batch_number")])
    previous_indices = np.roll(sort_indices, 1)[np.argsort(sort_indices)]
    return [
        ids[previous_indices],
        *_compute_change_metrics(spectra, spectra[previous_indices]),
    ]
