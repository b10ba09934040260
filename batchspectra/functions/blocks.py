"""Conversions between Arrow batches and NumPy arrays, for use on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

BLOCK_ROWS = 1024


def in_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of at most ``BLOCK_ROWS`` rows to keep temporary arrays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(start, BLOCK_ROWS)


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list. Null elements become NaN."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def spectra_of(
    batch: pa.RecordBatch | pa.Table, column: str = "intensities"
) -> np.ndarray:
    """Return a batch's spectra as a matrix, replacing null and non-finite intensities with 0."""
    matrix = to_matrix(batch[column])
    finite_mask = np.isfinite(matrix)
    return matrix if finite_mask.all() else np.where(finite_mask, matrix, 0.0)


def column_to_numpy(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    """Convert a scalar Arrow column to a 1-D NumPy array."""
    return batch[column].to_numpy(zero_copy_only=False)


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert a vector to a flat Arrow array, or a matrix to a list array with one list per row."""
    if values.ndim == 1:
        return pa.array(values)
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(offsets, values.ravel())
