"""Run NumPy kernels in Spark tasks on small batch slices to keep memory usage bounded."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchspectra.llm import arrays
from batchspectra.session import task_count

SLICE_BYTES = 2 << 20
PARTITION_BYTES = 256 << 20
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def estimate_partition_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a partition count that uses the whole cluster and keeps partitions small."""
    return max(task_count(spark), math.ceil(n_bytes / PARTITION_BYTES))


def _row_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        elements, offsets = arrays.list_view(column)
        if pa.types.is_primitive(elements.type):
            return 8 * np.diff(offsets)
        return arrays.sums(_row_bytes(elements), offsets)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _input_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return sum(map(_row_bytes, batch.columns))


def slices(
    batches: Iterable[pa.RecordBatch],
    sizes: Callable = _input_bytes,
    limit: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices whose row sizes total about ``limit``. Rows are never split."""
    for batch in batches:
        row_offsets = arrays.lengths_to_offsets(sizes(batch))[:-1]
        for start, end in pairwise(arrays.run_offsets(row_offsets // limit)):
            yield batch.slice(start, end - start)


def group_offsets(keys: pa.Array) -> np.ndarray:
    """Return the boundary offsets of runs of equal keys."""
    return np.append(0, pc.run_end_encode(keys).run_ends)


def whole_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Like ``slices``, but keep each key's rows in one batch. Input must be sorted by ``key``."""
    buffered = []
    for chunk in slices(batches):
        last_group_start = group_offsets(chunk[key])[-2]
        if last_group_start:
            yield pa.concat_batches([*buffered, chunk.slice(0, last_group_start)])
            buffered = []
        buffered.append(chunk.slice(last_group_start))
    if buffered:
        yield pa.concat_batches(buffered)


def map_batches(rows: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` with a batch limit of two slices, unless the session already sets one.

    By default a batch holds up to 64 MB of text, both off-heap and again in Python. The limit is
    read at execution time, so it is left set on the session; it does not affect results.
    """
    if rows.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        rows.sparkSession.conf.set(_BATCH_LIMIT, 2 * SLICE_BYTES)
    return rows.mapInArrow(func, schema)


def flat_map(
    rows: DataFrame, kernel: Callable, fields: str, cut: Callable = slices
) -> DataFrame:
    """Apply ``kernel`` to each slice's columns. It must return columns matching ``fields``."""
    schema = to_arrow_schema(StructType.fromDDL(fields))

    def apply_kernel(batches):
        for chunk in cut(batches):
            yield pa.record_batch(list(kernel(*chunk.columns)), schema.names).cast(
                schema
            )

    return map_batches(rows, apply_kernel, fields)


def map_rows(
    rows: DataFrame,
    input_columns: Sequence[str],
    kernel: Callable,
    fields: str,
    keep: Sequence[str],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to ``input_columns``; return the ``keep`` columns followed by ``fields``."""
    result_schema = StructType.fromDDL(fields)
    arrow_schema = to_arrow_schema(result_schema)
    keep = [
        name for name in dict.fromkeys(keep) if name.lower() not in result_schema.names
    ]
    rows = rows.select(*map(named, dict.fromkeys([*input_columns, *keep])))

    def apply_kernel(batches):
        for chunk in slices(batches, limit=slice_bytes):
            columns = list(kernel(*(chunk[name] for name in input_columns)))
            results = pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)
            passthrough_columns = [chunk[name] for name in keep]
            yield pa.record_batch(
                passthrough_columns + results.columns, keep + arrow_schema.names
            )

    return map_batches(
        rows,
        apply_kernel,
        StructType([rows.schema[name] for name in keep] + result_schema.fields),
    )


def cache_per_worker(spark: SparkSession, build: Callable, *arguments) -> Callable:
    """Return a getter for tasks that computes ``build(*arguments)`` once per Python worker.

    The arguments are broadcast, so they must be plain data of a fixed size, such as a vocabulary.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": arguments})

    def get_or_build():
        state = broadcast.value
        if "built" not in state:
            state["built"] = build(*state["arguments"])
        return state["built"]

    return get_or_build
