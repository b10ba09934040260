"""Grouped aggregation of vectors into mergeable summaries.

Each task pre-aggregates its rows into one summary per group, so rows are never shuffled and a
skewed group costs no more than any other. The partial summaries are then combined by tree
aggregation, with a bounded fan-in per group at each level.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from batchspectra.functions.blocks import in_blocks, column_to_numpy
from batchspectra.models.moments import Moments, VarianceStats
from batchspectra.session import BATCH_BYTES, map_arrow_batches, partition_count
from batchspectra.sources.frames import as_schema

GroupKey = tuple[int, ...]
Summary = Moments | VarianceStats
KeyedSummaries = Iterable[tuple[GroupKey, Summary]]
VectorExtractor = Callable[[pa.RecordBatch], np.ndarray]

_TASK_BYTES = 256 * 1024 * 1024


def summarize(
    rows: DataFrame,
    kind: type[Summary],
    extract_vectors: VectorExtractor,
    keys: Sequence[str] = (),
    key_fn: Callable[[np.ndarray], Sequence[np.ndarray]] | None = None,
    task_bytes: int | None = None,
) -> "Summaries":
    """Summarize ``extract_vectors(block)``, grouped by the integer columns ``keys``.

    If ``key_fn`` is given, keys are computed from the vectors instead of read from columns. Without
    key columns, ``extract_vectors`` may drop rows. Every column of ``rows`` is sent to Python, so
    select only those that are needed. A task that buffers more than ``task_bytes`` of summaries
    flushes some of them early.
    """
    key_cols = [*keys, "lane"]
    max_bytes = _TASK_BYTES if task_bytes is None else task_bytes

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> KeyedSummaries:
        partition_id = TaskContext.get().partitionId()
        buffer: dict[GroupKey, Summary] = {}
        for block in in_blocks(batches):
            matrix = extract_vectors(block)
            if len(matrix) == 0:
                continue
            key_arrays = (
                key_fn(matrix)
                if key_fn
                else [column_to_numpy(block, key) for key in keys]
            )
            for group_key, row_indices in _iter_groups(key_arrays):
                key, partial = (*group_key, partition_id), kind.of(matrix[row_indices])
                buffer[key] = buffer[key].merge(partial) if key in buffer else partial
            if sum(summary.nbytes for summary in buffer.values()) > max_bytes:
                yield from _evict_summaries(buffer, max_bytes // 2)
        yield from _evict_summaries(buffer, 0)

    schema = ", ".join([*(f"{name} long" for name in key_cols), "summary binary"])
    partials_df = map_arrow_batches(
        rows,
        lambda batches: _serialize_summaries(reduce_partition(batches), key_cols),
        schema,
    )
    return Summaries(partials_df, kind, tuple(keys), partition_count(rows))


def find_skewed_groups(rows: DataFrame, key: str, kind: type[Summary]) -> list[int]:
    """Return the keys of groups with more rows than ``kind.FAN_IN`` average-sized partitions.

    These groups require tree aggregation. There are always fewer of them than partitions.
    """
    n_partitions = partition_count(rows)
    if n_partitions <= kind.FAN_IN:
        return []
    counts_df = rows.groupBy(key).count()
    skewed_df = counts_df.where(
        F.col("count") * n_partitions > rows.count() * kind.FAN_IN
    )
    return [row[key] for row in skewed_df.collect()]


@dataclass(frozen=True)
class Summaries:
    """Lazily evaluated partial summaries.

    A lane is the output of one task. Each level of the merge tree combines up to ``FAN_IN`` lanes.
    """

    partials: DataFrame
    kind: type[Summary]
    keys: tuple[str, ...]
    lanes: int

    def accumulate(self, previous_dir: str | None, output_dir: str) -> "Summaries":
        """Merge with any summaries in ``previous_dir`` and write the result to ``output_dir``."""
        reader = self.partials.sparkSession.read.schema(self.partials.schema)
        partials_df = self.partials
        if previous_dir is not None:
            partials_df = partials_df.unionByName(reader.parquet(previous_dir))
        merged = replace(
            self, partials=partials_df, lanes=max(self.lanes, 2)
        ).narrowed()
        merged.partials.write.mode("overwrite").parquet(output_dir, compression="none")
        return replace(merged, partials=reader.parquet(output_dir))

    def narrowed(self, lanes: int = 1) -> "Summaries":
        """Merge on the executors until at most ``lanes`` summaries per group are left."""
        if self.lanes <= lanes:
            return self
        kind, key_cols = self.kind, [*self.keys, "lane"]
        n_output_lanes = math.ceil(self.lanes / kind.FAN_IN)
        sorted_df = (
            self.partials.withColumn("lane", F.col("lane") % n_output_lanes)
            .repartition(*key_cols)
            .sortWithinPartitions(*key_cols)
        )
        merged_df = map_arrow_batches(
            sorted_df,
            lambda batches: _serialize_summaries(
                _merge_adjacent_entries(
                    _deserialize_summaries(batches, kind, key_cols)
                ),
                key_cols,
            ),
            self.partials.schema,
        )
        return replace(self, partials=merged_df, lanes=n_output_lanes).narrowed(lanes)

    def where(self, condition: Column) -> "Summaries":
        """Keep the groups whose keys satisfy ``condition``."""
        return replace(self, partials=self.partials.where(condition))

    def regrouped(self, **key_exprs: Column) -> "Summaries":
        """Re-key using expressions over the current keys. Summaries that share a key merge later.

        A key that explodes an array copies a summary to zero or more groups.
        """
        key_cols = (expr.alias(name) for name, expr in key_exprs.items())
        partials_df = self.partials.select(*key_cols, "lane", "summary")
        partials_df = partials_df.withColumns(
            {name: F.col(name).cast("long") for name in key_exprs}
        )
        return Summaries(partials_df, self.kind, tuple(key_exprs), max(self.lanes, 2))

    def union(self, *others: "Summaries") -> "Summaries":
        """Union with other summaries that have the same key columns."""
        partials_df = reduce(
            DataFrame.unionByName, (summaries.partials for summaries in (self, *others))
        )
        return replace(
            self,
            partials=partials_df,
            lanes=max(summaries.lanes for summaries in (self, *others)),
        )

    def of_light_groups(self) -> "Summaries":
        """Mark the groups as not skewed (see ``find_skewed_groups``) to skip tree aggregation."""
        return replace(self, lanes=min(self.lanes, self.kind.FAN_IN))

    def collect(self, max_groups: int) -> dict[GroupKey, Summary]:
        """Collect one summary per group, assuming at most ``max_groups`` distinct keys."""
        partials_df = self.narrowed(max(self.kind.FAN_IN // max_groups, 1)).partials
        entries = _deserialize_summaries(
            partials_df.toArrow().to_batches(), self.kind, self.keys
        )
        return dict(
            _merge_adjacent_entries(sorted(entries, key=lambda entry: entry[0]))
        )

    def total(self) -> Summary | None:
        """Return the summary of an ungrouped aggregation, or None if there were no rows."""
        return self.collect(max_groups=1).get(())

    def apply(
        self,
        group_cols: Sequence[str],
        finalize_fn: Callable[[GroupKey, KeyedSummaries], Iterable[Sequence]],
        schema: str,
    ) -> DataFrame:
        """Convert summaries to result rows on the executors, for any number of groups.

        ``group_cols`` must be a prefix of the keys. ``finalize_fn`` receives the prefix values and
        the group's ``(key suffix, summary)`` pairs in key order.
        """
        kind = self.kind
        keys = self.keys
        prefix_len = len(group_cols)
        result_schema = as_schema(schema)
        arrow_schema = to_arrow_schema(result_schema)

        def finalize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            merged = _merge_adjacent_entries(
                _deserialize_summaries(batches, kind, keys)
            )
            for group_key, entries in groupby(
                merged, lambda entry: entry[0][:prefix_len]
            ):
                rows = finalize_fn(
                    group_key, ((key[prefix_len:], summary) for key, summary in entries)
                )
                if columns := [list(column) for column in zip(*rows)]:
                    yield pa.record_batch(columns, schema=arrow_schema)

        partials_df = self.narrowed(kind.FAN_IN).partials
        partitioned_df = (
            partials_df.repartition(*group_cols)
            if group_cols
            else partials_df.repartition(1)
        )
        sorted_df = partitioned_df.sortWithinPartitions(*keys, "lane")
        return map_arrow_batches(sorted_df, finalize_partition, result_schema)


def _iter_groups(
    columns: Sequence[np.ndarray],
) -> Iterator[tuple[GroupKey, np.ndarray | slice]]:
    """Yield each distinct key in a block with the indices of its rows."""
    if not columns:
        yield (), slice(None)
        return
    key_matrix = np.column_stack(columns).astype(np.int64)
    order = np.lexsort(key_matrix.T)
    boundaries = (
        np.flatnonzero((key_matrix[order[1:]] != key_matrix[order[:-1]]).any(axis=1))
        + 1
    )
    for row_indices in np.split(order, boundaries):
        yield tuple(key_matrix[row_indices[0]].tolist()), row_indices


def _evict_summaries(
    buffer: dict[GroupKey, Summary], target_bytes: int
) -> KeyedSummaries:
    """Pop and yield summaries until at most ``target_bytes`` remain, so each is freed once sent.

    Summaries with the fewest rows are evicted first, so a hot key keeps aggregating in its task.
    """
    buffered_bytes = sum(summary.nbytes for summary in buffer.values())
    for key in sorted(buffer, key=lambda key: buffer[key].n):
        if buffered_bytes <= target_bytes:
            return
        buffered_bytes -= buffer[key].nbytes
        yield key, buffer.pop(key)


def _merge_adjacent_entries(entries: KeyedSummaries) -> KeyedSummaries:
    """Merge consecutive entries with equal keys, keeping two summaries in memory at a time."""
    for key, group in groupby(entries, lambda entry: entry[0]):
        yield key, reduce(
            lambda left, right: left.merge(right), (summary for _, summary in group)
        )


def _serialize_summaries(
    entries: KeyedSummaries, names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [*((name, pa.int64()) for name in names), ("summary", pa.binary())]
    )
    rows, buffered_bytes = [], 0
    for key, summary in entries:
        rows.append((*key, summary.to_bytes()))
        buffered_bytes += len(rows[-1][-1])
        if buffered_bytes > BATCH_BYTES:
            yield _to_record_batch(rows, schema)
            rows, buffered_bytes = [], 0
    if rows:
        yield _to_record_batch(rows, schema)


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch that references the summary bytes without copying them into Arrow.

    A copy would stay in Arrow's memory pool after the batch is sent.
    """
    *keys, summaries = zip(*rows)
    offsets = np.cumsum([0, *map(len, summaries)], dtype=np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(summaries))]
    summary_array = pa.Array.from_buffers(pa.binary(), len(rows), buffers)
    return pa.record_batch([*keys, summary_array], schema=schema)


def _deserialize_summaries(
    batches: Iterable[pa.RecordBatch], kind: type[Summary], names: Sequence[str]
) -> KeyedSummaries:
    for batch in batches:
        for summary, *key in zip(
            batch["summary"], *(batch[name].to_pylist() for name in names)
        ):
            yield tuple(key), kind.from_bytes(summary.as_py())
