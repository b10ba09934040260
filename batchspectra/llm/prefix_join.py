"""A sort-merge range join of strings to their prefixes.

In sorted order, the strings that start with a prefix form an interval, and two such intervals are
either disjoint or nested. A single sweep with a stack of open intervals finds all matches.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.llm.tasks import map_rows, estimate_partition_count
from batchspectra.sources.scratch import stage

SAMPLES_PER_RANGE = 32
# Per-row sort overhead in bytes, excluding the string itself.
_ROW_BYTES = 48


def prefix_join(keys: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the distinct ``key, prefix`` pairs where the key starts with the prefix.

    Both inputs have one string column and may be large, as neither is broadcast. Keys are
    deduplicated first to avoid skew. Rows are range-partitioned into roughly equal sizes, and each
    prefix is replicated to every range that its interval overlaps.
    """
    key_events = keys.toDF("key").withColumn("is_key", F.lit(True))
    events = key_events.union(prefixes.toDF("key").withColumn("is_key", F.lit(False)))
    events = stage(
        events.dropna().withColumn("key", F.col("key").cast("binary")).distinct()
    )
    bounds = _compute_range_bounds(events)

    def assign_ranges(strings: pa.Array, is_key: pa.Array) -> Iterator[tuple[int, ...]]:
        return zip(
            *map(
                partial(_find_overlapping_ranges, bounds),
                strings.to_pylist(),
                is_key.to_pylist(),
            )
        )

    events = map_rows(
        events, events.columns, assign_ranges, "first int, last int", events.columns
    )
    events = events.selectExpr(
        "explode(sequence(first, last)) AS range", "key", "is_key"
    )
    events = events.repartitionById(len(bounds) + 1, "range").sortWithinPartitions(
        "key", "is_key"
    )
    matches = events.select("key", "is_key").mapInArrow(
        _sweep_sorted_events, "key binary, prefix binary"
    )
    return matches.selectExpr("string(key) AS key", "string(prefix) AS prefix")


def _compute_range_bounds(events: DataFrame) -> list[bytes]:
    """Sample partition boundaries so that ranges are similar in size and each fits in one task."""
    (n_bytes,) = events.agg(F.sum(F.length("key") + _ROW_BYTES)).first()
    n_ranges = estimate_partition_count(events.sparkSession, n_bytes or 0)
    sample = (
        events.orderBy(F.xxhash64("key")).limit(n_ranges * SAMPLES_PER_RANGE).collect()
    )
    step = max(len(sample) // n_ranges, 1)
    return sorted(bytes(row.key) for row in sample)[step::step]


def _find_overlapping_ranges(
    bounds: list[bytes], string: bytes, is_key: bool
) -> tuple[int, int]:
    """Return the indices of the first and last range that a key or a prefix's interval overlaps."""
    first_range = bisect_right(bounds, string)
    if is_key:
        return first_range, first_range
    return first_range, bisect_right(
        bounds, string, key=lambda bound: bound[: len(string)]
    )


def _sweep_sorted_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match keys to prefixes within one sorted range. Stack depth is bounded by the key length."""
    stack = []
    for batch in batches:
        keys, prefixes = [], []
        for key, is_key in zip(batch["key"].to_pylist(), batch["is_key"].to_pylist()):
            while stack and not key.startswith(stack[-1]):
                stack.pop()
            if is_key:
                keys += [key] * len(stack)
                prefixes += stack
            else:
                stack.append(key)
        columns = [pa.array(column, pa.binary()) for column in (keys, prefixes)]
        yield pa.record_batch(columns, ["key", "prefix"])
