"""Skew-resistant joins, unions and deduplication."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from heapq import nlargest
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.operators.ordered import (
    cumulative_max,
    with_running_aggregates,
    with_chunks,
)
from batchspectra.schemas import ID_RANGE, ID_RANGE_BITS
from batchspectra.session import task_count
from batchspectra.sources.lake import Source, open_partitions

BROADCAST_BYTES = 64 * 1024 * 1024

_MAX_BLOCKS = 16_384
# Smaller gaps between ids are too narrow for data skipping.
_LEAST_GAP = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_target_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables, adding a ``target`` column with each row's table name."""
    return union_all(
        df.withColumn("target", F.lit(name)) for name, df in tables.items()
    )


def build_latest_value_exprs(version: str, names: Iterable[str]) -> list[str]:
    """Build SQL aggregates for a group's highest ``version`` and the named columns of that row.

    Rows with the same version must be exact duplicates. Rows with a null version are ignored.
    """
    return [
        f"max({version}) AS {version}",
        *(f"max_by({n}, {version}) AS {n}" for n in names),
    ]


def latest_per_id(rows: DataFrame, version: str = "sample_ts") -> DataFrame:
    """Deduplicate by id, keeping the row with the highest ``version``.

    Uses an aggregate instead of a window so that duplicates are combined before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in ("id", version)]
    return rows.groupBy("id").agg(
        *map(F.expr, build_latest_value_exprs(version, value_cols))
    )


@dataclass(frozen=True)
class IdSpan:
    """A DataFrame's row count and a bounded number of inclusive ranges covering its ids.

    An incremental load contains a short run of ids from each open batch. Each run and each
    late-arriving row gets its own range, so scans can skip the ids in between.
    """

    n_rows: int
    ranges: Sequence[tuple[int, int]]

    @classmethod
    def of(cls, rows: DataFrame, max_ranges: int = 256) -> "IdSpan":
        # Widen the id buckets until there are few enough to collect to the driver.
        for bits in range(8, 64, 6):
            buckets_df = rows.groupBy(F.shiftright("id", bits)).agg(
                F.expr("min(id) AS low"),
                F.expr("max(id) AS high"),
                F.expr("count(*) AS n"),
            )
            buckets = buckets_df.orderBy("low").limit(_MAX_BLOCKS + 1).collect()
            if len(buckets) <= _MAX_BLOCKS:
                break
        if not buckets:
            return cls(0, [])
        gaps = [
            (a.high, b.low) for a, b in pairwise(buckets) if b.low - a.high > _LEAST_GAP
        ]
        widest_gaps = sorted(
            nlargest(max_ranges - 1, gaps, key=lambda gap: gap[1] - gap[0])
        )
        bounds = [buckets[0].low, *chain(*widest_gaps), buckets[-1].high]
        return cls(sum(bucket.n for bucket in buckets), list(batched(bounds, 2)))

    def reaches(self, partition_value: str, bits: int = ID_RANGE_BITS) -> bool:
        """Return whether any range overlaps the partition ``id >> bits == partition_value``."""
        return any(
            low >> bits <= int(partition_value) <= high >> bits
            for low, high in self.ranges
        )

    def restrict(self, source: Source) -> DataFrame:
        """Filter ``source`` to the id ranges, pruning partitions and row groups outside them."""

        def build_range_predicate(column: str, bits: int = 0) -> str:
            conditions = (
                f"{column} >= {a >> bits} AND {column} <= {b >> bits}"
                for a, b in self.ranges
            )
            return " OR ".join(dict.fromkeys(conditions)) or "false"

        rows = open_partitions(source, ID_RANGE, self.reaches)
        if ID_RANGE in rows.columns:
            rows = rows.where(build_range_predicate(ID_RANGE, ID_RANGE_BITS))
        return rows.where(build_range_predicate("id"))


def can_broadcast(n_rows: int, row_bytes: int = 64) -> bool:
    """Return whether ``n_rows`` rows fit within the broadcast threshold."""
    return n_rows * row_bytes <= BROADCAST_BYTES


def join_group_stats(
    rows: DataFrame, stats_df: DataFrame, key: str, size: str, row_bytes: int = 64
) -> DataFrame:
    """Join each row to its group's single row in ``stats_df``.

    ``size`` names the column of ``stats_df`` with the group's row count. ``stats_df`` is broadcast
    if it fits the threshold. Otherwise, groups with more than the average rows per task are salted
    by id into task-sized buckets. Skewed keys cannot outnumber tasks, so their list is broadcast.
    ``stats_df`` is scanned more than once and should be staged.
    """
    n_groups, n_rows = stats_df.agg(F.count("*"), F.sum(size)).first()
    if can_broadcast(n_groups, row_bytes):
        return rows.join(F.broadcast(stats_df), key)

    rows_per_task = math.ceil(n_rows / task_count(rows.sparkSession))
    n_salts = F.ceil(F.col(size) / rows_per_task)
    skewed_keys_df = stats_df.where(n_salts > 1).select(key, n_salts.alias("_parts"))
    salted_df = rows.join(F.broadcast(skewed_keys_df), key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64("id"), F.coalesce("_parts", F.lit(1)))
    )
    salted_stats_df = stats_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(salted_stats_df, [key, "_salt"]).drop("_parts", "_salt")


def range_join(
    rows: DataFrame, intervals: DataFrame, key: str, start: str, end: str
) -> DataFrame:
    """Inner join rows to non-overlapping intervals on ``start <= key < end``.

    Interval starts are sorted together with the keys and forward-filled, so the cost is one sort
    regardless of the number or length of the intervals.
    """
    starts_df = intervals.where(F.col(start) < F.col(end)).select(
        F.col(start).alias(key), F.struct(*intervals.columns).alias("_opens")
    )
    non_null_df = rows.where(F.col(key).isNotNull())
    combined_df = union_all([non_null_df, starts_df]).withColumn(
        "_is_row", F.col("_opens").isNull()
    )
    interval_struct = F.when(~F.col("_is_row"), F.struct(key, "_opens"))
    chunked_df = with_chunks(combined_df, key, like=non_null_df)
    return (
        with_running_aggregates(
            chunked_df, [key, "_is_row"], _latest=cumulative_max(interval_struct)
        )
        .where(F.col("_is_row") & (F.col(key) < F.col(f"_latest._opens.{end}")))
        .select(*rows.columns, "_latest._opens.*")
    )
