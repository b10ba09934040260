"""Load the two context tables from raw rows and their batch context.

Each table has its own high-water mark and only receives new ids. Loads are therefore idempotent,
and a failed job can be rerun even if it stopped between its two writes.
"""

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.times import (
    BACKFILL_LOOKBACK,
    LOAD_LOOKBACK,
    SECOND,
    as_utc,
    date_within,
    floor_to,
    from_micros,
    within,
)
from batchspectra.operators.relational import IdSpan, union_target_tables
from batchspectra.operators.serving import feature_query, build_serving_rows
from batchspectra.session import clone_session, run_concurrently
from batchspectra.sources.lake import Source, open_partitions
from batchspectra.sources.named_tables import quote_identifier
from batchspectra.sources.scratch import cached
from batchspectra.sources.tables import INDEX_BITS, Table
from batchspectra.sources.warehouse import CONTEXT_TARGETS, Warehouse

HighWaterMarks = dict[str, datetime | None]


def get_latest_timestamps(tables: Mapping[str, DataFrame]) -> HighWaterMarks:
    """Return each non-empty table's latest sample timestamp, truncated to the second."""
    latest_micros = F.unix_micros(floor_to("max(sample_ts)", SECOND))
    rows = (
        union_target_tables(tables).groupBy("target").agg(latest_micros).collect()
        if tables
        else []
    )
    return {target: from_micros(micros) for target, micros in rows}


def get_high_water_marks(
    warehouse: Warehouse,
    targets: Sequence[str],
    run_time: datetime,
    lookback: timedelta | None,
) -> HighWaterMarks:
    """Return each table's latest sample timestamp up to ``run_time``, truncated to the second.

    A table with no rows in the lookback window resumes at the start of the window. Without a
    lookback, such a table gets None, meaning no lower bound. After an interrupted append, a table
    resumes no later than that append's starting mark.
    """
    tables = warehouse.tables

    def get_marks_since(start_times: HighWaterMarks) -> HighWaterMarks:
        return get_latest_timestamps(
            {t: tables[t].read_period(start_times[t], run_time) for t in start_times}
        )

    if lookback is not None:
        start_times = dict.fromkeys(targets, as_utc(run_time) - lookback)
        marks = start_times | get_marks_since(start_times)
    else:
        # The mark is almost always in the latest partitions. Fall back to a full scan if it isn't.
        marks = get_marks_since(
            {t: tables[t].last_day_before(run_time) for t in targets}
        )
        unbounded = {target: None for target in targets if target not in marks}
        marks |= unbounded | get_marks_since(unbounded)
    return {target: tables[target].resume_point(mark) for target, mark in marks.items()}


def read_existing_rows(table: Table, rows: DataFrame, id_span: IdSpan) -> DataFrame:
    """Read a subset of the table that includes every record, on any date, for the ids in ``rows``.

    The id index is used to prune date partitions, so the cost doesn't grow with table history.
    """
    if not id_span.n_rows:
        return table.read_partitions([])
    index = table.id_index()
    blocks = [
        block for block in index.partitions() if id_span.reaches(block, INDEX_BITS)
    ]
    entries_df = id_span.restrict(index.read_partitions(blocks)).join(
        rows, "id", "left_semi"
    )
    dates = [date for (date,) in entries_df.select("stored_in").distinct().collect()]
    return id_span.restrict(table.read_partitions(dates))


def filter_new_rows(table: Table, rows: DataFrame, id_span: IdSpan) -> DataFrame:
    """Return rows whose id is not in any table partition. All ids must be within ``id_span``."""
    return rows.join(
        read_existing_rows(table, rows, id_span).select("id").distinct(),
        "id",
        "left_anti",
    )


def append_context(
    warehouse: Warehouse,
    raw: Source,
    context: DataFrame,
    marks: HighWaterMarks | None = None,
    dedupe: bool = True,
) -> IdSpan:
    """Append the samples in ``context`` to both context tables and return their id span.

    With ``marks``, load incrementally: each listed table gets samples from its high-water mark on.
    """

    def append_to_target(target: str) -> None:
        table = warehouse.tables[target]
        table.create()
        table.recover()
        if id_span.n_rows:
            pending_df = serving_df.where(
                within("sample_ts", marks and marks[target], None)
            )
            with table.filling_from(marks[target]) if marks else nullcontext():
                table.append(
                    filter_new_rows(table, pending_df, id_span)
                    if dedupe
                    else pending_df
                )

    id_span = IdSpan.of(context)
    with cached(build_serving_rows(context, raw, id_span)) as serving_df:
        run_concurrently(warehouse.spark, append_to_target, marks or CONTEXT_TARGETS)
    return id_span


def filter_arrived_context(
    context: Source, since: datetime | None, run_time: datetime
) -> DataFrame:
    """Return context rows sampled from ``since`` to ``run_time`` that arrived by ``run_time``."""
    df = open_partitions(
        context, "sample_date", lambda date: date_within(date, since, run_time)
    )
    df = df.where(within("sample_ts", since, as_utc(run_time)))
    if "arrived_ts" in df.columns:
        df = df.where(within("arrived_ts", None, as_utc(run_time)))
    return df


def create_feature_view(warehouse: Warehouse, name: str = "feature_view") -> str:
    """Create the dashboard view in the warehouse's dataset and return its qualified name.

    The view only needs to be created once, as every read reflects the current table contents.
    """
    if warehouse.dataset is None:
        raise ValueError("a lasting view needs a warehouse of named tables")
    for table in warehouse.tables.values():
        table.create()
    view_name = quote_identifier(warehouse.dataset, name)
    query = feature_query(*(table.name for table in warehouse.tables.values()))
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")
    return view_name


def read_feature_view(warehouse: Warehouse, view_name: str) -> DataFrame:
    """Read the view with partitions sized to about ``task_rows`` input rows each.

    Each task holds all the ids it merges in memory. The tables keep growing, so the view's SQL
    cannot hardcode a partition count. Once they need more than one task, each read uses a cloned
    session configured for the current row counts. Call this again after an append.
    """
    spark = warehouse.spark
    tables = warehouse.tables.values()
    n_tasks = math.ceil(sum(table.read().count() / table.task_rows for table in tables))
    if n_tasks <= 1:
        return spark.table(view_name)
    conf_overrides = {
        # Scan one file per task, since no file has more rows than the task that wrote it.
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        ),
        "spark.sql.shuffle.partitions": str(
            max(n_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return clone_session(spark, conf_overrides).table(view_name)


def backfill(
    warehouse: Warehouse,
    raw: Source,
    context: Source,
    run_time: datetime,
    lookback: timedelta = BACKFILL_LOOKBACK,
) -> None:
    """Create the context tables if needed and backfill all samples in the lookback window."""
    append_context(
        warehouse,
        raw,
        filter_arrived_context(context, as_utc(run_time) - lookback, run_time),
    )


def load_increment(
    warehouse: Warehouse,
    raw: Source,
    context: Source,
    run_time: datetime,
    lookback: timedelta | None = LOAD_LOOKBACK,
    targets: Sequence[str] = CONTEXT_TARGETS,
    dedupe: bool = True,
) -> None:
    """Append the samples since each table's high-water mark.

    ``lookback=None`` resumes from the actual mark, however long the job was down. ``dedupe=False``
    appends the whole window, which duplicates rows in the same second as the mark.
    """
    warehouse.recover()
    marks = get_high_water_marks(warehouse, targets, run_time, lookback)
    earliest_mark = None if None in marks.values() else min(marks.values())
    append_context(
        warehouse,
        raw,
        filter_arrived_context(context, earliest_mark, run_time),
        marks,
        dedupe,
    )


def repair(
    warehouse: Warehouse, raw: DataFrame, context: DataFrame, last_run: datetime
) -> None:
    """Append all missing samples up to ``last_run``, including old and late-arriving ones."""
    eligible_df = context.where(within("sample_ts", None, as_utc(last_run)))
    append_context(warehouse, raw, eligible_df)
