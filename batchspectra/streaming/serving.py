"""Streaming updates to the serving tables and the dashboard's joined feature table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchspectra import schemas
from batchspectra.jobs.loading import append_context
from batchspectra.jobs.scoring import append_estimates, find_unscored_samples
from batchspectra.operators.relational import IdSpan
from batchspectra.operators.serving import (
    union_feature_sources,
    merge_feature_parts,
    select_serving_values,
    filter_complete_features,
)
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.lake import Source
from batchspectra.sources.model_store import get_deployed_model
from batchspectra.sources.scratch import transient_scratch
from batchspectra.sources.tables import Table, by_key_range
from batchspectra.sources.warehouse import Warehouse
from batchspectra.streaming.runner import StreamRun, read_parquet_stream

# Every N micro-batches, compact the feature table partitions that have at least N files.
COMPACTION_INTERVAL = 64


def pending_table(warehouse: Warehouse) -> Table:
    """Return the table of context rows that lacked a raw row or model on the last attempt."""
    return Table(
        warehouse.spark, f"{warehouse.folder}/pending_context", schemas.CONTEXT_FEED
    )


def start_load_and_score(
    context_dir: str,
    warehouse: Warehouse,
    read_raw: Callable[[], Source],
    read_models: Callable[[], DataFrame],
    run: StreamRun,
) -> StreamingQuery:
    """Load and score each sample in the context feed exactly once, even if late or duplicated.

    The raw table and the models are reloaded for every micro-batch. A sample without a raw row or
    a valid model is stored in the ``pending_table`` and retried on every micro-batch and at stream
    startup. Each estimate is timestamped with its sample's arrival time.
    """
    spark = warehouse.spark
    pending = pending_table(warehouse)

    def load_and_score(batch_df: DataFrame, _epoch: int | None = None) -> None:
        context_df = batch_df.unionByName(pending.read()).distinct()
        id_span = IdSpan.of(context_df)
        # Reuse one file listing so that all steps see the same snapshot of the raw table.
        raw_df = id_span.restrict(read_raw())
        append_context(warehouse, raw_df, context_df)
        values_df = select_serving_values(raw_df)
        if model := get_deployed_model(read_models()):
            samples_df = context_df.join(values_df, "id")
            unscored_df = find_unscored_samples(
                warehouse.predictions, samples_df, id_span, F.col("arrived_ts")
            )
            append_estimates(warehouse.predictions, unscored_df, raw_df, model)
        processed_df = (
            values_df if model else values_df.where("raman_spec_recorded != 1")
        )
        pending_df = context_df.join(processed_df, "id", "left_anti")
        pending.rewrite(
            {*pending.partitions(), *map(str, pending.partitions_of(pending_df))},
            pending_df,
        )

    pending.recover()
    if _has_ready_samples(pending.read(), read_raw):
        with transient_scratch(spark):
            load_and_score(create_empty_df(spark, schemas.CONTEXT_FEED))
    stream_df = read_parquet_stream(
        spark, context_dir, schemas.CONTEXT_FEED, run.batch_bytes
    )
    return run.start(stream_df, load_and_score)


def _has_ready_samples(pending_df: DataFrame, read_raw: Callable[[], Source]) -> bool:
    """Return whether any pending sample now has a matching raw row."""
    id_span = IdSpan.of(pending_df)
    return (
        bool(id_span.n_rows)
        and not pending_df.join(id_span.restrict(read_raw()), "id", "semi").isEmpty()
    )


def feature_table(spark: SparkSession, folder: str) -> Table:
    """Return the table of partial feature rows per id from each serving table.

    Read it with ``current_features``.
    """
    serving_fields = [
        *schemas.SAMPLE_TABLE,
        *schemas.RAMAN_TABLE,
        *schemas.PREDICTION_TABLE,
    ]
    column_types = {field.name: field.dataType for field in serving_fields}
    schema = schemas.struct(**column_types, raman_ts=schemas.TIMESTAMP)
    return Table(
        spark, folder, schema, by_key_range("id", schemas.ID_RANGE_BITS), sort_by=["id"]
    )


def current_features(table: Table) -> DataFrame:
    """Return one merged row for each id in a ``feature_table`` with data from all three streams."""
    return filter_complete_features(merge_feature_parts(table.read()))


def start_feature_view(
    sample_dir: str, raman_dir: str, prediction_dir: str, table: Table, run: StreamRun
) -> StreamingQuery:
    """Upsert the rows of three streams by id into a ``feature_table``.

    Rows for the same id can arrive arbitrarily far apart, so they are buffered in the table rather
    than in stream-stream join state. Each micro-batch only appends its changes. These are merged on
    read, and permanently by compaction once a partition has accumulated enough files.
    """

    def upsert(batch_df: DataFrame, epoch: int) -> None:
        table.append(merge_feature_parts(batch_df))
        if (epoch + 1) % COMPACTION_INTERVAL == 0:
            table.compact(merge_feature_parts, min_files=COMPACTION_INTERVAL)

    stream_df = union_feature_sources(
        read_parquet_stream(
            table.spark, sample_dir, schemas.SAMPLE_TABLE, run.batch_bytes
        ),
        read_parquet_stream(
            table.spark, raman_dir, schemas.RAMAN_TABLE, run.batch_bytes
        ),
        read_parquet_stream(
            table.spark, prediction_dir, schemas.PREDICTION_TABLE, run.batch_bytes
        ),
    )
    return run.start(stream_df, upsert)
