"""Individual load steps run in isolation: reading, writing, selecting, cleaning and joining."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from batchspectra.functions.scalars import conform_to_schema
from batchspectra.functions.times import BACKFILL_LOOKBACK, as_utc
from batchspectra.jobs.ingest import ROWS_PER_FILE
from batchspectra.jobs.loading import filter_arrived_context
from batchspectra.operators.batches import is_batch_start
from batchspectra.operators.serving import build_serving_rows, select_serving_values
from batchspectra.plans.serving import LAST_RUN, copy_to_named_tables
from batchspectra.schemas import RAMAN_TABLE, RAW_NAMES, SERVING_NAMES
from batchspectra.sources.export_files import read_csv, write_csv
from batchspectra.sources.lake import Lake, read_folder
from batchspectra.sources.scratch import scratch_folder
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import Warehouse


def raw_rows_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the wide raw rows through CSV with the plant's headers, preserving the schema."""
    raw_df = Snapshot(spark, data_dir).raw_samples()
    folder = scratch_folder(spark, "csv")
    header_by_column = {name: header for header, name in RAW_NAMES.items()}
    export_df = raw_df.toDF(
        *(header_by_column.get(name, name) for name in raw_df.columns)
    )
    write_csv(export_df, folder)
    return read_csv(spark, folder, export_df.schema).toDF(*raw_df.columns)


def raw_rows_from_many_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide raw rows to Parquet with a per-file row limit, and read them back by glob."""
    raw_df = Snapshot(spark, data_dir).raw_samples()
    folder = scratch_folder(spark, "raw")
    raw_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(folder)
    return read_folder(spark, f"{folder}/part-*.parquet", raw_df.schema, required=True)


def replace_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the context folder with the deduplicated plant feed, and read it back."""
    lake = Lake(spark, scratch_folder(spark, "lake"))
    lake.replace_context(Snapshot(spark, data_dir).context_feed().distinct())
    return lake.context()


def recent_samples(
    spark: SparkSession, data_dir: str, run_time: datetime = LAST_RUN
) -> DataFrame:
    """Read the last two days of the named sample table, using partition pruning."""
    table = copy_to_named_tables(Snapshot(spark, data_dir), "sample").samples
    return table.read_period(run_time - BACKFILL_LOOKBACK, run_time)


def append_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all predictions to a new prediction table, and read it back."""
    return _append_to_new_table(spark, data_dir, "prediction")


def append_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all Raman flags to a table partitioned by sample date, and read it back."""
    return _append_to_new_table(spark, data_dir, "raman")


def append_clustered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all samples to a table clustered by batch, and read it back."""
    return _append_to_new_table(spark, data_dir, "sample")


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the serving columns from the wide raw table without reading any channel columns."""
    return Snapshot(spark, data_dir).process_values().select("id", *SERVING_NAMES)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the projected raw columns to their serving names."""
    return project_columns(spark, data_dir).withColumnsRenamed(SERVING_NAMES)


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace null and NaN with 0 in the serving columns."""
    return select_serving_values(Snapshot(spark, data_dir).process_values())


def batch_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process values at the start of each batch."""
    return Snapshot(spark, data_dir).process_values().where(is_batch_start())


def context_in_lookback(
    spark: SparkSession, data_dir: str, run_time: datetime = LAST_RUN
) -> DataFrame:
    """Return context feed rows in the backfill lookback window that arrived by ``run_time``."""
    feed_df = Snapshot(spark, data_dir).context_feed()
    return filter_arrived_context(
        feed_df, as_utc(run_time) - BACKFILL_LOOKBACK, run_time
    )


def raw_rows_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw row's serving values to its batch number and sample time."""
    snapshot = Snapshot(spark, data_dir)
    return build_serving_rows(snapshot.context_feed(), snapshot.process_values())


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the joined rows to the Raman table schema (column names, types and order)."""
    return conform_to_schema(raw_rows_with_context(spark, data_dir), RAMAN_TABLE)


def sort_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the process values by id, which is the plant's export order."""
    return Snapshot(spark, data_dir).process_values().orderBy("id")


def _append_to_new_table(spark: SparkSession, data_dir: str, target: str) -> DataFrame:
    table = Warehouse(spark, scratch_folder(spark, "warehouse")).tables[target]
    table.append(Snapshot(spark, data_dir).serving(target)[target])
    return table.read()
