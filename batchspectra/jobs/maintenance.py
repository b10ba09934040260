"""Jobs that rewrite existing rows. An interrupted job can be rerun without data loss."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.scalars import conform_to_schema
from batchspectra.functions.times import as_utc
from batchspectra.jobs.loading import read_existing_rows
from batchspectra.operators.prediction import predict
from batchspectra.operators.relational import IdSpan, latest_per_id
from batchspectra.operators.serving import build_serving_rows
from batchspectra.operators.spectra import prepare_model_input
from batchspectra.schemas import CHANNELS, PREDICTED
from batchspectra.sources.model_store import get_deployed_model
from batchspectra.sources.scratch import stage
from batchspectra.sources.warehouse import Warehouse


def upsert_samples(
    warehouse: Warehouse, raw: DataFrame, context: DataFrame
) -> DataFrame:
    """Upsert the current raw rows into the sample table, leaving one row per source id.

    Returns the ``id`` and ``action`` of every source row: inserted, updated or unchanged.
    """
    table = warehouse.samples
    table.recover()
    id_span = IdSpan.of(context)
    source_df = conform_to_schema(
        build_serving_rows(context, raw, id_span), table.schema
    )
    existing_df = read_existing_rows(table, context, id_span)

    # Aggregate exact duplicates first to avoid join fan-out on heavily duplicated ids.
    versions_df = existing_df.groupBy(*existing_df.columns).count()
    old_df = versions_df.select(
        "id", F.struct(*existing_df.columns).alias("old"), "count"
    )
    joined_df = stage(source_df.join(old_df, "id", "left"))
    is_unchanged = F.col("old").eqNullSafe(F.struct(*source_df.columns))

    pending_df = joined_df.where(~is_unchanged | (F.col("count") > 1))
    changes_df = pending_df.select(source_df.columns).distinct()
    affected_ts = F.explode(F.array_compact(F.array("sample_ts", "old.sample_ts")))
    dates = table.partitions_of(pending_df.select(affected_ts.alias("sample_ts")))
    unchanged_df = table.read_partitions(dates).join(changes_df, "id", "left_anti")
    table.rewrite(dates, unchanged_df.unionByName(changes_df))

    action = (
        F.when(F.count("old") == 0, "inserted")
        .when(F.every(is_unchanged), "unchanged")
        .otherwise("updated")
    )
    return joined_df.groupBy("id").agg(action.alias("action"))


def compact(warehouse: Warehouse, *targets: str) -> None:
    """Compact the given tables (all by default), keeping only the latest row per id."""
    for target in targets or warehouse.tables:
        version_col = "scored_ts" if target == "prediction" else "sample_ts"
        warehouse.tables[target].compact(partial(latest_per_id, version=version_col))


def rescore(
    warehouse: Warehouse, spectra: DataFrame, models_df: DataFrame, run_time: datetime
) -> DataFrame:
    """Deduplicate predictions by id and rescore those that have an archived spectrum.

    Uses the latest valid model and returns the ids that it scored.
    """
    table = warehouse.predictions
    table.recover()
    model = get_deployed_model(models_df)
    input_df = prepare_model_input(spectra, model.channels if model else CHANNELS, "id")
    predictions_df = stage(predict(input_df, model, ["id"]))
    is_rescored = F.col("predicted").isNotNull()
    merged_df = (
        latest_per_id(table.read(), "scored_ts")
        .join(predictions_df, "id", "left")
        .withColumns(
            {
                PREDICTED: F.coalesce("predicted", PREDICTED),
                "scored_ts": F.when(is_rescored, as_utc(run_time)).otherwise(
                    F.col("scored_ts")
                ),
            }
        )
    )
    table.rewrite(table.partitions(), merged_df)
    return predictions_df.select("id")
