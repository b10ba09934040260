"""Predict the concentration of loaded samples and append the results to the prediction table."""

from collections.abc import Mapping
from contextlib import AbstractContextManager, nullcontext
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.times import LOAD_LOOKBACK, SCORE_LOOKBACK, as_utc, within
from batchspectra.jobs.loading import (
    get_high_water_marks,
    load_increment,
    filter_new_rows,
)
from batchspectra.models.calibration import Estimator
from batchspectra.operators.prediction import (
    predict,
    predict_with_estimators,
    predict_rescaled,
)
from batchspectra.operators.relational import IdSpan, can_broadcast, latest_per_id
from batchspectra.operators.spectra import TARGET, prepare_model_input
from batchspectra.schemas import MEASURED, PREDICTED
from batchspectra.sources.lake import Source
from batchspectra.sources.model_store import get_deployed_model
from batchspectra.sources.scratch import stage, transient_scratch
from batchspectra.sources.tables import Table
from batchspectra.sources.warehouse import CONTEXT_TARGETS, Warehouse

ScalingMode = Literal["model", "increment"]


def append_estimates(
    table: Table,
    samples_df: DataFrame,
    spectra: Source,
    model: Estimator,
    scaling: ScalingMode = "model",
    write_context: AbstractContextManager | None = None,
) -> None:
    """Append a prediction for each sample that has a spectrum.

    ``samples_df`` has one row per id, with every table column except the prediction. ``spectra``
    is the wide raw table or an archive. The read is pruned to the samples' id ranges, and only
    matching spectra are scored. A backlog too large to broadcast covers its ranges densely, so
    those are scored in full before the join, which is cheaper than shuffling spectra. The append,
    if any, runs inside ``write_context``.
    """
    with transient_scratch(table.spark):
        pending_df = stage(samples_df)
        id_span = IdSpan.of(pending_df)
        if not id_span.n_rows:
            return
        spectra = prepare_model_input(id_span.restrict(spectra), model.channels, "id")
        if can_broadcast(id_span.n_rows):
            predictions_df = _compute_estimates(
                spectra.join(F.broadcast(pending_df), "id"), model, scaling
            )
        elif scaling == "increment":
            predictions_df = _compute_estimates(
                spectra.join(pending_df, "id"), model, scaling
            )
        else:
            predictions_df = _compute_estimates(spectra, model, scaling).join(
                pending_df, "id"
            )
        with write_context or nullcontext():
            table.append(predictions_df)


def _compute_estimates(
    spectra: DataFrame, model: Estimator, scaling: ScalingMode
) -> DataFrame:
    passthrough_cols = [name for name in spectra.columns if name != "intensities"]
    if scaling == "increment":
        predictions_df = predict_rescaled(
            stage(spectra).withColumn("run", F.lit(0)), model, "run", passthrough_cols
        )
        return stage(predictions_df.withColumnRenamed("predicted_rescaled", PREDICTED))
    return stage(
        predict(spectra, model, passthrough_cols).withColumnRenamed(
            "predicted", PREDICTED
        )
    )


def write_estimates(
    raw: DataFrame, estimators: Mapping[str, Estimator | None], output_dir: str
) -> None:
    """Score all recorded spectra with each estimator in a single pass and write a new table.

    The table has ``id``, the lab measurement and one column per estimator (null if it is None).
    """
    predict_with_estimators(raw, estimators, ["id", TARGET]).write.parquet(output_dir)


def find_unscored_samples(
    table: Table, samples_df: DataFrame, id_span: IdSpan, scored_ts: Column
) -> DataFrame:
    """Return unscored samples for ``append_estimates``. All ids must be within ``id_span``."""
    candidates_df = samples_df.select(
        "id", MEASURED, "sample_ts", scored_ts.alias("scored_ts")
    )
    return filter_new_rows(table, candidates_df, id_span)


def score_increment(
    warehouse: Warehouse,
    raw: Source,
    models_df: DataFrame,
    run_time: datetime,
    lookback: timedelta | None = SCORE_LOOKBACK,
    scaling: ScalingMode = "model",
) -> None:
    """Score samples since the prediction table's high-water mark with the latest valid model.

    ``scaling="increment"`` refits the scaler on the rows being scored. This makes their predictions
    depend on each other, so the default is to use the model's training statistics.
    """
    run_time = as_utc(run_time)
    if model := get_deployed_model(models_df):
        warehouse.recover()
        mark = get_high_water_marks(warehouse, ["prediction"], run_time, lookback)[
            "prediction"
        ]
        # Read past run_time too: an id with a newer version after run_time must not be scored yet.
        recent_df = warehouse.samples.read_period(mark, None)
        in_window_df = latest_per_id(recent_df).where(
            within("sample_ts", None, run_time)
        )
        unscored_df = find_unscored_samples(
            warehouse.predictions, in_window_df, IdSpan.of(recent_df), F.lit(run_time)
        )
        write_context = warehouse.predictions.filling_from(mark)
        append_estimates(
            warehouse.predictions, unscored_df, raw, model, scaling, write_context
        )


def score_backlog(
    warehouse: Warehouse, spectra: DataFrame, models_df: DataFrame, run_time: datetime
) -> None:
    """Score every loaded sample, however old, that has an archived spectrum and no prediction."""
    if model := get_deployed_model(models_df):
        warehouse.recover()
        with transient_scratch(warehouse.spark):
            samples_df = latest_per_id(warehouse.samples.read())
            archived_df = stage(samples_df.join(spectra, "id", "left_semi"))
            scored_ts = as_utc(run_time)
            unscored_df = find_unscored_samples(
                warehouse.predictions,
                archived_df,
                IdSpan.of(archived_df),
                F.lit(scored_ts),
            )
            append_estimates(warehouse.predictions, unscored_df, spectra, model)


def run_cycle(
    warehouse: Warehouse,
    raw: Source,
    context: Source,
    models_df: DataFrame,
    run_time: datetime,
    catch_up: bool = False,
) -> None:
    """Run one scheduled cycle: load new samples, then score them if the load succeeds.

    ``catch_up`` removes the lookback limits, for the first run after an outage.
    """
    if missing_tables := [
        target for target in CONTEXT_TARGETS if not warehouse.tables[target].exists()
    ]:
        raise RuntimeError(
            f"run a backfill first: there is no {' or '.join(missing_tables)} table"
        )
    load_increment(
        warehouse, raw, context, run_time, None if catch_up else LOAD_LOOKBACK
    )
    score_increment(
        warehouse, raw, models_df, run_time, None if catch_up else SCORE_LOOKBACK
    )
