"""Apply calibration models to spectra."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import spectra_of, to_matrix, column_to_numpy
from batchspectra.functions.times import CYCLE, ceil_to
from batchspectra.models.calibration import Calibration, Estimator
from batchspectra.models.moments import VarianceStats, scaling_stds
from batchspectra.operators.accuracy import error_metrics, error_sums
from batchspectra.operators.relational import join_group_stats, union_all
from batchspectra.operators.spectra import (
    TARGET,
    filter_complete_spectra,
    labelled,
    map_spectra,
    prepare_model_input,
)
from batchspectra.operators.summaries import summarize
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.model_store import (
    model_status,
    filter_valid_models,
    to_calibration,
)
from batchspectra.sources.scratch import stage

_MODELS_PER_PASS = 256


def predict(
    spectra: DataFrame, model: Estimator | None, keep: Sequence[str]
) -> DataFrame:
    """Return the ``keep`` columns and ``predicted``, or an empty DataFrame if ``model`` is None.

    The spectra must match the model's channels. Each prediction depends only on its input
    spectrum and the model's training statistics.
    """
    if model is None:
        return spectra.select(
            *keep, F.lit(None).cast("double").alias("predicted")
        ).limit(0)
    score = model.raw_scorer()
    return map_spectra(
        spectra, keep, "predicted double", lambda batch: [score(spectra_of(batch))]
    )


def predict_with_estimators(
    rows: DataFrame, estimators: Mapping[str, Estimator | None], keep: Sequence[str]
) -> DataFrame:
    """Score raw rows or spectra, returning ``keep`` and one column named after each estimator.

    Each estimator's channels are selected by label. A missing channel raises before scoring starts.
    """
    available = {
        name: estimator
        for name, estimator in estimators.items()
        if estimator is not None
    }
    labels = sorted(
        {channel for estimator in available.values() for channel in estimator.channels}
    )
    scorers = [
        (est.raw_scorer(), np.searchsorted(labels, est.channels))
        for est in available.values()
    ]

    def predict_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        spectra = spectra_of(batch)
        return [score(spectra.take(indices, axis=1)) for score, indices in scorers]

    scored = prepare_model_input(rows, labels, *keep)
    if available:
        scored = map_spectra(
            scored,
            keep,
            ", ".join(f"{name} double" for name in available),
            predict_batch,
        )
    null_columns = {
        name: F.lit(None).cast("double") for name in estimators if name not in available
    }
    return scored.withColumns(null_columns).select(*keep, *estimators)


def predict_rescaled(
    spectra: DataFrame, model: Calibration, group: str, keep: Sequence[str]
) -> DataFrame:
    """Score complete spectra, refitting the scaler for each value of the integer ``group`` column.

    Returns the ``keep`` columns, ``n_in_group``, ``predicted_rescaled`` and ``predicted`` (which
    uses the training statistics). Refitting forces each group's mean prediction to equal the
    intercept.
    """

    def compute_group_weights(key, entries):
        for _, stats in entries:
            weights = model.coefs / scaling_stds(stats.deviations)
            yield *key, stats.n, weights, model.intercept - weights @ stats.mean

    group_stats = summarize(
        spectra.select(group, "intensities"),
        VarianceStats,
        lambda batch: model.preprocessing(spectra_of(batch)),
        [group],
    )
    schema = f"{group} long, n_in_group long, weights array<double>, offset double"
    scalers = stage(group_stats.apply([group], compute_group_weights, schema))
    score = model.raw_scorer()

    def predict_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        raw = spectra_of(batch)
        rescaled = np.einsum(
            "ij,ij->i", model.preprocessing(raw), to_matrix(batch["weights"])
        )
        return [rescaled + column_to_numpy(batch, "offset"), score(raw)]

    return map_spectra(
        join_group_stats(
            spectra, scalers, group, "n_in_group", row_bytes=model.coefs.nbytes
        ),
        [*keep, "n_in_group"],
        "predicted_rescaled double, predicted double",
        predict_batch,
        reads=["intensities", "weights", "offset"],
    )


def predict_by_cycle(spectra: DataFrame, model: Calibration | None) -> DataFrame:
    """Score each complete spectrum with both its five-minute cycle's scaler and the training scaler."""
    if model is None:
        return create_empty_df(
            spectra.sparkSession,
            "id long, cycle_end timestamp, n_in_cycle long, "
            "predicted_cycle double, predicted_model double",
        )
    rows = filter_complete_spectra(spectra).withColumn(
        "cycle", F.unix_micros(ceil_to("sample_ts", CYCLE))
    )
    return predict_rescaled(rows, model, "cycle", ["id", "cycle"]).select(
        "id",
        F.timestamp_micros("cycle").alias("cycle_end"),
        F.col("n_in_group").alias("n_in_cycle"),
        F.col("predicted_rescaled").alias("predicted_cycle"),
        F.col("predicted").alias("predicted_model"),
    )


def compare_models(spectra: DataFrame, models: DataFrame) -> DataFrame:
    """Return each saved model's status and, if valid, its error metrics on all labelled spectra."""
    errors = [
        _compute_errors_by_model(labelled(spectra), chunk)
        for chunk in _chunk_models(filter_valid_models(models))
    ]
    statuses = models.select(
        "model_id",
        model_status().alias("status"),
        F.lit(None).cast("double").alias("error"),
    )
    return (
        union_all([statuses, *errors])
        .groupBy("model_id")
        .agg(F.max("status").alias("status"), *error_sums())
        .select("model_id", "status", "n", *error_metrics())
    )


def _chunk_models(models: DataFrame) -> Iterator[list[Calibration]]:
    """Yield models in chunks of bounded size, each to be applied in one pass over the spectra."""
    remaining = models
    while chunk := remaining.orderBy("model_id").limit(_MODELS_PER_PASS).collect():
        yield [to_calibration(row) for row in chunk]
        if len(chunk) < _MODELS_PER_PASS:
            return
        remaining = models.where(F.col("model_id") > chunk[-1].model_id)


def _compute_errors_by_model(
    spectra: DataFrame, models: Sequence[Calibration]
) -> DataFrame:
    scorers = [model.raw_scorer() for model in models]
    weights = np.column_stack([scorer.weights for scorer in scorers])
    offsets = np.array([scorer.offset for scorer in scorers])

    def compute_errors(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            spectra_of(batch) @ weights
            + offsets
            - column_to_numpy(batch, TARGET)[:, None]
        ]

    model_ids = F.lit([model.model_id for model in models]).cast("array<long>")
    return (
        map_spectra(
            spectra,
            [],
            "errors array<double>",
            compute_errors,
            reads=["intensities", TARGET],
        )
        .select(F.posexplode("errors").alias("position", "error"))
        .select(model_ids[F.col("position")].alias("model_id"), "error")
    )
