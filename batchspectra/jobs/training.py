"""Train and save a calibration model from labelled spectra, raw rows or the CSV export."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.functions.filters import STANDARD_PREPROCESSING, Preprocessing
from batchspectra.functions.scalars import finite_or_zero
from batchspectra.models.calibration import Calibration
from batchspectra.operators.batches import (
    CALIBRATION_BATCHES,
    LeadingBatches,
    segment_batches,
    is_batch_start,
)
from batchspectra.operators.export_lines import (
    parse_cell,
    parse_channel_values,
    with_status,
)
from batchspectra.operators.export_splits import CountedExport
from batchspectra.operators.fitting import select_best_pls
from batchspectra.operators.prediction import predict
from batchspectra.operators.spectra import TARGET, prepare_model_input
from batchspectra.schemas import CHANNELS
from batchspectra.sources.model_store import (
    get_deployed_model,
    next_model_id,
    read_models,
    save_model,
)
from batchspectra.sources.scratch import stage, transient_scratch


def publish_model(
    spark: SparkSession, model: Calibration, model_dir: str
) -> Calibration:
    """Save a model as the latest version in the model store and return the reloaded copy."""
    model = replace(model, model_id=next_model_id(read_models(spark, model_dir)))
    save_model(spark, model, model_dir)
    version_df = read_models(spark, model_dir).where(
        F.col("model_id") == model.model_id
    )
    if saved_model := get_deployed_model(version_df):
        return saved_model
    raise ArithmeticError(f"model {model.model_id} has parameters that aren't finite")


def train(
    spectra: DataFrame,
    model_dir: str,
    channels: Sequence[int] = CHANNELS,
    preprocessing: Preprocessing = STANDARD_PREPROCESSING,
) -> tuple[Calibration | None, float | None]:
    """Publish the best PLS candidate and return the saved model and its holdout RMSE.

    The spectra must contain only ``channels``. The channel labels and preprocessing filters are
    saved with the model, so scoring needs no extra configuration.
    """
    model, holdout_rmse = select_best_pls(
        spectra, channels=channels, preprocessing=preprocessing
    )
    return model and publish_model(spectra.sparkSession, model, model_dir), holdout_rmse


def build_calibration_set(
    export_df: DataFrame,
    channels: range = CHANNELS,
    n_batches: int = CALIBRATION_BATCHES,
) -> DataFrame:
    """Return the recorded spectra in the first ``n_batches`` batches of a ``scan_export`` result.

    Row ids match those assigned during ingestion. Missing lab values default to 0.
    """
    intensities = parse_channel_values(channels).alias("intensities")
    lines = CountedExport(with_status(export_df)).good_lines()
    leading = LeadingBatches.find(
        lines, n_batches, marker=is_batch_start(parse_cell("time_h"))
    )
    return lines.where(leading.inside() & (parse_cell("raman_recorded") == 1)).select(
        "id", F.coalesce(parse_cell(TARGET), F.lit(0.0)).alias(TARGET), intensities
    )


def select_recorded_spectra(
    raw_df: DataFrame, channels: Sequence[int] = CHANNELS
) -> DataFrame:
    """Select the recorded spectra from wide-format raw rows. Missing lab values default to 0."""
    return prepare_model_input(raw_df, channels, "id", TARGET).withColumn(
        TARGET, finite_or_zero(TARGET)
    )


def train_and_score(
    raw_df: DataFrame,
    model_dir: str,
    prediction_dir: str,
    n_batches: int = CALIBRATION_BATCHES,
) -> Calibration | None:
    """Train on the first batches and write predictions for the rest to a new directory.

    Spectra are scored without being shuffled. Only the predictions are joined to batch numbers.
    """
    leading = LeadingBatches.find(raw_df, n_batches)
    model, _ = train(select_recorded_spectra(raw_df.where(leading.inside())), model_dir)
    estimates = predict(
        select_recorded_spectra(raw_df.where(leading.later())), model, ["id", TARGET]
    )
    batches = segment_batches(raw_df.select("id", "time_h")).drop("time_h")
    with transient_scratch(raw_df.sparkSession):
        predictions = (
            stage(estimates).withColumnRenamed(TARGET, "measured").join(batches, "id")
        )
        predictions.write.parquet(prediction_dir)
    return model
