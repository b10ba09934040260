"""Store models as Parquet rows: weights, scaling, channel labels and preprocessing settings."""

import logging
from dataclasses import asdict, fields, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchspectra.functions.filters import Preprocessing
from batchspectra.models.calibration import Calibration
from batchspectra.models.network import Network
from batchspectra.schemas import CHANNELS, MODELS, NETWORK
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.lake import read_folder

log = logging.getLogger(__name__)

_VECTORS = ("means", "stds", "coefs")


def save_model(spark: SparkSession, model: Calibration, path: str) -> None:
    """Save a model to the store, overwriting any version with the same ``model_id``."""
    model_df = _model_to_df(spark, model, MODELS)
    model_df.coalesce(1).write.mode("overwrite").parquet(
        f"{path}/model-{model.model_id}"
    )


def read_models(spark: SparkSession, path: str, required: bool = False) -> DataFrame:
    """Read all saved models. A missing store reads as empty, or raises if ``required``."""
    return read_folder(spark, path, MODELS, required)


def save_network(spark: SparkSession, network: Network, path: str) -> None:
    """Write a network, with its channel labels and preprocessing settings, to a new directory."""
    flat_network = replace(network, weights=network.weights.ravel())
    _model_to_df(spark, flat_network, NETWORK).coalesce(1).write.parquet(path)


def read_network(spark: SparkSession, path: str) -> Network:
    """Load a network written by ``save_network``."""
    row = read_folder(spark, path, NETWORK, required=True).first()
    return Network(
        weights=np.reshape(row.weights, (len(row.channels), len(row.offsets))),
        offsets=np.array(row.offsets),
        coefs=np.array(row.coefs),
        intercept=row.intercept,
        preprocessing=_parse_preprocessing(row.asDict()),
        channels=tuple(row.channels),
    )


def next_model_id(models_df: DataFrame) -> int:
    """Return an id greater than that of every saved model, including invalid ones."""
    latest_row = models_df.select("model_id").orderBy(F.desc("model_id")).first()
    return latest_row.model_id + 1 if latest_row else 1


def model_status(own_channels: bool = False) -> Column:
    """Return a model's validation status: 'sound' (valid), 'wrong_channels' or 'bad_parameters'.

    Channel labels must be the standard ones. With ``own_channels``, a model saved with its settings
    may use custom labels; in a legacy model, non-standard labels are always an error.
    """
    channels_condition = f"channels <=> sequence({CHANNELS[0]}, {CHANNELS[-1]})"
    if own_channels:
        channels_condition += " OR (smooth_window IS NOT NULL AND size(channels) > 0)"
    return F.expr(f"""CASE WHEN NOT ({channels_condition}) THEN 'wrong_channels'
            WHEN forall(array(means, stds, coefs), vector -> size(vector) = size(channels))
             AND forall(concat(array(intercept), means, stds, coefs), x -> abs(x) < double('inf'))
            THEN 'sound' ELSE 'bad_parameters' END""")


def filter_valid_models(models_df: DataFrame, own_channels: bool = False) -> DataFrame:
    """Return the saved models whose channel labels and parameters pass validation."""
    return models_df.where(model_status(own_channels) == "sound")


def get_latest_valid_model(
    models_df: DataFrame, own_channels: bool = False
) -> Calibration | None:
    """Return the valid model with the highest id, or None if no model is valid."""
    latest_row = (
        filter_valid_models(models_df, own_channels).orderBy(F.desc("model_id")).first()
    )
    if latest_row is None:
        log.warning("there is no sound model, so nothing can be scored")
        return None
    return to_calibration(latest_row)


def get_deployed_model(models_df: DataFrame) -> Calibration | None:
    """Return the model used by scoring jobs: the latest valid one, allowing custom channels."""
    return get_latest_valid_model(
        models_df, own_channels="smooth_window" in models_df.columns
    )


def to_calibration(row: Row) -> Calibration:
    """Deserialize a saved model row into a ``Calibration``."""
    record = row.asDict()
    return Calibration(
        **{name: np.array(record[name]) for name in _VECTORS},
        intercept=record["intercept"],
        n_components=record["n_components"],
        n_rows=record.get("n_rows"),
        model_id=record["model_id"],
        preprocessing=_parse_preprocessing(record),
        channels=tuple(record["channels"]),
    )


def _parse_preprocessing(record: dict) -> Preprocessing:
    """Parse a saved model's preprocessing settings, using defaults for any that are missing."""
    settings = {field.name: record.get(field.name) for field in fields(Preprocessing)}
    return Preprocessing(
        **{name: value for name, value in settings.items() if value is not None}
    )


def _model_to_df(
    spark: SparkSession, model: Calibration | Network, schema: StructType
) -> DataFrame:
    record = {
        **vars(model),
        **asdict(model.preprocessing),
        "channels": list(model.channels),
    }
    return create_small_df(spark, schema, [[record[name] for name in schema.names]])
