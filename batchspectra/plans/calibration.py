"""Queries that fit, validate and apply calibrations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.functions.filters import Preprocessing
from batchspectra.functions.scalars import finite_or_null, finite_or_zero, is_holdout
from batchspectra.jobs import scoring, training
from batchspectra.models.calibration import Calibration
from batchspectra.models.elastic_net import fit_elastic_net
from batchspectra.operators import backtests, fitting, prediction, validation
from batchspectra.operators.accuracy import error_metrics, error_sums
from batchspectra.operators.batches import LeadingBatches
from batchspectra.operators.prediction import predict
from batchspectra.operators.spectra import (
    TARGET,
    explode_by_channel,
    filter_complete_spectra,
    select_channels,
)
from batchspectra.plans.export import export_as_files
from batchspectra.schemas import CHANNELS
from batchspectra.sources.export_files import scan_export
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.model_store import (
    get_latest_valid_model,
    read_models,
    read_network,
    save_model,
    save_network,
)
from batchspectra.sources.scratch import scratch_folder, stage
from batchspectra.sources.snapshot import Snapshot

PARAMETERS = ("channel", "mean", "std", "coef", "intercept")
# Channel labels and filter window of the models that are deployed side by side.
SETTINGS = {"standard": (CHANNELS, 15), "narrow": (range(1388, 688, -1), 31)}


def parameters_by_channel(models: DataFrame) -> DataFrame:
    """Explode each saved model's parameters into one row per channel."""
    renamed = models.withColumnsRenamed(
        {"means": "mean", "stds": "std", "coefs": "coef"}
    )
    model_columns = ["model_id", "n_components", "n_rows", "intercept"]
    return explode_by_channel(renamed, model_columns, ["mean", "std", "coef"])


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the archived samples about 80/20 into training and holdout sets."""
    spectra = Snapshot(spark, data_dir).spectra()
    return spectra.select("id", "batch_number", is_holdout().alias("is_holdout"))


def pls_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five PLS components to all labelled spectra, save the model and read it back."""
    fit = fitting.fit_pls(Snapshot(spark, data_dir).spectra())
    return _round_trip_model_parameters(spark, fit and fit.calibration()).select(
        *PARAMETERS
    )


def elastic_net_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a sparse elastic net calibration to show how many channels are needed."""
    moments = fitting.compute_labelled_moments(
        Snapshot(spark, data_dir).spectra()
    ).total()
    parameters = _round_trip_model_parameters(
        spark, moments and fit_elastic_net(moments)
    )
    return parameters.select("channel", "mean", "std", "intercept", "coef")


def pls_select_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one to five PLS components by holdout error."""
    return validation.select_components(Snapshot(spark, data_dir).spectra())


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the component count and RMSE of the candidate with the lowest holdout error."""
    candidates = pls_select_components(spark, data_dir)
    return candidates.where("is_best").select("n_components", "holdout_rmse")


def publish_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the best PLS candidate for the archive, and return its row from the model store."""
    model_dir = scratch_folder(spark, "models")
    training.train(Snapshot(spark, data_dir).spectra(), model_dir)
    return read_models(spark, model_dir)


def pls_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate accuracy on unseen batches with five-fold cross-validation grouped by batch."""
    return validation.cross_validate(Snapshot(spark, data_dir).spectra())


def pls_walk_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest daily retraining against a model that is trained once."""
    return backtests.walk_forward(Snapshot(spark, data_dir).spectra())


def pls_backtest_with_lab_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining using only the lab values available at each point in time."""
    snapshot = Snapshot(spark, data_dir)
    return backtests.walk_forward_point_in_time(
        snapshot.spectra(), snapshot.spectra_arrivals()
    )


def pls_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per-batch calibrations with the global calibration."""
    return validation.compare_local_and_global_models(
        Snapshot(spark, data_dir).spectra()
    )


def preprocessing_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly tune channel range, filter window and component count by holdout error."""
    return validation.search_preprocessing(Snapshot(spark, data_dir).spectra())


def pls_channel_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each channel by its variable importance in projection (VIP)."""
    return fitting.compute_channel_importance(Snapshot(spark, data_dir).spectra())


def pls_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier scores to identify spectra for which the calibration is unreliable."""
    return fitting.compute_outlier_scores(Snapshot(spark, data_dir).spectra())


def pls_trimmed_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust calibration by repeatedly dropping rows with large residuals and refitting."""
    return fitting.refit_without_outliers(Snapshot(spark, data_dir).spectra())


def pls_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the concentration of each complete archived spectrum with the latest valid model."""
    snapshot = Snapshot(spark, data_dir)
    model = get_latest_valid_model(snapshot.models())
    return predict(
        filter_complete_spectra(snapshot.spectra()), model, ["id", TARGET]
    ).select(
        "id",
        F.lit(model and model.model_id).cast("long").alias("model_id"),
        finite_or_null(TARGET).alias("measured"),
        "predicted",
    )


def pls_predict_cycle_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with both a scaler refitted per five-minute cycle and the model's saved scaler."""
    snapshot = Snapshot(spark, data_dir)
    return prediction.predict_by_cycle(
        snapshot.spectra(), get_latest_valid_model(snapshot.models())
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every saved model, and compare the valid ones on all labelled spectra."""
    snapshot = Snapshot(spark, data_dir)
    return prediction.compare_models(snapshot.spectra(), snapshot.models())


def train_and_save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the export's first batches, and score them with the saved model."""
    spectra = _stage_calibration_set(spark, data_dir)
    model, holdout_rmse = training.train(spectra, scratch_folder(spark, "models"))
    return predict(spectra, model, ["id", TARGET]).select(
        "id",
        is_holdout().alias("is_holdout"),
        F.col(TARGET).alias("actual"),
        "predicted",
        _n_components(model),
        F.lit(holdout_rmse).cast("double").alias("holdout_rmse"),
    )


def train_and_deploy_settings(
    spark: SparkSession,
    data_dir: str,
    settings: Mapping[str, tuple[range, int]] = SETTINGS,
) -> DataFrame:
    """Train a model per channel range and filter window, and score the raw table with each."""
    spectra = _stage_calibration_set(spark, data_dir)
    scratch_dir = scratch_folder(spark, "settings")
    models, metadata_rows = {}, []
    for name, (channels, window) in settings.items():
        preprocessing = Preprocessing(smooth_window=window, derivative_window=window)
        selected_spectra = select_channels(spectra, channels)
        model, holdout_rmse = training.train(
            selected_spectra, f"{scratch_dir}/{name}", channels, preprocessing
        )
        models[name] = model
        if model:
            hyperparameters = (
                len(model.channels),
                model.preprocessing.smooth_window,
                model.n_components,
            )
            metadata_rows.append((name, *hyperparameters, holdout_rmse))

    scoring.write_estimates(
        Snapshot(spark, data_dir).raw_samples(), models, f"{scratch_dir}/estimates"
    )
    predictions = spark.read.parquet(f"{scratch_dir}/estimates")
    metadata_schema = "setting string, n_channels int, window_size int, n_components int, holdout_rmse double"
    metadata = create_small_df(spark, metadata_schema, metadata_rows)
    return (
        predictions.withColumn("measured", finite_or_zero(TARGET))
        .unpivot(["id", "measured"], list(settings), "setting", "predicted")
        .join(F.broadcast(metadata), "setting")
        .select("setting", "id", *metadata.columns[1:], "measured", "predicted")
    )


def score_with_any_estimator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a non-linear regressor, then score raw rows with it and the deployed model."""
    snapshot = Snapshot(spark, data_dir)
    scratch_dir = scratch_folder(spark, "estimators")
    if network := fitting.fit_network(snapshot.spectra()):
        save_network(spark, network, f"{scratch_dir}/network")
    estimators = {
        "predicted_linear": get_latest_valid_model(snapshot.models()),
        "predicted_nonlinear": network
        and read_network(spark, f"{scratch_dir}/network"),
    }
    scoring.write_estimates(
        snapshot.raw_samples(), estimators, f"{scratch_dir}/estimates"
    )
    predictions = spark.read.parquet(f"{scratch_dir}/estimates")
    return predictions.select(
        "id", finite_or_null(TARGET).alias("measured"), *estimators
    )


def train_from_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the first batches of the raw table, and read back its parameters."""
    raw = Snapshot(spark, data_dir).raw_samples()
    model_dir = scratch_folder(spark, "models")
    training.train(
        training.select_recorded_spectra(raw.where(LeadingBatches.find(raw).inside())),
        model_dir,
    )
    parameters = parameters_by_channel(read_models(spark, model_dir))
    return parameters.select(*PARAMETERS, "n_components", "n_rows")


def train_then_score_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the first batches, score all later samples, and report accuracy per batch."""
    scratch_dir = scratch_folder(spark, "campaign")
    raw = Snapshot(spark, data_dir).raw_samples()
    model = training.train_and_score(
        raw, f"{scratch_dir}/models", f"{scratch_dir}/predictions"
    )
    return (
        spark.read.parquet(f"{scratch_dir}/predictions")
        .withColumn("error", F.col("predicted") - F.col("measured"))
        .groupBy("batch_number")
        .agg(*error_sums(), F.avg("predicted").alias("mean_predicted"))
        .select(
            "batch_number",
            _n_components(model),
            "n",
            "mean_predicted",
            *error_metrics(),
        )
        .drop("mae")
    )


def _stage_calibration_set(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    scanned = scan_export(spark, export_as_files(spark, snapshot_dir), line_ending="\n")
    return stage(training.build_calibration_set(scanned))


def _n_components(model: Calibration | None) -> Column:
    return F.lit(model and model.n_components).cast("int").alias("n_components")


def _round_trip_model_parameters(
    spark: SparkSession, model: Calibration | None
) -> DataFrame:
    model_dir = scratch_folder(spark, "models")
    if model:
        save_model(spark, model, model_dir)
    return parameters_by_channel(read_models(spark, model_dir))
