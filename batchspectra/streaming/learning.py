"""Incremental training of calibration models on streaming spectra.

The state holds the cumulative moments of all rows seen so far. Its size is fixed, and a model
fitted from it is equivalent to a batch fit on the same rows.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchspectra.functions.filters import STANDARD_PREPROCESSING
from batchspectra.functions.scalars import conform_to_schema, finite_or_null, is_holdout
from batchspectra.models.calibration import Calibration
from batchspectra.models.pls import PlsFit, select_best_candidate
from batchspectra.operators.fitting import HOLDOUT, TRAINING, compute_labelled_moments
from batchspectra.operators.prediction import predict
from batchspectra.operators.spectra import TARGET, filter_complete_spectra
from batchspectra.schemas import DOUBLE, LONG, SPECTRA, struct
from batchspectra.sources.model_store import (
    get_latest_valid_model,
    read_models,
    save_model,
)
from batchspectra.streaming.runner import StreamRun, read_parquet_stream

LIVE_ESTIMATES = struct(
    id=LONG,
    batch_number=LONG,
    delivery=LONG,
    model_id=LONG,
    measured=DOUBLE,
    predicted=DOUBLE,
)


def start_model_updates(
    spark: SparkSession,
    spectra_dir: str,
    model_dir: str,
    run: StreamRun,
    first_model_id: int = 1,
) -> StreamingQuery:
    """Save a new PLS model version per micro-batch, fitted to all labelled spectra so far."""

    def update_model(spectra_df: DataFrame, epoch: int) -> None:
        if (
            moments := compute_labelled_moments(spectra_df)
            .accumulate(*run.carry_paths(epoch))
            .total()
        ):
            model = replace(
                PlsFit(moments).calibration(), model_id=first_model_id + epoch
            )
            save_model(spark, model, model_dir)

    return run.start(
        read_parquet_stream(spark, spectra_dir, SPECTRA, run.batch_bytes), update_model
    )


def start_scoring_with_retraining(
    spark: SparkSession,
    spectra_dir: str,
    model_dir: str,
    estimate_dir: str,
    run: StreamRun,
    initial: Calibration | None,
    first_model_id: int,
    min_holdout: int = 10,
) -> StreamingQuery:
    """Score incoming spectra with the champion model, and promote challengers that outperform it.

    Each micro-batch is scored before its lab values are used for training. A challenger is then
    fitted to all training rows so far, and is promoted if it beats the champion on a holdout set of
    at least ``min_holdout`` rows that neither was trained on. Promoted models are saved in
    ``model_dir`` with ids starting at ``first_model_id``. Estimates are null until a model exists.
    """
    if initial and initial.preprocessing != STANDARD_PREPROCESSING:
        raise ValueError(
            "the initial model must use the same filters as its challengers"
        )

    def score_and_retrain(spectra_df: DataFrame, epoch: int) -> None:
        challenger_id = first_model_id + epoch
        promoted_df = read_models(spark, model_dir).where(
            F.col("model_id") < challenger_id
        )
        champion = get_latest_valid_model(promoted_df) or initial
        estimates_df = _score_spectra(spectra_df, champion).withColumn(
            "delivery", F.lit(epoch + 1)
        )
        writer = conform_to_schema(estimates_df, LIVE_ESTIMATES).write.mode("overwrite")
        writer.parquet(f"{estimate_dir}/epoch={epoch}")

        moments = compute_labelled_moments(spectra_df, side=is_holdout()).accumulate(
            *run.carry_paths(epoch)
        )
        splits = moments.collect(max_groups=2)
        if TRAINING not in splits:
            return
        holdout = splits.get(HOLDOUT)
        challenger = select_best_candidate(
            PlsFit(splits[TRAINING]).candidates(), holdout
        )
        can_evaluate = holdout is not None and holdout.n >= min_holdout
        if not champion or (
            can_evaluate
            and select_best_candidate([champion, challenger], holdout) is challenger
        ):
            save_model(spark, replace(challenger, model_id=challenger_id), model_dir)

    return run.start(
        read_parquet_stream(spark, spectra_dir, SPECTRA, run.batch_bytes),
        score_and_retrain,
    )


def _score_spectra(spectra_df: DataFrame, model: Calibration | None) -> DataFrame:
    complete_df = filter_complete_spectra(spectra_df).withColumns(
        {
            "measured": finite_or_null(TARGET),
            "model_id": F.lit(model and model.model_id),
        }
    )
    if model is None:
        return complete_df.withColumn("predicted", F.lit(None))
    return predict(complete_df, model, ["id", "batch_number", "model_id", "measured"])
