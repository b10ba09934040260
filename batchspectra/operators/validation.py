"""Evaluate calibration models on held-out data.

A linear model's error on a dataset can be computed from that dataset's moments, so the number of
passes over the spectra doesn't grow with the number of models that are fitted and compared.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.blocks import spectra_of
from batchspectra.functions.filters import Preprocessing
from batchspectra.functions.scalars import is_holdout
from batchspectra.models.moments import Moments
from batchspectra.models.pls import PlsFit, select_best_candidate
from batchspectra.operators.fitting import (
    HOLDOUT,
    TRAINING,
    compute_labelled_moments,
    compute_train_holdout_moments,
)
from batchspectra.operators.relational import union_all
from batchspectra.operators.spectra import with_target
from batchspectra.operators.summaries import Summaries, find_skewed_groups
from batchspectra.sources.frames import create_empty_df, create_small_df

# Sized so that the largest possible summary of one batch fits in half of the buffer.
_SMALL_BATCH_BYTES = 32 * 1024 * 1024


def select_components(spectra: DataFrame) -> DataFrame:
    """Compute training and holdout RMSE for each number of components, and flag the best one."""
    training, holdout = compute_train_holdout_moments(spectra)
    rows = []
    if training:
        candidates = PlsFit(training).candidates()
        best_model = select_best_candidate(candidates, holdout)
        split_sizes = training.n, holdout.n if holdout else 0
        for model in candidates:
            errors = model.errors(training).rmse, holdout and model.errors(holdout).rmse
            rows.append(
                (model.n_components, *split_sizes, *errors, model is best_model)
            )
    schema = (
        "n_components int, n_train long, n_holdout long, "
        "train_rmse double, holdout_rmse double, is_best boolean"
    )
    return create_small_df(spectra.sparkSession, schema, rows)


def cross_validate(spectra: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate with folds grouped by batch, returning errors per fold and component count."""

    def evaluate_folds(_, entries):
        moments_by_fold = {fold: moments for (fold,), moments in entries}
        for fold, test in moments_by_fold.items():
            if training_folds := [
                moments
                for other_fold, moments in moments_by_fold.items()
                if other_fold != fold
            ]:
                training = reduce(Moments.merge, training_folds)
                for model in PlsFit(training).candidates():
                    yield fold, model.n_components, training.n, test.n, *model.errors(
                        test
                    )

    fold_summaries = compute_labelled_moments(
        spectra, fold=F.pmod("batch_number", F.lit(n_folds))
    )
    schema = "fold int, n_components int, n_train long, n_test long, bias double, rmse double"
    return fold_summaries.narrowed().apply([], evaluate_folds, schema)


def compare_local_and_global_models(spectra: DataFrame) -> DataFrame:
    """Compare each batch's holdout RMSE under its local model and the global (plant-wide) model.

    A first pass fits the global model. Local models are fitted on the executors from summaries of
    bounded size, so memory use doesn't grow with batch length.
    """
    schema = "batch_number long, n_train long, n_holdout long, local_rmse double, global_rmse double"
    training = compute_labelled_moments(spectra.where(~is_holdout())).total()
    if training is None:
        return create_empty_df(spectra.sparkSession, schema)
    global_model = PlsFit(training).calibration()

    def evaluate_batch(batch_key, entries):
        splits = dict(entries)
        if TRAINING in splits and HOLDOUT in splits:
            local_model = PlsFit(splits[TRAINING]).calibration()
            holdout = splits[HOLDOUT]
            errors = local_model.errors(holdout).rmse, global_model.errors(holdout).rmse
            yield *batch_key, local_model.n_rows, holdout.n, *errors

    def summarize_splits(df: DataFrame, task_bytes: int | None = None) -> Summaries:
        key_exprs = {"batch_number": F.col("batch_number"), "side": is_holdout()}
        return compute_labelled_moments(df, task_bytes=task_bytes, **key_exprs)

    # A small batch's summary is no smaller than its rows, so it skips tree aggregation.
    skewed_batches = find_skewed_groups(
        spectra.select("batch_number"), "batch_number", Moments
    )
    is_skewed = F.col("batch_number").isin(skewed_batches)
    batch_summaries = [
        summarize_splits(
            spectra.where(~is_skewed), _SMALL_BATCH_BYTES
        ).of_light_groups()
    ]
    if skewed_batches:
        batch_summaries.append(summarize_splits(spectra.where(is_skewed)))
    return union_all(
        summaries.apply(["batch_number"], evaluate_batch, schema)
        for summaries in batch_summaries
    )


def search_preprocessing(
    spectra: DataFrame,
    ranges: Sequence[tuple[int, int]] = ((0, 1400), (0, 700), (700, 1400)),
    window_sizes: Sequence[int] = (7, 15, 31),
) -> DataFrame:
    """Grid search position range, filter window size and number of components by holdout RMSE.

    Slicing and filtering are linear, so each configuration is applied to the moments of the raw
    spectra instead of to the spectra themselves.
    """
    splits = compute_train_holdout_moments(
        spectra, lambda block: with_target(spectra_of(block), block)
    )
    trials = []
    for start, end in ranges if all(splits) else ():
        for window_size in window_sizes:
            to_features = _build_preprocessing_transform(start, end, window_size)
            training, holdout = (moments.mapped(to_features) for moments in splits)
            for model in PlsFit(training).candidates():
                trials.append(
                    (
                        model.errors(holdout).rmse,
                        model.n_components,
                        window_size,
                        start,
                        end,
                    )
                )

    rows = [
        (start, end, window_size, n_components, rmse, rank == 0)
        for rank, (rmse, n_components, window_size, start, end) in enumerate(
            sorted(trials)
        )
    ]
    schema = (
        "range_start int, range_end int, window_size int, "
        "n_components int, holdout_rmse double, is_best boolean"
    )
    return create_small_df(spectra.sparkSession, schema, rows)


def _build_preprocessing_transform(start: int, end: int, window_size: int):
    """Build a linear transform that slices and filters raw spectra, passing the target through."""
    preprocess = Preprocessing(smooth_window=window_size, derivative_window=window_size)
    return lambda matrix: np.column_stack(
        [preprocess(matrix[:, start:end]), matrix[:, -1]]
    )
