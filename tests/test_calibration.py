"""Compare the calibration queries with a reference NIPALS implementation on the same data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from batchspectra.operators import prediction, relational
from batchspectra.plans import (
    calibration,
    calibration_sql,
    export_sql,
    spectra_sql,
    streams,
)
from batchspectra.plans.shared_sql import RECORDED_SPECTRA, estimates
from batchspectra.schemas import CHANNELS
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.textbook import (
    Archive,
    Nipals,
    is_holdout,
    preprocess,
    rms,
    standardize,
    zero_fill,
)

COMPONENTS = range(1, 6)


def parameters(model: Nipals):
    return [
        (*row, model.intercept)
        for row in zip(CHANNELS, model.mean, model.std, model.coefs())
    ]


def fit(data_dir):
    return parameters(Archive.read(data_dir).labelled().fit())


def streamed_fit(data_dir):
    n = len(Archive.read(data_dir).labelled())
    return [(channel, n, *values) for channel, *values in fit(data_dir)]


def component_errors(data_dir):
    archive = Archive.read(data_dir).labelled()
    splits = archive.split()
    best_k = archive.best_fit()[0]
    for k in COMPONENTS:
        errors = (rms(split.errors(splits[0].fit(k))) for split in splits)
        yield k, *map(len, splits), *errors, k == best_k


def best_components(data_dir):
    best_k, _, rmse = Archive.read(data_dir).labelled().best_fit()
    return [(best_k, rmse)]


def stored_model(data_dir):
    archive = Archive.read(data_dir).labelled()
    best_k, model, _ = archive.best_fit()
    vectors = list(CHANNELS), model.mean, model.std, model.coefs()
    return [
        (1, best_k, model.intercept, *vectors, len(archive.split()[0]), 15, 2, 15, 3)
    ]


def fold_errors(data_dir):
    archive = Archive.read(data_dir).labelled()
    folds = archive.rows.batch_number % 5
    for fold in set(folds):
        training = archive[folds != fold]
        test = archive[folds == fold]
        for k in COMPONENTS:
            errors = test.errors(training.fit(k))
            yield fold, k, len(training), len(test), errors.mean(), rms(errors)


def daily_errors(data_dir):
    archive = Archive.read(data_dir).labelled()
    days = archive.rows.sample_ts.dt.date
    first_day, *later_days = sorted(set(days))
    for day in later_days:
        history, test = archive[days < day], archive[days == day]
        errors = (
            rms(test.errors(training.fit()))
            for training in (history, archive[days == first_day])
        )
        yield day, len(history), len(test), *errors


def daily_errors_as_delivered(data_dir):
    archive = Archive.read(data_dir).labelled()
    arrivals = (
        pd.read_parquet(f"{data_dir}/spectra_arrivals.parquet")
        .dropna()
        .drop_duplicates()
    )
    arrival_days = archive.rows.id.map(arrivals.set_index("id").max(axis=1)).dt.floor(
        "D"
    )
    days = archive.rows.sample_ts.dt.floor("D")
    initial_training = archive[arrival_days == arrival_days.min()]
    for day in set(days[days > arrival_days.min()]):
        history, test = archive[arrival_days < day], archive[days == day]
        errors = (
            rms(test.errors(training.fit())) for training in (history, initial_training)
        )
        yield day.date(), len(history), len(test), *errors


def batch_errors(data_dir):
    training, holdout = Archive.read(data_dir).labelled().split()
    global_model = training.fit()
    for batch in set(training.rows.batch_number) & set(holdout.rows.batch_number):
        batch_training, test = (
            split[split.rows.batch_number == batch] for split in (training, holdout)
        )
        yield batch, len(batch_training), len(test), rms(
            test.errors(batch_training.fit())
        ), rms(test.errors(global_model))


def setting_errors(data_dir):
    training, holdout = Archive.read(data_dir).labelled().split()
    trials = []
    for start, end in ((0, 1400), (0, 700), (700, 1400)):
        for window in (7, 15, 31):
            x_train, x_holdout = (
                preprocess(split.raw[:, start:end], window)
                for split in (training, holdout)
            )
            for k in COMPONENTS:
                rmse = rms(
                    Nipals(x_train, training.y, k).predict(x_holdout) - holdout.y
                )
                trials.append((start, end, window, k, rmse))
    return [
        (*trial, trial[-1] == min(other[-1] for other in trials)) for trial in trials
    ]


def importances(data_dir):
    model = Archive.read(data_dir).labelled().fit()
    variance_ratios = np.array(model.gains) / sum(model.gains)
    return zip(CHANNELS, np.sqrt(1400 * variance_ratios @ np.square(model.weights)))


def outlier_scores(data_dir):
    archive = Archive.read(data_dir)
    is_training = np.isfinite(archive.y)
    scores, residuals = archive.labelled().fit().project(archive.x)
    t_squared = (scores**2 / scores[is_training].var(axis=0)).sum(axis=1)
    return zip(archive.rows.id, t_squared, (residuals**2).sum(axis=1), is_training)


def trimmed(data_dir):
    archive = Archive.read(data_dir).labelled()
    drop_rounds = np.zeros(len(archive), dtype=int)
    for round_no in range(1, 6):
        is_inlier = drop_rounds == 0
        errors = archive.errors(archive[is_inlier].fit())
        drop_rounds[
            is_inlier & (np.abs(errors) > max(1e-6, 3 * rms(errors[is_inlier])))
        ] = round_no
        if round_no not in drop_rounds:
            break
    for sample_id, drop_round, predicted in zip(
        archive.rows.id, drop_rounds, errors + archive.y
    ):
        yield sample_id, drop_round or None, predicted, round_no


def build_archive(spectra: pd.DataFrame, samples: pd.DataFrame) -> Archive:
    samples = samples.sort_values("id")
    samples = samples.assign(
        batch_number=(samples.time_h == 0.2).cumsum(),
        penicillin_g_l=zero_fill(samples.penicillin_g_l),
    )
    return Archive.of(samples.merge(spectra, on="id"))


def load_raw_archive(data_dir) -> Archive:
    spectra = run_duckdb_sql(spectra_sql.PACK_SPECTRUM, data_dir).select(
        ["id", "intensities"]
    )
    samples = run_duckdb_sql(
        "SELECT id, time_h, penicillin_g_l FROM raw_samples", data_dir
    )
    return build_archive(spectra.to_pandas(), samples.to_pandas())


def filter_calibration_batches(archive: Archive) -> Archive:
    return archive[archive.rows.batch_number.between(1, 30)]


def load_export_calibration_set(data_dir) -> Archive:
    statements = (
        export_sql.RANGE_CUT,
        export_sql.ASSIGN_ROW_IDS,
        export_sql.CSV_TO_PARQUET,
    )
    spectra, ids, samples = (
        run_duckdb_sql(sql, data_dir).to_pandas() for sql in statements
    )
    samples = samples.drop(columns="intensities")
    return filter_calibration_batches(
        build_archive(spectra.merge(ids)[["id", "intensities"]], samples)
    )


def deployed_settings(data_dir):
    training, holdout = load_export_calibration_set(data_dir).split()
    scoring_set = load_raw_archive(data_dir)
    for name, start, window in (("standard", 0, 15), ("narrow", 700, 31)):
        datasets = training, holdout, scoring_set
        x_train, x_holdout, x_scoring = (
            preprocess(dataset.raw[:, start:], window) for dataset in datasets
        )
        models = {k: Nipals(x_train, training.y, k) for k in COMPONENTS}
        rmse, best_k = min(
            (rms(models[k].predict(x_holdout) - holdout.y), k) for k in COMPONENTS
        )
        for sample_id, *values in zip(
            scoring_set.rows.id, scoring_set.y, models[best_k].predict(x_scoring)
        ):
            yield name, sample_id, 1400 - start, window, best_k, rmse, *values


def model_of_export(data_dir):
    calibration_set = load_export_calibration_set(data_dir)
    best_k, model, rmse = calibration_set.best_fit()
    for row in zip(
        calibration_set.rows.id,
        is_holdout(calibration_set.rows.id),
        calibration_set.y,
        model.predict(calibration_set.x),
    ):
        yield *row, best_k, rmse


def model_of_raw_rows(data_dir):
    calibration_set = filter_calibration_batches(load_raw_archive(data_dir))
    best_k, model, _ = calibration_set.best_fit()
    return [
        (*row, best_k, len(calibration_set.split()[0])) for row in parameters(model)
    ]


def campaign(data_dir):
    archive = load_raw_archive(data_dir)
    best_k, model, _ = filter_calibration_batches(archive).best_fit()
    for batch in set(archive.rows.batch_number) - set(range(31)):
        batch_samples = archive[archive.rows.batch_number == batch]
        errors = batch_samples.errors(model)
        yield batch, best_k, len(batch_samples), model.predict(
            batch_samples.x
        ).mean(), errors.mean(), rms(errors)


BRUTE_FORCE = {
    calibration.pls_fit: fit,
    calibration.pls_select_components: component_errors,
    calibration.best_candidate: best_components,
    calibration.publish_best_model: stored_model,
    calibration.pls_cross_validate: fold_errors,
    calibration.pls_walk_forward: daily_errors,
    calibration.pls_backtest_with_lab_delays: daily_errors_as_delivered,
    calibration.pls_per_batch: batch_errors,
    calibration.preprocessing_search: setting_errors,
    calibration.pls_channel_importance: importances,
    calibration.pls_outlier_scores: outlier_scores,
    calibration.pls_trimmed_refit: trimmed,
    calibration.train_and_save_model: model_of_export,
    calibration.train_and_deploy_settings: deployed_settings,
    calibration.train_from_raw_rows: model_of_raw_rows,
    calibration.train_then_score_campaign: campaign,
    streams.stream_update_model: streamed_fit,
}
QUERIES = [
    *BRUTE_FORCE,
    calibration.elastic_net_fit,
    calibration.score_with_any_estimator,
    streams.stream_score_with_retraining,
]


@pytest.fixture(scope="module", autouse=True)
def started(submit):
    for query in QUERIES:
        for snapshot in ("plant", "odd", "empty"):
            submit(query, snapshot)


@pytest.mark.parametrize("snapshot", ["plant", "odd"])
@pytest.mark.parametrize("query", BRUTE_FORCE)
def test_query_matches_brute_force(submit, snapshots, query, snapshot):
    actual = submit(query, snapshot).result()
    expected_columns = zip(*BRUTE_FORCE[query](snapshots[snapshot]))
    assert_same_rows(
        actual, pa.table(list(map(list, expected_columns)), schema=actual.schema)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(submit, query):
    empty = submit(query, "empty").result()
    non_empty = submit(query, "odd").result()
    assert empty.num_rows == 0
    assert (empty.schema.names, empty.schema.types) == (
        non_empty.schema.names,
        non_empty.schema.types,
    )


@pytest.mark.parametrize("snapshot", ["plant", "odd"])
def test_coordinate_descent_cannot_improve_elastic_net(submit, snapshots, snapshot):
    archive = Archive.read(snapshots[snapshot]).labelled()
    x = standardize(archive.x)
    y = archive.y - archive.y.mean()
    result = submit(calibration.elastic_net_fit, snapshot).result().to_pandas()
    fitted_coefs = result.sort_values("channel", ascending=False).coef.to_numpy()

    def objective(coefs):
        return (
            rms(x @ coefs - y) ** 2 / 2
            + 0.05 * np.abs(coefs).sum()
            + 0.025 * coefs @ coefs
        )

    refined_coefs = fitted_coefs.copy()
    residual = y - x @ fitted_coefs
    for _ in range(100):
        for index, column in enumerate(x.T):
            unpenalized_coef = column @ residual / len(y) + refined_coefs[index]
            updated_coef = (
                np.sign(unpenalized_coef) * max(abs(unpenalized_coef) - 0.05, 0) / 1.05
            )
            residual -= column * (updated_coef - refined_coefs[index])
            refined_coefs[index] = updated_coef

    assert objective(fitted_coefs) <= 1.002 * objective(refined_coefs)
    assert (
        0
        < np.count_nonzero(fitted_coefs)
        <= 1.1 * np.count_nonzero(refined_coefs)
        < len(fitted_coefs)
    )
    assert result.intercept.to_numpy() == pytest.approx(archive.y.mean())


@pytest.mark.parametrize("snapshot", ["plant", "untidy"])
def test_linear_model_matches_sql_and_neural_network_beats_baseline(
    submit, snapshots, snapshot
):
    result = submit(calibration.score_with_any_estimator, snapshot).result()
    linear_sql = (
        f"SELECT id, predicted AS predicted_linear FROM {estimates(RECORDED_SPECTRA)}"
    )
    expected = run_duckdb_sql(linear_sql, snapshots[snapshot])
    assert_same_rows(result.select(["id", "predicted_linear"]), expected)

    pdf = result.to_pandas()
    baseline_mae = (
        (pdf.measured - Archive.read(snapshots[snapshot]).labelled().y.mean())
        .abs()
        .mean()
    )
    assert np.isfinite(pdf.predicted_nonlinear).all()
    assert (pdf.predicted_nonlinear - pdf.measured).abs().mean() < 0.3 * baseline_mae


def test_model_comparison_matches_sql_with_multiple_passes(
    spark, snapshots, monkeypatch
):
    monkeypatch.setattr(prediction, "_MODELS_PER_PASS", 1)
    result = calibration.compare_saved_models(spark, snapshots["odd"]).toArrow()
    assert_same_rows(
        result, run_duckdb_sql(calibration_sql.COMPARE_SAVED_MODELS, snapshots["odd"])
    )


def test_cycle_scaled_predictions_match_sql_without_broadcast(
    spark, snapshots, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    result = calibration.pls_predict_cycle_scaled(spark, snapshots["odd"]).toArrow()
    assert_same_rows(
        result,
        run_duckdb_sql(calibration_sql.PLS_PREDICT_CYCLE_SCALED, snapshots["odd"]),
    )


@pytest.mark.parametrize("snapshot", ["plant", "odd"])
def test_retraining_scores_each_spectrum_once_and_starts_from_deployed_model(
    submit, snapshot
):
    result = submit(streams.stream_score_with_retraining, snapshot).result().to_pandas()
    deployed = (
        submit(calibration.pls_predict, snapshot).result().to_pandas().set_index("id")
    )
    first_delivery = result[result.delivery == 1]

    assert sorted(result.id) == sorted(deployed.index)
    assert set(first_delivery.model_id) == set(deployed.model_id)
    assert list(first_delivery.predicted) == pytest.approx(
        list(deployed.predicted[first_delivery.id])
    )
