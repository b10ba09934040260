"""Check that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from batchspectra.operators.bootstrap import bootstrap_accuracy
from batchspectra.operators.channels import compute_channel_quantiles
from batchspectra.operators.clustering import cluster_spectra
from batchspectra.operators.exploration import score_probe_faults
from batchspectra.operators.neighbours import find_similar_spectra
from batchspectra.plans import audits, dashboard, exploration, spectra
from batchspectra.plans.audits_sql import SERVED_ROWS
from batchspectra.plans.dashboard_sql import FEATURE_VIEW
from batchspectra.schemas import MEASURED, PREDICTED
from tests import plant
from tests.compare import assert_same_rows, collect_sorted_rows, run_duckdb_sql
from tests.textbook import Archive, is_holdout, standardize

QUERIES = [
    exploration.spectra_pca,
    exploration.cluster_spectra,
    exploration.classify_probe_faults,
    exploration.similar_spectra,
    exploration.balanced_calibration_sample,
    spectra.approx_channel_quantiles,
    dashboard.approx_concentration_quantiles,
    dashboard.bootstrap_accuracy,
    audits.approx_loaded_counts,
]


@pytest.fixture(scope="module", autouse=True)
def started(submit):
    for query in QUERIES:
        for snapshot_name in ("plant", "odd", "empty"):
            submit(query, snapshot_name)


@pytest.fixture(params=["plant", "odd"])
def snapshot(request):
    return request.param


@pytest.fixture
def result_of(submit, snapshot):
    return lambda query: submit(query, snapshot).result().to_pandas()


@pytest.fixture
def archive(snapshots, snapshot):
    return Archive.read(snapshots[snapshot])


@pytest.fixture
def pairs(snapshots, snapshot):
    pdf = run_duckdb_sql(FEATURE_VIEW, snapshots[snapshot]).to_pandas()
    pdf = pdf.rename(columns={MEASURED: "measured", PREDICTED: "predicted"})
    pdf = pdf[np.isfinite(pdf.measured) & np.isfinite(pdf.predicted)]
    return pdf.assign(error=pdf.predicted - pdf.measured)


def make_spectra_and_archive(spark, batches_and_counts):
    rows = [
        {"id": sample_id, "batch_number": batch, "intensities": counts}
        for sample_id, (batch, counts) in enumerate(batches_and_counts)
    ]
    return plant.make_df(spark, "spectra", rows), Archive.of(pd.DataFrame(rows))


def assert_near_rank(value, values, percentile):
    assert value in values
    assert 100 * np.mean(values < value) <= percentile + 1
    assert 100 * np.mean(values <= value) >= percentile - 1


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_schema(submit, query):
    empty = submit(query, "empty").result()
    non_empty = submit(query, "odd").result()
    assert empty.num_rows == 0
    assert (empty.schema.names, empty.schema.types) == (
        non_empty.schema.names,
        non_empty.schema.types,
    )


def test_pca_scores_match_svd(result_of, archive):
    points = standardize(archive.x)
    axes = np.linalg.svd(points, full_matrices=False).Vh[:3]
    axes *= np.sign([[axis[np.abs(axis).argmax()]] for axis in axes])
    result = result_of(exploration.spectra_pca).sort_values("id")
    np.testing.assert_allclose(
        result[["pc1", "pc2", "pc3"]], points @ axes.T, atol=1e-6
    )


def distances_to_centres(points, centres):
    return np.array([np.linalg.norm(points - centre, axis=1) for centre in centres]).T


def best_kmeans_cost(points, k=4, n_init=60):
    points = points @ np.linalg.svd(points, full_matrices=False).Vh.T
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centres = [rng.choice(points)]
        while len(centres) < k:
            weights = distances_to_centres(points, centres).min(axis=1) ** 2
            centres.append(rng.choice(points, p=weights / weights.sum()))
        for _ in range(10):
            labels = distances_to_centres(points, centres).argmin(axis=1)
            centres = [points[labels == label].mean(axis=0) for label in set(labels)]
        costs.append((distances_to_centres(points, centres).min(axis=1) ** 2).sum())
    return min(costs)


def assert_good_clusters(result, archive):
    result = result.sort_values("id")
    points = standardize(archive.x)
    labels = result.cluster_no.to_numpy() - 1
    distances = distances_to_centres(
        points, [points[labels == label].mean(axis=0) for label in range(4)]
    )
    assert list(result.id) == list(archive.rows.id)
    assert list(pd.unique(labels)) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        result.distance, np.choose(labels, distances.T), atol=1e-8
    )
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98
    assert (result.distance**2).sum() <= 1.1 * best_kmeans_cost(points)


def test_clustering_converges_to_near_optimal_cost(result_of, archive):
    assert_good_clusters(result_of(exploration.cluster_spectra), archive)


def test_clustering_with_low_oversampling_is_independent_of_partitioning(
    spark, snapshots
):
    spectra_df = spark.read.parquet(f"{snapshots['plant']}/spectra.parquet")
    input_dfs = spectra_df, spectra_df.repartition(5)
    result, repartitioned_result = (
        cluster_spectra(df, oversampling=12).toArrow() for df in input_dfs
    )
    assert_same_rows(result, repartitioned_result)
    assert_good_clusters(result.to_pandas(), Archive.read(snapshots["plant"]))


def test_clustering_separates_rare_spectra_and_groups_duplicates(spark):
    distinct_spectra = [plant.make_spectrum(level, level) for level in (1, 9, 20)]
    spectra_df, _ = make_spectra_and_archive(
        spark,
        [(1, distinct_spectra[0])] * 20
        + [(1, distinct_spectra[1]), (1, distinct_spectra[2])],
    )
    result = collect_sorted_rows(
        cluster_spectra(spectra_df, oversampling=1), "id", "cluster_no", "distance"
    )
    assert [row[1] for row in result] == [1] * 20 + [2, 3]
    assert max(row[2] for row in result) < 1e-9


def test_classifier_detects_probe_faults_on_holdout(result_of, archive):
    result = result_of(exploration.classify_probe_faults).sort_values("id")
    holdout = result[result.is_holdout]
    faulty_scores, clean_scores = (
        holdout.fault_score[holdout.fault_flag == flag].to_numpy() for flag in (1, 0)
    )
    assert list(result.is_holdout) == list(is_holdout(archive.rows.id))
    assert result.fault_score.between(0, 1).all()
    assert np.mean(faulty_scores[:, None] > clean_scores) >= 0.8


def test_holdout_labels_do_not_leak_into_classifier(spark):
    flags = is_holdout(range(30)).astype(int)
    rows = [
        {
            "id": sample_id,
            "fault_flag": flag,
            "intensities": plant.make_spectrum(5, sample_id, flag),
        }
        for sample_id, flag in enumerate(flags)
    ]
    scores = collect_sorted_rows(
        score_probe_faults(plant.make_df(spark, "spectra", rows)), "fault_score"
    )
    assert scores == [(0.5,)] * 30


def assert_close_neighbours(result, archive):
    points, (ids, batches) = (
        archive.x,
        archive.rows[["id", "batch_number"]].to_numpy().T,
    )
    neighbours_by_id = dict(list(result.sort_values("neighbor_rank").groupby("id")))
    within_tolerance = []
    for sample_id, point, batch in zip(ids, points, batches):
        in_other_batch = batches != batch
        neighbours = neighbours_by_id[sample_id]
        exact_distances = pd.Series(
            np.linalg.norm(points[in_other_batch] - point, axis=1), ids[in_other_batch]
        )
        sort_keys = list(zip(neighbours.distance, neighbours.neighbor_id))
        assert list(neighbours.neighbor_rank) == list(
            range(1, min(5, len(exact_distances)) + 1)
        )
        assert sort_keys == sorted(set(sort_keys))
        np.testing.assert_allclose(
            neighbours.distance, exact_distances[neighbours.neighbor_id], atol=1e-9
        )
        within_tolerance.extend(
            neighbours.distance <= 1.2 * np.sort(exact_distances)[:5] + 1e-9
        )
    assert np.mean(within_tolerance) >= 0.95


def test_neighbours_are_close_and_from_other_batches(result_of, archive):
    result = result_of(exploration.similar_spectra)
    labels = archive.labelled().rows.set_index("id").penicillin_g_l
    assert_close_neighbours(result, archive)
    np.testing.assert_array_equal(
        result.neighbor_concentration, labels.reindex(result.neighbor_id)
    )


def test_neighbour_search_handles_many_cells_and_large_batch_of_duplicates(spark):
    distinct_spectra = [
        (index % 23, plant.make_spectrum(index % 37, index)) for index in range(700)
    ]
    spectra_df, archive = make_spectra_and_archive(
        spark, distinct_spectra + [(99, plant.make_spectrum(12, 5000))] * 350
    )
    assert_close_neighbours(
        find_similar_spectra(spectra_df, cell_size=150).toArrow().to_pandas(), archive
    )


def test_neighbour_search_adds_curves_to_meet_accuracy_with_many_small_cells(
    spark, data_root
):
    spectra_df = spark.read.parquet(f"{data_root}/sf0.1/spectra.parquet")
    archive = Archive.read(f"{data_root}/sf0.1")
    assert len(archive) >= 100 * 30
    result = find_similar_spectra(spectra_df, cell_size=30).toArrow().to_pandas()
    neighbour_distances = (
        result.sort_values(["id", "neighbor_rank"]).distance.to_numpy().reshape(-1, 5)
    )

    points = archive.x
    batches = archive.rows.batch_number.to_numpy()
    squared_norms = np.square(points).sum(axis=1)
    squared_distances = (
        squared_norms[:, None] + squared_norms - 2 * points @ points.T
    ).clip(0)
    squared_distances[batches[:, None] == batches] = np.inf
    assert (
        np.mean(
            neighbour_distances
            <= 1.2 * np.sqrt(np.sort(squared_distances)[:, :5]) + 1e-6
        )
        >= 0.95
    )


def test_neighbour_search_returns_all_candidates_when_fewer_than_five(spark):
    spectra_df, archive = make_spectra_and_archive(
        spark, [(int(n < 2), plant.make_spectrum(n, n)) for n in range(80)]
    )
    result = find_similar_spectra(spectra_df, cell_size=30).toArrow().to_pandas()
    assert list(result.groupby("id").size()) == [5, 5] + [2] * 78


def test_balanced_sample_fills_quota_per_band(result_of, archive):
    labelled_pdf = archive.labelled().rows.set_index("id")
    bands = (labelled_pdf.penicillin_g_l // 5).clip(0, 7).astype(int)
    band_sizes = bands.value_counts()
    sample_sizes = band_sizes.clip(upper=-(-len(labelled_pdf) // 40))
    result = result_of(exploration.balanced_calibration_sample)
    assert result.id.is_unique
    assert list(result.band) == list(bands[result.id])
    assert result.band.value_counts().to_dict() == sample_sizes.to_dict()
    assert list(result.weight) == list((band_sizes / sample_sizes)[result.band])


def assert_channel_quantiles(result, archive):
    values = np.array(list(archive.rows.intensities), dtype=float)
    assert len(result) == np.isfinite(values).any(axis=0).sum()
    for row in result.itertuples():
        column = values[:, 2088 - row.channel]
        column = column[np.isfinite(column)]
        assert row.n == len(column)
        for value, percentile in ((row.p05, 5), (row.p50, 50), (row.p95, 95)):
            assert_near_rank(value, column, percentile)


def test_channel_quantiles_are_within_rank_tolerance(result_of, archive):
    assert_channel_quantiles(result_of(spectra.approx_channel_quantiles), archive)


def test_channel_quantiles_handle_sparse_channels_and_input_larger_than_sketch(spark):
    rng = np.random.default_rng(3)
    values = rng.lognormal(size=(700, 1400))
    values[rng.random(values.shape) < np.linspace(0, 1.1, 1400)] = np.nan
    spectra_df, archive = make_spectra_and_archive(spark, [(1, row) for row in values])
    result = compute_channel_quantiles(spectra_df.repartition(3), sketch_size=400)
    assert_channel_quantiles(result.toArrow().to_pandas(), archive)


def test_concentration_quantiles_are_within_rank_tolerance(result_of, pairs):
    pairs = pairs.assign(abs_error=pairs.error.abs())
    result = result_of(dashboard.approx_concentration_quantiles)
    assert len(result) == 15 * (pairs.batch_number.nunique() + 1)
    for row in result.itertuples():
        group = (
            pairs
            if row.scope == "all"
            else pairs[pairs.batch_number == row.batch_number]
        )
        assert row.n == len(group)
        assert_near_rank(row.value, group[row.series].to_numpy(), row.pct)


def assert_bootstrap_limits(result, pairs):
    terms = pairs.assign(
        n=1, bias=pairs.error, mae=pairs.error.abs(), rmse=pairs.error**2
    )
    batch_sums = terms.groupby("batch_number")[["n", "bias", "mae", "rmse"]].sum()
    resample_indices = np.random.default_rng(0).integers(
        len(batch_sums), size=(50_000, len(batch_sums))
    )
    assert sorted(result.metric) == ["bias", "mae", "rmse"]
    for row in result.itertuples():
        power = 0.5 if row.metric == "rmse" else 1
        totals, counts = (
            batch_sums[name].to_numpy()[resample_indices].sum(axis=1)
            for name in (row.metric, "n")
        )
        bounds = np.percentile((totals / counts) ** power, [0.5, 5, 95, 99.5])
        assert row.n_batches == len(batch_sums)
        assert row.estimate == pytest.approx(terms[row.metric].mean() ** power)
        assert bounds[0] <= row.ci_low <= bounds[1]
        assert bounds[2] <= row.ci_high <= bounds[3]


def test_bootstrap_confidence_intervals_match_reference(result_of, pairs):
    assert_bootstrap_limits(result_of(dashboard.bootstrap_accuracy), pairs)


def test_bootstrap_with_multiple_blocks_is_independent_of_partitioning(spark, pairs):
    errors_df = spark.createDataFrame(pairs[["batch_number", "error"]])
    input_dfs = errors_df, errors_df.repartition(5)
    result, repartitioned_result = (
        bootstrap_accuracy(df, block_size=3).toArrow() for df in input_dfs
    )
    assert_same_rows(result, repartitioned_result)
    assert_bootstrap_limits(result.to_pandas(), pairs)


def test_approx_loaded_counts_are_within_tolerance(result_of, snapshots, snapshot):
    served_pdf = run_duckdb_sql(f"FROM {SERVED_ROWS}", snapshots[snapshot]).to_pandas()
    days = served_pdf.sample_ts.dt.tz_convert("UTC").dt.strftime("%Y-%m-%d")
    periods_pdf = pd.concat(
        [served_pdf.assign(period=days), served_pdf.assign(period="all")]
    )
    groups = periods_pdf.groupby(["target", "period"])
    result = result_of(audits.approx_loaded_counts)
    assert len(result) == len(groups)
    for row in result.itertuples():
        group = groups.get_group((row.target, row.period))
        assert (row.n_rows, row.latest_ts) == (len(group), group.sample_ts.max())
        assert row.approx_ids == pytest.approx(group.id.nunique(), rel=0.05, abs=3)
