"""Unit tests for the NumPy kernels and solvers."""

from functools import reduce

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from batchspectra.functions.filters import (
    Preprocessing,
    apply_kernels,
    norris_williams_kernels,
    remove_baseline,
    savgol_kernels,
)
from batchspectra.models.elastic_net import fit_elastic_net
from batchspectra.models.moments import Moments, VarianceStats, TargetCovarianceStats
from batchspectra.models.pls import PlsFit, select_best_candidate
from batchspectra.models.projection import principal_axes
from tests.textbook import Nipals, preprocess, rms

RANDOM = np.random.default_rng(0)


def make_regression_data(n_rows: int, width: int = 12) -> np.ndarray:
    x = RANDOM.normal(100, 3, (n_rows, width))
    return np.column_stack([x, x[:, 0] - 2 * x[:, 3] + RANDOM.normal(size=n_rows)])


def test_baseline_removal_zeroes_endpoints_and_linear_spectra():
    assert_allclose(
        remove_baseline(np.array([[1.0, 5, 3], [2, 4, 6]])), [[0, 3, 0], [0, 0, 0]]
    )


def test_smoothing_impulse_response_matches_savitzky_golay_weights():
    smoothed = apply_kernels(1105 * np.eye(41)[[20]], savgol_kernels())[0]
    assert_allclose(
        smoothed[12:21], [0, -78, -13, 42, 87, 122, 147, 162, 167], atol=1e-9
    )


@pytest.mark.parametrize("length", [2, 20, 126, 127, 222, 700, 1400])
@pytest.mark.parametrize("window", [7, 15, 31])
def test_tiled_filters_match_sequential_filters(length, window):
    spectra = RANDOM.uniform(0, 4095, (3, length))
    weights = RANDOM.normal(size=length)
    filters = Preprocessing(window, 2, window)
    expected = preprocess(spectra, window)
    assert_allclose(filters(spectra), expected, atol=1e-10)
    assert_allclose(
        spectra @ filters.raw_weights(weights), expected @ weights, atol=1e-8
    )


@pytest.mark.parametrize(
    ("kernels", "arguments"),
    [
        (savgol_kernels, (14, 2)),
        (savgol_kernels, (3, 3)),
        (norris_williams_kernels, (15, 1)),
    ],
)
def test_invalid_filter_settings_are_rejected(kernels, arguments):
    with pytest.raises(ValueError):
        kernels(*arguments)


@settings(deadline=None, max_examples=40, database=None)
@given(
    cuts=st.sets(st.integers(1, 39)),
    kind=st.sampled_from([Moments, VarianceStats, TargetCovarianceStats]),
)
def test_merged_summaries_are_independent_of_partitioning(cuts, kind):
    rows = make_regression_data(40)
    rows[:, 1], rows[:, 2] = 0.1, rows[:, 2] + 1e9
    partials = (
        kind.from_bytes(kind.of(block).to_bytes())
        for block in np.split(rows, sorted(cuts))
    )
    merged = reduce(kind.merge, partials)

    assert (merged.n, merged.deviations[1]) == (40, 0)
    assert_allclose(merged.mean, rows.mean(axis=0))
    assert_allclose(merged.deviations, rows.std(axis=0), atol=1e-6)
    if kind is Moments:
        assert_allclose(merged.times(np.eye(13)), 39 * np.cov(rows.T), atol=1e-4)


def test_serialized_moments_are_compact_for_few_rows_and_constant_size_for_many():
    small_size, medium_size, large_size = (
        len(Moments.of(make_regression_data(n, 200)).to_bytes()) for n in (5, 300, 900)
    )
    assert small_size < 7 * 201 * 8
    assert medium_size == large_size


@pytest.mark.parametrize("n", [1, 2, 3, 6, 200])
def test_pls_matches_nipals_and_caps_components_at_data_rank(n):
    train = make_regression_data(n)
    test = make_regression_data(30)
    fit = PlsFit(Moments.of(train))
    assert len(fit.components) == min(n - 1, 5)
    for model in fit.candidates():
        expected = Nipals(train[:, :-1], train[:, -1], model.n_components)
        errors = expected.predict(test[:, :-1]) - test[:, -1]
        assert_allclose(model.coefs, expected.coefs(), atol=1e-9)
        assert_allclose(model.errors(Moments.of(test)), [errors.mean(), rms(errors)])


def test_rank_one_data_yields_one_component_and_ties_select_fewest_components():
    rows = np.repeat(make_regression_data(2), 20, axis=0)
    rows[:, -1] += RANDOM.normal(size=40)
    fit = PlsFit(Moments.of(rows))
    assert len(fit.components) == 1
    assert (
        select_best_candidate(
            fit.candidates(), Moments.of(make_regression_data(9))
        ).n_components
        == 1
    )
    assert select_best_candidate(fit.candidates(), None).n_components == 1


@pytest.mark.parametrize(
    "constant", [slice(-1, None), slice(0, -1)], ids=["target", "features"]
)
def test_constant_target_or_features_yield_zero_coefficients(constant):
    rows = make_regression_data(30)
    rows[:, constant] = 0.3
    fit = PlsFit(Moments.of(rows))
    assert fit.importance() is None
    assert not fit.calibration().coefs.any()
    assert not fit_elastic_net(Moments.of(rows)).coefs.any()


@pytest.mark.parametrize("n", [5, 90])
def test_mapped_moments_have_zero_variance_when_filters_remove_all_variation(n):
    rows = RANDOM.uniform(0, 300, 40) + RANDOM.uniform(0, 50, (n, 1)) * np.arange(40)
    assert Moments.of(rows).mapped(Preprocessing()).deviations.max() < 1e-9


def test_principal_axes_break_ties_by_position_and_are_zero_without_variance():
    axes = principal_axes(Moments.of(np.array([[1.0, 5, 2, 7], [0, 9, 2, 3]])), 3)
    assert_allclose(axes.T * np.sqrt(3), [[1, -1, 0, 1], [0] * 4, [0] * 4], atol=1e-12)
