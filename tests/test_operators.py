"""Tests that the skew-resistant operators give the same results as plain window functions."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from batchspectra.functions.blocks import to_matrix
from batchspectra.models.moments import Moments
from batchspectra.operators import (
    accuracy,
    batches,
    ordered,
    relational,
    summaries,
    trends,
)
from batchspectra.operators.export_lines import assign_row_ids
from batchspectra.operators.ordered import (
    CHUNK,
    with_running_aggregates,
    with_trailing_window,
    with_chunks,
)
from batchspectra.operators.spectra import pack_channels
from batchspectra.sources.frames import create_small_df
from tests.compare import collect_sorted_rows
from tests.plant import at


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about half its rows in one group and a few extreme outlier ids."""
    rng = random.Random(1)
    ids = [-(2**62), *range(600), 2**53 + 1, 2**53 + 2, 2**62]
    rows = [
        (i, rng.choice([1, 1, 1, 2, 3, None]), rng.choice([None, -3, 0, 5]))
        for i in ids
    ]
    return create_small_df(
        spark, "id long, lot long, value long", rng.sample(rows, len(rows))
    )


def make_time_df(spark, hours):
    return create_small_df(spark, "id long, time_h double", enumerate(hours, 1))


@pytest.mark.parametrize("mergers", [2, 256])
def test_chunks_are_ordered_and_balanced_despite_outliers(skewed, mergers, monkeypatch):
    monkeypatch.setattr(ordered, "_SKETCH_MERGERS", mergers)
    chunks = [
        chunk
        for _, chunk in collect_sorted_rows(
            with_chunks(skewed, "id", n_chunks=10), "id", CHUNK
        )
    ]
    assert chunks == sorted(chunks)
    assert max(np.bincount(chunks)) < 80


@pytest.mark.parametrize("n_chunks", [1, 7, 300])
def test_running_aggregates_match_unchunked_windows(skewed, n_chunks):
    group_window = Window.partitionBy("lot")
    following_window = group_window.orderBy("id").rowsBetween(
        0, Window.unboundedFollowing
    )
    expected_exprs = {
        "total": F.sum("value").over(group_window.orderBy("id")),
        "highest": F.max("value").over(group_window.orderBy("id")),
        "lowest": F.min("value").over(following_window),
        "overall": F.sum("value").over(group_window),
    }
    actual_df = with_running_aggregates(
        with_chunks(skewed, "id", n_chunks=n_chunks),
        ["id"],
        ["lot"],
        total=ordered.cumulative_sum("value"),
        highest=ordered.cumulative_max("value"),
        lowest=ordered.reverse_cumulative_min("value"),
        overall=ordered.group_sum("value"),
    )
    columns = ["id", *expected_exprs]
    assert collect_sorted_rows(actual_df, *columns) == collect_sorted_rows(
        skewed.withColumns(expected_exprs), *columns
    )


@pytest.mark.parametrize("n_chunks", [1, 7, 300])
def test_trailing_window_matches_unchunked_window(skewed, n_chunks):
    def add_rolling_sum(df, window):
        return df.withColumn("recent", F.sum("value").over(window.rowsBetween(-9, 0)))

    actual_df = with_trailing_window(
        with_chunks(skewed, "id", n_chunks=n_chunks),
        ["id"],
        ["lot"],
        9,
        add_rolling_sum,
    )
    expected_df = add_rolling_sum(skewed, Window.partitionBy("lot").orderBy("id"))
    assert collect_sorted_rows(actual_df, "id", "recent") == collect_sorted_rows(
        expected_df, "id", "recent"
    )


def test_cusum_matches_recurrence_despite_extreme_outliers(spark):
    errors = np.random.default_rng(0).normal(size=900) + 2 * np.sin(np.arange(900) / 40)
    errors[[300, 301, 650]] = -1e15
    expected, high, low = [], 0.0, 0.0
    for error in errors:
        high = max(0.0, high + error - 1)
        low = max(0.0, low - error - 1)
        expected.append((len(expected), high, low))

    errors_df = create_small_df(spark, "id long, error double", enumerate(errors))
    cusum_df = trends.residual_cusum(errors_df.withColumn("batch_number", F.lit(1)))
    np.testing.assert_allclose(
        collect_sorted_rows(cusum_df, "id", "cusum_high", "cusum_low"),
        expected,
        atol=1e-9,
    )


def test_recalibration_is_numerically_stable_with_extreme_outlier(spark):
    pairs_df = create_small_df(
        spark, "measured double, predicted double", [(1, 2), (3, 2), (9, 1e13)]
    )
    pairs_df = pairs_df.selectExpr(
        "*", "1 AS batch_number", "predicted - measured AS error"
    )
    fit_df = accuracy.recalibrate(pairs_df)
    assert collect_sorted_rows(fit_df, "intercept", "rmse_after")[0] == pytest.approx(
        (2, (2 / 3) ** 0.5)
    )


def test_salted_join_matches_plain_join_when_stats_are_too_large_to_broadcast(
    skewed, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", 0)
    stats_df = skewed.groupBy("lot").count()
    salted_df = relational.join_group_stats(skewed, stats_df, "lot", "count")
    assert collect_sorted_rows(salted_df, "id", "count") == collect_sorted_rows(
        skewed.join(stats_df, "lot"), "id", "count"
    )


def test_range_join_keeps_only_keys_inside_half_open_intervals(spark):
    keys_df = create_small_df(
        spark, "key long", zip([None, 0, 1, 2, 2, 3, 4, 5, 9, 10])
    )
    intervals_df = create_small_df(
        spark, "low long, high long", [(1, 3), (3, 4), (5, 5), (9, 10)]
    )
    joined_df = relational.range_join(keys_df, intervals_df, "key", "low", "high")
    assert collect_sorted_rows(joined_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (2, 1, 3),
        (3, 3, 4),
        (9, 9, 10),
    ]


def test_summaries_are_correct_with_early_flushes_and_deep_merge_tree(
    spark, monkeypatch
):
    monkeypatch.setattr(summaries, "_TASK_BYTES", 0)
    monkeypatch.setattr(Moments, "FAN_IN", 2)
    df = spark.range(7000, numPartitions=5).selectExpr(
        "id % 3 AS lot", "array(id, sin(id)) AS v"
    )
    group_stats = summaries.summarize(
        df, Moments, lambda block: to_matrix(block["v"]), ["lot"]
    )

    moments_by_lot = group_stats.collect(max_groups=3)
    assert sorted(moments_by_lot) == [(0,), (1,), (2,)]
    for (lot,), moments in moments_by_lot.items():
        ids = np.arange(lot, 7000, 3)
        assert moments.n == len(ids)
        scatter = (len(ids) - 1) * np.cov(ids, np.sin(ids))
        np.testing.assert_allclose(moments.times(np.eye(2)), scatter)


def test_row_ids_are_dense_across_blocks_gaps_and_files(spark):
    positions = [
        (name, line_no) for name in ("B", "a", "a1") for line_no in range(2, 9000, 7)
    ]
    lines_df = create_small_df(
        spark, "file_name string, line_no long", positions
    ).repartition(4)
    actual = collect_sorted_rows(
        assign_row_ids(lines_df, after_id=2**40), "file_name", "line_no", "id"
    )
    assert actual == [
        (*position, row_id) for row_id, position in enumerate(positions, 2**40 + 1)
    ]


def test_rows_before_first_marker_are_dropped_and_adjacent_markers_start_two_batches(
    spark,
):
    segmented_df = batches.segment_batches(
        make_time_df(spark, [0.4, 0.2, None, 0.2, 0.2, 0.4])
    )
    assert collect_sorted_rows(segmented_df, "id", "batch_number") == [
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 3),
        (6, 3),
    ]
    assert batches.segment_batches(make_time_df(spark, [0.4, 0.6])).isEmpty()


def test_timestamps_anchor_to_last_batch_when_there_are_too_few_batches(spark):
    context_df = batches.build_batch_context(
        make_time_df(spark, [0.2, 0.4, 0.6, 0.2, 0.4]), at()
    )
    offsets = [
        ts - at() for _, ts in collect_sorted_rows(context_df, "id", "sample_ts")
    ]
    assert offsets == [timedelta(milliseconds=n) for n in (-180, -120, -60, 0, 60)]


def test_pack_channels_selects_by_label_and_reports_missing_channel(spark):
    raw_df = create_small_df(
        spark, "ch_1 double, ch_3 long, ch_2 double", [(1.0, 3, None)]
    )
    assert collect_sorted_rows(pack_channels(raw_df, channels=[3, 2, 1])) == [
        ([3.0, None, 1.0],)
    ]
    with pytest.raises(ValueError, match="ch_4"):
        pack_channels(raw_df, channels=[4, 3])
