"""Tests for the physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from batchspectra.models.moments import Moments
from batchspectra.operators import batches, trends
from batchspectra.operators.relational import IdSpan
from batchspectra.operators.summaries import find_skewed_groups
from batchspectra.operators.validation import compare_local_and_global_models
from batchspectra.plans import batches as batch_queries
from batchspectra.plans import calibration, dashboard, spectra, tables
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.scratch import stage
from batchspectra.sources.snapshot import Snapshot
from tests.compare import assert_same_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        spectra.linear_baseline,
        spectra.preprocess_spectra,
        spectra.spectrum_quality,
        calibration.pls_predict,
        calibration.train_test_split,
    ],
)
def test_per_spectrum_queries_avoid_shuffles_and_row_udfs(
    spark, snapshots, plan_of, query
):
    assert not re.search(
        "Exchange|BatchEvalPython", plan_of(query(spark, snapshots["odd"]))
    )


def test_feature_view_combines_serving_tables_in_one_shuffle(spark, snapshots, plan_of):
    plan = plan_of(dashboard.feature_view(spark, snapshots["odd"], name="plan_check"))
    assert plan.count("hashpartitioning") == 1
    assert spark.catalog.tableExists("plan_check")


def test_scans_prune_columns_and_push_down_time_filters(spark, snapshots, plan_of):
    def explain_query(query):
        return plan_of(query(spark, snapshots["odd"]))

    assert "time_hrs" not in explain_query(dashboard.model_accuracy)
    assert "ch_" not in explain_query(batch_queries.cadence_timestamps)
    assert "GreaterThanOrEqual(sample_ts" in explain_query(tables.context_in_lookback)


def test_worst_predictions_applies_limit_before_shuffle(spark, snapshots, plan_of):
    assert "5, Partial" in plan_of(dashboard.worst_predictions(spark, snapshots["odd"]))


def test_small_batches_use_one_shuffle_without_coalescing_scans(
    spark, snapshots, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    plan = plan_of(calibration.pls_per_batch(session, snapshots["odd"]))
    assert (plan.count("hashpartitioning"), plan.count("Coalesce")) == (1, 0)


def test_only_skewed_batches_use_tree_aggregation(
    spark, snapshots, submit, plan_of, monkeypatch
):
    expected = submit(calibration.pls_per_batch, "odd").result()
    spectra_df = stage(Snapshot(spark, snapshots["odd"]).spectra()).repartition(8)
    monkeypatch.setattr(Moments, "FAN_IN", 2)
    assert find_skewed_groups(spectra_df, "batch_number", Moments) == [10]
    result_df = compare_local_and_global_models(spectra_df)
    assert "lane" in plan_of(result_df)
    assert_same_rows(result_df.toArrow(), expected)


@pytest.mark.parametrize("query", [dashboard.residual_cusum, spectra.spectral_change])
def test_result_is_recomputed_after_shuffle_output_loss(spark, snapshots, query):
    result_df = query(spark, snapshots["odd"])
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(result_df.toArrow(), expected)


def test_distant_ids_get_separate_ranges_pushed_down_to_scan(spark, snapshots, plan_of):
    ids = [-5, 7, 7, 9, 2**17, 2**17 + 3, 2**25, 2**26]
    span = IdSpan.of(create_small_df(spark, "id long", zip(ids)), max_ranges=3)
    assert span == IdSpan(8, [(-5, 2**17 + 3), (2**25, 2**25), (2**26, 2**26)])
    filtered_df = span.restrict(Snapshot(spark, snapshots["odd"]).samples())
    assert f"LessThanOrEqual(id,{2**25})" in plan_of(filtered_df)


@pytest.mark.parametrize(
    "operator",
    [
        batches.segment_batches,
        batches.interpolate_concentration,
        trends.rolling_error,
        trends.residual_cusum,
    ],
)
def test_single_large_batch_is_distributed_across_partitions(spark, operator):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 10)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    input_df = session.range(60_000).selectExpr(
        "id",
        "1 AS batch_number",
        "1 AS batch_id",
        "0.2D + id AS time_h",
        *(f"sin(id) AS {name}" for name in ("penicillin_g_l", "predicted", "error")),
    )
    result_df = operator(input_df)
    stats_df = result_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash("*"))
    )
    partition_sizes = [row[1] for row in stats_df.collect()]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 15_000
