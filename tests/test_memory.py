"""Tests that per-task memory stays bounded regardless of input size, using synthetic data."""

import tracemalloc
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchspectra.functions.blocks import in_blocks, spectra_of
from batchspectra.jobs import loading, maintenance, scoring
from batchspectra.models.moments import Moments, VarianceStats
from batchspectra.operators import spectra, summaries
from batchspectra.operators.serving import feature_query
from batchspectra.plans import calibration, serving
from batchspectra.plans import spectra as spectra_queries
from batchspectra.schemas import MEASURED
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.warehouse import TABLE_NAMES, Warehouse
from tests import plant
from tests.compare import collect_sorted_rows
from tests.plant import at

N_SPECTRA = 900


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    """Write a snapshot with 10 MB of spectra in one row group, in both archived and raw form."""
    archived_rows, raw_rows = [], []
    for n in range(N_SPECTRA):
        row = {"id": n, "penicillin_g_l": n % 30}
        counts = plant.make_spectrum(n % 30, n)
        archived_rows.append(
            row | {"batch_number": n % 3, "sample_ts": at(), "intensities": counts}
        )
        raw_rows.append(
            row | {"raman_recorded": 1} | dict(zip(plant.RAW_COLUMNS, counts))
        )
    tables = {
        "spectra": archived_rows,
        "raw_samples": raw_rows,
        "saved_models": [plant.make_model_row(1)],
    }
    return plant.write_snapshot(tmp_path_factory.mktemp("archive"), **tables)


@pytest.fixture
def run_in_small_batches(spark, archive, monkeypatch):
    """Return a function that runs a query on the archive and fails on any Arrow batch over 5 MB."""
    n_rows = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def spy_in_blocks(batches):
        for batch in batches:
            n_rows.add(batch.num_rows)
            n_oversized.add(int(batch.nbytes > 5_000_000))
            yield from in_blocks([batch])

    def run(query):
        result = query(spark.newSession(), archive).toArrow()
        assert n_rows.value >= N_SPECTRA
        assert n_oversized.value == 0
        return result

    for module in (spectra, summaries):
        monkeypatch.setattr(module, "in_blocks", spy_in_blocks)
    return run


def test_elastic_net_fit_reads_spectra_in_small_batches(run_in_small_batches):
    assert len(run_in_small_batches(calibration.elastic_net_fit)) == 1400


def test_pls_per_batch_reads_spectra_in_small_batches(run_in_small_batches):
    assert len(run_in_small_batches(calibration.pls_per_batch)) == 3


def test_task_at_memory_limit_flushes_small_groups_and_keeps_merging_hot_key(spark):
    df = spark.range(0, 6000, 1, 1).selectExpr(
        "if(id % 2 = 0, 0, id % 200) AS batch_number",
        "array(double(id)) AS intensities",
    )
    group_stats = summaries.summarize(
        df, VarianceStats, spectra_of, ["batch_number"], task_bytes=800
    )
    n_partials = Counter(
        batch for (batch,) in collect_sorted_rows(group_stats.partials, "batch_number")
    )
    assert (n_partials[0], max(n_partials.values())) == (1, 6)
    assert (
        sum(stats.n for stats in group_stats.collect(max_groups=101).values()) == 6000
    )


def measure_peak_memory(func):
    """Call `func` and return its result and peak traced memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def long_batch():
    """Return centred rows and their moments, stored partly in packed form and partly as rows."""
    rows = np.random.default_rng(1).normal(size=(1000, 1401))
    return rows - rows.mean(axis=0), Moments.of(rows[:800]).merge(
        Moments.of(rows[800:])
    )


def test_sum_of_squares_does_not_unpack_moments(long_batch):
    (rows, moments), weights = long_batch, np.linspace(-1, 2, 1401)
    sum_of_squares, peak_bytes = measure_peak_memory(
        lambda: moments.sum_of_squares(weights)
    )
    assert sum_of_squares == pytest.approx(np.square(rows @ weights).sum(), rel=1e-12)
    assert peak_bytes < 5_000_000


def test_scatter_product_allocates_at_most_one_square_matrix(long_batch):
    (rows, moments), weights = long_batch, np.linspace(-1, 2, 1401)
    product, peak_bytes = measure_peak_memory(lambda: moments.times(weights))
    assert product == pytest.approx(rows.T @ (rows @ weights), abs=1e-9)
    assert peak_bytes < 25_000_000


def test_summaries_are_serialized_without_copying_to_arrow_memory_pool(long_batch):
    (_, moments), bytes_before = long_batch, pa.total_allocated_bytes()
    (batch,) = summaries._serialize_summaries([((7,), moments)], ["batch_number"])
    assert pa.total_allocated_bytes() - bytes_before < 100_000
    assert batch.to_pylist() == [{"batch_number": 7, "summary": moments.to_bytes()}]


def test_spectrum_quality_reads_spectra_in_small_batches(run_in_small_batches):
    assert len(run_in_small_batches(spectra_queries.spectrum_quality)) == N_SPECTRA


def test_any_estimator_is_trained_and_applied_in_small_batches(run_in_small_batches):
    assert len(run_in_small_batches(calibration.score_with_any_estimator)) == N_SPECTRA


def test_model_selection_reads_spectra_in_small_batches(run_in_small_batches):
    assert len(run_in_small_batches(calibration.publish_best_model)) == 1


def test_moments_are_serialized_without_allocating_square_matrix(long_batch):
    rows, moments = long_batch
    serialized, peak_bytes = measure_peak_memory(moments.to_bytes)
    scatter = Moments.from_bytes(serialized).times(np.eye(1401))
    np.testing.assert_allclose(scatter, rows.T @ rows, rtol=0, atol=1e-9)
    assert peak_bytes < 20_000_000


def test_scaler_is_fitted_and_applied_in_small_batches(run_in_small_batches):
    assert (
        len(run_in_small_batches(spectra_queries.standardize_spectra))
        == N_SPECTRA * 1400
    )


def samples(spark, table: str, n_rows: int, **values):
    """Build `n_rows` rows for `table` that are identical except for sequential ids from 0."""
    template_df = plant.make_df(
        spark, table, [{"sample_ts": at(-1), "arrived_ts": at(-1), **values}]
    )
    return spark.range(0, n_rows, 1, 1).crossJoin(F.broadcast(template_df.drop("id")))


def max_rows_per_task(folder: Path) -> int:
    """Return the most rows written by one task, identified by file name up to the first dot."""
    rows_by_task = Counter()
    for file in folder.rglob("part-*.parquet"):
        rows_by_task[file.name.partition(".")[0]] += pq.read_metadata(file).num_rows
    return max(rows_by_task.values())


def test_large_restore_and_indexing_are_distributed_across_tasks(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).samples
    table.restore(samples(spark, "t_sample_context", 700_000))
    assert (table.read().count(), table.id_index().read().count()) == (700_000, 700_000)
    assert max_rows_per_task(tmp_path) < 350_000


@pytest.fixture
def feeds(spark, archive):
    """Return the archive's process values and a matching context row for each sample."""
    return Snapshot(spark, archive).process_values(), samples(
        spark, "sample_context", N_SPECTRA
    )


def test_large_increment_is_distributed_across_tasks(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), task_rows=200)
    loading.load_increment(warehouse, *feeds, at())
    assert (warehouse.samples.read().count(), warehouse.raman.read().count()) == (
        N_SPECTRA,
    ) * 2
    assert max_rows_per_task(tmp_path) < 300


def test_large_repair_is_distributed_across_tasks(spark, feeds, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), task_rows=200)
    warehouse.raman.restore(samples(spark, "t_raman_context", 100))
    loading.repair(warehouse, *feeds, at())
    assert collect_sorted_rows(warehouse.raman.read(), "id") == list(
        zip(range(N_SPECTRA))
    )
    assert max_rows_per_task(tmp_path) < 300


def test_outage_backlog_is_distributed_across_tasks(spark, archive, tmp_path):
    snapshot = Snapshot(spark, archive)
    warehouse = Warehouse(spark, str(tmp_path), task_rows=200)
    for table in warehouse.tables.values():
        table.create()
    inputs = (
        snapshot.raw_samples(),
        samples(spark, "sample_context", N_SPECTRA),
        snapshot.models(),
    )
    scoring.run_cycle(warehouse, *inputs, at(180), catch_up=True)
    assert warehouse.predictions.read().count() == N_SPECTRA
    assert max_rows_per_task(tmp_path) < 300


def test_catalog_table_restore_is_distributed_across_tasks(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), dataset="plant_three", task_rows=200).raman
    table.restore(samples(spark, "t_raman_context", 900))
    assert spark.table(table.name).count() == 900
    assert max_rows_per_task(tmp_path) < 300


def with_task_as_batch(source: str) -> str:
    return f"(SELECT * EXCEPT (batch_number), spark_partition_id() AS batch_number FROM {source})"


def view_by_scan_task(sample_table: str, *others: str) -> str:
    return feature_query(with_task_as_batch(sample_table), *others)


def view_by_merge_task(*tables: str) -> str:
    return with_task_as_batch(f"({feature_query(*tables)})")


@pytest.mark.parametrize("view_by_task", [view_by_scan_task, view_by_merge_task])
def test_feature_view_over_large_history_is_distributed_across_tasks(
    spark, tmp_path, monkeypatch, view_by_task
):
    history = [{"id": n, "sample_ts": at(-1), "scored_ts": at()} for n in range(2400)]
    snapshot = plant.write_snapshot(
        tmp_path, **dict.fromkeys(TABLE_NAMES.values(), history)
    )
    monkeypatch.setattr(serving, "Warehouse", partial(Warehouse, task_rows=200))
    monkeypatch.setattr(loading, "feature_query", view_by_task)
    task_counts = collect_sorted_rows(
        serving.serve_named_tables(spark, snapshot), "stage", "n_samples"
    )
    for stage in ("before", "after"):
        partition_sizes = [n_ids for name, n_ids in task_counts if name == stage]
        assert sum(partition_sizes) == 2400
        assert max(partition_sizes) < 300


def test_upsert_rewriting_full_date_partition_is_distributed_across_tasks(
    spark, feeds, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), task_rows=200)
    warehouse.samples.restore(
        samples(spark, "t_sample_context", 2000, **{MEASURED: -1.0})
    )
    maintenance.upsert_samples(warehouse, *feeds)
    expected = [(n, n % 30 if n < N_SPECTRA else -1) for n in range(2000)]
    assert collect_sorted_rows(warehouse.samples.read(), "id", MEASURED) == expected
    assert max_rows_per_task(tmp_path) < 300
