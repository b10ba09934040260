"""Tests for incremental processing and recovery from interrupted loads, using synthetic data."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import Accumulator

from batchspectra.jobs import loading, scoring
from batchspectra.plans import audits
from batchspectra.schemas import ID_RANGE_BITS, PREDICTED
from batchspectra.sources.lake import Lake, UnlistedFolder
from batchspectra.sources.tables import Table
from batchspectra.sources.warehouse import Warehouse
from tests import plant
from tests.compare import collect_sorted_rows
from tests.plant import at

DAY = 24 * 60


def add_corrupt_file(folder: Path | str) -> None:
    """Add a corrupt Parquet file so that any scan of the folder fails."""
    Path(folder).mkdir(exist_ok=True)
    (Path(folder) / "damaged.parquet").write_text("not Parquet")


def make_timestamped_df(spark, table: str, ts_by_id: dict):
    ts_columns = "sample_ts", "arrived_ts", "scored_ts"
    rows = ({"id": n} | dict.fromkeys(ts_columns, ts) for n, ts in ts_by_id.items())
    return plant.make_df(spark, table, rows)


def make_raw_df(spark, sample_ids):
    df = plant.make_df(spark, "raw_samples", [{"id": n} for n in sample_ids])
    return df.drop(*plant.RAW_COLUMNS)


def test_scoring_reads_and_scores_only_due_spectra_across_many_open_batches(
    spark, tmp_path
):
    @dataclass
    class CountingEstimator:
        n_scored: Accumulator
        channels = (700, 900)

        def raw_scorer(self):
            return lambda spectra: self.n_scored.add(len(spectra)) or spectra.prod(
                axis=1
            )

    start_ids = [2 * batch << ID_RANGE_BITS for batch in range(100)]
    for batch, start in enumerate(start_ids):
        columns = {
            "id": range(start, start + 50),
            "ch_700": range(50),
            "ch_900": [2] * 50,
        }
        (tmp_path / f"raw/id_range={2 * batch}").mkdir(parents=True)
        raw_table = pa.table(columns | {"raman_recorded": [1] * 50})
        pq.write_table(raw_table, tmp_path / f"raw/id_range={2 * batch}/rows.parquet")
        add_corrupt_file(tmp_path / f"raw/id_range={2 * batch + 1}")

    expected = [
        (start + offset, 2.0 * offset) for start in start_ids for offset in (20, 23)
    ]
    due_df = make_timestamped_df(
        spark, "t_raman_prediction", {n: at() for n, _ in expected}
    ).drop(PREDICTED)
    table = Warehouse(spark, f"{tmp_path}/warehouse").predictions
    estimator = CountingEstimator(spark.sparkContext.accumulator(0))
    scoring.append_estimates(
        table, due_df, UnlistedFolder(spark, f"{tmp_path}/raw"), estimator
    )
    assert (
        collect_sorted_rows(table.read(), "id", PREDICTED),
        estimator.n_scored.value,
    ) == (expected, 200)

    estimator.channels = (700, 901)
    with pytest.raises(ValueError, match="ch_901"):
        scoring.append_estimates(
            table, due_df, UnlistedFolder(spark, f"{tmp_path}/raw"), estimator
        )


def test_load_prunes_unrelated_partitions_but_finds_existing_id_in_old_partition(
    spark, tmp_path
):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    lake = Lake(spark, f"{tmp_path}/lake")
    raw_df = make_raw_df(spark, range(1, 5))
    history_df = make_timestamped_df(
        spark, "sample_context", {1: at(-4 * DAY), 2: at(-5 * DAY)}
    )
    loading.repair(warehouse, raw_df, history_df, at())
    lake.replace_context(
        make_timestamped_df(spark, "sample_context", {1: at(-1), 3: at(-1)})
    )
    for folder in (warehouse.samples.path, warehouse.raman.path, lake.context_dir):
        add_corrupt_file(f"{folder}/sample_date=2025-03-05")

    for _ in range(2):
        loading.load_increment(
            warehouse, raw_df, UnlistedFolder(spark, lake.context_dir), at()
        )
        loaded_df = warehouse.raman.read_period(at(-4 * DAY), None)
        assert collect_sorted_rows(loaded_df, "id", "sample_ts") == [
            (1, at(-4 * DAY)),
            (3, at(-1)),
        ]


def test_partially_committed_load_is_completed_by_next_run(
    spark, tmp_path, monkeypatch
):
    def commit_partially_then_fail(table, df, options, original_add=Table._add):
        is_index = "stored_in" in df.columns
        original_add(table, df if is_index else df.where("id = 3"), options)
        if not is_index:
            raise ConnectionError

    warehouse = Warehouse(spark, str(tmp_path))
    raw_df = make_raw_df(spark, range(1, 4))
    context_df = make_timestamped_df(
        spark, "sample_context", {1: at(-6), 2: at(-3), 3: at(-1)}
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_add", commit_partially_then_fail)
        loading.load_increment(warehouse, raw_df, context_df, at())

    loading.load_increment(warehouse, raw_df, context_df, at(5))
    for table in (warehouse.samples, warehouse.raman):
        assert collect_sorted_rows(table.read(), "id") == [(1,), (2,), (3,)]
        assert table.resume_point(at(5)) == at(5)


def test_reported_prediction_high_water_mark_uses_scoring_lookback(spark, snapshots):
    assert dict(collect_sorted_rows(audits.high_water_mark(spark, snapshots["plant"])))[
        "prediction"
    ] == at(0)
