"""Tests that streaming output is correct regardless of micro-batch boundaries and replays."""

from collections import defaultdict
from dataclasses import dataclass
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest

from batchspectra.plans import export_sql, streams_sql
from batchspectra.schemas import PREDICTED, RAMAN_TABLE, RAW_PROCESS
from batchspectra.sources.lake import Lake, read_folder
from batchspectra.sources.model_store import get_latest_valid_model, read_models
from batchspectra.sources.snapshot import Snapshot
from batchspectra.sources.tables import Table
from batchspectra.sources.warehouse import Warehouse
from batchspectra.streaming import ingest, lag, learning, monitors, serving
from batchspectra.streaming.runner import StreamRun, read_parquet_stream
from tests import plant
from tests.compare import assert_same_rows, collect_sorted_rows, run_duckdb_sql
from tests.plant import at
from tests.textbook import Archive, is_holdout

TABLES = plant.edge_case_tables()
LANDED_PROCESS_VALUES = (
    f"SELECT {', '.join(RAW_PROCESS.names)} FROM ({export_sql.CSV_TO_PARQUET})"
)


@dataclass(frozen=True)
class DuplicateBatchRun(StreamRun):
    """Processes every micro-batch twice to simulate a replay after a failure just before commit."""

    def start(self, stream_df, handler, mode="append"):
        return super().start(
            stream_df, lambda *args: (handler(*args), handler(*args)), mode
        )


def run_with_deliveries(folder, start, **deliveries):
    """Write one delivery to each table's input directory per round, then run the stream."""
    for index, rows_per_table in enumerate(zip(*deliveries.values())):
        for table_name, rows in zip(deliveries, rows_per_table):
            plant.write_rows(folder / table_name / f"{index}.parquet", table_name, rows)
        start(DuplicateBatchRun(f"{folder}/checkpoint")).awaitTermination()


def make_overlapping_deliveries(table_name):
    """Split a table into two unsorted deliveries that overlap by a third of its rows."""
    rows = TABLES[table_name]
    return rows[: 2 * len(rows) // 3], rows[len(rows) // 3 :]


def make_monitor_scenario(monitor, table_name):
    def run_scenario(snapshot, folder):
        spark = snapshot.spark
        input_dir = f"{folder}/{table_name}"
        deliveries = {table_name: make_overlapping_deliveries(table_name)}
        run_with_deliveries(
            folder,
            lambda run: monitor.start(spark, input_dir, f"{folder}/out", run),
            **deliveries,
        )
        return monitor.table(spark, f"{folder}/out").read()

    return run_scenario


def features(snapshot, folder):
    table = serving.feature_table(snapshot.spark, f"{folder}/out")
    table_names = ["t_sample_context", "t_raman_context", "t_raman_prediction"]
    input_dirs = [f"{folder}/{name}" for name in table_names]
    deliveries = {name: make_overlapping_deliveries(name) for name in table_names}
    run_with_deliveries(
        folder,
        lambda run: serving.start_feature_view(*input_dirs, table, run),
        **deliveries,
    )
    return serving.current_features(table)


def loaded_and_scored(snapshot, folder):
    warehouse = Warehouse(snapshot.spark, f"{folder}/out")
    inputs = (
        f"{folder}/sample_context",
        warehouse,
        snapshot.raw_samples,
        snapshot.models,
    )
    deliveries = make_overlapping_deliveries("sample_context")
    run_with_deliveries(
        folder,
        lambda run: serving.start_load_and_score(*inputs, run),
        sample_context=deliveries,
    )
    return (
        warehouse.samples.read()
        .select("id", "batch_number", "sample_ts", "penicillin_concentration_g_l")
        .join(warehouse.raman.read().select("id", "fault_flag"), "id", "full")
        .join(warehouse.predictions.read().select("id", PREDICTED), "id", "full")
    )


def segmented(snapshot, folder):
    spark = snapshot.spark
    rows = sorted(TABLES["raw_samples"], key=lambda row: row["id"])
    paths = f"{folder}/raw_samples", f"{folder}/out"
    # One delivery precedes the first batch marker, one is empty, and one contains no marker.
    deliveries = [rows[:2], rows[2:61], [], rows[61:62], rows[:61:-1]]
    run_with_deliveries(
        folder,
        lambda run: ingest.start_segmenting(spark, *paths, run),
        raw_samples=deliveries,
    )
    return read_folder(spark, paths[1], ingest.BATCH_LABELS)


def landed(snapshot, folder):
    lines_by_file = defaultdict(list)
    lake = Lake(snapshot.spark, f"{folder}/lake")
    for line in sorted(
        TABLES["export_lines"], key=lambda row: (row["file_name"], row["line_no"])
    ):
        lines_by_file[line["file_name"]].append(line["line_text"])
    (folder / "export").mkdir()
    for index, lines in enumerate(lines_by_file.values()):
        (folder / "export" / f"{index}.csv").write_bytes("\n".join(lines).encode())
        # The files in the second delivery contain no valid lines.
        if index in (2, 4, 5):
            run = DuplicateBatchRun(f"{folder}/checkpoint")
            ingest.start_ingest(f"{folder}/export", lake, run, "\n").awaitTermination()
    return lake.process_values().drop("file_name")


def arrival_lag(snapshot, folder):
    table = lag.lag_table(snapshot.spark, f"{folder}/out")
    rows = sorted(TABLES["sample_context"], key=lambda row: row["arrived_ts"])
    # Deliver out of order: the first delivery's arrival times are days later than the last one's.
    input_dir = f"{folder}/sample_context"
    deliveries = [rows[100:], rows[50:100], rows[:50]]
    run_with_deliveries(
        folder,
        lambda run: lag.start_lag_monitor(input_dir, table, run),
        sample_context=deliveries,
    )
    return table.read()


SCENARIOS = {
    "load_and_score": (loaded_and_scored, streams_sql.STREAM_LOAD_AND_SCORE),
    "ingest": (landed, LANDED_PROCESS_VALUES),
    "segment": (segmented, streams_sql.STREAM_SEGMENT_BATCHES),
    "features": (features, streams_sql.STREAM_FEATURE_VIEW),
    "lag": (arrival_lag, streams_sql.STREAM_ARRIVAL_LAG),
    "windows": (
        make_monitor_scenario(monitors.WINDOW_ACCURACY, "t_raman_prediction"),
        streams_sql.STREAM_WINDOW_ACCURACY,
    ),
    "progress": (
        make_monitor_scenario(monitors.BATCH_PROGRESS, "t_sample_context"),
        streams_sql.STREAM_BATCH_PROGRESS,
    ),
    "episodes": (
        make_monitor_scenario(monitors.FAULT_EPISODES, "t_raman_context"),
        streams_sql.STREAM_FAULT_EPISODES,
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, snapshots, pool, tmp_path_factory):
    def run_scenario(name, folder):
        return SCENARIOS[name][0](Snapshot(spark, snapshots["odd"]), folder).toArrow()

    return {
        name: pool.submit(run_scenario, name, tmp_path_factory.mktemp(name))
        for name in SCENARIOS
    }


@pytest.mark.parametrize("name", SCENARIOS)
def test_streaming_output_matches_batch_sql(outcomes, snapshots, name):
    assert_same_rows(
        outcomes[name].result(), run_duckdb_sql(SCENARIOS[name][1], snapshots["odd"])
    )


@pytest.mark.parametrize("checkpoint", ["first", "new"])
@pytest.mark.parametrize("stopped_at", ["append", "rewrite", None])
def test_monitor_counts_readings_exactly_once_after_restart_or_checkpoint_reset(
    spark, tmp_path, monkeypatch, stopped_at, checkpoint
):
    def make_fault_rows(*minutes):
        return [
            {"id": m, "batch_number": 1, "sample_ts": at(m), "fault_flag": 1}
            for m in minutes
        ]

    def run_monitor(checkpoint_name):
        paths = f"{tmp_path}/inbox", f"{tmp_path}/out"
        monitor.start(
            spark, *paths, StreamRun(f"{tmp_path}/{checkpoint_name}")
        ).awaitTermination()

    def inject_failure(*_, **__):
        raise ConnectionError("stopped on purpose")

    monitor = monitors.FAULT_EPISODES
    plant.write_rows(
        tmp_path / "inbox" / "0.parquet", "t_raman_context", make_fault_rows(0, 10, 16)
    )
    if stopped_at:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, stopped_at, inject_failure)
            run_monitor("first")
    else:
        run_monitor("first")
        monitor.compact(spark, f"{tmp_path}/out")
    plant.write_rows(
        tmp_path / "inbox" / "1.parquet", "t_raman_context", make_fault_rows(5, 16)
    )
    run_monitor(checkpoint)

    episodes = collect_sorted_rows(monitor.table(spark, f"{tmp_path}/out").read())
    assert episodes == [(1, at(0), at(10), 3), (1, at(16), at(16), 1)]


def test_sample_is_scored_once_when_raw_row_or_model_arrives_late(spark, tmp_path):
    def run_stream(raw_ids, models):
        raw_df = plant.make_df(
            spark, "raw_samples", [{"id": n, "raman_recorded": 1} for n in raw_ids]
        )
        inputs = (
            warehouse,
            lambda: raw_df,
            lambda: plant.make_df(spark, "saved_models", models),
        )
        stream_run = StreamRun(f"{tmp_path}/checkpoint")
        serving.start_load_and_score(
            f"{tmp_path}/inbox", *inputs, stream_run
        ).awaitTermination()
        tables = (
            warehouse.samples,
            warehouse.predictions,
            serving.pending_table(warehouse),
        )
        return [
            [n for (n,) in collect_sorted_rows(table.read(), "id")] for table in tables
        ]

    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    rows = [
        {"id": n, "batch_number": 1, "sample_ts": at(n), "arrived_ts": at(n)}
        for n in (1, 2, 3)
    ]
    plant.write_rows(tmp_path / "inbox" / "0.parquet", "sample_context", rows)
    assert run_stream([1], []) == [[1], [], [1, 2, 3]]
    assert run_stream([1, 2], [plant.make_model_row(1)]) == [[1, 2], [1, 2], [3]]


def test_backlog_is_drained_in_append_only_micro_batches(spark, tmp_path, monkeypatch):
    def drain(*sample_ids):
        for name, n in product(table_names, sample_ids):
            row = {"id": n, "sample_ts": at(), "scored_ts": at()}
            plant.write_rows(tmp_path / name / f"{n}.parquet", name, [row])
        run = StreamRun(f"{tmp_path}/checkpoint", batch_bytes=1)
        input_dirs = (f"{tmp_path}/{name}" for name in table_names)
        serving.start_feature_view(*input_dirs, table, run).awaitTermination()
        return table.files()

    monkeypatch.setattr(serving, "COMPACTION_INTERVAL", 5)
    table_names = ["t_sample_context", "t_raman_context", "t_raman_prediction"]
    table = serving.feature_table(spark, f"{tmp_path}/out")
    files_after_3 = drain(1, 2, 3)
    files_after_4 = drain(4)
    files_after_5 = drain(5)
    assert (len(files_after_3), files_after_3 < files_after_4, len(files_after_5)) == (
        3,
        True,
        1,
    )
    assert collect_sorted_rows(serving.current_features(table), "id") == [
        (n,) for n in range(1, 6)
    ]


def test_stream_with_trigger_interval_stays_active_between_deliveries(spark, tmp_path):
    input_dir, sizes = tmp_path / "inbox", {}
    input_dir.mkdir()
    run = StreamRun(f"{tmp_path}/checkpoint", every=timedelta(milliseconds=200))
    stream_df = read_parquet_stream(spark, str(input_dir), RAMAN_TABLE)
    query = run.start(
        stream_df, lambda df, epoch_id: sizes.update({epoch_id: df.count()})
    )
    try:
        for size in (2, 3):
            plant.write_rows(tmp_path / "upload", "t_raman_context", [{}] * size)
            (tmp_path / "upload").rename(input_dir / f"{size}.parquet")
            query.processAllAvailable()
        assert (query.isActive, sum(sizes.values())) == (True, 5)
    finally:
        query.stop()


def test_each_model_version_matches_full_refit_on_cumulative_data(
    spark, snapshots, tmp_path
):
    rows = TABLES["spectra"]
    paths = (f"{tmp_path}/spectra", f"{tmp_path}/models")
    deliveries = [[], rows[:50], rows[50:]]
    run_with_deliveries(
        tmp_path,
        lambda run: learning.start_model_updates(spark, *paths, run),
        spectra=deliveries,
    )

    full_archive = Archive.read(snapshots["odd"]).labelled()
    initial_archive = full_archive[
        full_archive.rows.id.isin([row["id"] for row in rows[:50]])
    ]
    versions = read_models(spark, paths[1]).orderBy("model_id").collect()
    for saved_model, archive in zip(
        versions, (initial_archive, full_archive), strict=True
    ):
        assert saved_model.n_rows == len(archive)
        np.testing.assert_allclose(saved_model.coefs, archive.fit().coefs(), atol=1e-9)


@pytest.mark.parametrize("has_model", [True, False])
def test_retraining_promotes_only_better_models(spark, snapshots, tmp_path, has_model):
    def make_delivery(ids, label_fn=float):
        return [
            {
                "id": n,
                "penicillin_g_l": label_fn(n % 40),
                "intensities": plant.make_spectrum(n % 40, n),
            }
            for n in ids
        ]

    # The second delivery has incorrect labels (lab values) and no rows in the holdout set.
    mislabelled_ids = np.arange(100, 200)[~is_holdout(range(100, 200))].tolist()
    deliveries = [
        make_delivery(range(80)),
        make_delivery(mislabelled_ids, lambda _: 90.0),
        make_delivery(range(300, 330)),
    ]
    initial_model = (
        get_latest_valid_model(Snapshot(spark, snapshots["odd"]).models())
        if has_model
        else None
    )
    paths = [f"{tmp_path}/{name}" for name in ("spectra", "models", "estimates")]

    def start(run):
        return learning.start_scoring_with_retraining(
            spark, *paths, run, initial_model, 50
        )

    run_with_deliveries(tmp_path, start, spectra=deliveries)
    result_df = read_folder(spark, paths[2], learning.LIVE_ESTIMATES)
    assert collect_sorted_rows(result_df.groupBy("delivery", "model_id").count()) == [
        (1, 2 if has_model else None, 80),
        (2, 50, len(mislabelled_ids)),
        (3, 50, 30),
    ]
    first_archive, _, last_archive = (
        Archive.of(pd.DataFrame(rows)) for rows in deliveries
    )
    predicted = [
        value
        for _, value in collect_sorted_rows(
            result_df.where("delivery = 3"), "id", "predicted"
        )
    ]
    np.testing.assert_allclose(
        predicted, first_archive.best_fit()[1].predict(last_archive.x), atol=1e-9
    )
