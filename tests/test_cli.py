"""End-to-end CLI tests on a small plant dataset, from CSV ingestion to dashboard queries."""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from batchspectra import cli
from batchspectra.jobs import ingest
from batchspectra.schemas import LANDED, MEASURED, PREDICTED
from batchspectra.sources.lake import Lake
from batchspectra.sources.warehouse import Warehouse
from tests import plant
from tests.compare import collect_sorted_rows
from tests.textbook import Archive, Nipals, is_holdout, preprocess, rms

# 35 batches of two samples each.
LEVELS = [index * 7 % 40 for index in range(70)]
COUNTS = [
    plant.make_spectrum(level, seed, size=1750) for seed, level in enumerate(LEVELS)
]
LINES = [
    plant.make_export_line(("0.2", "9")[n % 2], str(LEVELS[n]), COUNTS[n])
    for n in range(70)
]
# Simulate a corrupt record by truncating a line.
TRUNCATED_LINE = LINES[0][:50]
MIDNIGHT = "2025-03-11T00:00"
NEXT_RUN = "2025-03-11T01:05+01:00"


def run(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> Path:
    """Deploy the export twice, train a model and return the root directory."""
    root = tmp_path_factory.mktemp("plant")
    dirs = {name: root / name for name in ("export", "lake", "warehouse")}
    dirs["export"].mkdir()
    (root / "export/1.csv").write_text(
        "\n".join([plant.HEADER, *LINES[:41], TRUNCATED_LINE])
    )
    (root / "export/2.csv").write_text("\n".join([plant.HEADER, *LINES[41:]]))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "ROWS_PER_FILE", 25)
        for _ in range(2):
            run("deploy", **dirs, run_time=MIDNIGHT)
    run("train", raw=root / "lake/raw", models=root / "models")
    return root


@pytest.fixture
def feeds(root) -> dict:
    return {"raw": root / "lake/raw", "context": root / "lake/context"}


@pytest.fixture(scope="module")
def expected() -> np.ndarray:
    """Return (id, measured, predicted) per sample, using a model fit on the first 30 batches."""
    labels = pd.DataFrame({"id": range(1, 71), "penicillin_g_l": LEVELS})
    samples = Archive(labels, np.array(COUNTS)[:, 2426 - 2088 : 2426 - 688])
    model = samples[labels.id <= 60].best_fit()[1]
    return np.column_stack([labels, model.predict(samples.x)])


def estimates(spark, warehouse_dir) -> list[tuple]:
    return collect_sorted_rows(
        Warehouse(spark, str(warehouse_dir)).predictions.read(),
        "id",
        MEASURED,
        PREDICTED,
    )


def test_validate_counts_lines_per_file(root, tmp_path):
    run(
        "validate",
        export=root / "export",
        quarantine=tmp_path / "bad",
        output=tmp_path / "counts",
    )
    assert list(pd.read_parquet(tmp_path / "counts").n_lines) == [41, 1, 1, 29, 1]
    assert list(pd.read_parquet(tmp_path / "bad").line_text) == [TRUNCATED_LINE]


def test_deploy_is_idempotent_and_limits_rows_per_file(spark, root):
    lake = Lake(spark, f"{root}/lake")
    files = [
        pq.ParquetFile(path) for path in Path(lake.raw_dir).glob("id_range=0/*.parquet")
    ]
    assert collect_sorted_rows(lake.process_values(), "id", "penicillin_g_l") == list(
        enumerate(LEVELS, 1)
    )
    assert sum(file.metadata.num_rows for file in files) == 70
    assert all(
        file.metadata.num_rows <= 25 and file.schema.names == LANDED.names
        for file in files
    )
    assert collect_sorted_rows(lake.quarantine()) == [
        ("1.csv", 43, "too_few_cells", TRUNCATED_LINE)
    ]


def test_cycle_scores_new_batches_for_dashboard(spark, root, feeds, expected, tmp_path):
    warehouse_dir = root / "warehouse"
    warehouse = Warehouse(spark, str(warehouse_dir))
    assert warehouse.samples.read().count() == warehouse.raman.read().count() == 61

    run(
        "cycle",
        **feeds,
        warehouse=warehouse_dir,
        models=root / "models",
        run_time=NEXT_RUN,
    )
    np.testing.assert_allclose(estimates(spark, warehouse_dir), expected[60:])

    run(
        "query",
        name="model_accuracy",
        snapshot=warehouse_dir,
        output=tmp_path / "accuracy",
    )
    overall = pd.read_parquet(tmp_path / "accuracy").set_index("scope").loc["all"]
    assert overall.rmse == pytest.approx(rms(expected[60:, 2] - expected[60:, 1]))


def test_maintenance_commands_score_all_samples_after_backfill(
    spark, root, feeds, expected, tmp_path
):
    warehouse_dir = tmp_path / "warehouse"
    spectra_dir = tmp_path / "spectra"
    run("backfill", **feeds, warehouse=warehouse_dir, run_time=MIDNIGHT)
    run("repair", **feeds, warehouse=warehouse_dir, run_time=NEXT_RUN)
    run("upsert", **feeds, warehouse=warehouse_dir)
    run("compact", warehouse=warehouse_dir)
    run("archive", raw=feeds["raw"], spectra=spectra_dir)
    for command in ("backlog", "rescore"):
        run(
            command,
            spectra=spectra_dir,
            warehouse=warehouse_dir,
            models=root / "models",
            run_time=NEXT_RUN,
        )
        np.testing.assert_allclose(estimates(spark, warehouse_dir), expected)


def test_monitor_consumes_stream_output(spark, root, feeds, expected, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    run(
        "stream",
        **feeds,
        warehouse=warehouse_dir,
        models=root / "models",
        checkpoint=tmp_path / "load",
    )
    np.testing.assert_allclose(estimates(spark, warehouse_dir), expected)

    dirs = {
        "source": warehouse_dir / "t_raman_prediction.parquet",
        "target": tmp_path / "monitor",
    }
    run("monitor", kind="window-accuracy", **dirs, checkpoint=tmp_path / "watch")
    assert sorted(pd.read_parquet(tmp_path / "monitor/summary").n) == [10, 60]


def test_narrow_range_model_trains_from_export_and_scores_catalog_tables(
    spark, root, feeds, tmp_path
):
    settings = {"channels": "2088:1389", "window": 31}
    run("train", export=root / "export", models=tmp_path / "models", **settings)
    table_options = {"warehouse": tmp_path / "warehouse", "dataset": "narrow_plant"}
    run("view", **table_options)
    run(
        "cycle",
        **feeds,
        **table_options,
        models=tmp_path / "models",
        run_time="2025-03-11T00:04",
    )

    x = preprocess(np.array(COUNTS)[:, 2426 - 2088 : 2426 - 1388], 31)
    y = np.array(LEVELS)
    in_first_30_batches = np.arange(1, 71) <= 60
    holdout_mask = in_first_30_batches & is_holdout(range(1, 71))
    train_mask = in_first_30_batches & ~holdout_mask
    candidate_predictions = (
        Nipals(x[train_mask], y[train_mask], k).predict(x) for k in range(1, 6)
    )
    expected = min(
        candidate_predictions, key=lambda predicted: rms((predicted - y)[holdout_mask])
    )
    actual = collect_sorted_rows(
        spark.table("narrow_plant.feature_view"), "id", PREDICTED
    )
    np.testing.assert_allclose(actual, list(enumerate(expected, 1)))


def test_cycle_raises_on_missing_model_directory(root, feeds):
    with pytest.raises(FileNotFoundError):
        run(
            "cycle",
            **feeds,
            warehouse=root / "warehouse",
            models=root / "modles",
            run_time=NEXT_RUN,
        )
