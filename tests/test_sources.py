"""Tests for tables, export files, model persistence and scratch directories."""

import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from batchspectra.functions.filters import Preprocessing
from batchspectra.jobs.loading import create_feature_view
from batchspectra.jobs.maintenance import compact
from batchspectra.models.calibration import Calibration
from batchspectra.plans.dashboard import feature_view
from batchspectra.session import clone_session
from batchspectra.sources import model_store
from batchspectra.sources.export_files import add_line_numbers, read_csv, scan_export
from batchspectra.sources.lake import Lake, read_folder
from batchspectra.sources.scratch import scratch_folder, stage, transient_scratch
from batchspectra.sources.tables import Table
from batchspectra.sources.warehouse import TABLE_NAMES, Warehouse
from tests import plant
from tests.compare import collect_sorted_rows
from tests.plant import at


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with IDs 0-5 and 6-11 on consecutive UTC dates, at a path needing escaping."""
    rows = [
        {"id": n, "batch_number": -n % 3, "sample_ts": at(10 * n)} for n in range(12)
    ]
    samples = Warehouse(spark, str(tmp_path / "plant 1%")).samples
    input_df = plant.make_df(spark, "t_sample_context", rows).withColumn(
        "id", F.expr("int(id)")
    )
    samples.append(
        input_df.select(sorted(input_df.columns)).withColumn("extra", F.lit(1))
    )
    return samples


def ids(df) -> list[int]:
    return [row[0] for row in collect_sorted_rows(df, "id")]


def test_append_conforms_schema_partitions_by_utc_date_and_clusters_rows(table):
    assert table.partitions() == ["2025-03-10", "2025-03-11"]
    for file in Path(table.path).glob("*/*.parquet"):
        stored = pq.ParquetFile(file).read()
        assert (stored.column_names, stored["id"].type) == (table.schema.names, "int64")
        assert stored["batch_number"].to_pylist() == [0, 0, 1, 1, 2, 2]


def test_read_period_has_inclusive_bounds_and_prunes_partitions(table):
    # Add a corrupt file so that any scan of this partition fails.
    (Path(table.path) / "sample_date=2025-03-11" / "damaged.parquet").write_text(
        "not Parquet"
    )
    assert ids(table.read_period(at(10), at(30))) == [1, 2, 3]
    with pytest.raises(Exception, match="damaged.parquet"):
        ids(table.read())


def test_read_added_reads_only_new_files(table):
    existing_files = table.files()
    assert ids(table.read_added(existing_files)) == []
    table.append(table.read().where("id IN (5, 6)"))
    assert ids(table.read_added(existing_files)) == [5, 6]


def test_append_does_not_commit_orphaned_output_of_killed_job(table):
    task_dir = Path(table.path) / "_temporary/0/task_202503102300_0001_m_000000"
    orphaned_file = task_dir / "sample_date=2025-03-10" / "part-killed.parquet"
    row = {"id": 99, "sample_ts": at()}
    plant.write_rows(orphaned_file, "t_sample_context", [row])
    table.append(plant.make_df(table.spark, "t_sample_context", [row]))
    assert ids(table.read()) == [*range(12), 99]


def test_missing_table_reads_as_empty_and_file_format_is_configurable(table, tmp_path):
    orc = replace(table, path=str(tmp_path / "orc"), file_format="orc")
    assert (orc.exists(), orc.read().schema, ids(orc.read())) == (
        False,
        table.schema,
        [],
    )
    orc.append(table.read())
    assert ids(orc.read()) == list(range(12))


def test_empty_rewrite_clears_only_target_partition(table):
    table.rewrite(["2025-03-10"], table.read().limit(0))
    assert ids(table.read()) == list(range(6, 12))
    assert not list(Path(table.path).glob("_journal/*"))


def test_rewrite_interrupted_after_delete_is_recovered_exactly_once(table, monkeypatch):
    def delete_files_and_fail(*_):
        for file in Path(table.path).glob("sample_date=*/*.parquet"):
            file.unlink()
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "_apply", delete_files_and_fail)
        table.rewrite(table.partitions(), table.read().where("id % 5 = 0"))

    table.append(
        plant.make_df(table.spark, "t_sample_context", [{"id": 99, "sample_ts": at()}])
    )
    table.recover()
    assert ids(table.read()) == [0, 5, 10, 99]


def test_failed_rewrites_leave_one_journal_until_next_rewrite(table, monkeypatch):
    def inject_failure(*_):
        raise ConnectionError

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(Table, "_apply", inject_failure)
            table.compact()
        table.recover()
    assert len(list(Path(table.path).glob("_journal/*"))) == 1
    table.compact()
    assert (ids(table.read()), list(Path(table.path).glob("_journal/*"))) == (
        list(range(12)),
        [],
    )


def test_glob_reads_matching_files_and_missing_required_input_raises(spark, table):
    assert ids(read_folder(spark, f"{table.path}/*-11/part-*", table.schema)) == list(
        range(6, 12)
    )
    assert ids(read_folder(spark, f"{table.path}/*-12/part-*", table.schema)) == []
    with pytest.raises(FileNotFoundError):
        model_store.read_models(spark, f"{table.path}-mistyped", required=True)


def test_catalog_tables_apply_options_and_view_reflects_changes(spark, tmp_path):
    def append_samples(*sample_ids):
        rows = [
            {"id": n, "sample_ts": at(1440 * n), "scored_ts": at()} for n in sample_ids
        ]
        for target, name in TABLE_NAMES.items():
            warehouse.tables[target].append(plant.make_df(spark, name, rows))

    table_names = {target: f"{target}_v2" for target in TABLE_NAMES}
    options = {
        "read_options": {"mergeSchema": "false"},
        "write_options": {"compression": "zlib"},
    }
    warehouse = Warehouse(
        spark, f"{tmp_path}/it's", "orc", "plant_one", table_names, **options
    )
    view = create_feature_view(warehouse)
    assert ids(spark.table(view)) == []
    append_samples(1, 2, 2)
    assert (ids(spark.table(view)), ids(spark.table("plant_one.raman_v2"))) == (
        [1, 2],
        [1, 2, 2],
    )
    assert list(tmp_path.glob("*/raman_v2.orc/sample_date=*/*.zlib.orc"))

    compact(warehouse, "raman")
    assert ids(spark.table("plant_one.raman_v2")) == [1, 2]
    reregistered_warehouse = Warehouse(
        spark, warehouse.folder, "orc", "plant_two", table_names
    )
    assert ids(reregistered_warehouse.raman.read_period(at(2000), None)) == [2]


def test_path_based_view_includes_rows_appended_after_creation(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for sample_id in (1, 2):
        row = {"id": sample_id, "sample_ts": at(1440 * sample_id), "scored_ts": at()}
        for target, name in TABLE_NAMES.items():
            warehouse.tables[target].append(plant.make_df(spark, name, [row]))
        if sample_id == 1:
            feature_view(spark, str(tmp_path), name="growing")
    assert ids(spark.table("growing")) == [1, 2]


def test_create_views_exposes_warehouse_tables_to_sql(table):
    session = table.spark.newSession()
    Warehouse(session, str(Path(table.path).parent)).create_views()
    unscored_sql = (
        "SELECT id FROM t_sample_context ANTI JOIN t_raman_prediction USING (id)"
    )
    assert ids(session.sql(unscored_sql)) == list(range(12))


def test_replace_context_overwrites_all_rows(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    for count in (20, 8):
        rows = [{"id": n, "sample_ts": at(n)} for n in range(count)]
        lake.replace_context(plant.make_df(spark, "sample_context", rows), n_files=4)
    assert (ids(lake.context()), len(lake.context().inputFiles())) == (
        list(range(8)),
        4,
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    files = {
        "a+b c.csv": [f"line {n}" for n in range(1, 3001)],
        "z.csv": ["one", "", "three"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)

    numbered_df = add_line_numbers(scan_export(session, str(tmp_path)))
    expected = [
        (name, *line) for name, lines in files.items() for line in enumerate(lines, 1)
    ]
    assert (
        collect_sorted_rows(numbered_df, "file_name", "line_no", "line_text")
        == expected
    )


def test_read_csv_infers_schema_and_preserves_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Time (h), 1-Raman spec recorded,689\n0.2,1,7\n0.4,0,\n"
    )
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["Time (h)", " 1-Raman spec recorded", "689"]
    assert [data_type for _, data_type in df.dtypes] == ["double", "int", "int"]


def test_model_round_trips_exactly_with_preprocessing(spark, tmp_path):
    vectors = np.random.default_rng(0).normal(size=(3, 1400))
    model = Calibration(
        *vectors, 1 / 3, 4, 99, model_id=2, preprocessing=Preprocessing(7, 3, 9, 5)
    )
    older = replace(model, model_id=1)
    invalid = replace(model, model_id=3, intercept=np.nan)
    for version in (older, model, invalid):
        model_store.save_model(spark, version, str(tmp_path))
    loaded = model_store.get_latest_valid_model(
        model_store.read_models(spark, str(tmp_path))
    )
    np.testing.assert_equal(vars(loaded), vars(model))


def test_transient_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_tables(spark):
    outer_df = stage(spark.range(3))
    with transient_scratch(spark):
        file = Path(stage(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert file.exists()
        assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert (file.exists(), outer_df.count()) == (False, 3)


def test_clone_session_inherits_config_without_modifying_parent(spark):
    parent = spark.newSession()
    parent.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    clone = clone_session(parent, {"spark.sql.shuffle.partitions": "2"})
    assert clone.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert [s.conf.get("spark.sql.shuffle.partitions") for s in (parent, clone)] == [
        "3",
        "2",
    ]


def test_local_scratch_falls_back_to_temp_dir_removed_at_exit():
    script = """
from types import SimpleNamespace
from batchspectra.sources.scratch import scratch_folder
context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
folder = scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")
print(open(folder.removeprefix("file:"), "x").name, end="")
"""
    root = Path(__file__).parents[1]
    temp_file = Path(
        subprocess.check_output([sys.executable, "-c", script], cwd=root, text=True)
    )
    assert temp_file.parents[1].exists() and not temp_file.parent.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_scratch_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")
