"""Tests for CSV ingestion. All input lines, including the malformed ones, are synthetic."""

import re
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from batchspectra.jobs import ingest
from batchspectra.operators import relational
from batchspectra.operators.export_lines import with_status
from batchspectra.operators.export_splits import CountedExport, SplitIndex
from batchspectra.operators.relational import IdSpan
from batchspectra.schemas import MEASURED
from batchspectra.sources.export_files import scan_export
from batchspectra.sources.lake import Lake
from batchspectra.sources.scratch import stage_partitioned
from batchspectra.sources.warehouse import Warehouse
from batchspectra.streaming.ingest import start_ingest
from batchspectra.streaming.runner import StreamRun
from tests import plant
from tests.compare import collect_sorted_rows

LAYOUTS = {
    "1.csv": [
        "",
        "Time (h),pH,689",
        "0.2,6.5,7",
        "Time (h),pH,689",
        "0.4, NaN ,",
        "0.6,x,1",
        "1,2",
    ],
    "2.csv": [
        "Penicillin concentration(P:g/L),PH,id,Time (h),a.`b",
        "30,1,2,0.8,3e0",
        "1,2,3,4,5,6",
    ],
    "3.csv": ["Time (h),,pH", "1,2,3"],
    "4.csv": ["Time (h),pH,pH", "1,2,3"],
    "5.csv": [" Time (h),pH", "1,2"],
    "6.csv": ["689,Time (h)", "9,1."],
}


def write_files(folder, files: dict[str, list[str]]) -> str:
    folder.mkdir()
    for name, lines in files.items():
        (folder / name).write_text("\n".join(lines))
    return str(folder)


def lake_with_splits(spark, folder, split_bytes: int) -> Lake:
    lake = Lake(spark.newSession(), f"{folder}/lake")
    lake.spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lake.spark.conf.set("spark.sql.files.openCostInBytes", 0)
    return lake


class Write(NamedTuple):
    path: str
    plan: str
    n_rows: int


@pytest.fixture
def writes(monkeypatch) -> list[Write]:
    """Record every Parquet write made during a test, including writes to scratch tables."""
    recorded_writes = []

    def write_and_record(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        original_write(writer, path, **options)
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        recorded_writes.append(Write(path, plan, ds.dataset(path).count_rows()))

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    return recorded_writes


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(7000, 2**20), (20_000, 0), (2**27, 2**20)]
)
def test_ids_and_line_numbers_are_independent_of_split_size(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    lines = [
        plant.make_export_line(concentration=str(n)) if n % 7 else "cut"
        for n in range(1, 81)
    ]
    export_dir = write_files(tmp_path / "csv", {"b.csv": lines[9:], "a.csv": lines[:9]})
    lake = Lake(spark.newSession(), f"{tmp_path}/lake")
    lake.spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    lake.spark.conf.set("spark.sql.files.openCostInBytes", 0)

    ingest.land_export(export_dir, lake)
    valid_values = [n for n in range(1, 81) if n % 7]
    assert collect_sorted_rows(lake.process_values(), "id", "penicillin_g_l") == list(
        enumerate(valid_values, 1)
    )
    malformed_lines = [("a.csv", 7), *(("b.csv", n - 9) for n in range(14, 81, 7))]
    assert (
        collect_sorted_rows(lake.quarantine(), "file_name", "line_no")
        == malformed_lines
    )


def test_line_text_is_never_shuffled_or_broadcast(spark, tmp_path, monkeypatch, capsys):
    def explain_and_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        writer._df.explain("formatted")
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    lines = [plant.make_export_line(counts=[7] * 1750), plant.make_export_line()] * 3
    export_dir = write_files(tmp_path / "csv", {"a.csv": [plant.HEADER, *lines, "cut"]})
    lake = Lake(spark, f"{tmp_path}/lake")
    ingest.land_export(export_dir, lake, check_headers=True)

    exchange_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs
    assert not [
        columns for columns in exchange_inputs if re.search("line_text|value", columns)
    ]
    # Rows with a spectrum are stored contiguously.
    assert pq.read_table(lake.raw_dir, columns=["id"])["id"].to_pylist() == [
        2,
        4,
        6,
        1,
        3,
        5,
    ]


def test_parsed_rows_preserve_ordering_to_avoid_sort_on_write(
    spark, tmp_path, monkeypatch
):
    def record_ordering_and_write(
        writer, path, original_write=DataFrameWriter.parquet, **options
    ):
        plan = writer._df._jdf.queryExecution().optimizedPlan()
        orderings[path] = plan.outputOrdering().mkString(", ")
        original_write(writer, path, **options)

    orderings = {}
    lake = Lake(spark, f"{tmp_path}/lake")
    monkeypatch.setattr(DataFrameWriter, "parquet", record_ordering_and_write)
    ingest.land_export(
        write_files(tmp_path / "csv", {"a.csv": [plant.make_export_line()] * 3}), lake
    )
    assert orderings[lake.raw_dir].startswith("id_range")


def test_incremental_read_prunes_raw_table_partitions(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/lake")
    export_dir = write_files(
        tmp_path / "csv", {"a.csv": [plant.make_export_line()] * 4}
    )
    ingest.ingest_lines(
        with_status(scan_export(spark, export_dir)), lake, after_id=2**22 - 3
    )
    # Add a corrupt file so that any scan of the earlier id partition fails.
    (tmp_path / "lake/raw/id_range=0/damaged.parquet").write_text("not Parquet")
    assert collect_sorted_rows(
        IdSpan(1, [(2**22, 2**22)]).restrict(lake.raw()), "id"
    ) == [(2**22,)]


def test_deploy_rejects_swapped_columns_unless_matching_by_name(spark, tmp_path):
    columns = plant.HEADER.split(",")
    columns[3], columns[5] = columns[5], columns[3]
    line = plant.make_export_line("0.2", changed={3: "30", 5: "6.5"})
    export_dir = write_files(
        tmp_path / "csv", {"swapped.csv": [",".join(columns), line]}
    )
    lake = Lake(spark, f"{tmp_path}/lake")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")

    with pytest.raises(ValueError, match="swapped.csv"):
        ingest.deploy(export_dir, lake, warehouse, plant.at(), plant.at())
    assert not (tmp_path / "lake").exists()
    ingest.deploy(export_dir, lake, warehouse, plant.at(), plant.at(), matching="name")
    assert collect_sorted_rows(warehouse.samples.read(), "id", MEASURED) == [(1, 30.0)]


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_mixed_layouts_are_ingested_into_one_table(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    lake = Lake(spark, f"{tmp_path}/lake")
    ingest.land_by_header(write_files(tmp_path / "csv", LAYOUTS), lake)

    rows = (
        pq.read_table(lake.raw_dir)
        .drop(["file_name", "id_range"])
        .sort_by("id")
        .to_pylist()
    )
    assert [{name: value for name, value in row.items() if value} for row in rows] == [
        {"id": 1, "time_h": 0.2, "ph": 6.5, "ch_689": 7},
        {"id": 2, "time_h": 0.4},
        {"id": 3, "time_h": 0.8, "penicillin_g_l": 30, "PH_2": 1, "id_2": 2, "a.`b": 3},
        {"id": 4, "time_h": 1, "ch_689": 9},
    ]
    assert collect_sorted_rows(lake.quarantine(), "file_name", "line_no", "status") == [
        ("1.csv", 6, "bad_value"),
        ("1.csv", 7, "too_few_cells"),
        ("2.csv", 3, "too_many_cells"),
    ]
    reasons = ["empty_name", "repeated_name", "no_time_column"]
    assert collect_sorted_rows(lake.refusals()) == list(
        zip(["3.csv", "4.csv", "5.csv"], reasons)
    )


def test_headers_need_one_scan_and_valid_lines_need_no_per_line_metadata(
    spark, tmp_path, writes
):
    files = {
        "a.csv": ["Time (h),pH", *["0.2,7"] * 500, "cut"],
        "b.csv": ["Time (h)", *"1" * 500],
    }
    ingest.land_by_header(
        write_files(tmp_path / "csv", files), Lake(spark, f"{tmp_path}/lake")
    )

    scans = [write for write in writes if "FileScan text" in write.plan]
    assert [write.n_rows for write in scans] == [2, 4, 1000]
    assert "Sort" not in scans[0].plan


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"), [(25, 2**20), (40, 0), (2**27, 2**20)]
)
def test_ingest_by_header_handles_edge_cases_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes, broadcast_bytes
):
    monkeypatch.setattr(relational, "BROADCAST_BYTES", broadcast_bytes)
    files = {
        "a.csv": [
            *["  "] * 30,
            "pH,Time (h)",
            *["7,1"] * 20,
            "",
            "pH,Time (h)",
            "cut",
            ",2",
        ],
        "b.csv": [],
        "c.csv": ["", " ", ""],
        "d.csv": [*["1,1"] * 12, "Time (h),pH", "3,7"],
        "e.csv": ["Time (h),689"],
        "f.csv": ["Time (h)", "4", "pH,Time (h)", "5"],
    }
    lake = lake_with_splits(spark, tmp_path, split_bytes)
    layouts = ingest.land_by_header(write_files(tmp_path / "csv", files), lake)

    assert dict(zip(layouts.headers, layouts.n_files)) == {
        "Time (h)": 3,
        "pH": 1,
        "689": 1,
    }
    assert collect_sorted_rows(lake.raw(), "id", "time_h") == list(
        enumerate([*[1] * 20, 2, 4, 5], 1)
    )
    assert collect_sorted_rows(
        lake.quarantine(), "file_name", "line_no", "status", "line_text"
    ) == [
        ("a.csv", 54, "too_few_cells", "cut"),
        ("f.csv", 3, "too_many_cells", "pH,Time (h)"),
    ]
    assert collect_sorted_rows(lake.refusals()) == [("d.csv", "repeated_name")]


@pytest.mark.parametrize(
    "files", [{}, {"a.csv": []}, {"a.csv": ["", " "]}, {"a.csv": ["pH", "7"]}]
)
def test_export_without_valid_header_ingests_nothing(spark, tmp_path, files):
    lake = Lake(spark, f"{tmp_path}/lake")
    assert (
        ingest.land_by_header(write_files(tmp_path / "csv", files), lake).headers == []
    )
    assert (
        collect_sorted_rows(lake.process_values())
        == collect_sorted_rows(lake.quarantine())
        == []
    )


def test_ingest_fails_when_splits_change_between_passes(spark, tmp_path):
    lake = lake_with_splits(spark, tmp_path, 2**27)
    export_dir = write_files(
        tmp_path / "csv", {"a.csv": [plant.make_export_line()] * 30}
    )
    split_index = SplitIndex(scan_export(lake.spark, export_dir))
    lake.spark.conf.set("spark.sql.files.maxPartitionBytes", 7000)
    with pytest.raises(Exception, match="changed between passes"):
        ingest.ingest_lines(with_status(split_index.lines), lake, outline=split_index)


def test_quarantine_reads_metadata_only_for_malformed_lines(spark, tmp_path):
    export_dir = write_files(
        tmp_path / "csv", {"a.csv": [*[plant.make_export_line()] * 20, "cut"] * 2}
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    malformed_df = CountedExport(
        with_status(scan_export(session, export_dir))
    ).malformed_lines()

    assert sorted(row.line_no for row in malformed_df.collect()) == [21, 42]
    metadata_scan = (
        malformed_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    )
    assert metadata_scan.metrics().apply("numOutputRows").value() == 2


def test_stage_partitioned_writes_partitions_without_sorting(spark, monkeypatch):
    def record_plan_and_write(writer, path, original_write=DataFrameWriter.parquet):
        state = writer._df.sparkSession._jsparkSession.sessionState()
        command = writer._jwrite.format("parquet").saveCommand(
            spark._jvm.scala.Some(path)
        )
        skip_execution = (
            spark._jvm.org.apache.spark.sql.execution.CommandExecutionMode.SKIP()
        )
        plans.append(
            state.executePlan(command, skip_execution).optimizedPlan().toString()
        )
        original_write(writer, path)

    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    df = spark.range(0, 9, 1, 1).selectExpr(
        "id", "array(true, false, null)[id % 3] AS flag"
    )
    staged_df = stage_partitioned(df, "flag")

    assert collect_sorted_rows(staged_df) == collect_sorted_rows(df)
    assert [
        pq.read_metadata(urlparse(uri).path).num_rows for uri in staged_df.inputFiles()
    ] == [3] * 3
    assert "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert (
        collect_sorted_rows(stage_partitioned(df.limit(0), "flag").where("flag")) == []
    )


@pytest.mark.parametrize("split_bytes", [7000, 2**27])
def test_ingest_by_position_handles_edge_cases_for_any_split_size(
    spark, tmp_path, split_bytes
):
    files = {
        "a.csv": ["cut", "cut"],
        "b.csv": [],
        "c.csv": ["", " ", plant.HEADER],
        "d.csv": [
            plant.HEADER,
            *[plant.make_export_line()] * 5,
            "," * 1762,
            "," * 1761,
        ],
    }
    lake = lake_with_splits(spark, tmp_path, split_bytes)
    ingest.land_export(write_files(tmp_path / "csv", files), lake)

    assert collect_sorted_rows(lake.process_values(), "id", "time_h") == list(
        enumerate([*[0.4] * 5, None], 1)
    )
    assert collect_sorted_rows(
        lake.quarantine(), "file_name", "line_no", "status", "line_text"
    ) == [
        ("a.csv", 1, "too_few_cells", "cut"),
        ("a.csv", 2, "too_few_cells", "cut"),
        ("d.csv", 7, "too_many_cells", "," * 1762),
    ]


def test_streaming_ingest_continues_id_sequence_without_count_job(
    spark, tmp_path, monkeypatch
):
    def record_and_collect(df, original_collect=type(spark.range(0)).collect):
        collect_calls.append(df.columns)
        return original_collect(df)

    collect_calls = []
    lake = Lake(spark, f"{tmp_path}/lake")
    line = plant.make_export_line()
    monkeypatch.setattr(type(spark.range(0)), "collect", record_and_collect)
    export_dir = write_files(tmp_path / "csv", {})
    for run_index, lines in enumerate(
        [[plant.HEADER, line, line], [], ["", "cut"], [line]]
    ):
        write_files(tmp_path / "csv" / str(run_index), {f"{run_index}.csv": lines})
        start_ingest(
            export_dir, lake, StreamRun(f"{tmp_path}/checkpoint")
        ).awaitTermination()

    ingested_rows = collect_sorted_rows(lake.process_values(), "id", "file_name")
    assert ingested_rows == [(1, "0.csv"), (2, "0.csv"), (3, "3.csv")]
    assert collect_sorted_rows(lake.quarantine(), "file_name", "line_no") == [
        ("2.csv", 2)
    ]
    assert collect_calls == []
