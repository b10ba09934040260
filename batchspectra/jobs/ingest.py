"""Initial load: ingest a CSV export as Parquet, derive batch context, backfill serving tables."""

import logging
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchspectra.jobs.loading import backfill
from batchspectra.operators.batches import build_batch_context
from batchspectra.operators.export_layouts import ExportLayouts
from batchspectra.operators.export_lines import (
    parse_cell,
    malformed_lines,
    parse_samples,
    count_by_status,
    aggregate_line_statuses,
    with_status,
)
from batchspectra.operators.export_splits import (
    CountedExport,
    SplitIndex,
    get_file_headers,
)
from batchspectra.operators.spectra import (
    fill_missing_channels,
    pack_channels,
    filter_recorded_rows,
)
from batchspectra.schemas import (
    DOUBLE,
    EXPORT,
    ID_RANGE,
    ID_RANGE_BITS,
    LONG,
    PROCESS_TYPES,
    RAW_NAMES,
    struct,
)
from batchspectra.sources.export_files import scan_export
from batchspectra.sources.lake import Lake
from batchspectra.sources.scratch import stage, transient_scratch
from batchspectra.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# How CSV fields map to columns: by position, by position after header validation, or by name.
ColumnMatchMode = Literal["position", "checked", "name"]

ROWS_PER_FILE = 10_000


def validate_lines(lines_df: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine malformed lines in a new directory and return line counts by file and status."""
    summary_df = stage(aggregate_line_statuses(with_status(lines_df)))
    malformed_lines(summary_df).write.parquet(quarantine_dir)
    return count_by_status(summary_df)


def ingest_lines(
    validated_df: DataFrame,
    lake: Lake,
    after_id: int = 0,
    schema: StructType = EXPORT,
    reordered_text: Column | None = None,
    outline: SplitIndex | None = None,
) -> int:
    """Overwrite the raw table with valid lines and return their count. Quarantine malformed lines.

    ``validated_df`` is ``scan_export`` output with a status column. Lines are numbered, parsed and
    written by the task that reads them. If the source column order differs, ``reordered_text``
    supplies each line in ``schema`` order. Pass the source split index as ``outline``, if
    available, to make counting cheaper.

    Raw rows are partitioned by id range so incremental loads can prune partitions. The minority of
    rows that have a spectrum are clustered together so scoring and training can skip the rest.
    """
    export = CountedExport(validated_df, outline)
    export.malformed_lines().write.mode("overwrite").parquet(lake.quarantine_dir)

    line_text = (
        F.col("line_text")
        if reordered_text is None
        else reordered_text.alias("line_text")
    )
    id_range = F.shiftright("id", ID_RANGE_BITS).alias(ID_RANGE)
    has_spectrum = [
        parse_cell(name, schema) for name in schema.names if name == "raman_recorded"
    ]
    # Sort before parsing, since text lines are cheaper to sort than parsed rows.
    lines_df = export.good_lines(after_id).select(
        "id", "file_name", id_range, line_text
    )
    lines_df = lines_df.sortWithinPartitions(ID_RANGE, *has_spectrum, "id")
    writer = parse_samples(lines_df, "id", "file_name", ID_RANGE, schema=schema).write
    writer = writer.options(
        maxRecordsPerFile=ROWS_PER_FILE, partitionOverwriteMode="static"
    )
    writer.partitionBy(ID_RANGE).mode("overwrite").parquet(lake.raw_dir)
    return export.n_good


def land_export(
    export_dir: str,
    lake: Lake,
    line_ending: str | None = None,
    check_headers: bool = False,
) -> None:
    """Ingest all CSV files under ``export_dir``. Reruns overwrite the data and assign the same ids.

    Fields are mapped to columns by position. With ``check_headers``, nothing is written unless
    every file starts with the expected header.
    """
    with transient_scratch(lake.spark):
        lines_df = scan_export(lake.spark, export_dir, line_ending)
        if check_headers:
            validate_headers(lines_df)
        ingest_lines(with_status(lines_df), lake)


def validate_headers(lines_df: DataFrame) -> None:
    """Raise ValueError if any file's first line is not the expected header."""
    if (
        mismatch := get_file_headers(lines_df)
        .where(F.col("header") != ",".join(RAW_NAMES))
        .first()
    ):
        raise ValueError(
            f"{mismatch.file_name} lacks the declared header; match its columns by name"
        )


def land_by_header(
    export_dir: str, lake: Lake, line_ending: str | None = None
) -> ExportLayouts:
    """Ingest CSV files by header name, handling schema drift (added, missing or reordered columns).

    Rejected files are recorded in the lake with a reason. Reruns overwrite the data and assign
    the same ids. Returns the layouts, whose ``headers`` and ``schema`` describe the raw table.
    """
    with transient_scratch(lake.spark):
        split_index = SplitIndex(scan_export(lake.spark, export_dir, line_ending))
        layouts = ExportLayouts(get_file_headers(split_index.openings))
        layouts.refusals.write.mode("overwrite").parquet(lake.refusal_dir)
        if n_rejected := lake.refusals().count():
            log.warning("%d files were refused; see %s", n_rejected, lake.refusal_dir)
        validated_df = layouts.with_status(split_index.lines)
        ingest_lines(
            validated_df, lake, 0, layouts.schema, layouts.in_table_order(), split_index
        )
    return layouts


def write_batch_context(raw: DataFrame, lake: Lake, anchor_time: datetime) -> None:
    """Overwrite the lake's context with batch numbers and sample times derived from ``raw``."""
    lake.replace_context(build_batch_context(raw, anchor_time))


def archive_spectra(raw: DataFrame, output_dir: str) -> None:
    """Write the recorded spectra from the wide raw table to a new directory, one array per row."""
    spectra_df = fill_missing_channels(
        pack_channels(filter_recorded_rows(raw), "id", "batch_id")
    )
    spectra_df.write.parquet(output_dir)


def deploy(
    export_dir: str,
    lake: Lake,
    warehouse: Warehouse,
    anchor_time: datetime,
    run_time: datetime,
    line_ending: str | None = None,
    matching: ColumnMatchMode = "checked",
) -> None:
    """Ingest an export, derive its context and backfill the serving tables.

    Each stage reads the previous stage's output and is idempotent, so the whole job can be rerun
    after a failure at any point.
    """
    if matching == "name":
        land_by_header(export_dir, lake, line_ending)
        # Serving columns that are missing from every file are read as null.
        raw_df = lake.raw(struct(id=LONG, **dict.fromkeys(PROCESS_TYPES, DOUBLE)))
    else:
        land_export(export_dir, lake, line_ending, check_headers=matching == "checked")
        raw_df = lake.process_values()
    write_batch_context(raw_df, lake, anchor_time)
    backfill(warehouse, raw_df, lake.context(), run_time)
