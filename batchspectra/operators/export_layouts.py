"""Map CSV files with different column layouts to a unified schema by header name."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from batchspectra.functions.blocks import in_blocks, to_matrix, column_to_numpy
from batchspectra.operators.export_lines import (
    MISSING_VALUES,
    FAST_PATH_NUMBER_PATTERN,
    cell_count,
    parse_number,
    split_cells,
)
from batchspectra.operators.relational import can_broadcast
from batchspectra.schemas import DOUBLE, EXPORT_HEADERS, ID_RANGE, RAW_NAMES
from batchspectra.session import task_count
from batchspectra.sources.export_files import SPLIT_COLUMNS, extract_file_name
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.scratch import stage, stage_with_metrics

MAX_COLUMNS = 20_000
_FAST_PATH_CELL_PATTERN = rf" *+(?:{FAST_PATH_NUMBER_PATTERN}|NaN)?+ *+"
_FAST_PATH_LINE_PATTERN = rf"\A(?>,++|[0-9]{{1,18}}+,|{_FAST_PATH_CELL_PATTERN},)*+{_FAST_PATH_CELL_PATTERN}\z"


class ExportLayouts:
    """Validates an export's file headers and merges the accepted ones into a unified schema.

    A file is rejected if its header has an empty or duplicate name, or no process time column.
    Every column is a double. Known plant columns get their standard raw table names, and others
    keep their header text. Name collisions are resolved with a numeric suffix.
    """

    def __init__(self, headers: DataFrame):
        names = F.split("header", ",")
        reason = (
            F.when(F.array_contains(names, ""), "empty_name")
            .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_name")
            .when(~F.array_contains(names, EXPORT_HEADERS["time_h"]), "no_time_column")
        )
        self.refusals = headers.select("file_name", reason.alias("reason")).dropna()
        self._files = headers.where(reason.isNull())
        self._distinct, self._n_layouts, self._n_accepted = stage_with_metrics(
            self._files.groupBy("header").count(), F.count("*"), F.sum("count")
        )
        columns = (
            self._distinct.select(F.explode(names), "count").groupBy("col").sum("count")
        )
        file_counts = dict(columns.limit(MAX_COLUMNS + 1).collect())
        if len(file_counts) > MAX_COLUMNS:
            raise ValueError(
                f"the files name more than {MAX_COLUMNS} different columns"
            )
        known_headers = [header for header in RAW_NAMES if header in file_counts]
        self.headers = known_headers + sorted(file_counts.keys() - RAW_NAMES.keys())
        self.n_files = [file_counts[header] for header in self.headers]
        column_names = _resolve_column_names(self.headers or [EXPORT_HEADERS["time_h"]])
        self.schema = StructType([StructField(name, DOUBLE) for name in column_names])

    def with_status(self, scan_df: DataFrame) -> DataFrame:
        """Return the accepted files' lines with their ``status`` and column-to-cell mapping."""
        files = self._files.select("file_name", F.xxhash64("header").alias("layout"))
        schema_df = create_small_df(
            scan_df.sparkSession, "at int, name string", enumerate(self.headers)
        )
        layouts = self._distinct.select("header", F.xxhash64("header").alias("layout"))
        cells = layouts.select(
            "layout", F.posexplode(F.split("header", ",")).alias("cell", "name")
        )
        entries = F.sort_array(F.collect_list(F.struct("at", "cell"))).alias("places")
        column_mappings = cells.join(schema_df, "name").groupBy("layout").agg(entries)
        layouts = stage(layouts.join(column_mappings, "layout"))

        lines = scan_df.withColumn("file_name", extract_file_name(F.col("file_path")))
        layout_bytes = 64 * len(self.schema)
        if can_broadcast(self._n_accepted, 128) and can_broadcast(
            self._n_layouts, layout_bytes
        ):
            lines = lines.join(F.broadcast(files), "file_name").join(
                F.broadcast(layouts), "layout"
            )
        else:
            # Restore a deterministic order after the shuffle so that both ingestion passes agree.
            lines = lines.withColumn("turn", F.monotonically_increasing_id())
            lines = lines.join(files, "file_name").join(layouts, "layout")
            lines = lines.repartition(task_count(lines.sparkSession), *SPLIT_COLUMNS)
            lines = lines.sortWithinPartitions(*SPLIT_COLUMNS, "turn")
        return lines.withColumn("status", _classify_line())

    def in_table_order(self) -> Column:
        """Reorder a valid line's cells to match the schema, leaving missing columns empty."""
        n_columns = len(self.schema)
        gap_sql = "place.at - if(n = 0, 0, places[n - 1].at)"
        reordered_sql = f"transform(places, (place, n) -> repeat(',', {gap_sql}) || cells[place.cell])"
        # The outer transform splits the line once; otherwise it would be split for every cell.
        joined_sql = f"transform(array(split(line_text, ',')), cells -> array_join({reordered_sql}, ''))[0]"
        padded = F.expr(
            f"{joined_sql} || repeat(',', {n_columns - 1} - element_at(places, -1).at)"
        )
        return F.when(
            F.col("header") == ",".join(self.headers), F.col("line_text")
        ).otherwise(padded)


def _resolve_column_names(headers: Sequence[str]) -> Iterator[str]:
    """Yield a unique column name for each header.

    Spark column names are case-insensitive, and a few names are reserved for ingestion.
    """
    used_names = {"id", "file_name", ID_RANGE}
    for header in headers:
        base = RAW_NAMES.get(header, header)
        candidates = (f"{base}_{suffix}" if suffix > 1 else base for suffix in count(1))
        name = next(name for name in candidates if name.lower() not in used_names)
        used_names.add(name.lower())
        yield name


def _classify_line() -> Column:
    def is_invalid(raw_cell: Column) -> Column:
        return (
            ~F.trim(raw_cell).isin(*MISSING_VALUES)
            & parse_number(F.trim(raw_cell)).isNull()
        )

    return (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.col("line_text") == F.col("header"), "header")
        .when(cell_count() < F.size("places"), "too_few_cells")
        .when(cell_count() > F.size("places"), "too_many_cells")
        .when(F.col("line_text").rlike(_FAST_PATH_LINE_PATTERN), "good")
        .when(F.exists(split_cells(), is_invalid), "bad_value")
        .otherwise("good")
    )


def compute_column_totals(df: DataFrame) -> DataFrame:
    """Compute ``position, n_values, value_sum, peak_id`` for each non-empty column after ``id``.

    ``peak_id`` is the lowest id among the rows with the column's maximum value.
    """
    names = [f"c{position}" for position in range(len(df.columns) - 1)]
    packed = df.toDF("id", *names).selectExpr(
        "id", f"array({', '.join(names)}) AS cells"
    )
    output_schema = (
        "position long, n_values long, value_sum double, peak double, peak_id long"
    )

    def aggregate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches):
            block = block.sort_by("id")
            cells = to_matrix(block["cells"])
            n_values = np.isfinite(cells).sum(axis=0)
            positions = np.flatnonzero(n_values)
            cells = cells[:, positions]
            peak_ids = column_to_numpy(block, "id")[np.nanargmax(cells, axis=0)]
            stats = [
                n_values[positions],
                np.nansum(cells, axis=0),
                np.nanmax(cells, axis=0),
                peak_ids,
            ]
            yield pa.record_batch([positions, *stats], output_schema.split()[::2])

    partials = packed.mapInArrow(aggregate_blocks, output_schema)
    return partials.groupBy("position").agg(
        F.sum("n_values").alias("n_values"),
        F.sum("value_sum").alias("value_sum"),
        F.min_by("peak_id", F.struct(-F.col("peak"), "peak_id")).alias("peak_id"),
    )
