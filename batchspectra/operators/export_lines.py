"""Validation, sequential id assignment and parsing for lines of the plant's CSV export.

Cells are comma-separated and never quoted. Spaces around a cell are ignored, and an empty or
``NaN`` cell is a missing value.
"""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchspectra.functions.scalars import finite_or_null
from batchspectra.operators.ordered import before, cumulative_frame
from batchspectra.operators.relational import union_all
from batchspectra.schemas import (
    CHANNELS,
    EXPORT,
    EXPORT_CHANNELS,
    EXPORT_HEADERS,
    LONG,
    QUARANTINE,
    channel_columns,
)
from batchspectra.session import task_count

FILE_ORDER = ("file_name", "line_no")
MALFORMED_STATUSES = ("too_few_cells", "too_many_cells", "bad_value")
MISSING_VALUES = ("", "NaN")
N_CELLS = len(EXPORT)
FAST_PATH_NUMBER_PATTERN = (
    r"[+-]?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+"
)

_HEADER_PREFIX = EXPORT_HEADERS["time_h"]
_NUMBER_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_INTEGER_PATTERN = r"\A[+-]?+[0-9]++\z"
_BLOCK_BITS = 10


def _build_fast_path_line_pattern() -> str:
    """Build a regex for lines whose numbers are too short to overflow (nearly all valid lines)."""
    integer_pattern = r"[+-]?+[0-9]{1,18}+"
    *leading_patterns, last_pattern = (
        rf" *+(?:{integer_pattern if field.dataType == LONG else FAST_PATH_NUMBER_PATTERN}|NaN)?+ *+"
        for field in EXPORT
    )

    def repeat_pattern(pattern: str, count: int) -> str:
        # Try the common cases first: all-empty cells, or plain detector counts.
        return rf"(?>,{{{count}}}+|(?>[0-9]{{0,18}}+,|{pattern},){{{count}}}+)"

    runs = (
        repeat_pattern(pattern, len(list(run)))
        for pattern, run in groupby(leading_patterns)
    )
    return rf"\A{''.join(runs)}{last_pattern}\z"


def split_cells() -> Column:
    """Split a line into untrimmed cells."""
    return F.split("line_text", ",")


def cell_count() -> Column:
    """Count a line's cells without splitting it."""
    return (
        F.octet_length("line_text")
        - F.octet_length(F.replace("line_text", F.lit(",")))
        + 1
    )


def is_header() -> Column:
    """Check whether a line starts with the header prefix, regardless of its line number."""
    return F.col("line_text").startswith(_HEADER_PREFIX)


def parse_number(cell: Column) -> Column:
    """Parse a trimmed cell as a finite ASCII decimal number, returning null if it is invalid."""
    return F.when(cell.rlike(_NUMBER_PATTERN), finite_or_null(cell.try_cast("double")))


def is_integer(cell: Column) -> Column:
    """Check whether a trimmed cell is a 64-bit integer with no decimal point or exponent."""
    return cell.rlike(_INTEGER_PATTERN) & cell.try_cast("long").isNotNull()


def _all_cells_valid() -> Column:
    integer_positions = [i for i, field in enumerate(EXPORT) if field.dataType == LONG]

    def is_invalid(raw_cell: Column, position: Column) -> Column:
        cell = F.trim(raw_cell)
        return (
            F.when(cell.isin(*MISSING_VALUES), False)
            .when(position.isin(integer_positions), ~is_integer(cell))
            .otherwise(parse_number(cell).isNull())
        )

    return F.size(F.filter(split_cells(), is_invalid)) == 0


def with_status(lines: DataFrame) -> DataFrame:
    """Add ``status``: good, blank, header, or the reason why the line is malformed.

    A fast-path regex accepts typical lines. Only the rest are split and validated cell by cell.
    """
    status = (
        F.when(F.col("line_text").rlike(_build_fast_path_line_pattern()), "good")
        .when(F.trim("line_text") == "", "blank")
        .when(is_header(), "header")
        .when(cell_count() < N_CELLS, "too_few_cells")
        .when(cell_count() > N_CELLS, "too_many_cells")
        .when(_all_cells_valid(), "good")
        .otherwise("bad_value")
    )
    return lines.withColumn("status", status)


def good_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that ``with_status`` classified as valid samples."""
    return classified_df.where(F.col("status") == "good").select(
        *FILE_ORDER, "line_text"
    )


def malformed_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines that ``with_status`` classified as malformed, in the quarantine schema."""
    return classified_df.where(F.col("status").isin(*MALFORMED_STATUSES)).select(
        QUARANTINE.names
    )


def aggregate_line_statuses(classified_df: DataFrame) -> DataFrame:
    """Aggregate lines by file and status, keeping malformed lines as individual rows.

    The result feeds both ``malformed_lines`` and ``count_by_status``, so one pass is enough.
    """
    is_malformed = F.col("status").isin(*MALFORMED_STATUSES)
    details = (
        F.when(is_malformed, F.col(name)).alias(name)
        for name in ("line_no", "line_text")
    )
    return classified_df.groupBy("file_name", "status", *details).agg(
        F.count("*").alias("n_lines"), F.min("line_no").alias("first_line_no")
    )


def count_by_status(aggregated_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and status."""
    return aggregated_df.groupBy("file_name", "status").agg(
        F.sum("n_lines").alias("n_lines"), F.min("first_line_no").alias("first_line_no")
    )


def assign_row_ids(lines: DataFrame, after_id: int = 0) -> DataFrame:
    """Add a consecutive ``id`` to archived lines in file order, starting at ``after_id + 1``.

    Lines are counted per block of line numbers. Running totals over each file's blocks and over the
    files give each block's id offset, which is prepended to the block as an extra row. The rows are
    shuffled once, so drop the line text before calling this.
    """
    block_key = ["file_name", "block"]
    lines = lines.withColumn("block", F.shiftright("line_no", _BLOCK_BITS))

    def sum_preceding(col_name: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(col_name).over(before(window)), F.lit(0))

    block_counts = lines.groupBy(*block_key).count()
    file_counts = block_counts.groupBy("file_name").agg(F.sum("count").alias("count"))
    file_offsets = file_counts.select(
        F.col("file_name").alias("file"),
        sum_preceding("count", Window.orderBy("file_name")).alias("file_offset"),
    )
    block_offset = sum_preceding(
        "count", Window.partitionBy("file_name").orderBy("block")
    )
    # A null-safe join avoids a not-null filter on just one side, so both sides reuse one scan.
    join_condition = F.col("file_name").eqNullSafe(F.col("file"))
    offset_rows = block_counts.join(file_offsets, join_condition).select(
        *block_key, (F.col("file_offset") + block_offset + after_id).alias("id")
    )

    block_window = Window.partitionBy(*block_key).orderBy(F.asc_nulls_first("line_no"))
    return (
        union_all([lines.withColumn("id", F.lit(1)), offset_rows])
        .repartitionByRange(task_count(lines.sparkSession), *block_key)
        .withColumn("id", F.sum("id").over(cumulative_frame(block_window)))
        .where(F.col("line_no").isNotNull())
        .drop("block")
    )


def parse_samples(
    valid_df: DataFrame, *keep_cols: str, schema: StructType = EXPORT
) -> DataFrame:
    """Parse valid lines with ``schema``, returning ``keep_cols`` followed by the parsed columns."""
    cleaned_text = F.replace(F.replace("line_text", F.lit(" ")), F.lit("NaN"))
    # Unlike ``inline``, projections preserve ordering, which avoids sorting the wide rows on write.
    parsed_df = valid_df.select(
        *keep_cols, F.from_csv(cleaned_text, schema.json()).alias("cells")
    )
    return parsed_df.select(*keep_cols, "cells.*")


def _cast_cell(cell: Column, data_type: str) -> Column:
    cell = F.trim(cell)
    return F.when(~cell.isin(*MISSING_VALUES), cell.try_cast(data_type))


def parse_cell(name: str, schema: StructType = EXPORT) -> Column:
    """Parse one column of ``schema`` from a valid line without splitting the whole line."""
    prefix = F.substring_index("line_text", ",", schema.names.index(name) + 1)
    return _cast_cell(
        F.substring_index(prefix, ",", -1), schema[name].dataType.simpleString()
    )


def parse_channel_values(channels: range = CHANNELS) -> Column:
    """Parse a range of channels from a valid line into an array, with missing cells as null."""
    if not (channels and channels.step == -1 and set(channels) <= set(EXPORT_CHANNELS)):
        raise ValueError(f"{channels} is no falling run of the export's channels")
    start = EXPORT.names.index(channel_columns(channels)[0])
    return F.transform(
        F.slice(split_cells(), start + 1, len(channels)),
        lambda cell: _cast_cell(cell, "double"),
    )
