"""Assign line numbers and ids to CSV lines without shuffling their text.

The first pass records each line's status and counts the lines in each file split. Running totals
over that small table give each split's first line number and first id. The second pass rereads the
same splits and adds those offsets to each line's serial number within its partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.operators.export_lines import MALFORMED_STATUSES
from batchspectra.operators.relational import can_broadcast
from batchspectra.schemas import QUARANTINE
from batchspectra.sources.export_files import SPLIT_COLUMNS, extract_file_name
from batchspectra.sources.scratch import stage, stage_partitioned, stage_with_metrics

# ``monotonically_increasing_id`` stores the partition id above this many low-order bits.
_ROW_INDEX_BITS = 33
_SPLITS_CHANGED_MESSAGE = "the export or its splits changed between passes; set spark.sql.files.minPartitionNum"


class SplitIndex:
    """Index of the boundaries and first line of each ``scan_export`` split, built in one scan.

    ``lines`` is the scan with each line's position added. ``openings`` has the scan's columns, but
    only the first non-blank line of each split, so it includes every file's header.
    """

    def __init__(self, scan_df: DataFrame):
        self.lines = scan_df.withColumn("place", F.monotonically_increasing_id())
        non_blank_position = F.when(F.trim("line_text") != "", F.col("place"))
        splits = self.lines.groupBy(*SPLIT_COLUMNS).agg(
            # Without an object aggregate like ``mode``, Spark sorts all lines to aggregate strings.
            F.mode(_split_key()).alias("split"),
            F.min_by("line_text", non_blank_position).alias("line_text"),
            F.min("place").alias("first_place"),
            F.max("place").alias("last_place"),
        )
        self._splits, self._n_splits = stage_with_metrics(splits, F.count("*"))
        self.openings = self._splits.select(*SPLIT_COLUMNS, "line_text").dropna()

    def without_inner_good_lines(self, classified_df: DataFrame) -> DataFrame:
        """Drop valid lines that are not at a split boundary.

        ``classified_df`` is ``lines`` with a status. It is returned unfiltered if the index is too
        large to broadcast.
        """
        if not can_broadcast(self._n_splits):
            return classified_df
        boundaries = F.broadcast(
            self._splits.select("split", "first_place", "last_place")
        )
        is_boundary = F.col("place").isin(F.col("first_place"), F.col("last_place"))
        joined_df = classified_df.withColumn("split", _split_key()).join(
            boundaries, "split", "left"
        )
        return joined_df.where(is_boundary | (F.col("status") != "good"))


class CountedExport:
    """Lines from ``scan_export`` with a ``status``, plus the split offsets from the first pass.

    If the lines come from a ``SplitIndex`` passed as ``outline``, valid lines don't need to be
    staged individually.
    """

    def __init__(self, classified_df: DataFrame, outline: SplitIndex | None = None):
        self._lines = classified_df.withColumn(
            "serial", F.monotonically_increasing_id()
        )
        lines_to_stage = (
            outline.without_inner_good_lines(self._lines) if outline else self._lines
        )
        is_malformed = F.col("status").isin(*MALFORMED_STATUSES)
        text = F.when(is_malformed, F.col("line_text")).alias("line_text")
        status_df = lines_to_stage.select(
            *SPLIT_COLUMNS, "serial", "status", text, is_malformed.alias("malformed")
        )
        # When every line is staged, partition pruning lets the quarantine read only malformed ones.
        self._notes = (
            stage(status_df) if outline else stage_partitioned(status_df, "malformed")
        )
        splits = _compute_split_offsets(self._notes)
        splits, n_splits, self.n_good = stage_with_metrics(
            splits, F.count("*"), F.sum("n_good")
        )
        self._splits = F.broadcast(splits) if can_broadcast(n_splits) else splits

    def good_lines(self, after_id: int = 0) -> DataFrame:
        """Return valid lines with ``file_name`` and a consecutive ``id`` from ``after_id + 1``."""
        valid_df = self._lines.where(F.col("status") == "good")
        joined_df = self._placed(
            valid_df.withColumn("good_serial", F.monotonically_increasing_id())
        )
        in_expected_range = F.col("serial").between(
            F.col("first_serial"), F.col("last_serial")
        )
        row_id = F.when(
            in_expected_range, F.col("good_serial") + F.col("id_offset") + after_id
        )
        return joined_df.withColumn(
            "id", row_id.otherwise(F.raise_error(_SPLITS_CHANGED_MESSAGE))
        )

    def malformed_lines(self) -> DataFrame:
        """Return the malformed lines in the quarantine schema."""
        joined_df = self._placed(self._notes.where("malformed"))
        return joined_df.withColumn("line_no", F.expr("serial + line_offset")).select(
            QUARANTINE.names
        )

    def _placed(self, lines: DataFrame) -> DataFrame:
        keyed_df = lines.withColumns({"split": _split_key(), "file_name": _file_name()})
        return keyed_df.join(self._splits, "split", "left")


def get_file_headers(scan_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``header`` (the first non-blank line) for each file that has one."""
    lines = scan_df.withColumn("serial", F.monotonically_increasing_id())
    join_keys = [*SPLIT_COLUMNS, "serial"]
    non_blank_lines = lines.where(F.trim("line_text") != "")
    splits = non_blank_lines.groupBy(*SPLIT_COLUMNS).agg(
        F.min("serial").alias("serial")
    )
    first_position = F.min(F.struct(*_split_order(), "serial")).alias("first")
    files = splits.groupBy(_file_name().alias("file_name")).agg(first_position)
    files = files.select("file_name", *(f"first.{name}" for name in join_keys))
    files, n_files = stage_with_metrics(files, F.count("*"))
    header_lines = lines.join(
        F.broadcast(files) if can_broadcast(n_files, 256) else files, join_keys
    )
    headers = header_lines.select("file_name", F.col("line_text").alias("header"))
    headers, n_headers = stage_with_metrics(headers, F.count("*"))
    if n_headers != n_files:
        raise RuntimeError(_SPLITS_CHANGED_MESSAGE)
    return headers


def _split_key() -> Column:
    return F.xxhash64(*SPLIT_COLUMNS)


def _file_name() -> Column:
    return extract_file_name(F.col("file_path"))


def _split_order() -> list[Column | str]:
    """Return sort keys for a file's splits, using path length to order part files numerically."""
    return [F.length("file_path"), *SPLIT_COLUMNS]


def _compute_split_offsets(status_df: DataFrame) -> DataFrame:
    n_lines = F.max("serial") - F.min("serial") + 1
    splits = status_df.groupBy(*SPLIT_COLUMNS).agg(
        n_lines.alias("n_lines"),
        (n_lines - F.count_if(F.col("status") != "good")).alias("n_good"),
        F.min("serial").alias("first_serial"),
        F.max("serial").alias("last_serial"),
    )
    partition_start = F.shiftleft(
        F.shiftright("first_serial", _ROW_INDEX_BITS), _ROW_INDEX_BITS
    )
    partition_window = Window.partitionBy(partition_start).orderBy("first_serial")
    file_window = Window.partitionBy(_file_name()).orderBy(*_split_order())
    last_id = F.sum("n_good").over(Window.orderBy(_file_name(), *_split_order()))
    last_good_serial = partition_start + F.sum("n_good").over(partition_window) - 1
    return splits.withColumn("last_id", last_id).select(
        _split_key().alias("split"),
        *("n_good", "first_serial", "last_serial"),
        (F.sum("n_lines").over(file_window) - F.col("last_serial")).alias(
            "line_offset"
        ),
        (F.col("last_id") - last_good_serial).alias("id_offset"),
    )
