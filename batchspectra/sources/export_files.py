"""Read CSV files with headers as numbered lines, and write them back.

The export is read as text first, because a line with the wrong field count or an invalid value must
be quarantined intact, with its file name and line number. Large files are read in parallel input
splits. A file may also be stored as part files in a ``file=NAME.parts`` directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchspectra.sources.scratch import stage

_PARTS_FOLDER = r"/file=([^/]*)\.parts/[^/]+$"
SPLIT_COLUMNS = ["file_path", "split_start"]

_TASK_BYTES = 48 * 1024 * 1024
# Sort memory overhead per line, in bytes, excluding the text itself.
_LINE_OVERHEAD = 128


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with headers, using ``schema`` or inferring one from a full scan.

    A malformed line, or a header that doesn't match the schema, fails the job.
    """
    reader = spark.read.options(header=True, mode="FAILFAST", enforceSchema=False)
    return reader.csv(path, schema=schema, inferSchema=schema is None)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with headers, preserving whitespace around the column names."""
    writer = df.write.options(
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.csv(path, header=True)


def scan_export(
    spark: SparkSession,
    path: str,
    line_ending: str | None = None,
    streaming: bool = False,
) -> DataFrame:
    """Read all files under ``path`` as lines, each with its file path and input split offset.

    Without ``line_ending``, CR, LF and CRLF are all treated as line separators.
    """
    reader = spark.readStream if streaming else spark.read
    lines_df = reader.text(path, lineSep=line_ending, recursiveFileLookup=True)
    return lines_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(scanned_df: DataFrame) -> DataFrame:
    """Replace the split columns from ``scan_export`` with ``file_name`` and ``line_no``.

    Lines get consecutive ids within each split and are staged immediately, so the ids are stable
    even if a later scan would be split differently. A running total of split sizes then gives each
    split's offset in its file. The window runs only over the per-split aggregates.
    """
    lines_df = stage(scanned_df.withColumn("serial", F.monotonically_increasing_id()))
    splits_df = lines_df.groupBy(*SPLIT_COLUMNS).agg(
        F.count("*").alias("size"), F.max("serial").alias("last")
    )
    cumulative_window = Window.partitionBy("file_name").orderBy(
        F.length("file_path"), *SPLIT_COLUMNS
    )
    offsets_df = splits_df.withColumn(
        "file_name", extract_file_name(F.col("file_path"))
    ).select(
        *SPLIT_COLUMNS,
        "file_name",
        (F.sum("size").over(cumulative_window) - F.col("last")).alias("offset")
    )
    # Staging gives the offsets a known size, which Spark uses to decide whether to broadcast them.
    return (
        lines_df.join(stage(offsets_df), SPLIT_COLUMNS)
        .withColumn("line_no", F.col("serial") + F.col("offset"))
        .drop(*SPLIT_COLUMNS, "serial", "offset")
    )


def write_export(lines_df: DataFrame, path: str, subfolder: str | None = None) -> None:
    """Write archived lines back out as their original CSV files, with LF line endings.

    Each file is written as part files, so a large one is spread across tasks. ``subfolder`` names
    a partition column that groups whole files into subdirectories.

    The task count is based on the uncompressed text size. Spark would use the compressed size, and
    lines of mostly empty fields compress to almost nothing.
    """
    line_bytes = F.coalesce(F.octet_length("line_text"), F.lit(0)) + _LINE_OVERHEAD
    n_tasks = (lines_df.agg(F.sum(line_bytes)).first()[0] or 0) // _TASK_BYTES + 1
    range_columns = ["file_name", "line_no"]
    partition_columns = [subfolder, "file"] if subfolder else ["file"]
    encoded_name = F.replace(F.url_encode("file_name"), F.lit("*"), F.lit("%2A"))
    (
        lines_df.repartitionByRange(n_tasks, *range_columns)
        .withColumn(
            "file", F.concat(F.translate(encoded_name, "%", "~"), F.lit(".parts"))
        )
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, "line_text")
        .write.partitionBy(*partition_columns)
        .text(path, lineSep="\n")
    )


def extract_file_name(uri: Column) -> Column:
    """Extract the file name from a URI. For a part file, return the original file's name."""
    base_name = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    multipart_name = F.translate(F.regexp_extract(uri, _PARTS_FOLDER, 1), "~", "%")
    return F.url_decode(
        F.when(uri.rlike(_PARTS_FOLDER), multipart_name).otherwise(base_name)
    )
