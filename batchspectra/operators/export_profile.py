"""Column profiling and type inference over all lines of the CSV export."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.functions.scalars import sum_or_zero
from batchspectra.operators.export_lines import (
    FILE_ORDER,
    MISSING_VALUES,
    N_CELLS,
    cell_count,
    is_header,
    is_integer,
    parse_number,
    split_cells,
)
from batchspectra.operators.relational import union_all
from batchspectra.sources.frames import create_small_df

_COUNT_COLUMNS = ("n_seen", "n_present", "n_text", "n_integers")
_INFERRED_TYPE_SQL = """
    CASE WHEN n_text > 0 THEN 'string'
         WHEN n_integers > 0 AND n_integers = n_present THEN 'bigint'
         ELSE 'double' END"""


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return the header, inferred type and value range of each column across the whole export.

    ``n_file_types`` above 1 marks a column whose type would vary if it were inferred per file.
    """
    positions = create_small_df(lines.sparkSession, "position int", zip(range(N_CELLS)))
    column_stats = (
        union_all([_profile_per_file(lines), _get_first_header(lines), positions])
        .groupBy("position")
        .agg(
            F.max("column_name").alias("column_name"),
            *(sum_or_zero(name).alias(name) for name in _COUNT_COLUMNS),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.count("file_type").alias("n_files"),
            F.count_if(F.col("file_type") == "string").alias("as_string"),
            F.count_if(F.col("file_type") == "bigint").alias("as_bigint"),
        )
    )
    # Every profiled line is counted at position 0, so the maxima of this small table are the totals.
    totals = {
        name: F.max(name).over(Window.partitionBy()) for name in ("n_seen", "n_files")
    }
    n_types_sql = (
        "int(as_string > 0) + int(as_bigint > 0) + int(n_files > as_string + as_bigint)"
    )
    return (
        column_stats.withColumns(totals)
        .where(F.col("n_seen") > 0)
        .selectExpr(
            "position",
            "column_name",
            f"{_INFERRED_TYPE_SQL} AS inferred_type",
            "n_seen - n_present AS n_missing",
            "n_text",
            "min_value",
            "max_value",
            f"{n_types_sql} AS n_file_types",
        )
    )


def _get_first_header(lines: DataFrame) -> DataFrame:
    names = F.posexplode(F.slice(split_cells(), 1, N_CELLS)).alias(
        "position", "column_name"
    )
    return lines.where(is_header()).orderBy(*FILE_ORDER).limit(1).select(names)


def _profile_per_file(lines: DataFrame) -> DataFrame:
    """Compute counts, value range and inferred type per file and column position.

    Only lines with the expected cell count are profiled. Most lines have many trailing empty cells,
    which are skipped and not counted in ``n_seen``.
    """
    leading_cells = F.split(F.rtrim("line_text", F.lit(",")), ",")
    cells = (
        lines.where(~is_header() & (cell_count() == N_CELLS))
        .select("file_name", F.posexplode(leading_cells).alias("position", "cell"))
        .withColumn("cell", F.trim("cell"))
    )
    # Nearly all cells are plain integers, which can be detected without a regex.
    cell = F.col("cell")
    integer_value = F.col("whole")
    number = F.col("number")
    is_present = ~cell.isin(*MISSING_VALUES)
    is_plain_int = F.col("is_plain")
    return (
        cells.withColumn(
            "whole", F.when(is_present & ~cell.contains("."), cell.try_cast("long"))
        )
        .withColumn("is_plain", integer_value.cast("string") == cell)
        .withColumn(
            "number",
            F.when(is_plain_int, integer_value).when(is_present, parse_number(cell)),
        )
        .groupBy("file_name", "position")
        .agg(
            F.count("*").alias("n_seen"),
            F.count_if(is_present).alias("n_present"),
            (F.count_if(is_present) - F.count(number)).alias("n_text"),
            F.count_if(is_plain_int | is_integer(cell)).alias("n_integers"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
        .withColumn("file_type", F.expr(_INFERRED_TYPE_SQL))
    )
