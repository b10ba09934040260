"""Build serving table rows from raw data and combine the serving tables into a feature view."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.functions.scalars import is_finite
from batchspectra.operators.relational import (
    IdSpan,
    can_broadcast,
    build_latest_value_exprs,
    union_all,
)
from batchspectra.schemas import CONTROL_MODE, MEASURED, PREDICTED, SERVING_NAMES
from batchspectra.sources.lake import Source

# Maps each serving table's version column to the value columns that table provides.
_COLUMNS_BY_VERSION = {
    "sample_ts": [
        "batch_number",
        "time_hrs",
        MEASURED,
        "fault_reference",
        CONTROL_MODE,
    ],
    "raman_ts": ["raman_spec_recorded", "pat_control", "fault_flag"],
    "scored_ts": [PREDICTED],
}
_LATEST_VALUE_EXPRS = [
    agg_expr
    for source in _COLUMNS_BY_VERSION.items()
    for agg_expr in build_latest_value_exprs(*source)
]
FEATURE_COLUMNS = [
    "id",
    "batch_number",
    "sample_ts",
    "time_hrs",
    MEASURED,
    "fault_reference",
    CONTROL_MODE,
    "raman_spec_recorded",
    "pat_control",
    "fault_flag",
    PREDICTED,
]


def select_serving_values(raw_df: DataFrame) -> DataFrame:
    """Select raw columns under their serving names, filling null and NaN with 0."""
    return raw_df.selectExpr(
        "id", *(" AS ".join(name_pair) for name_pair in SERVING_NAMES.items())
    ).fillna(0)


def build_serving_rows(
    context_df: DataFrame, raw_source: Source, span: IdSpan | None = None
) -> DataFrame:
    """Build one row per context id found in the raw data, with the columns of both context tables.

    ``span`` is the id range and row count of ``context_df``. If given, only that range of the raw
    table is read, and a small increment is broadcast to avoid shuffling the raw rows.
    """
    timestamps_df = context_df.select("id", "batch_number", "sample_ts").distinct()
    if span is not None:
        raw_source = span.restrict(raw_source)
        timestamps_df = (
            F.broadcast(timestamps_df) if can_broadcast(span.n_rows) else timestamps_df
        )
    return timestamps_df.join(select_serving_values(raw_source), "id")


def union_feature_sources(
    samples_df: DataFrame, raman_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Union the three tables or streams into one schema. Each populates only its own columns."""
    source_dfs = [
        samples_df,
        raman_df.withColumnRenamed("sample_ts", "raman_ts"),
        predictions_df,
    ]
    return union_all(
        df.selectExpr("id", version_col, *value_cols)
        for df, (version_col, value_cols) in zip(
            source_dfs, _COLUMNS_BY_VERSION.items()
        )
    )


def merge_feature_parts(parts: DataFrame) -> DataFrame:
    """Merge partial rows into one per id with each table's latest version, in a single shuffle.

    The merge is idempotent, and its output can be merged again with further partial rows.
    """
    return parts.groupBy("id").agg(*map(F.expr, _LATEST_VALUE_EXPRS))


def filter_complete_features(merged_df: DataFrame) -> DataFrame:
    """Keep the merged rows that have data from all three tables."""
    return merged_df.dropna(subset=list(_COLUMNS_BY_VERSION)).selectExpr(
        FEATURE_COLUMNS
    )


def build_feature_rows(
    samples_df: DataFrame, raman_df: DataFrame, predictions_df: DataFrame
) -> DataFrame:
    """Build one row per id present in all three serving tables, using its latest row in each."""
    return filter_complete_features(
        merge_feature_parts(union_feature_sources(samples_df, raman_df, predictions_df))
    )


def feature_query(samples_table: str, raman_table: str, predictions_table: str) -> str:
    """Return the SQL equivalent of ``build_feature_rows``, for a view resolved on every read."""

    def build_select(table: str, table_version_col: str) -> str:
        source_cols = {
            table_version_col: table_version_col.replace("raman_ts", "sample_ts")
        }
        source_cols |= {name: name for name in _COLUMNS_BY_VERSION[table_version_col]}
        output_cols = (
            name
            for version_col, value_cols in _COLUMNS_BY_VERSION.items()
            for name in (version_col, *value_cols)
        )
        return f"SELECT id, {', '.join(f'{source_cols.get(name, 'NULL')} AS {name}' for name in output_cols)} FROM {table}"

    union_sql = " UNION ALL ".join(
        map(
            build_select,
            (samples_table, raman_table, predictions_table),
            _COLUMNS_BY_VERSION,
        )
    )
    return f"""
        SELECT {", ".join(FEATURE_COLUMNS)}
        FROM (SELECT id, {", ".join(_LATEST_VALUE_EXPRS)} FROM ({union_sql}) GROUP BY id)
        WHERE {" AND ".join(f"{version_col} IS NOT NULL" for version_col in _COLUMNS_BY_VERSION)}"""


def get_scored_pairs(features_df: DataFrame) -> DataFrame:
    """Return feature rows with finite ``measured`` and ``predicted`` values, adding ``error``."""
    pairs_df = features_df.withColumnsRenamed(
        {MEASURED: "measured", PREDICTED: "predicted"}
    )
    return pairs_df.where(is_finite("measured") & is_finite("predicted")).withColumn(
        "error", F.col("predicted") - F.col("measured")
    )
