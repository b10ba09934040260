"""Helpers for comparing query results regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa

from tests.plant import TABLE_SCHEMAS


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against a snapshot's tables and return the result."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def _normalize_table(table: pa.Table) -> pa.Table:
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        c.cast(utc_type) if pa.types.is_timestamp(c.type) else c for c in table.columns
    ]
    table = pa.table(columns, names=table.column_names)
    return table.sort_by(
        [(f.name, "ascending") for f in table.schema if not _is_inexact(f.type)]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table, atol: float = 1e-9) -> None:
    """Assert that both tables have the same columns and rows, within floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        actual_col, expected_col = (
            actual_col.combine_chunks(),
            expected_col.combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            values = [
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            ]
            np.testing.assert_allclose(*values, rtol=1e-8, atol=atol, err_msg=name)
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, with timestamps as UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(tuple(row.values()) for row in table.to_pylist())
