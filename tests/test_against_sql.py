"""Compare each query with its reference SQL, where available."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from batchspectra.plans.catalog import discover_queries
from tests.compare import assert_same_rows, run_duckdb_sql

# These queries need a looser tolerance: they take square roots or differences of sums
# that are prone to floating-point cancellation.
TOLERANCE_OVERRIDES = {"recalibrate_predictions": 1e-6, "residual_cusum": 1e-6}


def queries_with_reference_sql():
    for name, query in discover_queries().items():
        sql_module = f"{query.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), "")
        ):
            yield pytest.param(query, sql, id=name)


@pytest.fixture(scope="module", autouse=True)
def started(request, submit):
    for item in request.session.items:
        if item.module is request.module:
            submit(item.callspec.params["query"], item.callspec.params["snapshot"])


@pytest.mark.parametrize("snapshot", ["plant", "untidy", "odd", "empty"])
@pytest.mark.parametrize(("query", "sql"), list(queries_with_reference_sql()))
def test_query_matches_reference_sql(submit, snapshots, query, sql, snapshot):
    expected = run_duckdb_sql(sql, snapshots[snapshot])
    assert_same_rows(
        submit(query, snapshot).result(),
        expected,
        TOLERANCE_OVERRIDES.get(query.__name__, 1e-9),
    )
