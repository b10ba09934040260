"""Query registry for the CLI and other callers that look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batchspectra.plans import (
    audits,
    batches,
    calibration,
    dashboard,
    exploration,
    export,
    serving,
    spectra,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_LOADING_MODULES = (export, batches, tables, serving, streams, audits)
_ANALYSIS_MODULES = (spectra, calibration, exploration, dashboard)


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that accept `data_dir`, keyed by name."""
    return {
        name: function
        for module in (*_LOADING_MODULES, *_ANALYSIS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
