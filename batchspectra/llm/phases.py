"""Run multi-phase jobs while limiting disk usage to what the current phase needs.

Each phase writes a table to the shared checkpoint directory, which survives executor loss. Once
that table is written, the phase's shuffle files can be deleted.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from batchspectra.sources.scratch import scratch_folder, transient_scratch

PHASE_SETTINGS = {
    # Without this, shuffle files stay on disk until garbage collection triggers their cleanup.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the next step.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_lock = Lock()
_running_jobs: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def _apply_phase_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``PHASE_SETTINGS`` and revert them when the session's last concurrent job ends."""
    with _lock:
        if not _running_jobs[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key) for key in PHASE_SETTINGS
            }
            for key, value in PHASE_SETTINGS.items():
                spark.conf.set(key, value)
        _running_jobs[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _running_jobs[spark] -= 1
            if not _running_jobs[spark]:
                del _running_jobs[spark]
                for key, value in _original_settings.pop(spark).items():
                    spark.conf.set(key, value)


@contextmanager
def phases(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each phase, and the tables staged in this context on exit."""
    with _apply_phase_settings(spark), transient_scratch(spark):
        yield


def run_phases(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job, materialize its result as Parquet, and delete its intermediate staged tables."""
    result_path = scratch_folder(spark, "result")
    with phases(spark):
        result = job()
        result.write.parquet(result_path)
    return spark.read.schema(result.schema).parquet(result_path)
