"""SparkSession setup for the CLI, and session utilities shared by jobs."""

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default encoding, this one has statistics, so timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

BATCH_BYTES = 4 * 1024 * 1024
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName("batchspectra")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def partition_count(df: DataFrame) -> int:
    """Return the partition count of a shuffle-free DataFrame, which scales with its file sizes."""
    return max(df.rdd.getNumPartitions(), 1)


def map_arrow_batches(
    df: DataFrame, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` in batches of ``BATCH_BYTES``, unless the session already sets a limit.

    By default a batch grows with its task's input up to 64 MB, and a Python worker holds several.
    The limit is read at execution time, so it is left set on the session.
    """
    if df.sparkSession.conf.get(_BATCH_LIMIT, None) is None:
        df.sparkSession.conf.set(_BATCH_LIMIT, BATCH_BYTES)
    return df.mapInArrow(func, schema)


def run_concurrently(spark: SparkSession, action: Callable, items: Collection) -> list:
    """Run ``action`` on independent items, one thread each, so their jobs share the cluster."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        # Each thread gets its own copy of the caller's job properties and context variables.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config overrides, leaving the original session unchanged."""
    session = spark.newSession()
    initial_conf = session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        is_static = key.startswith("spark.") and not session.conf.isModifiable(key)
        if initial_conf.get(key) != value and not is_static:
            session.conf.set(key, value)
    return session
