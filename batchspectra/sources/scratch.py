"""Working folders under ``spark.checkpoint.dir``, which every executor can read.

A table staged there cuts the lineage and outlives the loss of any executor.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from batchspectra.session import clone_session
from batchspectra.sources.files import Location
from batchspectra.sources.frames import create_empty_df

_transient_root: ContextVar[str | None] = ContextVar("transient_root", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Create a temp directory, deleted on exit, for local sessions with no checkpoint directory."""
    temp_dir = tempfile.mkdtemp(prefix="batchspectra-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    return f"{_transient_root.get() or _shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to a scratch table and return a scan of that table."""
    spark = rows.sparkSession
    staging_dir = scratch_folder(spark, "stage")
    rows.write.parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def stage_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the staged DataFrame, followed by the counts or sums observed during the write."""
    observation = Observation()
    staged_df = stage(rows.observe(observation, *metrics))
    return staged_df, *(value or 0 for value in observation.get.values())


def stage_partitioned(rows: DataFrame, flag_column: str) -> DataFrame:
    """Stage ``rows`` partitioned by a boolean column, so filters on it can prune partitions."""
    spark = rows.sparkSession
    staging_dir = scratch_folder(spark, "stage")
    # Allow more concurrent writers than partition values, so tasks can skip sorting by the column.
    session = clone_session(spark, {"spark.sql.maxConcurrentOutputFileWriters": "4"})
    # A union runs in the session of its first DataFrame.
    create_empty_df(session, rows.schema).union(rows).write.partitionBy(
        flag_column
    ).parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def transient_scratch(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables under one temporary directory and delete it on exit.

    Recurring jobs use this to avoid accumulating scratch data. DataFrames derived from a staged
    table must not be used after the block.
    """
    scratch_dir = Location(spark, scratch_folder(spark, "run"))
    scratch_dir.make_folder()
    token = _transient_root.set(scratch_dir.uri)
    try:
        yield
    finally:
        _transient_root.reset(token)
        scratch_dir.file_system.delete(scratch_dir.path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
