"""Helpers for reading file streams and running a handler on each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from batchspectra.sources.scratch import transient_scratch


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Read Parquet files from a directory and its subdirectories as a stream.

    ``batch_bytes`` limits the size of a micro-batch, though each includes at least one file.
    """
    reader = spark.readStream.schema(schema)
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    return reader.parquet(source_dir, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamRun:
    """The checkpoint location, trigger interval and micro-batch size limit of a streaming query.

    If ``every`` is not set, the query processes all available data and then stops. A backlog larger
    than ``batch_bytes`` is processed over several micro-batches.
    """

    checkpoint_dir: str
    every: timedelta | None = None
    batch_bytes: int = 8 << 30

    def start(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its zero-based epoch.

        A failed micro-batch is retried with the same rows, so ``handler`` must be idempotent.
        """

        def process_micro_batch(batch_df: DataFrame, epoch: int) -> None:
            with transient_scratch(batch_df.sparkSession):
                handler(batch_df, epoch)

        writer = stream_df.writeStream.outputMode(mode).foreachBatch(
            process_micro_batch
        )
        if self.every is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{self.every.total_seconds()} seconds"
            )
        return writer.option(
            "checkpointLocation", f"{self.checkpoint_dir}/progress"
        ).start()

    def carry_paths(self, epoch: int) -> tuple[str | None, str]:
        """Return the state paths of the previous epoch (None for epoch 0) and the current one.

        The two paths alternate, so a retried epoch reads the same state and storage stays bounded.
        """
        prev_state_path, state_path = (
            f"{self.checkpoint_dir}/carry/{i % 2}" for i in (epoch - 1, epoch)
        )
        return prev_state_path if epoch else None, state_path
