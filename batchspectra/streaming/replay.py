"""Backfilling a streaming job's tables by replaying a stored table through it.

The table is split into a few deliveries. The job stops after each one and resumes from its
checkpoint for the next.
"""

from collections.abc import Callable, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchspectra.sources.export_files import write_export
from batchspectra.sources.files import Location
from batchspectra.sources.scratch import scratch_folder
from batchspectra.streaming.runner import StreamRun


def _bucket_index(sort_key: Column, boundaries: Sequence) -> Column:
    return sum(
        ((sort_key >= boundary).cast("int") for boundary in boundaries), F.lit(0)
    )


class ReplayInbox:
    """A stream's source directory and the staged deliveries not yet released to it."""

    def __init__(self, spark: SparkSession, n_deliveries: int):
        root = Location(spark, scratch_folder(spark, "replay"))
        self._held = root / "held"
        self._inbox = root / "inbox"
        self._inbox.make_folder()
        self.folder = self._inbox.uri
        self.n_deliveries = n_deliveries

    @classmethod
    def of_rows(cls, df: DataFrame, order_by: str, n_deliveries: int = 2) -> Self:
        """Stage Parquet deliveries of roughly equal size, range-partitioned by ``order_by``."""
        inbox = cls(df.sparkSession, n_deliveries)
        sort_key = F.col(order_by).cast("double")
        quantiles = [i / n_deliveries for i in range(1, n_deliveries)]
        boundaries = df.select(sort_key.alias(order_by)).approxQuantile(
            order_by, quantiles, 0.01
        )
        deliveries_df = df.withColumn("delivery", _bucket_index(sort_key, boundaries))
        deliveries_df.write.partitionBy("delivery").parquet(inbox._held.uri)
        return inbox

    @classmethod
    def of_export(cls, lines_df: DataFrame, n_deliveries: int = 2) -> Self:
        """Stage deliveries of whole CSV files, ordered by file name."""
        inbox = cls(lines_df.sparkSession, n_deliveries)
        bucket = F.ntile(n_deliveries).over(Window.orderBy("file_name"))
        files_df = lines_df.select("file_name").distinct().withColumn("share", bucket)
        boundaries_df = (
            files_df.where(F.col("share") > 1).groupBy("share").agg(F.min("file_name"))
        )
        boundaries = [name for _, name in boundaries_df.collect()]
        deliveries_df = lines_df.withColumn(
            "delivery", _bucket_index(F.col("file_name"), boundaries)
        )
        write_export(deliveries_df, inbox._held.uri, subfolder="delivery")
        return inbox

    def release(self, delivery_index: int) -> None:
        """Move one staged delivery into the source directory as a unit."""
        staged_dir = self._held / f"delivery={delivery_index}"
        if staged_dir.exists():
            staged_dir.move_to(self._inbox / f"delivery-{delivery_index}")


def replay(
    spark: SparkSession,
    inboxes: Sequence[ReplayInbox],
    start_query: Callable[[StreamRun], StreamingQuery],
) -> None:
    """Run a streaming job once per delivery, reusing the same checkpoint."""
    run = StreamRun(scratch_folder(spark, "checkpoint"))
    for delivery_index in range(max(inbox.n_deliveries for inbox in inboxes)):
        for inbox in inboxes:
            inbox.release(delivery_index)
        start_query(run).awaitTermination()
