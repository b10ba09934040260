"""Streaming ingestion and batch segmentation of raw rows.

Each micro-batch overwrites its own subdirectory, so retries are idempotent. The state passed to the
next micro-batch is a few numbers, regardless of data volume. These streams depend on row order,
which cannot be inferred from file arrival times, so each micro-batch reads all available files.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchspectra.jobs.ingest import ingest_lines
from batchspectra.operators.batches import OpenBatch, continue_batch_numbering
from batchspectra.operators.export_lines import with_status
from batchspectra.schemas import DOUBLE, LONG, struct
from batchspectra.sources.export_files import scan_export
from batchspectra.sources.files import Location
from batchspectra.sources.lake import Lake, read_folder
from batchspectra.streaming.runner import StreamRun, read_parquet_stream

BATCH_LABELS = struct(id=LONG, batch_number=LONG, batch_start_id=LONG, sample_no=LONG)


def start_ingest(
    export_dir: str, lake: Lake, run: StreamRun, line_ending: str | None = None
) -> StreamingQuery:
    """Ingest CSV files with consecutive ids. Files must arrive atomically and in name order."""
    spark = lake.spark

    def ingest_micro_batch(lines_df: DataFrame, epoch: int) -> None:
        prev_state_path, state_path = run.carry_paths(epoch)
        last_id = (
            int(Location(spark, prev_state_path).read_text()) if prev_state_path else 0
        )
        n_ingested = ingest_lines(with_status(lines_df), lake.of_epoch(epoch), last_id)
        Location(spark, state_path).write_text(str(last_id + n_ingested))

    return run.start(
        scan_export(spark, export_dir, line_ending, streaming=True), ingest_micro_batch
    )


def start_segmenting(
    spark: SparkSession, raw_dir: str, context_dir: str, run: StreamRun
) -> StreamingQuery:
    """Label raw rows with their batch. Each delivery must have higher ids than the previous one."""

    def assign_batches(raw_df: DataFrame, epoch: int) -> None:
        prev_state_path, state_path = run.carry_paths(epoch)
        open_batch = OpenBatch(
            *(
                json.loads(Location(spark, prev_state_path).read_text())
                if prev_state_path
                else ()
            )
        )
        output_dir = f"{context_dir}/epoch={epoch}"
        continue_batch_numbering(raw_df, open_batch).write.mode("overwrite").parquet(
            output_dir
        )

        labels_df = read_folder(spark, output_dir, BATCH_LABELS)
        last_row = labels_df.orderBy(F.desc("id")).select(*OpenBatch._fields).first()
        Location(spark, state_path).write_text(json.dumps(last_row or open_batch))

    return run.start(
        read_parquet_stream(spark, raw_dir, struct(id=LONG, time_h=DOUBLE)),
        assign_batches,
    )
