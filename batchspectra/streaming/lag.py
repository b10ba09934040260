"""Monitoring of the lag between sample time and arrival in the context feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchspectra.functions.times import CYCLE, LOAD_LOOKBACK
from batchspectra.schemas import CONTEXT_FEED, DOUBLE, LONG, TIMESTAMP, struct
from batchspectra.session import clone_session
from batchspectra.sources.scratch import cached
from batchspectra.sources.tables import Table, by_date
from batchspectra.streaming.runner import StreamRun, read_parquet_stream


def lag_table(spark: SparkSession, folder: str) -> Table:
    """Return the lag metrics table, with one row per five-minute window of arrival time.

    A sample is overdue if its lag exceeds the load lookback.
    """
    schema = struct(
        window_start=TIMESTAMP,
        n_rows=LONG,
        n_overdue=LONG,
        mean_lag_seconds=DOUBLE,
        max_lag_seconds=DOUBLE,
    )
    return Table(spark, folder, schema, by_date("window_start"))


def start_lag_monitor(context_dir: str, table: Table, run: StreamRun) -> StreamingQuery:
    """Maintain a ``lag_table`` for the context feed. Input rows are not deduplicated.

    There is no watermark, so every row is counted regardless of file order. The state is one small
    row per five-minute window (about 100,000 a year), independent of the input rate.
    """
    # Partial aggregation runs before the shuffle, so the state partitions receive little data.
    session = clone_session(table.spark, {"spark.sql.shuffle.partitions": "2"})
    lag_seconds = (F.unix_micros("arrived_ts") - F.unix_micros("sample_ts")) / 1e6
    metrics_df = (
        read_parquet_stream(session, context_dir, CONTEXT_FEED, run.batch_bytes)
        .groupBy(F.window("arrived_ts", f"{CYCLE.total_seconds()} seconds"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(lag_seconds > LOAD_LOOKBACK.total_seconds()).alias("n_overdue"),
            F.avg(lag_seconds).alias("mean_lag_seconds"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
        .withColumn("window_start", F.col("window.start"))
        .drop("window")
    )

    def upsert(updates_df: DataFrame, _epoch: int) -> None:
        table.recover()
        with cached(updates_df):
            dates = table.partitions_of(updates_df)
            unchanged_df = table.read_partitions(dates).join(
                updates_df, "window_start", "left_anti"
            )
            table.rewrite(dates, unchanged_df.unionByName(updates_df))

    return run.start(metrics_df, upsert, mode="update")
