"""Streaming summaries of the serving tables that count each reading once, however late it arrives.

Each micro-batch appends the new readings, recomputes the affected five-minute slots from the stored
readings, and recomputes the summary from the slots. Totals are never incremented, so every step is
idempotent and safe to rerun after a restart or with a new checkpoint.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from batchspectra import schemas
from batchspectra.functions.scalars import conform_to_schema, finite_or_null
from batchspectra.functions.times import CYCLE, earlier_by, floor_to
from batchspectra.operators.accuracy import sum_columns
from batchspectra.operators.ordered import before, cumulative_frame
from batchspectra.operators.relational import build_latest_value_exprs
from batchspectra.operators.serving import get_scored_pairs
from batchspectra.schemas import DOUBLE, LONG, MEASURED, TIMESTAMP, struct
from batchspectra.sources.tables import Partitioning, Table, by_date, by_key_range
from batchspectra.streaming.runner import StreamRun, read_parquet_stream

EPISODE_GAP = timedelta(minutes=5)
# Within one slot, a group's readings must aggregate to a single row.
SLOT = min(CYCLE, EPISODE_GAP)

_BATCH_PARTITIONING = by_key_range("batch_number", bits=16, folders=32)


@dataclass(frozen=True)
class Monitor:
    """A summary table, grouped by the ``group`` column and updated from a stream of readings.

    ``summarize`` selects the relevant readings and maps each to a single-reading partial aggregate
    with the table's columns. ``merge`` combines partial aggregates, grouped by the given keys.
    ``size`` names the column that holds each row's reading count.
    """

    source_schema: StructType
    reading_key: Sequence[str]
    schema: StructType
    partitioning: Partitioning
    summarize: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame, Sequence[str]], DataFrame]
    group: str = "batch_number"
    size: str = "n_readings"

    def table(self, spark: SparkSession, folder: str) -> Table:
        """Return the summary table that ``start`` maintains under ``folder``."""
        return Table(spark, f"{folder}/summary", self.schema, self.partitioning)

    def start(
        self, spark: SparkSession, source_dir: str, folder: str, run: StreamRun
    ) -> StreamingQuery:
        """Aggregate the files that arrive in ``source_dir`` into the tables under ``folder``."""
        summary, (readings, slots) = self.table(spark, folder), self._working_tables(
            spark, folder
        )
        slot_keys = [self.group, "slot"]

        def update_summary(batch_df: DataFrame, _epoch: int) -> None:
            affected = batch_df.agg(
                F.collect_set(readings.partitioning.value()).alias("dates"),
                F.collect_set(self.partitioning.value()).alias("partitions"),
                F.collect_set("slot").alias("slots"),
            ).first()
            if not affected.dates:
                return

            def load_affected_readings() -> DataFrame:
                return readings.read_partitions(affected.dates).where(
                    F.col("slot").isin(affected.slots)
                )

            readings.recover()
            existing_df = load_affected_readings()
            readings.append(
                batch_df.distinct().join(
                    existing_df, list(self.reading_key), "left_anti"
                )
            )
            slots.append(
                self.merge(
                    load_affected_readings().join(batch_df, slot_keys, "left_semi"),
                    slot_keys,
                )
            )
            latest_slots_df = self._fullest(slots.read_partitions(affected.partitions))
            summary.rewrite(
                affected.partitions, self.merge(latest_slots_df, [self.group])
            )

        stream_df = read_parquet_stream(
            spark, source_dir, self.source_schema, run.batch_bytes
        )
        slot = F.unix_seconds(floor_to("sample_ts", SLOT))
        slotted_df = self.summarize(stream_df).withColumn("slot", slot)
        return run.start(conform_to_schema(slotted_df, readings.schema), update_summary)

    def compact(self, spark: SparkSession, folder: str) -> None:
        """Compact small files in the intermediate tables. The stream must not be running."""
        readings, slots = self._working_tables(spark, folder)
        readings.compact()
        slots.compact(self._fullest)

    def _working_tables(self, spark: SparkSession, folder: str) -> tuple[Table, Table]:
        slot_schema = StructType([*struct(slot=LONG), *self.schema])
        key_fields = (self.source_schema[name] for name in self.reading_key)
        reading_schema = StructType([*key_fields, *slot_schema])
        return (
            Table(spark, f"{folder}/readings", reading_schema, sort_by=["slot"]),
            Table(spark, f"{folder}/slots", slot_schema, self.partitioning),
        )

    def _fullest(self, slots_df: DataFrame) -> DataFrame:
        """Return the latest version of each group's slot, i.e. the one with the most readings."""
        metric_columns = [
            name for name in self.schema.names if name not in (self.group, self.size)
        ]
        latest_exprs = map(F.expr, build_latest_value_exprs(self.size, metric_columns))
        return slots_df.groupBy(self.group, "slot").agg(*latest_exprs)


def _prepare_window_metrics(predictions: DataFrame) -> DataFrame:
    return get_scored_pairs(predictions).withColumns(
        {
            "window_start": floor_to("sample_ts", CYCLE),
            "n": F.lit(1),
            "bias": F.col("error"),
            "rmse": F.abs("error"),
            "max_abs_error": F.abs("error"),
        }
    )


def _merge_window_metrics(figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    return figures.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.expr("sum(n * bias) / sum(n)").alias("bias"),
        F.expr("sqrt(sum(n * rmse * rmse) / sum(n))").alias("rmse"),
        F.max("max_abs_error").alias("max_abs_error"),
    )


# Prediction error metrics per five-minute window of sample time.
WINDOW_ACCURACY = Monitor(
    schemas.PREDICTION_TABLE,
    ["id", "sample_ts", "scored_ts"],
    struct(
        window_start=TIMESTAMP, n=LONG, bias=DOUBLE, rmse=DOUBLE, max_abs_error=DOUBLE
    ),
    by_date("window_start"),
    _prepare_window_metrics,
    _merge_window_metrics,
    group="window_start",
    size="n",
)

# Order matters: these columns form the sort key that determines the latest reading.
_LATEST_COLUMNS = {
    "latest_ts": "sample_ts",
    "latest_id": "id",
    "latest_time_hrs": "time_hrs",
    "latest_concentration": MEASURED,
}


def _prepare_batch_progress(samples: DataFrame) -> DataFrame:
    return samples.withColumns(
        {
            "n_readings": F.lit(1),
            "n_faulty": (F.col("fault_reference") == 1).cast("int"),
            "peak_concentration": finite_or_null(MEASURED),
            **{name: F.col(source) for name, source in _LATEST_COLUMNS.items()},
        }
    )


def _merge_batch_progress(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    latest = F.max(F.struct(*_LATEST_COLUMNS))
    return lines.groupBy(*keys).agg(
        *sum_columns(["n_readings", "n_faulty"]),
        F.max("peak_concentration").alias("peak_concentration"),
        *(latest[name].alias(name) for name in _LATEST_COLUMNS),
    )


# One status row per batch: latest reading, reading and fault counts, and peak concentration.
BATCH_PROGRESS = Monitor(
    schemas.SAMPLE_TABLE,
    ["id", "sample_ts"],
    struct(
        batch_number=LONG,
        n_readings=LONG,
        n_faulty=LONG,
        peak_concentration=DOUBLE,
        latest_id=LONG,
        latest_ts=TIMESTAMP,
        latest_time_hrs=DOUBLE,
        latest_concentration=DOUBLE,
    ),
    _BATCH_PARTITIONING,
    _prepare_batch_progress,
    _merge_batch_progress,
)


def _prepare_fault_episodes(raman: DataFrame) -> DataFrame:
    sample_ts = F.col("sample_ts")
    flagged_df = raman.where(F.col("fault_flag") == 1)
    return flagged_df.withColumns(
        {"first_ts": sample_ts, "last_ts": sample_ts, "n_readings": F.lit(1)}
    )


def _merge_episodes(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    span_aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("n_readings").alias("n_readings"),
    ]
    # Spans that start in the same gap-length slot belong to one episode. Pre-aggregating them
    # limits the window's input to one row per slot, regardless of how many readings a batch has.
    slots_df = spans.groupBy(*keys, floor_to("first_ts", EPISODE_GAP)).agg(*span_aggs)
    batch_window = Window.partitionBy(*keys).orderBy("first_ts")
    after_gap = earlier_by("first_ts", EPISODE_GAP) > F.max("last_ts").over(
        before(batch_window)
    )
    return (
        slots_df.withColumn("after_gap", after_gap)
        .withColumn(
            "episode", F.count_if("after_gap").over(cumulative_frame(batch_window))
        )
        .groupBy(*keys, "episode")
        .agg(*span_aggs)
    )


# Flagged Raman measurements, sessionized per batch. A late reading can merge two episodes.
FAULT_EPISODES = Monitor(
    schemas.RAMAN_TABLE,
    ["id", "sample_ts"],
    struct(batch_number=LONG, first_ts=TIMESTAMP, last_ts=TIMESTAMP, n_readings=LONG),
    _BATCH_PARTITIONING,
    _prepare_fault_episodes,
    _merge_episodes,
)
