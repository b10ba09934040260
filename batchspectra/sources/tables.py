"""Partitioned file-based tables with a declared schema: read, append and overwrite partitions.

Plain files are not transactional, so a table supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, LongType, StructField, StructType

from batchspectra.functions.scalars import conform_to_schema
from batchspectra.functions.times import as_utc, date_within, utc_date, within
from batchspectra.schemas import LONG, STRING, struct
from batchspectra.sources.files import Location
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.scratch import cached

# The id index has one partition per 2 ** 26 consecutive ids.
INDEX_BITS = 26
_INDEX_SCHEMA = struct(id=LONG, stored_in=STRING)

# Sorting this many rows of a serving table takes about 32 MB.
ROWS_PER_TASK = 300_000


@dataclass(frozen=True)
class Partitioning:
    """A partition column derived from a table's data columns."""

    name: str
    data_type: DataType
    value: Callable[[], Column]


def by_date(ts_column: str = "sample_ts") -> Partitioning:
    """Partition by the UTC date of ``ts_column``."""
    return Partitioning("sample_date", DateType(), lambda: utc_date(ts_column))


def by_key_range(key: str, bits: int, folders: int = 4096) -> Partitioning:
    """Assign ranges of ``2 ** bits`` consecutive keys round-robin to ``folders`` partitions.

    Recent keys are close together, so an update touches few partitions.
    """
    return Partitioning(
        f"{key}_range",
        LongType(),
        lambda: F.pmod(F.shiftright(key, bits), F.lit(folders)),
    )


@dataclass(frozen=True)
class Table:
    """A file-based table with one subdirectory per partition. A missing table reads as empty.

    ``cluster_by`` splits each partition into files by ranges of those columns; ``sort_by`` only
    sorts the rows within each file. Both enable statistics-based data skipping in later scans.

    Spark sizes write tasks by compressed bytes, which gives a task too many rows if they compress
    very well. With ``task_rows``, rows are counted first and each task sorts about that many.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitioning: Partitioning = by_date()
    cluster_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)
    task_rows: int | None = None

    def exists(self) -> bool:
        return self._folder().exists()

    def create(self) -> None:
        """Create an empty table if it doesn't exist."""
        self._folder().make_folder()

    def read(self) -> DataFrame:
        return self._scan(self.path).drop(self.partitioning.name)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_partitions = sorted(
            set(map(str, partitions)).intersection(self.partitions())
        )
        return self._load(
            [f"{self.path}/{self._folder_name(value)}" for value in existing_partitions]
        )

    def read_period(self, since: datetime | None, until: datetime | None) -> DataFrame:
        """Read rows with ``since <= sample_ts <= until``. Requires partitioning by sample date."""
        since, until = since and as_utc(since), until and as_utc(until)
        dates = [date for date in self.partitions() if date_within(date, since, until)]
        return self.read_partitions(dates).where(within("sample_ts", since, until))

    def last_day_before(self, timestamp: datetime) -> datetime | None:
        """Return the start of the latest partition date before ``timestamp``'s date, if any."""
        earlier_dates = [
            date for date in self.partitions() if date < str(as_utc(timestamp).date())
        ]
        return (
            as_utc(datetime.fromisoformat(max(earlier_dates)))
            if earlier_dates
            else None
        )

    def files(self) -> set[str]:
        """Return the current data files, for a later call to ``read_added``."""
        return set(self.read().inputFiles())

    def read_added(self, previous_files: set[str]) -> DataFrame:
        """Read the rows appended since ``files`` returned ``previous_files``."""
        return self._load(
            [unquote(uri) for uri in sorted(self.files() - previous_files)]
        )

    def partitions(self) -> list[str]:
        """List the table's partition values."""
        prefix = self._folder_name("")
        names = self._folder().names()
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            row[0] for row in df.select(self.partitioning.value()).distinct().collect()
        ]

    def id_index(self) -> "Table":
        """Return the index of ``id`` to candidate partitions (``stored_in``), stored by id range.

        The index is built on first use. Every later write updates it before the table, so after a
        failure it may list extra partitions but never misses one.
        """
        index, built_marker = self._index()
        if not built_marker.exists():
            if self.partitions():
                index.append(self._index_entries(self.read()))
            built_marker.write_text()
        index.recover()
        return index

    def append(self, df: DataFrame) -> None:
        """Append rows using the declared schema and layout, creating the table if needed."""
        self.recover()
        # Hadoop commits all completed tasks it finds under the attempt id. The default id of 0
        # would include tasks from a killed run, duplicating the rows that this run writes again.
        attempt_options = {
            "mapreduce.job.application.attempt.id": str(uuid.uuid4().int % 2**31)
        }
        index, built_marker = self._index()
        if built_marker.exists():
            with cached(conform_to_schema(df, self.schema)) as df:
                index.append(self._index_entries(df))
                self._add(self._laid_out(df), attempt_options)
        else:
            self._add(self._laid_out(df), attempt_options)

    def restore(self, df: DataFrame) -> None:
        """Create the table, in its declared layout, from a copy of its rows."""
        self._writer(self._laid_out(df)).save(self.path)

    def rewrite(self, partitions: Collection, df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, which may itself be read from this table.

        The rows are first written to a write-ahead journal in the table directory. If the job fails
        during the overwrite, ``recover`` replays the journal, so no rows are lost. There is only
        one journal, so files left by a failed run last until the next rewrite at most.
        """
        if not partitions:
            return
        self.recover()
        journal = self._journal()
        self._replace_folder(self._partitioned(df), journal.uri)
        (journal / "_partitions").write_text(json.dumps(sorted(map(str, partitions))))
        (journal / "_ready").write_text()
        self._apply(journal)
        journal.file_system.delete(journal.path, True)

    def compact(
        self,
        merge: Callable[[DataFrame], DataFrame] = DataFrame.distinct,
        min_files: int = 0,
    ) -> None:
        """Rewrite partitions with at least ``min_files`` files, applying ``merge`` to the rows."""
        self.recover()
        partition_dirs = {
            value: self._folder() / self._folder_name(value)
            for value in self.partitions()
        }
        to_compact = [
            value
            for value, directory in partition_dirs.items()
            if len(directory.names()) >= min_files
        ]
        self.rewrite(to_compact, merge(self.read_partitions(to_compact)))
        index, built_marker = self._index()
        if built_marker.exists():
            index.compact(min_files=min_files)

    def recover(self) -> None:
        """Complete an interrupted rewrite. Jobs call this before reading data they will modify."""
        if (self._journal() / "_ready").exists():
            self._apply(self._journal())

    @contextmanager
    def filling_from(self, watermark: datetime | None) -> Iterator[None]:
        """Record an incremental load's lower bound until its append completes. None is unbounded.

        An append that fails mid-commit leaves a partial write, which advances the table's high
        watermark past the missing rows. Only this marker lets the next run pick them up.
        """
        marker = self._folder() / "_filling_from"
        marker.write_text(json.dumps(watermark and watermark.isoformat()))
        yield
        marker.write_text()

    def resume_point(self, watermark: datetime | None) -> datetime | None:
        """Return the watermark, or the lower bound of an incomplete load if that is earlier."""
        marker = self._folder() / "_filling_from"
        if not (text := marker.exists() and marker.read_text()):
            return watermark
        lower_bound = json.loads(text)
        return (
            watermark
            and lower_bound
            and min(watermark, datetime.fromisoformat(lower_bound))
        )

    def _add(self, df: DataFrame, options: Mapping[str, str]) -> None:
        self._writer(df).options(**options).mode("append").save(self.path)

    def _replace_folder(self, df: DataFrame, path: str) -> None:
        """Overwrite ``path`` with unpartitioned output, which avoids a sort."""
        writer = df.write.format(self.file_format).options(**self.write_options)
        writer.mode("overwrite").save(path)

    def _apply(self, journal: Location) -> None:
        journal_df = self._scan(journal.uri)
        index, built_marker = self._index()
        if built_marker.exists():
            index.append(self._index_entries(journal_df))

        # Dynamic partition overwrite skips partitions with no rows, so clear those explicitly.
        partitions = json.loads((journal / "_partitions").read_text())
        for value in set(partitions) - set(map(str, self.partitions_of(journal_df))):
            empty_df = create_empty_df(self.spark, self.schema)
            self._replace_folder(empty_df, f"{self.path}/{self._folder_name(value)}")
        writer = self._writer(self._laid_out(journal_df)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").save(self.path)
        (journal / "_ready").move_to(journal / "_applied")

    def _index(self) -> tuple["Table", Location]:
        """Return the id index and the marker file that indicates it has been built."""
        index_dir = self._folder() / "_index"
        partitioning = Partitioning(
            "id_range", LongType(), lambda: F.shiftright("id", INDEX_BITS)
        )
        layout = {"sort_by": ["id"], "task_rows": self.task_rows or ROWS_PER_TASK}
        index = Table(
            self.spark, f"{index_dir.uri}/ids", _INDEX_SCHEMA, partitioning, **layout
        )
        return index, index_dir / "built"

    def _index_entries(self, df: DataFrame) -> DataFrame:
        return df.select("id", self.partitioning.value().alias("stored_in"))

    def _journal(self) -> Location:
        return self._folder() / "_journal/rows"

    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    def _folder_name(self, partition: str) -> str:
        return f"{self.partitioning.name}={partition}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).options(**self.read_options)

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self._reader().schema(self.schema).load(paths)

    def _stored_schema(self) -> StructType:
        partition_field = StructField(
            self.partitioning.name, self.partitioning.data_type
        )
        return StructType([*self.schema, partition_field])

    def _scan(self, path: str) -> DataFrame:
        if not Location(self.spark, path).exists():
            return create_empty_df(self.spark, self._stored_schema())
        return self._reader().schema(self._stored_schema()).load(path)

    def _order(self) -> list[str]:
        return [self.partitioning.name, *self.cluster_by, *self.sort_by]

    def _partitioned(self, df: DataFrame) -> DataFrame:
        conformed_df = conform_to_schema(df, self.schema)
        return conformed_df.withColumn(
            self.partitioning.name, self.partitioning.value()
        )

    def _laid_out(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for writing, splitting large partitions and merging small ones."""
        df = self._partitioned(df)
        if self.cluster_by or self.task_rows:
            n_tasks_args = (
                [max(math.ceil(df.count() / self.task_rows), 1)]
                if self.task_rows
                else []
            )
            # Use the source partition id as a tiebreaker, so even duplicates spread across tasks.
            df = df.withColumn("_origin", F.spark_partition_id())
            df = df.repartitionByRange(*n_tasks_args, *self._order(), "_origin").drop(
                "_origin"
            )
        else:
            df = df.hint("rebalance", self.partitioning.name)
        return df.sortWithinPartitions(*self._order())

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self.file_format).options(**self.write_options)
        return writer.partitionBy(self.partitioning.name)
