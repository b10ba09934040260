"""Data lake directories written by ingestion: raw rows, quarantined lines and batch context."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchspectra import schemas
from batchspectra.functions.scalars import conform_to_schema
from batchspectra.functions.times import utc_date
from batchspectra.sources.files import Location
from batchspectra.sources.frames import create_empty_df


def read_folder(
    spark: SparkSession, pattern: str, schema: StructType | str, required: bool = False
) -> DataFrame:
    """Recursively read all Parquet files under a directory or matching a glob.

    If nothing matches, return an empty DataFrame, or raise ``FileNotFoundError`` if ``required``.
    """
    if Location(spark, pattern).matches_anything():
        reader = spark.read.schema(schema)
        return reader.parquet(
            pattern, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
    if required:
        raise FileNotFoundError(f"there is nothing at {pattern}")
    return create_empty_df(spark, schema)


@dataclass(frozen=True)
class UnlistedFolder:
    """A Parquet directory that is not read until the job knows which partitions it needs.

    Creating a DataFrame lists every file in its directory, which is too costly for recurring jobs.
    """

    spark: SparkSession
    path: str


Source = DataFrame | UnlistedFolder


def open_partitions(
    source: Source, column: str, predicate: Callable[[str], bool]
) -> DataFrame:
    """Read at least the partitions matching ``predicate``. Callers must still filter the rows."""
    if isinstance(source, DataFrame):
        return source
    names = Location(source.spark, source.path).names()
    values = [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]
    # If no partition matches, read one anyway to get the schema.
    selected_values = list(filter(predicate, values)) or values[-1:]
    paths = [f"{source.path}/{column}={value}" for value in selected_values] or [
        source.path
    ]
    return source.spark.read.parquet(*paths, recursiveFileLookup=True)


class Lake:
    """Landed data under one root directory, written by either a batch or a streaming job."""

    def __init__(self, spark: SparkSession, root: str, subdir: str = ""):
        self.spark = spark
        self.folder = root
        self.raw_dir = f"{root}/raw/{subdir}"
        self.quarantine_dir = f"{root}/quarantine/{subdir}"
        self.refusal_dir = f"{root}/refused/{subdir}"
        self.context_dir = f"{root}/context/{subdir}"

    def of_epoch(self, epoch: int) -> "Lake":
        """Return this lake scoped to a single streaming micro-batch."""
        return Lake(self.spark, self.folder, f"epoch={epoch}")

    def raw(self, schema: StructType = schemas.LANDED) -> DataFrame:
        """Read all fields of the valid lines, with their ids, file names and partition columns."""
        if not Location(self.spark, self.raw_dir).exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.raw_dir)

    def process_values(self) -> DataFrame:
        """Read the ids, file names and process values of the raw rows."""
        process_schema = schemas.LANDED[: -len(schemas.EXPORT_CHANNELS)]
        return self.raw(process_schema).selectExpr(process_schema.names)

    def quarantine(self) -> DataFrame:
        """Read the malformed lines, with their source file, line number and error status."""
        return read_folder(self.spark, self.quarantine_dir, schemas.QUARANTINE)

    def refusals(self) -> DataFrame:
        """Read the names of files rejected for an invalid header, each with the reason."""
        return read_folder(
            self.spark, self.refusal_dir, "file_name string, reason string"
        )

    def context(self) -> DataFrame:
        """Read the batch number and sample time of each raw row."""
        return read_folder(self.spark, self.context_dir, schemas.BATCH_CONTEXT)

    def replace_context(self, df: DataFrame, n_files: int | None = None) -> None:
        """Overwrite the entire batch context with ``df``, partitioned by sample date.

        Each date gets one file per task; ``n_files`` sets the number of tasks.
        """
        df = conform_to_schema(df, schemas.BATCH_CONTEXT).withColumn(
            "sample_date", utc_date("sample_ts")
        )
        if n_files:
            df = df.repartitionByRange(n_files, "sample_ts", "id")
        writer = df.write.partitionBy("sample_date").option(
            "partitionOverwriteMode", "static"
        )
        writer.mode("overwrite").parquet(self.context_dir)
