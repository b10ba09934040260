"""The three serving tables that the dashboard reads."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchspectra import schemas
from batchspectra.session import run_concurrently
from batchspectra.sources.files import Location
from batchspectra.sources.named_tables import (
    CatalogTable,
    quote_identifier,
    quote_literal,
)
from batchspectra.sources.tables import ROWS_PER_TASK, Table

CONTEXT_TARGETS = ("sample", "raman")
TABLE_NAMES = {
    "sample": "t_sample_context",
    "raman": "t_raman_context",
    "prediction": "t_raman_prediction",
}


class Warehouse:
    """The serving tables under one directory, each partitioned by sample date.

    The default table names match those in a snapshot, so reports and audits also run on a live
    warehouse. If ``dataset`` is set, the tables are registered in that database in the session
    catalog, and all jobs read and append to them by name. The database is created if needed.

    Each write task sorts about ``task_rows`` rows, regardless of the total size of the write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        dataset: str | None = None,
        names: Mapping[str, str] = TABLE_NAMES,
        read_options: Mapping[str, str] | None = None,
        write_options: Mapping[str, str] | None = None,
        task_rows: int = ROWS_PER_TASK,
    ):
        def build_table(
            target: str, schema: StructType, cluster_by: Sequence[str] = ()
        ) -> Table:
            path = f"{folder}/{names[target]}.{file_format}"
            options = {
                "cluster_by": cluster_by,
                "sort_by": ["id"],
                "file_format": file_format,
            }
            options |= {
                "read_options": read_options or {},
                "write_options": write_options or {},
            }
            options |= {"task_rows": task_rows}
            if dataset is None:
                return Table(spark, path, schema, **options)
            qualified_name = quote_identifier(dataset, names[target])
            catalog_table = CatalogTable(
                spark, path, schema, name=qualified_name, **options
            )
            if Location(spark, path).exists():
                catalog_table.create()
            return catalog_table

        if dataset is not None:
            database_spec = (
                f"{quote_identifier(dataset)} LOCATION {quote_literal(folder)}"
            )
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {database_spec}")
        self.spark = spark
        self.folder = folder
        self.dataset = dataset
        self.names = names
        self.samples = build_table("sample", schemas.SAMPLE_TABLE, ["batch_number"])
        self.raman = build_table("raman", schemas.RAMAN_TABLE)
        self.predictions = build_table("prediction", schemas.PREDICTION_TABLE)
        self.tables = {
            "sample": self.samples,
            "raman": self.raman,
            "prediction": self.predictions,
        }

    def restore(self, backups: Mapping[str, DataFrame]) -> None:
        """Restore tables from DataFrames keyed by target name."""
        run_concurrently(
            self.spark,
            lambda target: self.tables[target].restore(backups[target]),
            backups,
        )

    def create_views(self) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for target, table in self.tables.items():
            table.read().createOrReplaceTempView(self.names[target])

    def recover(self) -> None:
        """Complete any interrupted rewrites."""
        for table in self.tables.values():
            table.recover()
