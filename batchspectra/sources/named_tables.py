"""Tables registered in the session catalog, which are read and appended to by name."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.sources.files import Location
from batchspectra.sources.frames import create_empty_df
from batchspectra.sources.tables import Table


def quote_identifier(*parts: str) -> str:
    """Build a backtick-quoted, qualified SQL identifier from its parts."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_literal(value: object) -> str:
    """Escape and quote a value as a SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_options(options: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quote_literal(key)} = {quote_literal(value)}"
        for key, value in options.items()
    )


@dataclass(frozen=True, kw_only=True)
class CatalogTable(Table):
    """A ``Table`` registered in the catalog, so SQL queries and views see appends immediately."""

    name: str

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Register the table with its declared schema and recover any existing partitions."""
        if self.exists():
            return
        super().create()
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({self._stored_schema().toDDL()}) USING {self.file_format}
                OPTIONS ({_format_options({**self.read_options, "path": self.path})})
                PARTITIONED BY ({self.partitioning.name})"""
        )
        if self.partitions():
            self.spark.catalog.recoverPartitions(self.name)

    def read(self) -> DataFrame:
        return self._by_name().drop(self.partitioning.name)

    def read_partitions(self, partitions: Collection) -> DataFrame:
        values = [
            F.lit(str(value)).cast(self.partitioning.data_type) for value in partitions
        ]
        partition_filter = F.col(self.partitioning.name).isin(values)
        return self._by_name().where(partition_filter).drop(self.partitioning.name)

    def _by_name(self) -> DataFrame:
        if not self.exists():
            return create_empty_df(self.spark, self._stored_schema())
        return self.spark.table(self.name)

    def restore(self, df: DataFrame) -> None:
        self.append(df)

    def _add(self, df: DataFrame, options: Mapping[str, str]) -> None:
        self.create()
        # Unlike insertInto, this statement passes options through to the writer.
        insert_sql = f"INSERT INTO {self.name} WITH ({_format_options({**self.write_options, **options})})"
        escaped_sql = insert_sql.replace("{", "{{").replace("}", "}}")
        df.sparkSession.sql(escaped_sql + " SELECT * FROM {rows}", rows=df)
        self.spark.catalog.refreshTable(self.name)

    def _apply(self, journal: Location) -> None:
        super()._apply(journal)
        self.create()
        self.spark.catalog.recoverPartitions(self.name)
