"""Read a snapshot: a read-only directory that stores each plant table as ``NAME.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from batchspectra import schemas


@dataclass(frozen=True)
class Snapshot:
    """A reader for a snapshot's tables, using their declared schemas."""

    spark: SparkSession
    folder: str

    def _scan(self, table_name: str, schema: StructType) -> DataFrame:
        df = self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )
        return df.drop("sample_date")

    def export_lines(self) -> DataFrame:
        """Read the CSV export lines that have not been ingested."""
        return self._scan("export_lines", schemas.EXPORT_LINES)

    def raw_samples(self) -> DataFrame:
        """Read the landed wide rows with their stored schema, so missing channels are detected."""
        return self.spark.read.parquet(f"{self.folder}/raw_samples.parquet")

    def process_values(self) -> DataFrame:
        """Read the landed rows without their channel columns."""
        return self._scan("raw_samples", schemas.RAW_PROCESS)

    def context_feed(self) -> DataFrame:
        """Read the batch numbers, sample times and arrival times of the landed rows."""
        return self._scan("sample_context", schemas.CONTEXT_FEED)

    def samples(self) -> DataFrame:
        """Read the sample serving table."""
        return self._scan("t_sample_context", schemas.SAMPLE_TABLE)

    def raman(self) -> DataFrame:
        """Read the Raman flags serving table."""
        return self._scan("t_raman_context", schemas.RAMAN_TABLE)

    def predictions(self) -> DataFrame:
        """Read the prediction serving table."""
        return self._scan("t_raman_prediction", schemas.PREDICTION_TABLE)

    def serving(self, *targets: str) -> dict[str, DataFrame]:
        """Read the given serving tables (all three by default), keyed by target name."""
        readers = {
            "sample": self.samples,
            "raman": self.raman,
            "prediction": self.predictions,
        }
        return {target: readers[target]() for target in targets or readers}

    def spectra(self) -> DataFrame:
        """Read the archive of raw spectra."""
        return self._scan("spectra", schemas.SPECTRA)

    def spectra_arrivals(self) -> DataFrame:
        """Read the arrival times of each archived spectrum and its lab value."""
        return self._scan("spectra_arrivals", schemas.SPECTRA_ARRIVALS)

    def models(self) -> DataFrame:
        """Read the saved calibration models."""
        return self._scan("saved_models", schemas.MODELS)
