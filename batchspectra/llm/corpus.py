"""Prepare documents for operators that use ``doc_id`` as a unique key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.llm.tasks import named, estimate_partition_count
from batchspectra.sources.scratch import stage


def deduplicate_by_id(df: DataFrame, key: str, content_col: str) -> DataFrame:
    """Drop null ids and deduplicate by ``key``, keeping the row with the greatest ``content_col``.

    Ids are checked for duplicates first, to avoid shuffling the table when they are already unique.
    """
    df = df.withColumn(key, F.col(key).cast("long")).where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").isEmpty():
        return df
    row_struct = F.struct(*map(named, df.columns))
    selected_row = F.max_by(
        row_struct, F.struct(content_col, F.xxhash64(F.to_json(row_struct)))
    )
    return df.groupBy(key).agg(selected_row.alias("chosen")).select("chosen.*")


def deduplicate_documents(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``keep`` columns, deduplicated by id."""
    columns = map(named, dict.fromkeys(["doc_id", "text", *keep]))
    return deduplicate_by_id(docs.select(*columns), "doc_id", "text")


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Return a DataFrame whose row order is stable across passes and task retries.

    Scans are already deterministic. Shuffle output is not, so it is staged, which also avoids
    recomputing it on later passes.
    """
    plan = df._jdf.queryExecution().executedPlan().toString()
    return stage(df) if "Exchange " in plan else df


@dataclass(frozen=True)
class Corpus:
    """Documents with unique ids, plus the statistics used to size their shuffles.

    Hot-key salting depends on a slice's contents, so a retried task must read the same slices.
    """

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, keep: Sequence[str] = ()) -> "Corpus":
        df = ensure_deterministic_order(deduplicate_documents(docs, keep))
        n_documents, n_bytes = df.agg(
            F.count("*"), F.sum(F.octet_length("text"))
        ).first()
        return cls(df, n_documents, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        return self.rows.select("doc_id", "text")

    @property
    def n_partitions(self) -> int:
        return estimate_partition_count(self.rows.sparkSession, self.n_bytes)
