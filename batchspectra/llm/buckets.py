"""A hash-bucketed shuffle for workloads that emit one small record per word of a corpus.

Storing these records as Spark rows would take several times their size. Instead, a task packs all
of a slice's records for one hash bucket into a single row, with one binary column per field. The
bucket count scales with the corpus to keep bucket size bounded.

On a very large corpus, each slice has only one or two records per bucket, and a hot key can fill
its bucket even if each slice emits it only once. Such corpora use a two-stage shuffle. Slices
first pack records by *relay*, a range of adjacent buckets. Each relay is then salted into groups
of about one bucket's size, which prune hot keys again and repack the remaining records by bucket.
"""

# This class is pickled by value; lazy annotations avoid also pickling the classes they reference.
from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from batchspectra.llm import arrays
from batchspectra.llm.corpus import Corpus
from batchspectra.llm.tasks import flat_map

TEXT_BYTES_PER_BUCKET = 5 << 20
# This limit corresponds to 80 GB of text and about 20 records per bucket in each slice.
MAX_DIRECT_BUCKETS = 1 << 14


class Buckets:
    """Hash buckets for shuffling corpus records whose fields have the given NumPy dtypes.

    ``thin`` is an optional combiner for the two-stage shuffle. It takes a salted group's bucket ids
    and fields, and returns the routing keys and fields to forward. By default, all are forwarded.
    """

    def __init__(self, corpus: Corpus, *dtypes: str, thin: Callable | None = None):
        self.n_partitions = corpus.n_partitions
        self.thin = thin
        buckets_per_partition = math.ceil(
            corpus.n_bytes / self.n_partitions / TEXT_BYTES_PER_BUCKET
        )
        self.count = self.n_partitions * max(buckets_per_partition, 1)
        self.per_relay = (
            math.isqrt(self.count) if self.count > MAX_DIRECT_BUCKETS else 1
        )
        self.dtypes = {f"field_{i}": dtype for i, dtype in enumerate(dtypes)}
        offset_field = (
            {"place": np.min_scalar_type(self.per_relay)} if self.per_relay > 1 else {}
        )
        self.first_hop_dtypes = self.dtypes | offset_field
        self.fields = _packed_schema(self.first_hop_dtypes)

    def pack(self, routing_keys: np.ndarray, *columns: np.ndarray) -> Iterator:
        """Pack records into the columns of ``fields``. Equal routing keys map to the same bucket."""
        targets = routing_keys % self.count
        if self.per_relay > 1:
            targets, bucket_offsets = np.divmod(targets, self.per_relay)
            columns = *columns, bucket_offsets
        return self._pack(targets, columns, self.first_hop_dtypes)

    def fill(self, texts: DataFrame, emit: Callable) -> DataFrame:
        """Pack the routing hashes and records returned by ``emit(doc_ids, texts)``."""
        return flat_map(
            texts,
            lambda ids, slice_texts: self.pack(*emit(ids.to_numpy(), slice_texts)),
            self.fields,
        )

    def reduce(self, packed: DataFrame, kernel: Callable, schema: str) -> DataFrame:
        """Apply ``kernel`` to each bucket's records. It must return the columns of ``schema``."""
        if self.per_relay > 1:
            packed = self._relay(packed)
        return self._gather(
            packed, self.dtypes, lambda _, *columns: kernel(*columns), schema
        )

    def _relay(self, packed: DataFrame) -> DataFrame:
        """Shuffle rows packed by relay and repack them by bucket."""

        def repack(salted_key: int, *columns: np.ndarray) -> Iterator:
            *columns, bucket_offsets = columns
            routing_keys = bucket_offsets.astype(np.uint64) + (
                salted_key - salted_key % self.per_relay
            )
            if self.thin:
                routing_keys, *columns = self.thin(routing_keys, *columns)
            return self._pack(routing_keys % self.count, columns, self.dtypes)

        salt = F.pmod(F.xxhash64(*self.dtypes), F.lit(self.per_relay))
        salted_df = packed.withColumn("target", F.col("target") * self.per_relay + salt)
        return self._gather(
            salted_df, self.first_hop_dtypes, repack, _packed_schema(self.dtypes)
        )

    def _pack(
        self, targets: np.ndarray, columns: Iterable[np.ndarray], dtypes: dict
    ) -> Iterator:
        targets = targets.astype(np.min_scalar_type(self.count))
        order = np.argsort(targets, kind="stable")
        offsets = arrays.run_offsets(targets[order])
        yield targets[order[offsets[:-1]]].astype(np.int64)
        for column, dtype in zip(columns, dtypes.values(), strict=True):
            yield arrays.binary_array(column.astype(dtype, copy=False)[order], offsets)

    def _gather(
        self, packed: DataFrame, dtypes: dict, kernel: Callable, schema: str
    ) -> DataFrame:
        """Group by target and call ``kernel`` with each target's id and unpacked records."""
        names = StructType.fromDDL(schema).names

        def process_group(group: pa.Table) -> pa.Table:
            columns = (
                arrays.byte_view(group[name].combine_chunks())[0].view(dtype)
                for name, dtype in dtypes.items()
            )
            return pa.table(list(kernel(group["target"][0].as_py(), *columns)), names)

        # Hash partitioning so few targets would cause skew, giving some tasks twice the load.
        partitioned_df = packed.withColumn(
            "task", (F.col("target") % self.n_partitions).cast("int")
        )
        partitioned_df = partitioned_df.repartitionById(self.n_partitions, "task")
        return partitioned_df.groupBy("task", "target").applyInArrow(
            process_group, schema
        )


def _packed_schema(names: Iterable[str]) -> str:
    return ", ".join(["target long", *(f"{name} binary" for name in names)])
