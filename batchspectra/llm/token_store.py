"""Store token ids in raw binary shards, with a minimal perfect hash index on ``doc_id``.

A store is a directory containing these files, all little-endian:

- ``tokens-N.bin``: raw token ids, 16-bit if the vocabulary fits and 32-bit otherwise. Concatenated
  in order of N, the shards hold all documents in ascending ``doc_id`` order.
- ``index-N.mph``: for the keys that hash to N, the key count (8 bytes), the perfect hash pilots,
  and one ``RECORD_DTYPE`` record in each key's slot.
- ``store.json``: the token id dtype and file counts. Written last, it acts as the commit marker.

Tasks write each file to a temporary path and then move it into place, so a failed or retried task
leaves no partially written output. The directory can be on any file system that Arrow supports.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from batchspectra.llm import arrays, perfect_hash
from batchspectra.llm.corpus import Corpus
from batchspectra.llm.phases import phases
from batchspectra.llm.tasks import flat_map, map_rows, cache_per_worker, slices
from batchspectra.llm.token_ids import TextEncoder
from batchspectra.session import task_count
from batchspectra.sources.files import Location
from batchspectra.sources.scratch import stage

# Index record locating a document. The shard-local offset and the global start are measured in
# tokens. The fingerprint is a bijective hash of the key, so a missing key can never match it.
RECORD_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("shard", "<u4"),
        ("offset", "<u8"),
        ("start", "<u8"),
        ("n_tokens", "<u4"),
    ]
)
LOCATION_FIELDS = RECORD_DTYPE.names[1:]
KEYS_PER_INDEX = 1 << 20
_HEADER_BYTES = 8
_MANIFEST_FILE = "store.json"


def write_token_store(
    docs_df: DataFrame, store_dir: str, tokenizer_path: str, end_id: int
) -> "TokenStore":
    """Tokenize each text in full, append ``end_id``, and write a token store to a new directory.

    A null or empty text is stored as just ``end_id``. Rows with a null id are dropped, and
    duplicate ids resolve to the greatest text. Empty input produces a store with no keys. Raises
    ``FileExistsError`` if the directory is not empty.
    """
    spark = docs_df.sparkSession
    location = Location(spark, store_dir)
    if location.names():
        raise FileExistsError(f"{store_dir} is not empty")
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id is out of range")
    tokenizer_json = Location(spark, tokenizer_path).read_text()
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    corpus = Corpus.of(docs_df)
    store = TokenStore(
        uri=location.qualified_uri(),
        id_type="<u2" if max_token_id < 2**16 else "<u4",
        n_shards=corpus.n_partitions,
        n_indexes=max(corpus.n_documents // KEYS_PER_INDEX + 1, task_count(spark)),
    )
    location.make_folder()
    with phases(spark):
        get_encoder = cache_per_worker(spark, TextEncoder, tokenizer_json)
        locations_df = stage(_write_shards(store, corpus.texts, get_encoder, end_id))
        _write_indexes(store, _with_global_offsets(locations_df))
    manifest = {name: value for name, value in asdict(store).items() if name != "uri"}
    (location / _MANIFEST_FILE).write_text(json.dumps(manifest))
    return store


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store. Shard ids are in ``range(n_shards)``; empty shards have no file."""

    uri: str
    id_type: str
    n_shards: int
    n_indexes: int

    @classmethod
    def open(cls, spark: SparkSession, store_dir: str) -> "TokenStore":
        location = Location(spark, store_dir)
        if not (location / _MANIFEST_FILE).exists():
            raise FileNotFoundError(f"{store_dir} holds no finished token store")
        return cls(
            location.qualified_uri(),
            **json.loads((location / _MANIFEST_FILE).read_text()),
        )

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads for any store size."""
        fingerprint = arrays.mix64(np.array([doc_id], np.int64))
        with self.reading(index_name(self.index_of(fingerprint)[0])) as index_file:
            n_keys = int.from_bytes(index_file.read_at(_HEADER_BYTES, 0), "little")
            if not n_keys:
                return None
            bucket = perfect_hash.compute_buckets(fingerprint, n_keys)[0]
            pilot = _read_items(
                index_file, perfect_hash.PILOT_DTYPE, bucket, 1, _HEADER_BYTES
            )
            slot = perfect_hash.compute_slots(fingerprint, pilot, n_keys)[0]
            (record,) = _read_items(
                index_file, RECORD_DTYPE, slot, 1, _records_offset(n_keys)
            )
        if record["fingerprint"] != fingerprint[0]:
            return None
        with self.reading(shard_name(record["shard"])) as shard_file:
            return _read_items(
                shard_file, self.id_type, record["offset"], record["n_tokens"]
            )

    def fetch(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id, start, n_tokens, ids`` for each distinct key found in the store.

        ``start`` is the total token count of all preceding documents. ``ids`` is an array or, if
        ``packed``, binary holding little-endian unsigned 32-bit integers. Each index file is probed
        by one task, and each shard is read by one task in offset order.
        """
        keys_df = self.with_index(
            keys_df.select(F.col("doc_id").cast("long")).dropna().distinct()
        )
        schema = ", ".join(f"{name} long" for name in ("doc_id", *LOCATION_FIELDS))
        locations_df = keys_df.groupBy("index").applyInArrow(
            lambda group: self._locate(group), schema
        )
        locations_df = locations_df.repartitionById(
            self.n_shards, F.col("shard").cast("int")
        )

        def read_tokens(doc_ids, shard_ids, offsets, starts, lengths) -> tuple:
            output_offsets = arrays.lengths_to_offsets(lengths.to_numpy())
            ids = self._read_ids(
                shard_ids[0].as_py(), offsets.to_numpy(), output_offsets
            ).astype("<i4")
            build_array = arrays.binary_array if packed else arrays.list_array
            return doc_ids, starts, lengths, build_array(ids, output_offsets)

        payload_type = "binary" if packed else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {payload_type}"
        slice_by_payload = partial(
            slices, sizes=lambda batch: 4 * batch["n_tokens"].to_numpy()
        )
        return flat_map(
            locations_df.sortWithinPartitions("offset"),
            read_tokens,
            schema,
            slice_by_payload,
        )

    def index_of(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints % self.n_indexes

    def with_index(self, df: DataFrame) -> DataFrame:
        """Add an ``index`` column identifying the index file for each ``doc_id``."""

        def compute_index_ids(doc_ids: pa.Array) -> tuple[np.ndarray]:
            return (self.index_of(arrays.mix64(doc_ids.to_numpy())),)

        return map_rows(df, ["doc_id"], compute_index_ids, "index long", df.columns)

    def reading(self, name: str) -> pa.NativeFile:
        file_system, store_dir = self._file_system()
        return file_system.open_input_file(f"{store_dir}/{name}")

    @contextmanager
    def writing(self, name: str) -> Iterator[pa.NativeFile]:
        file_system, store_dir = self._file_system()
        temp_path = f"{store_dir}/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path) as file:
            yield file
        file_system.move(temp_path, f"{store_dir}/{name}")

    def _file_system(self) -> tuple[FileSystem, str]:
        return FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))

    def _locate(self, keys: pa.Table) -> pa.Table:
        doc_ids = keys["doc_id"].to_numpy()
        with self.reading(index_name(keys["index"][0].as_py())) as index_file:
            n_keys = int.from_bytes(index_file.read_at(_HEADER_BYTES, 0), "little")
            n_pilots = perfect_hash.n_buckets(n_keys)
            pilots = _read_items(
                index_file, perfect_hash.PILOT_DTYPE, 0, n_pilots, _HEADER_BYTES
            )
            records = _read_items(
                index_file, RECORD_DTYPE, 0, n_keys, _records_offset(n_keys)
            )
        doc_ids = doc_ids if n_keys else doc_ids[:0]
        fingerprints = arrays.mix64(doc_ids)
        records = records[perfect_hash.lookup_slots(fingerprints, pilots, n_keys)]
        is_stored = records["fingerprint"] == fingerprints
        columns = {
            "doc_id": doc_ids,
            **{name: records[name].astype(np.int64) for name in LOCATION_FIELDS},
        }
        return pa.table(columns).filter(pa.array(is_stored))

    def _read_ids(
        self, shard_id: int, offsets: np.ndarray, output_offsets: np.ndarray
    ) -> np.ndarray:
        """Read token ids from a shard, coalescing adjacent documents into a single read."""
        runs = pairwise(arrays.run_offsets(offsets - output_offsets[:-1]))
        reads = (
            (offsets[start], output_offsets[end] - output_offsets[start])
            for start, end in runs
        )
        with self.reading(shard_name(shard_id)) as file:
            return np.concatenate(
                [_read_items(file, self.id_type, *read) for read in reads]
            )


def shard_name(shard_id: int) -> str:
    return f"tokens-{shard_id:07d}.bin"


def index_name(index_id: int) -> str:
    return f"index-{index_id:07d}.mph"


def _records_offset(n_keys: int) -> int:
    return _HEADER_BYTES + perfect_hash.PILOT_DTYPE.itemsize * perfect_hash.n_buckets(
        n_keys
    )


def _read_items(
    file: pa.NativeFile, dtype, start: int, count: int, base_offset: int = 0
) -> np.ndarray:
    """Read items from an array stored at byte ``base_offset``. Raises if the file is truncated."""
    item_size = np.dtype(dtype).itemsize
    start = int(start)
    count = int(count)
    return np.frombuffer(
        file.read_at(count * item_size, base_offset + start * item_size), dtype, count
    )


def _write_shards(
    store: TokenStore, texts_df: DataFrame, get_encoder: Callable, end_id: int
) -> DataFrame:
    """Stream each range partition to a shard and return each document's location."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = slices(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        n_written = 0
        with store.writing(shard_name(shard_id)) as file:
            for chunk in chain([first_chunk], chunks):
                ids, offsets = get_encoder().encode(chunk["text"])
                file.write(np.insert(ids.astype(store.id_type), offsets[1:], end_id))
                offsets = n_written + offsets + np.arange(len(offsets))
                n_written = offsets[-1]
                shard_ids = np.full(len(chunk), shard_id)
                columns = [chunk["doc_id"], shard_ids, offsets[:-1], np.diff(offsets)]
                yield pa.record_batch(
                    columns, ["doc_id", "shard", "offset", "n_tokens"]
                )

    sorted_df = texts_df.repartitionByRange(
        store.n_shards, "doc_id"
    ).sortWithinPartitions("doc_id")
    return sorted_df.mapInArrow(
        write_shard, "doc_id long, shard long, offset long, n_tokens long"
    )


def _with_global_offsets(locations_df: DataFrame) -> DataFrame:
    """Add each document's global token offset using a cumulative sum of shard sizes."""
    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    locations_df = locations_df.join(
        shard_sizes_df.select("shard", shard_start.alias("before")), "shard"
    )
    return locations_df.withColumn("start", F.col("before") + F.col("offset")).select(
        "doc_id", *LOCATION_FIELDS
    )


def _write_indexes(store: TokenStore, locations_df: DataFrame) -> None:
    """Write all index files, including those with no keys."""

    def write_index(index_row: pa.Table, locations: pa.Table) -> pa.Table:
        fingerprints = arrays.mix64(locations["doc_id"].to_numpy())
        pilots = perfect_hash.find_pilots(fingerprints)
        slots = perfect_hash.lookup_slots(fingerprints, pilots, len(locations))
        records = np.zeros(len(locations), RECORD_DTYPE)
        records["fingerprint"][slots] = fingerprints
        for name in LOCATION_FIELDS:
            records[name][slots] = locations[name].to_numpy()
        with store.writing(index_name(index_row["index"][0].as_py())) as file:
            file.write(len(locations).to_bytes(_HEADER_BYTES, "little"))
            file.write(pilots.tobytes() + records.tobytes())
        return index_row

    index_groups = (
        locations_df.sparkSession.range(store.n_indexes).toDF("index").groupBy("index")
    )
    cogrouped = index_groups.cogroup(store.with_index(locations_df).groupBy("index"))
    cogrouped.applyInArrow(write_index, "index long").write.format("noop").mode(
        "append"
    ).save()
