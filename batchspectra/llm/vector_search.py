"""Approximate nearest neighbour search by inner product, using a sharded proximity graph.

Vectors are hash-partitioned into shards, so clusters of similar vectors cannot cause skew. Each
shard has its own graph, every query block searches every shard, and the top results are merged.

Shard size grows with the table up to the per-task limit, which reduces query replication. For
vectors of low intrinsic dimension, a large graph costs little more to search than a small one.
Unstructured vectors need a wider beam, which cancels that gain; ``fit_beam`` tunes the width.
"""

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.llm import arrays
from batchspectra.llm.corpus import deduplicate_by_id
from batchspectra.llm.proximity_graph import ProximityGraph, GraphSettings, build_edges
from batchspectra.llm.tasks import estimate_partition_count
from batchspectra.sources.scratch import stage

# Maximum number of vector components per shard and per query block. These bound task memory.
SHARD_VALUES = 1 << 22
BLOCK_VALUES = 1 << 21
BEAMS = (128, 256, 512, 1024, 2048)
# Up to this many components use one partition. Four times as many use two, and so on.
_SINGLE_PARTITION_VALUES = 1 << 16
# Minimum vector length for size estimates, since edges and results dominate for short vectors.
_MIN_LENGTH = 64
_QUERIES_PER_CHUNK = 256
_RESULT_SCHEMA = "query_id long, node_id long, score double"
_NODE_SCHEMA = "dimension int, shard long, node_id long, embedding array<double>, slot long, edges array<int>"


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as two DataFrames, which can be saved and loaded as ordinary tables.

    ``nodes`` has one row for each distinct vector: ``dimension, shard, slot, node_id, embedding``
    and ``edges``, the slots of its neighbours. ``copies`` maps each ``vec_id`` to its ``node_id``.
    """

    nodes: DataFrame
    copies: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        settings: GraphSettings = GraphSettings(),
        shard_values: int = SHARD_VALUES,
    ) -> "VectorIndex":
        """Build an index from ``vec_id, embedding`` rows. Duplicate vectors share a node.

        Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
        non-finite component. Duplicate ids are resolved by keeping the greatest vector. Each
        dimension is indexed and searched separately. Empty input produces an empty index.
        """
        digest = F.unhex(F.sha2(F.col("embedding").cast("string"), 256))
        valid_df = stage(_select_valid_vectors(vectors).withColumn("digest", digest))
        distinct_df = valid_df.groupBy("digest", "dimension").agg(
            F.min("vec_id").alias("node_id"), F.first("embedding").alias("embedding")
        )
        distinct_df = stage(distinct_df)
        id_mapping_df = valid_df.join(distinct_df, "digest").select("vec_id", "node_id")

        def build_shard_graph(shard: pa.Table) -> pa.Table:
            shard = shard.take(np.argsort(arrays.mix64(shard["node_id"].to_numpy())))
            edges = build_edges(_to_matrix(shard["embedding"]), settings)
            adjacency = arrays.list_array(
                edges.ravel(), np.arange(len(shard) + 1) * edges.shape[1]
            )
            shard = shard.append_column("slot", [np.arange(len(shard))])
            return shard.append_column("edges", adjacency)

        shards = _assign_partitions(
            distinct_df,
            _compute_partition_counts(distinct_df, shard_values),
            "node_id",
            "shard",
        )
        shards = shards.select("dimension", "shard", "node_id", "embedding")
        shards = _repartition_and_group(shards, _n_partitions(distinct_df), "shard")
        return cls(
            stage(shards.applyInArrow(build_shard_graph, _NODE_SCHEMA)),
            stage(id_mapping_df),
        )

    def search(self, queries: DataFrame, k: int, beam: int = BEAMS[0]) -> DataFrame:
        """Return each query's approximate top ``k`` neighbours as ``query_id, rank, vec_id, score``.

        Queries are ``vec_id, embedding`` rows, validated as in ``build``. A query's own id is
        excluded from its results. Neighbours are ranked by descending score, the exact inner product
        in double precision, with ties broken by smaller id. A wider ``beam`` improves recall.
        """
        return self._nearest(
            queries, k, partial(_make_graph_retriever, width=max(beam, k + 1))
        )

    def exact_search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the brute-force ground truth used to measure the recall of ``search``."""
        return self._nearest(
            queries, k, partial(_make_exact_retriever, width=2 * k + 1)
        )

    def fit_beam(
        self,
        queries: DataFrame,
        k: int,
        min_recall: float = 0.95,
        max_probes: int = 256,
        beams: tuple[int, ...] = BEAMS,
    ) -> int:
        """Return the first width in ``beams`` at which ``search`` reaches ``min_recall``.

        Recall is measured against a brute-force search of the full index, on up to ``max_probes``
        queries sampled by id hash. If no beam is wide enough, the last is returned with a warning.
        If there are no queries or the index is empty, the first is returned.
        """
        sample_df = stage(
            _select_valid_vectors(queries)
            .orderBy(F.xxhash64("vec_id"), "vec_id")
            .limit(max_probes)
        )
        exact_df = stage(self.exact_search(sample_df, k))
        for beam in beams:
            beam_recall = recall(self.search(sample_df, k, beam), exact_df)
            if beam_recall >= min_recall:
                return beam
        warnings.warn(
            f"the widest beam, {beam}, has a recall of {beam_recall:.3f}", stacklevel=2
        )
        return beam

    def _nearest(
        self, queries: DataFrame, k: int, make_retriever: Callable
    ) -> DataFrame:
        queries = stage(
            _select_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        n_blocks = _compute_partition_counts(queries, BLOCK_VALUES)
        n_shards = self.nodes.groupBy("dimension").agg(
            (F.max("shard") + 1).alias("n_parts")
        )
        blocks = _replicate_to_partitions(
            _assign_partitions(queries, n_blocks, "query_id", "block"),
            n_shards,
            "shard",
        )
        shards = _replicate_to_partitions(self.nodes, n_blocks, "block")

        # Keep k + 1 candidates until the final ranking, since one may be the query itself.
        def search(shard: pa.Table, block: pa.Table) -> pa.Table:
            return _search_shard(shard, block, k + 1, make_retriever)

        n_tasks = _n_partitions(self.nodes) * (
            n_blocks.agg(F.max("n_parts")).first()[0] or 1
        )
        shards, blocks = (
            _repartition_and_group(df, n_tasks, "shard", "block")
            for df in (shards, blocks)
        )
        candidates_df = shards.cogroup(blocks).applyInArrow(search, _RESULT_SCHEMA)
        candidates_df = _top_n_per_group(
            candidates_df, k + 1, "query_id", F.desc("score"), "node_id"
        ).drop("rank")
        id_mapping_df = _top_n_per_group(self.copies, k + 1, "node_id", "vec_id").drop(
            "rank"
        )
        results_df = candidates_df.join(stage(id_mapping_df), "node_id").where(
            "vec_id != query_id"
        )
        results_df = _top_n_per_group(
            results_df, k, "query_id", F.desc("score"), "vec_id"
        )
        return results_df.select("query_id", "rank", "vec_id", "score")


def recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of true neighbours that were retrieved, or 1 if there are none."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(join_keys).join(
        results_df.select(*join_keys, "rank"), join_keys, "left"
    )
    n_found, n_true = joined_df.agg(F.count("rank"), F.count("*")).first()
    return n_found / n_true if n_true else 1.0


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    df = df.where(f"{is_finite} AND exists(embedding, x -> x != 0)")
    return deduplicate_by_id(df, "vec_id", "embedding").withColumn(
        "dimension", F.size("embedding")
    )


def _n_partitions(df: DataFrame) -> int:
    return estimate_partition_count(
        df.sparkSession, 8 * (df.agg(F.sum("dimension")).first()[0] or 0)
    )


def _compute_partition_counts(df: DataFrame, values_per_partition: int) -> DataFrame:
    """Compute the partition count, ``n_parts``, for each vector dimension.

    Count and size grow at the same rate until partitions reach about ``values_per_partition`` values.
    """
    n_values = F.sum(F.greatest("dimension", F.lit(_MIN_LENGTH)))
    n_parts = F.ceil(
        F.greatest(
            F.sqrt(n_values / _SINGLE_PARTITION_VALUES), n_values / values_per_partition
        )
    )
    return df.groupBy("dimension").agg(n_parts.alias("n_parts"))


def _assign_partitions(
    df: DataFrame, counts_df: DataFrame, key: str, partition_col: str
) -> DataFrame:
    """Assign each row to one of its dimension's partitions by hashing ``key``.

    The broadcast stays small: n distinct dimensions require at least n * n / 2 vector components.
    """
    df = df.join(F.broadcast(counts_df), "dimension")
    return df.withColumn(partition_col, F.pmod(F.xxhash64(key), "n_parts")).drop(
        "n_parts"
    )


def _replicate_to_partitions(
    df: DataFrame, counts_df: DataFrame, partition_col: str
) -> DataFrame:
    """Replicate each row to all of its dimension's partitions."""
    df = df.join(F.broadcast(counts_df), "dimension")
    return df.withColumn(
        partition_col, F.expr("explode(sequence(0, n_parts - 1))")
    ).drop("n_parts")


def _repartition_and_group(df: DataFrame, n_partitions: int, *cols: str):
    """Group with an explicit partition count, since the groups are compute-heavy for their size."""
    return df.repartition(n_partitions, "dimension", *cols).groupBy("dimension", *cols)


def _top_n_per_group(
    df: DataFrame, n: int, group_col: str, *order_by: str | Column
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``. Spark limits groups pre-shuffle."""
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _make_graph_retriever(shard: pa.Table, vectors: np.ndarray, width: int) -> Callable:
    """Return a function that retrieves each query's candidate slots by beam search."""
    return partial(
        ProximityGraph(vectors, _to_matrix(shard["edges"])).beam_search, width=width
    )


def _make_exact_retriever(shard: pa.Table, vectors: np.ndarray, width: int) -> Callable:
    """Return a function that retrieves each query's exact top slots, breaking ties by smaller id."""
    node_ids = shard["node_id"].to_numpy()

    def get_top_slots(query: np.ndarray) -> np.ndarray:
        return np.lexsort((node_ids, -(vectors @ query)))[:width].copy()

    return lambda queries: np.vstack(list(map(get_top_slots, queries)))


def _search_shard(
    shard: pa.Table, block: pa.Table, n: int, make_retriever: Callable
) -> pa.Table:
    """Retrieve candidate nodes for each query and return the top ``n`` by exact score."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(shard) and len(block):
        vectors = _to_matrix(shard["embedding"])
        node_ids = shard["node_id"].to_numpy()
        retrieve = make_retriever(shard, vectors)
        for start in range(0, len(block), _QUERIES_PER_CHUNK):
            chunk = block.slice(start, _QUERIES_PER_CHUNK)
            queries = _to_matrix(chunk["embedding"])
            candidates = retrieve(queries)
            rows, cols = np.nonzero(candidates < len(vectors))
            slots = candidates[rows, cols]
            scores = np.zeros(len(rows))
            # Sum from left to right so that a pair gets the same floating-point score in any task.
            for query_component, node_component in zip(queries.T, vectors.T):
                scores += query_component[rows] * node_component[slots]
            top_indices = np.lexsort((node_ids[slots], -scores, rows))[cols < n]
            query_ids = chunk["query_id"].to_numpy()[rows[top_indices]]
            results.append(
                (query_ids, node_ids[slots[top_indices]], scores[top_indices])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "node_id", "score"]
    )
