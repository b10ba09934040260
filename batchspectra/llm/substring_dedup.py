"""Deduplicate passages across documents using a compacted de Bruijn graph.

Every k-mer (k consecutive words) is an edge from the node of its first k - 1 words to the node of
its last k - 1, and every document is a walk through that graph.

1. Edges are grouped by fingerprint. An edge shared by several documents is identified by its
   *source coordinate*: the earliest of those documents and the edge's position in it.
2. A self-join matches each document's edges head to tail. Where no match is found, the document
   enters or leaves the source's path, so the graph branches at that node.
3. The nonbranching paths between branch nodes become unitigs, reconstructed from the source text.
4. Each walk is joined to its unitigs, and their text is compared word by word with the document.
   Only verified windows are removed, so a hash collision can never cause a word to be removed.
"""

from collections.abc import Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.llm import arrays
from batchspectra.llm.buckets import Buckets
from batchspectra.llm.corpus import Corpus
from batchspectra.llm.phases import run_phases
from batchspectra.llm.tasks import flat_map, unique_column_name, map_rows
from batchspectra.llm.words import Words, hash_windows
from batchspectra.sources.scratch import stage

# Paths are also split into tiles of this many edges, to bound row size for very long sources.
TILE_EDGES = 1024
# An edge is salted if it occurs in more than this many documents within one slice or relay lane.
HOT_EDGE_DOCUMENTS = 4


def remove_repeated_passages(
    docs: DataFrame, k: int = 13, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Remove every ``k``-word window that also occurs in a document with a smaller ``doc_id``.

    Returns the ``keep`` columns, the remaining ``text``, ``n_words`` (before removal),
    ``n_removed``, and ``removed``: the maximal removed spans as half-open word ranges. Windows are
    matched against the original input, and those repeated only within one document are retained.
    Whitespace is preserved, except that each removed word's trailing whitespace is also removed.

    A null text stays null and, like an empty one, has no words. Texts are searched in full
    regardless of length. Rows with a null id are dropped, and rows that share an id are
    deduplicated by keeping the maximum text. Empty input produces an empty result.
    """
    if k < 2:
        raise ValueError("an edge needs at least two words")
    corpus = Corpus.of(docs, keep)
    walks = run_phases(
        docs.sparkSession,
        lambda: find_shared_walks(stage(find_repeated_edges(corpus, k))),
    )
    # Unitig building and passage removal both read all columns, so Spark shuffles the texts once.
    df = corpus.rows.repartition(corpus.n_partitions, "doc_id")
    passages_col = unique_column_name(df, "passages")
    passages = _collect_source_passages(walks, df, k).toDF("doc_id", passages_col)
    # Use a sort-merge join: repeated text compresses too well to estimate its broadcast size.
    df = df.join(passages.hint("merge"), "doc_id", "left")
    schema = "text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>"
    return map_rows(
        df, ["text", passages_col], partial(_remove_passages, k=k), schema, keep
    )


def _collect_source_passages(walks: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """Collect the matching passages from earlier documents for each document with duplicates."""
    tiles = build_unitig_sequences(unitigs(walks), docs, k)
    on_walk = F.filter(
        "unitigs", lambda u: (u.start >= F.col("start")) & (u.start < F.col("end"))
    )
    paths = walks.join(tiles, ["source_id", "tile"]).select(
        "doc_id", on_walk.alias("path")
    )
    passage = F.concat_ws(" ", F.col("path")[0]["first_node"], "path.added_words")
    return paths.groupBy("doc_id").agg(F.collect_list(passage).alias("passages"))


def find_repeated_edges(corpus: Corpus, k: int) -> DataFrame:
    """Return ``doc_id, source_id, position``, mapping each repeated edge to its source coordinate.

    An edge is identified by its bucket and an independent 64-bit fingerprint, so its collision
    probability stays near 1e-13 regardless of corpus size.
    """
    buckets = Buckets(corpus, "u8", "i8", "u2", "u2", thin=_salt_across_slices)
    records = buckets.fill(corpus.texts, partial(_emit_first_occurrences, k=k))
    return buckets.reduce(
        records, _match_later_occurrences, "doc_id long, source_id long, position long"
    )


def _emit_first_occurrences(
    doc_ids: np.ndarray, texts: pa.Array, k: int
) -> tuple[np.ndarray, ...]:
    """Emit a record for the first occurrence of each distinct edge in each document."""
    by_id = np.argsort(doc_ids)
    doc_ids = doc_ids[by_id]
    words = Words(texts.take(by_id))
    rows, window_starts = words.windows(k)
    hashes = words.hashes()
    edge_doc_ids = doc_ids[rows]
    edges, bucket_keys = (
        hash_windows(hashes, k, seed)[window_starts] for seed in (0, 1)
    )

    indices = arrays.argsort_hashes(edges)
    indices = indices[arrays.run_start_mask(edges[indices], rows[indices])]
    emitted, bucket_keys = _salt_hot_edges(indices, edges, edge_doc_ids, bucket_keys)
    positions = window_starts[emitted] - words.offsets[rows[emitted]]
    # The upper half of a position is nearly always 0, so a separate field adds negligible cost.
    return (
        bucket_keys,
        edges[emitted],
        edge_doc_ids[emitted],
        positions >> 16,
        positions & 0xFFFF,
    )


def _salt_across_slices(
    buckets, edges, doc_ids, upper, lower
) -> tuple[np.ndarray, ...]:
    """Salt the edges that many slices send to the same bucket."""
    keys = edges + arrays.mix64(buckets)
    by_id = np.argsort(doc_ids)
    emitted, bucket_keys = _salt_hot_edges(
        by_id[arrays.argsort_hashes(keys[by_id])], keys, doc_ids, buckets
    )
    return bucket_keys, edges[emitted], doc_ids[emitted], upper[emitted], lower[emitted]


def _salt_hot_edges(
    indices, edges, doc_ids, bucket_keys
) -> tuple[np.ndarray, np.ndarray]:
    """Salt hot edges, returning the indices of the occurrences to emit and their bucket keys.

    ``indices`` must be sorted by edge and then by document id. Only the earliest occurrence of a
    hot edge keeps its bucket key. The others go to a salted bucket along with a copy of the
    earliest, which serves as their source.
    """
    offsets = arrays.run_offsets(edges[indices])
    n_docs = np.diff(offsets)
    hot = np.flatnonzero(n_docs > HOT_EDGE_DOCUMENTS)
    earliest = indices[offsets[hot]]
    salted = indices[arrays.ranges(offsets[hot], n_docs[hot])]
    salts = np.repeat(arrays.mix64(doc_ids[earliest]), n_docs[hot])

    is_unsalted = np.zeros(len(edges), bool)
    is_unsalted[indices], is_unsalted[salted], is_unsalted[earliest] = True, False, True
    emitted = np.concatenate([np.flatnonzero(is_unsalted), salted])
    return emitted, np.concatenate(
        [bucket_keys[is_unsalted], bucket_keys[salted] ^ salts]
    )


def _match_later_occurrences(edges, doc_ids, upper, lower) -> tuple[np.ndarray, ...]:
    """Map each later occurrence of an edge to the coordinate of its earliest occurrence."""
    order = arrays.argsort_hashes(edges)
    offsets = arrays.run_offsets(edges[order])
    n_docs = np.diff(offsets)
    group_starts = offsets[:-1][n_docs > 1]
    n_docs = n_docs[n_docs > 1]
    indices = order[arrays.ranges(group_starts, n_docs)]
    groups = arrays.parent_indices(n_docs)

    edge_doc_ids = doc_ids[indices]
    is_later = (
        edge_doc_ids
        > np.minimum.reduceat(edge_doc_ids, arrays.lengths_to_offsets(n_docs)[:-1])[
            groups
        ]
    )
    sources = np.empty(len(group_starts), np.int64)
    sources[groups[~is_later]] = indices[~is_later]
    sources = sources[groups[is_later]]
    return (
        edge_doc_ids[is_later],
        doc_ids[sources],
        upper[sources].astype(np.int64) << 16 | lower[sources],
    )


def find_shared_walks(edges: DataFrame) -> DataFrame:
    """Return ``doc_id, source_id, tile, start, end`` for each node range shared with a source."""
    keys = ["doc_id", "source_id", "tile"]
    edges = edges.withColumn("tile", F.expr(f"position div {TILE_EDGES}"))
    tails = edges.select(
        *keys, F.col("position").alias("node"), F.lit(True).alias("goes_on")
    )
    heads = edges.select(
        *keys, (F.col("position") + 1).alias("node"), F.lit(True).alias("arrives")
    )
    endpoints = tails.join(heads, [*keys, "node"], "full").where(
        "goes_on IS NULL OR arrives IS NULL"
    )
    exit_node = F.lead("node").over(Window.partitionBy(*keys).orderBy("node"))
    # Deduplicate: a salted group's first record is emitted twice, and both can match one source.
    entries = endpoints.distinct().withColumn("end", exit_node).where("goes_on")
    return entries.select(*keys, F.col("node").alias("start"), "end")


def unitigs(walks: DataFrame) -> DataFrame:
    """Return ``source_id, start, end`` for repeated paths that no walk enters or leaves midway."""
    endpoints = walks.selectExpr(
        "source_id", "stack(2, start, 1, end, -1) AS (start, entering)"
    )
    branch_nodes = endpoints.groupBy("source_id", "start").agg(
        F.sum("entering").alias("entering")
    )
    window_spec = Window.partitionBy("source_id").orderBy("start")
    paths = branch_nodes.withColumns(
        {
            "end": F.lead("start").over(window_spec),
            "n_walks": F.sum("entering").over(window_spec),
        }
    )
    return paths.where("n_walks > 0").select("source_id", "start", "end")


def build_unitig_sequences(paths: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """Build the ordered unitigs of each source tile, each as a first node and one word per edge."""
    unitig_type = pa.struct(
        {"start": pa.int64(), "first_node": pa.binary(), "added_words": pa.binary()}
    )

    def build_tiles(*columns):
        source_ids, source_texts, *_, bounds = columns
        ids, tiles, sequences = [], [], []
        sources = (source_ids, source_texts.cast(pa.binary()), bounds)
        for source_id, text, source_bounds in zip(
            *(column.to_pylist() for column in sources)
        ):
            words = text.split()
            for tile, spans in groupby(
                source_bounds, lambda path: path[0] // TILE_EDGES
            ):
                ids.append(source_id)
                tiles.append(tile)
                sequences.append(
                    [_build_unitig_record(words, start, end, k) for start, end in spans]
                )
        return ids, tiles, pa.array(sequences, pa.list_(unitig_type))

    bounds = F.sort_array(F.collect_list(F.array("start", "end")))
    by_source = paths.groupBy(F.col("source_id").alias("doc_id")).agg(bounds)
    schema = (
        "source_id long, tile long, "
        "unitigs array<struct<start:long,first_node:binary,added_words:binary>>"
    )
    decoded_type = "array<struct<start:long,first_node:string,added_words:string>>"
    tiles = flat_map(texts.join(by_source, "doc_id"), build_tiles, schema)
    return tiles.withColumn("unitigs", F.col("unitigs").cast(decoded_type))


def _build_unitig_record(
    words: list[bytes], start: int, end: int, k: int
) -> tuple[int, bytes, bytes]:
    path = words[start : end + k - 1]
    return start, b" ".join(path[: k - 1]), b" ".join(path[k - 1 :])


def _find_verified_windows(
    texts: pa.Array, passages: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of each window found verbatim in that row's passages."""
    passages, passage_offsets = arrays.list_view(passages)
    words = Words(pa.concat_arrays([texts, passages]))
    tokens = words.spellings().dictionary_encode().indices.to_numpy()
    items, starts = words.windows(k)
    rows = np.append(
        np.arange(len(texts)), arrays.parent_indices(np.diff(passage_offsets))
    )[items]
    keys = (
        hash_windows(arrays.mix64(tokens), k)[starts]
        + rows.astype(np.uint64) * arrays.GOLDEN_GAMMA
    )

    # Passages follow the texts, so a run of equal keys ends with a passage window if it has one.
    order = arrays.argsort_hashes(keys)
    offsets = arrays.run_offsets(keys[order])
    candidates = np.empty_like(order)
    candidates[order] = np.repeat(order[offsets[1:] - 1], np.diff(offsets))
    matches = np.flatnonzero((items < len(texts)) & (items[candidates] >= len(texts)))
    text_starts = starts[matches]
    passage_starts = starts[candidates[matches]]
    is_exact_match = np.ones(len(matches), bool)
    for shift in range(k):
        is_exact_match &= tokens[text_starts + shift] == tokens[passage_starts + shift]
    matches = matches[is_exact_match]
    return rows[matches], starts[matches] - words.offsets[rows[matches]]


def _remove_passages(texts: pa.Array, passages: pa.Array, k: int) -> tuple:
    words = Words(texts)
    candidates = np.flatnonzero(passages.is_valid())
    rows, positions = _find_verified_windows(
        texts.take(candidates), passages.take(candidates), k
    )
    window_starts = words.offsets[candidates[rows]] + positions
    rows, starts, ends = arrays.merge_spans(
        candidates[rows], window_starts, window_starts + k
    )

    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_ends = np.minimum(next_word_starts, words.byte_offsets[rows + 1])
    remaining = arrays.remove_spans(
        words.data, words.byte_offsets, words.starts[starts], byte_ends
    )
    row_offsets = words.offsets[rows]
    return (
        pc.if_else(texts.is_valid(), remaining.view(pa.string()), None),
        words.counts,
        np.bincount(rows, ends - starts, len(texts)),
        arrays.build_span_lists(
            rows, starts - row_offsets, ends - row_offsets, len(texts)
        ),
    )
