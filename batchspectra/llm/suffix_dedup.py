"""Exact substring deduplication using sharded suffix arrays.

A suffix array only finds duplicates within its shard, so equal strings must be co-located.

1. Each byte window selects an *anchor*, a substring determined only by the window's content (a
   minimizer). Consecutive windows with the same anchor form a *segment*.
2. Equal windows have equal anchors, so segments whose anchor occurs once are filtered out. The
   rest are deduplicated, keeping an occurrence count, and partitioned by anchor.
3. Each shard's suffix array and longest common prefix (LCP) array identify its duplicate windows.
4. A hot anchor with too much text for one shard, such as a line that appears in many documents in
   different contexts, is split by recursing on its segments with longer anchors.
"""

from collections.abc import Sequence
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.llm import arrays
from batchspectra.llm.corpus import Corpus
from batchspectra.llm.phases import run_phases
from batchspectra.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from batchspectra.llm.tasks import flat_map, unique_column_name, map_rows, whole_groups
from batchspectra.sources.scratch import stage

# The anchor never changes in periodic text, so segments are capped at about this many windows.
SEGMENT_WINDOWS = 1024
_WINDOWS_PER_CHUNK = 1 << 15


def remove_repeated_bytes(
    docs_df: DataFrame,
    length: int = 200,
    keep: Sequence[str] = ("doc_id",),
    hot_anchor_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a repeated substring of ``length`` bytes.

    All occurrences are removed, including the first, within or across documents and whether or not
    they overlap. Matches are computed on the input and never cross document boundaries. Returns
    the ``keep`` columns, ``kept`` (binary, since a removal may split a character), ``n_bytes``
    (original size), ``n_removed``, and ``removed`` (maximal removed spans as half-open byte
    ranges). ``hot_anchor_bytes`` bounds task memory and does not affect the result.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped,
    and duplicate ids resolve to the greatest text. Empty input produces no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    corpus = Corpus.of(docs_df, keep)
    anchor_sizes = sorted({max(length // 4, 1), length - length // 8, length})

    def collect_spans_by_document() -> DataFrame:
        texts = corpus.texts.toDF("key", "content")
        spans_df = _find_repeated_spans(
            texts, length, anchor_sizes, hot_anchor_bytes, corpus.n_partitions
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        return spans_df.groupBy("key").agg(sorted_spans.alias("spans"))

    spans_column = unique_column_name(corpus.rows, "spans")
    spans_df = run_phases(docs_df.sparkSession, collect_spans_by_document).toDF(
        "doc_id", spans_column
    )
    joined_df = corpus.rows.join(spans_df, "doc_id", "left")
    schema = "kept binary, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>"
    return map_rows(
        joined_df, ["text", spans_column], _remove_repeated_spans, schema, keep
    )


def _find_repeated_spans(
    texts: DataFrame,
    length: int,
    anchor_sizes: list[int],
    hot_anchor_bytes: int,
    n_partitions: int,
) -> DataFrame:
    """Return ``key, start, end`` spans whose union covers exactly the repeated windows."""
    anchor_size, *longer_sizes = anchor_sizes
    occurrences_df = stage(_segments_with_shared_anchor(texts, length, anchor_size))
    segments_df = occurrences_df.groupBy("anchor", "digest", "content").agg(
        F.count("*").alias("n_copies")
    )

    hot_span_dfs = []
    if longer_sizes:
        sizes_df = (
            occurrences_df.select("anchor", "digest", "size")
            .distinct()
            .groupBy("anchor")
            .sum("size")
        )
        hot_anchors_df = stage(
            sizes_df.where(F.col("sum(size)") > hot_anchor_bytes).select("anchor")
        )
        if not hot_anchors_df.isEmpty():
            hot_df = stage(segments_df.join(hot_anchors_df, "anchor", "left_semi"))
            segments_df = segments_df.join(hot_anchors_df, "anchor", "left_anti")
            # Two copies are enough to mark an entire segment as repeated.
            copies_df = hot_df.unionByName(hot_df.where("n_copies > 1")).selectExpr(
                "digest key", "content"
            )
            hot_span_dfs.append(
                _find_repeated_spans(
                    copies_df, length, longer_sizes, hot_anchor_bytes, n_partitions
                )
            )

    shards_df = segments_df.repartition(n_partitions, "anchor").sortWithinPartitions(
        "anchor"
    )
    search = partial(_search_shard, length=length)
    batch_by_anchor = partial(whole_groups, key="anchor")
    spans_df = flat_map(
        shards_df, search, "digest binary, start long, end long", batch_by_anchor
    )
    for hot_spans_df in hot_span_dfs:
        spans_df = spans_df.union(hot_spans_df)
    joined_df = occurrences_df.select("digest", "key", "origin").join(
        spans_df, "digest"
    )
    return joined_df.selectExpr("key", "origin + start AS start", "origin + end AS end")


def _segments_with_shared_anchor(
    texts: DataFrame, length: int, anchor_size: int
) -> DataFrame:
    """Return location, bytes and digest of segments whose anchor is selected at 2+ positions."""
    location_schema = (
        f"key {dict(texts.dtypes)['key']}, anchor long, origin long, size long"
    )
    split_segments = partial(
        _split_into_segments, length=length, anchor_size=anchor_size
    )
    segments_df = stage(
        flat_map(texts, split_segments, f"{location_schema}, n_picks long")
    )
    anchor_counts_df = segments_df.groupBy("anchor").agg(
        F.sum("n_picks").alias("n_picks")
    )
    shared_df = segments_df.join(
        stage(anchor_counts_df.where("n_picks > 1")), "anchor", "left_semi"
    )
    sorted_segments = F.sort_array(F.collect_list(F.struct("origin", "size", "anchor")))
    candidates_df = texts.join(shared_df.groupBy("key").agg(sorted_segments), "key")
    return flat_map(
        candidates_df,
        _read_segments,
        f"{location_schema}, content binary, digest binary",
    )


def _find_anchor_runs(
    data: np.ndarray, length: int, anchor_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor position of each run of windows sharing an anchor position.

    Each window selects the position whose leading bytes have the minimum hash, leftmost on ties.
    """
    words = arrays.sliding_uint64_view(data)
    n_candidates = length - anchor_size + 1
    n_windows = len(data) - length + 1
    run_starts = [np.zeros(0, np.int64)]
    anchor_starts = [np.zeros(0, np.int64)]
    for chunk_start in range(0, n_windows, _WINDOWS_PER_CHUNK):
        chunk_end = min(chunk_start + _WINDOWS_PER_CHUNK, n_windows) + n_candidates - 1
        hashes = (
            words[chunk_start:chunk_end] & arrays.BYTE_MASKS[min(anchor_size, 8)]
        ) * arrays.GOLDEN_GAMMA
        minimizers = (hashes & ~arrays.BYTE_MASKS[4]) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        changes = np.flatnonzero(arrays.run_start_mask(minimizers))
        run_starts.append(chunk_start + changes)
        anchor_starts.append(
            chunk_start + (minimizers[changes] & arrays.BYTE_MASKS[4]).view(np.int64)
        )
    run_starts = np.concatenate(run_starts)
    anchor_starts = np.concatenate(anchor_starts)
    is_new_run = arrays.run_start_mask(anchor_starts)
    return run_starts[is_new_run], anchor_starts[is_new_run]


def _split_into_segments(
    keys: pa.Array, texts: pa.Array, length: int, anchor_size: int
) -> tuple:
    data, offsets = arrays.byte_view(texts)
    run_starts, anchor_starts = _find_anchor_runs(data, length, anchor_size)

    # Runs were computed over the concatenated texts, so drop windows that cross a text boundary.
    window_ends = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    boundaries = np.sort(np.concatenate([run_starts, offsets, window_ends]))
    boundaries = boundaries[arrays.run_start_mask(boundaries)]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchor_starts = anchor_starts[np.searchsorted(run_starts, starts, "right") - 1]

    anchors = arrays.hash_spans(data, anchor_starts, anchor_starts + anchor_size).view(
        np.int64
    )
    local_starts = starts - offsets[rows]
    segment_offsets = arrays.run_offsets(rows, anchors, local_starts // SEGMENT_WINDOWS)
    first = segment_offsets[:-1]
    last = segment_offsets[1:] - 1
    sizes = ends[last] - starts[first] + length - 1
    return (
        keys.take(rows[first]),
        anchors[first],
        local_starts[first],
        sizes,
        np.diff(segment_offsets),
    )


def _read_segments(keys: pa.Array, texts: pa.Array, segments: pa.Array) -> tuple:
    data, offsets = arrays.byte_view(texts)
    segments, segment_offsets = arrays.list_view(segments)
    local_starts, sizes, anchors = (field.to_numpy() for field in segments.flatten())
    rows = arrays.parent_indices(np.diff(segment_offsets))
    data, starts = data.tobytes(), offsets[rows] + local_starts
    contents = [
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    digests = [sha256(content).digest()[:16] for content in contents]
    return keys.take(rows), anchors, local_starts, sizes, contents, digests


def _search_shard(_anchors, digests, contents, n_copies, length: int) -> tuple:
    """Return the spans covered by repeated windows in a shard's segments."""
    data, offsets = arrays.byte_view(contents)
    suffixes = build_suffix_array(data)
    is_group_start = compute_permuted_lcp(data, suffixes)[suffixes] < length
    group_offsets = np.append(np.flatnonzero(is_group_start), len(data))

    # Count a suffix once per copy of its segment, or not at all if its window overruns the segment.
    weights = np.repeat(
        np.minimum(n_copies.to_numpy(), 2).astype(np.int8), np.diff(offsets)
    )
    weights[
        arrays.ranges(offsets[1:] - length + 1, np.full(len(contents), length - 1))
    ] = 0
    weights = weights[suffixes]
    is_repeated = np.repeat(
        arrays.sums(weights, group_offsets) > 1, np.diff(group_offsets)
    ) & (weights > 0)

    starts = np.sort(suffixes[is_repeated])
    rows = arrays.parent_indices(np.diff(np.searchsorted(starts, offsets)))
    rows, starts, ends = arrays.merge_spans(rows, starts, starts + length)
    return digests.take(rows), starts - offsets[rows], ends - offsets[rows]


def _remove_repeated_spans(texts: pa.Array, spans: pa.Array) -> tuple:
    data, offsets = arrays.byte_view(texts)
    spans, span_offsets = arrays.list_view(spans)
    rows = arrays.parent_indices(np.diff(span_offsets))
    starts, ends = (offsets[rows] + bound.to_numpy() for bound in spans.flatten())
    rows, starts, ends = arrays.merge_spans(rows, starts, ends)
    return (
        arrays.remove_spans(data, offsets, starts, ends),
        np.diff(offsets),
        np.bincount(rows, ends - starts, len(texts)),
        arrays.build_span_lists(
            rows, starts - offsets[rows], ends - offsets[rows], len(texts)
        ),
    )
