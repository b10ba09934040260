"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

The join uses pivot-based metric partitioning (see ``metric_join``). Pivots cannot separate
unrelated documents, which are all at a distance of about 1 from every pivot, so three lossless
steps build the initial regions for the recursion:

1. Deduplicate documents with identical shingle sets, using the smallest id as the representative.
2. Prune documents with too many unshared shingles to reach the threshold with any other document.
3. Apply prefix filtering: similar documents must share one of their rarest shingles. Each such
   shingle is assigned to a hub, the smallest document id in its posting list. A hub's region is
   the union of the posting lists assigned to it.

Shingles are represented by 64-bit hashes. The probability that a collision changes the overlap of
two 1,000-word documents is about 1e-13.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchspectra.llm import arrays
from batchspectra.llm.buckets import Buckets
from batchspectra.llm.components import find_connected_components
from batchspectra.llm.corpus import Corpus
from batchspectra.llm.metric_join import MetricJoin
from batchspectra.llm.phases import run_phases
from batchspectra.llm.tasks import map_rows
from batchspectra.llm.words import Words, hash_windows
from batchspectra.sources.scratch import stage

TARGET_TASK_LOAD = 1_000_000


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = TARGET_TASK_LOAD,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components of the similarity graph.

    A document's shingle set is its distinct n-grams of ``shingle_words`` words, after ASCII
    lowercasing; a shorter document forms a single shingle. Two documents match if the Jaccard
    similarity of their sets is at least ``threshold``. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in the component) and ``representative_id`` (the smallest id
    with an identical set). ``task_load`` limits memory per task and does not affect the result.

    A text that is null or has no words has an empty set and matches nothing. Texts are never
    truncated. Rows with null ids are dropped, and duplicate ids keep the greatest text. Empty
    input produces an empty result.
    """
    search = _SimilaritySearch(Corpus.of(docs), shingle_words, threshold, task_load)

    def assign_components() -> DataFrame:
        representatives = search.copies()
        roots = find_connected_components(search.links(representatives, spanning=True))
        df = representatives.join(
            roots.toDF("representative_id", "root"), "representative_id", "left"
        )
        component = F.coalesce("root", "representative_id").alias("component_id")
        return df.select("doc_id", "n_shingles", component, "representative_id")

    return run_phases(docs.sparkSession, assign_components)


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    task_load: int = TARGET_TASK_LOAD,
) -> DataFrame:
    """Return each similar pair of distinct sets once: ``doc_id < other_id, n_shared, n_united``.

    The ids are the representatives from ``similarity_classes``, and edge cases are handled the
    same way. A cluster of n near-duplicates has up to n * n / 2 pairs, so prefer
    ``similarity_classes`` for deduplication.
    """
    search = _SimilaritySearch(Corpus.of(docs), shingle_words, threshold, task_load)

    def find_pairs() -> DataFrame:
        id_cols = "doc_id", "other_id"
        ordered_ids = {"doc_id": F.least(*id_cols), "other_id": F.greatest(*id_cols)}
        return (
            search.links(search.copies(), spanning=False)
            .withColumns(ordered_ids)
            .distinct()
        )

    return run_phases(docs.sparkSession, find_pairs)


class _SimilaritySearch:
    def __init__(
        self, corpus: Corpus, shingle_words: int, threshold: float, task_load: int
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )
        self.corpus = corpus
        self.shingle_words = shingle_words
        self.task_load = task_load
        self.threshold = Fraction(threshold).limit_denominator(1_000_000)

    def copies(self) -> DataFrame:
        """Return ``doc_id, n_shingles, representative_id`` for every document."""
        compute_digests = partial(_compute_set_digests, size=self.shingle_words)
        schema = "n_shingles long, digest binary"
        digests = stage(
            map_rows(
                self.corpus.texts,
                ["doc_id", "text"],
                compute_digests,
                schema,
                ["doc_id"],
            )
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        )
        df = digests.join(stage(groups.where("n > 1")), "digest", "left")
        representative = F.coalesce("first", "doc_id").alias("representative_id")
        return stage(df.select("doc_id", "n_shingles", representative))

    def links(self, representatives: DataFrame, spanning: bool) -> DataFrame:
        """Return the similarity graph's edges between representatives."""
        texts = self.corpus.texts.join(
            stage(self._not_isolated(representatives)), "doc_id", "left_semi"
        )
        build_sets = partial(_build_shingle_sets, size=self.shingle_words)
        shingle_sets = stage(
            map_rows(texts, ["text"], build_sets, "shingles array<long>", ["doc_id"])
        )
        join = MetricJoin(
            shingle_sets,
            self.threshold,
            spanning,
            self.task_load,
            self.corpus.n_partitions,
        )
        return join.links(stage(self._hub_regions(shingle_sets)))

    def _not_isolated(self, representatives: DataFrame) -> DataFrame:
        """Return representatives that share enough shingles with the corpus to possibly match."""
        by_shingle = Buckets(self.corpus, "u4", "i8", thin=_limit_shingle_postings)
        by_document = Buckets(self.corpus, "i8", "u4")
        emit_postings = partial(_emit_shingle_postings, size=self.shingle_words)
        postings = by_shingle.fill(self.corpus.texts, emit_postings)
        partial_counts = by_shingle.reduce(
            postings,
            lambda *records: by_document.pack(*_count_unshared_shingles(*records)),
            by_document.fields,
        )
        unshared_counts = by_document.reduce(
            partial_counts, _sum_counts_by_doc, "doc_id long, n_private long"
        )
        df = representatives.where("doc_id = representative_id AND n_shingles > 0")
        df = df.join(unshared_counts, "doc_id", "left").fillna({"n_private": 0})
        numerator, denominator = self.threshold.as_integer_ratio()
        has_min_overlap = (
            f"(n_shingles - n_private) * {denominator} >= n_shingles * {numerator}"
        )
        return df.where(has_min_overlap).select("doc_id")

    def _hub_regions(self, shingle_sets: DataFrame) -> DataFrame:
        """Return ``region, doc_id, n_shingles, typicality`` so every similar pair shares a region.

        With each set sorted rarest first, a pair's overlap is at most the length of the suffix
        starting at its first common shingle. That length must reach both ``threshold`` times the
        set size and the overlap required with the smallest other set containing that shingle.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = shingle_sets.selectExpr(
            "doc_id", "bigint(size(shingles)) AS n_shingles", "shingles"
        )
        postings = postings.selectExpr(
            "doc_id", "n_shingles", "explode(shingles) AS shingle"
        )
        frequencies = stage(postings.groupBy("shingle").count().where("count > 1"))
        suffix_length = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
        )
        ranked = postings.join(frequencies, "shingle").withColumn(
            "n_left", suffix_length.cast("long")
        )
        prefixes = stage(
            ranked.where(f"n_left * {denominator} >= n_shingles * {numerator}")
        )

        hubs = prefixes.groupBy("shingle").agg(
            F.min("doc_id").alias("region"), F.min("n_shingles").alias("smallest")
        )
        members = prefixes.join(stage(hubs), "shingle")
        members = members.where(
            f"n_left * {numerator + denominator} >= (n_shingles + smallest) * {numerator}"
        )
        # The document with the most frequent prefix shingles is closest to its region's centre.
        typicality = F.sum("count").alias("typicality")
        return members.groupBy("region", "doc_id", "n_shingles").agg(typicality)


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes as a flat array with per-text offsets."""
    words = Words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than the shingle size still yields one full window.
    padded_offsets = words.offsets + np.arange(len(texts) + 1) * (size - 1)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[arrays.ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    n_windows = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    hashes = hash_windows(padded, size)[arrays.ranges(padded_offsets[:-1], n_windows)]

    order = arrays.argsort_hashes(hashes)
    row_indices = arrays.parent_indices(n_windows)[order]
    is_duplicate = ~arrays.run_start_mask(hashes[order], row_indices)
    n_distinct = n_windows - np.bincount(
        row_indices[is_duplicate], minlength=len(texts)
    )
    return np.delete(hashes, order[is_duplicate]), arrays.lengths_to_offsets(n_distinct)


def _build_shingle_sets(texts: pa.Array, size: int) -> tuple[pa.Array]:
    hashes, offsets = _hash_shingles(texts, size)
    return (arrays.list_array(hashes.view(np.int64), offsets),)


def _compute_set_digests(
    doc_ids: pa.Array, texts: pa.Array, size: int
) -> tuple[np.ndarray, pa.Array]:
    """Return each shingle set's size and 128-bit digest. Each empty set gets a unique digest."""
    hashes, offsets = _hash_shingles(texts, size)
    sizes = np.diff(offsets)
    digests = np.column_stack(
        [arrays.sums(part, offsets) for part in (hashes, arrays.mix64(hashes))]
    )
    digests[sizes == 0, 0] = doc_ids.to_numpy()[sizes == 0]
    return sizes, arrays.binary_array(digests.ravel(), 2 * np.arange(len(texts) + 1))


def _emit_shingle_postings(
    doc_ids: np.ndarray, texts: pa.Array, size: int
) -> tuple[np.ndarray, ...]:
    """Emit at most two postings per shingle from a slice, enough to show that it is shared.

    A 32-bit fingerprint is sufficient: a collision only keeps an extra candidate document.
    """
    hashes, offsets = _hash_shingles(texts, size)
    excess_indices = _find_excess_occurrences(hashes)
    hashes = np.delete(hashes, excess_indices)
    return (
        hashes,
        hashes >> 32,
        np.delete(np.repeat(doc_ids, np.diff(offsets)), excess_indices),
    )


def _limit_shingle_postings(buckets, fingerprints, doc_ids) -> tuple[np.ndarray, ...]:
    """Keep at most two postings per shingle across slices."""
    excess_indices = _find_excess_occurrences(
        fingerprints.astype(np.uint64) << 32 | buckets
    )
    return tuple(
        np.delete(column, excess_indices) for column in (buckets, fingerprints, doc_ids)
    )


def _find_excess_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the indices of each hash's third and later occurrences."""
    order = arrays.argsort_hashes(hashes)
    sorted_hashes = hashes[order]
    return order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]


def _count_unshared_shingles(
    fingerprints: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count the shingles in a bucket that are unique to each document, keyed by document id."""
    order = arrays.argsort_hashes(fingerprints.astype(np.uint64) << 32)
    offsets = arrays.run_offsets(fingerprints[order])
    doc_ids, counts = np.unique_counts(
        doc_ids[order[offsets[:-1][np.diff(offsets) == 1]]]
    )
    return arrays.mix64(doc_ids), doc_ids, counts


def _sum_counts_by_doc(
    doc_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    doc_ids, inverse_indices = np.unique_inverse(doc_ids)
    return doc_ids, np.bincount(inverse_indices, counts).astype(np.int64)
