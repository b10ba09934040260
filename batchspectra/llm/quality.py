"""Document quality filtering using two fixed rules and boosted trees over text statistics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchspectra.llm import arrays
from batchspectra.llm.boosting import BoostedTrees, Boosting
from batchspectra.llm.tasks import map_rows
from batchspectra.llm.words import Words, hash_windows

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# The ASCII characters that each statistic counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}

# Model features as (numerator, denominator, monotonic constraint). With -1, a higher ratio can
# never raise a document's score; with 1 it can never lower it; 0 is unconstrained.
FEATURES = (
    ("n_symbols", "word_chars", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_top_word", "n_words", -1),
    ("n_capitals", "word_chars", -1),
    ("n_digits", "word_chars", -1),
    ("n_exclamations", "n_words", -1),
    ("n_distinct_words", None, 1),
    ("n_distinct_words", "n_words", 0),
    ("n_short_words", "n_words", 0),
    ("n_stops", "n_words", 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
)
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    boosting: Boosting = Boosting(),
) -> BoostedTrees:
    """Fit boosted trees to ``labels`` (``doc_id``, and ``quality``: 1 for good, 0 for bad).

    At most ``max_examples`` labelled documents are sampled by a hash of their ids. Null labels and
    labels without a matching document are ignored, and conflicting labels resolve to the minimum.
    With no training examples the model always scores 0.5, so only the fixed rules reject documents.
    """
    labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .dropna()
    )
    labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def featurize(texts: pa.Array) -> tuple[pa.Array]:
        matrix = build_feature_matrix(compute_document_statistics(texts))
        return (
            arrays.list_array(
                matrix.ravel(), np.arange(len(matrix) + 1) * len(FEATURES)
            ),
        )

    examples = map_rows(
        examples, ["text"], featurize, "features array<double>", ["doc_id", "label"]
    )
    examples = examples.groupBy("doc_id", "label").agg(
        F.max("features").alias("features")
    )
    table = examples.toArrow().sort_by("doc_id")
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    constraints = np.array([constraint for *_, constraint in FEATURES])
    return boosting.fit(features, table["label"].to_numpy() > 0, constraints)


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_score: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, five statistics, ``base_failed``, ``kept`` and model ``score``.

    The statistics are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by 5-grams that occur more than once in the text. A document fails the base rules
    if it has fewer than 10 words or more than 20% of them are repeated. ``kept`` is true if it
    passes the base rules and scores at least ``min_score``.

    Each row is scored independently on its full text without a shuffle, so duplicate rows and null
    ids pass through. A null text has no words and fails. Empty input produces an empty result.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        statistics = compute_document_statistics(texts)
        n_words = statistics["n_words"]
        n_repeated = statistics["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        scores = model.probabilities(build_feature_matrix(statistics))
        return (
            *map(statistics.get, REPORTED_STATISTICS),
            failed,
            ~failed & (scores >= min_score),
            scores,
        )

    count_fields = ", ".join(f"{name} long" for name in REPORTED_STATISTICS)
    schema = f"{count_fields}, base_failed boolean, kept boolean, score double"
    return map_rows(docs, ["text"], score_batch, schema, keep)


def build_feature_matrix(statistics: dict[str, np.ndarray]) -> np.ndarray:
    """Return a matrix with one row per document and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            statistics[num] / np.maximum(statistics.get(denom, 1), 1)
            for num, denom, _ in FEATURES
        ]
    )


def compute_document_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-document counts used by the base rules and model features."""
    words = Words(texts)
    lengths = words.ends - words.starts
    hashes = words.hashes()
    n_continuation_bytes = arrays.counts(words.data & 0xC0 == 0x80, words.byte_offsets)
    return {
        "n_words": words.counts,
        "word_chars": arrays.sums(lengths, words.offsets) - n_continuation_bytes,
        "n_short_words": arrays.counts(lengths <= 3, words.offsets),
        "n_repeat_words": _count_repeated_words(words, hashes),
        **_character_counts(words),
        **_vocabulary_counts(words, hashes),
        **_line_counts(words),
    }


def _group_by_hash(
    hashes: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group items by row and hash, returning the sort indices and group offsets."""
    keys = hashes + rows.astype(np.uint64) * arrays.GOLDEN_GAMMA
    order = arrays.argsort_hashes(keys)
    return order, arrays.run_offsets(keys[order])


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    class_lookup = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES.values(), 1):
        class_lookup[list(chars)] = class_id
    classes = np.frombuffer(words.data.tobytes().translate(class_lookup), np.uint8)
    return {
        name: arrays.counts(classes == class_id, words.byte_offsets)
        for class_id, name in enumerate(CHARACTER_CLASSES, 1)
    }


def _vocabulary_counts(words: Words, hashes: np.ndarray) -> dict[str, np.ndarray]:
    rows = arrays.parent_indices(words.counts)
    order, offsets = _group_by_hash(hashes, rows)
    rows = rows[order[offsets[:-1]]]
    n_top_word = np.zeros_like(words.counts)
    np.maximum.at(n_top_word, rows, np.diff(offsets))
    n_distinct = np.bincount(rows, minlength=len(words.counts))
    return {"n_distinct_words": n_distinct, "n_top_word": n_top_word}


def _count_repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    rows, window_starts = words.windows(REPEAT_WINDOW)
    order, offsets = _group_by_hash(
        hash_windows(hashes, REPEAT_WINDOW)[window_starts], rows
    )
    group_sizes = np.diff(offsets)
    repeated_starts = window_starts[order[np.repeat(group_sizes > 1, group_sizes)]]
    is_covered = np.zeros(len(hashes), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[repeated_starts + shift] = True
    return arrays.counts(is_covered, words.offsets)


def _line_counts(words: Words) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(words.data == 0x0A)
    starts = np.sort(np.concatenate([words.byte_offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, words.byte_offsets[1:]]))
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    n_lines = np.diff(np.searchsorted(starts, words.byte_offsets))
    rows = arrays.parent_indices(n_lines)
    order, offsets = _group_by_hash(arrays.hash_spans(words.data, starts, ends), rows)
    n_distinct = np.bincount(rows[order[offsets[:-1]]], minlength=len(n_lines))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
