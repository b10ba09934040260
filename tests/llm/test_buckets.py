"""Tests that force the two-hop shuffle, meant for very large corpora, on small synthetic data."""

import random
from functools import partial

import numpy as np
import pytest

from batchspectra.llm import arrays, buckets, jaccard_join, substring_dedup, tasks
from batchspectra.llm.corpus import Corpus, ensure_deterministic_order
from batchspectra.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import make_df


@pytest.fixture
def two_hops(monkeypatch):
    """Force a two-hop shuffle with hundreds of buckets and slices, a few documents per slice."""
    monkeypatch.setattr(buckets, "TEXT_BYTES_PER_BUCKET", 400)
    monkeypatch.setattr(buckets, "MAX_DIRECT_BUCKETS", 4)
    flat_map_small_slices = partial(
        tasks.flat_map, cut=partial(tasks.slices, limit=500)
    )
    monkeypatch.setattr(buckets, "flat_map", flat_map_small_slices)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    """Return texts that share a common passage, plus near-duplicates of some of them."""
    rng = random.Random(0)

    def random_text(n_words: int) -> str:
        return " ".join(f"w{rng.randrange(500)}" for _ in range(n_words))

    originals = [
        f"{random_text(rng.randrange(60))} a passage of all {random_text(3)}"
        for _ in range(300)
    ]
    all_texts = (
        originals + [f"{text} {random_text(1)}" for text in originals[:40] * 2] + [""]
    )
    return dict(zip(rng.sample(range(-200, 200), len(all_texts)), all_texts))


def test_two_hop_substring_dedup_matches_brute_force(spark, two_hops, texts):
    docs_df = make_df(spark, "documents", texts.items())
    deduped_df = substring_dedup.remove_repeated_passages(docs_df, k=3)
    actual = {
        doc_id: text.split()
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    }
    assert actual == brute_force.remove_repeated_passages(
        dict(sorted(texts.items())), 3
    )


def test_two_hop_jaccard_join_matches_brute_force(spark, two_hops, texts):
    classes_df = jaccard_join.similarity_classes(
        make_df(spark, "documents", texts.items()), 3, 0.8
    )
    assert collect_sorted_rows(classes_df) == brute_force.classes(
        dict(sorted(texts.items())), 3, "0.8"
    )


@pytest.mark.parametrize(
    ("emit", "thin", "dtypes"),
    [
        (
            substring_dedup._emit_first_occurrences,
            substring_dedup._salt_across_slices,
            "u8 i8 u2 u2",
        ),
        (
            jaccard_join._emit_shingle_postings,
            jaccard_join._limit_shingle_postings,
            "u4 i8",
        ),
    ],
)
def test_skew_mitigation_shrinks_hot_key_shared_by_all_slices(
    spark, two_hops, texts, emit, thin, dtypes
):
    corpus = Corpus.of(make_df(spark, "documents", texts.items()))

    def get_max_group_size(reduce_skew) -> int:
        shuffle = buckets.Buckets(corpus, *dtypes.split(), thin=reduce_skew)
        packed_df = shuffle.fill(
            corpus.texts, lambda doc_ids, slice_texts: emit(doc_ids, slice_texts, 4)
        )
        sizes_df = shuffle.reduce(
            packed_df, lambda keys, *_: [np.unique_counts(keys).counts], "n long"
        )
        return max(collect_sorted_rows(sizes_df))[0]

    assert get_max_group_size(thin) < get_max_group_size(None) / 3


def test_slice_packs_dozens_of_records_per_row_for_100_tb_corpus(spark):
    shuffle = buckets.Buckets(Corpus(spark.range(0), 0, 100 << 40), "u8")
    routing_keys = arrays.mix64(np.arange(tasks.SLICE_BYTES // 6))
    relay_ids, *_ = shuffle.pack(routing_keys, routing_keys)
    assert shuffle.count > 50 * len(routing_keys) and len(routing_keys) > 50 * len(
        relay_ids
    )


def test_ensure_deterministic_order_stages_only_shuffled_input(spark):
    scan_df = stage(spark.range(9)).where("id > 2")
    assert ensure_deterministic_order(scan_df) is scan_df
    staged_df = ensure_deterministic_order(scan_df.repartition(2))
    assert collect_sorted_rows(staged_df) == collect_sorted_rows(scan_df)
    assert set(staged_df.inputFiles()).isdisjoint(scan_df.inputFiles())
