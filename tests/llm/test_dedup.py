"""Tests for the three dedup methods, on synthetic texts that force hot-key and recursive paths."""

import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from batchspectra.llm import substring_dedup, suffix_dedup, voronoi
from batchspectra.llm.components import find_connected_components
from batchspectra.llm.corpus import Corpus
from batchspectra.llm.jaccard_join import similar_pairs, similarity_classes
from batchspectra.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.made_up import apply_random_edits, make_df, random_words


def documents(spark, texts: dict[int, str]):
    return make_df(spark, "documents", texts.items()).repartition(3)


def make_shuffled_texts(word_lists, rng: random.Random) -> dict[int, str]:
    return dict(enumerate(map(" ".join, rng.sample(word_lists, len(word_lists)))))


@settings(deadline=None, max_examples=200)
@given(st.lists(st.tuples(st.binary(max_size=6), st.integers(1, 90)), max_size=12))
def test_suffix_array_and_lcp_match_naive_sort(repeats):
    text = b"".join(pattern * count for pattern, count in repeats)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[offset:] for offset in suffix_array]
    assert suffixes == sorted(text[offset:] for offset in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert list(compute_permuted_lcp(data, suffix_array)[suffix_array]) == expected_lcp


def test_induced_sorting_recurses_on_fibonacci_word():
    previous, text = b"a", b"ab"
    while len(text) < 5000:
        previous, text = text, text + previous
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert list(suffix_array) == sorted(
        range(len(text)), key=lambda offset: text[offset:]
    )


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    rng = random.Random(0)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (0, 15, 16, 17, 70_000, 300)]
    segments = suffix_dedup._split_into_segments(
        pa.array(range(6)), pa.array(texts), 16, 4
    )
    anchor_by_window, seen_windows = {}, []
    for doc_id, anchor, offset, size, _ in zip(*map(np.asarray, segments)):
        for window in brute_force.windows(texts[doc_id][offset : offset + size], 16):
            assert anchor_by_window.setdefault(window, anchor) == anchor
            seen_windows.append(window)
    assert seen_windows == [
        window for text in texts for window in brute_force.windows(text, 16)
    ]


@pytest.mark.parametrize(("length", "hot_anchor_bytes"), [(1, 1), (24, 1), (40, 600)])
def test_splitting_hot_anchors_preserves_result(spark, length, hot_anchor_bytes):
    rng = random.Random(length)

    def random_padding() -> str:
        return "".join(rng.choices("aé", k=rng.randint(0, 25)))

    texts = {
        doc_id: f"{random_padding()} a line that all have {random_padding()}"
        for doc_id in range(150)
    }
    texts |= {200: texts[0], 201: "ab" * 3000, 202: "Q"}
    deduped_df = suffix_dedup.remove_repeated_bytes(
        documents(spark, texts), length, hot_anchor_bytes=hot_anchor_bytes
    )
    digests_df = deduped_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(removed)", "sha2(kept, 256)"
    )
    assert collect_sorted_rows(digests_df) == brute_force.byte_digests(texts, length)


@pytest.mark.parametrize("k", [2, 7])
def test_removes_passages_in_highly_branching_graph(spark, k):
    rng = random.Random(k)
    texts = make_shuffled_texts(
        [rng.choices("abc", k=rng.randint(0, 40)) for _ in range(200)], rng
    )
    deduped_df = substring_dedup.remove_repeated_passages(documents(spark, texts), k)
    actual = {
        doc_id: text.split()
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    }
    assert actual == brute_force.remove_repeated_passages(texts, k)


def test_unitigs_end_where_document_enters_or_leaves_path(spark):
    texts = {1: "a b c d e f g h i j", 2: "b c d e f g x", 3: "y e f g h i"}
    edges_df = substring_dedup.find_repeated_edges(
        Corpus.of(documents(spark, texts)), k=3
    )
    walks_df = substring_dedup.find_shared_walks(edges_df)
    assert collect_sorted_rows(walks_df.drop("tile")) == [(2, 1, 1, 5), (3, 1, 4, 7)]
    assert collect_sorted_rows(substring_dedup.unitigs(walks_df)) == [
        (1, 1, 4),
        (1, 4, 5),
        (1, 5, 7),
    ]


def test_passage_removal_preserves_whitespace_and_requested_columns(spark):
    docs_df = make_df(
        spark,
        "documents",
        [(1, "a b c", "x"), (2, " p\n\na  b\tc q\n", "y"), (3, None)],
    )
    docs_df = docs_df.withColumnsRenamed({"lang": "passages", "source": "n_removed"})
    deduped_df = substring_dedup.remove_repeated_passages(
        docs_df, 3, ["doc_id", "passages", "n_removed"]
    )
    assert collect_sorted_rows(deduped_df) == [
        (1, "x", "a b c", 3, 0, []),
        (2, "y", " p\n\nq\n", 5, 3, [{"start": 1, "end": 4}]),
        (3, None, None, 0, 0, []),
    ]


def test_passage_extraction_and_removal_reuse_text_shuffle(spark, capsys):
    docs_df = make_df(spark, "documents", [(1, "a b c", "en"), (2, "a b c d", "en")])
    deduped_df = substring_dedup.remove_repeated_passages(
        stage(docs_df), 3, ["doc_id", "lang"]
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert re.search(r"ReusedExchange \[doc_id#\w+, text#\w+, lang", final_plan)


def test_candidate_passage_from_hash_collision_removes_nothing():
    texts = pa.array(["a b c d", "a b x d"])
    passages = pa.array([["a b x d"], ["a b c d"]])
    assert substring_dedup._remove_passages(texts, passages, k=3)[0] == texts


def test_slice_routes_hot_edge_to_unsalted_bucket_only_once():
    def get_routing_keys(doc_ids):
        texts = pa.array(["a b c"] * len(doc_ids))
        return list(
            substring_dedup._emit_first_occurrences(np.array(doc_ids), texts, 3)[0]
        )

    (unsalted_key,), keys_a, keys_b = (
        get_routing_keys([0]),
        get_routing_keys(range(1000)),
        get_routing_keys(range(1000, 2000)),
    )
    assert (keys_a.count(unsalted_key), set(keys_a) & set(keys_b)) == (
        1,
        {unsalted_key},
    )


@pytest.fixture(scope="module")
def crowded() -> dict[int, str]:
    """Return a large near-duplicate cluster, templated clusters, and tiny-vocabulary texts."""
    rng = random.Random(5)
    original = random_words(rng, 60)
    template = random_words(rng, 40)
    vocabulary = random_words(rng, 12)
    template_variants = [template + random_words(rng, 9) for _ in range(8)]
    word_lists = [
        *(apply_random_edits(rng, original, rng.randint(0, 9)) for _ in range(150)),
        *(
            apply_random_edits(rng, rng.choice(template_variants), rng.randint(0, 4))
            for _ in range(80)
        ),
        *(rng.sample(vocabulary, rng.randint(4, 7)) for _ in range(150)),
    ]
    return make_shuffled_texts(word_lists, rng)


@pytest.fixture(scope="module")
def joined(spark, crowded, pool):
    """Return futures for both similarity joins, limited to about a dozen sets per task."""
    docs_df = documents(spark, crowded)
    joins = (similarity_classes, similar_pairs)
    return [
        pool.submit(
            lambda join=join: collect_sorted_rows(join(docs_df, 1, 0.8, 25_000))
        )
        for join in joins
    ]


def test_similarity_classes_are_exact_when_regions_are_split_and_tiled(crowded, joined):
    assert joined[0].result() == brute_force.classes(crowded, 1, "0.8")


def test_each_pair_is_found_once_when_regions_are_split_and_tiled(crowded, joined):
    distinct_texts = {
        doc_id: crowded[doc_id] for *_, doc_id in brute_force.classes(crowded, 1, "1")
    }
    assert joined[1].result() == brute_force.links(
        brute_force.shingle_sets(distinct_texts, 1), "0.8"
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.9", "1"])
def test_join_region_finds_all_pairs_across_voronoi_cells(threshold):
    rng = random.Random(threshold)
    starts = (rng.randrange(400) for _ in range(400))
    sets = dict(
        enumerate(
            frozenset(range(start, start + rng.randint(30, 45))) for start in starts
        )
    )
    sizes = np.array([len(tokens) for tokens in sets.values()])
    packed_sets = voronoi.Sets(
        np.array([token for tokens in sets.values() for token in tokens]), sizes
    )

    def find_edges(classes):
        batches = voronoi.join_region(packed_sets, Fraction(threshold), classes)
        return [edge for batch in batches for edge in zip(*batch)]

    expected_edges = brute_force.links(sets, threshold)
    spanning_edges = find_edges(np.arange(len(sets)))
    roots = brute_force.components(sets, expected_edges)
    assert sorted(set(find_edges(None))) == expected_edges
    assert brute_force.components(sets, spanning_edges) == roots
    assert len(spanning_edges) == len(sets) - len(set(roots.values()))


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    star = [(500, leaf) for leaf in range(100, 900)]
    edges = [*zip(chain, chain[1:]), *star, (7, 7), (-2, -1), (-1, -2)]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    components_df = find_connected_components(
        create_small_df(spark, "a long, b long", edges)
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
