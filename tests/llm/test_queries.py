"""Check each query against a reference on crawl, edge-case (conflicting columns) and empty data."""

import html
import re
from collections import Counter
from itertools import accumulate, cycle
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from batchspectra.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm import brute_force

QUERIES = [
    queries.jaccard_join,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.sentencepiece_encoding,
    queries.html_extraction,
    queries.url_filter,
    queries.nearest_neighbours,
    queries.token_store,
    queries.quality_rules,
    queries.source_mixing,
]


@pytest.fixture(scope="module", autouse=True)
def started(start, corpora):
    for query in QUERIES:
        for corpus in corpora:
            start(query, corpus)


@pytest.fixture(params=["crawl", "odd", "empty"])
def corpus(request) -> str:
    return request.param


@pytest.fixture
def result(start, corpus):
    return lambda query: [
        tuple(row.values()) for row in start(query, corpus).result().to_pylist()
    ]


@pytest.fixture
def docs(stored, corpus) -> list[dict]:
    return stored(corpus, "documents")


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (queries.substring_dedup, brute_force.passage_digests),
        (queries.suffix_array_dedup, brute_force.byte_digests),
        (queries.jaccard_join, brute_force.classes),
    ],
)
def test_deduplication_matches_brute_force(result, docs, query, definition):
    assert sorted(result(query)) == definition(brute_force.texts_by_id(docs))


@pytest.mark.parametrize(
    "query", [queries.url_filter, queries.substring_dedup, queries.jaccard_join]
)
def test_query_matches_reference_sql(start, corpora, corpus, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(
                table, pq.read_table(f"{corpora[corpus]}/{table}.parquet")
            )
        expected = connection.sql(
            getattr(queries_sql, query.__name__.upper())
        ).to_arrow_table()
    assert_same_rows(start(query, corpus).result(), expected)


def test_sentencepiece_ids_match_reference_and_round_trip(result, docs, tokenizer_dir):
    model = SentencePieceProcessor(model_file=str(tokenizer_dir / queries.PIECE_MODEL))
    expected = ((row["doc_id"], tuple(model.encode(row["text"] or ""))) for row in docs)
    rows = result(queries.sentencepiece_encoding)
    assert Counter((doc_id, tuple(ids)) for doc_id, ids, *_ in rows) == Counter(
        expected
    )
    assert all(
        n_tokens == len(ids) and round_trip for _, ids, n_tokens, round_trip in rows
    )


def test_stored_tokens_match_reference_tokenizer(result, docs, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.BYTE_TOKENIZER))
    texts = brute_force.texts_by_id(docs)
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in texts.values()
    ]
    sizes = list(map(len, encoded_docs))
    checksums = (crc32(np.array(ids, "<u4")) for ids in encoded_docs)
    expected = zip(texts, accumulate(sizes, initial=0), sizes, checksums)
    assert sorted(result(queries.token_store)) == list(expected)


def test_html_extraction_returns_article_text(result, stored, corpus):
    def extract_article(page_html: str) -> str:
        blocks = re.sub(r"(?s)^.*<article>|</article>.*", "", page_html).split("<p>")
        word_lists = (
            html.unescape(re.sub("<[^>]*>", "", block)).split() for block in blocks
        )
        return "\n".join(" ".join(words) for words in word_lists if words)

    pages = (
        (p["page_id"], p["url"], extract_article(p["html"] or ""))
        for p in stored(corpus, "pages")
    )
    assert sorted(result(queries.html_extraction)) == sorted(
        (*p, len(p[2])) for p in pages
    )


def test_quality_statistics_match_brute_force(result, docs):
    rows = result(queries.quality_rules)
    expected = (
        (row["doc_id"], *brute_force.base_statistics(row["text"])) for row in docs
    )
    assert Counter(row[:7] for row in rows) == Counter(expected)
    assert all(
        is_kept == (not base_failed and score >= 0.5)
        for *_, base_failed, is_kept, score in rows
    )


def test_mixed_source_size_is_within_half_a_document_of_target(result, docs):
    docs_by_id = brute_force.deduplicate_by_id(docs)
    word_counts = {
        doc_id: len(brute_force.words(row["text"]))
        for doc_id, row in docs_by_id.items()
    }
    source_totals = Counter()
    for doc_id, row in docs_by_id.items():
        source_totals[row["source"]] += word_counts[doc_id]
    sources = sorted(source_totals, key=lambda source: (source is None, source))
    targets = brute_force.targets(source_totals, dict(zip(sources, cycle([5, 2, 1]))))

    rows = sorted(result(queries.source_mixing))
    assert [row[:2] for row in rows] == list(word_counts.items())
    for source, target in targets.items():
        source_rows = [row for row in rows if docs_by_id[row[0]]["source"] == source]
        _, doc_sizes, source_sizes, actual_targets, sampled_sizes, _, n_copies = map(
            np.array, zip(*source_rows)
        )
        assert set(source_sizes) == {source_totals[source]}
        np.testing.assert_allclose(actual_targets, target)
        assert list(sampled_sizes) == list(doc_sizes * n_copies.clip(0, 3))
        assert abs(sampled_sizes.sum() - target) <= doc_sizes.max() / 2 + 1e-6


def test_neighbours_have_exact_scores_and_high_recall(result, stored, corpus):
    actual = sorted(result(queries.nearest_neighbours))
    all_neighbours = brute_force.nearest(stored(corpus, "embeddings"), k=10**6)
    scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in all_neighbours
    }
    expected = [row for row in all_neighbours if row[1] <= 20]
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == scores[query_id, vec_id] for query_id, _, vec_id, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert len(
        {row[::2] for row in actual} & {row[::2] for row in expected}
    ) >= 0.97 * len(expected)
