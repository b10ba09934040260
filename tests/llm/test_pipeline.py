"""Tests that each corpus pipeline stage correctly transforms the previous stage's output."""

from collections import Counter
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from batchspectra.llm.phases import PHASE_SETTINGS, run_phases
from batchspectra.llm.queries import PIECE_MODEL
from batchspectra.sources.scratch import stage
from tests.compare import collect_sorted_rows
from tests.llm import brute_force


@pytest.fixture(scope="module")
def histories(spark, corpora, pool, start):
    """Map each corpus to a future of its input documents followed by each stage's output."""

    def collect_stage_outputs(data_dir: str) -> list:
        stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
        for _, transform in corpus_pipeline.STAGES:
            stage_dfs.append(stage(transform(spark, stage_dfs[-1], data_dir)))
        return [df.toArrow() for df in stage_dfs]

    start(corpus_pipeline.run, "crawl")
    return {
        corpus: pool.submit(collect_stage_outputs, data_dir)
        for corpus, data_dir in corpora.items()
    }


@pytest.mark.parametrize("corpus", ["crawl", "odd", "empty"])
def test_each_stage_produces_expected_output(histories, tokenizer_dir, corpus):
    tables = histories[corpus].result()
    assert all(table.schema.names == tables[0].schema.names for table in tables[:-1])
    assert all(table.schema.types == tables[0].schema.types for table in tables[:-1])
    raw, filtered, doc_deduped, passage_deduped, mixed, encoded = (
        table.to_pylist() for table in tables
    )

    valid_rows = [
        row for row in raw if not brute_force.base_statistics(row["text"])[-1]
    ]
    assert all(row in valid_rows for row in filtered)
    assert len(filtered) >= 0.9 * len(valid_rows)

    roots = {
        root
        for _, _, root, _ in brute_force.classes(
            brute_force.texts_by_id(filtered), 5, "0.8"
        )
    }
    assert sorted(row["doc_id"] for row in doc_deduped) == sorted(roots)
    assert all(row in filtered for row in doc_deduped)

    expected_words = brute_force.remove_repeated_passages(
        brute_force.texts_by_id(doc_deduped)
    )
    texts = brute_force.texts_by_id(passage_deduped)
    assert {doc_id: brute_force.words(text) for doc_id, text in texts.items()} == {
        doc_id: words for doc_id, words in expected_words.items() if words
    }
    assert all(row["n_chars"] == len(row["text"]) for row in passage_deduped)
    assert all(
        row.get("n_words", "extra") == row.get("kept", "extra") == "extra"
        for row in mixed
    )

    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert all(row in passage_deduped for row in mixed)
    assert not passage_deduped or (
        1 < max(copy_counts.values()) <= 3 and len(copy_counts) < len(passage_deduped)
    )

    model = SentencePieceProcessor(model_file=str(tokenizer_dir / PIECE_MODEL))
    assert Counter(row["doc_id"] for row in encoded) == copy_counts
    assert all(model.decode(row["ids"]) == texts[row["doc_id"]] for row in encoded)


def test_full_run_matches_stages_applied_sequentially(histories, start):
    pipeline_output = start(corpus_pipeline.run, "crawl").result()
    assert pipeline_output.sort_by("doc_id") == histories["crawl"].result()[-1].sort_by(
        "doc_id"
    )


def test_failed_run_resumes_after_last_completed_stage(
    spark, corpora, tmp_path, monkeypatch
):
    calls = []

    def filter_even_ids(spark, docs_df, data_dir):
        calls.append("even")
        return docs_df.where("doc_id % 2 = 0")

    def fail_once(spark, docs_df, data_dir):
        calls.append("small")
        is_first_attempt = calls.count("small") == 1
        return docs_df.where(
            "assert_true(doc_id < 0) IS NULL" if is_first_attempt else "doc_id < 5"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("small", fail_once)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, corpora["crawl"], str(tmp_path))
    for _ in range(2):
        result_df = corpus_pipeline.run(spark, corpora["crawl"], str(tmp_path))
        assert (collect_sorted_rows(result_df, "doc_id"), calls) == (
            [(0,), (2,), (4,)],
            ["even", *["small"] * 2],
        )
    with pytest.raises(ValueError, match="not for"):
        corpus_pipeline.run(spark, corpora["odd"], str(tmp_path))


def test_run_phases_persists_result_and_cleans_up_intermediate_data(spark):
    session, staged_dfs = spark.newSession(), []
    for key in PHASE_SETTINGS:
        session.conf.set(key, "false")

    def job():
        staged_dfs.append(stage(session.range(5).repartition(3)))
        return staged_dfs[0].groupBy().sum("id")

    result_df = run_phases(session, job)
    assert not any(
        Path(uri.removeprefix("file://")).exists() for uri in staged_dfs[0].inputFiles()
    )
    assert collect_sorted_rows(result_df) == [(10,)]
    assert {session.conf.get(key) for key in PHASE_SETTINGS} == {"false"}
