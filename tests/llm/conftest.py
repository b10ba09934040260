import os
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import made_up


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def corpora(spark, tmp_path_factory, data_root) -> dict[str, str]:
    """Return the data directories of the realistic, edge-case and empty corpora, keyed by name."""
    edge_case_labels = [(0, 1), (0, 0), (1, None), (None, 1), (10**9, 0)]
    edge_case_tables = {
        "documents": made_up.edge_case_documents(),
        "labels": [*edge_case_labels, *((doc_id, 1) for doc_id in range(2, 40))],
        "pages": made_up.edge_case_pages(),
        "embeddings": made_up.edge_case_embeddings(),
    }
    return {
        "crawl": str(data_root / "sf0.01"),
        "odd": made_up.write_tables(
            tmp_path_factory.mktemp("odd-corpus"), **edge_case_tables
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty-corpus")),
    }


@pytest.fixture(scope="session")
def stored(corpora):
    """Return a cached function that reads a corpus table as a list of dicts."""

    @cache
    def read_rows(corpus: str, table_name: str) -> list[dict]:
        return pq.read_table(f"{corpora[corpus]}/{table_name}.parquet").to_pylist()

    return read_rows


@pytest.fixture(scope="session")
def start(spark, corpora, pool):
    """Return a function that submits a query once per corpus and returns an Arrow table future."""
    return cache(
        lambda query, corpus: pool.submit(
            lambda: query(spark, corpora[corpus]).toArrow()
        )
    )
