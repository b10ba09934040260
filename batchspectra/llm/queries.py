"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``pages`` and ``embeddings``, stored as ``NAME.parquet``.
Tokenizer files are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.llm.jaccard_join import similarity_classes
from batchspectra.llm.main_text import extract_main_text
from batchspectra.llm.mixing import Mixture
from batchspectra.llm.quality import fit_quality_model, score_quality
from batchspectra.llm.sentence_pieces import encode_pieces
from batchspectra.llm.substring_dedup import remove_repeated_passages
from batchspectra.llm.suffix_dedup import remove_repeated_bytes
from batchspectra.llm.token_store import write_token_store
from batchspectra.llm.url_filter import RULE_SCHEMA, apply_url_rules
from batchspectra.llm.vector_search import VectorIndex
from batchspectra.sources.frames import create_small_df
from batchspectra.sources.scratch import scratch_folder

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path. TOKENIZER_DIR is local regardless of Spark's file system."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{name}"


def sentencepiece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir))


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    rules = create_small_df(spark, RULE_SCHEMA, URL_RULES)
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove word 13-grams found in an earlier document; return counts and a hash of the result."""
    deduped = remove_repeated_passages(read_table(spark, data_dir, "documents"), k=13)
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", digest)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings repeated in the corpus; return counts and a hash of the result."""
    deduped = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), length=200
    )
    summary_exprs = [
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    ]
    return deduped.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all embeddings for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors)
    queries = vectors.where("vec_id % 20 = 0")
    return index.search(queries, k=20, beam=index.fit_beam(queries, k=20))


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.9 on three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return similarity_classes(docs, shingle_words=3, threshold=0.9)


def token_store(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, fetch them by key, and return offsets and checksums."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    store = write_token_store(
        docs, scratch_folder(spark, "tokens"), tokenizer_path, END_ID
    )
    fetched = store.fetch(docs, packed=True)
    return fetched.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the trained model."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words to sample from each document, with sources weighted 5, 2 and 1 in turn."""
    return Mixture(SOURCE_WEIGHTS).plan(read_table(spark, data_dir, "documents"))
