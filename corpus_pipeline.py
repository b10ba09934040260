"""Pipeline from raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents`` and ``labels`` tables. Every stage except the last preserves its input columns.

The first stage drops null and empty texts. The second drops rows with a null ``doc_id`` and
deduplicates by ``doc_id``, keeping the row with the greatest text. Nulls in other columns and extra
columns of any name pass through, texts are never truncated, and empty input gives empty output.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchspectra.llm.corpus import deduplicate_documents
from batchspectra.llm.jaccard_join import similarity_classes
from batchspectra.llm.mixing import Mixture
from batchspectra.llm.quality import fit_quality_model, score_quality
from batchspectra.llm.queries import (
    PIECE_MODEL,
    SOURCE_WEIGHTS,
    read_table,
    resolve_tokenizer_path,
)
from batchspectra.llm.sentence_pieces import encode_pieces
from batchspectra.llm.substring_dedup import remove_repeated_passages
from batchspectra.llm.tasks import named
from batchspectra.sources.files import Location
from batchspectra.sources.scratch import scratch_folder, stage, transient_scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the heuristic rules and a quality model trained on the labels."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    renamed_df = _with_neutral_names(docs)
    scored_df = score_quality(renamed_df, model, keep=renamed_df.columns)
    return scored_df.where("kept").select(renamed_df.columns).toDF(*docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    clusters_df = similarity_classes(docs, shingle_words=5, threshold=0.8)
    # Materialize the ids so that Spark has accurate size statistics to choose a join strategy.
    duplicate_ids_df = stage(
        clusters_df.where("doc_id != component_id").select("doc_id")
    )
    deduped_df = deduplicate_documents(docs, docs.columns).join(
        duplicate_ids_df, "doc_id", "left_anti"
    )
    return deduped_df.select(*map(named, docs.columns))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, dropping documents that this empties."""
    renamed_df = _with_neutral_names(docs)
    deduped_df = remove_repeated_passages(renamed_df, k=13, keep=renamed_df.columns)
    deduped_df = (
        deduped_df.where("n_removed = 0 OR n_removed < n_words")
        .select(renamed_df.columns)
        .toDF(*docs.columns)
    )
    if "n_chars" in docs.columns:
        return deduped_df.withColumn("n_chars", F.length("text").cast("long"))
    return deduped_df


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to source weights that cycle through 5, 2 and 1. Copies keep their id."""
    return Mixture(SOURCE_WEIGHTS).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of SentencePiece token ids per input row, including upsampled copies."""
    return encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL), keep=["doc_id", "source"]
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read.

    Outputs are stored in ``work_dir`` (a new scratch directory by default), each with a manifest
    written on completion. Given the directory of an interrupted run, the pipeline resumes after the
    last manifest. Raises ``ValueError`` if the outputs were built from a different input path.
    """
    work_root = Location(spark, work_dir or scratch_folder(spark, "pipeline"))
    input_path = Location(spark, f"{sf_dir}/documents.parquet").qualified_uri()
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        manifest_file = work_root / f"{stage_name}.json"
        if not manifest_file.exists():
            # Use a unique directory per attempt so that partial output never blocks a retry.
            attempt_dir = f"{stage_name}-{uuid.uuid4().hex}"
            with transient_scratch(spark):
                transform(spark, docs, sf_dir).write.parquet(
                    (work_root / attempt_dir).uri
                )
            temp_file = work_root / attempt_dir / "_receipt"
            temp_file.write_text(
                json.dumps({"input": input_path, "output": attempt_dir})
            )
            temp_file.move_to(manifest_file)
        manifest = json.loads(manifest_file.read_text())
        if manifest["input"] != input_path:
            raise ValueError(
                f"{manifest_file.uri} is for {manifest['input']}, not for {input_path}"
            )
        input_path = manifest["output"]
        docs = spark.read.parquet((work_root / input_path).uri)
    return docs


def _with_neutral_names(docs: DataFrame) -> DataFrame:
    """Rename pass-through columns to avoid collisions with operator output columns."""
    names = (
        name if name in ("doc_id", "text") else f"_{i}"
        for i, name in enumerate(docs.columns)
    )
    return docs.toDF(*names)
