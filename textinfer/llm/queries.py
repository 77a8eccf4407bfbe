"""Queries that run each operator with its production settings, given ``(spark, data_dir)``."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.llm import warc
from textinfer.llm.decontamination import find_contamination
from textinfer.llm.exact_dedup import find_exact_duplicates
from textinfer.llm.jaccard_join import find_near_duplicates
from textinfer.llm.language_id import fit_language_model, identify_language
from textinfer.llm.licenses import scan_licenses
from textinfer.llm.line_dedup import remove_repeated_lines
from textinfer.llm.mixing import Mixture, mix_sources, round_robin_weights
from textinfer.llm.substring_dedup import remove_repeated_spans
from textinfer.llm.token_counts import count_tokens, read_vocabulary
from textinfer.session import work_folder
from textinfer.sources.tables import table_path

VOCABULARY_FILE = "piece_bpe_32k.model"


def read(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of 0.9 on three-word shingles."""
    return find_near_duplicates(read(spark, data_dir), shingle_words=3, threshold=0.9)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return find_exact_duplicates(read(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 13-gram overlap with benchmark items and the spans to remove."""
    contamination = find_contamination(
        read(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", "contamination.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "spans",
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines that are within one edit of an earlier line from each document."""
    return remove_repeated_lines(read(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return their payload and record metadata."""
    path = work_folder(spark, "warc")
    warc.write_warc(read(spark, data_dir, "pages"), path)
    captures = warc.assemble_captures(warc.read_warc(spark, path, payloads=False))
    return warc.resolve_revisits(captures).selectExpr(
        f"bigint({warc.get_metadata_field('metadata', 'page-id')}) AS page_id",
        "coalesce(original.response.payload_bytes, response.payload_bytes) AS payload_bytes",
        "coalesce(original.response.payload_digest, response.payload_digest) AS payload_digest",
        "response.record_type",
        f"bigint({warc.get_metadata_field('original.metadata', 'page-id')}) AS refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained with 25% of them held out."""
    docs = read(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 4 = 2")
    return identify_language(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.cross_entropy",
        "language.rejected",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document, with the coverage and span of every match."""
    return scan_licenses(read(spark, data_dir)).select("doc_id", "licenses.*")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count subword tokens per document. The vocabulary directory defaults to ``TOKENIZER_DIR``."""
    vocabulary_dir = (
        tokenizer_dir or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    )
    vocabulary = read_vocabulary(spark, f"{vocabulary_dir}/{VOCABULARY_FILE}")
    return count_tokens(read(spark, data_dir), vocabulary).select("doc_id", "tokens.*")


def build_training_mix(docs: DataFrame) -> Mixture:
    """Plan a mix of 1.5 times the corpus size, with round-robin source weights of 5, 2 and 1."""
    return mix_sources(docs, round_robin_weights(5, 2, 1), volume=1.5, max_epochs=2)


def source_mix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, and its source's target."""
    return build_training_mix(read(spark, data_dir)).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans removed from each document by deduplicating 20-word sequences."""
    return remove_repeated_spans(read(spark, data_dir)).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256", "spans"
    )
