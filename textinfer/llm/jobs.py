"""Batch jobs that run each operator on stored tables. See ``python -m textinfer.llm --help``.

Documents have ``doc_id`` and ``text`` columns. Result tables are staged and renamed into place, so an
interrupted job is safe to rerun. Models, indexes, archives and mixtures are written to a new directory.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textinfer.cli import build_parser, run_job
from textinfer.llm import warc
from textinfer.llm.decontamination import find_contamination, remove_spans
from textinfer.llm.exact_dedup import DigestIndex, find_exact_duplicates
from textinfer.llm.jaccard_join import find_near_duplicates
from textinfer.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_language,
)
from textinfer.llm.licenses import scan_licenses
from textinfer.llm.line_dedup import remove_repeated_lines
from textinfer.llm.mixing import mix_sources, weights_by_name
from textinfer.llm.substring_dedup import remove_repeated_spans
from textinfer.llm.tables import (
    scratch_space,
    select_retained_docs,
    make_temp_column_name,
)
from textinfer.llm.token_counts import count_tokens, read_vocabulary
from textinfer.sources.results import write_results
from textinfer.sources.tables import read_table


def dedup_exact(docs: DataFrame, output_path: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return write_results(
        select_retained_docs(docs, find_exact_duplicates(docs), "kept"), output_path
    )


def update_index(
    docs: DataFrame,
    output_path: str,
    index_path: str | None = None,
    withdrawn_path: str | None = None,
) -> DataFrame:
    """Apply document inserts, updates and deletes to the exact-duplicate index.

    Ids in the table at ``withdrawn_path`` are deleted first, then the documents are upserted by id
    into the index at ``index_path``, or into an empty index. The existing index is not modified.
    The new index includes a ``groups`` table indicating whether each active document is retained.
    """
    spark = docs.sparkSession
    stale_ids = docs.select("doc_id")
    if withdrawn_path:
        stale_ids = stale_ids.union(read_table(spark, withdrawn_path).select("doc_id"))
    with scratch_space(spark) as workspace:
        if index_path:
            index = DigestIndex.load(spark, index_path, workspace).delete(stale_ids)
        else:
            index = DigestIndex.empty(spark, workspace)
        index = index.insert(docs)
        index.save(output_path)
        return write_results(index.groups(), f"{output_path}/groups")


def dedup_near(
    docs: DataFrame, output_path: str, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the minimum id in each cluster."""
    clusters = find_near_duplicates(
        docs, shingle_words=shingle_words, threshold=threshold
    )
    return write_results(
        select_retained_docs(docs, clusters, "doc_id = component_id"), output_path
    )


def dedup_lines(docs: DataFrame, output_path: str, max_edits: int = 1) -> DataFrame:
    """Remove lines that are within ``max_edits`` edits of an earlier line."""
    return write_results(remove_repeated_lines(docs, max_edits=max_edits), output_path)


def dedup_passages(docs: DataFrame, output_path: str, window: int = 20) -> DataFrame:
    """Remove every span of ``window`` words that duplicates an earlier span."""
    return write_results(remove_repeated_spans(docs, window=window), output_path)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    output_path: str,
    window: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop documents contaminated by a benchmark and remove overlapping spans from the rest."""
    temp_col = make_temp_column_name()
    flagged = find_contamination(
        docs, benchmark, window=window, min_percent=min_percent, output=temp_col
    )
    cleaned = flagged.withColumn(
        "text", remove_spans(F.col("text"), F.col(f"{temp_col}.spans"))
    )
    return write_results(
        cleaned.filter(f"NOT {temp_col}.contaminated").drop(temp_col), output_path
    )


def fit_languages(
    docs: DataFrame,
    model_path: str,
    label: str = "lang",
    chars_per_language: int = 20_000_000,
) -> None:
    """Train a language identification model on labelled documents and save it."""
    fit_language_model(docs, label=label, chars_per_language=chars_per_language).save(
        model_path
    )


def tag_languages(docs: DataFrame, model_path: str, output_path: str) -> DataFrame:
    """Add a ``language`` column predicted by a saved model."""
    model = LanguageModel.load(docs.sparkSession, model_path)
    return write_results(identify_language(docs, model), output_path)


def tag_licenses(docs: DataFrame, output_path: str) -> DataFrame:
    """Add a ``licenses`` column with the licenses detected in each document."""
    return write_results(scan_licenses(docs), output_path)


def tag_token_counts(
    docs: DataFrame, vocabulary_path: str, output_path: str
) -> DataFrame:
    """Add a ``tokens`` column with each document's token count, using a vocabulary file."""
    vocabulary = read_vocabulary(docs.sparkSession, vocabulary_path)
    return write_results(count_tokens(docs, vocabulary), output_path)


def archive_pages(pages: DataFrame, archive_path: str) -> None:
    """Write a table of ``page_id``, ``url`` and ``html`` as WARC files."""
    warc.write_warc(pages, archive_path)


def read_captures(
    spark: SparkSession, archive_path: str, output_path: str
) -> DataFrame:
    """Convert WARC files to a table with one nested row per capture."""
    return write_results(
        warc.assemble_captures(warc.read_warc(spark, archive_path)), output_path
    )


def mix(
    docs: DataFrame,
    weights: str,
    output_path: str,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    block_words: int = 1024,
    seed: int = 0,
) -> None:
    """Sample each ``source`` by weight and write the mixture as shards of packed blocks.

    ``weights`` is a JSON object such as ``{"books": 3, "web": 1}``. Unlisted sources are excluded.
    """
    mixture = mix_sources(
        docs,
        weights_by_name(json.loads(weights)),
        volume=volume,
        max_epochs=max_epochs,
        block_words=block_words,
        seed=seed,
    )
    sorted_blocks = mixture.blocks().sortWithinPartitions("shard", "slot")
    sorted_blocks.write.partitionBy("shard").parquet(output_path)


JOBS = (
    dedup_exact,
    update_index,
    dedup_near,
    dedup_lines,
    dedup_passages,
    decontaminate,
    fit_languages,
    tag_languages,
    tag_licenses,
    tag_token_counts,
    archive_pages,
    read_captures,
    mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser(
        JOBS, "textinfer.llm", "Jobs that prepare a training corpus on Spark."
    )
    run_job(parser.parse_args(argv))
