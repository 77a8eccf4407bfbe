"""Five-stage pipeline that turns raw documents into a training mix.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_PATH``. The data directory contains
``documents.parquet`` and ``benchmark.parquet``. Each stage's output is written to shared storage
and read back by the next, so losing an executor only requires recomputing the current stage.

The four filter stages return the retained rows unchanged, with all input columns regardless of
their names. Every stage accepts an empty table and texts of any length.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from textinfer.llm.decontamination import find_contamination
from textinfer.llm.exact_dedup import find_exact_duplicates
from textinfer.llm.jaccard_join import find_near_duplicates
from textinfer.llm.language_id import fit_language_model, identify_language
from textinfer.llm.queries import read, build_training_mix
from textinfer.llm.tables import (
    materialize_result,
    scratch_space,
    select_retained_docs,
    make_temp_column_name,
)
from textinfer.session import build_session


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no labelled language.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows are
    preserved.
    """
    temp_col = make_temp_column_name()
    classified_df = identify_language(docs, fit_language_model(docs), output=temp_col)
    return classified_df.filter(f"NOT {temp_col}.rejected").drop(temp_col)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by smallest id.

    Null text is treated as empty. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return select_retained_docs(docs, find_exact_duplicates(docs), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near-duplicates.

    Documents are linked at a Jaccard similarity of at least 0.8 on five-word shingles. Null and
    blank texts never match. Duplicate rows are kept once, and rows with a null id are dropped.
    """
    return select_retained_docs(
        docs, find_near_duplicates(docs), "doc_id = component_id"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Each row is evaluated independently. Null and empty texts are retained.
    """
    temp_col = make_temp_column_name()
    flagged_df = find_contamination(
        docs, read(spark, sf_dir, "benchmark"), output=temp_col
    )
    return flagged_df.filter(f"NOT {temp_col}.contaminated").drop(temp_col)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mix text, with one row per document segment in each block of a shard.

    A null source is treated as a separate source. Duplicate rows count once, and rows with no words
    or a null id produce no output.
    """
    return build_training_mix(docs).texts()


STAGES = [
    ("language_id", drop_unknown_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each intermediate output is deleted once the next is written, so at most two exist at a time.
    """
    docs = read(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    with ExitStack() as previous_stack:
        for _, stage in filter_stages:
            with ExitStack() as current_stack:
                scratch = current_stack.enter_context(scratch_space(spark))
                docs = scratch.store(stage(spark, docs, sf_dir))
                previous_stack.close()
                previous_stack.push(current_stack.pop_all())
        return materialize_result(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output_path")
    options = parser.parse_args()
    pieces = run(build_session(), options.data_dir).repartition("shard")
    ordered = pieces.sortWithinPartitions("shard", "slot", "offset")
    ordered.write.partitionBy("shard").parquet(options.output_path)
